"""Connected components of a match graph with DataFrame joins.

Uses randomised contraction (Bögeholz et al., "In-database connected
component analysis", ICDE 2020): every node joins the neighbour, or itself,
that comes first in a random order, joined nodes become one, and edges
inside it vanish.  At least a quarter of the nodes is expected to go every
time, so the number of rounds grows with the logarithm of the graph and its
work with the graph.

Nodes are numbered first.  Neighbours are summed up before they are shuffled,
and joins keep only the table with one row per node in memory, so a node
with a very high degree needs no more memory than others.  Every round is
written to the shared folder, so the lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage


def _first_neighbours(e: DataFrame, order: int) -> DataFrame:
    """``(node, into)``: of every node's neighbours and itself, the first in a random order."""

    def place(node: str) -> Column:
        return F.xxhash64(node, F.lit(order))

    both = e.select(F.col("u").alias("node"), F.col("v").alias("near")).unionByName(
        e.select(F.col("v").alias("node"), F.col("u").alias("near")))
    found = both.groupBy("node").agg(F.min(place("near")).alias("place"), F.min_by("near", place("near")).alias("near"))
    return found.select("node", F.when(F.col("place") < place("node"), F.col("near")).otherwise(F.col("node")).alias("into"))


def _replaced(e: DataFrame, end: str, names: DataFrame, node: str, name: str) -> DataFrame:
    """``e`` with ``name`` in place of the ``node`` at one end of every edge."""
    names = names.select(F.col(node).alias(end), F.col(name).alias("name")).hint("shuffle_hash")
    return e.join(names, end).drop(end).withColumnRenamed("name", end)


def _contracted(e: DataFrame) -> DataFrame:
    """Edges between different nodes, once each."""
    return e.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int | None = None) -> DataFrame:
    """One row per node of ``edges``: ``node`` and ``component``, the smallest node of its component.

    Nodes may have any type that Spark orders; text is ordered by code points.
    Rounds repeat until no edge is left; ``max_rounds`` optionally turns a run
    that needs more rounds into an error instead.
    """
    edges = cut_lineage(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")))
    nodes = edges.select(F.col("u").alias("name")).unionByName(edges.select(F.col("v").alias("name"))).distinct()
    nodes = cut_lineage(nodes.withColumn("node", F.monotonically_increasing_id()))
    e = cut_lineage(_contracted(_replaced(_replaced(edges, "u", nodes, "name", "node"), "v", nodes, "name", "node")))
    rounds = []
    while not e.isEmpty():
        if max_rounds is not None and len(rounds) >= max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        # An order serves two rounds: in the second, all neighbours of a hub that has become the first join it.
        first = cut_lineage(_first_neighbours(e, len(rounds) // 2))
        rounds.append(first)
        e = cut_lineage(_contracted(_replaced(_replaced(e, "u", first, "node", "into"), "v", first, "node", "into")))
    # From the last round, which has the fewest nodes, back to the first.
    while len(rounds) > 1:
        last = rounds.pop().toDF("into", "last")
        rounds[-1] = rounds[-1].join(last, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    if rounds:
        nodes = nodes.join(rounds[0], "node", "left").select("name", F.coalesce("into", "node").alias("node"))
    nodes = cut_lineage(nodes)
    smallest = cut_lineage(nodes.groupBy("node").agg(F.min("name").alias("component")))
    return nodes.join(smallest.hint("shuffle_hash"), "node").select(F.col("name").alias("node"), "component")
