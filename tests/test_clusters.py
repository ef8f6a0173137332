"""Connected components equal a brute-force union-find on random graphs."""

from __future__ import annotations

import random

from salesmatch.operators.clusters import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_random_graphs(spark):
    rng = random.Random(7)
    for n_nodes, n_edges in [(30, 20), (200, 150), (60, 200)]:
        edges = [(f"n{rng.randrange(n_nodes):03d}", f"n{rng.randrange(n_nodes):03d}") for _ in range(n_edges)]
        edges += [("n999", "n998"), ("n997", "n997")]
        got = {r.node: r.component for r in connected_components(
            spark.createDataFrame(edges, "src string, dst string")).collect()}
        assert got == union_find(edges)


def test_long_chain(spark):
    edges = [(f"v{i:04d}", f"v{i + 1:04d}") for i in range(300)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert set(got.values()) == {"v0000"} and len(got) == 301


def test_hub_holding_a_third_of_the_edges(spark):
    rng = random.Random(11)
    edges = [("hub", f"m{i:04d}") for i in range(300)]
    edges += [(f"m{rng.randrange(900):04d}", f"m{rng.randrange(900):04d}") for _ in range(600)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == union_find(edges)


def test_node_between_two_centres(spark):
    edges = [("c1", "p1"), ("c3", "p1"), ("c2", "p2"), ("c3", "p2")]
    got = connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.node: r.component for r in got} == dict.fromkeys(["c1", "c2", "c3", "p1", "p2"], "c1")
    assert len(got) == 5


def test_many_small_graphs(spark):
    # Disjoint random graphs of 4 to 8 nodes, solved together; numbers as nodes.
    rng = random.Random(3)
    edges = []
    for g in range(400):
        n = rng.randrange(4, 9)
        edges += [(100 * g + rng.randrange(n), 100 * g + rng.randrange(n)) for _ in range(rng.randrange(2, 10))]
    got = connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == union_find(edges)


def test_edges_are_joined_without_a_sort(spark):
    # A sort would gather all edges of a hub in the memory of one task.
    edges = spark.createDataFrame([("hub", f"m{i:04d}") for i in range(50)], "src string, dst string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = connected_components(edges)
        assert {r.component for r in found.collect()} == {"hub"}
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
