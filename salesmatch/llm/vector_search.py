"""Exact top-k inner-product search with multi-resolution segment statistics.

A vector is cut into segments, each summed up by its mean and deviation.  By the
Cauchy-Schwarz inequality the distance between two vectors is at least the one
between their segment statistics, which caps their inner product.  Caps are
taken from coarse to fine segments, each time only for candidates that could
still enter a query's best k, and exact products only for those left at the end.

Queries and vectors are dealt into blocks of bounded size, and every block of
queries meets every block of vectors once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
QUERY_BLOCK, VECTOR_BLOCK = 1_024, 16_384
#: Segments per vector, from coarse to fine.
RESOLUTIONS = (1, 4, 16)


def _statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that their products cap inner products."""
    parts = np.array_split(x, segments, axis=1)
    means = [p.mean(axis=1) * math.sqrt(p.shape[1]) for p in parts]
    return np.stack([*means, *(p.std(axis=1) * math.sqrt(p.shape[1]) for p in parts)], axis=1)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Yield ``(query id, vector ids, scores)`` with the ``k`` best of a block, ties to smaller ids.

    ``queries`` and ``vectors`` hold whole numbers.
    """
    levels = [s for s in RESOLUTIONS if s < vectors.shape[1]]
    exact = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * max(1, vectors.shape[1]) < 2**53
    whole = np.frompyfunc(int, 1, 1)
    numbers = vectors if exact else whole(vectors)
    caps = [(_statistics(queries, s), _statistics(vectors, s)) for s in levels]
    for i, query in enumerate(queries):
        left = np.flatnonzero(ids != query_ids[i])
        own = query if exact else whole(query)
        least = None
        for of_query, of_vectors in caps:
            if len(left) <= k:
                break
            cap = of_vectors[left] @ of_query[i]
            top = left[np.argpartition(-cap, k - 1)[:k]]
            reached = sorted(numbers[top] @ own)[0]
            least = reached if least is None else max(least, reached)
            left = left[cap + 1e-9 * (1 + np.abs(cap)) + 1e-6 >= float(least)]
        scores = numbers[left] @ own
        order = np.lexsort((ids[left], -scores.astype(np.int64)))[:k]
        yield query_ids[i], ids[left][order], scores[order].astype(np.int64)


def top_k(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner products for every query vector.

    ``vectors`` has ``vec_id`` (whole number) and ``embedding`` (array of numbers); ``is_query``
    is an SQL condition on its rows.  Components become ``floor(1024 * x)``, so scores are
    exact whole numbers.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    fewer than ``k`` rows where there are fewer candidates.

    Vectors that are null or hold a null or non-finite component take no part, and vectors
    of different lengths don't meet.  Ties go to the smaller vec_id; equal vectors with
    different ids are all candidates.  Repeated rows of one vec_id count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("x"), F.expr(is_query).alias("asks")).dropDuplicates(["vec_id"])
    n, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(-(-n // VECTOR_BLOCK), min(n // 256, 2 * vectors.sparkSession.sparkContext.defaultParallelism), 1)
    query_blocks = max(-(-n_queries // QUERY_BLOCK), 1)

    def numbered(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    place = F.xxhash64("vec_id")
    asked = rows.where("asks").select("vec_id", "x", F.size("x").alias("size"), F.pmod(place, F.lit(query_blocks)).cast("int").alias("part"),
                                      numbered(blocks).alias("block"))
    offered = rows.select("vec_id", "x", F.size("x").alias("size"), numbered(query_blocks).alias("part"),
                          F.pmod(place, F.lit(blocks)).cast("int").alias("block"))
    result = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table["x"].combine_chunks().flatten()
        return np.asarray(values).reshape(len(table), -1 if len(values) else 0), np.asarray(table["vec_id"])

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return result.empty_table()
        found = list(best_in_block(*matrix(queries), *matrix(candidates), k))
        return pa.table([np.repeat([q for q, _, _ in found], [len(v) for _, v, _ in found]),
                         np.concatenate([v for _, v, _ in found]), np.concatenate([s for _, _, s in found])], schema=result)

    keys = ["part", "block", "size"]
    best = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
