"""Products that are bought together, and recommendations made from them.

A basket is the set of distinct products on one invoice.  A very large basket is cut
into slices, and each pair of slices is a key of its own, so no task ever holds all
pairs of one invoice.  Every task adds up the pairs of many baskets before it passes
them on, since most pairs of products come back on other invoices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage

#: Products of one invoice in a slice; a join key has at most about the square of this many pairs.
SLICE_PRODUCTS = 200
#: Pairs that a task gathers before it adds them up, and different pairs that it keeps before it passes them on.
GATHERED_PAIRS, KEPT_PAIRS = 1 << 21, 1 << 23


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct ``InvoiceNo, StockCode`` of lines that sell something on a known invoice."""
    sold = lines.where("Quantity > 0 and InvoiceNo is not null and StockCode is not null")
    return sold.select("InvoiceNo", "StockCode").distinct()


def numbered_products(basket: DataFrame) -> DataFrame:
    """``StockCode``, its invoices ``n`` and a number ``product``; numbers are in the order of the codes."""
    sizes = basket.groupBy("StockCode").agg(F.count("*").alias("n")).orderBy("StockCode")
    return cut_lineage(sizes.withColumn("product", F.monotonically_increasing_id()), "products")


def pair_counts(basket: DataFrame, slice_products: int = SLICE_PRODUCTS) -> DataFrame:
    """``code_a < code_b`` and the number of invoices that hold both, for products that share one."""
    products = numbered_products(basket)
    pairs = _number_pairs(basket, products, slice_products)
    codes = products.select("product", "StockCode")
    return pairs.join(codes.toDF("a", "code_a"), "a").join(codes.toDF("b", "code_b"), "b").select("code_a", "code_b", "invoices_together")


def _number_pairs(basket: DataFrame, products: DataFrame, slice_products: int) -> DataFrame:
    """``a < b`` and the number of invoices that hold both, for products that share one.

    Both are numbers of products.
    """
    basket = basket.join(products, "StockCode").select("InvoiceNo", "product")
    slices = basket.groupBy("InvoiceNo").agg(F.ceil(F.count("*") / slice_products).cast("int").alias("slices"))
    cut = basket.join(slices.where("slices > 1"), "InvoiceNo", "left").fillna(1, ["slices"])
    cut = cut.withColumn("own", F.pmod(F.xxhash64("product"), F.col("slices")).cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    low, high = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    of_low = F.collect_list(F.when(F.col("own") == F.col("low"), F.col("product"))).alias("products")
    of_high = F.collect_list(F.when(F.col("own") > F.col("low"), F.col("product"))).alias("more")
    groups = cut.select("InvoiceNo", "product", "own", low, high).groupBy("InvoiceNo", "low", "high").agg(of_low, of_high)
    # Within two slices only pairs across them count; the pairs of each slice have a key of their own.
    across = F.when(F.col("low") < F.col("high"), F.size("products")).otherwise(0)
    counted = groups.select(F.concat("products", "more").alias("products"), across.alias("across")).mapInArrow(
        _count_pairs, "a bigint, b bigint, n bigint")
    return counted.groupBy("a", "b").agg(F.sum("n").alias("invoices_together"))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the pairs ``a < b`` in lists of different products.

    If ``across`` is not 0, only pairs of one of the first so many products and a later one count.
    """
    known = np.zeros(0, np.int64)
    kept, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    gathered: list[np.ndarray] = []

    def add_up() -> None:
        nonlocal kept, times
        pairs = np.sort(np.concatenate([kept[:0], *gathered]))
        gathered.clear()
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        n, pairs = np.diff(first, append=len(pairs)), pairs[first]
        at = np.searchsorted(kept, pairs)
        again = np.append(kept, -1)[at] == pairs
        times[at[again]] += n[again]
        kept, times = np.insert(kept, at[~again], pairs[~again]), np.insert(times, at[~again], n[~again])

    def passed_on() -> Iterator[pa.RecordBatch]:
        nonlocal kept, times
        for i in range(0, len(kept), 1 << 16):
            one, two = known[kept[i : i + (1 << 16)] >> 32], known[kept[i : i + (1 << 16)] & 0xFFFFFFFF]
            yield pa.RecordBatch.from_arrays([*map(pa.array, (np.minimum(one, two), np.maximum(one, two), times[i : i + (1 << 16)]))], ["a", "b", "n"])
        kept, times = kept[:0], times[:0]

    for batch in batches:
        if not len(kept) and not gathered:
            known = known[:0]
        lists, across = batch.column(0), batch.column(1).to_numpy()
        products = lists.flatten().to_numpy()
        # Places in ``known`` are short enough for two to share 64 bits.
        known = np.concatenate([known, np.setdiff1d(products, known)])
        order = np.argsort(known)
        products = order[np.searchsorted(known, products, sorter=order)]
        sizes = pc.list_value_length(lists).to_numpy()
        end = np.repeat(np.cumsum(sizes), sizes)
        start, across, here = end - np.repeat(sizes, sizes), np.repeat(across, sizes), np.arange(len(products))
        # Each product is paired with those from ``first`` to the end of its list.
        first = np.where(across > 0, start + across, here + 1)
        partners = np.where((across > 0) & (here >= start + across), 0, end - first)
        total, i = np.cumsum(partners), 0
        while i < len(products):
            j = max(i + 1, int(np.searchsorted(total, total[i] - partners[i] + GATHERED_PAIRS, "right")))
            n = partners[i:j]
            a = np.repeat(products[i:j], n)
            b = products[np.repeat(first[i:j] - np.cumsum(n) + n, n) + np.arange(len(a))]
            gathered.append((np.minimum(a, b) << 32) | np.maximum(a, b))
            i = j
            if sum(map(len, gathered)) >= GATHERED_PAIRS:
                add_up()
                if len(kept) >= KEPT_PAIRS:
                    yield from passed_on()
    add_up()
    yield from passed_on()


def companions(lines: DataFrame, k: int = 5, slice_products: int = SLICE_PRODUCTS) -> DataFrame:
    """For each product the ``k`` others that share its invoices most closely.

    Similarity is the number of invoices that hold both products over the number that hold
    either.  Ties go to more shared invoices, then to the smaller code.  Returns ``StockCode``,
    ``companion_rank``, ``companion_code``, ``invoices_together``, ``invoices_either`` and ``similarity``.
    """
    basket = cut_lineage(baskets(lines), "baskets")
    products = numbered_products(basket)
    pairs = _number_pairs(basket, products, slice_products)
    n = products.select("product", "n")
    pairs = pairs.join(n.toDF("a", "n_a"), "a").join(n.toDF("b", "n_b"), "b")
    pairs = pairs.withColumn("invoices_either", F.col("n_a") + F.col("n_b") - F.col("invoices_together"))
    seen_from_both = F.explode(F.array(F.struct(F.col("a").alias("product"), F.col("b").alias("companion")),
                                       F.struct(F.col("b").alias("product"), F.col("a").alias("companion")))).alias("seen")
    both = pairs.select(seen_from_both, "invoices_together", "invoices_either").select(
        "seen.*", "invoices_together", "invoices_either", (F.col("invoices_together") / F.col("invoices_either")).alias("similarity"))
    closest = Window.partitionBy("product").orderBy(F.desc("similarity"), F.desc("invoices_together"), "companion")
    ranked = both.withColumn("companion_rank", F.row_number().over(closest)).where(F.col("companion_rank") <= k)
    codes = products.select("product", "StockCode")
    ranked = ranked.join(codes, "product").join(codes.toDF("companion", "companion_code"), "companion")
    return ranked.select("StockCode", "companion_rank", "companion_code", "invoices_together", "invoices_either", "similarity")


def recommendations(lines: DataFrame, n: int = 10, k: int = 5) -> DataFrame:
    """The ``n`` products that best fit what each known customer bought, without those bought already.

    A product scores a millionth of its similarity, rounded down, for every bought product
    that has it among its ``k`` companions.  Ties go to the smaller code.
    """
    bought = lines.where("Quantity > 0 and CustomerID is not null and StockCode is not null")
    bought = cut_lineage(bought.select("CustomerID", "StockCode").distinct(), "bought_products")
    fits = companions(lines, k).select("StockCode", F.col("companion_code").alias("recommended_code"),
                                       F.expr("1000000 * invoices_together div invoices_either").alias("fit"))
    offered = bought.join(fits, "StockCode").select("CustomerID", "recommended_code", "fit")
    # Bought products ride along without a fit, so one aggregation adds up the scores and finds what is new.
    owned = bought.select("CustomerID", F.col("StockCode").alias("recommended_code"), F.lit(None).cast("bigint").alias("fit"))
    scores = offered.unionByName(owned).groupBy("CustomerID", "recommended_code").agg(
        F.sum("fit").alias("score"), F.bool_or(F.col("fit").isNull()).alias("owned"))
    new = scores.where("not owned").drop("owned")
    best = Window.partitionBy("CustomerID").orderBy(F.desc("score"), "recommended_code")
    ranked = new.withColumn("recommendation_rank", F.row_number().over(best)).where(F.col("recommendation_rank") <= n)
    return ranked.select("CustomerID", "recommendation_rank", "recommended_code", "score")
