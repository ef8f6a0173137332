"""Per-customer ranking of invoice lines without one task per customer.

A window partitioned by customer puts every line of one customer in one
task, and one customer (or all anonymous lines) can hold a large share of
all rows.  Ranks by quantity only depend on how many of the customer's
lines carry each quantity, so the lines are first counted per
(customer, quantity) with map-side partial aggregation, the small count
table is ranked with windows, and the ranks are joined back to the lines
(broadcast when the count table is proven small).

The running maximum over time works the same way: the lines are reduced
to one row per (customer, time) and split into calendar days, each day is
scanned on its own, and the maxima of earlier days are added from a
per-day prefix table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmatch.operators.joins import join_sized


def quantity_ranks(lines: DataFrame, group_col: str = "CustomerID", value_col: str = "Quantity",
                   rank_col: str = "quantityRank", dense_col: str = "quantityDenseRank",
                   max_col: str = "maxPurchaseQuantity") -> DataFrame:
    """One row per (group, value): rank with gaps, rank without gaps, and the group maximum.

    ``rank_col`` is 1 plus the number of the group's lines with a larger
    value; ``dense_col`` is 1 plus the number of distinct larger values.
    Both keys must be non-NULL (cleaned lines).
    """
    counts = lines.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("lines"))
    by_value = Window.partitionBy(group_col).orderBy(F.col(value_col).desc())
    larger = by_value.rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        group_col,
        value_col,
        (F.coalesce(F.sum("lines").over(larger), F.lit(0)) + 1).cast("int").alias(rank_col),
        F.row_number().over(by_value).cast("int").alias(dense_col),
        F.max(value_col).over(Window.partitionBy(group_col)).alias(max_col),
    )


def rank_lines(lines: DataFrame, group_col: str = "CustomerID", value_col: str = "Quantity",
               max_rank: int | None = None) -> DataFrame:
    """Attach ``quantityRank``, ``quantityDenseRank`` and ``maxPurchaseQuantity`` to every line.

    With ``max_rank`` only lines ranked at most that (ties included) are kept;
    the filter runs on the small rank table before the join.
    """
    ranks = quantity_ranks(lines, group_col, value_col)
    if max_rank is not None:
        ranks = ranks.where(F.col("quantityRank") <= max_rank)
    return join_sized(lines, ranks, [group_col, value_col])


# Day key of lines without a time: below every day number, so those lines come first.
_NO_TIME_DAY = -(1 << 62)


def running_max_by_time(lines: DataFrame, group_col: str = "CustomerID", time_col: str = "InvoiceDate",
                        value_col: str = "Quantity", out_col: str = "runningMaxQuantity") -> DataFrame:
    """The group's largest value at or before each line's time.

    Lines at the same time share one value; lines with a NULL time come
    first, so for them it is the maximum over the group's NULL-time lines.

    The lines are reduced to one row per (group, time).  One shuffle by
    (group, day) then gives both the running maximum inside each day and
    each day's maximum; the maxima of earlier days come from a window over
    the small per-day table.  The day key is never NULL (lines without a
    time get a key below every day), so the joins use plain equality and
    keep the (group, day) partitioning.
    """
    t = F.col(time_col)
    day = F.when(t.isNull(), F.lit(_NO_TIME_DAY)).otherwise(F.unix_date(F.to_date(t)).cast("long"))
    per_time = lines.groupBy(group_col, time_col).agg(F.max(value_col).alias("time_max"))
    per_time = per_time.withColumn("day", day)
    same_day = Window.partitionBy(group_col, "day")
    in_day = per_time.select(
        group_col, time_col, "day",
        F.max("time_max").over(
            same_day.orderBy(F.col(time_col).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ).alias("in_day"),
        F.max("time_max").over(same_day).alias("day_max"),
    )
    earlier_days = Window.partitionBy(group_col).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_prefix = in_day.select(group_col, "day", "day_max").distinct().select(
        F.col(group_col).alias("prefix_group"),
        F.col("day").alias("prefix_day"),
        F.max("day_max").over(earlier_days).alias("before_day"),
    )
    running = in_day.join(
        day_prefix, (F.col(group_col) == F.col("prefix_group")) & (F.col("day") == F.col("prefix_day"))
    ).select(
        F.col(group_col).alias("run_group"),
        F.col(time_col).alias("run_time"),
        F.greatest("in_day", "before_day").alias(out_col),
    )
    cond = (F.col(group_col) == F.col("run_group")) & F.col(time_col).eqNullSafe(F.col("run_time"))
    return lines.join(running, cond).drop("run_group", "run_time")
