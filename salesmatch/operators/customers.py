"""Reports that compare customers: scores by recency, frequency and revenue, and retention by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage
from salesmatch.functions.dates import calendar_date
from salesmatch.functions.text import parse_price


def rows_below(rows: DataFrame, column: str) -> DataFrame:
    """``value, below``: for each distinct value of ``column``, how many rows have a smaller one; null is smallest.

    A window over all rows would run in one task.  Distinct values are instead sorted into
    ranges, counted inside each range, and moved up by the size of the ranges before it.
    """
    counts = rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    ranges = counts.repartitionByRange(F.col("value").asc_nulls_first()).withColumn("part", F.spark_partition_id())
    ranges = cut_lineage(ranges, "value_ranges")
    # One row per range, so this window is small whatever the number of rows.
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("part").agg(F.sum("n").alias("size")).select("part", F.sum("size").over(before).alias("offset"))
    smaller = Window.partitionBy("part").orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranges.select("value", "part", F.sum("n").over(smaller).alias("inside"))
    return inside.join(offsets, "part").select("value", (F.coalesce("inside", F.lit(0)) + F.coalesce("offset", F.lit(0))).alias("below"))


def rfm_scores(lines: DataFrame, levels: int = 5) -> DataFrame:
    """Every known customer scored from 1 to ``levels`` on recency, frequency and revenue.

    A score is the share of customers that are strictly worse, so equal values score alike.
    Customers who never bought, or whose lines have no price, are worst on that measure.
    """
    bought = F.col("Quantity") > 0
    # Invoices are counted as rows of their own, so a busy customer is summed up in many tasks.
    known = lines.where("CustomerID is not null")
    customers = known.groupBy("CustomerID").agg(
        F.max(F.when(bought, calendar_date("InvoiceDate"))).alias("last_purchase"),
        F.count_distinct(F.when(bought, F.col("InvoiceNo"))).alias("frequency"),
        F.sum(parse_price("UnitPrice") * F.coalesce("Quantity", F.lit(0))).alias("revenue"))
    customers = cut_lineage(customers, "customer_measures")
    n, newest = customers.agg(F.count("*"), F.max("last_purchase")).first()
    scored = customers
    for measure, score in (("last_purchase", "recency_score"), ("frequency", "frequency_score"), ("revenue", "revenue_score")):
        worse = rows_below(customers, measure)
        scored = scored.join(worse, F.col(measure).eqNullSafe(F.col("value"))).withColumn(
            score, F.expr(f"cast(1 + {levels} * below div {n} as int)")).drop("value", "below")
    return scored.select("CustomerID", "last_purchase", F.datediff(F.lit(newest), "last_purchase").alias("recency_days"), "frequency",
                         F.col("revenue").cast("double").alias("revenue"), "recency_score", "frequency_score", "revenue_score")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """How many of the customers gained in a month bought again in each later month.

    Lines are first reduced to one row per customer and month, so a customer never takes
    more rows than the calendar has months.
    """
    month = F.trunc(calendar_date("InvoiceDate"), "month")
    active = lines.where("Quantity > 0 and CustomerID is not null and InvoiceDate is not null").select("CustomerID", month.alias("month")).distinct()
    gained = F.min("month").over(Window.partitionBy("CustomerID"))
    months = active.withColumn("cohort_month", gained).groupBy("cohort_month", "month").agg(F.count("*").alias("active_customers"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    months = months.withColumn("months_later", later)
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return months.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"))
