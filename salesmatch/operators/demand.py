"""Demand forecasts from past sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage
from salesmatch.functions.dates import calendar_date


def demand_forecast(lines: DataFrame, weeks: int = 4, half_lives: Sequence[int] = (4, 13, 52), trials: int = 8, spike: float = 10) -> DataFrame:
    """Units that each product will sell in each of the coming ``weeks``, which start on Mondays.

    The forecast is an average of all weeks since the product's first sale, weeks without a sale included.
    A week's weight halves with every half-life, in weeks.  Each product gets the half-life that would have
    predicted its last ``trials`` weeks best, the longest of equal ones.  A week counts at most ``spike``
    times the product's median selling week, so that one bulk order does not fill the store for months.

    Returns ``StockCode, week_start, units, typical_error``; the last is the root of the mean squared error
    in the trials, null for a product first sold in the last week.  The first forecast is for the week after
    the last complete one.  Returns, and lines without a product or a time, are left out.

    Lines are summed per product and week first; all later steps work on these sums.
    """
    sold = lines.where("Quantity > 0 and StockCode is not null and InvoiceDate is not null")
    sold = sold.select("StockCode", calendar_date("InvoiceDate").alias("day"), "Quantity")
    weekly = cut_lineage(sold.groupBy("StockCode", F.trunc("day", "week").alias("week")).agg(F.sum("Quantity").alias("units"), F.max("day").alias("day")), "weekly_units")
    coming = F.lit(weekly.agg(F.trunc(F.date_add(F.max("day"), 1), "week")).first()[0]).cast("date")

    past = weekly.where(F.col("week") < coming).select("StockCode", "units", (F.datediff(coming, "week") / 7).cast("int").alias("age"))
    products = past.groupBy("StockCode").agg(F.max("age").alias("first"), (spike * F.median("units")).alias("most"))
    past = past.join(products, "StockCode").withColumn("units", F.least("units", "most"))

    # Trial 0 predicts the coming week, trial t the one t weeks before it, each from older weeks only.
    seen = past.select("*", F.explode(F.sequence(F.lit(0), F.lit(trials))).alias("trial")).where("age >= trial")
    before = F.col("age") - F.col("trial") - 1
    sums = seen.groupBy("StockCode", "first", "trial").agg(
        F.sum(F.when(before < 0, F.col("units")).otherwise(0)).alias("actual"),
        *[F.sum(F.when(before >= 0, F.col("units") * F.pow(F.lit(0.5), before / h))).alias(f"sum_{h}") for h in half_lives])

    options = []
    for h in half_lives:
        fade = 0.5 ** (1 / h)
        level = F.col(f"sum_{h}") * (1 - fade) / (1 - F.pow(F.lit(fade), F.col("first") - F.col("trial")))
        level = F.when(F.col("first") > F.col("trial"), level)
        error = F.avg(F.when(F.col("trial") > 0, F.pow(F.col("actual") - level, F.lit(2))))
        options.append(F.struct(error.alias("error"), F.lit(-h).alias("half_life"), F.max(F.when(F.col("trial") == 0, level)).alias("units")))
    best = sums.groupBy("StockCode").agg(F.array_min(F.array(*options)).alias("best"))
    return best.select("StockCode", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("later"), "best").select(
        "StockCode", F.date_add(coming, 7 * F.col("later")).alias("week_start"), "best.units", F.sqrt("best.error").alias("typical_error"))
