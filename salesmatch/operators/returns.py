"""Returned lines traced to what the customer bought before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmatch.functions.dates import calendar_date

_KEY = ["CustomerID", "StockCode"]


def running_units(lines: DataFrame) -> DataFrame:
    """Per customer, product and time: ``last_purchase``, ``units_bought`` and ``units_returned`` up to then.

    One customer can hold a large share of all lines of a product, so no task scans a
    customer's whole history.  Lines are summed per time, the times of one day are scanned
    together, and what came before the day is added from one row per day.
    """
    bought, returned = F.col("Quantity") > 0, F.col("Quantity") < 0
    times = lines.groupBy(*_KEY, "InvoiceDate").agg(
        F.sum(F.when(bought, F.col("Quantity")).otherwise(0)).alias("bought"),
        F.sum(F.when(returned, -F.col("Quantity").cast("bigint")).otherwise(0)).alias("returned"),
        F.max(F.when(bought, F.col("InvoiceDate"))).alias("purchase"))
    times = times.withColumn("day", calendar_date("InvoiceDate"))
    so_far = Window.partitionBy(*_KEY, "day").orderBy("InvoiceDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {"bought": F.sum, "returned": F.sum, "purchase": F.max}
    in_day = times.select(*_KEY, "InvoiceDate", "day", *[f(c).over(so_far).alias(c) for c, f in sums.items()])
    days = times.groupBy(*_KEY, "day").agg(*[f(c).alias(c) for c, f in sums.items()])
    earlier = Window.partitionBy(*_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(*_KEY, "day", *[f(c).over(earlier).alias(f"{c}_before") for c, f in sums.items()])
    return in_day.join(before, [*_KEY, "day"]).select(
        *_KEY, "InvoiceDate", F.coalesce("purchase", "purchase_before").alias("last_purchase"),
        (F.col("bought") + F.coalesce("bought_before", F.lit(0))).alias("units_bought"),
        (F.col("returned") + F.coalesce("returned_before", F.lit(0))).alias("units_returned"))


def trace_returns(lines: DataFrame) -> DataFrame:
    """Every line with a negative quantity, with the customer's dealings in that product up to its time.

    ``last_purchase`` is the latest earlier purchase, or one at the same time; ``units_bought`` and
    ``units_returned`` count units, this return included.  They are null for a return without a
    customer, product or time.
    """
    lines = lines.select("InvoiceNo", *_KEY, "InvoiceDate", "Quantity")
    returns = lines.where("Quantity < 0")
    known = lines.where("CustomerID is not null and StockCode is not null and InvoiceDate is not null and Quantity <> 0")
    concerned = known.join(returns.select(*_KEY).distinct(), _KEY, "left_semi")
    found = returns.join(running_units(concerned), [*_KEY, "InvoiceDate"], "left")
    return found.select("InvoiceNo", "StockCode", "CustomerID", "InvoiceDate", "Quantity", "last_purchase", "units_bought", "units_returned")
