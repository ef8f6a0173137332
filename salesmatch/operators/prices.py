"""Price history of products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmatch.functions.dates import calendar_date
from salesmatch.functions.text import parse_price


def price_periods(lines: DataFrame) -> DataFrame:
    """Longest runs of months in which a product's usual price stayed the same, with the units sold.

    A month's usual price is the one that most of its sales lines have, the higher one of ties;
    months without sales are skipped.  Lines are counted per product, month and price first.
    """
    priced = lines.select("StockCode", F.trunc(calendar_date("InvoiceDate"), "month").alias("month"), parse_price("UnitPrice").alias("price"), "Quantity")
    priced = priced.where("Quantity > 0 and price > 0 and StockCode is not null and month is not null")
    counts = priced.groupBy("StockCode", "month", "price").agg(F.count("*").alias("n"), F.sum("Quantity").alias("units"))
    months = counts.groupBy("StockCode", "month").agg(F.max(F.struct("n", "price"))["price"].alias("price"), F.sum("units").alias("units"))
    in_order = Window.partitionBy("StockCode").orderBy("month")
    changed = F.coalesce(F.col("price") != F.lag("price").over(in_order), F.lit(True))
    periods = months.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(in_order))
    return periods.groupBy("StockCode", "period").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.first("price").cast("double").alias("unit_price"),
        F.sum("units").alias("units_sold")).drop("period")
