"""Sales reports over cleaned invoice lines.

All of them are narrow projections or aggregations with map-side partial
aggregation, so the only data that crosses the network is one partial
row per key and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmatch.functions.dates import calendar_date
from salesmatch.functions.text import PRODUCT_COLORS, color_tag, parse_price
from salesmatch.schemas import DATE_PARTS


def daily_aggregate(clean: DataFrame, time_col: str = "InvoiceDate") -> DataFrame:
    """Per calendar day: ``items_sold`` and the exact decimal revenue ``gross_profit_exact``.

    Unordered, so it also runs as a streaming aggregation.
    """
    priced = clean.select(
        calendar_date(time_col).alias("invoice_date"),
        F.col("Quantity"),
        (parse_price("UnitPrice") * F.col("Quantity")).alias("revenue"),
    )
    return priced.groupBy("invoice_date").agg(
        F.sum("Quantity").cast("bigint").alias("items_sold"),
        F.sum("revenue").alias("gross_profit_exact"),
    )


def daily_rows(aggregate: DataFrame) -> DataFrame:
    """The published daily row: revenue given as a double."""
    return aggregate.select(
        "invoice_date", "items_sold", F.col("gross_profit_exact").cast("double").alias("gross_profit")
    )


def daily_totals(clean: DataFrame, time_col: str = "InvoiceDate") -> DataFrame:
    """Units sold and revenue per calendar day, newest day first.

    ``items_sold`` sums quantities (returns subtract).  ``gross_profit`` sums
    price times quantity exactly, as decimals, over lines whose price text
    reads as a number; it is NULL for a day without a priced line.  Lines
    without a time form one row with a NULL date, ordered last.
    """
    return daily_rows(daily_aggregate(clean, time_col)).orderBy(F.col("invoice_date").desc_nulls_last())


def tag_colors(clean: DataFrame, palette: Sequence[str] = PRODUCT_COLORS) -> DataFrame:
    """Invoice number, stock code and description with the description's colour tag."""
    return clean.select(
        "InvoiceNo", "StockCode", "Description",
        color_tag("Description", palette).alias("product_color"),
    )


def country_color_totals(clean: DataFrame, palette: Sequence[str] = PRODUCT_COLORS) -> DataFrame:
    """Units and summed unit prices per country and product colour.

    ``total_price`` adds unit prices without weighting by quantity, and
    ``avg_spent (dollars)`` divides it by the units, NULL when they net to 0.
    """
    tagged = clean.select(
        "Country", "Quantity",
        parse_price("UnitPrice").alias("price"),
        color_tag("Description", palette).alias("product_color"),
    )
    totals = tagged.groupBy("Country", "product_color").agg(
        F.sum("Quantity").cast("bigint").alias("total_quantity"),
        F.sum("price").cast("double").alias("total_price"),
    )
    return totals.withColumn(
        "avg_spent (dollars)",
        F.try_divide(F.col("total_price"), F.col("total_quantity").cast("double")),
    )


def features(clean: DataFrame) -> DataFrame:
    """Six columns of each line for downstream use; the country column is spelt lower case."""
    return clean.select(
        "InvoiceNo", "StockCode", "Quantity", "UnitPrice", "CustomerID",
        F.col("Country").alias("country"),
    )


def newest_first(clean: DataFrame) -> DataFrame:
    """Invoice number and stock code of every line, newest invoice day first.

    Invoice number and stock code break ties inside a day, and a per-row id
    breaks the remaining ties, so the range partitioner of the global sort
    can split a busy day, or a flood of identical lines, over many tasks.
    The id comes from the scan (partition and position), so a retried task
    reproduces it.
    """
    keyed = clean.select(*DATE_PARTS, "InvoiceNo", "StockCode", F.monotonically_increasing_id().alias("row_id"))
    ordered = keyed.orderBy(
        *[F.col(c).desc_nulls_last() for c in DATE_PARTS],
        F.col("InvoiceNo").asc_nulls_first(),
        F.col("StockCode").asc_nulls_first(),
        F.col("row_id"),
    )
    return ordered.drop("row_id")


# Tie-break order after the quantity for the largest-quantity report.
TOP_LINE_TIEBREAK = ("InvoiceNo", "StockCode", "InvoiceDate", "CustomerID", "UnitPrice", "Description", "Country")


def top_quantity(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lines with the largest quantity, with a complete tie-break.

    Planned as a per-task top-k followed by one merge, so no global sort.
    """
    cols = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    return (
        clean.select(*cols)
        .orderBy(F.col("Quantity").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in TOP_LINE_TIEBREAK])
        .limit(k)
    )
