"""Hand-built cases for cleaning, daily totals, colour tags and ranking; the invoice lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmatch.operators.cleaning import clean_invoice_lines
from salesmatch.operators.ranking import rank_lines, running_max_by_time
from salesmatch.operators.sales import country_color_totals, daily_totals, tag_colors, top_quantity
from salesmatch.plans.sales import customer_ranking
from salesmatch.queries.sales import invoice_lines_newest_first
from salesmatch.schemas import INVOICE_LINES

T0 = dt.datetime(2021, 7, 5, 9, 5)
T1 = dt.datetime(2021, 7, 6, 0, 0)


def lines(spark, rows):
    full = [tuple(r) + (None,) * (8 - len(r)) for r in rows]
    return spark.createDataFrame(full, INVOICE_LINES)


def test_cleaning_fills_defaults_and_keeps_null_time(spark):
    df = clean_invoice_lines(lines(spark, [(None, None, None, None, None, None, None, None)]))
    row = df.collect()[0]
    assert row.InvoiceNo == 0 and row.Quantity == 0 and row.CustomerID == 0.0
    assert row.StockCode == row.Description == row.UnitPrice == row.Country == "NOVALUE"
    assert row.InvoiceDate is None and row.invoiceYear is None and row.invoiceDay is None


def test_cleaning_keeps_empty_text_and_repeated_rows(spark):
    r = (1, "", " x ", 2, T0, "1.25", 5.0, "UK")
    df = clean_invoice_lines(lines(spark, [r, r]))
    got = df.collect()
    assert len(got) == 2
    assert got[0].StockCode == "" and got[0].Description == " x "
    assert (got[0].invoiceYear, got[0].invoiceMonth, got[0].invoiceDay) == (2021, 7, 5)


def test_line_without_price_counts_units_but_no_revenue(spark):
    df = clean_invoice_lines(lines(spark, [(1, "A", "d", 4, T0, None, 1.0, "UK")]))
    row = daily_totals(df).collect()[0]
    assert row.items_sold == 4 and row.gross_profit is None


@pytest.mark.parametrize("price,revenue", [
    (" 1.25", 5.0), ("2", 8.0), ("N/A", None), ("", None), ("1,25", None), ("-0.5", -2.0), ("0.00", 0.0),
])
def test_price_texts(spark, price, revenue):
    df = clean_invoice_lines(lines(spark, [(1, "A", "d", 4, T0, price, 1.0, "UK")]))
    assert daily_totals(df).collect()[0].gross_profit == revenue


def test_daily_totals_net_returns_and_put_null_day_last(spark):
    df = clean_invoice_lines(lines(spark, [
        (1, "A", "d", 3, T0, "1.10", 1.0, "UK"),
        (2, "A", "d", -1, T0, "1.10", 1.0, "UK"),
        (3, "A", "d", 5, T1, "0.10", 1.0, "UK"),
        (4, "A", "d", 7, None, "1.00", 1.0, "UK"),
    ]))
    got = [tuple(r) for r in daily_totals(df).collect()]
    assert got == [(T1.date(), 5, 0.5), (T0.date(), 2, 2.2), (None, 7, 7.0)]


def test_revenue_is_exact(spark):
    # 0.1 summed ten times is exactly 1 when added as decimals.
    df = clean_invoice_lines(lines(spark, [(i, "A", "d", 1, T0, "0.1", 1.0, "UK") for i in range(10)]))
    assert daily_totals(df).collect()[0].gross_profit == 1.0


@pytest.mark.parametrize("text,colour", [
    ("HUNDRED BLUE", "RED"), ("BLUEBELL", "BLUE"), ("red mug", "NOCOLOR"), ("NOVALUE", "NOCOLOR"),
    ("WHITEWASH GREEN", "WHITE"), ("EVERGREEN", "GREEN"), ("CRÈME BLACK", "BLACK"),
])
def test_colour_tag(spark, text, colour):
    df = clean_invoice_lines(lines(spark, [(1, "A", text, 1, T0, "1", 1.0, "UK")]))
    assert tag_colors(df).collect()[0].product_color == colour


def test_null_description_is_nocolor_once_cleaned(spark):
    df = clean_invoice_lines(lines(spark, [(1, "A", None, 1, T0, "1", 1.0, "UK")]))
    assert tag_colors(df).collect()[0].product_color == "NOCOLOR"


def test_colour_average_is_null_when_units_net_to_zero(spark):
    df = clean_invoice_lines(lines(spark, [(1, "A", "RED", 3, T0, "1", 1.0, "UK"), (2, "A", "RED", -3, T0, "1", 1.0, "UK")]))
    row = country_color_totals(df).collect()[0]
    assert row.total_quantity == 0 and row.total_price == 2.0 and row["avg_spent (dollars)"] is None


def test_ranks_with_ties(spark):
    df = clean_invoice_lines(lines(spark, [
        (1, "A", "d", 9, T0, "1", 7.0, "UK"), (2, "A", "d", 9, T0, "1", 7.0, "UK"), (3, "A", "d", 4, T0, "1", 7.0, "UK"),
    ]))
    got = sorted((r.Quantity, r.quantityRank, r.quantityDenseRank, r.maxPurchaseQuantity)
                 for r in customer_ranking(df).collect())
    assert got == [(4, 3, 2, 9), (9, 1, 1, 9), (9, 1, 1, 9)]


def test_lines_without_customer_rank_as_customer_zero(spark):
    df = clean_invoice_lines(lines(spark, [(1, "A", "d", 2, T0, "1", None, "UK"), (2, "A", "d", 5, T0, "1", None, "UK")]))
    got = sorted((r.CustomerId, r.Quantity, r.quantityRank) for r in customer_ranking(df).collect())
    assert got == [(0.0, 2, 2), (0.0, 5, 1)]


def test_ranking_renders_time_with_unpadded_hour(spark):
    df = clean_invoice_lines(lines(spark, [(1, "A", "d", 2, T0, "1", 1.0, "UK"), (2, "A", "d", 2, None, "1", 1.0, "UK")]))
    assert sorted(r.InvoiceDate or "" for r in customer_ranking(df).collect()) == ["", "07/05/2021 9:05"]


def test_rank_filter_keeps_ties(spark):
    qty = [10, 9, 9, 8, 7]
    df = clean_invoice_lines(lines(spark, [(i, "A", "d", q, T0, "1", 1.0, "UK") for i, q in enumerate(qty)]))
    got = sorted(r.Quantity for r in rank_lines(df, max_rank=3).collect())
    assert got == [9, 9, 10]


def test_ranks_equal_window_functions_on_skewed_customer(spark):
    # One customer holds most lines; the count-and-join ranking must equal Spark's window ranks.
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [(i, "A", "d", (i * 7) % 13, T0, "1", 1.0 if i % 4 else float(i % 3), "UK") for i in range(400)]
    df = clean_invoice_lines(lines(spark, rows))
    w = Window.partitionBy("CustomerID").orderBy(F.col("Quantity").desc())
    want = sorted(tuple(r) for r in df.select(
        "InvoiceNo", F.rank().over(w), F.dense_rank().over(w), F.max("Quantity").over(Window.partitionBy("CustomerID"))
    ).collect())
    got = sorted(tuple(r) for r in rank_lines(df).select(
        "InvoiceNo", "quantityRank", "quantityDenseRank", "maxPurchaseQuantity").collect())
    assert got == want


def test_running_max_by_time(spark):
    t = [dt.datetime(2021, 1, 1, 10), dt.datetime(2021, 1, 1, 11), dt.datetime(2021, 1, 2, 9)]
    df = clean_invoice_lines(lines(spark, [
        (1, "A", "d", 5, t[0], "1", 1.0, "UK"),
        (2, "A", "d", 3, t[1], "1", 1.0, "UK"),
        (3, "A", "d", 8, t[1], "1", 1.0, "UK"),
        (4, "A", "d", 2, t[2], "1", 1.0, "UK"),
        (5, "A", "d", 6, None, "1", 1.0, "UK"),
        (6, "A", "d", 1, None, "1", 1.0, "UK"),
        (7, "A", "d", 4, t[0], "1", 2.0, "UK"),
    ]))
    got = sorted((r.InvoiceNo, r.runningMaxQuantity) for r in running_max_by_time(df).collect())
    assert got == [(1, 6), (2, 8), (3, 8), (4, 8), (5, 6), (6, 6), (7, 4)]


def test_top_quantity_breaks_ties_completely(spark):
    rows = [(i % 3, "B" if i % 2 else "A", "d", 10 if i < 4 else i, T0, "1", 1.0, "UK") for i in range(8)]
    df = clean_invoice_lines(lines(spark, rows))
    got = [(r.Quantity, r.InvoiceNo, r.StockCode) for r in top_quantity(df, 5).collect()]
    assert got == [(10, 0, "A"), (10, 0, "B"), (10, 1, "B"), (10, 2, "A"), (7, 1, "B")]


def test_ranking_time_ignores_session_zone(spark):
    # 2021-03-28 01:30 does not exist in London; a time without a zone must still render as written.
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = clean_invoice_lines(lines(spark, [(1, "A", "d", 2, dt.datetime(2021, 3, 28, 1, 30), "1", 1.0, "UK")]))
        assert customer_ranking(df).collect()[0].InvoiceDate == "03/28/2021 1:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_newest_first_spreads_identical_lines_over_tasks(spark):
    from salesmatch.operators.sales import newest_first

    # A third of the lines are one repeated line; the others are spread over two days.
    same = (1, "A", "d", 1, T0, "1", 1.0, "UK")
    rows = [same] * 300 + [(i, "B", "d", 1, T1 if i % 2 else T0, "1", 1.0, "UK") for i in range(600)]
    df = newest_first(clean_invoice_lines(lines(spark, rows)).repartition(6))
    # Small inputs are coalesced into one task at run time; look at the range partitioning itself.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = df.rdd.glom().map(len).collect()
        got = [(r.invoiceDay, r.InvoiceNo) for r in df.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 900 and max(sizes) < 300
    assert got == sorted(got, key=lambda x: (-x[0], x[1]))


def test_colour_palette_is_a_parameter(spark):
    df = clean_invoice_lines(lines(spark, [(1, "A", "SPRING PINK AND RED", 1, T0, "1", 1.0, "UK"),
                                           (2, "A", "PINKISH", 1, T0, "1", 1.0, "UK"),
                                           (3, "A", "BLACK", 1, T0, "1", 1.0, "UK")]))
    got = sorted((r.InvoiceNo, r.product_color) for r in tag_colors(df, ("RED", "PINK")).collect())
    assert got == [(1, "PINK"), (2, "PINK"), (3, "NOCOLOR")]


def test_newest_first_puts_lines_without_a_date_last(spark, odd_dir):
    rows = invoice_lines_newest_first(spark, odd_dir).select("invoiceYear", "invoiceMonth", "invoiceDay").collect()
    days = [tuple(r) for r in rows]
    dated = [d for d in days if d[0] is not None]
    assert 0 < len(dated) < len(days)
    assert days == sorted(dated, reverse=True) + [(None, None, None)] * (len(days) - len(dated))
