"""Demand forecasts, against plain Python and against what was sold afterwards."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from salesmatch.operators.demand import demand_forecast
from salesmatch.schemas import INVOICE_LINES
from salesmatch.sources.tables import read_table

MONDAY = dt.datetime(2021, 3, 1, 9)


def lines(spark, rows):
    """Invoice lines made up for the tests: product, quantity, weeks and days after a Monday."""
    made = [(1, code, None, n, None if week is None else MONDAY + dt.timedelta(weeks=week, days=day), "1.00", None, None) for code, n, week, day in rows]
    return spark.createDataFrame(made, INVOICE_LINES)


def expected(weekly: dict[int, int], coming: int, half_lives, trials, spike) -> tuple[float, float | None]:
    most = spike * statistics.median(weekly.values())
    units = [min(weekly.get(w, 0), most) for w in range(min(weekly), coming)]

    def level(seen, h):
        weights = [0.5 ** ((len(seen) - 1 - i) / h) for i in range(len(seen))]
        return sum(w * u for w, u in zip(weights, seen)) / sum(weights)

    options = []
    for h in half_lives:
        errors = [(units[-t] - level(units[:-t], h)) ** 2 for t in range(1, trials + 1) if t < len(units)]
        options.append((statistics.mean(errors) if errors else 0, -h, level(units, h)))
    error, _, units_ahead = min(options)
    return units_ahead, error ** 0.5 if len(units) > 1 else None


def test_forecasts_equal_plain_python(spark):
    weekly = {"steady": {w: 10 + w % 3 for w in range(20)}, "rising": {w: w * w + 1 for w in range(20)}, "bulk": {3: 4, 9: 5, 12: 90_000, 15: 6},
              "ended": {0: 50, 1: 40}, "new": {19: 7}}
    rows = [(code, n - 1, w, 0) for code, units in weekly.items() for w, n in units.items() if n > 1]
    rows += [(code, 1, w, 6) for code, units in weekly.items() for w in units]
    odd = [("steady", 999, 20, 5), ("steady", -40, 3, 0), ("steady", None, 3, 0), (None, 5, 3, 0), ("steady", 5, None, 0), ("later", 3, 20, 0)]
    found = demand_forecast(lines(spark, rows + odd), weeks=2, half_lives=(2, 8), trials=5, spike=10).collect()
    assert {r["week_start"] for r in found} == {(MONDAY + dt.timedelta(weeks=w)).date() for w in (20, 21)} and len(found) == 2 * len(weekly)
    for r in found:
        units, error = expected(weekly[r["StockCode"]], 20, (2, 8), 5, 10)
        assert r["units"] == pytest.approx(units) and r["typical_error"] == (error if error is None else pytest.approx(error)), r


def test_a_week_that_ends_with_the_data_is_complete(spark):
    sunday = demand_forecast(lines(spark, [("A", 5, 0, 0), ("A", 5, 1, 6)]), weeks=1).collect()
    assert [(r["week_start"], r["units"]) for r in sunday] == [((MONDAY + dt.timedelta(weeks=2)).date(), pytest.approx(5))]
    assert demand_forecast(lines(spark, [])).count() == 0


def test_forecast_beats_the_last_week_and_no_forecast(spark, sf_medium):
    sales = read_table(spark, sf_medium, "invoice_lines")
    start = dt.date(2022, 11, 7)
    known, later = sales.where(F.col("InvoiceDate") < F.lit(start)), sales.where((F.col("InvoiceDate") >= F.lit(start)) & (F.col("Quantity") > 0))

    def per_week(df, first, weeks):
        in_time = df.where((F.col("Quantity") > 0) & (F.to_date("InvoiceDate") >= F.lit(first)) & (F.to_date("InvoiceDate") < F.lit(first + dt.timedelta(weeks=weeks))))
        return {r[0]: r[1] / weeks for r in in_time.groupBy("StockCode").agg(F.sum("Quantity")).collect()}

    forecast = {r["StockCode"]: r["units"] for r in demand_forecast(known, weeks=1).collect()}
    actual, last_week = per_week(later, start, 4), per_week(known, start - dt.timedelta(weeks=1), 1)
    # Products whose sales hold one of the rare bulk orders say nothing about the method.
    usual = [c for c in forecast if max(actual.get(c, 0), last_week.get(c, 0)) < 1_000]

    def error(guess):
        return sum((guess.get(c, 0) - actual.get(c, 0)) ** 2 for c in usual)

    assert len(usual) > 0.9 * len(forecast) and error(forecast) < 0.7 * error(last_week) and error(forecast) < error({})
