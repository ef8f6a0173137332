"""Values that are easily misread: NaN, line breaks after numbers, loose JSON, backslashes and lines of spaces."""

from __future__ import annotations

import math
from types import SimpleNamespace

import pytest

from salesmatch.config import shared_root
from salesmatch.functions.parse import strict_int
from salesmatch.functions.records import json_fields
from salesmatch.functions.text import parse_price
from salesmatch.operators.cleaning import fill_defaults
from salesmatch.operators.landed_lines import parse_lines
from salesmatch.queries.sales import sales_daily_upsert
from salesmatch.sources.csv_files import read_invoice_csv


def test_nan_is_not_missing(spark):
    filled = fill_defaults(spark.createDataFrame([(math.nan, None), (None, "x")], "n double, t string")).collect()
    assert math.isnan(filled[0].n) and filled[0].t == "NOVALUE" and filled[1] == (0.0, "x")


def test_line_break_after_a_number(spark):
    row = spark.createDataFrame([("1.25\n", "7\n", "1.25")], "a string, b string, c string").select(
        parse_price("a"), strict_int("b"), parse_price("c")).first()
    assert row[0] is None and row[1] is None and float(row[2]) == 1.25


def test_loose_json_does_not_parse(spark):
    # Invented records; only the first two are JSON objects.
    texts = ['{"city": "Ulm"}', ' {"city":"Ulm","x":[1]} ', "{'city': 'Ulm'}", '{"city":"Ulm"} left', '{"city":"Ulm"', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(json_fields("t", "city string").alias("j")).select("j.city")
    assert [r.city for r in df.collect()] == ["Ulm", "Ulm", None, None, None, None]


def test_backslashes_and_lines_of_spaces(spark, tmp_path):
    # Made-up lines: a backslash before a closing quote, and a line of spaces.
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    lines = [header, '1,A,"x\\",2,2021-01-01 10:00:00,1.5,7,France', "   ", "", "2,B,y,3,2021-01-01 10:00:00,1.5,7,Spain"]
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    from_files = sorted(map(str, read_invoice_csv(spark, str(tmp_path)).collect()))
    rows = [(name, i + 1, line) for name in ("a", "b") for i, line in enumerate(lines)]
    parsed = parse_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    assert from_files == sorted(map(str, parsed.drop("file_name", "line_no", "line", "bad").collect())) and len(from_files) == 6
    assert any("Description='x\\\\'" in r and "Quantity=2" in r for r in from_files)


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getConf=lambda: {}, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default)))


def test_upsert_into_a_named_table(spark, tmp_path):
    def store(folder: str, rows: list) -> str:
        lines = spark.createDataFrame(rows, "InvoiceNo bigint, StockCode string, Description string, Quantity int, day string, "
                                            "UnitPrice string, CustomerID double, Country string")
        lines.selectExpr("* except (day)", "cast(day as timestamp_ntz) as InvoiceDate").write.parquet(str(tmp_path / folder / "invoice_lines.parquet"))
        return str(tmp_path / folder)

    first = store("first", [(1, "A", "x", 2, "2021-01-01", "1.5", 1.0, "F"), (2, "A", "x", 5, "2021-01-02", "1", 1.0, "F")])
    second = store("second", [(3, "A", "x", 7, "2021-01-02", "1", 1.0, "F"), (4, "A", "x", 1, "2021-01-03", "2", 1.0, "F")])
    sales_daily_upsert(spark, first, "daily_totals_kept")
    merged = sales_daily_upsert(spark, second, "daily_totals_kept").collect()
    assert [(r.invoice_date.day, r.items_sold) for r in merged] == [(3, 1), (2, 7), (1, 2)]
