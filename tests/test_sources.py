"""Landed CSV files and CSV lines: fixed schema, strict fields, quarantine of bad lines.

The invoice lines written here are made up for the tests, including the malformed ones.
"""

from __future__ import annotations

import datetime as dt
import os

from salesmatch.functions.records import json_fields
from salesmatch.operators.landed_lines import split_bad_lines
from salesmatch.sources.csv_files import read_invoice_csv

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
LINES = [
    "536365,85123A,WHITE HANGING HEART,6,2021-07-05 09:05:00,2.55,17850,United Kingdom",
    'C536379,D,"Discount, staff",-1,2021-07-05 09:41,27.50,14527.0,United Kingdom',
    "536380,22,RED MUG,6.0,7/5/2021 9:05,n/a,17850.0, France ",
    "536381,23,BLUE,4,2021-07-05T10:00:00,,,",
    "536382,24,TOO FEW",
    "536383,25,TOO,1,2021-07-05 10:00:00,1.00,1,UK,extra",
    "",
    "A536384,26,CUP,2,2021-07-05 10:00:00 ,1.00,17 850,UK",
]


def land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER] + lines) + "\n")


def test_read_invoice_csv(spark, scratch_dir):
    land(scratch_dir, "batch-1.csv", LINES)
    land(os.path.join(scratch_dir, "nested"), "batch-2.csv", LINES[:1])
    rows = sorted(read_invoice_csv(spark, scratch_dir).collect(), key=lambda r: (r.StockCode, r.InvoiceNo or 0))
    assert len(rows) == 8
    first = [r for r in rows if r.StockCode == "85123A"]
    assert len(first) == 2 and first[0].InvoiceDate == dt.datetime(2021, 7, 5, 9, 5) and first[0].CustomerID == 17850.0
    d = next(r for r in rows if r.StockCode == "D")
    assert d.InvoiceNo is None and d.Description == "Discount, staff" and d.Quantity == -1
    assert d.InvoiceDate == dt.datetime(2021, 7, 5, 9, 41) and d.CustomerID == 14527.0
    mug = next(r for r in rows if r.StockCode == "22")
    assert mug.Quantity is None and mug.InvoiceDate is None and mug.UnitPrice == "n/a" and mug.Country == " France "
    blue = next(r for r in rows if r.StockCode == "23")
    assert blue.InvoiceDate == dt.datetime(2021, 7, 5, 10, 0) and blue.UnitPrice is None and blue.Country is None
    few = next(r for r in rows if r.StockCode == "24")
    assert few.Description == "TOO FEW" and few.Quantity is None
    extra = next(r for r in rows if r.StockCode == "25")
    assert extra.Country == "UK"
    cup = next(r for r in rows if r.StockCode == "26")
    assert cup.InvoiceNo is None and cup.InvoiceDate is None and cup.CustomerID is None


def test_read_invoice_csv_with_pattern(spark, scratch_dir):
    land(scratch_dir, "batch-1.csv", LINES)
    rows = {r.StockCode: r.InvoiceDate for r in read_invoice_csv(spark, scratch_dir, "M/d/yyyy H:mm").collect()}
    assert rows["22"] == dt.datetime(2021, 7, 5, 9, 5)
    assert rows["85123A"] is None


def test_bad_lines_are_split_from_good(spark):
    lines = [("f1", i + 1, t) for i, t in enumerate([HEADER] + LINES)] + [("f2", 1, HEADER), ("f2", 2, LINES[0])]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    good, bad = split_bad_lines(df)
    bad_nos = sorted((r.file_name, r.line_no) for r in bad.collect())
    # C536379 and A536384 are unreadable numbers, 6.0 and 7/5/2021 are unreadable, then 3 and 9 fields.
    assert bad_nos == [("f1", 3), ("f1", 4), ("f1", 6), ("f1", 7), ("f1", 9)]
    assert sorted((r.file_name, r.line_no) for r in good.collect()) == [("f1", 2), ("f1", 5), ("f2", 2)]


def test_lines_and_files_parse_alike(spark, scratch_dir):
    land(scratch_dir, "batch-1.csv", LINES)
    lines = [("f1", i + 1, t) for i, t in enumerate([HEADER] + LINES)]
    from salesmatch.operators.landed_lines import parse_lines

    parsed = parse_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    from_lines = parsed.drop("file_name", "line_no", "line", "bad")
    assert from_lines.exceptAll(read_invoice_csv(spark, scratch_dir)).count() == 0
    assert read_invoice_csv(spark, scratch_dir).exceptAll(from_lines).count() == 0


def test_strict_number_parsers(spark):
    from salesmatch.functions.parse import strict_double, strict_int, strict_long

    texts = ["12", "+12", "-0", " 12", "12 ", "6.0", "9999999999", "99999999999999999999", "1e3", ".5", "NaN", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.i, r.l, r.d) for r in df.select("t", strict_int("t").alias("i"), strict_long("t").alias("l"),
                                                    strict_double("t").alias("d")).collect()}
    assert got["12"] == (12, 12, 12.0) and got["+12"] == (12, 12, 12.0) and got["-0"] == (0, 0, 0.0)
    assert got[" 12"] == (None, None, None) and got["12 "] == (None, None, None)
    assert got["6.0"] == (None, None, 6.0)
    assert got["9999999999"] == (None, 9999999999, 9999999999.0)
    assert got["99999999999999999999"][:2] == (None, None)
    assert got["1e3"] == (None, None, 1000.0) and got[".5"] == (None, None, 0.5)
    assert got["NaN"] == (None, None, None) and got[""] == (None, None, None) and got[None] == (None, None, None)


def test_the_first_line_of_every_file_is_its_header_and_no_other(spark, scratch_dir):
    # Made-up invoice files: one with other header names, one with a later line like a header.
    names = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    files = {"a.csv": ["No,Code,Text,Units,Time,Price,Customer,Land", "1,A,x,1,,1,1,UK"], "b.csv": [names, "2,B,x,1,,1,1,UK", names, "", "3,C"], "c.csv": [names]}
    for name, lines in files.items():
        with open(os.path.join(scratch_dir, name), "w") as out:
            out.write("\n".join(lines))
    codes = sorted(r["StockCode"] for r in read_invoice_csv(spark, scratch_dir).collect())
    assert codes == ["A", "B", "C", "StockCode"]


def test_json_with_anything_after_its_closing_brace_does_not_parse(spark):
    texts = ['{"a":"x"}', ' {"a":"x"} ', '{"a":"x"}] tail', '{"a":"x"}} tail', '{"a":"x"} {"a":"y"}', '{"a":"x"}, {"a":"y"}', '{"a":"x"}] {}', '{"a":"x}]"}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_fields("t", "a string")["a"].alias("a")).collect()
    assert [r["a"] for r in rows] == ["x", "x", None, None, None, None, None, "x}]"]
