"""Landed CSV lines kept as a table of (file_name, line_no, line).

When files land through a log or a message queue, the lines arrive as
rows rather than as files.  This module parses them with Spark's CSV
parser (``from_csv``) under the same fixed schema and strict typing as
``sources.csv_files``, and splits bad lines from good ones so the bad
ones can be quarantined with their file and line number.

A data line is any line but line 1 of its file (the header) and empty
lines.  A data line is bad when it does not have exactly 8 fields, or
when a non-empty InvoiceNo, Quantity, InvoiceDate or CustomerID field
does not convert to its type.  Empty fields and price texts never make a
line bad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmatch.sources.csv_files import CORRUPT_COLUMN, CSV_OPTIONS, RAW_INVOICE_DDL, type_invoice_fields

CHECKED_FIELDS = ("InvoiceNo", "Quantity", "InvoiceDate", "CustomerID")


def data_lines(lines: DataFrame) -> DataFrame:
    """All lines except each file's header line and empty lines."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def parse_lines(lines: DataFrame, timestamp_format: str | None = None) -> DataFrame:
    """Typed invoice fields of every data line, plus ``file_name``, ``line_no``, ``line`` and ``bad``."""
    raw = data_lines(lines).select(
        "file_name", "line_no", "line", F.from_csv("line", RAW_INVOICE_DDL, CSV_OPTIONS).alias("raw")
    ).select("file_name", "line_no", "line", "raw.*")
    typed = type_invoice_fields(raw, timestamp_format)
    unreadable = [F.col(c).isNotNull() & typed[c].isNull() for c in CHECKED_FIELDS]
    bad = F.col(CORRUPT_COLUMN).isNotNull()
    for u in unreadable:
        bad = bad | u
    return raw.select("file_name", "line_no", "line", *[c.alias(n) for n, c in typed.items()], bad.alias("bad"))


def split_bad_lines(lines: DataFrame, timestamp_format: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(good typed rows, bad lines as file_name, line_no, line)."""
    parsed = parse_lines(lines, timestamp_format)
    good = parsed.where(~F.col("bad")).drop("bad", "line")
    bad = parsed.where(F.col("bad")).select("file_name", "line_no", "line")
    return good, bad
