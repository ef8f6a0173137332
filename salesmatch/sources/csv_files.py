"""Landed invoice CSV files.

Files are read with a fixed schema and no inference.  Every field is read
as text first and then converted by strict rules, so one unreadable field
becomes NULL while the rest of its line survives:

* InvoiceNo and Quantity: an optional sign and digits (``C536379``, ``6.0`` -> NULL)
* CustomerID: a decimal number, with or without ``.0``
* InvoiceDate: ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd HH:mm`` or
  ``yyyy-MM-ddTHH:mm:ss`` as that wall-clock time, or the caller's pattern
* texts are kept as written, spaces included; an empty field is NULL

Fields past the eighth are ignored and missing fields are NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.functions.dates import CSV_TIMESTAMP_FORMATS, parse_timestamp
from salesmatch.functions.parse import strict_double, strict_int, strict_long
from salesmatch.schemas import INVOICE_CSV_COLUMNS

CORRUPT_COLUMN = "_corrupt_record"

# All fields as text, plus the column the parser fills with lines of the wrong field count.
RAW_INVOICE_DDL = ", ".join(f"{c} string" for c in INVOICE_CSV_COLUMNS) + f", {CORRUPT_COLUMN} string"

# A backslash is ordinary text, so the quote itself is named as the escape character.
CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_raw_invoice_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read every non-empty line of the CSV files under ``path`` but each file's first as text fields.

    Spark's CSV file reader would drop lines of only spaces, so lines are read as text.
    A file's first line is the first that its first block gives, whatever it says.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"))
    headers = lines.where("block = 0").groupBy("file").agg(F.min("line").alias("line")).select("line")
    data = lines.join(headers, "line", "left_anti").where("value <> ''")
    return data.select(F.from_csv("value", RAW_INVOICE_DDL, CSV_OPTIONS).alias("raw")).select("raw.*")


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read what ``writers.write_csv`` wrote, every column as text and every value unchanged.

    Spark takes a field for NULL if it equals the text that stands for NULL, so that is a new
    text in every call: a field of nothing is then NULL and two double quotes are an empty string.
    """
    exact = {"header": True, "multiLine": True, "escape": '"', "nullValue": uuid.uuid4().hex, "emptyValue": "",
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    return spark.read.options(**exact).csv(path)


def column_profile(rows: DataFrame) -> DataFrame:
    """Per column of text its ``position``, name, rows, NULLs, empty strings and characters, in one pass over ``rows``."""
    columns = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.count("*").alias("row_count"),
                        F.count_if(F.col(f"`{c}`").isNull()).alias("null_count"), F.count_if(F.col(f"`{c}`") == "").alias("empty_count"),
                        F.coalesce(F.sum(F.length(f"`{c}`")), F.lit(0)).alias("char_count")) for i, c in enumerate(rows.columns, 1)]
    return rows.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def type_invoice_fields(raw: DataFrame, timestamp_format: str | None = None) -> dict:
    """Typed invoice columns from text fields, by the strict rules of this module."""
    patterns = timestamp_format or CSV_TIMESTAMP_FORMATS
    return {
        "InvoiceNo": strict_long("InvoiceNo"),
        "StockCode": F.col("StockCode"),
        "Description": F.col("Description"),
        "Quantity": strict_int("Quantity"),
        "InvoiceDate": parse_timestamp("InvoiceDate", patterns),
        "UnitPrice": F.col("UnitPrice"),
        "CustomerID": strict_double("CustomerID"),
        "Country": F.col("Country"),
    }


def read_invoice_csv(spark: SparkSession, path: str, timestamp_format: str | None = None) -> DataFrame:
    """Typed invoice lines from every landed CSV file under ``path``.

    ``timestamp_format`` replaces the default time layouts with one
    caller-given pattern that the whole field must fit.
    """
    raw = read_raw_invoice_csv(spark, path)
    typed = type_invoice_fields(raw, timestamp_format)
    return raw.select(*[c.alias(n) for n, c in typed.items()])
