"""Cleaning of typed invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from salesmatch.functions.dates import date_parts

# Defaults written into missing values by cleaning.
NUMBER_DEFAULT = 0
TEXT_DEFAULT = "NOVALUE"


def fill_defaults(df: DataFrame, number: int = NUMBER_DEFAULT, text: str = TEXT_DEFAULT) -> DataFrame:
    """Fill NULL numbers with ``number`` and NULL texts with ``text``; other types stay NULL, and NaN stays NaN."""
    defaults = {f.name: F.lit(text) if isinstance(f.dataType, StringType) else F.lit(number).cast(f.dataType)
                for f in df.schema if isinstance(f.dataType, (StringType, NumericType))}
    return df.withColumns({name: F.coalesce(df[name], default) for name, default in defaults.items()})


def clean_invoice_lines(lines: DataFrame, time_col: str = "InvoiceDate") -> DataFrame:
    """Fill defaults and add ``invoiceYear``, ``invoiceMonth`` and ``invoiceDay``.

    Every row is kept, repeated rows included.  Timestamps are not filled,
    so a line without a time has NULL date parts.  Text is not trimmed or
    re-cased and prices are not parsed here.
    """
    return fill_defaults(lines).withColumns(date_parts(time_col))
