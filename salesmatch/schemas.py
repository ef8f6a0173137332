"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Typed invoice lines as stored in Parquet (wall-clock times without a zone).
INVOICE_LINES = T.StructType(
    [
        T.StructField("InvoiceNo", T.LongType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.StringType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
    ]
)

# Column order of a landed invoice CSV file.
INVOICE_CSV_COLUMNS = [f.name for f in INVOICE_LINES.fields]

# Typed invoice lines read from CSV files: the same fields, with a session timestamp.
INVOICE_CSV = T.StructType(
    [
        T.StructField(f.name, T.TimestampType() if f.name == "InvoiceDate" else f.dataType)
        for f in INVOICE_LINES.fields
    ]
)

# Date parts added by cleaning.
DATE_PARTS = ["invoiceYear", "invoiceMonth", "invoiceDay"]

# Person records of both feeds; name and address hold JSON text.
PERSON_RECORDS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["id", "phone_number", "name", "address", "email"]]
)

NAME_JSON = "first_name string, last_name string"
ADDRESS_JSON = "address1 string, city string, state string, zip string"

USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("section", T.StringType()),
    ]
)

DAILY_SALES = T.StructType(
    [
        T.StructField("invoice_date", T.DateType()),
        T.StructField("items_sold", T.LongType()),
        T.StructField("gross_profit", T.DoubleType()),
    ]
)

MATCH_PAIRS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["omni_id", "partner_id", "match_type"]]
)
