"""Named queries over landed invoice CSV lines (``invoice_csv.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmatch.config import work_folder
from salesmatch.operators.landed_lines import split_bad_lines
from salesmatch.sources.tables import read_table

# ---------------------------------------------------------------- DuckDB statements

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Default time layouts: the whole field must have the layout, with two-digit fields.
DEFAULT_TIME_SQL = (
    "CASE WHEN regexp_full_match(f5, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(f5, '%Y-%m-%d %H:%M:%S') "
    "WHEN regexp_full_match(f5, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(f5, '%Y-%m-%d %H:%M') "
    "WHEN regexp_full_match(f5, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(f5, '%Y-%m-%dT%H:%M:%S') END"
)


def typed_lines_sql(time_sql: str = DEFAULT_TIME_SQL) -> str:
    """Every data line of ``invoice_csv`` with its field count and typed fields.

    Fields are split at commas outside double quotes (a quoted field holds
    no double quote), surrounding quotes are removed and empty fields are NULL.
    """
    fields = ", ".join(f"nullif(v[{i}], '') AS f{i}" for i in range(1, 9))
    return f"""
WITH data AS (
  SELECT file_name, line_no, line, regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) AS raw
  FROM invoice_csv WHERE line_no > 1 AND line <> ''),
unquoted AS (
  SELECT file_name, line_no, line, len(raw) AS n_fields,
         list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"' THEN x[2:-2] ELSE x END) AS v
  FROM data),
t AS (SELECT file_name, line_no, line, n_fields, {fields} FROM unquoted)
SELECT file_name, line_no, line, n_fields, f1, f4, f5, f7,
       CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS InvoiceNo,
       f2 AS StockCode,
       f3 AS Description,
       CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS INTEGER) END AS Quantity,
       {time_sql} AS InvoiceDate,
       f6 AS UnitPrice,
       CASE WHEN regexp_full_match(f7, '{_NUMBER}') THEN TRY_CAST(f7 AS DOUBLE) END AS CustomerID,
       f8 AS Country
FROM t
"""


BAD_INVOICE_CSV_LINES_SQL = f"""
SELECT file_name, line_no, line FROM ({typed_lines_sql()})
WHERE n_fields <> 8
   OR (f1 IS NOT NULL AND InvoiceNo IS NULL) OR (f4 IS NOT NULL AND Quantity IS NULL)
   OR (f5 IS NOT NULL AND InvoiceDate IS NULL) OR (f7 IS NOT NULL AND CustomerID IS NULL)
"""

# ---------------------------------------------------------------- queries


def invoice_csv_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines with missing, extra or unreadable fields, written to a quarantine folder.

    The good lines are passed on as typed rows (with their file name and
    line number) to a staging folder; the bad ones keep their file name,
    line number and text.  Returns the quarantined lines as read back.
    """
    lines = read_table(spark, folder, "invoice_csv")
    good, bad = split_bad_lines(lines)
    good.write.mode("overwrite").parquet(work_folder(spark, "invoice_typed"))
    quarantine = work_folder(spark, "invoice_quarantine")
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)
