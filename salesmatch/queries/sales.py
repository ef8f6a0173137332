"""Named sales queries over a folder of Parquet tables.

Each query takes ``(spark, folder)``, where ``folder`` holds
``invoice_lines.parquet``, and returns a DataFrame.  Queries that store
tables write them under the session's shared work folder.

Beside each query is DuckDB SQL that states the same result over the
same tables (registered as views under their table names); the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage, unique_name, work_folder
from salesmatch.operators.cleaning import clean_invoice_lines
from salesmatch.operators.ranking import rank_lines, running_max_by_time
from salesmatch.operators.upsert import merge_by_key
from salesmatch.operators.sales import (
    country_color_totals,
    daily_totals,
    features,
    newest_first,
    tag_colors,
    top_quantity,
)
from salesmatch.plans.sales import customer_ranking, jdbc_target_from_conf, month_daily_totals, store_clean_table
from salesmatch.sources.tables import read_table, stream_source
from salesmatch.sources.writers import save_bucketed_table, write_jdbc, write_json_partitioned
from salesmatch.streaming.daily import run_daily_totals_stream

# ---------------------------------------------------------------- DuckDB statements

CLEAN_INVOICE_LINES_SQL = """
SELECT coalesce(InvoiceNo, 0) AS InvoiceNo,
       coalesce(StockCode, 'NOVALUE') AS StockCode,
       coalesce(Description, 'NOVALUE') AS Description,
       coalesce(Quantity, 0) AS Quantity,
       InvoiceDate,
       coalesce(UnitPrice, 'NOVALUE') AS UnitPrice,
       coalesce(CustomerID, 0.0) AS CustomerID,
       coalesce(Country, 'NOVALUE') AS Country,
       CAST(year(InvoiceDate) AS INTEGER) AS invoiceYear,
       CAST(month(InvoiceDate) AS INTEGER) AS invoiceMonth,
       CAST(day(InvoiceDate) AS INTEGER) AS invoiceDay
FROM invoice_lines
"""

# Exact price of a line: the trimmed text when it is a plain decimal number.
PRICE_SQL = (
    "CASE WHEN regexp_full_match(trim(UnitPrice), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "THEN CAST(trim(UnitPrice) AS DECIMAL(24,8)) END"
)

DAILY_TOTALS_SQL = f"""
WITH clean AS ({CLEAN_INVOICE_LINES_SQL})
SELECT CAST(InvoiceDate AS DATE) AS invoice_date,
       CAST(sum(Quantity) AS BIGINT) AS items_sold,
       CAST(sum({PRICE_SQL} * Quantity) AS DOUBLE) AS gross_profit
FROM clean
GROUP BY 1
ORDER BY 1 DESC NULLS LAST
"""

NOVEMBER_2021_DAILY_TOTALS_SQL = f"""
WITH clean AS ({CLEAN_INVOICE_LINES_SQL})
SELECT CAST(InvoiceDate AS DATE) AS invoice_date,
       CAST(sum(Quantity) AS BIGINT) AS items_sold,
       CAST(sum({PRICE_SQL} * Quantity) AS DOUBLE) AS gross_profit
FROM clean
WHERE invoiceYear = 2021 AND invoiceMonth = 11
GROUP BY 1
ORDER BY 1 DESC NULLS LAST
"""

COUNTRY_COLOR_TOTALS_SQL = f"""
WITH clean AS ({CLEAN_INVOICE_LINES_SQL}),
tagged AS (
  SELECT Country, Quantity, {PRICE_SQL} AS price,
         CASE WHEN regexp_extract(Description, '(BLACK|WHITE|RED|GREEN|BLUE)', 1) = '' THEN 'NOCOLOR'
              ELSE regexp_extract(Description, '(BLACK|WHITE|RED|GREEN|BLUE)', 1) END AS product_color
  FROM clean)
SELECT Country, product_color,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity,
       CAST(sum(price) AS DOUBLE) AS total_price,
       CAST(sum(price) AS DOUBLE) / nullif(CAST(sum(Quantity) AS DOUBLE), 0) AS "avg_spent (dollars)"
FROM tagged
GROUP BY Country, product_color
"""

PRODUCT_COLOR_TAGS_SQL = f"""
WITH clean AS ({CLEAN_INVOICE_LINES_SQL})
SELECT InvoiceNo, StockCode, Description,
       CASE WHEN regexp_extract(Description, '(BLACK|WHITE|RED|GREEN|BLUE)', 1) = '' THEN 'NOCOLOR'
            ELSE regexp_extract(Description, '(BLACK|WHITE|RED|GREEN|BLUE)', 1) END AS product_color
FROM clean
"""

LINE_FEATURES_SQL = f"""
WITH clean AS ({CLEAN_INVOICE_LINES_SQL})
SELECT InvoiceNo, StockCode, Quantity, UnitPrice, CustomerID, Country AS country FROM clean
"""

CUSTOMER_QUANTITY_RANKS_SQL = f"""
WITH clean AS ({CLEAN_INVOICE_LINES_SQL})
SELECT CustomerID AS CustomerId,
       strftime(InvoiceDate, '%m/%d/%Y %-H:%M') AS InvoiceDate,
       Quantity,
       CAST(rank() OVER w AS INTEGER) AS quantityRank,
       CAST(dense_rank() OVER w AS INTEGER) AS quantityDenseRank,
       max(Quantity) OVER (PARTITION BY CustomerID) AS maxPurchaseQuantity
FROM clean
WINDOW w AS (PARTITION BY CustomerID ORDER BY Quantity DESC)
"""

KNOWN_CUSTOMER_QUANTITY_RANKS_SQL = CUSTOMER_QUANTITY_RANKS_SQL.replace(
    "FROM invoice_lines", "FROM invoice_lines WHERE CustomerID IS NOT NULL"
)

CUSTOMER_TOP_THREE_LINES_SQL = f"""
WITH clean AS ({CLEAN_INVOICE_LINES_SQL}),
ranked AS (
  SELECT CustomerID, InvoiceNo, StockCode, Quantity,
         CAST(rank() OVER (PARTITION BY CustomerID ORDER BY Quantity DESC) AS INTEGER) AS quantityRank
  FROM clean)
SELECT * FROM ranked WHERE quantityRank <= 3
"""

CUSTOMER_RUNNING_MAX_SQL = f"""
WITH clean AS ({CLEAN_INVOICE_LINES_SQL})
SELECT CustomerID, InvoiceDate, Quantity,
       max(Quantity) OVER (PARTITION BY CustomerID ORDER BY InvoiceDate ASC NULLS FIRST
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runningMaxQuantity
FROM clean
"""

LINES_NEWEST_FIRST_SQL = f"""
WITH clean AS ({CLEAN_INVOICE_LINES_SQL})
SELECT invoiceYear, invoiceMonth, invoiceDay, InvoiceNo, StockCode FROM clean
ORDER BY invoiceYear DESC NULLS LAST, invoiceMonth DESC NULLS LAST, invoiceDay DESC NULLS LAST
"""

TOP_FIVE_QUANTITY_LINES_SQL = f"""
WITH clean AS ({CLEAN_INVOICE_LINES_SQL})
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM clean
ORDER BY Quantity DESC, InvoiceNo ASC NULLS FIRST, StockCode ASC NULLS FIRST, InvoiceDate ASC NULLS FIRST,
         CustomerID ASC NULLS FIRST, UnitPrice ASC NULLS FIRST, Description ASC NULLS FIRST, Country ASC NULLS FIRST
LIMIT 5
"""

# ---------------------------------------------------------------- queries


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_invoice_lines(read_table(spark, folder, "invoice_lines"))


def sales_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned invoice lines, stored as the date-partitioned table bucketed on Country."""
    path = work_folder(spark, "retail_cleaned")
    return store_clean_table(_clean(spark, folder), "retail_cleaned", path)


def sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and revenue per invoice day, newest first.

    When the session names a database target (``spark.salesmatch.jdbc.url``
    and friends), the rows are also written there, appending by default.
    """
    daily = daily_totals(_clean(spark, folder))
    target = jdbc_target_from_conf(spark)
    if target is not None:
        write_jdbc(daily, target.url, target.table, target.mode, target.properties)
    return daily


def sales_daily_for_month(spark: SparkSession, folder: str, year: int = 2021, month: int = 11) -> DataFrame:
    """Daily totals of one month, read from the stored date-partitioned table.

    The query first stores the cleaned lines so that it stands alone; a
    scheduled report reads the table the nightly batch stores with
    ``plans.sales.month_daily_totals`` directly.
    """
    store_clean_table(_clean(spark, folder), "retail_cleaned_by_day", work_folder(spark, "retail_cleaned_by_day"))
    return month_daily_totals(spark, "retail_cleaned_by_day", year, month)


def sales_by_country_color(spark: SparkSession, folder: str) -> DataFrame:
    """Units, summed unit prices and their ratio per country and product colour, also written as JSON per colour."""
    rows = cut_lineage(country_color_totals(_clean(spark, folder)), "color_totals_rows")
    write_json_partitioned(rows, work_folder(spark, "color_totals"), ["product_color"])
    return rows


def product_color_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned line with the first palette colour its description contains."""
    return tag_colors(_clean(spark, folder))


def sales_features(spark: SparkSession, folder: str) -> DataFrame:
    """Six columns of each cleaned line, also written as JSON partitioned by country."""
    rows = cut_lineage(features(_clean(spark, folder)), "retail_features_rows")
    write_json_partitioned(rows, work_folder(spark, "retail_features"), ["country"])
    return rows


def sales_customer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Each line ranked by quantity within its customer, saved as a JSON table in 2 buckets on Quantity."""
    ranking = customer_ranking(_clean(spark, folder))
    name = "customer_quantity_ranking"
    save_bucketed_table(ranking, name, work_folder(spark, name), bucket_cols=["Quantity"], buckets=2, fmt="json")
    return spark.table(name)


def sales_customer_ranking_known(spark: SparkSession, folder: str) -> DataFrame:
    """The customer ranking without lines that have no customer."""
    lines = read_table(spark, folder, "invoice_lines").where(F.col("CustomerID").isNotNull())
    return customer_ranking(clean_invoice_lines(lines))


def customer_best_three_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's lines ranked in the top three by quantity, ties included."""
    ranked = rank_lines(_clean(spark, folder), "CustomerID", "Quantity", max_rank=3)
    return ranked.select("CustomerID", "InvoiceNo", "StockCode", "Quantity", "quantityRank")


def customer_running_max_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with the customer's largest quantity so far in time."""
    clean = _clean(spark, folder).select("CustomerID", "InvoiceDate", "Quantity")
    return running_max_by_time(clean).select("CustomerID", "InvoiceDate", "Quantity", "runningMaxQuantity")


def invoice_lines_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice number and stock code of every line, by invoice day, newest first."""
    return newest_first(_clean(spark, folder))


def top_quantity_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The five lines with the largest quantity."""
    return top_quantity(_clean(spark, folder), 5)


def sales_daily_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Daily totals merged by day into ``table``; reruns leave one row per day.

    Days that the table has and this input lacks stay as they were.  Without a
    name, a new table is made.
    """
    table = table or unique_name("daily_sale")
    root = work_folder(spark, table)
    merged = merge_by_key(daily_totals(_clean(spark, folder)), table, root, ["invoice_date"])
    return merged.orderBy(F.col("invoice_date").desc_nulls_last())


def sales_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals kept up to date by a stream that reads the invoice lines as they arrive."""
    table = unique_name("daily_sale_stream")
    root = work_folder(spark, table)
    source, file_glob = stream_source(spark, folder, "invoice_lines")
    result = run_daily_totals_stream(spark, source, table, f"{root}/table", f"{root}/checkpoint", file_glob=file_glob)
    return result.orderBy(F.col("invoice_date").desc_nulls_last())
