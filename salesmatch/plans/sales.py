"""Sales jobs: store the cleaned invoice table, run the reports, run the nightly batch.

Jobs communicate through the stored cleaned table.  It is partitioned by
invoice year, month and day (so a report on a month reads only that
month's folders) and bucketed on Country.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.operators.cleaning import clean_invoice_lines
from salesmatch.operators.ranking import rank_lines
from salesmatch.operators.sales import country_color_totals, daily_totals, features
from salesmatch.functions.dates import render_time
from salesmatch.schemas import DATE_PARTS
from salesmatch.sources.csv_files import read_invoice_csv
from salesmatch.sources.writers import save_bucketed_table, write_jdbc, write_json_partitioned

CLEAN_TABLE_BUCKETS = 5
RANKING_TABLE_BUCKETS = 2


def store_clean_table(clean: DataFrame, name: str, path: str) -> DataFrame:
    """Overwrite the cleaned table: Parquet, one folder per invoice day, 5 buckets on Country.

    Lines without a time go to the default NULL date folder.  Returns the
    stored table as read back through the catalog.
    """
    save_bucketed_table(
        clean, name, path,
        partition_cols=DATE_PARTS, bucket_cols=["Country"], buckets=CLEAN_TABLE_BUCKETS,
    )
    return clean.sparkSession.table(name)


def month_daily_totals(spark: SparkSession, table: str, year: int, month: int) -> DataFrame:
    """Daily totals of one month from the stored cleaned table.

    The filter on the partition columns is resolved against the catalog's
    partition list, so only that month's day folders are listed and read.
    """
    stored = spark.table(table)
    return daily_totals(stored.where((F.col("invoiceYear") == year) & (F.col("invoiceMonth") == month)))


def read_stored_for_reports(spark: SparkSession, path: str) -> DataFrame:
    """The stored cleaned table read by path, for reports that scan all of it.

    Read through the catalog, a table with 5 buckets is scanned in exactly
    5 tasks whenever an aggregation groups by the bucket column, whatever
    the table's size.  Read by path, the scan splits by file size and the
    aggregation pre-aggregates before its shuffle.
    """
    return spark.read.parquet(path)


def customer_ranking(clean: DataFrame) -> DataFrame:
    """Each line's rank by quantity within its customer, with and without gaps, and the customer maximum.

    Lines without a customer carry 0.0 after cleaning and rank as one
    customer; to leave them out, drop NULL customers before cleaning.
    """
    ranked = rank_lines(clean, "CustomerID", "Quantity")
    return ranked.select(
        ranked["CustomerID"].alias("CustomerId"),
        render_time("InvoiceDate").alias("InvoiceDate"),
        "Quantity", "quantityRank", "quantityDenseRank", "maxPurchaseQuantity",
    )


@dataclass
class JdbcTarget:
    """Where daily totals are appended: connection URL, table, save mode and properties."""

    url: str
    table: str = "daily_sale"
    mode: str = "append"
    properties: Mapping[str, str] = field(default_factory=dict)


JDBC_CONF_PREFIX = "spark.salesmatch.jdbc."


def jdbc_target_from_conf(spark: SparkSession) -> JdbcTarget | None:
    """The daily-totals database target named in the session configuration, if any.

    Keys under ``spark.salesmatch.jdbc.``: ``url`` (required), ``table``
    (default ``daily_sale``), ``mode`` (default ``append``), and ``user``,
    ``password`` and ``driver``, passed on as connection properties.
    """
    def get(key: str, default: str | None = None) -> str | None:
        return spark.conf.get(JDBC_CONF_PREFIX + key, default)

    url = get("url")
    if not url:
        return None
    props = {k: v for k in ("user", "password", "driver") if (v := get(k))}
    return JdbcTarget(url, get("table", "daily_sale"), get("mode", "append"), props)


@dataclass
class ReportOutputs:
    colour_totals_path: str
    features_path: str
    ranking_table: str
    ranking_path: str
    daily_target: JdbcTarget | None = None


def run_reports(clean: DataFrame, out: ReportOutputs) -> DataFrame:
    """Run the four reports over the stored cleaned table, in order, and return the daily totals.

    * colour totals as JSON, one folder per product colour
    * features as JSON, one folder per country
    * customer ranking as a JSON catalog table in 2 buckets on Quantity
    * daily totals appended to a database table when a target is given
    """
    write_json_partitioned(country_color_totals(clean), out.colour_totals_path, ["product_color"])
    write_json_partitioned(features(clean), out.features_path, ["country"])
    save_bucketed_table(
        customer_ranking(clean), out.ranking_table, out.ranking_path,
        bucket_cols=["Quantity"], buckets=RANKING_TABLE_BUCKETS, fmt="json",
    )
    daily = daily_totals(clean)
    if out.daily_target is not None:
        t = out.daily_target
        write_jdbc(daily, t.url, t.table, t.mode, t.properties)
    return daily


def run_clean_csv_job(spark: SparkSession, landing_path: str, table: str, table_path: str,
                      timestamp_format: str | None = None) -> DataFrame:
    """Read landed invoice CSV files with the fixed schema, clean them and store the cleaned table."""
    lines = read_invoice_csv(spark, landing_path, timestamp_format)
    return store_clean_table(clean_invoice_lines(lines), table, table_path)


def run_nightly_batch(spark: SparkSession, landing_path: str, table: str, table_path: str,
                      out: ReportOutputs) -> DataFrame:
    """Clean the landed files into the stored table, then run every report from the stored table."""
    run_clean_csv_job(spark, landing_path, table, table_path)
    return run_reports(read_stored_for_reports(spark, table_path), out)
