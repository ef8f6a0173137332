"""Writers: CSV, JSON, Parquet, bucketed catalog tables and JDBC.

Partitioned writes are preceded by a rebalance on the partition columns:
each output folder then gets a few files of the advisory size, and
adaptive execution splits a folder that holds a large share of the rows
over several tasks.  A plain ``coalesce(n)`` would instead shrink the
whole upstream stage to ``n`` tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balance_for_write(df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Group rows by output folder into evenly sized tasks before a write."""
    return df.hint("rebalance", *partition_cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", keep_spaces: bool = True) -> None:
    """Write headed CSV.  Leading and trailing spaces of values are kept by default.

    NULL is written as nothing and an empty string as two double quotes; a quote inside a value is doubled.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", not keep_spaces)
        .option("ignoreTrailingWhiteSpace", not keep_spaces)
        .csv(path)
    )


def write_json_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "overwrite") -> None:
    """Write JSON lines in one folder per value of the partition columns."""
    balance_for_write(df, partition_cols).write.mode(mode).partitionBy(*partition_cols).json(path)


def write_parquet_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "overwrite") -> None:
    """Write Parquet in one folder per value pair; NULL and '' go to the default NULL folder."""
    balance_for_write(df, partition_cols).write.mode(mode).partitionBy(*partition_cols).parquet(path)


def save_bucketed_table(df: DataFrame, name: str, path: str, *, bucket_cols: Sequence[str], buckets: int,
                        partition_cols: Sequence[str] = (), fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Save a catalog table at ``path``, optionally partitioned, bucketed on ``bucket_cols``.

    Later readers that open it with ``spark.table`` get the bucketing, so
    joins and aggregations on the bucket columns need no shuffle.  Rows are
    dealt to tasks by folder and bucket, so a task fills whole bucket files.
    JSON files are compressed with gzip, as they repeat every column name in every row.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.hash(*bucket_cols), F.lit(buckets)))
    dealt = balance_for_write(dealt, [*partition_cols, "_bucket"]).drop("_bucket")
    writer = dealt.write.format(fmt).mode(mode).option("path", path)
    if fmt == "json":
        writer = writer.option("compression", "gzip")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.bucketBy(buckets, *bucket_cols).saveAsTable(name)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: Mapping[str, str] | None = None) -> None:
    """Write rows to a database table over JDBC.

    The connection (URL, user, password, driver class) and the save mode
    come from the caller.  ``append`` adds the rows again on a rerun; use
    an idempotent load such as ``operators.upsert`` where that matters.
    """
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
