"""Readers for Parquet tables and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    """Path of the table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, asked of the Hadoop file system that serves it (local, HDFS, S3)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming the table ``name`` of ``folder``.

    A table stored as a directory of part files is streamed as that
    directory; a table stored as one file is streamed from its folder with
    a filter on its file name.
    """
    path = table_path(folder, name)
    if is_directory(spark, path):
        return path, None
    return folder, path.rsplit("/", 1)[-1]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, uri: str) -> DataFrame:
    """Read Parquet from a path or object-store URI; partition folders become columns."""
    return spark.read.parquet(uri)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name, keeping its bucketing for the planner."""
    return spark.table(name)


def row_count_and_columns(df: DataFrame) -> DataFrame:
    """One row: the number of rows and the column names in table order."""
    names = F.array(*[F.lit(c) for c in df.columns]) if df.columns else F.array().cast("array<string>")
    return df.agg(F.count(F.lit(1)).alias("row_count")).select("row_count", names.alias("columns"))
