"""User table jobs: partitioned export, migration of existing files, catalog append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmatch.schemas import USERS
from salesmatch.sources.catalog import adopt_partitioned_files, append_by_name, create_table, set_properties
from salesmatch.sources.writers import write_parquet_partitioned

USER_PARTITIONS = ("category", "section")


def path_properties(metadata_path: str, data_path: str) -> dict[str, str]:
    """The two table properties that name where metadata and data files are written."""
    return {"write.metadata.path": metadata_path, "write.data.path": data_path}


def export_partitioned(users: DataFrame, path: str) -> DataFrame:
    """Write users as Parquet, one folder per (category, section), and read the folder back.

    The read uses the fixed users schema, so partition values come back as
    text exactly as written; NULL and '' both come back NULL.
    """
    write_parquet_partitioned(users, path, USER_PARTITIONS)
    return users.sparkSession.read.schema(USERS).parquet(path)


def migrate_users(spark: SparkSession, users: DataFrame, table: str, source_path: str,
                  metadata_path: str) -> DataFrame:
    """Write the source files, then adopt them into a new partitioned table without rewriting them."""
    write_parquet_partitioned(users, source_path, USER_PARTITIONS)
    return adopt_partitioned_files(
        spark, table, source_path, USERS, USER_PARTITIONS,
        properties=path_properties(metadata_path, source_path),
    )


def create_and_append_users(spark: SparkSession, users: DataFrame, table: str, location: str,
                            metadata_path: str, data_path: str) -> DataFrame:
    """Create an empty users table (failing if it exists), set its path properties, append by name."""
    create_table(spark, table, USERS, location=location)
    set_properties(spark, table, path_properties(metadata_path, data_path))
    append_by_name(users, table)
    return spark.table(table)
