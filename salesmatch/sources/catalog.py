"""Catalog table operations: create, replace, append by name, properties, adopting files.

Catalogs with v2 tables (Iceberg, for example) take the ``writeTo`` API.
Spark's built-in session catalog keeps v1 file tables, which reject
``writeTo(...).append()`` and REPLACE TABLE; for those the same
operations fall back to DDL and ``saveAsTable``.  The fallbacks have no
snapshots or atomic replace, and path properties such as
``write.data.path`` are recorded but inert there.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(spark: SparkSession, name: str, schema: T.StructType, *, provider: str = "parquet",
                 partition_cols: Sequence[str] = (), location: str | None = None) -> None:
    """Create an empty table; raises if a table of that name exists."""
    sql = f"CREATE TABLE {name} ({_ddl(schema)}) USING {provider}"
    if partition_cols:
        sql += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_cols) + ")"
    if location:
        sql += f" LOCATION {_quote(location)}"
    spark.sql(sql)


def replace_table(spark: SparkSession, name: str, schema: T.StructType, *, provider: str = "parquet",
                  partition_cols: Sequence[str] = (), location: str | None = None) -> None:
    """Create or replace an empty table.

    Uses ``writeTo(...).createOrReplace()`` where the catalog supports it
    (atomic replace); otherwise drops the table and creates it again.
    """
    if location is None:
        try:
            writer = spark.createDataFrame([], schema).writeTo(name).using(provider)
            if partition_cols:
                writer = writer.partitionedBy(*partition_cols)
            writer.createOrReplace()
            return
        except AnalysisException:
            pass
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    create_table(spark, name, schema, provider=provider, partition_cols=partition_cols, location=location)


def append_by_name(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by name rather than position."""
    try:
        df.writeTo(name).append()
    except AnalysisException:
        df.write.mode("append").saveAsTable(name)


def set_properties(spark: SparkSession, name: str, properties: Mapping[str, str]) -> None:
    """Set table properties; values are quoted, so paths with quotes are safe."""
    pairs = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")


def show_properties(spark: SparkSession, name: str) -> DataFrame:
    """The table's properties as (key, value) rows."""
    return spark.sql(f"SHOW TBLPROPERTIES {name}")


def adopt_partitioned_files(spark: SparkSession, name: str, source_path: str, schema: T.StructType,
                            partition_cols: Sequence[str], properties: Mapping[str, str] | None = None,
                            provider: str = "parquet") -> DataFrame:
    """Make an empty partitioned table over existing files and register them in place.

    The table points at ``source_path`` and its partition folders are
    recovered into the catalog (the default NULL folders included), so no
    data file is copied or rewritten.  Returns the table.
    """
    replace_table(spark, name, schema, provider=provider, partition_cols=partition_cols, location=source_path)
    if properties:
        set_properties(spark, name, properties)
    spark.catalog.recoverPartitions(name)
    return spark.table(name)
