"""Idempotent loads: merge rows into a table by key.

Plain file tables have no MERGE statement, so two Spark-native forms are
offered:

* ``merge_by_key`` for small keyed tables (one row per day, say): the
  merged table (old rows whose key is absent from the update, plus the
  update) is written as a new snapshot folder and the catalog table is
  then pointed at it.  A run that stops before the switch leaves the old
  snapshot in place, and a rerun merges the same rows again, so reruns
  and restarts never duplicate a key.
* ``overwrite_partitions`` for large tables partitioned by the key:
  dynamic partition overwrite replaces exactly the partitions present in
  the update, so its cost grows with the update, not with the table.

Keys are compared NULL-safely: a NULL key is one key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _table_exists(spark, name: str) -> bool:
    return spark.catalog.tableExists(name)


def merged_rows(current: DataFrame, updates: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``updates``, plus all of ``updates``."""
    keys = updates.select(*[F.col(k).alias(f"update_{k}") for k in key_cols]).distinct()
    cond = None
    for k in key_cols:
        c = current[k].eqNullSafe(keys[f"update_{k}"])
        cond = c if cond is None else cond & c
    kept = current.join(keys, cond, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def merge_by_key(updates: DataFrame, table: str, root: str, key_cols: Sequence[str]) -> DataFrame:
    """Merge ``updates`` (one row per key) into the catalog table ``table``; return the table.

    Snapshots are written under ``root``; the table is created there on
    first use.
    """
    spark = updates.sparkSession
    snapshot = f"{root.rstrip('/')}/snapshot-{uuid.uuid4().hex[:12]}"
    if not _table_exists(spark, table):
        updates.write.mode("error").option("path", snapshot).format("parquet").saveAsTable(table)
        return spark.table(table)
    current = spark.table(table)
    merged_rows(current, updates, key_cols).write.mode("error").parquet(snapshot)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{snapshot}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def overwrite_partitions(updates: DataFrame, path: str, key_cols: Sequence[str]) -> None:
    """Replace the partitions of the table at ``path`` that the update holds; insert new ones."""
    (
        updates.repartition(*key_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*key_cols)
        .parquet(path)
    )
