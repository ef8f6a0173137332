"""Session-level helpers: the shared work folder and lineage cuts.

Intermediate tables and checkpoints live under the folder that the
cluster names in ``spark.checkpoint.dir``; on a cluster this must be a
shared file system (HDFS, S3, ...), never a machine-local directory.
Only a session without that setting (a local test session) gets a fresh
local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and work tables.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset, a local
    session gets a fresh folder, registered as the checkpoint directory so that
    ``DataFrame.checkpoint`` works; on a cluster it is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="salesmatch-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/salesmatch/{label}/{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique table name for one run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def cut_lineage(df: DataFrame, label: str = "lineage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    Used for derived tables that are read more than once (a size check and
    a join) and inside iterative jobs.  The data is computed once, the
    lineage of the returned DataFrame is a plain Parquet scan (so a lost
    executor re-reads files instead of recomputing), and later filters and
    column selections push into that scan.
    """
    spark = df.sparkSession
    path = work_folder(spark, label)
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
