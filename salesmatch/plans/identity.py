"""The identity resolution job: standardise two person feeds, match them and report the overlap.

Each of six stages is exported as headed CSV (values keep their spaces).
Stages read by later steps are persisted while the exports run, so the
feeds are not re-read and re-parsed for every export.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.operators.clusters import connected_components
from salesmatch.operators.matching import match, match_detail, matched_keys, overlap
from salesmatch.operators.normalize import consumer_keys, flatten, long_form, standardize
from salesmatch.sources.writers import write_csv

#: Folders of the exports: long form, flattened and standardised partners, match pairs, match detail and overlap.
STAGES = ("consumer_data", "provider_data", "provider_standardized", "setup_data", "detail_data", "final_result")

OVERLAP_DDL = "match_elements string, omni_id_count bigint, partner_id_count bigint"


@dataclass
class IdentityExports:
    """Folder under which each stage is written as ``<folder>/<stage>``."""

    folder: str

    def path(self, stage: str) -> str:
        return f"{self.folder.rstrip('/')}/{stage}"


def run_identity_resolution(spark: SparkSession, consumers: DataFrame, partners: DataFrame,
                            exports: IdentityExports, rules: Iterable[str] = ("address",)) -> DataFrame:
    """Run the whole resolution, export every stage (overwriting) and return the overlap report.

    The returned report is read back from its export.
    """
    write_csv(long_form(consumers), exports.path("consumer_data"))
    write_csv(flatten(partners), exports.path("provider_data"))
    std = standardize(partners).persist(StorageLevel.MEMORY_AND_DISK)
    pairs = None
    try:
        write_csv(std, exports.path("provider_standardized"))
        pairs = match(consumer_keys(consumers), std, rules, together=True).persist(StorageLevel.MEMORY_AND_DISK)
        write_csv(pairs.select("omni_id", "partner_id", F.explode("match_types").alias("match_type")), exports.path("setup_data"))
        detail = match_detail(pairs)
        write_csv(detail, exports.path("detail_data"))
        write_csv(overlap(detail), exports.path("final_result"))
    finally:
        for df in (std, pairs):
            if df is not None:
                df.unpersist()
    return spark.read.schema(OVERLAP_DDL).option("header", True).csv(exports.path("final_result"))


def match_clusters(pairs: DataFrame) -> DataFrame:
    """Group matched ids into persons: ids linked by any chain of pairs share a cluster.

    Nodes are ``c:<omni_id>`` and ``p:<partner_id>``; ``cluster_id`` is the
    smallest node name of the cluster.
    """
    edges = pairs.select(
        F.concat(F.lit("c:"), "omni_id").alias("src"), F.concat(F.lit("p:"), "partner_id").alias("dst")
    )
    return _persons(connected_components(edges))


def cluster_records(consumers: DataFrame, partners: DataFrame) -> DataFrame:
    """The clusters that ``match_clusters`` gives for the pairs of all rules, without building the pairs.

    Records are linked to the keys they hold, and matching keys to each other, so a
    name that many records share adds one edge per record.  Takes the key columns of
    ``standardize``; records without an id take no part.
    """
    of_consumers, of_partners, pairs = matched_keys(
        consumers.where("omni_id is not null"), partners.where("partner_id is not null"))

    def node(prefix: str, col: str, name: str) -> Column:
        return F.concat(F.lit(prefix), col).alias(name)

    edges = (
        of_consumers.select(node("c:", "omni_id", "src"), node("kc:", "key", "dst"))
        .unionByName(pairs.select(node("kc:", "consumer_key", "src"), node("kp:", "partner_key", "dst")))
        .unionByName(of_partners.select(node("kp:", "key", "src"), node("p:", "partner_id", "dst")))
    )
    return _persons(connected_components(edges).where(~F.col("node").startswith("k")))


def _persons(comps: DataFrame) -> DataFrame:
    return comps.select(
        F.when(F.col("node").startswith("c:"), F.lit("consumer")).otherwise(F.lit("partner")).alias("side"),
        F.substring("node", 3, 1 << 30).alias("record_id"),
        F.col("component").alias("cluster_id"),
    )
