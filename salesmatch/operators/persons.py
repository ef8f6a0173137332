"""One master record per person from the records of two feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmatch.functions.records import json_fields
from salesmatch.functions.text import trim_spaces

FIELDS = ("phone_number", "name", "address", "email")
#: Fields that hold a JSON object as text.
_OBJECTS = ("name", "address")


def master_persons(consumers: DataFrame, partners: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each person's number of records and most frequent phone, name, address and email.

    ``clusters`` has ``side``, ``record_id`` and ``cluster_id`` for matched ids; every other id is a
    person of its own.  Values are compared exactly, and ties go to the smallest.  Blank values
    and names or addresses that are no JSON object never count.

    Values are counted per person before the most frequent one is taken, so a person
    with very many records is summed up in many tasks.
    """

    def side(records: DataFrame, name: str) -> DataFrame:
        return records.select(F.lit(name).alias("side"), F.col("id").alias("record_id"), *FIELDS)

    records = side(consumers, "consumer").unionByName(side(partners, "partner"))
    # The clusters are held in memory, so that whole records need no sort.
    records = records.join(clusters.hint("shuffle_hash"), ["side", "record_id"], "left")
    alone = F.concat(F.substring("side", 1, 1), F.lit(":"), "record_id")
    usable = {f: F.when(trim_spaces(f) != "", F.col(f)) for f in FIELDS}
    usable |= {f: F.when(json_fields(f, "any string").isNotNull(), usable[f]) for f in _OBJECTS}
    records = records.select(F.coalesce("cluster_id", alone).alias("person_id"), *[c.alias(f) for f, c in usable.items()])
    # One row per record and field; the row count rides along as a field that is never blank.
    values = records.withColumn("record", F.lit("")).unpivot("person_id", ["record", *FIELDS], "field", "value").where("value is not null")
    counts = values.groupBy("person_id", "field", "value").agg(F.count("*").alias("n"))
    most = {f: F.min(F.when(F.col("field") == f, F.struct(-F.col("n"), "value")))["value"].alias(f) for f in FIELDS}
    return counts.groupBy("person_id").agg(F.max(F.when(F.col("field") == "record", F.col("n"))).alias("record_count"), *most.values())
