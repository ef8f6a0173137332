"""A corpus pipeline: from raw documents to token ids in five stages.

Every stage takes the documents that the stage before it kept.  Each result is
written as Parquet and read back as the next stage's input, so a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage
from salesmatch.llm.decontaminate import find_contamination
from salesmatch.llm.language_id import UNKNOWN, identify_languages
from salesmatch.llm.near_dedup import near_duplicates
from salesmatch.llm.substring_dedup import remove_repeats
from salesmatch.llm.tokenization import encode_texts, read_vocabulary
from salesmatch.sources.tables import read_table


#: Near duplicates share this share of their shingles, in percent.
SIMILARITY = 80


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` that is unique and never null, so that stages can decide on rows.

    Also returns ``text``, ``lang`` and all given columns but the text in the struct ``given``,
    where their names cannot clash.  Ids that are unique already stay; else rows are numbered in
    the order of their ids, those without one last, and stored.
    """
    given = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("given")
    rows = docs.select("doc_id", "text", "lang", given)
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return rows
    number = F.monotonically_increasing_id()
    in_order = rows.withColumn("row", number).orderBy(F.col("doc_id").asc_nulls_last(), "row").drop("row")
    return cut_lineage(in_order.withColumn("doc_id", number), "numbered_documents")


def as_given(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The documents behind ``keyed`` rows, with some columns ``changed``."""
    given = {c: F.col("text") if c == "text" else F.col("given")[c] for c in columns}
    return rows.select(*[(changed.get(c, value)).alias(c) for c, value in given.items()])


def without(rows: DataFrame, rejected: DataFrame, columns: list[str]) -> DataFrame:
    """The documents behind ``keyed`` rows that are not ``rejected``.

    The rejected ids are stored first, so that Spark knows their size and shuffles no texts if they are few.
    """
    ids = cut_lineage(rejected.select("doc_id"), "rejected_documents")
    return as_given(rows.select("doc_id", "text", "given").join(ids, "doc_id", "left_anti"), columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: those without text or without a letter."""
    rows = keyed(docs)
    learned = F.crc32(F.col("given.doc_id").cast("string").cast("binary")) % 3 != 1
    found = identify_languages(rows, learn_from=F.coalesce(learned, F.lit(True)))
    return without(rows, found.where(F.col("lang_pred") == UNKNOWN), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    rows = keyed(docs)
    return without(rows, near_duplicates(rows, SIMILARITY).where("not kept"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    left = remove_repeats(keyed(docs).drop("lang")).where("n_removed = 0 or n_removed < n_words")
    cut = F.col("n_removed") > 0
    changed = {"text": F.when(cut, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.length("kept_text")).otherwise(F.col("given.n_chars")).cast(docs.schema["n_chars"].dataType)
    return as_given(left, docs.columns, **changed)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    rows = keyed(docs)
    return without(rows, find_contamination(rows, read_table(spark, folder, "benchmark")).where("n_hit > 0"), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids, checked by decoding them again."""
    return encode_texts(docs, read_vocabulary(), verify=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "_").replace("-", "_"))
    return docs
