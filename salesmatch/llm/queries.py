"""Training-data queries of ``(spark, folder)``, each applying one operator to whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.llm.collocations import collocations
from salesmatch.llm.decontaminate import find_contamination
from salesmatch.llm.language_id import identify_languages
from salesmatch.llm.license_scan import scan_licenses
from salesmatch.llm.near_dedup import near_duplicates
from salesmatch.llm.substring_dedup import remove_repeats
from salesmatch.llm.text_probability import score_texts
from salesmatch.llm.tokenization import decode_ids, encode_texts, read_vocabulary
from salesmatch.llm.toxicity import score_toxicity
from salesmatch.llm.url_reputation import host_of, judge_urls
from salesmatch.llm.vector_search import top_k
from salesmatch.sources.tables import read_table


def held_out() -> Column:
    """The third of documents that nothing is learned from, so that it can measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document; a document counts as toxic from 0.7."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    scores = score_toxicity(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "clauses")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    found = identify_languages(read_table(spark, folder, "documents"), learn_from=~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth embedding among all others."""
    return top_k(read_table(spark, folder, "embeddings"), "vec_id % 100 = 0", k=10)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 words that an earlier one has."""
    kept = remove_repeats(read_table(spark, folder, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and wording in every document."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words and items of the benchmark in every document."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page.

    A page's address holds the id of the document it shows; a page is bad if that
    document is labelled as being of low quality.
    """
    pages = read_table(spark, folder, "pages")
    shown = F.regexp_extract("url", r"/[a-z]{2}/(\d+)", 1)
    shown = pages.select(host_of("url").alias("host"), F.try_to_number(shown, F.lit("9" * 18)).cast("bigint").alias("doc_id"))
    labels = read_table(spark, folder, "labels").where("quality is not null").select("doc_id", (1 - F.col("quality")).alias("bad"))
    return judge_urls(pages, shown.join(labels, "doc_id").select("host", "bad"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    vocabulary = read_vocabulary()
    done = decode_ids(encode_texts(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return done.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words stick together most."""
    return collocations(read_table(spark, folder, "documents"), least=100, best=2_000)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Logarithmic probability of every document, learned from nine tenths of them."""
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_texts(read_table(spark, folder, "documents"), learn_from=~unseen)
    return scores.select("doc_id", unseen.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
