"""Benchmark passages in documents, by a prefix-filtered set join.

An item is cut into windows of ``window`` consecutive words (a shorter item is
one window).  A window is contained in a document only if all its three-word
shingles are, so it is enough to join on one of them, and the rarest gives the
fewest candidates:

1. count how often the items' shingles stand in the documents; a window with a
   shingle that never does is dropped at once;
2. join each other window's rarest shingle with the places where it stands;
3. the shingle's offset fixes where the window would start; candidates that would
   leave the document go, and the rest are compared word by word.

Documents are read twice and never shuffled as text.  Most of their shingles are
left out before any join by a bit filter of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage
from salesmatch.llm.words import LETTERS_AND_DIGITS, bit_filter, may_hold, sequence_hashes, spans, text_of_each, words_of

WINDOW = 10
SHINGLE_WORDS = 3


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Every window of every item, with the hashes of its words and of its shingles."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts, words, _, _ in words_of(batch.column(1), LETTERS_AND_DIGITS, lower=True):
                ends = np.cumsum(counts)
                for i in np.flatnonzero(counts):
                    own = words[ends[i] - counts[i] : ends[i]]
                    size = min(window, len(own))
                    shingles = sequence_hashes(own, min(SHINGLE_WORDS, size))
                    n = len(own) - size + 1
                    yield pa.RecordBatch.from_pydict({
                        "item_id": [batch.column(0)[first + int(i)].as_py()] * n,
                        "words": [own[k : k + size].view(np.int64) for k in range(n)],
                        "shingles": [shingles[k : k + size - min(SHINGLE_WORDS, size) + 1].view(np.int64) for k in range(n)],
                    }, schema)

    ids = items.select(F.col("item_id").cast("string"), "text")
    schema = pa.schema([("item_id", pa.string()),
                        ("words", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int64()))])
    return ids.mapInArrow(cut, "item_id string, words array<bigint>, shingles array<bigint>")


def _shingles(words: np.ndarray, of: np.ndarray, widths: list[int], bits: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per width the places and hashes of shingles inside one text that the filter may hold."""
    for width in widths:
        hashes = sequence_hashes(words, width)
        at = np.flatnonzero(may_hold(bits, hashes))
        at = at[of[at] == of[at + width - 1]]
        yield width, at, hashes[at]


def _frequencies(docs: DataFrame, widths: list[int], bits: np.ndarray) -> DataFrame:
    """How often each shingle that the filter may hold stands in the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, counts, words, _, _ in words_of(batch.column(0), LETTERS_AND_DIGITS, lower=True):
                for _, _, hashes in _shingles(words, text_of_each(counts), widths, bits):
                    values, n = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))


def _places(docs: DataFrame, window: int, widths: list[int], bits: np.ndarray) -> DataFrame:
    """Per document its word count and the places of chosen shingles, each with the words around it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts, words, _, _ in words_of(batch.column(1), LETTERS_AND_DIGITS, lower=True):
                of, ends = text_of_each(counts), np.cumsum(counts)
                found = [(np.full(len(at), width), at, hashes) for width, at, hashes in _shingles(words, of, widths, bits)]
                width, at, hashes = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(at, kind="stable")
                width, at, hashes = width[order], at[order], hashes[order]
                text = of[at]
                begin = (ends - counts)[text]
                low, high = np.maximum(begin, at - window + width), np.minimum(ends[text], at + window)
                offsets, around = spans(low, high)
                place = pa.StructArray.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(at - begin), pa.array(at - low),
                     pa.ListArray.from_arrays(offsets.astype(np.int32), words[around].view(np.int64))],
                    ["shingle", "place", "before", "around"])
                per_text = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(counts)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(per_text, place)],
                    ["doc_id", "n_words", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, n_words bigint, "
              "places array<struct<shingle: bigint, place: bigint, before: bigint, around: array<bigint>>>")


def _covered(ranges: Column) -> Column:
    """Number of words in the union of sorted ``(start, stop)`` ranges."""
    none = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(ranges, none, lambda done, r: F.struct(
        F.greatest(done["end"], r["stop"]).alias("end"),
        (done["n"] + F.greatest(F.lit(0), r["stop"] - F.greatest(done["end"], r["start"]))).alias("n")))["n"]


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find item windows in whole documents.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of letters, digits and
    non-ASCII characters, A-Z folded to lower case.  Returns one row per document
    row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``item_ids`` (sorted texts of the items with occurring windows) and
    ``ranges`` (the occurrences, as word ranges).

    Null or empty texts have no words: such documents are never hit, such items
    never occur.  Repeated documents get equal rows and repeated items count once.
    Items without an id mark words but are not listed.  Empty tables work.
    """
    windows = cut_lineage(_item_windows(items, window), "item_windows")
    shingles = windows.select(F.explode("shingles").alias("shingle"), F.size("words").alias("size"))
    widths = sorted({min(SHINGLE_WORDS, r[0]) for r in shingles.select("size").distinct().collect()}) or [SHINGLE_WORDS]
    counts = _frequencies(docs, widths, bit_filter(shingles.select("shingle")))

    each = windows.groupBy("words").agg(F.collect_set("item_id").alias("items"), F.first("shingles").alias("shingles"))
    each = each.select("words", "items", F.size("shingles").alias("n_shingles"), F.posexplode("shingles").alias("offset", "shingle"))
    rarest = each.join(counts, "shingle").groupBy("words").agg(
        F.first("items").alias("items"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("n_found"),
        F.min(F.struct("n", "shingle", "offset")).alias("rarest"))
    keys = cut_lineage(rarest.where("n_found = n_shingles").select(
        "words", "items", F.col("rarest.shingle").alias("shingle"), F.col("rarest.offset").alias("offset")), "window_keys")

    found = _places(docs, window, widths, bit_filter(keys.select("shingle")))
    found = cut_lineage(found.withColumn("row", F.monotonically_increasing_id()), "shingle_places")
    places = found.select("row", F.explode("places").alias("at")).select("row", "at.*")
    start = F.col("before") - F.col("offset")
    fits = (start >= 0) & (start + F.size("words") <= F.size("around"))
    hits = places.join(keys, "shingle").where(fits).where(
        F.slice("around", (start + 1).cast("int"), F.size("words")) == F.col("words"))
    first = F.col("place") - F.col("offset")
    hits = hits.select("row", F.struct(first.alias("start"), (first + F.size("words")).alias("stop")).alias("range"), "items")
    per_row = hits.groupBy("row").agg(
        F.sort_array(F.collect_set("range")).alias("ranges"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    none = F.array().cast("array<string>")
    return found.join(per_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce(_covered(F.col("ranges")), F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"), "ranges")
