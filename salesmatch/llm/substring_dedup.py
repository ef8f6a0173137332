"""Removal of passages that repeat across documents, by hashes of whole windows.

A passage is repeated if a window of ``window`` consecutive words also starts
in a document with a smaller id.  A window start is called a suffix here, and the hash
of its whole window a node.  No suffix tree is built; equal nodes are found in groups:

1. **Suffixes that cannot meet are left out.**  Every window has a key
   sequence, the one with the smallest hash among its sequences of half its
   length.  Equal windows have equal key sequences, and neighbouring windows
   mostly share theirs, so one short list per document shows which windows can
   have a partner.  Documents with equal word sequences are reduced to one.
2. **Prefixes split the rest into groups.**  Suffixes are grouped by their key
   sequence, many rare ones to a group of bounded size.  Each group is
   sorted by node, so that equal windows are neighbours; the smallest document with
   a node keeps its words.
3. **Prefixes that stay too common are extended to the whole window.**  All
   suffixes with such a prefix are leaves of one node, whose smallest document
   is a plain aggregate.  A passage in a third of all documents therefore never
   meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from salesmatch.config import cut_lineage
from salesmatch.llm.words import NON_SPACE, in_one_struct, mix, sequence_hashes, stored_in_small_batches, text_of_each, words_of

WINDOW = 50
#: Suffixes in one group: about 50 MB in a task.
GROUP_SUFFIXES = 500_000
#: A key sequence in more documents than this is extended to the whole window.
COMMON_DOCUMENTS = 1_000


def _least_of_each(values: np.ndarray, n: int) -> np.ndarray:
    """The minimum of every ``n`` consecutive values."""
    length = 1
    while 2 * length <= n:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[: len(values) - n + length], values[n - length :])


def _windows(words: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and key sequence of every window start in a block; text -1 where a window would leave its text."""
    of = text_of_each(counts)
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    half = window // 2
    keys = _least_of_each(sequence_hashes(words, half), window - half + 1)
    return np.where(of[: len(keys)] == of[window - 1 :], of[: len(keys)], -1), mix(keys)


def _profiles(docs: DataFrame, window: int) -> DataFrame:
    """Per document its word count, a fingerprint of its word sequence and its windows' key sequences."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts, words, _, _ in words_of(batch.column(1), NON_SPACE, lower=False):
                prints = np.zeros((2, len(counts)), np.uint64)
                starts = np.cumsum(counts) - counts
                place = (np.arange(len(words)) - np.repeat(starts, counts)).astype(np.uint64)
                for k, salt in enumerate((0x51ED270B, 0x2545F491)):
                    if len(words):
                        prints[k, counts > 0] = np.add.reduceat(mix(words ^ mix(place + np.uint64(salt))), starts[counts > 0])
                of, keys = _windows(words, counts, window)
                new = of >= 0
                new[1:] &= (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
                offsets = np.concatenate([[0], np.cumsum(np.bincount(of[new], minlength=len(counts)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts, pa.int64()), *map(pa.array, prints.view(np.int64)),
                     pa.ListArray.from_arrays(offsets, keys[new].view(np.int64))],
                    ["doc_id", "n_words", "print_a", "print_b", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        profile, f"doc_id {kind}, n_words bigint, print_a bigint, print_b bigint, keys array<bigint>")


def _suffixes(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """Window starts whose key sequence is in ``wanted``: one row per run of starts that share it.

    ``nodes`` holds, for each start in the run, the hash of its whole window:
    the tree node that the suffix passes at that depth.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts, words, _, _ in words_of(batch.column(1), NON_SPACE, lower=False):
                of, keys = _windows(words, counts, window)
                nodes = sequence_hashes(words, window)
                looked, lists = np.zeros(len(of), bool), batch.column(2).slice(first, len(counts))
                starts = np.cumsum(counts) - counts
                for i in range(len(counts)):
                    a, b = starts[i], starts[i] + counts[i] - window + 1
                    if b > a:
                        looked[a:b] = np.isin(keys[a:b], np.asarray(lists[i].values).view(np.uint64))
                at = np.flatnonzero(looked)
                if not len(at):
                    continue
                new = np.ones(len(at), bool)
                new[1:] = (np.diff(at) != 1) | (keys[at[1:]] != keys[at[:-1]]) | (of[at[1:]] != of[at[:-1]])
                run = at[new]
                offsets = np.append(np.flatnonzero(new), len(at)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of[run] + first)), pa.array(keys[run].view(np.int64)),
                     pa.array(run - starts[of[run]]), pa.ListArray.from_arrays(offsets, nodes[at].view(np.int64))],
                    ["doc_id", "key", "start", "nodes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(
        cut, f"doc_id {kind}, key bigint, start bigint, nodes array<bigint>")


def _repeats_in_subtree(window: int, table: pa.Table) -> pa.Table:
    """Word ranges of a group's suffixes that share a deep node with a smaller document."""
    table = table.combine_chunks()
    docs, runs = table["doc_id"], table["nodes"].combine_chunks()
    lengths = np.asarray(pc.list_value_length(runs))
    rank = np.repeat(np.asarray(pc.rank(docs, tiebreaker="dense")).astype(np.int64), lengths)
    nodes = np.asarray(runs.flatten())
    order = np.lexsort((rank, nodes))
    top = np.ones(len(order), bool)
    top[1:] = nodes[order[1:]] != nodes[order[:-1]]
    smallest = rank[order][top][np.cumsum(top) - 1]
    repeated = np.zeros(len(order), bool)
    repeated[order] = rank[order] > smallest
    at = np.flatnonzero(repeated)
    run = np.repeat(np.arange(len(lengths)), lengths)[at]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (run[1:] != run[:-1])
    last = np.append(new[1:], True) if len(at) else new
    start = np.asarray(table["start"])[run] + at - (np.cumsum(lengths) - lengths)[run]
    return pa.table({"doc_id": docs.take(pa.array(run[new])), "start": start[new], "stop": start[last] + window})


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges ``(start, stop)`` per ``doc_id`` that repeat a passage of a smaller document.

    Documents that equal a smaller one have a single range over all their words.
    """
    profiles = stored_in_small_batches(_profiles(docs, window).where(F.col("n_words") >= window), "word_profiles")
    same = ["print_a", "print_b", "n_words"]
    classes = profiles.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    copies = profiles.select("doc_id", *same).join(classes, same).where("doc_id > first_id").select(
        "doc_id", F.lit(0).cast("bigint").alias("start"), F.col("n_words").alias("stop"))

    firsts = profiles.select("doc_id", "keys").join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    spots = firsts.select("doc_id", F.explode("keys").alias("key"))
    shared = cut_lineage(
        spots.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high").select("key", (F.col("n") > COMMON_DOCUMENTS).alias("common")), "shared_keys")
    wanted = spots.join(shared, "key", "left_semi").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    suffixes = stored_in_small_batches(_suffixes(docs, wanted, window), "suffixes")

    total = suffixes.agg(F.sum(F.size("nodes"))).first()[0] or 0
    groups = max(int(total // GROUP_SUFFIXES) + 1, docs.sparkSession.sparkContext.defaultParallelism)
    common = shared.where("common").select("key")
    kind = docs.schema["doc_id"].dataType.simpleString()
    in_groups = (
        suffixes.join(common, "key", "left_anti").groupBy(F.pmod("key", F.lit(groups)).alias("prefix_group"))
        .applyInArrow(lambda table: _repeats_in_subtree(window, table), f"doc_id {kind}, start bigint, stop bigint"))
    leaves = suffixes.join(common, "key", "left_semi").select("doc_id", "start", F.posexplode("nodes").alias("place", "node"))
    nodes = leaves.groupBy("node").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    start = F.col("start") + F.col("place")
    in_common = leaves.join(nodes, "node").where("doc_id > low").select("doc_id", start.alias("start"), (start + window).alias("stop"))
    return in_groups.unionByName(in_common).unionByName(copies)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Take out of every document the words of passages that a smaller document has too.

    Words are longest runs of other characters than space and tab to carriage
    return.  Windows are judged on the input, not on what is left of it.
    Returns the input's columns and rows with ``kept_text`` (the words left,
    joined by one space), ``n_words`` and ``n_removed``; input columns with
    these names are replaced.

    Null and empty texts have no words.  A repeated row, having the same
    doc_id, removes nothing from its twin.  A row without a doc_id stays whole
    and takes nothing from others.  An empty table gives an empty result.
    """
    ranges = repeated_ranges(docs, window).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("ranges"))
    added = ["kept_text", "n_words", "n_removed"]

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                kept, at = [], 0
                for r in ranges.as_py() or ():
                    kept += words[at : r["start"]]
                    at = max(at, r["stop"])
                kept += words[at:]
                texts.append(b" ".join(kept).decode())
                n_words.append(len(words))
                n_removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["input", *added])

    packed = docs.select(F.col("doc_id"), in_one_struct(docs, added).alias("input")).join(ranges, "doc_id", "left")
    schema = StructType([packed.schema["input"], StructField("kept_text", StringType()), StructField("n_words", LongType()),
                         StructField("n_removed", LongType())])
    return packed.select("input", F.col("input.text"), "ranges").mapInArrow(strip, schema).select("input.*", *added)
