"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

A document is the set of its distinct five-word shingles.  Two permutations
of the 32-bit circle give all signature coordinates: the first places every
shingle on the circle, the second ranks the places after a shift of one more
step per coordinate (Li and Li, "C-MinHash", 2021).  Documents that agree on
a whole band of coordinates become candidates, and every link is confirmed
on the full shingle sets.

Groups of copies can be huge, so candidates are never expanded into all
pairs of a band's bucket:

1. Documents with equal shingle sets are one class, stood for by its smallest id.
2. Each bucket is compared with one hub, its member that most others share buckets with.
3. What is left are members in different components.  A shingle that no other
   candidate holds bounds how much a document can overlap with anything, so most
   of them can be ruled out alone.  Only the others are compared with the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage
from salesmatch.llm.words import NON_SPACE, bit_filter, may_hold, mix, sequence_hashes, stored_in_small_batches, text_of_each, words_of
from salesmatch.operators.clusters import connected_components

SHINGLE_WORDS = 5
BAND_ROWS = 5
#: Bands are added until a pair at the similarity bound is missed with less than this chance.
MISS_CHANCE = 1e-6


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first text, set sizes, shingles)``: the sorted distinct shingles of consecutive texts.

    A text of fewer than five words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    for first, counts, words, _, _ in words_of(texts, NON_SPACE, lower=True):
        starts = np.cumsum(counts) - counts
        sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
        of = text_of_each(sizes)
        shingles = np.zeros(len(of), np.uint64)
        at = np.cumsum(sizes) - sizes
        full = np.arange(len(of)) - at[of] + starts[of]
        for n in range(1, SHINGLE_WORDS + 1):
            mine = counts[of] >= n if n == SHINGLE_WORDS else counts[of] == n
            if mine.any():
                shingles[mine] = sequence_hashes(words, n)[full[mine]]
        for a, n in zip(at[sizes > 1], sizes[sizes > 1]):
            shingles[a : a + n].sort()
        new = np.ones(len(of), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (of[1:] != of[:-1])
        yield first, np.bincount(of[new], minlength=len(counts)), shingles[new]


#: Multipliers of the two permutations: one places shingles on the circle, the other ranks shifted places.
PLACING, RANKING = (0x7FEB352D, 0x846CA68B), (0x85EBCA6B, 0xC2B2AE35)


def _permute(x: np.ndarray, multipliers: tuple[int, int]) -> np.ndarray:
    """A permutation of the 32-bit integers, fixed by two odd multipliers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(multipliers[0])
    x ^= x >> np.uint32(13)
    x *= np.uint32(multipliers[1])
    x ^= x >> np.uint32(16)
    return x


def band_keys(sizes: np.ndarray, shingles: np.ndarray, bands: int) -> np.ndarray:
    """One row of ``bands`` keys per non-empty set, from circulant MinHash coordinates."""
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    place = _permute((shingles >> np.uint64(32)).astype(np.uint32), PLACING)
    keys = np.empty((len(starts), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(starts), band, np.uint64)
        for row in range(BAND_ROWS):
            shift = np.uint32((band * BAND_ROWS + row) * 0x9E3779B1 % 2**32)
            key = mix(key ^ np.minimum.reduceat(_permute(place + shift, RANKING), starts))
        keys[:, band] = key
    return keys


def signatures(docs: DataFrame, bands: int) -> DataFrame:
    """Per document: ``n_shingles``, a 128-bit fingerprint of its shingle set and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sizes, shingles in shingle_sets(batch.column(1)):
                some, ends = sizes > 0, np.cumsum(sizes)
                prints = np.zeros((2, len(sizes)), np.uint64)
                if some.any():
                    for k, salt in enumerate((0x51ED270B, 0x2545F491)):
                        prints[k, some] = np.add.reduceat(mix(shingles ^ np.uint64(salt)), (ends - sizes)[some])
                keys = band_keys(sizes, shingles, bands) if some.any() else np.zeros((0, bands), np.uint64)
                offsets = np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), pa.array(sizes, pa.int64()), *map(pa.array, prints.view(np.int64)),
                     pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))],
                    ["doc_id", "n_shingles", "print_a", "print_b", "bands"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles bigint, print_a bigint, print_b bigint, bands array<bigint>")


def _stored_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets of at least the documents in ``ids``, as ``(id, shingles)``.

    A bit filter leaves out most others, so that texts need not be shuffled to meet the ids.
    """
    bits = bit_filter(ids.select(F.xxhash64("id").alias("place")))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(bits, batch.column(2).to_numpy().view(np.uint64))))
            for first, sizes, shingles in shingle_sets(batch.column(1)):
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), pa.ListArray.from_arrays(offsets, shingles.view(np.int64))],
                    ["id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("doc_id"))
    return stored_in_small_batches(texts.mapInArrow(collect, f"id {kind}, shingles array<bigint>"), "shingle_sets")


def _alike(overlap: Column, sizes: Column, percent: int) -> Column:
    """Whether ``overlap`` shared shingles of two sets with ``sizes`` in total reach the similarity."""
    return overlap * (100 + percent) >= sizes * percent


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity."""
    left, right = sets.toDF("a", "shingles_a"), sets.toDF("b", "shingles_b")
    both = pairs.select("a", "b").join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return both.where(_alike(shared, F.size("shingles_a") + F.size("shingles_b"), percent)).select("a", "b")


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _remaining_pairs(open_members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket in different components that their sizes and unshared shingles still allow.

    ``open_members`` has ``key, id, size, component``.
    """
    ids = open_members.select("id").distinct()
    held = sets.join(ids, "id", "left_semi").select("id", F.explode("shingles").alias("shingle"))
    alone = held.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
    alone = alone.groupBy("id").agg(F.count("*").alias("n_alone"))
    # most: the largest overlap with any other document; reach: the largest set it could be linked with.
    members = open_members.join(alone, "id", "left").withColumn("most", F.col("size") - F.coalesce("n_alone", F.lit(0)))
    members = members.where(F.col("most") * 100 >= F.col("size") * percent).drop("n_alone")
    members = members.withColumn("reach", F.floor(F.col("most") * (100 + percent) / percent) - F.col("size"))
    keys_of = members.groupBy("id").agg(F.collect_set("key").alias("keys"))
    members = cut_lineage(members.join(keys_of, "id"), "open_members")
    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"), F.min("size").alias("low"))
    main = parts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                    F.min("low").alias("low"), F.count("*").alias("n_parts")).where("n_parts > 1")
    apart = members.join(main, "key").where("component != main and reach >= low")

    # Against the main component, only shingles that one of its members holds can be shared.
    sides = apart.select("id", "main").distinct()
    parts_of = members.select("id", F.col("component").alias("main")).distinct().join(sides.select("main").distinct(), "main", "left_semi")
    in_main = held.join(parts_of, "id").select("main", "shingle").distinct()
    common = sides.join(held, "id").join(in_main, ["main", "shingle"]).groupBy("id", "main").agg(F.count("*").alias("with_main"))
    apart = cut_lineage(apart.join(common, ["id", "main"], "left").fillna(0, ["with_main"]), "members_apart")

    def pairs(x: DataFrame, most: str, y: DataFrame) -> DataFrame:
        x = x.select("key", *[F.col(c).alias(f"x_{c}") for c in ("id", "size", "component", "keys")], F.col(most).alias("x_most"))
        y = y.select("key", *[F.col(c).alias(f"y_{c}") for c in ("id", "size", "most", "component", "keys")])
        possible = _alike(F.least("x_most", "y_most"), F.col("x_size") + F.col("y_size"), percent)
        # Two documents can share many buckets; the first of them gives the pair.
        once = F.col("key") == F.array_min(F.array_intersect("x_keys", "y_keys"))
        return x.join(y, "key").where((F.col("x_component") != F.col("y_component")) & possible & once).select(*_pair("x_id", "y_id"))

    near_main = apart.where(F.floor(F.col("with_main") * (100 + percent) / percent) - F.col("size") >= F.col("low"))
    of_main = members.join(main, "key").where("component = main")
    return pairs(near_main, "with_main", of_main).unionByName(pairs(apart, "most", apart)).distinct()


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links, its own included) and ``kept`` (whether the
    document is that smallest one).

    Documents with null text or no words link with nothing.  Repeated rows
    give repeated results.  A row without a doc_id belongs to the group of
    equal texts if there is one, else its component_id is null and it is kept.
    An empty table gives an empty result.
    """
    bands = math.ceil(math.log(MISS_CHANCE) / math.log(1 - (percent / 100) ** BAND_ROWS))
    signed = stored_in_small_batches(signatures(docs, bands), "signatures")
    same = ["print_a", "print_b", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"))

    # Sets of up to percent / (100 - percent) shingles are alike only if they are equal.
    several = F.col("n_shingles") * (100 - percent) >= percent
    firsts = signed.where(several).join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    entries = firsts.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), F.explode("bands").alias("key")).distinct()
    buckets = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(entries.join(buckets, "key"), "shared_buckets")

    sets = _stored_sets(docs, shared)
    known = shared.join(shared.groupBy("id").agg(F.sum("n").alias("weight")), "id")
    hubs = known.groupBy("key").agg(F.max(F.struct("weight", "id", "size")).alias("hub"))
    near_hub = shared.join(hubs, "key").where(
        (F.col("id") != F.col("hub.id")) & _alike(F.least("size", "hub.size"), F.col("size") + F.col("hub.size"), percent))
    tried = near_hub.select("id", F.col("hub.id").alias("hub_id")).select(*_pair("id", "hub_id")).distinct()
    links = cut_lineage(_confirmed(tried, sets, percent), "hub_links")
    parts = connected_components(links, "a", "b").withColumnRenamed("node", "id")

    members = shared.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_members = cut_lineage(members.join(mixed, "key", "left_semi").select("key", "id", "size", "component"), "mixed_buckets")
    rest = cut_lineage(_confirmed(_remaining_pairs(open_members, sets, percent), sets, percent), "other_links")
    if not rest.isEmpty():
        parts = connected_components(links.unionByName(rest), "a", "b").withColumnRenamed("node", "id")

    found = signed.select("doc_id", *same).join(classes, same, "left").join(
        parts.withColumnRenamed("id", "class_id"), "class_id", "left")
    component = F.coalesce("component", "class_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
