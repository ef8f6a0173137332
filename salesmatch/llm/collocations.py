"""Phrases whose words stand together more often than chance, counted with burst tries.

A phrase can only be frequent if its parts are, so the corpus is counted three
times: single words, pairs of frequent words, and longer phrases of frequent
pairs.  A filter leaves out what cannot be frequent; it never changes a count.

Every task counts in a shallow trie over word ids whose leaves are hash
containers.  A container that grows too large bursts into a deeper node.  A full
trie spills its largest subtree as a sorted run, and runs are merged per prefix
partition.  A prefix takes in two words, so a very common first word is spread
over many partitions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage
from salesmatch.llm.words import FILTER_BITS, bit_filter, may_hold, mix, sequence_hashes, text_of_each, texts_buffer, words_of

LONGEST = 5
#: Keys in a container before it bursts, and in a trie before a subtree is spilled: about 100 MB.
CONTAINER_KEYS, TRIE_KEYS = 20_000, 700_000
#: Tries branch on this many leading bytes of a key: one of the first and one of the second word's id.
DEPTH = 2
#: Filters have about 16 bits a phrase, and at most 2 ** 28 bits or 32 MB.
LARGEST_FILTER = 28
#: Phrases are first looked for in one of so many texts; a task remembers so many that it has spelled, about 50 MB.
SHARE, SPELLED_KEYS = 16, 500_000

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_BREAKS
_IN_WORD[[0x20, 0x09]] = False


class PhraseTrie:
    """Counts 64-bit phrase keys in hash containers under nodes of 256 branches."""

    def __init__(self, level: int = 0):
        self.shift = np.uint64(56 - 8 * level)
        self.level = level
        self.branches: dict[int, Counter | PhraseTrie] = {}

    def __len__(self) -> int:
        return sum(map(len, self.branches.values()))

    def _dealt(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The branches that ``keys`` belong to, each with the places of its keys."""
        branch = ((keys >> self.shift) & np.uint64(255)).astype(np.uint8)
        order = np.argsort(branch, kind="stable")
        ends = np.cumsum(np.bincount(branch, minlength=256))
        for b in np.unique(branch).tolist():
            yield b, order[ends[b - 1] if b else 0 : ends[b]]

    def add(self, keys: np.ndarray) -> None:
        for b, at in self._dealt(keys):
            branch = self.branches.setdefault(b, Counter())
            if isinstance(branch, PhraseTrie):
                branch.add(keys[at])
                continue
            branch.update(keys[at].tolist())
            if len(branch) > CONTAINER_KEYS and self.level + 1 < DEPTH:
                self.branches[b] = PhraseTrie(self.level + 1)._filled(branch)

    def _filled(self, container: Counter) -> PhraseTrie:
        keys, counts = np.fromiter(container, np.uint64), np.fromiter(container.values(), np.int64)
        for b, at in self._dealt(keys):
            self.branches[b] = Counter(dict(zip(keys[at].tolist(), counts[at].tolist())))
        return self

    def _containers(self) -> Iterator[Counter]:
        for branch in self.branches.values():
            yield from branch._containers() if isinstance(branch, PhraseTrie) else [branch]

    def spill(self, whole: bool = False) -> pa.RecordBatch:
        """Take out the largest subtree, or all, as one run of ``(key, n)`` sorted by key."""
        largest = max(self.branches, key=lambda b: len(self.branches[b]), default=None)
        subtree = PhraseTrie(self.level)
        subtree.branches = self.branches if whole else {largest: self.branches.pop(largest)}
        if whole:
            self.branches = {}
        n = len(subtree)
        keys = np.fromiter((k for c in subtree._containers() for k in c), np.uint64, n)
        counts = np.fromiter((v for c in subtree._containers() for v in c.values()), np.int64, n)
        order = np.argsort(keys)
        return pa.RecordBatch.from_arrays([pa.array(keys[order].view(np.int64)), pa.array(counts[order])], ["key", "n"])


class Pieces:
    """The words of some whole texts: their ids, byte ranges, and the piece that each stands in."""

    def __init__(self, batch: pa.RecordBatch, first: int, counts: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        of = text_of_each(counts)
        data, offsets = texts_buffer(batch.column(0))
        begin = int(offsets[first])
        breaks = np.flatnonzero(_BREAKS[data[begin : int(offsets[first + len(counts)])]]) + begin
        self.data, self.starts, self.ends, self.text = data, starts, ends, of + first
        self.piece = np.searchsorted(breaks, starts) + of
        # An id stands for a word in one language, so that counts of two languages never mix.
        language = batch.column(1).to_numpy().view(np.uint64)[first : first + len(counts)]
        self.ids = mix(hashes ^ language[of])

    def keys(self, n: int) -> np.ndarray:
        """Keys of the ``n`` words from each word on: bytes of the first two words' ids, then a hash of all."""
        if n == 1:
            return self.ids
        hashes = sequence_hashes(self.ids, n)
        first, second = self.ids[: len(hashes)], self.ids[1 : len(hashes) + 1]
        return (first & np.uint64(0xFF << 56)) | ((second & np.uint64(0xFF << 56)) >> np.uint64(8)) | (hashes >> np.uint64(16))

    def in_piece(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on stand in one piece."""
        last = len(self.piece) - n + 1
        return self.piece[: max(last, 0)] == self.piece[n - 1 :]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Pieces]:
    for batch in batches:
        for block in words_of(batch.column(0), _IN_WORD, lower=True):
            if len(block[2]):
                yield Pieces(batch, *block)


def _filter_of(keys: DataFrame) -> np.ndarray:
    """Two bits for every key, in a filter that grows with the keys."""
    size = min(LARGEST_FILTER, max(FILTER_BITS, (16 * keys.count()).bit_length()))
    return bit_filter(keys.select("key").unionByName(keys.select(F.shiftrightunsigned("key", 32).alias("key"))), size)


def _among(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return may_hold(bits, keys) & may_hold(bits, keys >> np.uint64(32))


def _frequent(texts: DataFrame, lengths: range, least: int, part: int = 0, parts: np.ndarray | None = None) -> DataFrame:
    """``(key, n)`` of phrases with one of ``lengths`` that occur ``least`` times or more.

    Only phrases are counted whose every sequence of ``part`` words may be among ``parts``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for words in _pieces(batches):
            known = None if parts is None else _among(parts, words.keys(part))
            for n in lengths:
                possible = words.in_piece(n)
                if known is not None:
                    for i in range(n - part + 1):
                        possible &= known[i : i + len(possible)]
                trie.add(words.keys(n)[possible])
            while len(trie) > TRIE_KEYS:
                yield trie.spill()
        yield trie.spill(whole=True)

    runs = texts.mapInArrow(count, "key bigint, n bigint").withColumn("prefix", F.shiftrightunsigned("key", 64 - 8 * DEPTH))
    merged = runs.repartition("prefix").groupBy("prefix", "key").agg(F.sum("n").alias("n"))
    return cut_lineage(merged.where(F.col("n") >= least).select("key", "n"), "frequent_phrases")


def _spelled(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrases`` with their language and words, read from places where they occur.

    Frequent phrases stand in many texts, and every task spells those that it meets.  A
    share of the texts therefore comes first; only what it lacks is looked for in all texts.
    """
    some = _spelled_in(texts.where(F.pmod(F.xxhash64("text"), F.lit(SHARE)) == 0), phrases)
    rest = cut_lineage(phrases.join(some, "key", "left_anti"), "unspelled_phrases")
    return some.unionByName(_spelled_in(texts, rest))


def _spelled_in(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Those of ``phrases`` that occur in ``texts``, with their language and words."""
    wanted = _filter_of(phrases)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            names = batch.column(2)
            for words in _pieces([batch]):
                rows = []
                for n in range(1, LONGEST + 1):
                    keys = words.keys(n)
                    at = np.flatnonzero(words.in_piece(n) & _among(wanted, keys))
                    found, first = np.unique(keys[at], return_index=True)
                    for key, i in zip(found.tolist(), at[first].tolist()):
                        if key not in seen:
                            if len(seen) >= SPELLED_KEYS:
                                seen.clear()
                            seen.add(key)
                            text = [words.data[a:b].tobytes().lower().decode() for a, b in zip(words.starts[i : i + n], words.ends[i : i + n])]
                            rows.append((key - (key >> 63 << 64), names[int(words.text[i])].as_py(), text))
                if rows:
                    keys, langs, phrases = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, pa.int64()), pa.array(langs, pa.string()), pa.array(phrases, pa.list_(pa.string()))], ["key", "lang", "words"])

    found = texts.mapInArrow(spell, "key bigint, lang string, words array<string>")
    found = found.groupBy("key").agg(F.first("lang").alias("lang"), F.first("words").alias("words"))
    return cut_lineage(found.join(phrases.withColumnRenamed("n", "a"), "key"), "spelled_phrases")


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, least: int = 100, best: int = 2_000) -> DataFrame:
    """The ``best`` phrases of 2 to 5 words in every language that stick together most.

    Reads ``text`` and ``lang``; other columns are ignored.  A-Z count as a-z.  A phrase lies
    within a piece, a stretch of text without ``. , ; : ! ?`` or a line break.  With ``a``
    occurrences of a phrase, ``l`` of its first words, ``r`` of the rest and ``n`` words in the
    language, its score is ``floor(1000 * a * n / (l * r))`` at the cut where that is lowest, the
    first of equal cuts.  Phrases with fewer than ``least`` occurrences are left out, and so are
    those that only occur inside one longer phrase.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ranked by score, then ``a``, then phrase.
    A null language counts as ``und``.  Null and empty texts have no words.  Repeated rows count
    each time, and an empty table gives an empty result.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", F.xxhash64(lang).alias("language"), lang.alias("lang"))
    words = _frequent(texts, range(1, 2), least)
    pairs = _frequent(texts, range(2, 3), least, 1, _filter_of(words))
    longer = _frequent(texts, range(3, LONGEST + 1), least, 2, _filter_of(pairs))
    phrases = _spelled(texts, words.unionByName(pairs).unionByName(longer)).select("lang", "words", _text(F.col("words")).alias("phrase"), "a")
    several = phrases.where(F.size("words") > 1)

    def part(begin: Column, length: Column) -> Column:
        return _text(F.slice("words", begin, length))

    k, size = F.col("k"), F.size("words")
    cuts = several.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), k).alias("head"), part(k + 1, size - k).alias("tail"))
    counts = phrases.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    cuts = cuts.join(counts, ["lang", "head"]).join(counts.toDF("lang", "tail", "r"), ["lang", "tail"])
    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+"))
    cuts = cuts.join(texts.groupBy("lang").agg(F.sum(n_words).alias("n")), "lang")
    score = F.expr("(1000 * cast(a as decimal(15)) * cast(n as decimal(17))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = several.where(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("begin"))
    inner = inner.groupBy("lang", part(F.col("begin"), F.col("length")).alias("phrase")).agg(F.max("a").alias("a"))
    kept = scored.join(inner, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "n", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
