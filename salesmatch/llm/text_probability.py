"""Probability of texts under a byte-level context-mixing model, with a word-count baseline.

Every byte is coded by the bits of a fixed prefix code, and each bit is
predicted from the bytes before it.  Predictors for several context lengths look
up how often the bit was one after the same hashed context in the training texts.
Their logits are added with weights that a gate picks, learned online by logistic
regression, and an adaptive map corrects the sum by what followed such sums
before (Mahoney, "Adaptive Weighing of Context Models", 2005).

Everything is learned from all training texts.  The prefix code follows from the
counts of their bytes.  Bits are counted in tables of fixed size that every task
can hold.  Then every task learns weights on its own texts, and the tasks' weights
are averaged (McDonald et al., "Distributed Training Strategies for the Structured
Perceptron", 2010).

The baseline needs the count of every word, and the vocabulary grows with the
corpus.  The most common words are sent to all tasks; the others are looked up
in a join.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage
from salesmatch.llm.collocations import TRIE_KEYS, PhraseTrie
from salesmatch.llm.words import NON_SPACE, text_of_each, texts_buffer, words_of

#: Context lengths in bytes, and the binary logarithm of each one's table size.
ORDERS = {1: 16, 2: 20, 3: 20, 4: 21, 6: 21}
#: Words sent to all tasks: at most 4 MB.
COMMON_WORDS = 1 << 18

_END = 256
_BLOCK, _BLOCK_CELLS = 1 << 21, 1 << 12
#: Learning rate of the mixing weights, and about how many contexts teach them at a time.
RATE, LESSON = 0.02, 1 << 11
#: Weights are added up as whole multiples of this, so that the order of tasks changes nothing.
_GRAIN = 2.0**-20
#: Logits are mapped in steps of 1/8 between -12 and 12.
_STEPS, _LIMIT = 8, 12
BLOCKS = "name int, block int, counts binary"
_MASKS = np.array([0] + [(1 << 64) - (1 << (64 - 8 * n)) for n in range(1, 7)], np.uint64)


class PrefixCode:
    """A Huffman code of the 256 bytes and the end of a text, as paths through its inner nodes."""

    def __init__(self, counts: np.ndarray):
        heap = [(int(n) + 1, symbol, None) for symbol, n in enumerate(counts)]
        heapq.heapify(heap)
        made = len(heap)
        while len(heap) > 1:
            low, high = heapq.heappop(heap), heapq.heappop(heap)
            heapq.heappush(heap, (low[0] + high[0], made, (low, high)))
            made += 1
        paths: list[list[tuple[int, int]]] = [[] for _ in counts]
        todo = [(heap[0], [])]
        while todo:
            (_, name, children), path = todo.pop()
            if children is None:
                paths[name] = path
            else:
                todo += [(child, [*path, (made - 1 - name, bit)]) for bit, child in enumerate(children)]
        self.length = np.array([len(p) for p in paths])
        self.first = np.cumsum(self.length) - self.length
        self.node = np.array([node for p in paths for node, _ in p], np.uint32)
        self.bit = np.array([bit for p in paths for _, bit in p], np.uint8)

    def bits(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Path lengths of the symbols in ``keys``, and the node and bit of every step."""
        symbols = (keys & np.uint64(0xFFFF)).astype(np.int64)
        lengths = self.length[symbols]
        begin = np.cumsum(lengths) - lengths
        steps = np.repeat(self.first[symbols] - begin, lengths) + np.arange(lengths.sum())
        return lengths, self.node[steps], self.bit[steps]


def _steps_of_texts(texts: pa.Array, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(text, key)`` of every symbol of whole texts, their ends last.

    A key holds the six bytes before a symbol, the last one highest, then the symbol
    in 16 bits; it decides the symbol's probability.  Bytes before the text are zero.
    """
    data, offsets = texts_buffer(texts)
    data = data[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    before = np.ndarray(len(data) + 1, "<u8", np.concatenate([np.zeros(8, np.uint8), data]), strides=(1,))
    lengths = np.diff(bounds)
    for a in range(0, len(data), block):
        b = min(len(data), a + block)
        i, j = np.searchsorted(bounds, a, side="right") - 1, np.searchsorted(bounds, b, side="left")
        keys = before[a:b] & _MASKS[6]
        starts, sizes = bounds[i:j], lengths[i:j]
        for n in range(6):
            at = starts[sizes > n] + n - a
            at = at[(at >= 0) & (at < b - a)]
            keys[at] &= _MASKS[n]
        keys |= data[a:b]
        yield np.repeat(np.arange(i, j), np.diff(np.clip(bounds[i : j + 1], a, b))), keys
    if len(lengths):
        yield np.arange(len(lengths)), before[bounds[1:]] & _MASKS[np.minimum(lengths, 6)] | np.uint64(_END)


def _cells(order: int, keys: np.ndarray, lengths: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The table cell of every predicted bit for contexts of ``order`` bytes."""
    context = keys >> np.uint64(64 - 8 * order)
    if order == 1:
        return (np.repeat(context.astype(np.uint32) << np.uint32(8), lengths)) | nodes
    context = ((context * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    cells = np.repeat(context, lengths)
    cells ^= nodes * np.uint32(0x85EBCA6B)
    cells *= np.uint32(0xC2B2AE35)
    cells >>= np.uint32(32 - ORDERS[order])
    return cells


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of sorted ``keys`` and their counts."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    return keys[at], np.diff(np.append(at, len(keys)))


def _blocks(name: int, table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The blocks of a table of counts that hold any, as rows of ``BLOCKS``."""
    blocks = np.pad(table, (0, -len(table) % (2 * _BLOCK_CELLS))).reshape(-1, 2 * _BLOCK_CELLS)
    for i in np.flatnonzero(blocks.any(axis=1)).tolist():
        width = np.min_scalar_type(int(blocks[i].max()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([name], pa.int32()), pa.array([i], pa.int32()), pa.array([blocks[i].astype(width).tobytes()])], ["name", "block", "counts"])


def _summed(partial: DataFrame, sizes: dict[int, int]) -> dict[int, np.ndarray]:
    """Tables of the given sizes, added up from the rows of ``_blocks`` of all tasks."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int32()), pa.array([total.tobytes()])],
                                              ["name", "block", "counts"])

        for batch in batches:
            for name, block, counts in zip(*map(pa.Array.to_pylist, batch.columns)):
                if (name, block) != key:
                    if key:
                        yield done()
                    key, total = (name, block), np.zeros(2 * _BLOCK_CELLS, np.int64)
                total += np.frombuffer(counts, f"u{len(counts) // len(total)}").astype(np.int64)
        if key:
            yield done()

    merged = partial.repartition("name", "block").sortWithinPartitions("name", "block").mapInArrow(merge, BLOCKS)
    width = 2 * _BLOCK_CELLS
    tables = {name: np.zeros(size + -size % width, np.int64) for name, size in sizes.items()}
    for name, block, counts in merged.toLocalIterator():
        tables[name][block * width : (block + 1) * width] = np.frombuffer(counts, np.int64)
    return {name: tables[name][:size] for name, size in sizes.items()}


def _count_bytes(texts: DataFrame) -> np.ndarray:
    """How often each of the 256 bytes stands in all texts, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_END + 1, np.int64)
        for batch in batches:
            data, offsets = texts_buffer(batch.column(0))
            for i in range(int(offsets[0]), int(offsets[-1]), _BLOCK):
                total[:_END] += np.bincount(data[i : min(i + _BLOCK, int(offsets[-1]))], minlength=_END)
            total[_END] += batch.num_rows
        yield from _blocks(0, total)

    return _summed(texts.select("text").mapInArrow(count, BLOCKS), {0: _END + 1})[0]


def _count_contexts(texts: DataFrame, code: PrefixCode) -> dict[int, np.ndarray]:
    """Per context length, how often each cell's bit was zero and one, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {order: np.zeros(2 << size, np.int64) for order, size in ORDERS.items()}
        for batch in batches:
            for _, keys in _steps_of_texts(batch.column(0), _BLOCK):
                keys, times = _distinct(np.sort(keys))
                lengths, nodes, bits = code.bits(keys)
                times = np.repeat(times, lengths)
                for order, table in tables.items():
                    np.add.at(table, _cells(order, keys, lengths, nodes) * np.int64(2) + bits, times)
        for order, table in tables.items():
            yield from _blocks(order, table)

    return _summed(texts.select("text").mapInArrow(count, BLOCKS), {order: 2 << size for order, size in ORDERS.items()})


def _logits(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + np.float32(0.2)) / (zeros + np.float32(0.2)), dtype=np.float32)


@dataclass
class ContextMixer:
    """Weights per gate and the adaptive map over tables of logits."""

    code: PrefixCode
    tables: dict[int, np.ndarray]
    weights: np.ndarray
    refined: np.ndarray

    @staticmethod
    def _gates(nodes: np.ndarray, logits: list[np.ndarray]) -> np.ndarray:
        """Bits share weights if they stand at one node and have evidence in the same of the two longest contexts."""
        return nodes.astype(np.int64) * 4 + (logits[-1] != 0) * 2 + (logits[-2] != 0)

    @staticmethod
    def _place(nodes: np.ndarray, z: np.ndarray) -> np.ndarray:
        """The cell of the adaptive map for a node and a mixed logit."""
        level = (np.clip(z, -_LIMIT, _LIMIT) * _STEPS + (_LIMIT * _STEPS + 0.5)).astype(np.int64)
        return nodes * np.int64(2 * _LIMIT * _STEPS + 1) + level

    @classmethod
    def learn(cls, code: PrefixCode, counts: dict[int, np.ndarray], texts: DataFrame) -> ContextMixer:
        """Fit weights and map on all ``texts``; every bit is predicted from ``counts`` without itself."""
        levels, gates, width = 2 * _LIMIT * _STEPS + 1, 4 * len(code.length), len(ORDERS)
        start = np.full((gates, width), 1 / 3, np.float32)
        counts = {order: table.astype(np.float32).reshape(-1, 2).T for order, table in counts.items()}
        # The logit that a cell gives to a zero and to a one that are not counted themselves.
        tables = {order: np.stack([_logits(np.maximum(zeros - 1, 0), ones), _logits(zeros, np.maximum(ones - 1, 0))], axis=1).ravel()
                  for order, (zeros, ones) in counts.items()}

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, lessons = start.copy(), np.zeros(gates, np.int64)
            seen = np.zeros(len(code.length) * levels * 2, np.int64)
            for batch in batches:
                for _, keys in _steps_of_texts(batch.column(0), _BLOCK):
                    keys, times = _distinct(np.sort(keys))
                    # Every lesson takes contexts from the whole block.
                    n = -(-len(keys) // LESSON)
                    for i in range(n):
                        cls._lesson(code, tables, keys[i::n], times[i::n], weights, lessons, seen)
            # Weights lie far inside -1,000 to 1,000; moved up, they add up as counts do.
            moved = np.round((np.clip(weights, -1000, 1000) + 1000.0) / _GRAIN).astype(np.int64) * lessons[:, None]
            for name, table in enumerate((lessons, moved.ravel(), seen)):
                yield from _blocks(name, table)

        sizes = {0: gates, 1: gates * width, 2: len(code.length) * levels * 2}
        lessons, moved, seen = _summed(texts.select("text").mapInArrow(fit, BLOCKS), sizes).values()
        learned = moved.reshape(gates, width) * _GRAIN / np.maximum(lessons, 1)[:, None] - 1000
        weights = np.where(lessons[:, None] > 0, learned, start).astype(np.float32)
        centres = (np.arange(levels) - _LIMIT * _STEPS) / _STEPS
        expected = np.stack([1 / (1 + np.exp(centres)), 1 / (1 + np.exp(-centres))], axis=1) * 4
        seen = seen.reshape(-1, 2) + np.tile(expected, (len(code.length), 1))
        refined = np.log10(seen / seen.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(code, {order: _logits(*table) for order, table in counts.items()}, weights, refined)

    @classmethod
    def _lesson(cls, code: PrefixCode, tables: dict[int, np.ndarray], keys: np.ndarray, times: np.ndarray,
                weights: np.ndarray, lessons: np.ndarray, seen: np.ndarray) -> None:
        """Learn from the bits of ``keys``, each of which stands so many ``times``; changes the last three arrays."""
        lengths, nodes, bits = code.bits(keys)
        times = np.repeat(times, lengths)
        logits = [table[_cells(order, keys, lengths, nodes) * np.int64(2) + bits] for order, table in tables.items()]
        gates = cls._gates(nodes, logits)
        z = weights[:, 0][gates] * logits[0]
        for k in range(1, len(logits)):
            z += weights[:, k][gates] * logits[k]
        np.add.at(seen, cls._place(nodes, z) * 2 + bits, times)
        error = (bits - 1 / (1 + np.exp(-np.clip(z, -30, 30)))) * times
        met = np.bincount(gates, times, len(weights))
        for k, logit in enumerate(logits):
            weights[:, k] += RATE * np.bincount(gates, error * logit, len(weights)) / (1 + met)
        lessons += met > 0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The decimal logarithm of every text's probability; a null text counts as empty."""
        total = np.zeros(len(texts))
        for of, keys in _steps_of_texts(texts, _BLOCK):
            order = np.argsort(keys)
            distinct, times = _distinct(keys[order])
            logs = np.empty(len(distinct))
            for i in range(0, len(distinct), 1 << 14):
                logs[i : i + (1 << 14)] = self._logs(distinct[i : i + (1 << 14)])
            each = np.empty(len(keys))
            each[order] = np.repeat(logs, times)
            total += np.bincount(of, each, len(total))
        return total

    def _logs(self, keys: np.ndarray) -> np.ndarray:
        lengths, nodes, bits = self.code.bits(keys)
        logits = [table[_cells(order, keys, lengths, nodes)] for order, table in self.tables.items()]
        gates = self._gates(nodes, logits)
        z = self.weights[:, 0][gates] * logits[0]
        for k in range(1, len(logits)):
            z += self.weights[:, k][gates] * logits[k]
        return np.add.reduceat(self.refined.ravel()[self._place(nodes, z) * 2 + bits], np.cumsum(lengths) - lengths)


def train(texts: DataFrame) -> ContextMixer:
    """Learn the model from all non-null ``text`` values."""
    texts = texts.select("text").where("text is not null")
    code = PrefixCode(_count_bytes(texts))
    return ContextMixer.learn(code, _count_contexts(texts, code), texts)


def _word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)``: a 64-bit hash of every distinct word and its count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for batch in batches:
            for _, _, words, _, _ in words_of(batch.column(0), NON_SPACE, lower=True):
                trie.add(words)
                while len(trie) > TRIE_KEYS:
                    yield trie.spill()
        yield trie.spill(whole=True)

    runs = texts.select("text").mapInArrow(count, "key bigint, n bigint")
    return cut_lineage(runs.groupBy(F.col("key").alias("word")).agg(F.sum("n").alias("n")), "word_counts")


def _common_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the most common words, at most ``COMMON_WORDS``, sorted by hash."""
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("size")).count().collect()
    total, least = 0, 64
    for size, n in sorted(sizes, reverse=True):
        total += n
        if total > COMMON_WORDS:
            break
        least = size
    rows = counts.where(F.floor(F.log2("n")) >= least).toArrow()
    words, n = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(words)
    return words[order], n[order]


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Logarithmic probability of every whole text under the mixing model and under word counts.

    Reads ``doc_id`` and ``text`` and learns from the rows for which ``learn_from`` holds.  Returns
    one row per input row: ``doc_id``; ``n_tokens``, its words and one end; ``n_known``, those that
    the training texts have; ``train_tokens``, the tokens of all training texts; ``base_score``, the sum of
    ``log10((c + 0.1) / (N + 0.1 * (V + 1)))`` over tokens with ``c`` of ``N`` training tokens,
    ``V`` of them distinct; ``score``, the model's ``log10`` probability; and ``bits_per_byte``, the
    same in bits for each byte and the end.

    A-Z count as a-z in words, not in bytes.  Null and empty texts have only their end.  Repeated
    rows count each time they are learned from.  Without training texts nothing is known, and
    the model gives every text a probability by its untrained code.
    """
    learned = docs.where(learn_from)
    counts = _word_counts(learned)
    n_words, n_distinct = counts.agg(F.sum("n"), F.count("*")).first()
    n_texts = learned.count()
    n_train = (n_words or 0) + n_texts
    v_train = n_distinct + (n_texts > 0)
    common, common_n = _common_words(counts)
    model = train(learned)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            size = np.diff(texts_buffer(texts)[1])
            n_tokens, n_known, logs = np.ones(len(texts), np.int64), np.full(len(texts), int(n_texts > 0)), np.full(len(texts), math.log10(n_texts + 0.1))
            rare, n_rare = [np.zeros(0, np.uint64)], np.zeros(len(texts), np.int64)
            for first, per_text, words, _, _ in words_of(texts, NON_SPACE, lower=True):
                of, span = text_of_each(per_text), slice(first, first + len(per_text))
                at = np.minimum(np.searchsorted(common, words), max(len(common) - 1, 0))
                found = common[at] == words if len(common) else np.zeros(len(words), bool)
                n_tokens[span] += per_text
                n_known[span] += np.bincount(of[found], minlength=len(per_text))
                logs[span] += np.bincount(of[found], np.log10(common_n[at[found]] + 0.1), len(per_text))
                n_rare[span] = np.bincount(of[~found], minlength=len(per_text))
                rare.append(words[~found])
            offsets = pa.array(np.concatenate([[0], np.cumsum(n_rare)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (size, n_tokens, n_known, logs)),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rare).view(np.int64))), pa.array(model.scores(texts))],
                ["doc_id", "n_bytes", "n_tokens", "n_known", "logs", "rare", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, n_tokens bigint, n_known bigint, logs double, rare array<bigint>, score double"
    scored = cut_lineage(docs.select("doc_id", "text").mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored_texts")

    looked = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    looked = looked.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more_logs"), F.count("n").alias("more_known"))
    log_total = F.lit(math.log10(n_train + 0.1 * (v_train + 1)))
    return scored.join(looked, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * log_total).alias("base_score"), "score",
        (-F.col("score") / math.log10(2) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))
