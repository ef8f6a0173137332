"""Words and word-sequence hashes of whole text columns, computed with numpy inside tasks.

The texts of an Arrow batch lie in one byte buffer.  Words are found and
hashed over that buffer in blocks, so no Python object is made per word and
memory stays in proportion to one block, however long a single text is.

Hashes have 64 bits and depend only on the bytes hashed, so they agree
between tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage

#: Byte classes of the two word definitions: a word is a longest run of these bytes.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_KEEP_CASE = np.arange(256, dtype=np.uint8)
_LOWER_CASE = _KEEP_CASE.copy()
_LOWER_CASE[0x41:0x5B] += 0x20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of the 64-bit integers whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS, _INVERSE_POWERS = _powers(_BASE, _BLOCK), _powers(_BASE_INVERSE, _BLOCK)


def texts_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the n + 1 offsets of its texts; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def _block_words(data: np.ndarray, cuts: np.ndarray, word_bytes: np.ndarray, codes: np.ndarray):
    """Starts, ends and hashes of the words in ``data``; no word crosses a position in ``cuts``."""
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = cuts[cuts > 0] - 1
    last[ends] = inside[ends]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    terms = codes[data]
    terms *= _POWERS[: len(data)] if len(data) <= _BLOCK else _powers(_BASE, len(data))
    terms[~inside] = 0
    hashes = np.add.reduceat(terms, starts)
    hashes *= _INVERSE_POWERS[starts] if len(data) <= _BLOCK else _powers(_BASE_INVERSE, len(data))[starts]
    return starts, ends, mix(hashes)


def words_of(
    texts: pa.Array, word_bytes: np.ndarray, lower: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the words of consecutive whole texts, about a megabyte of text at a time.

    Each item is ``(first text, word counts, hashes, starts, ends)``: the index of
    its first text in ``texts``, the number of words of each of its texts, and for
    all their words in order the hash and the byte range in ``texts_buffer(texts)``.
    ``lower`` folds A-Z to a-z before hashing.
    """
    codes = _BYTE_CODE[_LOWER_CASE if lower else _KEEP_CASE]
    data, offsets = texts_buffer(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _BLOCK, side="right")) - 1)
        parts, at, end = [], int(offsets[i]), int(offsets[j])
        bounds = offsets[i : j + 1]
        while at < end:
            stop = min(end, at + _BLOCK)
            if stop < end:  # only inside a single long text: cut it between two words
                gaps = np.flatnonzero(~word_bytes[data[at:stop]])
                stop = at + int(gaps[-1]) + 1 if len(gaps) else _next_gap(data, stop, end, word_bytes)
            cuts = bounds[(bounds >= at) & (bounds < stop)] - at
            starts, ends, hashes = _block_words(data[at:stop], cuts, word_bytes, codes)
            parts.append((starts + at, ends + at, hashes))
            at = stop
        starts, ends, hashes = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)]
        yield i, np.diff(np.searchsorted(starts, bounds)), hashes, starts, ends
        i = j


def _next_gap(data: np.ndarray, at: int, end: int, word_bytes: np.ndarray) -> int:
    """The first position from ``at`` that belongs to no word, or ``end``."""
    while at < end:
        gaps = np.flatnonzero(~word_bytes[data[at : at + _BLOCK]])
        if len(gaps):
            return min(end, at + int(gaps[0]))
        at += _BLOCK
    return end


_SEQUENCE_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n``-word sequences that start at each word but the last ``n - 1``.

    Doubles the hashed length, so the cost grows with the logarithm of ``n``.
    """
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total, done, step, power, length = None, 0, words, _SEQUENCE_BASE, 1
    while True:
        if n & length:
            part = step[done : done + len(words) - n + 1]
            total = part.copy() if total is None else total * power + part
            done += length
        length *= 2
        if length > n:
            return mix(total)
        step = step[: len(step) - length // 2] * power + step[length // 2 :]
        power = np.uint64(int(power) ** 2 % 2**64)


def text_of_each(counts: np.ndarray) -> np.ndarray:
    """For each word, the index of its text among texts of ``counts`` words."""
    return np.repeat(np.arange(len(counts)), counts)


def spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and positions of the half-open ranges ``starts`` to ``stops``, one after another."""
    lengths = stops - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return offsets, np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def in_one_struct(df: DataFrame, without: Iterable[str] = ()) -> Column:
    """All columns of ``df`` but those in ``without`` as one struct column, whatever their names."""
    dropped = set(without)
    return F.struct(*[df[f"`{c}`"].alias(c) for c in df.columns if c not in dropped])


#: Rows and bytes of text that a task hands to Python at a time when texts are read for their hashes.
SMALL_BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000", "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def stored_in_small_batches(df: DataFrame, label: str) -> DataFrame:
    """``cut_lineage`` for tables that Python makes from texts and that leave little memory for batches of texts."""
    conf = df.sparkSession.conf
    before = {name: conf.get(name) for name in SMALL_BATCH}
    try:
        for name, value in SMALL_BATCH.items():
            conf.set(name, value)
        return cut_lineage(df, label)
    finally:
        for name, value in before.items():
            conf.set(name, value)


# A-Z become lower case; ASCII characters other than letters and digits separate words.
_TO_WORDS = bytes(_LOWER_CASE[b] if LETTERS_AND_DIGITS[b] else 0x20 for b in range(256))


def words_in(text: str | None) -> list[bytes]:
    """The words of one text: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_TO_WORDS).split()


#: Size of the filters sent to every task: one megabyte, whatever the number of values.
FILTER_BITS = 23


def bit_filter(values: DataFrame, size: int = FILTER_BITS) -> np.ndarray:
    """``2 ** size`` bits, set at the hashes in the only column of ``values``; at most ``2 ** (size - 6)`` rows are collected."""
    place = F.col(values.columns[0]).bitwiseAND((1 << size) - 1).alias("place")
    bits = values.select(place).select(F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, int(place & 63))").alias("bit"))
    rows = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (size - 6), np.int64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among the filter's values; never false for one that is."""
    low = hashes & np.uint64(64 * len(bits) - 1)
    return (bits[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) > 0
