"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over a window of bytes, each keeps its largest
response, and a softmax layer turns these into language probabilities.  A
filter's response is a sum of table rows, one per byte, so applying the net is
table lookups.  It is trained with numpy on the driver, on a bounded sample of
labelled texts, and then applied to all windows of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: About this many labelled texts of each language are learned from, with at most so many windows of each.
TEXTS_PER_LANGUAGE, WINDOWS_PER_TEXT = 1_000, 4
UNKNOWN = "und"

def windows_of(text: str) -> np.ndarray:
    """The whole text as rows of ``WINDOW_BYTES`` bytes, the last one padded with zeros."""
    data = np.frombuffer(text.encode(), np.uint8)
    out = np.zeros((max(1, -(-len(data) // WINDOW_BYTES)), WINDOW_BYTES), np.uint8)
    out.ravel()[: len(data)] = data
    return out


class ByteNet:
    """Multi-width byte filters, max pooling and softmax."""

    def __init__(self, labels: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = rng.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def _pooled(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        best, at = [], []
        for table in self.filters:
            n = x.shape[1] - len(table) + 1
            response = table[0][x[:, :n]]
            for j in range(1, len(table)):
                response += table[j][x[:, j : j + n]]
            best.append(response.max(axis=1))
            at.append(response)
        return np.maximum(np.concatenate(best, axis=1), 0), at

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One row of language probabilities for each window."""
        out = []
        for i in range(0, len(x), 256):
            z = self._pooled(x[i : i + 256])[0] @ self.weights + self.bias
            z = np.exp(z - z.max(axis=1, keepdims=True))
            out.append(z / z.sum(axis=1, keepdims=True))
        return np.concatenate(out)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, rate: float = 0.01, seed: int = 0) -> ByteNet:
        """Minimise cross-entropy with Adam."""
        rng = np.random.default_rng(seed)
        params = [*self.filters, self.weights, self.bias]
        first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for batch in np.array_split(order, max(1, len(x) // 64)):
                windows, step = x[batch], step + 1
                pooled, responses = self._pooled(windows)
                z = pooled @ self.weights + self.bias
                z = np.exp(z - z.max(axis=1, keepdims=True))
                error = z / z.sum(axis=1, keepdims=True)
                error[np.arange(len(batch)), y[batch]] -= 1
                error /= len(batch)
                back = (error @ self.weights.T) * (pooled > 0)
                grads = []
                for k, (table, response) in enumerate(zip(self.filters, responses)):
                    grad, at = np.zeros_like(table), response.argmax(axis=1)
                    own = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(len(table)):
                        np.add.at(grad[j], (windows[np.arange(len(batch))[:, None], at + j], np.arange(FILTERS)[None, :]), own)
                    grads.append(grad)
                grads += [pooled.T @ error, error.sum(axis=0)]
                for p, g, m, v in zip(params, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


def train(docs: DataFrame) -> ByteNet | None:
    """Learn languages from rows ``(text, lang)``; null if no text has both a letter and a language."""
    known = docs.select("text", "lang").where(F.col("lang").isNotNull() & F.rlike("text", F.lit(r"\p{L}")))
    # Copies of a text count once, so that a language made up of copies is learned from as many texts.
    counts = dict(known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"))).collect())
    if not counts:
        return None
    chance = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(TEXTS_PER_LANGUAGE / n)) for lang, n in counts.items()])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                windows = windows_of(text)
                for i in np.unique(np.linspace(0, len(windows) - 1, WINDOWS_PER_TEXT).astype(int)):
                    rows.append((windows[i].tobytes(), lang))
            yield pa.RecordBatch.from_pydict({"window": [r[0] for r in rows], "lang": [r[1] for r in rows]},
                                             pa.schema([("window", pa.binary()), ("lang", pa.string())]))

    rows = sorted(map(tuple, known.where(draw < chance).distinct().mapInArrow(cut, "window binary, lang string").collect()))
    labels = sorted({lang for _, lang in rows})
    if not labels:
        return None
    x = np.frombuffer(b"".join(w for w, _ in rows), np.uint8).reshape(-1, WINDOW_BYTES)
    return ByteNet(labels).fit(x, np.searchsorted(labels, [lang for _, lang in rows]))


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Predict the language of every whole text.

    Learns from the rows of ``docs`` (``doc_id``, ``text``, ``lang``) for which
    ``learn_from`` holds.  Returns one row per input row: ``doc_id``, ``lang_pred``
    and ``score``, the mean probability of that language over the text's windows.

    A null text, or one without a letter, gives ``und`` with score 0, and so does every
    text if there is nothing to learn from.  Null languages are not learned.
    """
    net = train(docs.where(learn_from))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                text = text.as_py() or ""
                if net is None or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0))
                    continue
                mean = net.probabilities(windows_of(text)).mean(axis=0)
                found.append((net.labels[int(mean.argmax())], min(1.0, float(mean.max()))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
