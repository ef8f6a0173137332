"""Toxicity of texts, by a weighted finite-state grammar over clauses.

Words become tags (insult, threat, target, negation, reported speech).  Small
transducers rewrite the tags one after another: a negated insult, one that
someone is reported to have said, and one aimed at somebody each get a tag of
their own.  They are composed into one transducer, which reads every clause
once and keeps the heaviest tag on its path.  A text's score follows from how
many clauses of each kind it has, with weights learned from labelled texts.

The given words cover few forms of few languages.  Word beginnings that stand
almost only in texts labelled toxic are therefore added to the grammar as
entries with a tag of their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage

#: Words of each tag in English, German, French and Spanish.
LEXICON = {
    "insult": "idiot idiots moron morons loser losers clown clowns pathetic worthless trash scum stupid disgusting dumb imbecile "
              "jerk fool garbage filth vermin creep coward freak pig bastard bitch asshole retard dumbass scumbag "
              "trottel dummkopf arschloch abschaum versager widerlich idioten schwachkopf "
              "imbécile connard salaud crétin ordure minable abruti débile "
              "idiota imbécil estúpido estúpida basura escoria asqueroso payaso patético",
    "threat": "kill hurt destroy beat stab shoot strangle murder burn töten umbringen verprügeln tuer frapper détruire "
              "matar golpear destruir",
    "target": "you your you're u they them he she du dich dir ihr euch sie tu te toi vous tú usted ustedes vosotros",
    "negation": "not never no isn't aren't don't nobody nicht kein keine nie pas jamais aucun nunca tampoco",
    "report": "said says told wrote claimed quoted reported sagte schrieb dit écrit déclaré dijo escribió",
}
#: Tags of matched clauses with the weights that learning starts from.
WEIGHTS = {"insult": 2.0, "aimed insult": 3.0, "aimed threat": 2.5, "threat": 0.3, "reported": 0.3, "negated": 0.1, "learned": 2.0}
#: Lengths of learned word beginnings, and how many texts must have one, at least this share of them toxic.
BEGINNINGS, LEAST_TEXTS, LEAST_SHARE = range(3, 9), 8, 0.98
#: The most frequent entries up to this number are learned.
MOST_ENTRIES = 5_000
#: One in so many clean texts is read first, to rule out beginnings that are common in clean texts.
CLEAN_PART = 32
#: Words whose tags a task remembers before it starts afresh.
REMEMBERED = 200_000

_TAGS = {word: tag for tag, words in LEXICON.items() for word in words.split()}
_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:,\n]")
_SYMBOLS = ("other", *LEXICON, "aimed insult", "aimed threat", "reported", "negated", "learned")

#: ``(state, tag) -> (next state, tag written)``; state 0 starts a clause.
Transducer = dict[tuple[int, str], tuple[int, str]]


def scope(opener: str, rewrites: dict[str, str], length: int | None = None) -> Transducer:
    """Rewrites tags that follow ``opener`` in a clause, within ``length`` words if given."""
    states = (length or 1) + 1
    out: Transducer = {}
    for state in range(states):
        for tag in _SYMBOLS:
            after = states - 1 if tag == opener else max(0, state - 1) if length else state
            out[state, tag] = after, rewrites.get(tag, tag) if state else tag
    return out


def compose(a: Transducer, b: Transducer) -> Transducer:
    """The transducer that feeds what ``a`` writes to ``b``."""
    n = 1 + max(state for state, _ in b)
    return {(s * n + t, tag): (after_a * n + b[t, written][0], b[t, written][1])
            for (s, tag), (after_a, written) in a.items() for t in range(n)}


@cache
def grammar() -> Transducer:
    negated = scope("negation", {"insult": "negated", "threat": "negated"}, length=3)
    reported = scope("report", {"insult": "reported", "threat": "reported"})
    aimed = scope("target", {"insult": "aimed insult", "threat": "aimed threat"})
    return compose(compose(negated, reported), aimed)


class Matcher:
    """Matches clauses with the grammar and ``entries``, word beginnings learned from toxic texts."""

    def __init__(self, entries: frozenset[str] = frozenset()):
        self._entries, self._tags, self._triggers = entries, dict(_TAGS), set()
        self._forget()

    def _forget(self) -> None:
        self._tags = dict(_TAGS)
        self._triggers = {w for w, tag in _TAGS.items() if tag in ("insult", "threat")}

    def _learn(self, words: set[str]) -> None:
        if len(self._tags) + len(words) > REMEMBERED:
            self._forget()
        for word in words.difference(self._tags):
            known = any(word[:n] in self._entries for n in BEGINNINGS)
            self._tags[word] = "learned" if known else "other"
            if known:
                self._triggers.add(word)

    def clauses(self, text: str | None) -> list[int]:
        """How many clauses of ``text`` match with each tag in ``WEIGHTS`` as their heaviest."""
        counts = dict.fromkeys(WEIGHTS, 0)
        tokens = _TOKEN.findall((text or "").lower())
        words = set(tokens)
        self._learn(words)
        if not self._triggers.isdisjoint(words):
            steps, tags, state, best = grammar(), self._tags, 0, None
            for token in [*tokens, "."]:
                if token in ".!?;:,\n":
                    if best:
                        counts[best] += 1
                    state, best = 0, None
                    continue
                state, tag = steps[state, tags.get(token, "other")]
                if tag in WEIGHTS and (best is None or WEIGHTS[tag] > WEIGHTS[best]):
                    best = tag
        return list(counts.values())


def matched_clauses(text: str | None) -> list[int]:
    """How many clauses of ``text`` match the grammar without learned entries."""
    return Matcher().clauses(text)


def _words_to_learn(text: str) -> set[str]:
    return set(_TOKEN.findall(text.lower())).difference(_TAGS)


def _count_beginnings(labelled: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each word beginning stands; rare ones of clean texts may be left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(*map(pa.Array.to_pylist, batch.columns)):
                seen[int(toxic > 0)].update({w[:n] for w in _words_to_learn(text) for n in BEGINNINGS if len(w) >= n})
        for toxic, found in seen.items():
            rows = [(w, n) for w, n in found.items() if toxic or w in seen[1] or n >= LEAST_TEXTS]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in rows], pa.string()), pa.array([n * toxic for _, n in rows], pa.int64()),
                 pa.array([n * (1 - toxic) for _, n in rows], pa.int64())], ["word", "toxic", "clean"])

    return labelled.select("text", "toxic").mapInArrow(count, "word string, toxic bigint, clean bigint").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _texts_with(docs: DataFrame, beginnings: frozenset[str]) -> DataFrame:
    """``(doc_id, word)`` for each of the word beginnings that a text has."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shortest = BEGINNINGS[0]
        starts = {b[:shortest] for b in beginnings}
        for batch in batches:
            found = []
            for text in batch.column(1):
                words = [w for w in _words_to_learn(text.as_py()) if w[:shortest] in starts]
                found.append(beginnings.intersection(w[:n] for w in words for n in BEGINNINGS))
            at = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array([b for f in found for b in f], pa.string())], ["doc_id", "word"])

    return docs.mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, word string")


def learn_entries(docs: DataFrame, labels: DataFrame) -> frozenset[str]:
    """Word beginnings that mark toxic texts, counted once per text over all labelled ones.

    Of beginnings that stand in nearly the same texts, the longest is taken.

    Toxic texts are few.  They and one in ``CLEAN_PART`` clean texts rule out most beginnings; only
    where the others stand is then joined to the labels of all clean texts, not the texts themselves.
    """
    docs = docs.select("doc_id", "text").where("text is not null")
    labels = labels.select("doc_id", "toxic").where("toxic is not null")
    marks = (F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.coalesce("clean", F.lit(0))))
    # Stored, so that Spark knows how small these labels are and sends them to the texts.
    first = cut_lineage(labels.where((F.col("toxic") > 0) | (F.xxhash64("doc_id") % CLEAN_PART == 0)), "first_labels")
    possible = cut_lineage(_count_beginnings(docs.join(first, "doc_id")).where(marks).select("word", "toxic"), "possible_entries")
    places = _texts_with(docs, frozenset(r[0] for r in possible.select("word").collect()))
    clean = places.join(labels.where("toxic <= 0"), "doc_id").groupBy("word").agg(F.count("*").alias("clean"))
    marked = possible.join(clean, "word", "left").where(marks)
    found = dict(marked.select("word", "toxic").orderBy(F.desc("toxic"), "word").limit(MOST_ENTRIES).collect())
    shorter = {w[:n] for w, toxic in found.items() for n in BEGINNINGS if n < len(w) and toxic >= 0.9 * found.get(w[:n], 2 * toxic)}
    return frozenset(found.keys() - shorter)


def _fit(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Logistic weights (the last is the intercept), drawn towards ``WEIGHTS``, from counts of equal rows."""
    start = np.append(list(WEIGHTS.values()), -3.0)
    x, w = np.column_stack([x, np.ones(len(x))]), start.copy()
    hold = np.append(np.full(len(WEIGHTS), 1.0), 0.01)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        n = toxic + clean
        slope = x.T @ (toxic - n * p) - hold * (w - start)
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(hold), slope)
        w += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-9:
            break
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text from 0 to 1; a higher score means more likely toxic.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1)
    for the documents to learn from.  All of these count: equal clause counts are summed
    first, so only their few combinations reach the driver.  Returns one row per input
    row: ``doc_id``, ``score`` and ``clauses`` (matched clauses by kind, as in ``WEIGHTS``).

    Null and empty texts match nothing and get the score of texts without a match.
    Null labels teach nothing; without any labels the starting weights hold.  Repeated rows
    get equal scores and teach once each.  An empty table gives an empty result.
    """
    entries = learn_entries(docs, labels)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(entries)
        for batch in batches:
            found = [matcher.clauses(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "clauses"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    matched = docs.select("doc_id", "text").mapInArrow(match, f"doc_id {kind}, clauses array<int>")
    # The number of binary digits: every further clause counts, ever less, and few combinations arise.
    levels = F.transform("clauses", lambda n: F.when(n > 0, F.length(F.bin(n))).otherwise(0))
    matched = cut_lineage(matched.withColumn("levels", levels), "matched_clauses")
    rows = matched.join(labels.select("doc_id", "toxic").where("toxic is not null"), "doc_id").groupBy("levels").agg(
        F.sum("toxic"), F.sum(1 - F.col("toxic"))).orderBy("levels").collect()
    x = np.array([r[0] for r in rows], float).reshape(len(rows), len(WEIGHTS))
    *weights, intercept = _fit(x, np.array([r[1] for r in rows], float), np.array([r[2] for r in rows], float)).tolist()
    total = sum((F.col("levels")[i] * w for i, w in enumerate(weights)), F.lit(intercept))
    return matched.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"), "clauses")
