"""License wording in documents, by matching template markup with token automata.

A template is license wording with two kinds of markup: ``{words}`` may be
left out, and ``<name:n>`` stands for any text of up to ``n`` words, such as a
holder or a version.  All other words are mandatory.  Every template is compiled
into an automaton over words, and a place in a text matches if the automaton
accepts the words from there on.  Of templates that match from one place the
longest counts, so ``CC BY-SA`` is not taken for ``CC BY``.  Case and punctuation
don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from salesmatch.llm.license_texts import TEMPLATES
from salesmatch.llm.words import words_in

#: Short phrases that name a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_MARKUP = re.compile(r"\{(?P<optional>[^}]*)\}|<\w+:(?P<any>\d+)>|(?P<word>[^\s{}<>]+)")


class Automaton:
    """Accepts the word sequences that a template allows.

    ``steps[s]`` lists the moves from state ``s`` as ``(word, next state)``.  A
    move with the word ``None`` takes any word, one with ``b""`` takes none.
    """

    def __init__(self, template: str):
        self.steps: list[list[tuple[bytes | None, int]]] = [[]]
        for part in _MARKUP.finditer(template):
            begin = len(self.steps) - 1
            if part["any"]:
                for _ in range(int(part["any"])):
                    self._then(None)
            else:
                for word in words_in(part["optional"] or part["word"]):
                    self._then(word)
            end = len(self.steps) - 1
            if part["any"]:
                for state in range(begin, end):
                    self.steps[state].append((b"", end))
            elif part["optional"]:
                self.steps[begin].append((b"", end))
        self.first_words = {word for state in self._reached({0}) for word, _ in self.steps[state] if word}

    def _then(self, word: bytes | None) -> None:
        self.steps[-1].append((word, len(self.steps)))
        self.steps.append([])

    def _reached(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for word, after in self.steps[todo.pop()]:
                if word == b"" and after not in states:
                    states.add(after)
                    todo.append(after)
        return states

    def match(self, words: list[bytes], start: int) -> int:
        """The number of words of the longest match from ``start``, or 0."""
        states, longest, at = self._reached({0}), 0, start
        while states and at < len(words):
            states = self._reached({after for s in states for word, after in self.steps[s] if word is None or word == words[at]})
            at += 1
            if len(self.steps) - 1 in states:
                longest = at - start
        return longest


@cache
def _by_first_word(templates: tuple[tuple[str, str], ...]) -> dict[bytes, list[tuple[Automaton, str]]]:
    found: dict[bytes, list[tuple[Automaton, str]]] = {}
    for template, label in templates:
        automaton = Automaton(template)
        for word in automaton.first_words:
            found.setdefault(word, []).append((automaton, label))
    return found


def _matches(words: list[bytes], by_word: dict[bytes, list[tuple[Automaton, str]]], starts: list[int]) -> list[tuple[int, int, str]]:
    return [(i, n, label) for i in starts for automaton, label in by_word.get(words[i], ()) if (n := automaton.match(words, i))]


def _longest(matches: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The matches that no longer one from the same place replaces."""
    most: dict[int, int] = {}
    for i, n, _ in matches:
        most[i] = max(n, most.get(i, 0))
    return [match for match in matches if match[1] == most[match[0]]]


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Find license phrases and templates in whole texts.

    Reads ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``,
    ``n_words``; ``n_phrases``, ``first_word`` and ``last_word`` for the places
    where a phrase starts (the last two null without any); ``phrase_labels``
    and ``labels`` (distinct and sorted, the second with the templates' too);
    ``score``, which grows from 0 towards 1 with the longest exact wording.

    Null and empty texts have no words and so no labels.  Repeated rows give
    repeated results, and an empty table an empty one.
    """
    plain, marked = tuple(phrases.items()), tuple(templates.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_phrase, by_template = _by_first_word(plain), _by_first_word(marked)
        first_words = by_phrase.keys() | by_template.keys()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = words_in(text.as_py())
                starts = [i for i, w in enumerate(words) if w in first_words]
                base, more = _matches(words, by_phrase, starts), _longest(_matches(words, by_template, starts))
                labels = {label for _, _, label in base}
                places = [i for i, _, _ in base]
                longest = max((n for _, n, _ in base + more), default=0)
                rows.append((len(words), len(base), min(places, default=None), max(places, default=None), sorted(labels),
                             sorted(labels | {label for _, _, label in more}), longest / (longest + 2)))
            columns = list(zip(*rows)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, schema.values()))],
                                             ["doc_id", *schema])

    schema = {"n_words": pa.int64(), "n_phrases": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
              "phrase_labels": pa.list_(pa.string()), "labels": pa.list_(pa.string()), "score": pa.float64()}
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words bigint, n_phrases bigint, first_word bigint, last_word bigint, "
              "phrase_labels array<string>, labels array<string>, score double")
