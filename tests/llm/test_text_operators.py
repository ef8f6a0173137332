"""Text operators against plain Python readings, on small invented documents."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from salesmatch.llm import substring_dedup
from salesmatch.llm.decontaminate import find_contamination
from salesmatch.llm.language_id import identify_languages
from salesmatch.llm.license_scan import PHRASES, Automaton, scan_licenses, words_in
from salesmatch.llm.license_texts import MIT, TEMPLATES
from salesmatch.llm.near_dedup import near_duplicates
from salesmatch.llm.substring_dedup import remove_repeats
from salesmatch.llm.tokenization import SPLIT_PATTERN, decode_ids, encode_texts, read_vocabulary
from salesmatch.llm.toxicity import learn_entries, matched_clauses, score_toxicity
from salesmatch.sources.tables import read_table

SCHEMA = "doc_id bigint, text string, lang string, key string, size int, score double"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice("the of and river stone cloud walks under bright seven paper lamps öl".split()) + str(rng.randrange(60)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, shared passages, odd spaces, nothing at all and one very long word."""
    base, other = prose(1, 160), prose(2, 90)
    near = [*base[:40], "changed", *base[41:]]
    return {
        1: " ".join(base), 2: " ".join(base), 3: " ".join(near), 4: " ".join(other[:20] + base[30:95] + other[20:]),
        5: None, 6: "", 7: " \t\n ", 8: "one two", 9: "ONE  two", 10: "one two three four five", 11: "x" * 300_000,
        12: "\n".join(prose(3, 3000) + base[:60]), 13: "again " * 200, 14: "again " * 150, 15: "é ß  Zwölf 12's\r\n\x1c!",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns named like the operators' own, one repeated row and one without an id."""
    rows = [(i, t, "en" if i % 2 else None, "k", 1, 0.5) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "one two", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts: dict, percent: int) -> dict:
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_near_duplicates(docs, texts, empty):
    found = near_duplicates(docs, 85)
    assert found.count() == len(texts) + 2
    rows, groups = by_id(found), brute_groups(texts, 85)
    assert {i: rows[i].component_id for i in texts} == groups and groups[3] == 1
    assert all(rows[i].n_shingles == len(shingles(t)) and rows[i].kept == (groups[i] == i) for i, t in texts.items())
    assert rows[None].component_id == 8 and not rows[None].kept
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_of_many_edits(spark):
    # A large group of copies of one text with up to six changed words each, so that only some are linked.
    rng, base = random.Random(5), prose(9, 120)
    texts = {0: " ".join(base)}
    for i in range(1, 150):
        words = list(base if i % 3 else texts[i - 1].split())
        for _ in range(rng.randrange(1, 7)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    got = by_id(near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), 85))
    assert {i: r.component_id for i, r in got.items()} == brute_groups(texts, 85)


@pytest.mark.parametrize("common", [1, 1000])
def test_repeated_passages(docs, texts, empty, common, monkeypatch):
    # With 1, every shared passage takes the way of passages that very many documents share.
    monkeypatch.setattr(substring_dedup, "COMMON_DOCUMENTS", common)
    first, words = {}, {i: (t or "").encode().split() for i, t in texts.items()}
    for i in sorted(texts):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    found = remove_repeats(docs)
    assert found.columns == [*docs.columns, "kept_text", "n_words", "n_removed"] and found.count() == len(texts) + 2
    rows = by_id(found)
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(50)}
        assert rows[i].kept_text == b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
        assert (rows[i].n_words, rows[i].n_removed, rows[i].text) == (len(own), len(gone), texts[i])
    assert rows[2].n_removed == 160 and rows[14].n_removed == 150 and rows[4].n_removed == 65
    assert remove_repeats(empty).count() == 0


def test_benchmark_passages(spark, docs, texts, empty):
    pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {"a": " ".join(prose(1, 160)[35:60]), "b": "Two", "c": "two, THREE", "d": None, "e": "...", "f": "never seen anywhere at all"}
    table = spark.createDataFrame([(i, t, 7) for i, t in items.items()] + [("a", items["a"], 7)], "item_id string, text string, words int")
    rows = by_id(find_contamination(docs, table))
    for i, text in texts.items():
        own, hit, found = pattern.findall((text or "").encode().lower()), set(), set()
        for item, wording in items.items():
            want = pattern.findall((wording or "").encode().lower())
            n = min(10, len(want))
            for window in {tuple(want[k : k + n]) for k in range(len(want) - n + 1)} if n else ():
                for k in range(len(own) - n + 1):
                    if tuple(own[k : k + n]) == window:
                        hit |= set(range(k, k + n))
                        found.add(item)
        assert (rows[i].n_words, rows[i].n_hit, rows[i].item_ids) == (len(own), len(hit), sorted(found)), i
    assert rows[None].item_ids == ["b"]
    assert find_contamination(empty, table).count() == 0
    assert find_contamination(docs, table.limit(0)).where("n_hit > 0").count() == 0


def test_token_round_trip(docs, texts, empty):
    tiktoken = pytest.importorskip("tiktoken")
    vocabulary = read_vocabulary()
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})
    rows = by_id(decode_ids(encode_texts(docs.where("doc_id <> 11"), vocabulary), vocabulary))
    for i, text in texts.items():
        if i != 11:
            assert rows[i].token_ids == known.encode_ordinary(text or "") and bytes(rows[i].decoded) == (text or "").encode()
    long = decode_ids(encode_texts(docs.where("doc_id = 11"), vocabulary), vocabulary).first()
    assert hashlib.sha256(long.decoded).digest() == hashlib.sha256(texts[11].encode()).digest()
    assert decode_ids(encode_texts(empty, vocabulary), vocabulary).count() == 0


def test_license_wording(spark, docs, empty):
    text = "Released under the MIT License. Licensed under the Apache License, Version 2.0; cc by-nc"
    found = scan_licenses(spark.createDataFrame([(1, text), (2, "mit license"), (3, None)], "doc_id int, text string")).orderBy("doc_id").collect()
    assert (found[0].n_words, found[0].n_phrases, found[0].first_word, found[0].last_word) == (16, 3, 1, 13)
    assert found[0].phrase_labels == ["apache-2", "cc-by-nc", "mit"] and 0 < found[0].score < 1
    assert found[1][1:] == (2, 0, None, None, [], [], 0.0) and found[2][1:] == (0, 0, None, None, [], [], 0.0)
    assert scan_licenses(docs).count() == docs.count() and scan_licenses(empty).count() == 0


def test_no_license_is_taken_for_a_freer_one(spark):
    filled = {label: re.sub(r"<\w+:\d+>", "the copyright holder", text) for text, label in TEMPLATES.items()}
    mit = MIT.replace("<holders:12>", "the authors or copyright holders").replace("{", "").replace("}", "")
    cases = {
        "Creative Commons Attribution 4.0 International License": ["cc-by"], "Creative Commons Attribution-NonCommercial 4.0 International License": ["cc-by-nc"],
        "Creative Commons Attribution-ShareAlike 4.0 License": ["cc-by-sa"], "Creative Commons Attribution-NoDerivs 3.0 Unported License": ["cc-by-nd"],
        "Creative Commons Attribution-Non-Commercial-No Derivatives 2.5 License": ["cc-by-nc-nd"], "Creative Commons Attribution-Other 4.0 License": [],
        "Licensed under CC BY 4.0.": ["cc-by"], "Licensed under CC BY-SA 4.0.": ["cc-by-sa"], "licensed under a Creative Commons CC BY-ND": ["cc-by-nd"],
        "under the terms of the GNU Lesser General Public License": ["lgpl"], "Under the terms of the GNU General Public License": ["gpl"],
        f"(c) A B\n{mit}\nend": ["mit"], mit.replace("free of charge", "for a fee"): [], mit.replace("all copies", "some copies"): [], mit[:400]: [],
        filled["bsd-2"]: ["bsd-2"], filled["bsd-3"]: ["bsd-3"], filled["bsd-3"].replace("may be used", "must be used"): [], filled["bsd-2"].replace("must retain", "may drop"): [],
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")
    assert {i: r.labels for i, r in by_id(scan_licenses(rows)).items()} == dict(enumerate(cases.values()))


def test_phrase_places_equal_a_search_for_each_phrase(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    found = sorted(map(tuple, scan_licenses(docs).select("doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels").collect()))
    want = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if b" ".join(words[i : i + len(phrase.split())]) == phrase.encode()]
        starts = [i for i, _ in places]
        want.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({label for _, label in places})))
    assert found == sorted(want) and any(row[2] for row in found)


def test_template_markup():
    automaton = Automaton("copyright {c} <holder:2> all rights")
    for text, n in [("copyright all rights", 3), ("Copyright (c) A B, all rights", 6), ("copyright a b c d all rights", 0), ("copyright all", 0)]:
        assert automaton.match(words_in(text), 0) == n


def test_languages(spark, docs, empty):
    # Invented words with endings typical of two languages.
    rng = random.Random(4)
    word = {"de": lambda: rng.choice(["der", "ung", "schein", "keit", "über"]), "fr": lambda: rng.choice(["eau", "les", "ment", "être", "qu'il"])}
    rows = [(i, " ".join(word[lang]() for _ in range(rng.randrange(20, 200))), lang) for i in range(200) for lang in [("de", "fr")[i % 2]]]
    rows += [(200, None, "de"), (201, "", "fr"), (202, "12 34 !", "fr"), (203, rows[0][1], None)]
    got = by_id(identify_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"), F.col("doc_id") % 2 < 2))
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang in rows[:200]) and got[203].lang_pred == "de"
    assert {got[i][1:] for i in (200, 201, 202)} == {("und", 0.0)}
    assert identify_languages(docs, F.lit(False)).where("lang_pred <> 'und'").count() == 0
    assert identify_languages(empty, F.lit(True)).count() == 0


def test_toxicity(spark, docs, empty):
    # Invented abuse, so that the grammar has something to find.
    texts = ["You are an idiot. You are trash!", "He is not an idiot.", "She said he was an idiot.", "A calm sentence.", None, "", "idiot"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(0, 1), (3, 0), (99, 1), (4, None)], "doc_id bigint, toxic int")
    score = {i: r.score for i, r in by_id(score_toxicity(made, labels)).items()}
    assert score[0] > 0.7 > score[2] and score[0] > score[6] > score[2] > score[3] and score[1] < 0.5
    assert score[3] == score[4] == score[5] and all(0 <= s <= 1 for s in score.values())
    assert score_toxicity(docs, labels.limit(0)).count() == docs.count() and score_toxicity(empty, labels).count() == 0


def test_abuse_beside_other_marks_and_in_capitals():
    # Invented abuse, next to punctuation outside ASCII and with accented capitals.
    for text in ["¡idiota!", "«connard»", "“idiot”", "IMBÉCIL", "idiot…"]:
        assert matched_clauses(text) == matched_clauses("idiot") != matched_clauses("calm"), text


def test_word_beginnings_of_toxic_texts_are_learned(spark):
    # Invented words: every toxic text has some form of one stem, and none of them is in the lexicon.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abdeilmnorst", k=rng.randint(3, 8)))
    rows = [(i, " ".join([*(word() for _ in range(30)), *(["vequz" + word()] if i % 4 == 0 else []), *(word() for _ in range(9))]), int(i % 4 == 0)) for i in range(400)]
    data = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    entries = learn_entries(data.drop("toxic"), data.drop("text").where("doc_id < 200"))
    assert "vequz" in entries and not {"veq", "vequ"} & entries
    scores = {r.doc_id: r.score for r in score_toxicity(data.drop("toxic"), data.drop("text").where("doc_id < 200")).collect()}
    unseen = [(scores[i] >= 0.7) == bool(toxic) for i, _, toxic in rows if i >= 200]
    assert sum(unseen) >= 190


def test_digits_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "Ein Satz", "de"), (2, "² ½ ٣", None)], "doc_id int, text string, lang string")
    assert by_id(identify_languages(docs, F.lit(True)))[2].lang_pred == "und"


def test_word_beginnings_also_in_many_clean_texts_are_not_learned(spark):
    # Invented words. No partition has many clean texts with "zzmixed", but all of them together do.
    toxic = [(i, "zzmixed zzbad", 1) for i in range(20)]
    clean = [(100 + i, "zzmixed" if i % 10 < 5 else "fine", 0) for i in range(200)]
    data = spark.createDataFrame(spark.sparkContext.parallelize(toxic + clean, 22), "doc_id int, text string, toxic int")
    assert learn_entries(data.drop("toxic"), data.drop("text")) == {"zzbad"}
