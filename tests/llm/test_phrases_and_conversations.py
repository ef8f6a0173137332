"""Phrase mining, text probability and conversation repair against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import heapq
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmatch.llm import collocations as collocations_module
from salesmatch.llm.collocations import PhraseTrie, collocations
from salesmatch.llm.conversation_repair import END, costs_before, repair_report, trace
from salesmatch.llm.text_probability import ContextMixer, PrefixCode, score_texts, train


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def phrases_by_counting(rows: list[tuple], least: int, best: int) -> list[tuple]:
    counts, n_words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n_words[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, seen in counts.items():
        found = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if a >= seen[p[i : i + n]]}
        scored = []
        for p in found.keys() - inner:
            score, k = min((1000 * seen[p] * n_words[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -seen[p], " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, text.decode(), -a, left, right, n_words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, best", [(5, 2_000), (20, 50)])
def test_phrases_equal_counting(spark, odd_dir, least, best):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    got = sorted(map(tuple, collocations(docs, least, best).collect()))
    assert got and got == phrases_by_counting([tuple(r) for r in docs.select("text", "lang").collect()], least, best)


def test_phrases_of_odd_texts(spark):
    rows = [("a b. a b\ta b", None), ("A B", "und"), ("", "en"), (None, "en"), ("é é é é", "fr"), ("a b " * 5_000, "xx")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, key int")
    got = sorted(map(tuple, collocations(docs, least=2).collect()))
    assert got == phrases_by_counting(rows, 2, 2_000)
    assert collocations(docs.where("false")).isEmpty()


def test_trie_bursts_and_spills_without_losing_counts():
    keys = np.random.default_rng(1).integers(0, 1 << 20, 200_000).astype(np.uint64) << np.uint64(44)
    trie, total = PhraseTrie(), Counter()
    for part in np.array_split(keys, 10):
        trie.add(part)
        if len(trie) > 50_000:
            run = trie.spill()
            assert run["key"].to_numpy().view(np.uint64).tolist() == sorted(run["key"].to_numpy().view(np.uint64).tolist())
            total.update(dict(zip(run["key"].to_pylist(), run["n"].to_pylist())))
    run = trie.spill(whole=True)
    for key, n in zip(run["key"].to_pylist(), run["n"].to_pylist()):
        total[key] += n
    assert total == Counter(keys.view(np.int64).tolist()) and len(trie) == 0


def test_word_baseline_equals_counting(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    rows = [(r[0], re.findall(r"[^\x20\x09-\x0D]+", folded(r[1])) + [""], r[2]) for r in docs.select("doc_id", "text", learned).collect()]
    counts = Counter(word for _, words, learns in rows if learns for word in words)
    total = sum(counts.values())
    want = sorted((i, len(words), sum(w in counts for w in words), total,
                   sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)) for i, words, _ in rows)
    got = sorted(map(tuple, score_texts(docs, learned).select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score").collect()))
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert [g[4] for g in got] == pytest.approx([w[4] for w in want])


def test_model_predicts_unseen_texts_better_than_a_byte_code(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).where("text is not null")
    held_out = docs.where("doc_id % 10 = 3")
    model = train(docs.where("doc_id % 10 <> 3"))
    texts = pa.array([r["text"] for r in held_out.select("text").collect()])
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    assert -model.scores(texts).sum() / math.log10(2) < 0.7 * model.code.length[data].sum()


def test_probabilities_of_all_next_symbols_add_up_to_one(spark):
    model = train(spark.createDataFrame([("the cat sat on the mat. " * 20,), ("öäü",)], "text string"))
    for before in (b"", b"t", b"he cat", b"\xff\x00"):
        history = int.from_bytes(before.rjust(6, b"\0"), "little") << 16
        assert (10.0 ** model._logs(np.array([history | s for s in range(257)], np.uint64))).sum() == pytest.approx(1)
    # A text's probability does not depend on the texts around it, nor on where blocks of a long one end.
    texts = ["the cat", None, "", "x" * 3_000_000, "mat\0"]
    together = ContextMixer.scores(model, pa.array(texts))
    assert together.tolist() == pytest.approx([ContextMixer.scores(model, pa.array([t], pa.string()))[0] for t in texts])
    assert together[1] == together[2] < 0


def test_every_byte_of_a_long_text_is_learned_from(spark):
    # "q" is by far the most frequent byte, but nearly all of it stands in one text.
    model = train(spark.createDataFrame([("q" * 200_000,)] + [("e" * 1_000,)] * 50, "text string"))
    assert model.code.length[ord("q")] == 1 < model.code.length[ord("e")]


def test_scores_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (1, None, 5), (None, "", 5)], "doc_id long, text string, score int")
    got = score_texts(docs, F.lit(False)).orderBy("n_tokens", "doc_id").collect()
    assert [(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in got] == [(None, 1, 0, 0), (1, 1, 0, 0), (1, 3, 0, 0)]
    assert all(r["base_score"] == pytest.approx(0) and r["score"] < 0 for r in got)
    assert score_texts(docs.where("false"), F.lit(True)).isEmpty()


def test_code_has_a_path_for_every_symbol():
    code = PrefixCode(np.zeros(257, np.int64))
    assert sum(0.5 ** code.length) == 1 and len(code.node) == code.length.sum()


_FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def repairs_by_search(rows: list[tuple]) -> dict:
    """Shortest paths over single edits, ordered by cost and then by their letters."""
    conversations, out = defaultdict(list), {}
    for row in rows:
        conversations[row[0]].append((row[1], *[" " if x is None else x for x in row[2:]]))
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        numbers = {r[0] for r in turns} - {None}
        faults, seen = "", set()
        for _, role, text in turns:
            ink = re.sub(r"[\x20\x09-\x0D]", "", text)
            faults += "b" if not ink else "d" if (role, text) in seen else "." if ink[-1] in ".!?" else "t"
            seen.add((role, text))
        initials = [(r[1] or " ")[0] for r in turns]
        todo, done = [(0, "", 0, "", ())], set()
        while True:
            cost, audit, i, state, lines = heapq.heappop(todo)
            if i == len(turns) and state in ("", "a"):
                break
            if (i, state) in done:
                continue
            done.add((i, state))
            left, kept = i < len(turns), i < len(turns) and faults[i] in ".t"
            extra = int(left and faults[i] == "t")
            for role in ("user", "assistant"):
                if after := _FOLLOWS.get((state, role[0])):
                    heapq.heappush(todo, (cost + 2, audit + "I", i, after, (*lines, f"{role}:")))
                    if kept:
                        heapq.heappush(todo, (cost + 2 + extra, audit + "R", i + 1, after, (*lines, f"{role}:{turns[i][2]}")))
            if left:
                heapq.heappush(todo, (cost + 3, audit + "D", i + 1, state, lines))
            if kept and (after := _FOLLOWS.get((state, initials[i]))):
                heapq.heappush(todo, (cost + extra, audit + "K", i + 1, after, (*lines, f"{turns[i][1]}:{turns[i][2]}")))
        out[conv_id] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, "bdt"),
                        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                        hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


def test_repairs_equal_a_search_also_across_sorted_partitions(spark):
    # Made-up turns with every fault; one conversation is spread over all sorted partitions.
    draw = random.Random(3)
    texts = ["fine.", "cut", "so!", " ", "", None, "a\nb?", "x. "]
    rows = [(7, draw.choice([None, *range(900)]), draw.choice(["user", "assistant", "system", "tool", "", None]),
             draw.choice([*texts, f"{i}.", f"{i}"])) for i in range(1_500)]
    rows += [(draw.randrange(8, 60), draw.randrange(6), draw.choice(["user", "assistant", "system"]), draw.choice([*texts, f"{i}."])) for i in range(300)]
    rows += [(None, 1, "user", "no id."), (None, 2, "assistant", "no id.")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        got = {r["conv_id"]: tuple(r[n] for n in names) for r in repair_report(turns).collect()}
    finally:
        spark.conf.unset(merge)
    assert got == repairs_by_search(rows)


def test_repair_of_an_empty_table(spark):
    assert repair_report(spark.createDataFrame([], "conv_id string, turn int, role string, text string")).isEmpty()


def test_wrong_guesses_are_settled_by_a_second_pass():
    draw = random.Random(5)
    initials, faults = "".join(draw.choices("suao", k=400)), "".join(draw.choices(".tbd", k=400))
    whole = costs_before(initials, faults, END)
    for cut in range(0, 400, 37):
        right = costs_before(initials[cut:], faults[cut:], END)
        guessed = costs_before(initials[:cut], faults[:cut], END)
        assert costs_before(initials[:cut], faults[:cut], right, END, guessed) == whole
        first, state = trace(initials[:cut], faults[:cut], right, "")
        second, last = trace(initials[cut:], faults[cut:], END, state)
        assert (first + second, last) == trace(initials, faults, END, "")


def test_filter_of_many_phrases_still_tells_them_apart(spark):
    keys = spark.range(2_000_000).select(F.xxhash64("id").alias("key"))
    bits = collocations_module._filter_of(keys)
    others = np.random.default_rng(5).integers(0, 1 << 63, 50_000).astype(np.uint64)
    assert collocations_module._among(bits, others).mean() < 0.03
    held = keys.limit(1_000).toArrow()["key"].to_numpy().view(np.uint64)
    assert collocations_module._among(bits, held).all()


def test_phrases_missing_from_the_first_texts_are_spelled_too(spark, monkeypatch):
    monkeypatch.setattr(collocations_module, "SPELLED_KEYS", 1)
    rows = [(f"red fox {i % 3}. blue sky", "en") for i in range(6)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = []
    for share in (1, 1 << 30):
        monkeypatch.setattr(collocations_module, "SHARE", share)
        found.append(sorted(map(tuple, collocations_module.collocations(docs, least=2, best=10).collect())))
    assert found[0] == found[1] and {r[2] for r in found[0]} >= {"blue sky", "red fox"}
