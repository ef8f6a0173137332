"""Operators on vectors, pages and tool calls, and the pipeline's stages, on small invented rows."""

from __future__ import annotations

import json
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from salesmatch.llm.tool_calls import link_tool_calls
from salesmatch.llm.url_reputation import judge_urls
from salesmatch.llm.vector_search import best_in_block, top_k


def test_exact_top_k(spark):
    rng = random.Random(2)
    vectors = {i: [rng.gauss(0, 1) for _ in range(24)] for i in range(400)}
    vectors |= {i: vectors[7] for i in (500, 501, 502)} | {600: None, 601: [None] * 24, 602: [math.nan] * 24, 603: [1.0] * 3}
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()] + [(7, vectors[7], "y")], "vec_id bigint, embedding array<double>, score string")
    got = {}
    for r in top_k(df, "vec_id % 50 = 0", 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items() if v and len(v) == 24 and v[0] is not None and v[0] == v[0]}
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert got.pop(q) == [(i, -s) for s, i in scores]
    assert not got and top_k(df.limit(0), "true").count() == 0


def test_page_verdicts(spark):
    urls = ["http://A.net/x", "https://b.example.net/en/1?q", "https://b.example.net/en", "http://x.net", "http://bad.example.info/a#b",
            "http://good.example.info/", None, "no scheme", "http://new.example.info/"]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)] + [(0, urls[0], "z")], "page_id int, url string, share string")
    outcomes = [("bad.example.info", 1)] * 60 + [("good.example.info", 0)] * 60 + [("new.example.info", 1), (None, 1), ("x.net", None)]
    outcomes = spark.createDataFrame(outcomes, "host string, bad int")
    judged = judge_urls(pages, outcomes).orderBy("page_id").collect()
    assert len(judged) == len(urls) + 1
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged}
    assert got[0] == ("a.net", "/x", "net/", "block") and got[1] == ("b.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2][2:] == ("net/", "block") and got[3] == ("x.net", "", None, "allow")
    assert got[4] == ("bad.example.info", "/a", None, "block") and got[5][3] == got[8][3] == "allow"
    assert got[6] == got[7] == ("", "", None, "allow")
    assert judge_urls(pages.limit(0), outcomes).count() == 0 and judge_urls(pages, outcomes.limit(0)).count() == len(urls) + 1


def test_tool_calls(spark):
    # Made-up calls: a chain, a loop, a missing need, bad arguments, an unknown tool and a repeated row.
    rows = [(1, "a", "find", '{"q": "x", "n": 2}', []), (1, "b", "find", '{"n":1.5,"q":"y"}', ["a"]), (1, "c", "find", '{"q":"z"}', ["b", "a"]),
            (2, "a", "find", '{"q":"x"}', ["b"]), (2, "b", "find", '{"q":"x"}', ["a"]), (2, "c", "find", '{"q":"x"}', ["gone"]),
            (3, "a", "find", '{"n":1}', None), (3, "b", "find", '{"q":5}', []), (3, "c", "find", "{cut", []), (3, "d", "fly", "{}", []),
            (3, "e", "find", None, []), (1, "a", "find", '{"q": "x", "n": 2}', [])]
    calls = spark.createDataFrame(rows, "conv_id int, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", "r1"), (1, "b", "r2"), (2, "a", "r"), (1, "a", "r1")], "conv_id int, call_id string, content string")
    schemas = spark.createDataFrame([("find", {"q": "string", "n": "number"}, ["q"])], "tool string, types map<string,string>, required array<string>")
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, schemas).collect()}
    assert len(got) == len(rows) - 1
    assert [got[1, c].layer for c in "abc"] == [0, 1, 2] and [got[1, c].status for c in "abc"] == ["ok", "ok", "no result"]
    assert {got[2, c].status for c in "abc"} == {"unordered"}
    assert [got[3, c].status for c in "abcde"] == ["invalid arguments"] * 3 + ["unknown tool", "invalid arguments"]
    assert got[1, "a"].record == json.dumps({"arguments": {"n": 2, "q": "x"}, "id": "a", "result": "r1", "tool": "find"}, separators=(",", ":"))
    # Without calls, every distinct result is kept as one that nothing called for.
    alone = link_tool_calls(calls.limit(0), results, schemas).collect()
    assert sorted((r.conv_id, r.call_id, r.status) for r in alone) == [(1, "a", "no call"), (1, "b", "no call"), (2, "a", "no call")]


def test_no_call_or_result_is_lost(spark):
    # Made-up calls without an identifier or conversation, and different ones that share an identifier.
    rows = [(1, None, "find", '{"q":"x"}', []), (1, None, "find", '{"q":"y"}', ["a"]), (1, "a", "find", '{"q":"x"}', None), (1, "a", "find", '{"q":"y"}', ["b"]),
            (1, "b", "find", '{"q":"x"}', []), (1, "b", "find", '{"q":"x"}', []), (None, "a", "find", '{"q":"x"}', []), (1, None, None, None, None)]
    calls = spark.createDataFrame(rows, "conv_id int, call_id string, tool string, arguments string, needs array<string>")
    answers = [(1, "a", "r2"), (1, "a", "r1"), (1, "a", None), (1, "b", None), (1, None, "r"), (None, "a", "r")]
    results = spark.createDataFrame(answers, "conv_id int, call_id string, content string")
    schemas = spark.createDataFrame([("find", {"q": "string"}, ["q"])], "tool string, types map<string,string>, required array<string>")
    got = [(r.conv_id, r.call_id, r.layer, r.status, json.loads(r.record).get("result")) for r in link_tool_calls(calls, results, schemas).collect()]
    assert sorted(got, key=str) == sorted([
        (1, None, 0, "no result", None), (1, None, 2, "no result", None), (1, None, 0, "unknown tool", None), (None, "a", 0, "no result", None),
        (1, "a", 1, "ok", "r1"), (1, "a", 1, "ok", "r1"), (1, "b", 0, "no result", None),
        (1, "a", None, "other result", "r2"), (1, "a", None, "other result", None), (1, None, None, "no call", "r"), (None, "a", None, "no call", "r")], key=str)


def test_tool_call_layers_equal_longest_paths(spark):
    # Made-up needs: a long chain, calls that need several others, loops of two and three, and what hangs on them.
    rng = random.Random(5)
    needs = {(0, i): [i - 1] if i else [] for i in range(60)}
    needs |= {(1, i): rng.sample(range(i), min(i, rng.randint(0, 3))) for i in range(40)}
    needs |= {(2, 0): [1], (2, 1): [2], (2, 2): [0], (2, 3): [0], (2, 4): [], (2, 5): [4, 3], (2, 6): [4], (2, 7): [6, 4]}
    needs |= {(3, 0): [1, 2], (3, 1): [0, 2], (3, 2): [0, 1], (3, 3): [3], (3, 4): []}

    layers = {}
    while ready := {k: v for k, v in needs.items() if k not in layers and all((k[0], n) in layers for n in v)}:
        layers |= {k: 1 + max((layers[k[0], n] for n in v), default=-1) for k, v in ready.items()}
    rows = [(conv, str(call), "find", "{}", [str(n) for n in v]) for (conv, call), v in needs.items()]
    calls = spark.createDataFrame(rows, "conv_id int, call_id string, tool string, arguments string, needs array<string>")
    schemas = spark.createDataFrame([("find", {}, [])], "tool string, types map<string,string>, required array<string>")
    results = calls.select("conv_id", "call_id", F.lit("done").alias("content"))
    got = {(r.conv_id, int(r.call_id)): r.layer for r in link_tool_calls(calls, results, schemas).collect()}
    assert got == {k: layers.get(k) for k in needs}


def test_pipeline_stages(spark, tmp_path):
    # Invented documents: a copy, a shared passage, a benchmark passage, one without letters, null and empty ones.
    rng = random.Random(8)
    words = [f"{rng.choice(['river', 'stone', 'cloud'])}{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(600)]
    texts = [" ".join(words[:120]), " ".join(words[:120]), " ".join(words[200:260] + words[40:110] + words[260:300]), " ".join(words[400:460]),
             "12 34 56", None, "", " ".join(words[500:580])]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts * 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(1, " ".join(words[410:425]))], "item_id bigint, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    kept = {}
    for name, stage in STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path))
        assert docs.columns[: len(columns)] == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    ids = [sorted(k) for k in kept.values()]
    assert ids == [[0, 1, 2, 3, 7], [0, 2, 3, 7], [0, 2, 3, 7], [0, 2, 7], [0, 2, 7]]
    assert kept["repeated passage removal"][2].text == " ".join(words[200:300])
    assert kept["tokenization"][0].text == texts[0] and kept["tokenization"][0].token_ids


def test_pipeline_stages_without_unique_ids(spark, tmp_path):
    # Invented documents: repeated rows, different texts with one id, and rows without an id.
    words = [f"{('river', 'stone', 'cloud')[i % 3]}{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(600)]
    a, b, c, leak = (" ".join(words[i : i + 80]) for i in (0, 100, 200, 300))
    rows = [(1, a), (1, a), (None, a), (2, b), (2, "12 34"), (2, leak), (None, "56 78"), (None, c), (None, leak + " more")]
    names = ("row", "given", "given_id", "learned", "n_words", "kept_text", "lang_pred")
    docs = spark.createDataFrame([(i, t, "en", len(t), *names) for i, t in rows],
                                 "doc_id bigint, text string, lang string, n_chars bigint, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([(1, " ".join(words[310:325]))], "item_id bigint, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    for _, stage in STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
    kept = docs.collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(a, 1), (b, 2), (c, None)])
    assert all(tuple(r)[4:] == names for r in kept)


def test_large_products_are_exact():
    vectors = np.array([[2.0**27, 0.0], [2.0**27, 1.0]])
    [(_, ids, scores)] = best_in_block(np.array([[2.0**27, 1.0]]), np.array([9]), vectors, np.array([1, 2]), 2)
    assert ids.tolist() == [2, 1] and scores.tolist() == [2**54 + 1, 2**54]
