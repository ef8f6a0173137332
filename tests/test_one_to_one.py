"""One-to-one links, against a walk through all pairs in order."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from duck import duck_rows
from salesmatch.operators.one_to_one import one_to_one
from salesmatch.queries import identity

DDL = "omni_id string, partner_id string, match_type string"


def walk(rows) -> list[tuple[str, str, int]]:
    rules = defaultdict(set)
    for consumer, partner, rule in rows:
        if consumer is not None and partner is not None:
            rules[consumer, partner].add(rule)
    order = sorted(rules, key=lambda p: (-len(rules[p]), hashlib.sha256("|".join(p).encode()).hexdigest(), p[0]))
    consumers, partners, kept = set(), set(), []
    for c, p in order:
        if c not in consumers and p not in partners:
            consumers.add(c)
            partners.add(p)
            kept.append((c, p, len(rules[c, p])))
    return sorted(kept)


@pytest.mark.parametrize("table", ["sf_small", "odd_dir"])
def test_links_of_both_feeds_equal_the_walk(spark, request, table):
    folder = request.getfixturevalue(table)
    found = sorted(map(tuple, identity.identity_one_to_one(spark, folder).collect()))
    assert found and found == walk(duck_rows(folder, identity.ALL_RULE_PAIRS_SQL))


def test_links_where_ids_have_many_candidates(spark):
    # Made-up pairs: a dense block, one consumer that matches everybody, repeated rows, the same id on both sides, and null ids.
    rng = random.Random(3)
    rows = [(f"{rng.randrange(40)}", f"{rng.randrange(40)}", rng.choice("abcd")) for _ in range(900)]
    rows += [("hot", f"{i}", "a") for i in range(300)] + rows[:50] + [(None, "1", "a"), ("1", None, "a"), ("a|b", "c", "a"), ("a", "b|c", "a"), ("é", "", "b")]
    assert sorted(map(tuple, one_to_one(spark.createDataFrame(rows, DDL)).collect())) == walk(rows)


def test_no_pairs_give_no_links(spark):
    links = one_to_one(spark.createDataFrame([], DDL))
    assert links.count() == 0 and links.dtypes == [("omni_id", "string"), ("partner_id", "string"), ("rules_matched", "int")]


def test_records_matched_together_give_the_same_links(spark):
    # Made-up pairs of records: a1 has two of them, so its rules are put together.
    rows = [("a1", "b1", ["email"], True), ("a1", "b1", ["email", "name"], True), ("a2", "b1", ["address"], False),
            ("a2", "b2", ["phone"], False), ("a3", "b1", ["address", "email", "name"], False), (None, "b3", ["name"], True)]
    found = one_to_one(spark.createDataFrame(rows, "omni_id string, partner_id string, match_types array<string>, repeated boolean"))
    assert sorted(map(tuple, found.collect())) == walk([(c, p, rule) for c, p, rules, _ in rows for rule in rules])
