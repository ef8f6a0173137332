"""The equi-join rewrites of address and phone matching equal the plain theta joins.

Keys are drawn at random from small alphabets so that containment, short streets, NULL and blank
values and repeated ids all occur; the expected pairs come from a brute-force loop in Python.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

from salesmatch.operators import matching

KEYS = "omni_id string, email string, first_name string, last_name string, address1 string, " \
       "city string, state string, zip string, cell_phone string"
PARTNER_KEYS = KEYS.replace("omni_id", "partner_id")


def _street(rng):
    if rng.random() < 0.1:
        return rng.choice([None, ""])
    return "".join(rng.choice("ab1") for _ in range(rng.randint(1, 12)))


def _pick(rng, values):
    return rng.choice(values + [None])


def _rows(rng, n, prefix):
    rows = []
    for _ in range(n):
        rid = f"{prefix}{rng.randint(0, n // 2)}"
        phone = rng.choice([None, "", " ", "12-3"] + ["".join(rng.choice("12") for _ in range(rng.randint(1, 6)))] * 4)
        rows.append((rid, None, None, None, _street(rng), _pick(rng, ["x", "y"]), _pick(rng, ["s"]),
                     _pick(rng, ["1", "2", "3"]), phone))
    return rows


def _brute_address(consumers, partners):
    out = Counter()
    for c in consumers:
        for p in partners:
            if not c[4] or p[4] is None or c[4] not in p[4]:
                continue
            place = c[5] is not None and c[5] == p[5] and c[6] is not None and c[6] == p[6]
            zip_ = c[7] is not None and c[7] == p[7]
            if place or zip_:
                out[(c[0], p[0], "address")] += 1
    return out


def _brute_phone(consumers, partners):
    out = Counter()
    for c in consumers:
        for p in partners:
            if c[8] is None or c[8].strip(" ") == "" or not p[8]:
                continue
            if c[8] in p[8]:
                out[(c[0], p[0], "phone")] += 1
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_address_and_phone_equal_theta_joins(spark, seed):
    rng = random.Random(seed)
    consumers, partners = _rows(rng, 80, "c"), _rows(rng, 80, "p")
    # Partner phones are digit strings after normalisation.
    partners = [p[:8] + (None if p[8] is None else "".join(ch for ch in p[8] if ch.isdigit()),) for p in partners]
    c = spark.createDataFrame(consumers, KEYS)
    p = spark.createDataFrame(partners, PARTNER_KEYS)
    got_address = Counter(tuple(r) for r in matching.match_address(c, p, gram=4).collect())
    got_phone = Counter(tuple(r) for r in matching.match_phone(c, p).collect())
    assert got_address == _brute_address(consumers, partners)
    assert got_phone == _brute_phone(consumers, partners)


@pytest.mark.parametrize("rules", [matching.RULES, ["address"], ["phone", "name"]])
def test_records_matched_together_give_the_same_detail(spark, rules):
    rng = random.Random(4)

    def rows(prefix):
        named = [(r[0], _pick(rng, ["aa", "bb", matching._BLANK_EMAIL_HASH]), _pick(rng, ["ann", "bob", ""]), _pick(rng, ["lee", ""]), *r[4:])
                 for r in _rows(rng, 60, prefix)]
        return named + named[:5] + [(f"{prefix} alone {i}", *r[1:]) for i, r in enumerate(named)] + [(None, *r[1:]) for r in named[:3]]

    c, p = spark.createDataFrame(rows("c"), KEYS), spark.createDataFrame(rows("p"), PARTNER_KEYS)
    p = p.replace("12-3", "123", "cell_phone")
    pairs = matching.match(c, p, rules)
    together = matching.match(c, p, rules, together=True)
    assert together.count() < pairs.count() or len(rules) == 1
    detail = Counter(map(tuple, matching.match_detail(pairs).collect()))
    assert detail and Counter(map(tuple, matching.match_detail(together).collect())) == detail


def test_keys_of_records_have_short_distinct_names(spark):
    c = spark.createDataFrame([(f"c{i}", None, "ann", f"lee{i}", None, None, None, None, "12") for i in range(20)], KEYS)
    p = c.withColumnRenamed("omni_id", "partner_id")
    held, _, pairs = matching.matched_keys(c, p)
    names = {r.key for r in held.collect()}
    assert len(names) == 21 == pairs.count() and max(map(len, names)) <= 23
