"""Matching of consumer keys to partner keys by email, name, address and phone.

Both inputs carry the columns of ``normalize.standardize`` (consumers
under ``omni_id``, partners under ``partner_id``).  Every rule is an
equi-join, so Spark plans a hash or sort-merge join and never a nested
loop:

* email and name are plain equi-joins on the keys;
* address ("the consumer street is a substring of the partner street, and
  city and state, or zip, agree") joins on the text around the consumer
  street's first change between digits and other characters, such as the
  end of the house number.  A partner street has only a few such places,
  and one of them must hold the same text.  Streets without a change join on
  their first ``gram`` characters.  Both are done inside the city-and-state
  block and, separately, inside the zip block for pairs whose city and state
  do not both agree.  The two branches are disjoint, so a pair meeting both
  gives one row;
* phone ("the consumer phone occurs in the partner's digit phone") joins
  the consumer phone against the partner phone's distinct substrings of
  the lengths that consumer phones have.

A block holding a large share of records (one big city) therefore never
produces all pairs of the block: candidates must also share a street
substring.  NULL and blank keys never match in any rule.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage
from salesmatch.functions.text import trim_spaces

RULES = ("email", "name", "address", "phone")

# The columns that each rule compares.
KEY_COLUMNS = {
    "email": ["email"],
    "name": ["first_name", "last_name"],
    "address": ["address1", "city", "state", "zip"],
    "phone": ["cell_phone"],
}

# Longest piece of a street used as a join key in address matching.
STREET_GRAM = 8

# SHA-256 of the empty string: the hash every blank email shares.
_BLANK_EMAIL_HASH = hashlib.sha256(b"").hexdigest()


def _filled(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _no_pairs(consumers: DataFrame, rule: str) -> DataFrame:
    empty = consumers.select("omni_id", F.lit(None).cast("string").alias("partner_id")).where(F.lit(False))
    return _pairs(empty, rule)


def _pairs(df: DataFrame, rule: str) -> DataFrame:
    return df.select("omni_id", "partner_id", F.lit(rule).alias("match_type"))


def match_email(consumers: DataFrame, partners: DataFrame) -> DataFrame:
    """Pairs whose email hashes are equal; blank and NULL emails never match."""
    c = consumers.select("omni_id", F.col("email").alias("key")).where(
        F.col("key").isNotNull() & (F.col("key") != _BLANK_EMAIL_HASH)
    )
    p = partners.select("partner_id", F.col("email").alias("key")).where(
        F.col("key").isNotNull() & (F.col("key") != _BLANK_EMAIL_HASH)
    )
    return _pairs(c.join(p, "key"), "email")


def match_name(consumers: DataFrame, partners: DataFrame) -> DataFrame:
    """Pairs whose first and last names are both equal; blank and NULL names never match."""
    keep = _filled(F.col("first_name")) & _filled(F.col("last_name"))
    c = consumers.select("omni_id", "first_name", "last_name").where(keep)
    p = partners.select("partner_id", "first_name", "last_name").where(keep)
    return _pairs(c.join(p, ["first_name", "last_name"]), "name")


def _distinct_lengths(df: DataFrame, col: str) -> list[int]:
    """Distinct lengths of a text column.

    Collected to the driver: there are at most as many values as the longest text has characters.
    """
    return sorted(r[0] for r in df.select(F.length(col).alias("n")).distinct().collect() if r[0])


def _substrings(text: str, lengths: Iterable[int]) -> Column:
    """Distinct substrings of ``text`` of each of ``lengths``, as an array."""
    lens = F.array(*[F.lit(n) for n in lengths])
    per_len = F.transform(
        lens,
        lambda n: F.when(
            F.length(text) >= n,
            F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, n)),
        ).otherwise(F.array().cast("array<string>")),
    )
    return F.array_distinct(F.flatten(per_len))


def _one_kind(length: Column | int, text: Column) -> Column:
    """Whether ``text`` starts with ``length`` characters that are all digits or all others."""
    return F.length(F.regexp_extract(text, "^([0-9]+|[^0-9]+)", 1)) >= length


def _street_pieces(street: str, changes: Iterable[tuple[int, int]], lengths: Iterable[int]) -> Column:
    """Distinct pieces of a street that can be a consumer street's key, as an array.

    ``changes`` holds the characters before and after a change between digits and
    others, ``lengths`` those of pieces without a change.
    """
    def is_digit(i: Column) -> Column:
        return F.substring(street, i, F.lit(1)).between("0", "9")

    size = F.length(street)
    places = F.when(size > 1, F.filter(F.sequence(F.lit(1), size - 1), lambda i: is_digit(i) != is_digit(i + 1)))

    def around(before: int, after: int) -> Column:
        inside = F.filter(places, lambda i: (i >= before) & (i + after <= size))
        found = F.transform(inside, lambda i: F.substring(street, i - before + 1, F.lit(before + after)))
        return F.coalesce(found, F.array().cast("array<string>"))

    pieces = [around(*change) for change in changes]
    if lengths:
        pieces.append(F.filter(_substrings(street, lengths), lambda t: _one_kind(F.length(t), t)))
    return F.array_distinct(F.concat(*pieces))


def match_address(consumers: DataFrame, partners: DataFrame, gram: int = STREET_GRAM,
                  consumers_stored: bool = False) -> DataFrame:
    """Address pairs.  The consumer keys are read twice (shapes of streets, then the join), so
    unless ``consumers_stored`` says they already come from a stored table they are stored once."""
    c = consumers.select(
        "omni_id", F.col("address1").alias("c_street"), F.col("city").alias("c_city"),
        F.col("state").alias("c_state"), F.col("zip").alias("c_zip"),
    ).where(_filled(F.col("c_street")))
    if not consumers_stored:
        c = cut_lineage(c, "consumer_address_keys")
    size, after = F.length("c_street"), gram // 2 + 1
    first = F.length(F.regexp_extract("c_street", "^([0-9]+|[^0-9]+)", 1))
    c = c.withColumns({"before": F.when(first < size, F.least(first, F.lit(2))).otherwise(0),
                       "after": F.when(first < size, F.least(size - first, F.lit(after))).otherwise(F.least(size, F.lit(gram)))})
    # At most ``3 * gram`` shapes, whatever the number of consumers.
    shapes = sorted(map(tuple, c.select("before", "after").distinct().collect()))
    if not shapes:
        return _no_pairs(c, "address")
    start = F.when(F.col("before") > 0, first - F.col("before") + 1).otherwise(1)
    c = c.withColumn("c_piece", F.substring("c_street", start, F.col("before") + F.col("after"))).drop("before", "after")
    p = partners.select(
        "partner_id", F.col("address1").alias("p_street"), F.col("city").alias("p_city"),
        F.col("state").alias("p_state"), F.col("zip").alias("p_zip"),
    ).where(_filled(F.col("p_street")))
    p = p.withColumn("p_piece", F.explode(_street_pieces("p_street", [s for s in shapes if s[0]], [n for b, n in shapes if not b])))
    nested = F.col("p_street").contains(F.col("c_street"))
    same_place = (F.col("c_city") == F.col("p_city")) & (F.col("c_state") == F.col("p_state"))
    by_place = c.join(
        p, (F.col("c_city") == F.col("p_city")) & (F.col("c_state") == F.col("p_state"))
        & (F.col("c_piece") == F.col("p_piece"))
    ).where(nested)
    by_zip = c.join(p, (F.col("c_zip") == F.col("p_zip")) & (F.col("c_piece") == F.col("p_piece"))).where(
        nested & ~F.coalesce(same_place, F.lit(False))
    )
    return _pairs(by_place, "address").unionByName(_pairs(by_zip, "address"))


def match_phone(consumers: DataFrame, partners: DataFrame, consumers_stored: bool = False) -> DataFrame:
    """Phone pairs; like ``match_address``, stores the consumer keys once unless already stored."""
    # Partner phones are digits only, so only all-digit consumer phones can occur in them.
    c = consumers.select("omni_id", F.col("cell_phone").alias("key")).where(
        _filled(trim_spaces("key")) & ~F.col("key").rlike("[^0-9]")
    )
    if not consumers_stored:
        c = cut_lineage(c, "consumer_phone_keys")
    lengths = _distinct_lengths(c, "key")
    if not lengths:
        return _no_pairs(c, "phone")
    p = partners.select("partner_id", "cell_phone").where(_filled(F.col("cell_phone")))
    p = p.select("partner_id", F.explode(_substrings("cell_phone", lengths)).alias("key"))
    return _pairs(c.join(p, "key"), "phone")


_MATCHERS = {"email": match_email, "name": match_name, "address": match_address, "phone": match_phone}


def _agree(rule: str, c: Column, p: Column) -> Column:
    """Whether the records ``c`` and ``p``, structs of key columns, match under ``rule``; never null.

    Their emails are the bytes of the hash, half as long as its hex digits.
    """
    def same(col: str) -> Column:
        return c[col] == p[col]

    if rule == "email":
        found = same("email") & (c["email"] != F.unhex(F.lit(_BLANK_EMAIL_HASH)))
    elif rule == "name":
        found = same("first_name") & same("last_name") & (c["first_name"] != "") & (c["last_name"] != "")
    elif rule == "address":
        place = F.coalesce(same("city") & same("state"), F.lit(False)) | F.coalesce(same("zip"), F.lit(False))
        found = (c["address1"] != "") & p["address1"].contains(c["address1"]) & place
    else:
        phone = c["cell_phone"]
        found = (trim_spaces(phone) != "") & ~phone.rlike("[^0-9]") & p["cell_phone"].contains(phone)
    return F.coalesce(found, F.lit(False))


def _match_together(consumers: DataFrame, partners: DataFrame, rules: list[str]) -> DataFrame:
    columns = [col for r in rules for col in KEY_COLUMNS[r]]

    def stored(records: DataFrame, id_col: str, label: str) -> DataFrame:
        repeated = records.groupBy(id_col).count().where("count > 1").select(id_col, F.lit(1).alias("again"))
        found = records.select(id_col, *columns).join(repeated, id_col, "left")
        return cut_lineage(found.withColumn("again", F.when(F.col(id_col).isNull(), 1).otherwise(F.coalesce("again", F.lit(0)))), label)

    consumers, partners = stored(consumers, "omni_id", "consumer_keys"), stored(partners, "partner_id", "partner_keys")
    found = []
    for i, rule in enumerate(rules):
        others = [F.coalesce(F.unhex(col), F.encode(col, "utf-8")).alias(col) if r == "email" else F.col(col)
                  for r in rules if r != rule for col in KEY_COLUMNS[r]]
        c = consumers.select(F.struct(F.col("omni_id"), F.col("again"), *others).alias("omni_id"), *KEY_COLUMNS[rule])
        p = partners.select(F.struct(F.col("partner_id"), F.col("again"), *others).alias("partner_id"), *KEY_COLUMNS[rule])
        stored_once = {"consumers_stored": True} if rule in ("address", "phone") else {}
        pairs = _MATCHERS[rule](c, p, **stored_once)
        c, p = F.col("omni_id"), F.col("partner_id")
        for earlier in rules[:i]:
            pairs = pairs.where(~_agree(earlier, c, p))
        types = [F.lit(r) if r == rule else F.when(_agree(r, c, p), r) for r in sorted(rules[i:])]
        found.append(pairs.select(c["omni_id"].alias("omni_id"), p["partner_id"].alias("partner_id"),
                                  F.array_compact(F.array(*types)).alias("match_types"),
                                  (c["again"] + p["again"] > 0).alias("repeated")))
    return reduce(DataFrame.unionByName, found)


def match(consumers: DataFrame, partners: DataFrame, rules: Iterable[str] = RULES, together: bool = False) -> DataFrame:
    """All (consumer row, partner row, rule) matches of the chosen rules, duplicates kept.

    With ``together``, a pair of records gives one row with all its rules, sorted, as
    ``match_types``.  Only the first rule that joins two records gives their row, and
    compares them under the other rules there, so the pairs need no shuffle.
    ``repeated`` tells whether further records may have the same two ids.

    With more than one rule each key table would be scanned (and its JSON
    parsed) once per rule, so both are first stored once as narrow Parquet
    tables in the shared folder and every rule reads those.
    """
    rules = list(rules)
    unknown = [r for r in rules if r not in _MATCHERS]
    if unknown or not rules:
        raise ValueError(f"rules must be a non-empty subset of {RULES}, got {rules}")
    if together:
        return _match_together(consumers, partners, rules)
    stored = len(rules) > 1
    if stored:
        consumers = cut_lineage(consumers, "consumer_keys")
        partners = cut_lineage(partners, "partner_keys")
    out = None
    for r in rules:
        if r in ("address", "phone"):
            pairs = _MATCHERS[r](consumers, partners, consumers_stored=stored)
        else:
            pairs = _MATCHERS[r](consumers, partners)
        out = pairs if out is None else out.unionByName(pairs)
    return out


def _key_name(rule: str) -> Column:
    """A name for a record's key under ``rule``, equal for records that agree on all of its columns.

    It is null for keys that never match, which very many records may share.  Names are
    short, as every record has one per rule: the rule's initial and 128 bits of a hash.
    """
    first = F.col(KEY_COLUMNS[rule][0])
    digits = F.substring(F.sha2(F.to_json(F.struct(*KEY_COLUMNS[rule])), 256), 1, 32)
    name = F.concat(F.lit(rule[0]), F.substring(F.base64(F.unhex(digits)), 1, 22))
    return F.when(_filled(first) & (first != _BLANK_EMAIL_HASH), name)


def matched_keys(consumers: DataFrame, partners: DataFrame,
                 rules: Iterable[str] = RULES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Matches between distinct keys, and the records that hold them.

    A name that n consumers and m partners share gives n * m pairs of records, but
    only one pair of keys and n + m holders.  Returns ``omni_id, key`` and
    ``partner_id, key`` for every record with a matched key, and the matches as
    ``consumer_key, partner_key``.
    """
    rules = list(rules)
    consumers = cut_lineage(consumers, "consumer_keys")
    partners = cut_lineage(partners, "partner_keys")
    found = []
    for rule in rules:
        c = consumers.select(_key_name(rule).alias("omni_id"), *KEY_COLUMNS[rule]).distinct()
        p = partners.select(_key_name(rule).alias("partner_id"), *KEY_COLUMNS[rule]).distinct()
        found.append(_MATCHERS[rule](c, p).toDF("consumer_key", "partner_key", "match_type"))
    pairs = cut_lineage(reduce(DataFrame.unionByName, found).drop("match_type"), "matched_keys")

    def holders(records: DataFrame, id_col: str, side: str) -> DataFrame:
        named = records.select(id_col, F.explode(F.array(*map(_key_name, rules))).alias("key")).where("key is not null")
        return named.join(pairs.select(F.col(side).alias("key")), "key", "left_semi").select(id_col, "key")

    return holders(consumers, "omni_id", "consumer_key"), holders(partners, "partner_id", "partner_key"), pairs


def match_detail(pairs: DataFrame, labels: Iterable[str] = RULES) -> DataFrame:
    """One row per (omni_id, partner_id): the match types, sorted and comma-joined, repeats kept.

    Counts per label are summed with map-side partial aggregation and the
    text is rebuilt from the counts, so no group's rows are ever gathered
    into one list.  ``labels`` must name every match type the pairs hold
    (the rule names by default); any other type is an error.

    Pairs matched ``together`` are grouped only where an id has several records.
    """
    if "match_types" in pairs.columns:
        single = pairs.where(~F.col("repeated")).select("omni_id", "partner_id", F.array_join("match_types", ",").alias("match_elements"))
        repeated = pairs.where("repeated").select("omni_id", "partner_id", F.explode_outer("match_types").alias("match_type"))
        return single.unionByName(match_detail(repeated, labels))
    labels = sorted(labels)
    counts = pairs.groupBy("omni_id", "partner_id").agg(
        F.count("*").alias("n"),
        *[F.sum(F.when(F.col("match_type") == lab, 1).otherwise(0)).alias(f"n_{lab}") for lab in labels]
    )
    parts = [F.array_repeat(F.lit(lab), F.col(f"n_{lab}").cast("int")) for lab in labels]
    elements = F.flatten(F.array(*parts))
    listed = F.when(F.size(elements) == F.col("n"), F.array_join(elements, ",")).otherwise(
        F.raise_error(F.lit(f"pairs hold a match type other than {', '.join(labels)}")))
    return counts.select("omni_id", "partner_id", listed.alias("match_elements"))


def overlap(detail: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct consumers and partners per combination of matched rules.

    Exact counts by default.  ``approximate`` uses HyperLogLog++ sketches
    with relative standard deviation ``rsd`` for feeds too large for exact
    distinct counts.
    """
    if approximate:
        aggs = [
            F.approx_count_distinct("omni_id", rsd).cast("bigint").alias("omni_id_count"),
            F.approx_count_distinct("partner_id", rsd).cast("bigint").alias("partner_id_count"),
        ]
    else:
        aggs = [
            F.count_distinct("omni_id").cast("bigint").alias("omni_id_count"),
            F.count_distinct("partner_id").cast("bigint").alias("partner_id_count"),
        ]
    return detail.groupBy("match_elements").agg(*aggs)


def unmatched(consumers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct consumer ids that ``pairs``, or any other table of matched ``omni_id``, does not hold."""
    ids = consumers.select(F.col("id").alias("omni_id")).distinct()
    return ids.join(pairs.select("omni_id").distinct(), "omni_id", "left_anti")
