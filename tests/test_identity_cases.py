"""Hand-built cases for normalisation and the four match rules.

All person records here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest

from salesmatch.operators import matching, normalize
from salesmatch.plans.identity import cluster_records, match_clusters
from salesmatch.schemas import PERSON_RECORDS
from salesmatch.sources.tables import read_table


def person(pid, phone=None, first=None, last=None, street=None, city=None, state=None, zip_code=None, email=None,
           name_text=None, address_text=None):
    name = name_text if name_text is not None else json.dumps({"first_name": first, "last_name": last})
    address = address_text if address_text is not None else json.dumps(
        {"address1": street, "city": city, "state": state, "zip": zip_code})
    return (pid, phone, name, address, email)


def records(spark, rows):
    return spark.createDataFrame(rows, PERSON_RECORDS)


def pairs(spark, consumers, partners, rules=matching.RULES):
    c = normalize.consumer_keys(records(spark, consumers))
    p = normalize.standardize(records(spark, partners))
    return sorted(tuple(r) for r in matching.match(c, p, rules).collect())


@pytest.mark.parametrize("first,last,want", [
    ("Mary-Jo", "Smith", ("mary", "smith")),
    ("José", "O'Hara", ("jos", "hara")),
    ("  ANN ", "de la Cruz", ("ann", "la")),
    ("Bo", "Kay.", ("bo", "")),
    ("-Jo", "Van Dyke", ("", "dyke")),
    (None, None, (None, None)),
])
def test_name_tokens(spark, first, last, want):
    row = normalize.normalize_name(records(spark, [person("p1", first=first, last=last)])).collect()[0]
    assert (row.first_name, row.last_name) == want


def test_name_tab_is_not_trimmed(spark):
    row = normalize.normalize_name(records(spark, [person("p1", first="\tann", last="lee")])).collect()[0]
    assert row.first_name == ""


@pytest.mark.parametrize("phone,want", [
    ("(212)555-0100x7", "2125550100"), ("001-212-555-0100", "2125550100"), ("+12125550100", "12125550100"),
    ("(212) 555-0100", "2125550100"), ("2125550100", "2125550100"), ("212.555.0100", "2125550100"),
    ("n/a", ""), (None, None), (" 2125550100", "2125550100"),
])
def test_phone_digits(spark, phone, want):
    row = normalize.normalize_phone(records(spark, [person("p1", phone=phone)])).collect()[0]
    assert row.cell_phone == want and row.phone == phone


def test_address_normalisation(spark):
    row = normalize.normalize_address(records(spark, [
        person("p1", street=" 12 Elm St. Apt. 4", city=" New York ", state="NY", zip_code="12345-0001")
    ])).collect()[0]
    assert tuple(row) == ("p1", "12elmstapt4", "new york", "ny", "12345")


def test_malformed_json_gives_null_fields(spark):
    # Cut-short JSON, as landed from a broken export (made up for the test).
    rows = [person("p1", name_text='{"first_name": "Ann", "last_na', address_text='{"address1": "1 A St"')]
    row = normalize.flatten(records(spark, rows)).collect()[0]
    assert row.first_name is None and row.last_name is None and row.address1 is None


def test_json_null_missing_and_escaped_fields(spark):
    rows = [person("p1", name_text='{"last_name": null, "extra": 1, "first_name": "Jos\\u00e9"}',
                   address_text='{"zip": 12345}')]
    row = normalize.flatten(records(spark, rows)).collect()[0]
    assert (row.first_name, row.last_name, row.zip, row.city) == ("José", None, "12345", None)


def test_long_form_keeps_nulls_and_hashes_trimmed_email(spark):
    import hashlib

    rows = normalize.long_form(records(spark, [person("c1", email=" a@example.com", first="A", last="B")])).collect()
    got = {r.id_type: r.id_value for r in rows}
    assert set(got) == {"email", "name", "address", "phone"}
    assert got["email"] == hashlib.sha256(b"a@example.com").hexdigest()
    assert got["phone"] is None and got["name"] == '{"first_name": "a", "last_name": "b"}'


def test_email_trimmed_not_lower_cased(spark):
    c = [person("c1", email=" a@example.com"), person("c2", email="A@example.com")]
    p = [person("p1", email="a@example.com ")]
    assert pairs(spark, c, p, ["email"]) == [("c1", "p1", "email")]


def test_street_with_punctuation_matches_nothing_by_default(spark):
    c = [person("c1", street="12 Elm St.", city="X", state="Y", zip_code="11111")]
    p = [person("p1", street="12 Elm St.", city="X", state="Y", zip_code="11111")]
    assert pairs(spark, c, p, ["address"]) == []
    sym = matching.match(normalize.standardize(records(spark, c), "omni_id"),
                         normalize.standardize(records(spark, p)), ["address"])
    assert [tuple(r) for r in sym.collect()] == [("c1", "p1", "address")]


def test_address_pair_meeting_both_conditions_is_one_row(spark):
    c = [person("c1", street="12 Elm Road", city="x", state="y", zip_code="11111")]
    p = [person("p1", street="12 Elm Road Apt. 4", city="X", state="Y", zip_code="11111-0001")]
    assert pairs(spark, c, p, ["address"]) == [("c1", "p1", "address")]


def test_address_null_city_matches_by_zip(spark):
    c = [person("c1", street="12 Elm Road", city=None, state="y", zip_code="11111")]
    p = [person("p1", street="12 Elm Road", city="x", state="y", zip_code="11111")]
    assert pairs(spark, c, p, ["address"]) == [("c1", "p1", "address")]


def test_short_street_matches_inside_longer_street(spark):
    c = [person("c1", street="1 A", city="x", state="y", zip_code="1")]
    p = [person("p1", street="Unit 21 A Road", city="x", state="y", zip_code="2")]
    assert pairs(spark, c, p, ["address"]) == [("c1", "p1", "address")]


def test_phone_containment(spark):
    c = [person("c1", phone="5550100"), person("c2", phone="212-555-0100"), person("c3", phone=" "),
         person("c4", phone="")]
    # p2 reduces to its 3-3-4 group 5550100555, which holds 5550100; its extension digits are dropped.
    p = [person("p1", phone="2125550100"), person("p2", phone="(555)010-0555x0100"), person("p3", phone="555x010")]
    assert pairs(spark, c, p, ["phone"]) == [("c1", "p1", "phone"), ("c1", "p2", "phone")]


def test_phone_found_twice_gives_one_row(spark):
    c = [person("c1", phone="55")]
    p = [person("p1", phone="5555")]
    assert pairs(spark, c, p, ["phone"]) == [("c1", "p1", "phone")]


def test_blank_keys_never_match(spark):
    blank = person("c1", phone="", first="", last="", street=" ", city="x", state="y", zip_code="1", email=" ")
    other = person("p1", phone="123", first="", last="", street="1 A", city="x", state="y", zip_code="1", email="")
    assert pairs(spark, [blank], [other]) == []


def test_repeated_records_repeat_pairs_and_detail_repeats_labels(spark):
    rec = person("c1", email="a@example.com", first="Ann", last="Lee", street="1 Elm Road", city="x", state="y",
                 zip_code="1", phone="2125550100")
    partner = person("p1", email="a@example.com", first="Ann", last="Lee", street="1 Elm Road", city="x", state="y",
                     zip_code="1", phone="2125550100")
    got = pairs(spark, [rec, rec], [partner])
    assert len(got) == 8
    c = normalize.consumer_keys(records(spark, [rec]))
    p = normalize.standardize(records(spark, [partner]))
    detail = matching.match_detail(matching.match(c, p)).collect()
    assert [tuple(r) for r in detail] == [("c1", "p1", "address,email,name,phone")]
    c2 = normalize.consumer_keys(records(spark, [rec, rec]))
    detail2 = matching.match_detail(matching.match(c2, p, ["address"])).collect()
    assert detail2[0].match_elements == "address,address"


def test_overlap_counts_distinct_ids(spark):
    rows = [("c1", "p1", "address"), ("c1", "p2", "address"), ("c2", "p1", "address"), ("c2", "p1", "email")]
    pairs_df = spark.createDataFrame(rows, "omni_id string, partner_id string, match_type string")
    got = sorted(tuple(r) for r in matching.overlap(matching.match_detail(pairs_df)).collect())
    assert got == [("address", 1, 2), ("address,email", 1, 1)]


def test_approximate_overlap_within_five_percent(spark):
    from pyspark.sql import functions as F

    n = 20000
    pairs_df = spark.range(n).select(
        F.concat(F.lit("c"), (F.col("id") % 7000).cast("string")).alias("omni_id"),
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("partner_id"),
        F.when(F.col("id") % 3 == 0, "email").otherwise("address").alias("match_type"),
    )
    detail = matching.match_detail(pairs_df)
    exact = {r[0]: (r[1], r[2]) for r in matching.overlap(detail).collect()}
    approx = {r[0]: (r[1], r[2]) for r in matching.overlap(detail, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    for k, (o, p) in exact.items():
        assert abs(approx[k][0] - o) <= 0.05 * o and abs(approx[k][1] - p) <= 0.05 * p


def test_unmatched_consumers(spark):
    cons = records(spark, [person("c1"), person("c2"), person("c2"), person("c3")])
    pairs_df = spark.createDataFrame([("c1", "p1", "email")], "omni_id string, partner_id string, match_type string")
    assert sorted(r.omni_id for r in matching.unmatched(cons, pairs_df).collect()) == ["c2", "c3"]


def test_clusters_follow_chains(spark):
    rows = [("a", "1", "email"), ("b", "1", "name"), ("b", "2", "phone"), ("c", "3", "email")]
    pairs_df = spark.createDataFrame(rows, "omni_id string, partner_id string, match_type string")
    got = sorted(tuple(r) for r in match_clusters(pairs_df).collect())
    assert got == [
        ("consumer", "a", "c:a"), ("consumer", "b", "c:a"), ("consumer", "c", "c:c"),
        ("partner", "1", "c:a"), ("partner", "2", "c:a"), ("partner", "3", "c:c"),
    ]


def test_match_detail_refuses_unlisted_types(spark):
    pairs_df = spark.createDataFrame([("c1", "p1", "passport")], "omni_id string, partner_id string, match_type string")
    with pytest.raises(Exception, match="match type other than"):
        matching.match_detail(pairs_df).collect()


def test_a_shared_name_adds_rows_per_record_not_per_pair(spark):
    n = 60
    c = normalize.consumer_keys(records(spark, [person(f"c{i}", first="Ann", last="Lee") for i in range(n)]))
    p = normalize.standardize(records(spark, [person(f"p{i}", first="Ann", last="Lee") for i in range(n)]))
    of_consumers, of_partners, keys = matching.matched_keys(c, p)
    assert (of_consumers.count(), of_partners.count(), keys.count()) == (n, n, 1)
    clusters = cluster_records(c, p).collect()
    assert len(clusters) == 2 * n and {r.cluster_id for r in clusters} == {"c:c0"}


def test_clusters_by_key_equal_clusters_of_all_pairs(spark, sf_small):
    c = normalize.consumer_keys(read_table(spark, sf_small, "consumer_records"))
    p = normalize.standardize(read_table(spark, sf_small, "partner_records"))
    by_pairs = match_clusters(matching.match(c, p))
    assert sorted(map(tuple, cluster_records(c, p).collect())) == sorted(map(tuple, by_pairs.collect()))


def test_streets_are_joined_on_few_pieces(spark):
    streets = spark.createDataFrame([("1712tenkastreetapt17",), ("9elmroad",), ("broadway",), ("7",)], "street string")
    pieces = {r.street: r.pieces for r in streets.select("street", matching._street_pieces("street", [(2, 5), (1, 5)], [7]).alias("pieces")).collect()}
    assert pieces == {"1712tenkastreetapt17": ["12tenka", "2tenka", "tenkast", "enkastr", "nkastre", "kastree", "astreet", "streeta", "treetap", "reetapt"],
                      "9elmroad": ["9elmro", "elmroad"], "broadway": ["broadwa", "roadway"], "7": []}
    without_single = streets.select(matching._street_pieces("street", [(2, 5)], []).alias("pieces")).collect()
    assert [r.pieces for r in without_single] == [["12tenka"], [], [], []]
