"""Queries whose result no single SQL statement states: checked against brute force or exact counts."""

from __future__ import annotations

from duck import duck_rows
from salesmatch.queries import identity, tables
from test_clusters import union_find


def test_match_clusters_equal_union_find(spark, sf_medium):
    pairs = duck_rows(sf_medium, f"SELECT omni_id, partner_id FROM ({identity.ALL_RULE_PAIRS_SQL})")
    comp = union_find([("c:" + c, "p:" + p) for c, p in pairs])
    want = sorted(("consumer" if n.startswith("c:") else "partner", n[2:], root) for n, root in comp.items())
    got = sorted(tuple(r) for r in identity.identity_match_clusters(spark, sf_medium).collect())
    assert got == want


def test_clusters_laws(spark, sf_medium):
    rows = identity.identity_match_clusters(spark, sf_medium).collect()
    label = {(r.side, r.record_id): r.cluster_id for r in rows}
    assert len(label) == len(rows)
    for c, p in duck_rows(sf_medium, f"SELECT omni_id, partner_id FROM ({identity.ALL_RULE_PAIRS_SQL})"):
        assert label[("consumer", c)] == label[("partner", p)]
    nodes = {("c:" if s == "consumer" else "p:") + i for s, i in label}
    assert all(cid in nodes for cid in label.values())


def test_approximate_overlap_within_five_percent(spark, sf_medium):
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(sf_medium, identity.OVERLAP_SQL)}
    approx = {r.match_elements: (r.omni_id_count, r.partner_id_count)
              for r in identity.identity_overlap_approx(spark, sf_medium).collect()}
    assert approx.keys() == exact.keys()
    for k, (o, p) in exact.items():
        assert abs(approx[k][0] - o) <= 0.05 * o and abs(approx[k][1] - p) <= 0.05 * p


def test_table_properties_hold_both_paths(spark, sf_small):
    props = {r.key: r.value for r in tables.user_table_properties(spark, sf_small).collect()}
    assert props["write.data.path"].endswith("/data") and props["write.metadata.path"].endswith("/metadata")
