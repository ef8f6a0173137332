"""Whole jobs: the nightly sales batch and the identity run write every output they promise.

Invoice lines and person records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from salesmatch.plans.identity import IdentityExports, STAGES, run_identity_resolution
from salesmatch.plans.sales import ReportOutputs, run_nightly_batch
from salesmatch.schemas import PERSON_RECORDS
from test_sources import LINES, land


def test_nightly_batch_outputs(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(landing, "batch-1.csv", LINES)
    out = ReportOutputs(
        colour_totals_path=os.path.join(scratch_dir, "colours"),
        features_path=os.path.join(scratch_dir, "features"),
        ranking_table="nightly_ranking_test",
        ranking_path=os.path.join(scratch_dir, "ranking"),
    )
    daily = run_nightly_batch(spark, landing, "nightly_clean_test", os.path.join(scratch_dir, "clean"), out)
    rows = {r.invoice_date: (r.items_sold, r.gross_profit) for r in daily.collect()}
    # Lines of 2021-07-05: 6 x 2.55, -1 x 27.50, 4 without a price and 1 x 1.00, summed exactly.
    # Lines with an unreadable time (6.0 units read as 0, too few fields, a trailing space) fall on the NULL date.
    assert rows[dt.date(2021, 7, 5)] == (10, -11.2)
    assert rows[None] == (2, 2.0)
    assert any(d.startswith("product_color=") for d in os.listdir(out.colour_totals_path))
    assert "country=United Kingdom" in os.listdir(out.features_path)
    info = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED nightly_ranking_test").collect()}
    assert info.get("Num Buckets") == "2" and "Quantity" in info.get("Bucket Columns", "")
    assert spark.table("nightly_ranking_test").count() == len([line for line in LINES if line])


def _person(pid, street, city, zip_code, email):
    return (pid, "2125550100", json.dumps({"first_name": "Ann", "last_name": "Lee"}),
            json.dumps({"address1": street, "city": city, "state": "NY", "zip": zip_code}), email)


def test_identity_run_exports_every_stage(spark, scratch_dir):
    consumers = spark.createDataFrame([
        _person("c1", "1 Elm Road", "Town", "11111", " ann@example.com"),
        _person("c1", "1 Elm Road", "Town", "11111", " ann@example.com"),
        _person("c2", "9 Oak Road", "Town", "22222", None),
    ], PERSON_RECORDS)
    partners = spark.createDataFrame([
        _person("p1", "1 Elm Road Apt. 4", "TOWN ", "11111-0001", "ann@example.com"),
        _person("p2", "9 Oak Road", "Elsewhere", "22222", None),
    ], PERSON_RECORDS)
    exports = IdentityExports(os.path.join(scratch_dir, "identity"))
    report = run_identity_resolution(spark, consumers, partners, exports)
    assert sorted(tuple(r) for r in report.collect()) == [("address", 1, 1), ("address,address", 1, 1)]
    for stage in STAGES:
        files = [f for f in os.listdir(exports.path(stage)) if f.endswith(".csv")]
        text = "".join(open(os.path.join(exports.path(stage), f), encoding="utf-8").read() for f in files)
        assert text.startswith(("omni_id", "account_id", "partner_id", "match_elements")), stage
    flat = "".join(open(os.path.join(exports.path("provider_data"), f)).read()
                   for f in os.listdir(exports.path("provider_data")) if f.endswith(".csv"))
    assert "TOWN " in flat


def test_database_target_comes_from_session_settings(spark):
    from salesmatch.plans.sales import jdbc_target_from_conf

    assert jdbc_target_from_conf(spark) is None
    spark.conf.set("spark.salesmatch.jdbc.url", "jdbc:postgresql://db:5432/products")
    spark.conf.set("spark.salesmatch.jdbc.user", "etl")
    try:
        t = jdbc_target_from_conf(spark)
        assert (t.url, t.table, t.mode, dict(t.properties)) == (
            "jdbc:postgresql://db:5432/products", "daily_sale", "append", {"user": "etl"})
    finally:
        spark.conf.unset("spark.salesmatch.jdbc.url")
        spark.conf.unset("spark.salesmatch.jdbc.user")
