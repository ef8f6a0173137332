"""The master person list and the identity exports, against DuckDB and on made-up records."""

from __future__ import annotations

import pytest

from duck import assert_same
from salesmatch.operators.persons import master_persons
from salesmatch.operators.normalize import flatten
from salesmatch.queries import identity
from salesmatch.sources.csv_files import column_profile, read_exported_csv
from salesmatch.sources.tables import read_table
from salesmatch.sources.writers import write_csv


@pytest.mark.parametrize("table", ["sf_small", "odd_dir"])
def test_master_persons_equal_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    assert_same(identity.identity_master_persons(spark, folder), folder, identity.MASTER_PERSONS_SQL)


def test_most_frequent_values_with_ties_and_blanks(spark):
    ddl = "id string, phone_number string, name string, address string, email string"
    consumers = spark.createDataFrame([("1", "b", '{"a":1}', "[1]", None), ("1", "a", '{"a":1', "{}", " "), ("2", None, None, None, "x")], ddl)
    partners = spark.createDataFrame([("1", "a", "5", "{} x", "q"), ("1", "b", '"n"', "{}", "Q"), ("3", "  ", "null", "", "")], ddl)
    clusters = spark.createDataFrame([("consumer", "1", "c:1"), ("partner", "1", "c:1")], "side string, record_id string, cluster_id string")
    found = sorted(map(tuple, master_persons(consumers, partners, clusters).collect()))
    assert found == [("c:1", 4, "a", '{"a":1}', "{}", "Q"), ("c:2", 1, None, None, None, "x"), ("p:3", 1, None, None, None, None)]


def test_exported_values_read_back_unchanged(spark, scratch_dir):
    values = [None, "", " ", " a ", ",", '"', '""', 'say "x", y', "\\", '\\"', "a\\", "line\nbreak", "a\r\nb", "a\rb", "é😀", "null", "#"]
    rows = [(str(i), v) for i, v in enumerate(values)]
    write_csv(spark.createDataFrame(rows, "id string, value string"), f"{scratch_dir}/csv")
    assert sorted(map(tuple, read_exported_csv(spark, f"{scratch_dir}/csv").collect())) == sorted(rows)


def test_export_profile_counts_what_was_exported(spark, odd_dir):
    found = {(r["export"], r["position"]): tuple(r)[2:] for r in identity.identity_export_profile(spark, odd_dir).collect()}
    assert len({export for export, _ in found}) == 6
    flat = flatten(read_table(spark, odd_dir, "partner_records"))
    assert {p: x for (export, p), x in found.items() if export == "provider_data"} == {r["position"]: tuple(r)[1:] for r in column_profile(flat).collect()}


def test_records_are_joined_to_clusters_without_a_sort(spark):
    # A sort would hold the whole texts of records in memory.
    records = spark.createDataFrame([("1", "5", "{}", "{}", "a@b")], "id string, phone_number string, name string, address string, email string")
    clusters = spark.createDataFrame([("consumer", "1", "c:1"), ("partner", "1", "c:1")], "side string, record_id string, cluster_id string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = master_persons(records, records, clusters)
        assert [tuple(r) for r in found.collect()] == [("c:1", 2, "5", "{}", "{}", "a@b")]
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
