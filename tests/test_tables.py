"""Writers and catalog tables: partitioned round trips, adoption in place, append by name (users made up for the tests)."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.errors import AnalysisException

from salesmatch.config import unique_name
from salesmatch.plans.users import USER_PARTITIONS, create_and_append_users, export_partitioned, migrate_users
from salesmatch.plans.sales import store_clean_table
from salesmatch.operators.cleaning import clean_invoice_lines
from salesmatch.schemas import USERS
from salesmatch.sources.catalog import adopt_partitioned_files, show_properties
from salesmatch.sources.tables import read_table, row_count_and_columns
from salesmatch.sources.writers import write_csv, write_parquet_partitioned
from salesmatch.sources import writers

USER_ROWS = [
    (1, "Ann Lee", "a@example.com", "cat_1", "section_1"),
    (2, "Bo Kay ", None, None, "section_2"),
    (3, "Cy Day", "c@example.com", "", "section_1"),
    (4, None, "d@example.com", "cat_2", None),
]


def users(spark):
    return spark.createDataFrame(USER_ROWS, USERS)


def expected_after_partitioning():
    return sorted((i, n, e, c or None, s or None) for i, n, e, c, s in USER_ROWS)


def test_partitioned_export_round_trip(spark, scratch_dir):
    back = export_partitioned(users(spark), os.path.join(scratch_dir, "users"))
    assert back.columns == ["id", "name", "email", "category", "section"]
    assert sorted(tuple(r) for r in back.collect()) == expected_after_partitioning()
    assert "category=__HIVE_DEFAULT_PARTITION__" in os.listdir(os.path.join(scratch_dir, "users"))


def _file_hashes(root):
    out = {}
    for d, _, files in os.walk(root):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(d, f)
                out[os.path.relpath(p, root)] = hashlib.sha256(open(p, "rb").read()).hexdigest()
    return out


def test_migration_adopts_files_in_place(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    table = migrate_users(spark, users(spark), "users_migrated_test", src, os.path.join(scratch_dir, "meta"))
    before = _file_hashes(src)
    assert sorted(tuple(r) for r in table.collect()) == expected_after_partitioning()
    assert _file_hashes(src) == before and before
    props = {r.key: r.value for r in show_properties(spark, "users_migrated_test").collect()}
    assert props["write.data.path"] == src and props["write.metadata.path"] == os.path.join(scratch_dir, "meta")
    again = migrate_users(spark, users(spark), "users_migrated_test", os.path.join(scratch_dir, "src2"),
                          os.path.join(scratch_dir, "meta"))
    assert again.count() == len(USER_ROWS)


def test_adoption_leaves_existing_files_as_they_are(spark, scratch_dir):
    write_parquet_partitioned(users(spark), scratch_dir, USER_PARTITIONS)
    before = _file_hashes(scratch_dir)
    table = adopt_partitioned_files(spark, "users_adopted_test", scratch_dir, USERS, USER_PARTITIONS)
    assert sorted(tuple(r) for r in table.collect()) == expected_after_partitioning()
    assert before and _file_hashes(scratch_dir) == before


def test_create_fails_if_exists_and_append_matches_names(spark, scratch_dir):
    reordered = users(spark).select("section", "email", "id", "name", "category")
    t = create_and_append_users(spark, reordered, "users_append_test", os.path.join(scratch_dir, "t"),
                                os.path.join(scratch_dir, "m"), os.path.join(scratch_dir, "d"))
    assert sorted(tuple(r) for r in t.collect()) == sorted(USER_ROWS, key=lambda r: r[0])
    with pytest.raises(AnalysisException):
        create_and_append_users(spark, reordered, "users_append_test", os.path.join(scratch_dir, "t2"),
                                os.path.join(scratch_dir, "m"), os.path.join(scratch_dir, "d"))


def test_csv_export_keeps_spaces(spark, scratch_dir):
    df = spark.createDataFrame([(" a ", None)], "x string, y string")
    path = os.path.join(scratch_dir, "csv")
    write_csv(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    lines = text.splitlines()
    assert "x,y" in lines and [line for line in lines if line != "x,y"] == [" a ,"]


def test_clean_table_layout(spark, sf_small, scratch_dir):
    clean = clean_invoice_lines(read_table(spark, sf_small, "invoice_lines"))
    path = os.path.join(scratch_dir, "clean")
    stored = store_clean_table(clean, "retail_cleaned_test", path)
    assert stored.count() == clean.count()
    years = [d for d in os.listdir(path) if d.startswith("invoiceYear=")]
    assert years
    detail = spark.sql("DESCRIBE TABLE EXTENDED retail_cleaned_test").collect()
    info = {r.col_name: r.data_type for r in detail}
    assert "5 buckets" in info.get("Num Buckets", "") or info.get("Num Buckets") == "5"
    assert "Country" in info.get("Bucket Columns", "")


def test_row_count_and_columns(spark, sf_small):
    row = row_count_and_columns(read_table(spark, sf_small, "consumer_records")).collect()[0]
    assert row.columns == ["id", "phone_number", "name", "address", "email"] and row.row_count > 0


def test_partitioned_json_round_trip(spark, scratch_dir):
    from salesmatch.sources.writers import write_json_partitioned

    rows = [(1, "A", None, "France"), (2, "B", 2.5, "United Kingdom"), (3, None, 1.0, "United Kingdom")]
    df = spark.createDataFrame(rows, "InvoiceNo bigint, StockCode string, CustomerID double, country string")
    path = os.path.join(scratch_dir, "json")
    write_json_partitioned(df, path, ["country"])
    assert sorted(d for d in os.listdir(path) if d.startswith("country=")) == ["country=France", "country=United Kingdom"]
    # JSON leaves NULL fields out, so the data is read back with the schema.
    back = spark.read.schema(df.schema).json(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_properties_with_quotes_and_repeated_appends(spark, scratch_dir):
    from salesmatch.sources.catalog import append_by_name, create_table, set_properties

    create_table(spark, "users_props_test", USERS, location=os.path.join(scratch_dir, "t"))
    set_properties(spark, "users_props_test", {"note": "it's here", "write.data.path": "/a/b"})
    props = {r.key: r.value for r in show_properties(spark, "users_props_test").collect()}
    assert props["note"] == "it's here" and props["write.data.path"] == "/a/b"
    append_by_name(users(spark).select("section", "id", "email", "category", "name"), "users_props_test")
    append_by_name(users(spark), "users_props_test")
    assert spark.table("users_props_test").count() == 2 * len(USER_ROWS)


def test_stored_clean_table_is_overwritten_on_rerun(spark, sf_small, scratch_dir):
    clean = clean_invoice_lines(read_table(spark, sf_small, "invoice_lines"))
    path = os.path.join(scratch_dir, "stored")
    assert store_clean_table(clean, "retail_rerun_test", path).count() == clean.count()
    fewer = clean.where("Quantity > 5")
    assert 0 < fewer.count() < clean.count()
    assert store_clean_table(fewer, "retail_rerun_test", path).count() == fewer.count()
    assert spark.read.parquet(path).count() == fewer.count()


def test_bucketed_json_table_is_compressed(spark, scratch_dir):
    name, path = unique_name("packed_lines"), os.path.join(scratch_dir, "packed")
    writers.save_bucketed_table(spark.range(50).toDF("Quantity"), name, path, bucket_cols=["Quantity"], buckets=2, fmt="json")
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert files and all(f.endswith(".json.gz") for f in files)
    assert sorted(r.Quantity for r in spark.table(name).collect()) == list(range(50))
