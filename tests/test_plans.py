"""Plan shape: matching uses equi-joins only and no query evaluates Python."""

from __future__ import annotations

import pytest

from salesmatch.queries import identity, sales


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    identity.identity_match, identity.identity_match_symmetric, identity.identity_self_match,
])
def test_matching_has_no_nested_loop_or_cartesian_join(spark, sf_small, query):
    text = plan_text(query(spark, sf_small))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize("query", [
    sales.sales_daily, sales.sales_customer_ranking_known, sales.customer_running_max_by_date,
    identity.identity_match, identity.identity_overlap,
])
def test_no_python_evaluation(spark, sf_small, query):
    text = plan_text(query(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf_small):
    df = sales.sales_customer_ranking_known(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(CustomerID)]" in text
    assert "ReadSchema: struct<Quantity:int,InvoiceDate:timestamp_ntz,CustomerID:double>" in text


def test_month_report_reads_only_its_partitions(spark, sf_small):
    files = sales.sales_daily_for_month(spark, sf_small, 2021, 11).inputFiles()
    assert files and all("/invoiceYear=2021/invoiceMonth=11/" in f for f in files)


def test_reports_on_stored_table_are_not_limited_to_bucket_count(spark, sf_small, scratch_dir):
    from salesmatch.operators.cleaning import clean_invoice_lines
    from salesmatch.operators.sales import country_color_totals
    from salesmatch.plans.sales import read_stored_for_reports, store_clean_table
    from salesmatch.sources.tables import read_table

    path = f"{scratch_dir}/stored"
    store_clean_table(clean_invoice_lines(read_table(spark, sf_small, "invoice_lines")), "stored_for_reports", path)
    text = plan_text(country_color_totals(read_stored_for_reports(spark, path)))
    assert "Bucketed: true" not in text and "partial_sum" in text


def test_broadcast_only_under_the_checked_row_bound(spark):
    from pyspark.sql import functions as F

    from salesmatch.operators.joins import join_sized

    big = spark.range(1000).select((F.col("id") % 10).alias("k"), F.col("id"))
    small = spark.range(10).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    joined = join_sized(big, small, ["k"], max_rows=10)
    assert "BroadcastExchange" in plan_text(joined) and joined.count() == 1000
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        over = join_sized(big, small, ["k"], max_rows=9)
        assert "BroadcastExchange" not in plan_text(over) and over.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lineage_cuts_live_under_the_checkpoint_folder(spark):
    from salesmatch.config import cut_lineage, shared_root

    df = cut_lineage(spark.range(5))
    files = df.inputFiles()
    root = shared_root(spark).replace("file:", "")
    assert files and all(root in f for f in files) and df.count() == 5
