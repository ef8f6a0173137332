"""The command line runs the identity job end to end on records made up for the test."""

from __future__ import annotations

import os

from salesmatch.__main__ import main
from salesmatch.schemas import PERSON_RECORDS
from test_jobs import _person


def test_identity_run_from_command_line(spark, scratch_dir):
    rows = [_person("c1", "1 Elm Road", "Town", "11111", "ann@example.com")]
    consumers, partners = os.path.join(scratch_dir, "c"), os.path.join(scratch_dir, "p")
    spark.createDataFrame(rows, PERSON_RECORDS).write.parquet(consumers)
    spark.createDataFrame(rows, PERSON_RECORDS).write.parquet(partners)
    out = os.path.join(scratch_dir, "out")
    assert main(["identity-run", "--consumers", consumers, "--partners", partners, "--out", out,
                 "--rules", "address,email"]) == 0
    assert os.path.isdir(os.path.join(out, "overlap"))


def test_nightly_batch_from_command_line(spark, scratch_dir):
    from test_sources import LINES, land

    landing = os.path.join(scratch_dir, "landing")
    land(landing, "batch-1.csv", LINES)
    out = os.path.join(scratch_dir, "reports")
    assert main(["nightly-batch", "--landing", landing, "--table", "cli_clean", "--table-path",
                 os.path.join(scratch_dir, "clean"), "--out", out, "--ranking-table", "cli_ranking"]) == 0
    assert sorted(os.listdir(out)) == ["cli_ranking", "country_color_totals", "retail_features"]
    assert spark.table("cli_clean").count() == len([line for line in LINES if line])


def test_daily_stream_from_command_line(spark, sf_small, scratch_dir):
    from salesmatch.operators.cleaning import clean_invoice_lines
    from salesmatch.operators.sales import daily_totals
    from salesmatch.sources.tables import read_table

    lines = read_table(spark, sf_small, "invoice_lines")
    source = os.path.join(scratch_dir, "arriving")
    lines.repartition(2).write.parquet(source)
    assert main(["daily-stream", "--source", source, "--table", "cli_daily_stream",
                 "--root", os.path.join(scratch_dir, "stream")]) == 0
    spark.catalog.refreshTable("cli_daily_stream")
    got = spark.table("cli_daily_stream").select("invoice_date", "items_sold", "gross_profit")
    want = daily_totals(clean_invoice_lines(lines))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
