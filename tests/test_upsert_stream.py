"""Merges by key survive reruns and stops; the daily stream equals the batch totals."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from salesmatch.operators.cleaning import clean_invoice_lines
from salesmatch.operators.sales import daily_totals
from salesmatch.operators.upsert import merge_by_key, merged_rows, overwrite_partitions
from salesmatch.schemas import DAILY_SALES
from salesmatch.sources.tables import read_table
from salesmatch.streaming.daily import run_daily_totals_stream

D1, D2, D3 = dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 3)


def daily(spark, rows):
    return spark.createDataFrame(rows, DAILY_SALES)


def test_merge_updates_inserts_and_keeps(spark, scratch_dir):
    merge_by_key(daily(spark, [(D1, 1, 1.0), (D2, 2, 2.0), (None, 9, None)]), "daily_merge_test", scratch_dir,
                 ["invoice_date"])
    out = merge_by_key(daily(spark, [(D2, 5, 5.0), (D3, 3, 3.0), (None, 7, 7.0)]), "daily_merge_test", scratch_dir,
                       ["invoice_date"])
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(D1, 1, 1.0), (D2, 5, 5.0), (D3, 3, 3.0), (None, 7, 7.0)], key=str)


def test_merge_rerun_and_stopped_run_leave_one_row_per_day(spark, sf_small, scratch_dir):
    rows = daily_totals(clean_invoice_lines(read_table(spark, sf_small, "invoice_lines")))
    want = sorted(map(tuple, rows.collect()), key=str)
    merge_by_key(rows, "daily_rerun_test", scratch_dir, ["invoice_date"])
    # A run stopped after writing its snapshot but before switching the table to it.
    current = spark.table("daily_rerun_test")
    merged_rows(current, rows, ["invoice_date"]).write.parquet(os.path.join(scratch_dir, "snapshot-stopped"))
    out = merge_by_key(rows, "daily_rerun_test", scratch_dir, ["invoice_date"])
    assert sorted(map(tuple, out.collect()), key=str) == want


def test_overwrite_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "daily")
    overwrite_partitions(daily(spark, [(D1, 1, 1.0), (D2, 2, 2.0)]).select("items_sold", "gross_profit", "invoice_date"),
                         path, ["invoice_date"])
    overwrite_partitions(daily(spark, [(D2, 5, 5.0), (None, 4, 4.0)]).select("items_sold", "gross_profit", "invoice_date"),
                         path, ["invoice_date"])
    got = spark.read.schema("items_sold bigint, gross_profit double, invoice_date date").parquet(path)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, 1.0, D1), (5, 5.0, D2), (4, 4.0, None)], key=str)


def test_stream_in_batches_with_restart_equals_batch_totals(spark, sf_small, scratch_dir):
    lines = read_table(spark, sf_small, "invoice_lines")
    source = os.path.join(scratch_dir, "arriving")
    # The lines arrive in four files; late lines for old days are among them.
    staged = os.path.join(scratch_dir, "staged")
    lines.repartition(4).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(source)
    ckpt, root = os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "result")
    for f in files[:2]:
        shutil.copy(os.path.join(staged, f), source)
    run_daily_totals_stream(spark, source, "daily_stream_test", root, ckpt, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(os.path.join(staged, f), source)
    got = run_daily_totals_stream(spark, source, "daily_stream_test", root, ckpt, max_files_per_trigger=1)
    want = daily_totals(clean_invoice_lines(lines))
    key = str
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_stream_query_reads_a_table_stored_as_a_directory(spark, sf_small, scratch_dir):
    from salesmatch.queries.sales import sales_daily_stream

    lines = read_table(spark, sf_small, "invoice_lines")
    lines.repartition(3).write.parquet(os.path.join(scratch_dir, "invoice_lines.parquet"))
    got = sales_daily_stream(spark, scratch_dir)
    want = daily_totals(clean_invoice_lines(lines))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_stream_survives_a_crash_inside_a_batch(spark, sf_small, scratch_dir, monkeypatch):
    import pytest
    from pyspark.errors import StreamingQueryException

    import salesmatch.streaming.daily as daily_stream

    lines = read_table(spark, sf_small, "invoice_lines")
    source = os.path.join(scratch_dir, "arriving")
    lines.repartition(3).write.parquet(source)
    ckpt, root = os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "result")
    real_merge, calls = daily_stream.merge_by_key, []

    def failing_merge(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped while merging the second batch")
        return real_merge(*args, **kwargs)

    monkeypatch.setattr(daily_stream, "merge_by_key", failing_merge)
    with pytest.raises((StreamingQueryException, RuntimeError)):
        run_daily_totals_stream(spark, source, "daily_crash_test", root, ckpt, max_files_per_trigger=1)
    monkeypatch.setattr(daily_stream, "merge_by_key", real_merge)
    got = run_daily_totals_stream(spark, source, "daily_crash_test", root, ckpt, max_files_per_trigger=1)
    want = daily_totals(clean_invoice_lines(lines))
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
