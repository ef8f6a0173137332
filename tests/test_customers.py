"""Customer and product reports: equal to DuckDB on clean and on odd tables, and on small cases with ties."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from duck import assert_same
from salesmatch.operators.baskets import _count_pairs, companions, pair_counts
from salesmatch.operators.customers import rows_below
from salesmatch.operators.returns import trace_returns
from salesmatch.queries import customers
from salesmatch.schemas import INVOICE_LINES

CASES = [
    (customers.product_companions, customers.PRODUCT_COMPANIONS_SQL),
    (customers.customer_recommendations, customers.CUSTOMER_RECOMMENDATIONS_SQL),
    (customers.returns_traced, customers.TRACED_RETURNS_SQL),
    (customers.customer_rfm_scores, customers.RFM_SCORES_SQL),
    (customers.customer_cohort_retention, customers.COHORT_RETENTION_SQL),
    (customers.product_price_history, customers.PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("table", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_equals_sql(spark, request, query, sql, table):
    folder = request.getfixturevalue(table)
    assert_same(query(spark, folder), folder, sql)


def lines(spark, rows):
    """Invoice lines made up for the tests: invoice, product, quantity, time, customer."""
    return spark.createDataFrame([(i, code, None, n, t, "1.00", c, None) for i, code, n, t, c in rows], INVOICE_LINES)


def test_slicing_an_invoice_changes_no_pair(spark):
    rows = [(1, f"P{i:02}", 1, None, None) for i in range(30)] + [(2, "P00", 1, None, None), (2, "P01", 1, None, None)]
    basket = lines(spark, rows).select("InvoiceNo", "StockCode")
    whole = sorted(map(tuple, pair_counts(basket, 1_000).collect()))
    assert sorted(map(tuple, pair_counts(basket, 4).collect())) == whole
    assert len(whole) == 30 * 29 // 2 and whole[0] == ("P00", "P01", 2)


def test_pairs_are_added_up_before_they_leave_a_task(spark):
    baskets = pa.RecordBatch.from_pydict({"products": [[1 << 40, 7, 9], [9, 7], [7, 9, 5]], "across": [0, 0, 2]})
    found = pa.Table.from_batches(_count_pairs(iter([baskets, baskets]))).to_pydict()
    # In the last basket only pairs of 5 with the two products before it count.
    assert dict(zip(zip(found["a"], found["b"]), found["n"])) == {(7, 9): 4, (7, 1 << 40): 2, (9, 1 << 40): 2, (5, 7): 2, (5, 9): 2}
    assert len(found["n"]) == 5


def test_companion_ties_go_to_more_shared_invoices_then_to_the_smaller_code(spark):
    rows = [(1, c, 1, None, None) for c in ("A", "B", "C", "b")] + [(1, "A", 5, None, None), (2, "A", -1, None, None), (None, "Z", 1, None, None)]
    found = companions(lines(spark, rows), k=2).where("StockCode = 'A'").orderBy("companion_rank").collect()
    assert [(r["companion_code"], r["similarity"]) for r in found] == [("B", 1.0), ("C", 1.0)]


def test_returns_see_purchases_at_the_same_time_and_repeated_lines(spark):
    day, noon, next_day = dt.datetime(2021, 3, 1), dt.datetime(2021, 3, 1, 12), dt.datetime(2021, 3, 2)
    sold, back = (1, "A", 3, noon, 7.0), (2, "A", -1, noon, 7.0)
    rows = [(3, "A", 9, next_day, 7.0), back, sold, sold, back, (4, "A", -2, next_day, 7.0), (5, "A", -1, day, 7.0),
            (6, "A", -1, noon, None), (7, None, -1, noon, 7.0), (8, "A", -1, None, 7.0), (9, "B", -1, noon, 7.0)]
    found = {r["InvoiceNo"]: (r["last_purchase"], r["units_bought"], r["units_returned"]) for r in trace_returns(lines(spark, rows)).collect()}
    assert found == {2: (noon, 6, 3), 4: (next_day, 15, 5), 5: (None, 0, 1), 6: (None,) * 3, 7: (None,) * 3, 8: (None,) * 3, 9: (None, 0, 1)}
    assert trace_returns(lines(spark, rows)).count() == 8


def test_rows_below_counts_ties_alike_and_null_as_smallest(spark):
    values = [None, None, 3, 1, 3, 2, 9, 9, 9]
    found = dict(map(tuple, rows_below(spark.createDataFrame([(v,) for v in values], "v int"), "v").collect()))
    assert found == {v: sum((x is not None and v is not None and x < v) or (x is None and v is not None) for x in values) for v in values}
