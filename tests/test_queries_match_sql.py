"""Every query that has a DuckDB statement returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from duck import assert_same
from salesmatch.queries import identity, landing, sales, tables

CASES = [
    (sales.sales_clean, sales.CLEAN_INVOICE_LINES_SQL, False),
    (sales.sales_daily, sales.DAILY_TOTALS_SQL, True),
    (sales.sales_daily_for_month, sales.NOVEMBER_2021_DAILY_TOTALS_SQL, True),
    (sales.sales_daily_upsert, sales.DAILY_TOTALS_SQL, True),
    (sales.sales_daily_stream, sales.DAILY_TOTALS_SQL, True),
    (sales.sales_by_country_color, sales.COUNTRY_COLOR_TOTALS_SQL, False),
    (sales.product_color_tag, sales.PRODUCT_COLOR_TAGS_SQL, False),
    (sales.sales_features, sales.LINE_FEATURES_SQL, False),
    (sales.sales_customer_ranking, sales.CUSTOMER_QUANTITY_RANKS_SQL, False),
    (sales.sales_customer_ranking_known, sales.KNOWN_CUSTOMER_QUANTITY_RANKS_SQL, False),
    (sales.customer_best_three_lines, sales.CUSTOMER_TOP_THREE_LINES_SQL, False),
    (sales.customer_running_max_by_date, sales.CUSTOMER_RUNNING_MAX_SQL, False),
    (sales.invoice_lines_newest_first, sales.LINES_NEWEST_FIRST_SQL, False),
    (sales.top_quantity_lines, sales.TOP_FIVE_QUANTITY_LINES_SQL, True),
    (identity.identity_long_form, identity.CONSUMER_LONG_FORM_SQL, False),
    (identity.identity_flatten, identity.PARTNER_FLAT_SQL, False),
    (identity.identity_normalize_name, identity.NORMALIZED_NAMES_SQL, False),
    (identity.identity_normalize_address, identity.NORMALIZED_ADDRESSES_SQL, False),
    (identity.identity_normalize_phone, identity.NORMALIZED_PHONES_SQL, False),
    (identity.identity_standardize, identity.STANDARDIZED_PARTNERS_SQL, False),
    (identity.identity_match_email, identity.EMAIL_PAIRS_SQL, False),
    (identity.identity_match_name, identity.NAME_PAIRS_SQL, False),
    (identity.identity_match_address, identity.ADDRESS_PAIRS_SQL, False),
    (identity.identity_match_phone, identity.PHONE_PAIRS_SQL, False),
    (identity.identity_match, identity.ALL_RULE_PAIRS_SQL, False),
    (identity.identity_match_detail, identity.MATCH_DETAIL_SQL, False),
    (identity.identity_overlap, identity.OVERLAP_SQL, False),
    (identity.identity_resolution_run, identity.ADDRESS_OVERLAP_SQL, False),
    (identity.identity_self_match, identity.SELF_ADDRESS_DETAIL_SQL, False),
    (identity.identity_match_symmetric, identity.SYMMETRIC_PAIRS_SQL, False),
    (identity.identity_unmatched_consumers, identity.UNMATCHED_CONSUMERS_SQL, False),
    (identity.identity_match_clusters, identity.MATCH_CLUSTERS_SQL, False),
    (landing.invoice_csv_bad_lines, landing.BAD_INVOICE_CSV_LINES_SQL, False),
    (tables.user_partitioned_export, tables.USERS_FROM_PARTITION_FOLDERS_SQL, False),
    (tables.user_table_migration, tables.USERS_FROM_PARTITION_FOLDERS_SQL, False),
    (tables.user_catalog_append, tables.USERS_AS_APPENDED_SQL, False),
    (tables.staff_join_export, tables.STAFF_WITH_DEPARTMENTS_SQL, False),
    (tables.people_sql_view, tables.PEOPLE_NAMES_AND_AGES_SQL, False),
    (tables.table_row_count, tables.CONSUMER_ROW_COUNT_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_duckdb(spark, sf_medium, query, sql, ordered):
    assert_same(query(spark, sf_medium), sf_medium, sql, ordered=ordered)


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_duckdb_on_odd_rows(spark, odd_dir, query, sql, ordered):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    assert_same(query(spark, odd_dir), odd_dir, sql, ordered=ordered)
