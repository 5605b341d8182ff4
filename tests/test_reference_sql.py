"""Spark jobs against their reference SQL run on DuckDB over the same Parquet files."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck, rows
from tillroll import jobs
from tillroll.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, small_dir, name):
    got = rows(getattr(jobs, name)(spark, small_dir).collect())
    con = duck(small_dir)
    want = rows(con.execute(SQL[name]).fetchall())
    assert_same(got, want)


def test_dashboard_views_equal_single_reports(spark, small_dir):
    from tillroll.plans import spending as sp
    from tillroll.sources.tables import Tables

    t = Tables(spark, small_dir)
    for period in ("30d", "1y", "all"):
        dash = sp.spending_dashboard(t.core_receipts, t.core_receipt_items, t.store_registry, t.product_categories,
                                     t.account_changes, period=period)
        pairs = [
            (dash.summary, sp.spending_summary(t.core_receipts, t.account_changes, period=period)),
            (dash.by_category, sp.spending_by_category(t.core_receipts, t.core_receipt_items, t.product_categories, period=period)),
            (dash.by_store, sp.spending_by_store(t.core_receipts, t.store_registry, period=period)),
            (dash.trend, sp.monthly_trend(t.core_receipts, period=period)),
            (dash.recent, sp.recent_receipts(t.core_receipts, t.store_registry, period=period)),
        ]
        for got, want in pairs:
            assert_same(rows(got.collect()), rows(want.collect()))
