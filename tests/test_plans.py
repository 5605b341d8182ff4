"""Physical plans: no Python in batch jobs, no Cartesian products, filters and columns pushed into scans."""

from __future__ import annotations

import pytest

from tillroll import jobs

BATCH_JOBS = [
    "landing_store_spending", "ingest_receipts", "explode_line_items", "validate_receipts", "resolve_stores",
    "spending_summary", "spending_by_category", "spending_by_store", "monthly_trend", "recent_receipts",
    "store_spending", "repeat_items", "receipt_details", "receipts_with_items", "build_product_catalog",
    "product_intelligence", "upsert_users", "write_flat_layer", "flat_items", "flat_summary_stats",
    "enhance_receipts", "enhanced_items", "overlay_item_labels", "overlay_insight_labels", "system_stats",
    "quarantine_violations", "categorize_items", "export_receipt_json", "items_over_threshold", "list_receipts",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_period_filter_prunes_and_pushes(spark, data_root):
    plan = plan_text(jobs.period_filter(spark, str(data_root / "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(receipt_date), GreaterThanOrEqual(receipt_date," in scan
    read_schema = scan.split("ReadSchema: ")[1]
    assert "llm_processed_data" not in read_schema and "ocr_raw_text" not in read_schema


def test_spending_reports_prune_payload_columns(spark, data_root):
    for name in ("spending_summary", "store_spending", "monthly_spending", "overall_spending"):
        plan = plan_text(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
        for line in plan.splitlines():
            if "FileScan parquet" in line and "core_receipts" in line:
                assert "llm_processed_data" not in line.split("ReadSchema: ")[1], name


@pytest.mark.parametrize("name", ["recent_receipts", "list_receipts", "top_items_per_receipt", "monthly_trend"])
def test_per_key_top_k_is_limited_before_the_shuffle(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
