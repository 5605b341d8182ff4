"""Ingest plan: landed OCR replies to core receipt headers, lines and store links.

``ingest`` builds every output of one ingest run lazily from the same cleaned
frame; ``landing_store_spending`` is the flagship report on top of it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import ingest as ops
from tillroll.operators.stores import resolve_stores
from tillroll.sources.ocr import latest_per_receipt, payload_rejects

DEFAULT_AS_OF = dt.date(2025, 12, 31)

HEADER_COLUMNS = [
    "receipt_id", "user_id", "status", "merchant", "receipt_date", "subtotal_amount", "tax_amount",
    "total_amount", "item_count", "store_id", "processing_errors", "warnings", "created_at",
]


@dataclass
class IngestResult:
    """All outputs of one ingest run (lazy DataFrames)."""

    normalized: DataFrame
    headers: DataFrame
    lines: DataFrame
    links: DataFrame
    new_stores: DataFrame
    rejects: DataFrame


def ingest(landing: DataFrame, registry: DataFrame, dedupe: bool = True) -> IngestResult:
    """Clean, reconcile, validate and link every landed reply (latest row per receipt)."""
    norm = ops.core_frame(landing, dedupe=dedupe)
    settled = ops.settle_headers(norm)
    links, new_stores = resolve_stores(settled, registry)
    headers = (
        settled.join(links.select("receipt_id", "store_id"), "receipt_id", "left")
        .select(*HEADER_COLUMNS, "ocr_raw_text")
    )
    base = latest_per_receipt(landing) if dedupe else landing
    return IngestResult(
        normalized=norm,
        headers=headers,
        lines=ops.explode_line_items(norm),
        links=links,
        new_stores=new_stores,
        rejects=payload_rejects(base),
    )


def ingest_receipts(landing: DataFrame, registry: DataFrame) -> DataFrame:
    """Core receipt headers, one per landed receipt with a JSON-object payload."""
    return ingest(landing, registry).headers.select(*HEADER_COLUMNS)


def landing_store_spending(landing: DataFrame, registry: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per user and store, spend and visits over completed receipts of the year before ``as_of``.

    Receipts without a merchant form one NULL store per user. The receipts are
    reduced to (user, store) totals before anything else joins them.
    """
    norm = ops.core_frame(landing)
    settled = ops.settle_headers(norm)
    links, _ = resolve_stores(settled, registry)
    scope = settled.filter(
        (F.col("status") == "completed") & (F.col("receipt_date") >= F.add_months(F.lit(as_of), -12))
    ).select("receipt_id", "user_id", "total_amount")
    named = scope.join(links.select("receipt_id", "store_id", "store_name"), "receipt_id", "left")
    return (
        named.groupBy("user_id", "store_name")
        .agg(
            F.min("store_id").alias("store_id"),
            F.sum("total_amount").cast("decimal(20,2)").alias("total_spent"),
            F.count(F.lit(1)).alias("visit_count"),
        )
        .select("user_id", "store_id", "store_name", "total_spent", "visit_count")
        .orderBy(F.col("user_id"), F.col("total_spent").desc(), F.col("store_name").asc_nulls_first())
    )
