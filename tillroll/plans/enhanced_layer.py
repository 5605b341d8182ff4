"""The published enhanced layer: stores, receipts, items, insights and the product catalog, run by run.

A run enriches the receipts whose stored payload no run has seen (or all of
them) and publishes the five tables together. A receipt stands or falls as a
whole: one value that its column can't take, or no date, puts it into the
rejects with a reason, and nothing of it into any other table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import dimensions, enrich, labels
from tillroll.session import materialize
from tillroll.sources.runs import committed_runs, current_rows, read_runs, write_run

FEED_SCHEMA = "label_kind string, label_key string, labels string, labeled_at timestamp, source string"


@dataclass
class EnhancedTables:
    """The published tables as they stand."""

    receipts: DataFrame
    items: DataFrame
    insights: DataFrame
    stores: DataFrame
    catalog: DataFrame
    rejects: DataFrame


def enhanced_tables(receipts: DataFrame, stores: DataFrame, feed: DataFrame | None = None) -> dict[str, DataFrame]:
    """Enriched tables of completed ``receipts`` with a payload; ``rejects`` has those held back, with a reason."""
    enhanced = materialize(enrich.enhanced_frame(receipts, stores))
    # Every table needs to know which receipts fail, so their values are checked once.
    headers = materialize(enrich.enhanced_headers(enhanced))
    failed = headers.where("error IS NOT NULL").select("receipt_id", "error")
    good = enhanced.join(failed, "receipt_id", "left_anti")
    feed = feed if feed is not None else receipts.sparkSession.createDataFrame([], FEED_SCHEMA)
    return {
        "receipts": headers.where("error IS NULL").drop("error"),
        "items": enrich.enhanced_items(good),
        "insights": labels.overlay_insight_labels(good, feed),
        "stores": enrich.resolve_enhanced_stores(good).drop("receipt_count"),
        "rejects": failed.unionByName(enrich.unify_errors(receipts)),
    }


def read_enhanced(spark: SparkSession, root: str) -> EnhancedTables:
    """The current enhanced layer; an error before the first run. Stores count the receipts that they have now."""
    if not committed_runs(spark, root):
        raise FileNotFoundError(f"no enhanced layer has been published under {root}")
    receipts = current_rows(spark, root, "receipts")
    key = [F.lower("normalized_name").alias("name_key"), F.coalesce("city", F.lit("")).alias("city_key")]
    # A store keeps what its first run knew of it.
    stores = read_runs(spark, root, "stores").select("*", *key)
    stores = stores.groupBy("name_key", "city_key").agg(F.min_by(F.struct(*(c for c in stores.columns if c not in ("run", "name_key", "city_key"))), "run").alias("s"))
    counts = receipts.select(*key).groupBy("name_key", "city_key").agg(F.count("*").alias("receipt_count"))
    stores = stores.join(counts, ["name_key", "city_key"], "left").select("s.*", F.coalesce("receipt_count", F.lit(0)).alias("receipt_count"))
    catalog = read_runs(spark, root, "catalog").where(F.col("run") == committed_runs(spark, root)[-1]).drop("run")
    return EnhancedTables(receipts, *(current_rows(spark, root, t) for t in ("items", "insights")), stores, catalog, current_rows(spark, root, "rejects"))


def publish_enhanced(spark: SparkSession, receipts: DataFrame, items: DataFrame, stores: DataFrame, feed: DataFrame | None, root: str,
                     full_rebuild: bool = False) -> DataFrame:
    """Publish one run of the enhanced layer; returns one row with how many receipts it ``processed`` and how many are ``errors``.

    ``items`` are all stored lines: the catalog is always of all products.
    """
    payload = F.xxhash64("llm_processed_data").alias("payload_hash")
    todo = receipts.where("status = 'completed' AND llm_processed_data IS NOT NULL")
    seen = None if full_rebuild else current_rows(spark, root, "changes")
    if seen is not None:
        todo = todo.select("*", payload).join(seen.withColumnRenamed("receipt_id", "id"), ["id", "payload_hash"], "left_anti").drop("payload_hash")
    todo = materialize(todo)
    tables = enhanced_tables(todo, stores, feed)
    run = write_run(spark, root, {
        "changes": todo.select(F.col("id").alias("receipt_id"), payload),
        "catalog": dimensions.build_product_catalog(items, receipts),
        **tables,
    }, full=full_rebuild)
    outcomes = published_outcomes(*(read_runs(spark, root, t).where(F.col("run") == run) for t in ("receipts", "rejects")))
    return outcomes.agg(F.count_if(F.col("outcome") == "processed").alias("processed"), F.count_if(F.col("outcome") == "error").alias("errors"))


def published_outcomes(receipts: DataFrame, rejects: DataFrame) -> DataFrame:
    """One row per receipt that was taken up: ``processed`` with its header, or ``error`` with nothing else."""
    columns = [
        "normalized_name", "store_number", "phone", "transaction_date", "transaction_time", "payment_method", "card_last4", "currency", "subtotal_cents",
        "tax_total_cents", "tax_breakdown_cents", "fees_cents", "discounts_cents", "tips_cents", "grand_total_cents", "item_count",
    ]
    good = receipts.select("receipt_id", F.lit("processed").alias("outcome"), *columns)
    return good.unionByName(rejects.select("receipt_id", F.lit("error").alias("outcome")), allowMissingColumns=True)
