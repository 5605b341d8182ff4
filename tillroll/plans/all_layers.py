"""Landed replies through the whole data flow in one run: core, enhanced and flat tables, published together.

The three layers read the same reply by rules of their own, and none corrects
another. Each keeps its own rejects, so a receipt that fails in one stays in the
others. One commit covers all tables: after a crash readers still have the run
before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import flat
from tillroll.plans.core_layer import HEADER_SCHEMA, core_tables
from tillroll.plans.enhanced_layer import enhanced_tables
from tillroll.session import materialize
from tillroll.sources.runs import current_rows, read_runs, write_run


def publish_all_layers(spark: SparkSession, landing: DataFrame, registry: DataFrame, root: str) -> int:
    """Publish what the landed replies change in each layer as one run; returns its number. A rerun changes nothing."""
    changed, core = core_tables(spark, landing, registry, root)
    # The payload of each receipt that changes; a file that was delivered twice counts once.
    version = F.struct("created_at", "source_file", "payload_hash").alias("version")
    keys = changed.select("receipt_id", version, "shape")
    files = landing.withColumn("payload_hash", F.xxhash64("payload")).select("receipt_id", "user_id", "created_at", "source_file", "payload", version.alias("own"))
    replies = materialize(files.join(keys, "receipt_id").where(F.col("own").eqNullSafe(F.col("version"))).drop("own", "version").dropDuplicates(["receipt_id"]))

    headers = materialize(core["headers"])
    stores = core["stores"].select("id", "name")
    if (known := read_runs(spark, root, "stores")) is not None:
        stores = stores.unionByName(known.select("id", "name"))
    # Enrichment reads stored documents, which hold the service's reply as rawData.
    document = F.when(F.col("shape") == "wrapped", F.col("payload")).otherwise(F.concat(F.lit('{"rawData":'), "payload", F.lit("}")))
    completed = headers.where("status = 'completed'").select("receipt_id", "store_id", "status", "total_amount")
    receipts = replies.join(completed, "receipt_id").select(F.col("receipt_id").alias("id"), "user_id", "store_id", "status", "total_amount", "created_at", document.alias("llm_processed_data"))

    results = materialize(flat.results_frame(replies))
    flat_tables = {
        "receipts": flat.flat_headers_frame(results), "items": flat.flat_item_ids(flat.flat_items_frame(results)), "rejects": flat.flat_rejects(results),
    }
    tables = core | {"headers": headers}
    tables |= {f"enhanced_{name}": rows for name, rows in enhanced_tables(receipts, stores).items()}
    tables |= {f"flat_{name}": rows for name, rows in flat_tables.items()}
    return write_run(spark, root, tables, partition_by={"headers": ["receipt_month"]})


def layers_side_by_side(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed receipt with what each layer made of it; NULL where a layer rejected it."""
    core = current_rows(spark, root, "headers", HEADER_SCHEMA).select("receipt_id", F.col("status").alias("core_status"), F.col("total_amount").alias("core_total"), F.col("item_count").alias("core_lines"))
    enhanced = current_rows(spark, root, "enhanced_receipts").select(
        "receipt_id", F.col("normalized_name").alias("enhanced_store"), F.col("grand_total_cents").alias("enhanced_total_cents"), F.col("item_count").alias("enhanced_lines")
    )
    counts = current_rows(spark, root, "flat_items").groupBy("receipt_id").agg(F.count("*").alias("n"))
    mapped = current_rows(spark, root, "flat_receipts").join(counts, "receipt_id", "left").select(
        "receipt_id", F.col("brand_name").alias("flat_brand"), F.col("total_price_field").alias("flat_total"), F.coalesce("n", F.lit(0)).cast("long").alias("flat_lines")
    )
    every = current_rows(spark, root, "changes").select("receipt_id")
    return every.join(core, "receipt_id", "left").join(enhanced, "receipt_id", "left").join(mapped, "receipt_id", "left")
