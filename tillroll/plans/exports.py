"""Export rows for core receipts: one JSON document per receipt, and item CSV rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPORT_ITEM = "array<struct<product_name:string,quantity:decimal(8,3),unit_price:decimal(10,2),line_total:decimal(10,2)>>"


def export_receipt_json(receipts: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """One JSON document per completed receipt: info with store, ordered items, OCR text, payload, metadata.

    The payload is embedded as parsed JSON (a VARIANT), not as an escaped
    string; NULL fields are written, not dropped.
    """
    done = receipts.filter(F.col("status") == "completed")
    lines = items.join(done.select(F.col("id").alias("receipt_id")), "receipt_id", "left_semi")
    e = F.struct(
        F.col("created_at").alias("_k1"), F.col("id").alias("_k2"),
        "product_name", "quantity", "unit_price", "line_total",
    )
    arr = lines.groupBy("receipt_id").agg(
        F.transform(
            F.array_sort(F.collect_list(e)),
            lambda x: F.struct(*[x[f].alias(f) for f in ["product_name", "quantity", "unit_price", "line_total"]]),
        ).alias("items")
    )
    dim = stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name"), "chain")
    info_cols = [c for c in receipts.columns if c not in ("ocr_raw_text", "llm_processed_data")]
    out = (
        done.withColumnRenamed("id", "receipt_id")
        .join(arr, "receipt_id", "left")
        .join(dim, "store_id", "left")
        .withColumn("items", F.coalesce("items", F.array().cast(EXPORT_ITEM)))
        .withColumn("item_count", F.size("items").cast("int"))
    )
    info = F.struct(*[F.col("receipt_id" if c == "id" else c) for c in info_cols], "store_name", "chain")
    doc = F.to_json(
        F.struct(
            info.alias("receipt_info"),
            F.col("items"),
            F.col("ocr_raw_text"),
            F.try_parse_json(F.col("llm_processed_data")).alias("payload"),
            F.struct(F.col("item_count")).alias("export_metadata"),
        ),
        {"ignoreNullFields": "false"},
    )
    return out.select("receipt_id", "store_name", "item_count", doc.alias("document"))


def export_items_csv(items: DataFrame) -> DataFrame:
    """Item CSV rows grouped by receipt in line order; a NULL or zero price and the confidence are 0."""
    zero_money = F.lit(0).cast("decimal(10,2)")
    return items.select(
        "receipt_id",
        F.col("id").alias("item_id"),
        F.col("product_name").alias("item_name"),
        "quantity",
        F.when(F.coalesce(F.col("unit_price"), zero_money) == 0, zero_money).otherwise(F.col("unit_price")).alias("unit_price"),
        "line_total",
        F.lit(0).cast("decimal(3,2)").alias("confidence_score"),
        F.col("created_at").alias("_created_at"),
    ).orderBy("receipt_id", "_created_at", "item_id").drop("_created_at")
