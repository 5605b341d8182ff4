"""Reports over the enhanced layer.

``EnhancedLayer`` builds the enhanced receipts once (persisted) and derives
items, stores and label overlays lazily from it. Every report is a small
aggregate or a top-k over those frames; per-receipt line counts are
aggregated before they are joined to receipts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.rules import item_class
from tillroll.operators import dimensions, enrich, labels
from tillroll.session import materialize

MONEY_SUM = "decimal(20,2)"


@dataclass
class EnhancedLayer:
    receipts: DataFrame
    stores: DataFrame
    label_feed: DataFrame | None = None

    @cached_property
    def enhanced(self) -> DataFrame:
        return enrich.enhanced_frame(self.receipts, self.stores)

    @cached_property
    def items(self) -> DataFrame:
        return enrich.enhanced_items(self.enhanced)

    @cached_property
    def insights(self) -> DataFrame:
        return labels.overlay_insight_labels(self.enhanced, self._feed)

    @cached_property
    def item_labels(self) -> DataFrame:
        return labels.overlay_item_labels(self.items, self._feed)

    @property
    def _feed(self) -> DataFrame:
        if self.label_feed is None:
            spark = self.receipts.sparkSession
            return spark.createDataFrame([], "label_kind string, label_key string, labels string, labeled_at timestamp, source string")
        return self.label_feed


def _cents_to_money(c: str, t: str = "decimal(12,2)") -> F.Column:
    return (F.col(c).cast("decimal(20,0)") / 100).cast(t)


def enhancement_totals(layer: EnhancedLayer) -> DataFrame:
    return layer.enhanced.agg(
        F.count(F.lit(1)).alias("enhanced_receipts"), F.avg("ai_confidence_score").cast("double").alias("avg_confidence")
    )


def store_type_counts(layer: EnhancedLayer) -> DataFrame:
    return (
        enrich.resolve_enhanced_stores(layer.enhanced)
        .groupBy("store_type").agg(F.count(F.lit(1)).alias("store_count"))
        .orderBy(F.col("store_count").desc(), F.col("store_type").asc_nulls_first())
    )


def top_categories(layer: EnhancedLayer, k: int = 10) -> DataFrame:
    return (
        layer.items.groupBy("category")
        .agg(F.count(F.lit(1)).alias("item_count"), F.avg(F.col("line_total_cents") / 100).cast("double").alias("avg_amount"))
        .orderBy(F.col("item_count").desc(), "category")
        .limit(k)
    )


def _with_totals(layer: EnhancedLayer) -> DataFrame:
    return layer.insights.join(
        layer.enhanced.select("receipt_id", "grand_total_cents", "normalized_name", "transaction_date", "store_type", "store_name", "created_at"),
        "receipt_id",
    )


def health_score_spend(layer: EnhancedLayer) -> DataFrame:
    return (
        _with_totals(layer).filter(F.col("health_score").isNotNull())
        .groupBy("health_score")
        .agg(F.count(F.lit(1)).alias("receipt_count"), F.avg(F.col("grand_total_cents") / 100).cast("double").alias("avg_spending"))
        .orderBy(F.col("health_score").desc())
    )


def dietary_trends(layer: EnhancedLayer, k: int = 10) -> DataFrame:
    return (
        layer.insights.select(F.explode("dietary_flags").alias("flag"))
        .groupBy("flag").agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy(F.col("frequency").desc(), "flag")
        .limit(k)
    )


def spend_by_store_type(layer: EnhancedLayer) -> DataFrame:
    return (
        layer.enhanced.groupBy("store_type")
        .agg(
            F.count(F.lit(1)).alias("visit_count"),
            F.avg(F.col("grand_total_cents") / 100).cast("double").alias("avg_spending"),
            (F.sum("grand_total_cents").cast("decimal(22,0)") / 100).cast(MONEY_SUM).alias("total_spending"),
        )
        .orderBy(F.col("total_spending").desc(), "store_type")
    )


def shopping_patterns(layer: EnhancedLayer) -> DataFrame:
    return (
        _with_totals(layer).groupBy("shopping_category")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("health_score").cast("double").alias("avg_health_score"),
            F.avg(F.col("grand_total_cents") / 100).cast("double").alias("avg_spending"),
        )
        .orderBy(F.col("trip_count").desc(), "shopping_category")
    )


def _line_counts(layer: EnhancedLayer) -> DataFrame:
    return layer.items.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("n_items"))


def receipt_analytics_enhanced(layer: EnhancedLayer) -> DataFrame:
    e = layer.enhanced.join(_line_counts(layer), "receipt_id", "left")
    ins = layer.insights.select("receipt_id", "health_score", "sustainability_score", F.col("shopping_category").alias("_sc"), "dietary_flags")
    return e.join(ins, "receipt_id", "left").withColumn("shopping_category", F.col("_sc")).select(
        "receipt_id", "normalized_name", "store_type",
        _cents_to_money("grand_total_cents").alias("grand_total"),
        "ai_confidence_score",
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("item_count"),
        "health_score", "sustainability_score", "shopping_category", "dietary_flags",
    )


def raw_vs_enhanced(layer: EnhancedLayer, core_items: DataFrame) -> DataFrame:
    raw_counts = core_items.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("raw_item_count"))
    core = layer.receipts.select(F.col("id").alias("receipt_id"), "store_id", F.col("total_amount").alias("raw_total"))
    names = layer.stores.select(F.col("id").alias("store_id"), F.col("name").alias("raw_store"))
    e = layer.enhanced.select("receipt_id", "normalized_name", "grand_total_cents", "ai_confidence_score")
    return (
        e.join(core, "receipt_id", "left")
        .join(names, "store_id", "left")
        .join(raw_counts, "receipt_id", "left")
        .join(_line_counts(layer), "receipt_id", "left")
        .join(layer.insights.select("receipt_id", "health_score", "dietary_flags"), "receipt_id", "left")
        .select(
            "receipt_id", "raw_store", "raw_total",
            F.coalesce("raw_item_count", F.lit(0)).cast("bigint").alias("raw_item_count"),
            F.col("normalized_name").alias("enhanced_store"),
            _cents_to_money("grand_total_cents").alias("enhanced_total"),
            F.coalesce("n_items", F.lit(0)).cast("bigint").alias("enhanced_item_count"),
            "ai_confidence_score", "health_score",
            F.when(F.size("dietary_flags") > 0, F.size("dietary_flags")).cast("int").alias("flag_count"),
        )
    )


def search_enhanced(layer: EnhancedLayer, store_type: str | None = None, category: str | None = None,
                    min_health_score: int | None = None, date_from: dt.date | None = None, k: int = 50) -> DataFrame:
    e = _with_totals(layer)
    if store_type is not None:
        e = e.filter(F.col("store_type") == store_type)
    if min_health_score is not None:
        e = e.filter(F.col("health_score") >= min_health_score)
    if date_from is not None:
        e = e.filter(F.col("transaction_date") >= F.lit(date_from))
    lines = layer.items if category is None else layer.items.filter(F.col("category") == category)
    counts = lines.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("n_items"))
    how = "left" if category is None else "inner"
    return (
        e.join(counts, "receipt_id", how)
        .select(
            "receipt_id", "store_name", "store_type", "transaction_date",
            _cents_to_money("grand_total_cents").alias("total_amount"), "health_score",
            F.coalesce("n_items", F.lit(0)).cast("bigint").alias("item_count"),
        )
        .orderBy(F.col("transaction_date").desc_nulls_first(), "receipt_id")
        .limit(k)
    )


def healthy_trips(layer: EnhancedLayer, min_score: int = 6, k: int = 5) -> DataFrame:
    return (
        _with_totals(layer).filter(F.col("health_score") >= min_score)
        .select(
            "receipt_id", F.col("normalized_name").alias("store"), "transaction_date", "health_score", "dietary_flags",
            _cents_to_money("grand_total_cents").alias("total"),
        )
        .orderBy(F.col("health_score").desc(), "receipt_id")
        .limit(k)
    )


def recent_insights(layer: EnhancedLayer, k: int = 10) -> DataFrame:
    return (
        _with_totals(layer)
        .select(
            "receipt_id", F.col("normalized_name").alias("store"), "transaction_date", "shopping_category", "meal_type",
            "cuisine_type", "health_score", "dietary_flags", "budget_category", "estimated_people",
            _cents_to_money("grand_total_cents").alias("total"),
        )
        .orderBy(F.col("transaction_date").desc_nulls_first(), "receipt_id")
        .limit(k)
    )


def tagged_purchases(layer: EnhancedLayer, tag: str = "organic", k: int = 10) -> DataFrame:
    t = tag.strip().lower()
    tagged = layer.item_labels.filter(F.array_contains("dietary_tags", t)).select("receipt_id", "line_no", "name")
    priced = tagged.join(layer.items.select("receipt_id", "line_no", "line_total_cents"), ["receipt_id", "line_no"])
    stores = priced.join(layer.enhanced.select("receipt_id", "normalized_name"), "receipt_id")
    return (
        stores.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("purchase_count"),
            F.avg(F.col("line_total_cents") / 100).cast("double").alias("avg_price"),
            F.array_sort(F.collect_set("normalized_name")).alias("stores"),
        )
        .orderBy(F.col("purchase_count").desc(), "name")
        .limit(k)
    )


def system_stats(layer: EnhancedLayer, core_items: DataFrame) -> DataFrame:
    """One row of layer-wide counts, each its own aggregate. Payloads are parsed once and items labelled once for all of them."""
    def scalar(df: DataFrame, agg) -> F.Column:
        return df.select(agg).scalar()

    layer.enhanced = materialize(layer.enhanced)
    stores = enrich.resolve_enhanced_stores(layer.enhanced)
    products = dimensions.build_product_catalog(core_items, layer.receipts)
    # Every item has one row of labels, so the counts of its kinds add up to all items.
    kinds = materialize(layer.item_labels.groupBy("category", "dietary_tags").agg(F.count(F.lit(1)).alias("n")))
    tags = kinds.select(F.explode("dietary_tags").alias("t"))
    return layer.enhanced.agg(
        F.count(F.lit(1)).alias("enhanced_receipts"), F.avg("ai_confidence_score").cast("double").alias("avg_confidence")
    ).select(
        "enhanced_receipts",
        scalar(kinds, F.coalesce(F.sum("n"), F.lit(0)).cast("long")).alias("enhanced_items"),
        scalar(stores, F.count(F.lit(1))).alias("enhanced_stores"),
        scalar(products, F.count(F.lit(1))).alias("catalog_products"),
        "avg_confidence",
        scalar(kinds, F.count_distinct("category")).alias("unique_categories"),
        scalar(tags, F.count_distinct("t")).alias("unique_dietary_tags"),
    )


def export_enhanced_json(layer: EnhancedLayer, n: int | None = 3, version: str = "1.0") -> DataFrame:
    """Newest ``n`` enhanced receipts (``None`` exports all) with items by amount, as JSON documents."""
    newest = layer.enhanced.select(
        "receipt_id", "created_at", "normalized_name", "store_type", "shopping_category", "budget_category", "item_count"
    )
    if n is not None:
        newest = newest.orderBy(F.col("created_at").desc(), "receipt_id").limit(n)
    lines = layer.items.join(newest.select("receipt_id"), "receipt_id", "left_semi")
    e = F.struct(
        (-F.col("line_total_cents")).alias("_k1"), F.col("line_no").alias("_k2"),
        F.col("name"), F.col("category"), F.col("line_total_cents"),
    )
    arr = lines.groupBy("receipt_id").agg(
        F.transform(F.array_sort(F.collect_list(e)), lambda x: F.struct(x["name"].alias("name"), x["category"].alias("category"), x["line_total_cents"].alias("line_total_cents"))).alias("items")
    )
    item_t = "array<struct<name:string,category:string,line_total_cents:bigint>>"
    out = newest.join(arr, "receipt_id", "left").withColumn("items", F.coalesce("items", F.array().cast(item_t)))
    doc = F.to_json(
        F.struct(
            F.struct(F.lit("ai_enhanced_receipts").alias("format"), F.lit(version).alias("version")).alias("export_metadata"),
            F.struct("receipt_id", "normalized_name", "store_type", "shopping_category", "budget_category", "item_count", "items").alias("receipt"),
        ),
        {"ignoreNullFields": "false"},
    )
    return out.orderBy(F.col("created_at").desc(), "receipt_id").select(
        "receipt_id", "normalized_name", "store_type", "shopping_category", "budget_category", "item_count", "items",
        doc.alias("document"),
    )


# ------------------------------------------------------------ catalog views
def catalog_with_class(items: DataFrame, receipts: DataFrame) -> DataFrame:
    return dimensions.build_product_catalog(items, receipts).withColumn("category", item_class(F.col("normalized_name")))


def catalog_by_category(items: DataFrame, receipts: DataFrame) -> DataFrame:
    return (
        catalog_with_class(items, receipts).groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.avg(F.col("avg_price_cents") / 100).cast("double").alias("avg_price"),
            F.sum("purchase_frequency").cast("bigint").alias("total_purchases"),
        )
        .orderBy(F.col("total_purchases").desc(), "category")
    )


def frequent_products(items: DataFrame, receipts: DataFrame, k: int = 15) -> DataFrame:
    return (
        catalog_with_class(items, receipts).filter(F.col("purchase_frequency") > 1)
        .orderBy(F.col("purchase_frequency").desc(), F.col("avg_price_cents").desc_nulls_first(), "normalized_name")
        .limit(k)
        .select(
            "normalized_name", "category", "purchase_frequency",
            (F.col("avg_price_cents").cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("avg_price"),
            F.col("purchase_frequency").alias("total_purchases"),
        )
    )


def catalog_stats(items: DataFrame, receipts: DataFrame, feed: DataFrame) -> DataFrame:
    cat = catalog_with_class(items, receipts)
    brands = labels.latest_labels(feed, "item").select(
        F.col("key").alias("normalized_name"), F.try_variant_get(F.col("lv"), "$.brand", "string").alias("brand")
    ).withColumn("brand", F.when(F.trim("brand") != "", F.col("brand")))
    return cat.join(brands, "normalized_name", "left").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_distinct("category").alias("unique_categories"),
        F.count_distinct("brand").alias("unique_brands"),
        F.avg("purchase_frequency").cast("double").alias("avg_frequency"),
    )
