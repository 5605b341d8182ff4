"""Supplied labels for stores, items and baskets, overlaid on the rule-based enrichment.

Labels arrive as a feed of ``(label_kind, label_key, labels JSON, labeled_at,
source)``. Only labels whose text parses as a JSON object count (code-fenced,
truncated or NULL text is ignored). Per key the latest valid label wins
(``labeled_at``, then greatest ``source``). Each overlay is a left join of the
enriched rows to the chosen labels; every field falls back to the rule-based
value when the label lacks it or holds an empty or invalid value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import fold, trim_ws


def _v(v: Column, path: str, t: str = "variant") -> Column:
    return F.try_variant_get(v, path, t)


def _nonempty_text(v: Column, path: str) -> Column:
    s = _v(v, path, "string")
    return F.when(trim_ws(s) != "", s)


def _clean_tags(v: Column, path: str) -> Column:
    """Array of tags trimmed, lower-cased, de-duplicated and sorted (empty if absent or malformed)."""
    arr = _v(v, path, "array<string>")
    cleaned = F.filter(F.transform(arr, lambda x: F.lower(trim_ws(x))), lambda x: x.isNotNull() & (x != ""))
    return F.coalesce(F.array_sort(F.array_distinct(cleaned)), F.array().cast("array<string>"))


def latest_labels(feed: DataFrame, kind: str, fold_key: bool = True) -> DataFrame:
    """Latest valid label per key for one label kind: ``key, lv`` (the labels as a VARIANT)."""
    v = F.try_parse_json(F.col("labels"))
    valid = (
        feed.filter(F.col("label_kind") == kind)
        .withColumn("lv", v)
        .filter(F.coalesce(F.schema_of_variant(F.col("lv")).startswith("OBJECT"), F.lit(False)))
        .withColumn("key", fold(F.col("label_key")) if fold_key else F.col("label_key"))
    )
    return valid.groupBy("key").agg(
        F.max_by(F.col("labels"), F.struct(F.col("labeled_at"), F.col("source"))).alias("labels")
    ).select("key", F.parse_json(F.col("labels")).alias("lv"))


def overlay_store_labels(enhanced: DataFrame, feed: DataFrame) -> DataFrame:
    """Store attributes from labels matched on the folded store name, else from the chain rules."""
    labels = latest_labels(feed, "store")
    joined = enhanced.withColumn("key", fold(F.col("store_name"))).join(labels, "key", "left")
    lv = F.col("lv")
    return joined.select(
        "receipt_id",
        F.coalesce(_nonempty_text(lv, "$.normalized_name"), F.col("normalized_name")).alias("normalized_name"),
        F.coalesce(_nonempty_text(lv, "$.chain"), F.col("chain")).alias("chain"),
        F.coalesce(_nonempty_text(lv, "$.store_type"), F.col("store_type")).alias("store_type"),
        _nonempty_text(lv, "$.location_type").alias("location_type"),
        F.when(F.size(_clean_known_for(lv)) > 0, _clean_known_for(lv)).otherwise(F.array().cast("array<string>")).alias("known_for"),
        F.coalesce(_nonempty_text(lv, "$.price_range"), F.col("price_range")).alias("price_range"),
        lv.isNotNull().alias("labeled"),
    )


def _clean_known_for(lv: Column) -> Column:
    arr = _v(lv, "$.known_for", "array<string>")
    return F.coalesce(F.filter(arr, lambda x: x.isNotNull() & (trim_ws(x) != "")), F.array().cast("array<string>"))


def overlay_item_labels(items: DataFrame, feed: DataFrame) -> DataFrame:
    """Item attributes from labels matched on the folded item name, else the keyword class."""
    labels = latest_labels(feed, "item")
    joined = items.withColumn("key", fold(F.col("name"))).join(labels, "key", "left")
    lv = F.col("lv")
    cat = _nonempty_text(lv, "$.category")
    return joined.select(
        "receipt_id", "line_no", "name",
        F.coalesce(F.lower(trim_ws(cat)), F.col("category")).alias("category"),
        _nonempty_text(lv, "$.subcategory").alias("subcategory"),
        _nonempty_text(lv, "$.brand").alias("brand"),
        _nonempty_text(lv, "$.product_type").alias("product_type"),
        _clean_tags(lv, "$.dietary_tags").alias("dietary_tags"),
        F.coalesce(_nonempty_text(lv, "$.nutrition_category"), F.col("nutrition_category")).alias("nutrition_category"),
        _nonempty_text(lv, "$.size_info").alias("size_info"),
        lv.isNotNull().alias("labeled"),
    )


def _score(lv: Column, path: str, lo: int = 1, hi: int = 10) -> Column:
    """Integer score from a JSON number or digit text, NULL outside ``lo..hi`` or when not an integer."""
    x = _v(lv, path)
    kind = F.schema_of_variant(x)
    as_num = F.when(kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"), _v(x, "$", "double"))
    text = trim_ws(_v(x, "$", "string"))
    as_text = F.when((kind == "STRING") & text.rlike(r"^[0-9]+$"), text.try_cast("double"))
    n = F.coalesce(as_num, as_text)
    return F.when((n == F.floor(n)) & (n >= lo) & (n <= hi), n.cast("int"))


def overlay_insight_labels(enhanced: DataFrame, feed: DataFrame) -> DataFrame:
    """Basket insights from labels matched on the exact receipt id, else the rule-based insights."""
    labels = latest_labels(feed, "insight", fold_key=False).withColumnRenamed("key", "receipt_id")
    joined = enhanced.join(labels, "receipt_id", "left")
    lv = F.col("lv")
    people = _score(lv, "$.estimated_people", 1, 2**31 - 1)
    return joined.select(
        "receipt_id",
        _nonempty_text(lv, "$.meal_type").alias("meal_type"),
        _nonempty_text(lv, "$.cuisine_type").alias("cuisine_type"),
        _clean_tags(lv, "$.dietary_flags").alias("dietary_flags"),
        F.coalesce(_nonempty_text(lv, "$.shopping_category"), F.col("shopping_category")).alias("shopping_category"),
        F.coalesce(people, F.col("estimated_people")).cast("int").alias("estimated_people"),
        _score(lv, "$.health_score").alias("health_score"),
        _score(lv, "$.sustainability_score").alias("sustainability_score"),
        F.coalesce(_nonempty_text(lv, "$.budget_category"), F.col("budget_category")).alias("budget_category"),
        _nonempty_text(lv, "$.shopping_pattern").alias("shopping_pattern"),
        lv.isNotNull().alias("labeled"),
    )
