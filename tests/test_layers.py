"""Flat and enhanced layers, label overlays and exports on small invented receipts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions.rules import flat_category, item_class, type_code
from tillroll.operators import enrich, labels
from tillroll.plans import exports

T0 = dt.datetime(2025, 8, 17, 12, 0)


def landing(spark, payloads):
    data = [(rid, "u1", T0, f"{rid}.json", json.dumps(p)) for rid, p in payloads]
    return spark.createDataFrame(data, "receipt_id string, user_id string, created_at timestamp, source_file string, payload string")


def test_classifiers_tell_apart_known_lines(spark):
    names = ["OAT MILK 1L", "BROWN RICE 2KG", "GREEN APPLE", "ZINC TABLETS", "LATE FEE", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [tuple(r) for r in df.select(item_class(F.col("n")), type_code(F.col("n")), flat_category(F.col("n"))).collect()]
    assert got == [
        ("dairy", "DAIRY", "dairy"),
        ("pantry", "PANTRY", "other"),
        ("produce", "PROD", "produce"),
        ("other", "MISC", "other"),
        ("other", "FEE", "other"),
        ("other", "MISC", "other"),
    ]


def core_receipt(rid, payload, total="0", store_id=None):
    return (rid, "u1", store_id, "completed", Decimal(total), T0, json.dumps(payload) if payload is not None else None)


CORE_DDL = "id string, user_id string, store_id string, status string, total_amount decimal(10,2), created_at timestamp, llm_processed_data string"


def test_enhanced_from_converted_payload(spark):
    # Made-up document without an OCR result, to be converted.
    doc = {"confidence": 0.7, "receipt": {"merchant": "SAFEWAY 31", "date": "2024-12-30", "time": "21:05:00", "total": 52.25, "items": [
        {"name": "Whole Carrot", "quantity": 3, "unitPrice": 0.25}, {"total": "$6.10", "price": 2}, {"name": "Rice Pudding", "quantity": 0, "line_total": 4},
    ]}}
    receipts = spark.createDataFrame([core_receipt("r1", doc), core_receipt("bad", None), core_receipt("arr", [1, 2])], CORE_DDL)
    stores = spark.createDataFrame([], "id string, name string")
    u = {r["receipt_id"]: r for r in enrich.unify_payloads(enrich.unified_results(receipts)).collect()}
    assert set(u) == {"r1"}
    assert (u["r1"]["source"], u["r1"]["establishment"], u["r1"]["establishment_confidence"]) == ("converted", "SAFEWAY 31", 0.7)
    assert u["r1"]["date_iso"] == "2024-12-30T21:05:00" and u["r1"]["total"] == "52.25"
    assert u["r1"]["line_names"] == ["Whole Carrot", "Item 2", "Rice Pudding"]
    assert u["r1"]["line_totals"] == ["0.75", '"$6.10"', "4"]
    e = enrich.enhanced_frame(receipts, stores)
    r = e.collect()[0]
    assert (r["normalized_name"], r["store_type"], r["price_range"]) == ("Safeway", "grocery", "mid-range")
    assert (r["grand_total_cents"], r["shopping_category"], r["budget_category"], r["estimated_people"]) == (5225, "grocery", "moderate", 1)
    assert (r["data_completeness_score"], r["ai_confidence_score"]) == (100, 83)
    items = {i["line_no"]: i for i in enrich.enhanced_items(e).collect()}
    assert [(items[k]["line_total_cents"], items[k]["category"], items[k]["nutrition_category"]) for k in range(3)] == [(75, "produce", "healthy"), (0, "other", "neutral"), (400, "pantry", "neutral")]


def test_basket_bands(spark):
    def doc(total, n):
        return {"rawData": {"result": {"establishment": "Shop", "total": total, "date": "2025-01-01",
                                        "lineItems": [{"descClean": "X", "lineTotal": 1}] * n}}, "receipt": {}}
    cases = [("a", 24.99, 0), ("b", 25, 29), ("c", 50, 30), ("d", 50.01, 1), ("e", 100, 1), ("f", "$9.48", 1)]
    receipts = spark.createDataFrame([core_receipt(k, doc(t, n), total="7.00") for k, t, n in cases], CORE_DDL)
    e = {r["receipt_id"]: r for r in enrich.enhanced_frame(receipts, spark.createDataFrame([], "id string, name string")).collect()}
    got = {k: (e[k]["budget_category"], e[k]["shopping_category"], e[k]["estimated_people"]) for k in e}
    assert got == {
        "a": ("budget", "convenience", 1), "b": ("moderate", "convenience", 1), "c": ("moderate", "convenience", 2),
        "d": ("moderate", "grocery", 1), "e": ("premium", "grocery", 1), "f": ("budget", "convenience", 1),
    }
    assert e["f"]["grand_total_cents"] == 700


def test_insight_label_validation(spark):
    receipts = spark.createDataFrame([core_receipt(k, {"rawData": {"result": {"establishment": "S", "total": 10}}}) for k in "abcd"], CORE_DDL)
    e = enrich.enhanced_frame(receipts, spark.createDataFrame([], "id string, name string"))
    feed = spark.createDataFrame([
        ("insight", "a", json.dumps({"health_score": "7", "dietary_flags": [" Vegan", "vegan ", "Organic"], "meal_type": ""}), T0, "s1"),
        ("insight", "b", json.dumps({"health_score": 11, "estimated_people": 3}), T0, "s1"),
        ("insight", "c", "```json {\"health_score\": 5}```", T0, "s1"),
        ("insight", "d", json.dumps({"health_score": 4}), T0, "s1"),
        ("insight", "d", json.dumps({"health_score": 9.0, "shopping_category": "bulk"}), T0 + dt.timedelta(hours=1), "s0"),
    ], "label_kind string, label_key string, labels string, labeled_at timestamp, source string")
    got = {r["receipt_id"]: r for r in labels.overlay_insight_labels(e, feed).collect()}
    assert got["a"]["health_score"] == 7 and got["a"]["dietary_flags"] == ["organic", "vegan"] and got["a"]["meal_type"] is None
    assert got["b"]["health_score"] is None and got["b"]["estimated_people"] == 3
    assert got["c"]["labeled"] is False and got["c"]["health_score"] is None
    assert got["d"]["health_score"] == 9 and got["d"]["shopping_category"] == "bulk"
