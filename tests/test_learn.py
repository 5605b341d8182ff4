"""Learned categories: agreement with labels on training and held-out names, and stable predictions."""

from __future__ import annotations

import os
import tempfile

from tillroll.operators.learn import CategoryModel, agreement_report, item_label_table, learn_item_categories
from tillroll.sources.tables import Tables


def test_quality_and_determinism(spark):
    t = Tables(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01")
    path = os.path.join(tempfile.mkdtemp(prefix="tillroll-model-"), "categories")
    pred = learn_item_categories(t.core_receipt_items, t.label_feed, model_path=path).cache()
    names = t.core_receipt_items.selectExpr("lower(trim(product_name)) n").filter("n <> ''").distinct().count()
    assert pred.count() == names
    cats = {r["label_category"] for r in item_label_table(t.label_feed).collect()}
    assert {r["predicted_category"] for r in pred.collect()} <= cats
    rep = {r["split"]: r for r in agreement_report(pred).collect()}
    assert rep["train"]["model_agreement"] >= 0.8
    assert rep["held_out"]["model_agreement"] >= rep["held_out"]["rule_agreement"] - 0.10
    again = learn_item_categories(t.core_receipt_items, t.label_feed)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, pred.collect()))
    loaded = CategoryModel.load(spark, path).predict(pred.select("item_name")).select("item_name", "predicted_category")
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, pred.select("item_name", "predicted_category").collect()))
