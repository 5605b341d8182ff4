"""The published enhanced layer: receipts stand or fall whole, and runs add up."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal
from tests.test_ingest import T0
from tests.test_layers import CORE_DDL
from tillroll.plans import enhanced_layer as en
from tillroll.plans.enhanced_reports import EnhancedLayer, system_stats

# Made-up stored documents.
GOOD = {
    "establishment": "Target #9", "dateISO": "2025-03-04T05:06:07.9Z", "phoneNumber": " 555-0100", "paymentMethod": "VISA", "currency": "", "total": "12.345",
    "subTotal": 10, "tax": "$2", "taxes": [0.5, "1.255", "x"], "customFields": {"StoreID": "007", "CardLast4Digits": "4321"}, "addressNorm": {"city": "Ely"},
    "lineItems": [{"desc": "Milk", "qty": 2, "lineTotal": 3.5}, {"desc": "Pen"}],
}


def stored(spark, documents):
    texts = {k: v if v is None or isinstance(v, str) else json.dumps({"rawData": {"result": v}}) for k, v in documents.items()}
    return spark.createDataFrame([(k, "u", "s", "completed", Decimal(7), T0, v) for k, v in texts.items()], CORE_DDL)


def publish(spark, documents, root, **options):
    stores = spark.createDataFrame([("s", "Corner")], "id string, name string")
    items = spark.createDataFrame([], "receipt_id string, product_name string, quantity decimal(8,3), line_total decimal(10,2)")
    return tuple(en.publish_enhanced(spark, stored(spark, documents), items, stores, None, root, **options).first())


def test_statistics_do_not_parse_payloads_for_each_figure(spark):
    receipts = stored(spark, {"a": GOOD, "b": GOOD | {"lineItems": []}, "none": None})
    items = spark.createDataFrame([("a", "Milk", Decimal(2), Decimal(3))], "receipt_id string, product_name string, quantity decimal(8,3), line_total decimal(10,2)")
    stats = system_stats(EnhancedLayer(receipts, spark.createDataFrame([("s", "Corner")], "id string, name string")), items)
    assert "from_json" not in stats._jdf.queryExecution().optimizedPlan().toString()
    row = stats.first()
    assert (row.enhanced_receipts, row.enhanced_items, row.enhanced_stores, row.catalog_products, row.unique_dietary_tags) == (2, 2, 1, 1, 0)


def test_values_are_checked_once_for_all_tables(spark):
    stores = spark.createDataFrame([("s", "Corner")], "id string, name string")
    tables = en.enhanced_tables(stored(spark, {"a": GOOD, "b": GOOD | {"dateISO": None}}), stores)
    for rows_ in tables.values():
        assert "exists(" not in rows_._jdf.queryExecution().optimizedPlan().toString()
    assert [r.receipt_id for r in tables["stores"].join(tables["receipts"], "normalized_name").collect()] == ["a"]
