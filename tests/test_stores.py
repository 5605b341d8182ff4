"""Store linking against a sequential find-or-create loop (invented names, plus the test tables)."""

from __future__ import annotations

import datetime as dt
from tillroll.plans import ingest as plan
from tillroll.sources.tables import Tables

T0 = dt.datetime(2025, 1, 1)


def sequential_links(registry_rows, receipt_rows):
    """Reference loop: receipts in (created_at, receipt_id) order each pick the oldest containing store."""
    stores = [(r[2], r[0], r[1], False) for r in registry_rows]  # (created_at, id, name, is_new)
    stores.sort(key=lambda s: (0, s[0], s[1]))
    seq = [(s[1], s[2], s[3]) for s in stores]
    out = {}
    for rid, created, merchant in sorted(receipt_rows, key=lambda r: (r[1], r[0])):
        key = merchant.strip().lower()
        match = next((s for s in seq if key in s[1].strip().lower()), None)
        if match is None:
            match = ("new:" + key, merchant, True)
            seq.append(match)
        out[rid] = (match[1], match[2])
    return out


def test_matches_sequential_loop_on_tables(spark, small_dir):
    t = Tables(spark, small_dir)
    res = plan.ingest(t.receipt_landing, t.store_registry)
    heads = res.headers.filter("status = 'completed' and merchant is not null").select("receipt_id", "created_at", "merchant").collect()
    reg = t.store_registry.select("id", "name", "created_at").collect()
    want = sequential_links([tuple(r) for r in reg], [tuple(r) for r in heads])
    got = {r["receipt_id"]: (r["store_name"], r["is_new"]) for r in res.links.collect()}
    assert got == want
