"""Label overlays against plain-Python models of the label rules, over whole test tables."""

from __future__ import annotations

import json

from tillroll import jobs
from tillroll.sources.tables import Tables

WS = " \t\n\r\x0b\x0c\u00a0\ufeff"


def latest_valid(feed_rows, fold):
    best = {}
    for r in feed_rows:
        try:
            obj = json.loads(r["labels"]) if r["labels"] is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            continue
        key = r["label_key"].strip(WS).lower() if fold else r["label_key"]
        k = (r["labeled_at"], r["source"] or "")
        if key not in best or k > best[key][0]:
            best[key] = (k, obj)
    return {k: v[1] for k, v in best.items()}


def nonempty(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    s = v if isinstance(v, str) else json.dumps(v)
    return s if s.strip(WS) else None


def cleaned_list(v):
    if not isinstance(v, list):
        return []
    out = set()
    for x in v:
        if x is None or isinstance(x, (dict, list)):
            continue
        s = (x if isinstance(x, str) else json.dumps(x)).strip(WS).lower()
        if s:
            out.add(s)
    return sorted(out)


def score(v, lo=1, hi=10):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return int(v) if v == int(v) and lo <= v <= hi else None
    if isinstance(v, str) and v.strip().isdigit() and v.strip().isascii():
        n = int(v.strip())
        return n if lo <= n <= hi else None
    return None


def test_insight_overlay_matches_model(spark, small_dir):
    t = Tables(spark, small_dir)
    labels = latest_valid(t.label_feed.filter("label_kind = 'insight'").collect(), fold=False)
    want = {}
    for rid, e in {r["receipt_id"]: r for r in jobs.enhance_receipts(spark, small_dir).collect()}.items():
        lab = labels.get(rid)
        L = lab or {}
        want[rid] = (
            nonempty(L.get("meal_type")), nonempty(L.get("cuisine_type")), cleaned_list(L.get("dietary_flags")),
            nonempty(L.get("shopping_category")) or e["shopping_category"],
            score(L.get("estimated_people"), 1, 2**31 - 1) or e["estimated_people"],
            score(L.get("health_score")), score(L.get("sustainability_score")),
            nonempty(L.get("budget_category")) or e["budget_category"], nonempty(L.get("shopping_pattern")), lab is not None,
        )
    got = {
        r["receipt_id"]: (r["meal_type"], r["cuisine_type"], r["dietary_flags"], r["shopping_category"], r["estimated_people"],
                          r["health_score"], r["sustainability_score"], r["budget_category"], r["shopping_pattern"], r["labeled"])
        for r in jobs.overlay_insight_labels(spark, small_dir).collect()
    }
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]


def test_item_overlay_matches_model(spark, small_dir):
    t = Tables(spark, small_dir)
    labels = latest_valid(t.label_feed.filter("label_kind = 'item'").collect(), fold=True)
    want = {}
    for r in jobs.enhanced_items(spark, small_dir).collect():
        lab = labels.get(r["name"].strip(WS).lower()) if r["name"] is not None else None
        L = lab or {}
        cat = nonempty(L.get("category"))
        want[(r["receipt_id"], r["line_no"])] = (
            cat.strip(WS).lower() if cat else r["category"], nonempty(L.get("subcategory")), nonempty(L.get("brand")),
            nonempty(L.get("product_type")), cleaned_list(L.get("dietary_tags")),
            nonempty(L.get("nutrition_category")) or r["nutrition_category"], nonempty(L.get("size_info")), lab is not None,
        )
    got = {
        (r["receipt_id"], r["line_no"]): (r["category"], r["subcategory"], r["brand"], r["product_type"], r["dietary_tags"],
                                          r["nutrition_category"], r["size_info"], r["labeled"])
        for r in jobs.overlay_item_labels(spark, small_dir).collect()
    }
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]
