"""Enhancement rules against a plain-Python model of them, over whole test tables."""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

from tillroll import jobs
from tillroll.sources.tables import Tables

# Chain patterns of the enhancement rules: pattern, chain, store type, price range.
CH = [("trader joe", "Trader Joe's", "grocery", "mid-range"), ("whole foods", "Whole Foods Market", "grocery", "premium"),
      ("walmart", "Walmart", "department", "budget"), ("target", "Target", "department", "mid-range"),
      ("kroger", "Kroger", "grocery", "mid-range"), ("safeway", "Safeway", "grocery", "mid-range")]


def pf(v):
    """Value rule: a JSON number, or text starting with a number."""
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return Decimal(json.dumps(v))
    m = re.match(r"^[\s\u00a0]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)", v)
    return Decimal(m.group(1)) if m else None


def truthy(v):
    return not (v is None or v is False or v == "" or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0))


def model(receipts, names):
    want = {}
    for r in receipts:
        try:
            doc = json.loads(r["llm_processed_data"]) if r["llm_processed_data"] else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            continue
        raw = (doc.get("rawData") or {}).get("result") if isinstance(doc.get("rawData"), dict) else None
        if isinstance(raw, dict):
            est, tot, lines = raw.get("establishment"), raw.get("total"), raw.get("lineItems") or []
            date = raw.get("dateISO").split("T")[0] if raw.get("dateISO") else raw.get("date")
            confs = [raw.get(k) for k in ("establishmentConfidence", "totalConfidence", "dateConfidence") if raw.get(k) is not None]
        else:
            rc = doc.get("receipt") if isinstance(doc.get("receipt"), dict) else {}
            est = rc.get("merchant") if truthy(rc.get("merchant")) else "Unknown Store"
            tot = rc.get("total") if truthy(rc.get("total")) else 0
            lines = rc.get("items") or []
            date = rc.get("date") if truthy(rc.get("date")) else None
            c = doc.get("confidence") if truthy(doc.get("confidence")) else 0.9
            confs = [c, c, c]
        if isinstance(est, str) and est != "":
            store_name = est
        elif est not in (None, ""):
            store_name = json.dumps(est)
        else:
            store_name = names.get(r["store_id"])
        low = (store_name or "").lower()
        m = next((c for c in CH if c[0] in low), None)
        norm = m[1] if m else (store_name or "Unknown Store")
        typ = m[2] if m else "grocery"
        T = pf(tot) if pf(tot) else (r["total_amount"] if r["total_amount"] else Decimal(0))
        n = len(lines)
        passed = sum([bool(store_name), bool(norm), bool(date), T > 0, n > 0, bool(typ)])
        comp = math.floor(passed * 100 / 6 + 0.5)
        nums = [float(x) for x in confs if not isinstance(x, str) or re.match(r"^-?[0-9.]+$", x)]
        oc = sum(nums) / len(nums) if nums else 0.8
        ai = math.floor((min(95, comp + 10) + oc * 100) / 2 + 0.5)
        want[r["id"]] = (store_name, norm, typ, math.floor(T * 100 + Decimal("0.5")), n, "grocery" if T > 50 else "convenience",
                         max(1, n // 15), "budget" if T < 25 else "moderate" if T < 100 else "premium", comp, ai)
    return want


def test_enhance_receipts_matches_model(spark, small_dir):
    t = Tables(spark, small_dir)
    names = {r["id"]: r["name"] for r in t.store_registry.collect()}
    want = model(t.core_receipts.filter("status = 'completed'").collect(), names)
    got = {
        r["receipt_id"]: (r["store_name"], r["normalized_name"], r["store_type"], r["grand_total_cents"], r["item_count"],
                          r["shopping_category"], r["estimated_people"], r["budget_category"], r["data_completeness_score"],
                          r["ai_confidence_score"])
        for r in jobs.enhance_receipts(spark, small_dir).collect()
    }
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]



# Enhanced item classes in priority order, restated for the model.
CLASSES = [("produce", ["banana", "apple", "orange", "lettuce", "tomato", "onion", "potato", "carrot", "broccoli", "spinach"]),
    ("dairy", ["milk", "cheese", "yogurt", "butter", "cream", "eggs"]), ("meat", ["chicken", "beef", "pork", "fish", "salmon", "turkey", "bacon"]),
    ("bakery", ["bread", "bagel", "muffin", "croissant", "cake", "cookie"]), ("beverages", ["water", "soda", "juice", "coffee", "tea", "beer", "wine"]),
    ("pantry", ["rice", "pasta", "cereal", "beans", "oil", "sauce", "spice"]), ("frozen", ["frozen", "ice cream", "pizza"]),
    ("snacks", ["chips", "crackers", "nuts", "candy", "chocolate"])]


def _cls(n):
    low = (n or "").lower()
    return next((c for c, kws in CLASSES if any(k in low for k in kws)), "other")


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _cents(x):
    return math.floor(x * 100 + Decimal("0.5"))


def items_model(receipts):
    want = {}
    for r in receipts:
        try:
            doc = json.loads(r["llm_processed_data"]) if r["llm_processed_data"] else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            continue
        raw = (doc.get("rawData") or {}).get("result") if isinstance(doc.get("rawData"), dict) else None
        if isinstance(raw, dict):
            for i, x in enumerate(raw.get("lineItems") or []):
                name = _text(x.get("descClean")) if _text(x.get("descClean")) not in (None, "") else _text(x.get("desc"))
                q, p, lt = pf(x.get("qty")), pf(x.get("price")), pf(x.get("lineTotal"))
                want[(r["id"], i)] = (name, (q if q else Decimal(1)).quantize(Decimal("0.001")), _cents(p) if p else None, _cents(lt) if lt is not None else 0, _cls(name))
        else:
            rc = doc.get("receipt") if isinstance(doc.get("receipt"), dict) else {}
            for i, x in enumerate(rc.get("items") or []):
                name = _text(x.get("name")) if truthy(x.get("name")) else f"Item {i + 1}"
                qv = x.get("quantity") if truthy(x.get("quantity")) else 1
                pv = next((x.get(k) for k in ("unitPrice", "price", "unit_price") if truthy(x.get(k))), 0)
                tv = next((x.get(k) for k in ("totalPrice", "total", "line_total") if truthy(x.get(k))), None)
                if tv is None:
                    try:
                        up = Decimal(str(x.get("unitPrice")).strip()) if isinstance(x.get("unitPrice"), (str, int, float)) and not isinstance(x.get("unitPrice"), bool) else None
                        qn = Decimal(str(qv).strip()) if x.get("quantity") is not None else Decimal(1)
                        prod = up * qn if up is not None else None
                    except Exception:
                        prod = None
                    tv = prod if prod else 0
                q, p, lt = pf(qv if not isinstance(qv, Decimal) else float(qv)), pf(pv), pf(tv if not isinstance(tv, Decimal) else str(tv))
                want[(r["id"], i)] = (name, (q if q else Decimal(1)).quantize(Decimal("0.001")), _cents(p) if p else None, _cents(lt) if lt is not None else 0, _cls(name))
    return want


def test_enhanced_items_match_model(spark, small_dir):
    t = Tables(spark, small_dir)
    want = items_model(t.core_receipts.filter("status = 'completed'").collect())
    got = {(r["receipt_id"], r["line_no"]): (r["name"], r["quantity"], r["unit_price_cents"], r["line_total_cents"], r["category"])
           for r in jobs.enhanced_items(spark, small_dir).collect()}
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]


def test_enhanced_stores_match_model(spark, small_dir):
    t = Tables(spark, small_dir)
    enh = {r["receipt_id"]: r for r in jobs.enhance_receipts(spark, small_dir).collect()}

    def text(v):
        return None if v is None else (v if isinstance(v, str) else json.dumps(v))

    groups = {}
    for r in t.core_receipts.filter("status = 'completed'").collect():
        e = enh.get(r["id"])
        if e is None:
            continue
        doc = json.loads(r["llm_processed_data"])
        raw = (doc.get("rawData") or {}).get("result") if isinstance(doc.get("rawData"), dict) else None
        an = raw.get("addressNorm") if isinstance(raw, dict) and isinstance(raw.get("addressNorm"), dict) else {}
        cf = raw.get("customFields") if isinstance(raw, dict) and isinstance(raw.get("customFields"), dict) else {}
        city = text(an.get("city")) or None
        matched = any(c[0] in (e["store_name"] or "").lower() for c in CH)
        chain = e["normalized_name"] if matched else e["store_name"]
        attrs = (e["normalized_name"], city, chain, e["store_type"], e["price_range"], text(an.get("state")),
                 text(an.get("postcode")), text(cf.get("URL")))
        g = groups.setdefault((e["normalized_name"].lower(), city), [None, 0])
        g[1] += 1
        order = (r["created_at"], r["id"])
        if g[0] is None or order < g[0][0]:
            g[0] = (order, attrs)
    want = sorted((v[0][1] + (v[1],) for v in groups.values()), key=repr)
    got = sorted((tuple(r) for r in jobs.resolve_enhanced_stores(spark, small_dir).collect()), key=repr)
    assert got == want
