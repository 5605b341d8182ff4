"""Ingest and flat mapping against a plain-Python model of the same rules, over whole test tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from tillroll.plans import ingest as plan
from tillroll.sources.tables import Tables

WS = " \t\n\r\x0b\x0c\u00a0\ufeff"


def js_text(v):
    """Text of a JSON scalar the way the parser hands it to the cleaning rules."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return v


def clean(v):
    t = js_text(v)
    if t is None:
        return None
    digits = re.sub(r"[^0-9.\-]", "", t)
    m = re.match(r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", digits)
    if not m:
        return None
    try:
        return Decimal(m.group(0))
    except InvalidOperation:
        return None


def money(d, places="0.01"):
    return None if d is None else d.quantize(Decimal(places), rounding=ROUND_HALF_UP)


def parse_date(t):
    if t is None:
        return None
    head = re.match(r"[^\sT]+", t.strip(WS))
    if not head:
        return None
    h = head.group(0)
    for fmt in ("%Y-%m-%d", "%m/%d/%Y"):
        try:
            if fmt == "%Y-%m-%d" and not re.fullmatch(r"\d{4}-\d{2}-\d{2}", h):
                continue
            if fmt == "%m/%d/%Y" and not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", h):
                continue
            return dt.datetime.strptime(h, fmt).date()
        except ValueError:
            continue
    return None


def reply_of(payload):
    try:
        doc = json.loads(payload) if payload is not None else None
    except ValueError:
        return None, None
    if not isinstance(doc, dict):
        return None, None
    if doc.get("receipt") is not None:
        return "wrapped", doc.get("rawData") if isinstance(doc.get("rawData"), dict) else None
    return "bare", doc


def fmt_qty(q):
    s = format(q, "f")
    return s.rstrip("0").rstrip(".") if "." in s else s


def render(merchant, address, phone, rdate, items, sub, tax, total):
    t = ""
    if merchant:
        t += merchant + "\n"
    if address:
        t += address + "\n"
    if phone:
        t += "Phone: " + phone + "\n"
    t += "\n"
    if rdate:
        t += "Date: " + rdate.isoformat() + "\n"
    t += "\n"
    for name, q, lt in items:
        t += (fmt_qty(q) + "x " if q > 1 else "") + name + (" $" + format(lt, "f") if lt else "") + "\n"
    t += "\n"
    for label, v in (("Subtotal", sub), ("Tax", tax), ("Total", total)):
        if v:
            t += f"{label}: ${format(money(v), 'f')}\n"
    return t


def ambiguous(landing_rows):
    """Receipts whose latest rows tie on (created_at, source_file) with different payloads."""
    best = {}
    for r in landing_rows:
        k = (r["created_at"], r["source_file"])
        cur = best.get(r["receipt_id"])
        if cur is None or k > cur[0]:
            best[r["receipt_id"]] = (k, {r["payload"]})
        elif k == cur[0]:
            cur[1].add(r["payload"])
    return {rid for rid, (_, payloads) in best.items() if len(payloads) > 1}


def model_headers(landing_rows):
    latest = {}
    for r in landing_rows:
        k = (r["created_at"], r["source_file"])
        if r["receipt_id"] not in latest or k > (latest[r["receipt_id"]]["created_at"], latest[r["receipt_id"]]["source_file"]):
            latest[r["receipt_id"]] = r
    out = {}
    for rid, r in latest.items():
        shape, rep = reply_of(r["payload"])
        if shape is None:
            continue
        rep = rep or {}
        R = rep.get("result") if isinstance(rep.get("result"), dict) else None
        status = js_text(rep.get("status"))
        merchant = rdate = None
        items = []
        if R is not None:
            est = js_text(R.get("establishment"))
            merchant = (est.strip(WS) or None) if est is not None else None
            iso = js_text(R.get("dateISO"))
            rdate = parse_date(iso.split("T")[0]) if iso else None
            rdate = rdate or parse_date(js_text(R.get("date")))
            for x in R.get("lineItems") or []:
                name = js_text(x.get("descClean"))
                total = clean(x.get("lineTotal"))
                if name is None or not name.strip(WS) or not total:
                    continue
                q = clean(x.get("qty"))
                items.append((name, money(q if q else Decimal(1), "0.001"), money(total)))
        has_arr = R is not None and isinstance(R.get("lineItems"), list)
        vals = [money(clean(R.get(f))) if R else None for f in ("total", "tax", "subTotal")]
        ocr_total, ocr_tax, ocr_sub = (v or Decimal("0") for v in vals)
        item_sum = sum((lt for _, _, lt in items), Decimal("0"))
        if has_arr:
            sub = ocr_sub if ocr_sub > 0 else item_sum
            tax = ocr_tax if ocr_tax > 0 else Decimal("0")
            calc = sub + tax
            total = ocr_total if ocr_total > 0 and abs(ocr_total - calc) <= Decimal("0.10") else calc
        else:
            sub, tax, total = ocr_sub, ocr_tax, ocr_total
        text = None
        if status in ("failed", "error"):
            st = "failed"
        elif status == "done" and R is not None:
            address = js_text(R.get("address")) or None
            phone = js_text(R.get("phoneNumber")) or None
            text = render(est, address, phone, rdate, items, sub, tax, total)
            any_data = total > 0 or merchant is not None or len(text) > 10 or bool(items)
            st = "completed" if any_data else "failed"
        else:
            st = "processing"
        done = st == "completed"
        out[rid] = (st, merchant if done else None, rdate if done else None, sub if done else None, tax if done else None, total if done else None,
                    len(items) if done else 0, text)
    return out


def test_ingest_matches_python_model(spark, small_dir):
    t = Tables(spark, small_dir)
    want = model_headers(t.receipt_landing.collect())
    from tillroll.operators import ingest as ops

    norm = ops.normalize_replies(t.receipt_landing)
    texts = {r["receipt_id"]: r["ocr_raw_text"] for r in ops.render_receipt_text(norm).collect()}
    got = {
        r["receipt_id"]: (r["status"], r["merchant"], r["receipt_date"], r["subtotal_amount"], r["tax_amount"], r["total_amount"],
                          r["item_count"], texts.get(r["receipt_id"]))
        for r in plan.ingest_receipts(t.receipt_landing, t.store_registry).collect()
    }
    skip = ambiguous(t.receipt_landing.collect())
    assert set(got) - skip == set(want) - skip
    bad = [(k, got[k], want[k]) for k in want if k not in skip and got[k] != want[k]]
    assert not bad, bad[:5]


def model_flat(landing_rows):
    latest = {}
    for r in landing_rows:
        k = (r["created_at"], r["source_file"])
        if r["receipt_id"] not in latest or k > (latest[r["receipt_id"]]["created_at"], latest[r["receipt_id"]]["source_file"]):
            latest[r["receipt_id"]] = r
    out = {}
    for rid, r in latest.items():
        shape, rep = reply_of(r["payload"])
        R = (rep or {}).get("result") if shape else None
        if not isinstance(R, dict):
            continue
        est = js_text(R.get("establishment")) or ""
        low = est.strip(WS).lower()
        brand = "Trader Joes" if any(a in low for a in ("trader joes", "trader joe's", "traderjoes")) else re.sub("['\"]", "", est).strip(WS)
        total = clean(R.get("total"))
        out[rid] = (brand, money(total) if total else Decimal("0.00"), len(R.get("lineItems") or []))
    return out
