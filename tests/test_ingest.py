"""Ingest rules on small made-up OCR replies (invented data, not real receipts)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from tillroll.operators import ingest as ops
from tillroll.plans import ingest as plan

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def landing(spark, rows):
    """rows: (receipt_id, payload object or text, created_at offset seconds, source_file)."""
    data = []
    for rid, payload, off, src in rows:
        text = payload if (payload is None or isinstance(payload, str)) else json.dumps(payload)
        data.append((rid, "u1", T0 + dt.timedelta(seconds=off), src, text))
    return spark.createDataFrame(data, "receipt_id string, user_id string, created_at timestamp, source_file string, payload string")


def reply(lines=None, **result):
    r = dict(result)
    if lines is not None:
        r["lineItems"] = lines
    return {"status": "done", "message": "ok", "result": r}


def line(name, total, qty=1, price=0):
    return {"desc": name, "descClean": name, "qty": qty, "price": price, "lineTotal": total}


def norm_rows(spark, rows):
    return {r["receipt_id"]: r for r in ops.normalize_replies(landing(spark, rows)).collect()}


def test_clean_amount_vectors(spark):
    from pyspark.sql import functions as F

    from tillroll.functions.amounts import clean_amount, to_money

    # Only digits, points and minus signs count in text, then the number it starts with; numbers with exponents are JSON's own.
    cases = {
        None: None, "-": None, ".": None, "free": None, "--5": None, "$2.99": "2.99", "15,50": "1550.00", "(5.00)": "5.00", "3 for 2.50": "32.50",
        "\t0.125 kg": "0.13", "7-8": "7.00", "-.5": "-0.50", "1.5e-1": "0.15", "1.2E1": "12.00", "1.0E7": "10000000.00", "2.8421709430404007E-14": "0.00",
    }
    vals, want = list(cases), list(cases.values())
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(to_money(clean_amount(F.col("v")))).collect()]
    assert got == [None if w is None else Decimal(w) for w in want]


def test_leading_number_vectors(spark):
    from pyspark.sql import functions as F

    from tillroll.functions.amounts import leading_number

    vals = ["9.48", "$9.48", "9,48", "(5.00)", " 7", "1e2", "abc", ""]
    want = [9.48, None, 9.0, None, 7.0, 100.0, None, None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [None if r[0] is None else float(r[0]) for r in df.select(leading_number(F.col("v"))).collect()]
    assert got == want


@pytest.mark.parametrize(
    "ocr_total, expected",
    [("10.90", "10.90"), ("10.91", "10.80"), (None, "10.80"), ("10.70", "10.70"), ("1.00", "10.80")],
)
def test_reconcile_with_lines(spark, ocr_total, expected):
    result = {"establishment": "Shop", "tax": "0.80"}
    if ocr_total is not None:
        result["total"] = ocr_total
    rows = norm_rows(spark, [("r1", reply([line("APPLE", "6.00"), line("PEAR", "4.00")], **result), 0, "a")])
    assert rows["r1"]["rc_total"] == Decimal(expected)
    assert rows["r1"]["rc_subtotal"] == Decimal("10.00")


def test_reconcile_without_line_array_passes_ocr_values(spark):
    rows = norm_rows(spark, [
        ("missing", reply(None, establishment="Shop", total="9.00"), 0, "a"),
        ("empty", reply([], establishment="Shop", total="9.00"), 0, "b"),
    ])
    assert rows["missing"]["rc_total"] == Decimal("9.00")
    assert rows["empty"]["rc_total"] == Decimal("0.00")


def test_kept_lines_and_line_numbers(spark):
    lines = [line("A", "1.00"), line("  ", "2.00"), line("B", "0"), line("C", "-0.50", qty=0), line("D", "$3.00", qty="2", price="1.50")]
    norm = ops.normalize_replies(landing(spark, [("r1", reply(lines, establishment="S", total="3.50"), 0, "a")]))
    got = [(r["line_no"], r["item_name"], r["quantity"], r["unit_price"], r["line_total"]) for r in ops.explode_line_items(norm).orderBy("line_no").collect()]
    assert got == [
        (0, "A", Decimal("1.000"), None, Decimal("1.00")),
        (3, "C", Decimal("1.000"), None, Decimal("-0.50")),
        (4, "D", Decimal("2.000"), Decimal("1.50"), Decimal("3.00")),
    ]


def test_validation_and_status(spark):
    good = reply([line("MILK", "3.49")], establishment="Store", total="3.49", establishmentConfidence=0.92,
                 totalConfidence=0.92, dateConfidence=0.92)
    empty = {"status": "done", "result": {"lineItems": []}}
    failed = {"status": "failed", "message": ""}
    error = {"status": "error", "message": "boom"}
    pending = {"status": "pending"}
    low = reply([], establishment="Store", establishmentConfidence=0.2)
    rows = norm_rows(spark, [("good", good, 0, "a"), ("empty", empty, 0, "a"), ("failed", failed, 0, "a"),
                             ("error", error, 0, "a"), ("pending", pending, 0, "a"), ("low", low, 0, "a")])
    assert rows["good"]["status"] == "completed" and rows["good"]["processing_errors"] == [] and rows["good"]["warnings"] == []
    assert rows["empty"]["status"] == "failed"
    assert rows["empty"]["processing_errors"] == ["No useful receipt data could be extracted"]
    assert rows["failed"]["processing_errors"] == ["Processing failed: Unknown error"]
    assert rows["error"]["processing_errors"] == ["Processing failed: boom"]
    assert rows["pending"]["status"] == "processing" and rows["pending"]["warnings"] == []
    assert rows["low"]["status"] == "completed"
    assert rows["low"]["warnings"] == ["Low OCR confidence score", "No monetary amounts detected", "No line items extracted"]


def test_render_text(spark):
    r = reply([line("APPLES", "2.50", qty="2.500"), line("BREAD", "3.00")], establishment="  Corner Shop ",
              address="1 Main St", phoneNumber="", dateISO="2025-08-17T12:33:00", tax="0.20", total="5.70")
    rows = norm_rows(spark, [("r1", r, 0, "a")])
    assert rows["r1"]["ocr_text"] == (
        "  Corner Shop \n1 Main St\n\nDate: 2025-08-17\n\n2.5x APPLES $2.50\nBREAD $3.00\n\n"
        "Subtotal: $5.50\nTax: $0.20\nTotal: $5.70\n"
    )


def test_latest_row_wins_and_rejects(spark):
    rows = [
        ("r1", reply([line("A", "1.00")], establishment="Old", total="1.00"), 0, "f1"),
        ("r1", reply([line("A", "2.00")], establishment="New", total="2.00"), 60, "f2"),
        ("r1", reply([line("A", "2.00")], establishment="New", total="2.00"), 60, "f2"),
        ("r2", '{"status": "done", "result": {', 0, "f3"),
        ("r3", "null", 0, "f4"),
        ("r4", None, 0, "f5"),
        ("r5", "<html>502</html>", 0, "f6"),
    ]
    res = plan.ingest(landing(spark, rows), spark.createDataFrame([], "id string, name string, created_at timestamp"))
    heads = {r["receipt_id"]: r for r in res.headers.collect()}
    assert set(heads) == {"r1"}
    assert heads["r1"]["merchant"] == "New" and heads["r1"]["total_amount"] == Decimal("2.00")
    rejects = {r["receipt_id"]: r["reject_reason"] for r in res.rejects.collect()}
    assert set(rejects) == {"r2", "r3", "r4", "r5"}
    assert all(rejects.values())


def test_wrapped_payload_uses_raw_data(spark):
    wrapped = {"success": True, "confidence": 0.9, "rawText": "x", "receipt": {"merchant": "W", "items": []},
               "rawData": reply([line("EGGS", "4.00")], establishment="Wrapped Shop", total="4.00")}
    text_only = {"success": True, "confidence": 0.5, "rawText": "SHOP\nTotal $2.00", "receipt": {"merchant": None, "items": []}}
    rows = norm_rows(spark, [("w", wrapped, 0, "a"), ("t", text_only, 0, "b")])
    assert rows["w"]["merchant"] == "Wrapped Shop" and rows["w"]["status"] == "completed"
    assert rows["t"]["status"] == "processing"


def test_receipt_dates(spark):
    rows = norm_rows(spark, [
        ("iso", reply([], dateISO="2025-11-07T20:23:44", date="01/01/2020"), 0, "a"),
        ("us", reply([], date="11/21/2025"), 0, "a"),
        ("plain", reply([], date="2052-01-05 10:00:00"), 0, "a"),
        ("bad", reply([], date="not a date"), 0, "a"),
    ])
    assert rows["iso"]["receipt_date"] == dt.date(2025, 11, 7)
    assert rows["us"]["receipt_date"] == dt.date(2025, 11, 21)
    assert rows["plain"]["receipt_date"] == dt.date(2052, 1, 5)
    assert rows["bad"]["receipt_date"] is None


def test_total_discrepancy_flags(spark):
    r = reply([line("A", "10.00")], establishment="S", subTotal="9.00", total="12.00")
    norm = ops.normalize_replies(landing(spark, [("r1", r, 0, "a")]))
    f = ops.total_discrepancies(norm).collect()[0]
    assert f["total_overridden"] and f["subtotal_mismatch"] and f["total_mismatch"]
    assert f["total_amount"] == Decimal("9.00")


def test_text_field_extraction(spark):
    from tillroll.operators.text_fields import extract_text_fields

    # Made-up texts, one for each way that a field is found or missed.
    texts = {
        "word alone": "total owed below\nsubtotal 7\ntaxi 3\nTOTAL :$ 12.5 later total 99\nTax\n$ 1",
        "merchant fourth": "ab\n\n12 b\n1234 Plaza\nFar Too Late\n3-4-2024 then 2023-01-02",
        "merchant third": "ab\n  \n5 Oak\n Tiny Kiosk \n2023-01-02 then 3-4-2024",
        "blank": " \n ",
    }
    rows = [(k, {"rawText": v, "receipt": {}}, 0, k) for k, v in texts.items()]
    got = {r[0]: tuple(r)[1:] for r in extract_text_fields(landing(spark, rows)).select("receipt_id", "merchant", "total", "tax", "date_text").collect()}
    assert got == {
        "word alone": ("total owed below", Decimal("12.50"), Decimal("1.00"), None),
        "merchant fourth": (None, None, None, "3-4-2024"),
        "merchant third": ("Tiny Kiosk", None, None, "2023-01-02"),
    }


def test_one_odd_field_does_not_reject_a_reply(spark):
    from tillroll.sources.ocr import read_ocr_payloads

    # Made-up replies: a number where a list belongs, and objects with something after them.
    good = '{"status": "done", "result": {"establishment": "S", "taxes": 0.2, "total": 3, "lineItems": [{}]}}'
    texts = {"odd field": good, "padded": f"\n {good}\t", "trailing": good + " x", "two": "{},{}", "brace": "{}}", "list": "[{}]", "empty": "", "object": "{}", "missing": None}
    got = {r.receipt_id: (r.shape, r.line_count, r.reject_reason is None) for r in read_ocr_payloads(landing(spark, [(k, v, 0, k) for k, v in texts.items()])).collect()}
    assert {k for k, v in got.items() if v[0] == "bare"} == {"odd field", "padded", "object"} == {k for k, v in got.items() if v[2]}
    assert got["odd field"][1] == 1
    assert norm_rows(spark, [("r", good, 0, "a")])["r"]["status"] == "completed"


def test_receipts_that_are_not_completed_keep_no_values(spark):
    failed = {"status": "failed", "result": {"establishment": "S", "dateISO": "2025-01-02T03:04:05", "total": 3}}
    done = reply([], establishment="S", dateISO="2025-01-02T03:04:05.123Z", total=3)
    rows = {r.receipt_id: r for r in ops.settle_headers(ops.normalize_replies(landing(spark, [("f", failed, 0, "a"), ("d", done, 0, "b")]))).collect()}
    assert (rows["f"].merchant, rows["f"].receipt_date, rows["f"].receipt_time, rows["f"].total_amount) == (None,) * 4
    assert (rows["d"].merchant, rows["d"].receipt_date, rows["d"].receipt_time) == ("S", dt.date(2025, 1, 2), "03:04:05")
