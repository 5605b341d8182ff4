"""Core ingest: clean, reconcile, render and validate landed OCR replies.

Everything per receipt is computed with built-in array expressions over the
parsed reply (``filter``, ``transform``, ``aggregate``), so the whole cleaning
stage is a narrow projection: no shuffle and no Python. Only the
de-duplication of landed files (one shuffle on receipt_id) and store linking
need data from other rows.

Rules, in short:

* kept lines: non-blank ``descClean`` and a non-zero cleaned ``lineTotal``;
  negative totals (coupons) stay; ``line_no`` is the position in the reply;
* reconciliation: subtotal is the OCR subtotal when positive, else the line
  sum; tax is the OCR tax when positive, else 0; the OCR total is kept when it
  is positive and within 0.10 of subtotal + tax, else that sum is used. Without
  a ``lineItems`` array the OCR values pass through, missing ones as 0;
* validation: a terminal ``done`` reply fails only when it has no positive
  total, no merchant, no text of more than 10 characters and no kept line;
  ``failed``/``error`` replies fail with the service's message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import clean_amount, to_money
from tillroll.functions.text import blank_to_null, empty_to_null, is_blank, trim_ws
from tillroll.sources.ocr import latest_per_receipt, reject_reason, with_reply

MSG_OCR_FAILED_PREFIX = "Processing failed: "
MSG_UNKNOWN_ERROR = "Unknown error"
MSG_NO_DATA = "No useful receipt data could be extracted"
MSG_LOW_CONFIDENCE = "Low OCR confidence score"
MSG_NO_AMOUNTS = "No monetary amounts detected"
MSG_NO_MERCHANT = "Merchant name not found"
MSG_NO_ITEMS = "No line items extracted"

TOTAL_TOLERANCE = "0.10"
DEFAULT_CORE_CONFIDENCE = 0.9

ITEM_TYPE = "struct<line_no:int,item_name:string,quantity:decimal(10,3),unit_price:decimal(10,2),line_total:decimal(10,2)>"


def _dec(v: str, t: str = "decimal(12,2)") -> Column:
    return F.lit(v).cast(t)


def parse_date_text(c: Column) -> Column:
    """A printed date as a DATE: ``yyyy-MM-dd`` or ``MM/dd/yyyy`` at the start; time is ignored."""
    head = F.regexp_extract(trim_ws(c), r"^([^\sT]+)", 1)
    return F.coalesce(
        F.try_to_date(head, "yyyy-MM-dd"),
        F.try_to_date(head, "M/d/yyyy"),
    )


def receipt_date_of(R: Column) -> Column:
    """Date part of ``dateISO``, else the printed ``date``, else NULL."""
    iso = empty_to_null(R["dateISO"])
    return F.coalesce(parse_date_text(F.split(iso, "T").getItem(0)), parse_date_text(R["date"]))


def receipt_time_of(R: Column) -> Column:
    """Time part of ``dateISO`` as ``HH:mm:ss``, without fraction or zone, else NULL."""
    return F.nullif(F.regexp_extract(R["dateISO"], r"T([0-9]{2}:[0-9]{2}:[0-9]{2})", 1), F.lit(""))


def core_lines(R: Column) -> Column:
    """Cleaned, kept lines of a reply as ``array<struct>`` with their original 0-based positions."""
    numbered = F.transform(
        R["lineItems"],
        lambda x, i: F.struct(
            i.cast("int").alias("line_no"),
            x["descClean"].alias("item_name"),
            clean_amount(x["qty"]).alias("q"),
            clean_amount(x["price"]).alias("p"),
            clean_amount(x["lineTotal"]).alias("t"),
        ),
    )
    kept = F.filter(numbered, lambda x: ~is_blank(x["item_name"]) & F.coalesce(x["t"] != 0, F.lit(False)))
    return F.transform(
        kept,
        lambda x: F.struct(
            x["line_no"].alias("line_no"),
            x["item_name"].alias("item_name"),
            to_money(F.when(F.coalesce(x["q"], F.lit(0)) != 0, x["q"]).otherwise(F.lit(1)), 10, 3).alias("quantity"),
            to_money(F.when(x["p"] != 0, x["p"]), 10, 2).alias("unit_price"),
            to_money(x["t"], 10, 2).alias("line_total"),
        ),
    ).cast(f"array<{ITEM_TYPE}>")


def _sum_totals(items: Column) -> Column:
    zero = _dec("0", "decimal(20,2)")
    return F.aggregate(items, zero, lambda acc, x: (acc + F.coalesce(x["line_total"], zero)).cast("decimal(20,2)"))


def _fmt2(c: Column) -> Column:
    return c.cast("decimal(20,2)").cast("string")


def _fmt_qty(c: Column) -> Column:
    s = c.cast("string")
    return F.when(s.contains("."), F.regexp_replace(s, r"\.?0+$", "")).otherwise(s)


def render_text(merchant: Column, address: Column, phone: Column, rdate: Column, items: Column,
                subtotal: Column, tax: Column, total: Column) -> Column:
    """Plain-text receipt summary; missing, empty or zero values drop their line."""

    def line(c: Column) -> Column:
        return F.when(c.isNotNull() & (c != ""), F.concat(c, F.lit("\n"))).otherwise(F.lit(""))

    def money_line(label: str, c: Column) -> Column:
        return F.when(F.coalesce(c != 0, F.lit(False)), F.concat(F.lit(label), _fmt2(c), F.lit("\n"))).otherwise(F.lit(""))

    item_lines = F.array_join(
        F.transform(
            items,
            lambda x: F.concat(
                F.when(x["quantity"] > 1, F.concat(_fmt_qty(x["quantity"]), F.lit("x "))).otherwise(F.lit("")),
                F.coalesce(x["item_name"], F.lit("")),
                F.when(F.coalesce(x["line_total"] != 0, F.lit(False)), F.concat(F.lit(" $"), _fmt2(x["line_total"]))).otherwise(F.lit("")),
                F.lit("\n"),
            ),
        ),
        "",
    )
    return F.concat(
        line(merchant),
        line(address),
        F.when(phone.isNotNull() & (phone != ""), F.concat(F.lit("Phone: "), phone, F.lit("\n"))).otherwise(F.lit("")),
        F.lit("\n"),
        F.when(rdate.isNotNull(), F.concat(F.lit("Date: "), rdate.cast("string"), F.lit("\n"))).otherwise(F.lit("")),
        F.lit("\n"),
        F.coalesce(item_lines, F.lit("")),
        F.lit("\n"),
        money_line("Subtotal: $", subtotal),
        money_line("Tax: $", tax),
        money_line("Total: $", total),
    )


def mean_confidence(R: Column, default: float) -> Column:
    """Mean of the present establishment, total and date confidences (NULLs skipped), else ``default``."""
    present = F.array_compact(
        F.array(
            R["establishmentConfidence"].try_cast("double"),
            R["totalConfidence"].try_cast("double"),
            R["dateConfidence"].try_cast("double"),
        )
    )
    total = F.aggregate(present, F.lit(0.0), lambda a, x: a + x)
    return F.when(F.size(present) > 0, total / F.size(present)).otherwise(F.lit(default))


CORE_COLUMNS = [
    "receipt_id", "user_id", "created_at", "source_file", "status", "merchant", "receipt_date", "receipt_time", "has_line_array",
    "items", "item_sum", "ocr_total", "rc_subtotal", "rc_tax", "rc_total", "ocr_text", "confidence",
    "terminal", "done_reply", "processing_errors", "warnings",
]


def normalize_replies(landing: DataFrame, dedupe: bool = True, with_rejects: bool = False) -> DataFrame:
    """Parse, clean, reconcile, render and validate landed replies, one row per receipt.

    Returns every accepted (JSON object) receipt with the columns used by the
    downstream views (:data:`CORE_COLUMNS`): ``items`` (kept lines), ``has_line_array``,
    ``item_sum``, ``ocr_total``, ``rc_subtotal``/``rc_tax``/``rc_total``
    (reconciled, before status), ``ocr_text``, ``confidence``, ``terminal``,
    ``status``, ``processing_errors`` and ``warnings``. Rejected payloads are
    left out (see :func:`tillroll.sources.ocr.payload_rejects`), or kept with their
    ``reject_reason`` and without status if ``with_rejects``; then ``shape`` and ``payload_hash`` stay too.
    """
    df = with_reply(landing).withColumn("payload_hash", F.xxhash64("payload"))
    R = F.col("R")
    df = (
        df.withColumn("merchant", blank_to_null(R["establishment"]))
        .withColumn("receipt_date", receipt_date_of(R))
        .withColumn("receipt_time", receipt_time_of(R))
        .withColumn("has_line_array", R["lineItems"].isNotNull())
        .withColumn("items", F.coalesce(core_lines(R), F.array().cast(f"array<{ITEM_TYPE}>")))
        .withColumn("item_sum", _sum_totals(F.col("items")))
        .withColumn("ocr_total", F.coalesce(to_money(clean_amount(R["total"])), _dec("0", "decimal(10,2)")))
        .withColumn("ocr_tax", F.coalesce(to_money(clean_amount(R["tax"])), _dec("0", "decimal(10,2)")))
        .withColumn("ocr_sub", F.coalesce(to_money(clean_amount(R["subTotal"])), _dec("0", "decimal(10,2)")))
    )
    has_arr = F.col("has_line_array")
    sub = F.when(has_arr, F.when(F.col("ocr_sub") > 0, F.col("ocr_sub")).otherwise(F.col("item_sum"))).otherwise(F.col("ocr_sub"))
    tax = F.when(has_arr, F.when(F.col("ocr_tax") > 0, F.col("ocr_tax")).otherwise(_dec("0"))).otherwise(F.col("ocr_tax"))
    df = df.withColumn("rc_subtotal", sub.cast("decimal(20,2)")).withColumn("rc_tax", tax.cast("decimal(20,2)"))
    calc = (F.col("rc_subtotal") + F.col("rc_tax")).cast("decimal(20,2)")
    ocr_total = F.col("ocr_total")
    keep_ocr = (ocr_total > 0) & (F.abs(ocr_total - calc) <= _dec(TOTAL_TOLERANCE))
    total = F.when(has_arr, F.when(keep_ocr, ocr_total).otherwise(calc)).otherwise(ocr_total)
    df = df.withColumn("rc_total", total.cast("decimal(20,2)"))
    df = df.withColumn(
        "ocr_text",
        render_text(
            R["establishment"],
            empty_to_null(R["address"]),
            empty_to_null(R["phoneNumber"]),
            F.col("receipt_date"),
            F.col("items"),
            F.col("rc_subtotal"),
            F.col("rc_tax"),
            F.col("rc_total"),
        ),
    ).withColumn("confidence", mean_confidence(R, DEFAULT_CORE_CONFIDENCE))

    status = F.col("reply_status")
    done = (status == "done") & R.isNotNull()
    failed_reply = status.isin("failed", "error")
    has_total = F.col("rc_total") > 0
    has_merchant = F.col("merchant").isNotNull()
    has_text = F.length(F.col("ocr_text")) > 10
    has_items = F.size(F.col("items")) > 0
    any_data = has_total | has_merchant | has_text | has_items
    empty = F.array().cast("array<string>")
    fail_msg = F.concat(
        F.lit(MSG_OCR_FAILED_PREFIX),
        F.coalesce(empty_to_null(F.col("reply_message")), F.lit(MSG_UNKNOWN_ERROR)),
    )
    errors = (
        F.when(failed_reply, F.array(fail_msg))
        .when(done & ~any_data, F.array(F.lit(MSG_NO_DATA)))
        .otherwise(empty)
    )
    warnings = F.when(
        done,
        F.array_compact(
            F.array(
                F.when(F.col("confidence") < 0.5, F.lit(MSG_LOW_CONFIDENCE)),
                F.when(any_data & ~has_total, F.lit(MSG_NO_AMOUNTS)),
                F.when(any_data & ~has_merchant, F.lit(MSG_NO_MERCHANT)),
                F.when(any_data & ~has_items, F.lit(MSG_NO_ITEMS)),
            )
        ),
    ).otherwise(empty)
    df = (
        df.withColumn("terminal", done | failed_reply)
        .withColumn("done_reply", done)
        .withColumn("processing_errors", errors)
        .withColumn("warnings", warnings)
        .withColumn(
            "status",
            F.when(failed_reply, F.lit("failed"))
            .when(done, F.when(F.size(F.col("processing_errors")) > 0, F.lit("failed")).otherwise(F.lit("completed")))
            .otherwise(F.lit("processing")),
        )
        .withColumn("reject_reason", reject_reason(F.col("payload"), F.col("shape")))
        .withColumn("status", F.when(F.col("reject_reason").isNull(), F.col("status")))
        .select(*CORE_COLUMNS, "shape", "reject_reason", "payload_hash")
    )
    # De-duplicate the cleaned rows, not the raw JSON: the shuffle on receipt_id then moves
    # only the cleaned columns, and parsing runs where the data already lives.
    if dedupe:
        df = latest_per_receipt(df)
    return df if with_rejects else df.filter(F.col("reject_reason").isNull()).drop("shape", "reject_reason", "payload_hash")


def core_frame(landing: DataFrame, dedupe: bool = True) -> DataFrame:
    """Cleaned core view of landed replies, persisted once (JSON is parsed a single time)."""
    from tillroll.session import materialize

    return materialize(normalize_replies(landing, dedupe=dedupe).select(*CORE_COLUMNS))


def settle_headers(norm: DataFrame) -> DataFrame:
    """Core header columns: merchant, date, amounts and item count only for completed receipts."""
    completed = F.col("status") == "completed"
    return norm.select(
        "receipt_id",
        "user_id",
        "status",
        F.when(completed, F.col("merchant")).alias("merchant"),
        F.when(completed, F.col("receipt_date")).alias("receipt_date"),
        F.when(completed, F.col("receipt_time")).alias("receipt_time"),
        F.when(completed, F.col("rc_subtotal")).try_cast("decimal(10,2)").alias("subtotal_amount"),
        F.when(completed, F.col("rc_tax")).try_cast("decimal(10,2)").alias("tax_amount"),
        F.when(completed, F.col("rc_total")).try_cast("decimal(10,2)").alias("total_amount"),
        F.when(completed, F.size("items")).otherwise(F.lit(0)).cast("int").alias("item_count"),
        "processing_errors",
        "warnings",
        "created_at",
        F.when(completed, F.col("ocr_text")).alias("ocr_raw_text"),
    )


def explode_line_items(norm: DataFrame) -> DataFrame:
    """Numbered core line rows of completed receipts (one row per kept OCR line)."""
    return (
        norm.filter(F.col("status") == "completed")
        .select("receipt_id", F.explode("items").alias("it"))
        .select(
            "receipt_id",
            F.col("it.line_no").alias("line_no"),
            F.col("it.item_name").alias("item_name"),
            F.col("it.quantity").alias("quantity"),
            F.col("it.unit_price").alias("unit_price"),
            F.col("it.line_total").alias("line_total"),
            F.lit(1).cast("decimal(3,2)").alias("confidence_score"),
        )
    )


def validate_receipts(norm: DataFrame) -> DataFrame:
    """Errors, warnings, confidence and settled status of receipts with a terminal reply."""
    return norm.filter(F.col("terminal")).select(
        "receipt_id",
        F.when(F.col("done_reply"), F.col("confidence")).alias("confidence"),
        F.col("processing_errors").alias("errors"),
        "warnings",
        "status",
    )


def render_receipt_text(norm: DataFrame) -> DataFrame:
    """Stored plain-text summary for receipts whose reply is ``done`` with a result."""
    return norm.filter(F.col("done_reply")).select("receipt_id", F.col("ocr_text").alias("ocr_raw_text"))


def total_discrepancies(norm: DataFrame) -> DataFrame:
    """Flags for completed receipts with a line array: overridden OCR total, subtotal or total mismatch."""
    tol = _dec("0.02")
    item_sum = F.col("item_sum")
    return norm.filter((F.col("status") == "completed") & F.col("has_line_array")).select(
        "receipt_id",
        item_sum.cast("decimal(12,2)").alias("item_sum"),
        F.col("ocr_total").cast("decimal(10,2)").alias("ocr_total"),
        F.col("rc_total").cast("decimal(10,2)").alias("total_amount"),
        ((F.col("ocr_total") > 0) & (F.col("ocr_total") != F.col("rc_total"))).alias("total_overridden"),
        ((item_sum > 0) & (F.abs(item_sum - F.col("rc_subtotal")) > tol)).alias("subtotal_mismatch"),
        ((item_sum > 0) & (F.abs(item_sum + F.col("rc_tax") - F.col("rc_total")) > tol)).alias("total_mismatch"),
    )
