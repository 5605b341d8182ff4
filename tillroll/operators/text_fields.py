"""Fields recovered from raw receipt text, and routing of landed OCR replies.

Normalized documents may carry only the OCR text (``rawText``). The text
extractor recovers a merchant, total, tax and date from it with regular
expressions (case-insensitive): the number after the whole word ``total``
(so ``Subtotal`` does not count) or ``tax``, the first ``d/d/yy``-style or ISO
date as written, and a merchant from the first three non-empty lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import to_money
from tillroll.functions.text import empty_to_null, trim_ws
from tillroll.sources.ocr import latest_per_receipt, with_reply

# Number after a whole word, allowing ':', blanks and '$' in between.
TOTAL_PATTERN = r"(?i)\btotal\b[:\s$]*(\d+(?:\.\d*)?)"
TAX_PATTERN = r"(?i)\btax\b[:\s$]*(\d+(?:\.\d*)?)"
# ISO date, or 1-2 / 1-2 / 2-4 digits separated by '/' or '-', as written.
DATE_PATTERN = r"(\d{4}-\d{2}-\d{2}|\d{1,2}[/-]\d{1,2}[/-]\d{2,4})"
# Lines that look like addresses, phone numbers or amounts are not merchant names.
DIGIT_RUN = r"\d{3,}"
NUMBER_THEN_WORD = r"^\d+\s+\w+"


def merchant_from_text(text: Column) -> Column:
    """First of the first three non-empty trimmed lines that is longer than 2 characters and not numeric-led."""
    lines = F.filter(F.transform(F.split(text, "\n"), lambda x: trim_ws(x)), lambda x: x != "")
    first3 = F.slice(lines, 1, 3)
    ok = F.filter(first3, lambda x: (F.length(x) > 2) & ~x.rlike(DIGIT_RUN) & ~x.rlike(NUMBER_THEN_WORD))
    return F.get(ok, 0)


def _number_after(text: Column, pattern: str) -> Column:
    return to_money(empty_to_null(F.regexp_extract(text, pattern, 1)).try_cast("decimal(38,10)"))


def extract_text_fields(landing: DataFrame) -> DataFrame:
    """Merchant, total, tax and date text recovered from wrappers that carry non-blank raw text."""
    parsed = with_reply(latest_per_receipt(landing)).filter(F.col("shape") == "wrapped")
    text = F.col("doc")["rawText"]
    return parsed.filter(trim_ws(text) != "").select(
        "receipt_id",
        merchant_from_text(text).alias("merchant"),
        _number_after(text, TOTAL_PATTERN).alias("total"),
        _number_after(text, TAX_PATTERN).alias("tax"),
        empty_to_null(F.regexp_extract(text, DATE_PATTERN, 1)).alias("date_text"),
    )


def route_ocr_responses(landing: DataFrame) -> DataFrame:
    """Route each landed reply: ``ready`` (done with a result), ``failed`` (with message) or ``pending``."""
    parsed = with_reply(latest_per_receipt(landing)).filter(F.col("shape") != "rejected")
    status = F.col("reply_status")
    failed = status.isin("failed", "error")
    return parsed.select(
        "receipt_id",
        status.alias("reply_status"),
        F.when((status == "done") & F.col("R").isNotNull(), F.lit("ready"))
        .when(failed, F.lit("failed"))
        .otherwise(F.lit("pending")).alias("route"),
        F.when(failed, F.coalesce(empty_to_null(F.col("reply_message")), F.lit("Unknown error"))).alias("message"),
    )
