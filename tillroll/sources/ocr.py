"""Landed OCR replies: explicit schema, parsing, de-duplication and rejects.

A landed file holds one OCR reply as JSON text, in one of two shapes:

* **bare**: the OCR service's reply ``{status, message, result{...}}``;
* **wrapped**: the normalized document ``{success, confidence, rawText,
  receipt{...}, rawData}`` whose ``rawData`` is the bare reply.

Everything that is not a JSON object (NULL, empty text, the literal ``null``,
truncated JSON, HTML error pages) is a reject. The text is parsed once with an
explicit schema; amounts, quantities and confidences are read as text, because
they arrive both as JSON numbers and as strings such as ``"$9.48"`` (a JSON
number read into a string field keeps its literal text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_DDL = (
    "struct<desc:string, descClean:string, qty:string, price:string, lineTotal:string, unit:string, "
    "lineType:string, productCode:string, symbols:array<string>, confidence:string>"
)

RESULT_DDL = (
    "struct<establishment:string, address:string, phoneNumber:string, url:string, date:string, "
    "dateISO:string, paymentMethod:string, currency:string, total:string, subTotal:string, tax:string, "
    "taxes:array<string>, establishmentConfidence:string, totalConfidence:string, dateConfidence:string, "
    "addressNorm:struct<number:string, street:string, city:string, state:string, postcode:string>, "
    f"customFields:map<string,string>, lineItems:array<{LINE_DDL}>, summaryItems:array<{LINE_DDL}>>"
)

REPLY_DDL = f"struct<status:string, status_code:string, message:string, success:string, code:string, result:{RESULT_DDL}>"

WRAPPED_ITEM_DDL = (
    "struct<name:string, quantity:string, unitPrice:string, price:string, unit_price:string, "
    "totalPrice:string, total:string, line_total:string, unit:string, category:string, confidence:string>"
)

WRAPPED_RECEIPT_DDL = (
    "struct<merchant:string, address:string, phone:string, date:string, time:string, total:string, "
    f"tax:string, subtotal:string, items:array<{WRAPPED_ITEM_DDL}>>"
)

# One parse schema covers both shapes: the bare reply's fields plus the wrapper's.
PAYLOAD_DDL = (
    f"status string, status_code string, message string, success string, code string, result {RESULT_DDL}, "
    f"confidence string, rawText string, receipt {WRAPPED_RECEIPT_DDL}, rawData {REPLY_DDL}, _corrupt string"
)


def parse_payload(payload: Column) -> Column:
    """Parse payload text into the union struct; ``_corrupt`` holds text that is not an object."""
    return F.from_json(payload, PAYLOAD_DDL, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})


def is_json_object(text: Column) -> Column:
    """True for text that is one JSON object and nothing else.

    Spark's JSON readers stop at the end of the first value. Inside brackets,
    whatever follows the object breaks the array or lengthens it.
    """
    whole = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(whole & F.regexp_replace(text, r"^\s+", "").startswith("{"), F.lit(False))


def with_reply(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``doc`` (parsed payload), ``shape`` and the reply's ``reply_status``, ``reply_message`` and ``R``.

    The reply is the payload itself when bare and its ``rawData`` when wrapped;
    ``R`` is the reply's ``result`` struct (NULL when absent). A field of an
    unexpected type is NULL; it doesn't reject the reply.
    """
    doc = F.col("doc")
    is_object = doc.isNotNull()
    wrapped = is_object & doc["receipt"].isNotNull()
    return (
        df.withColumn("doc", parse_payload(F.when(is_json_object(F.col(payload_col)), F.col(payload_col))))
        .withColumn(
            "shape",
            F.when(wrapped, F.lit("wrapped")).when(is_object, F.lit("bare")).otherwise(F.lit("rejected")),
        )
        .withColumn("reply_status", F.when(wrapped, doc["rawData"]["status"]).when(is_object, doc["status"]))
        .withColumn("reply_message", F.when(wrapped, doc["rawData"]["message"]).when(is_object, doc["message"]))
        .withColumn("R", F.when(wrapped, doc["rawData"]["result"]).when(is_object, doc["result"]))
    )


def reject_reason(payload: Column, shape: Column) -> Column:
    """Why a payload was rejected, NULL when it was accepted."""
    trimmed = F.trim(payload)
    return (
        F.when(shape != "rejected", F.lit(None).cast("string"))
        .when(payload.isNull(), F.lit("missing payload"))
        .when(F.regexp_replace(payload, r"\s", "") == "", F.lit("empty payload"))
        .when(trimmed == "null", F.lit("JSON null"))
        .when(trimmed.startswith("{"), F.lit("truncated or malformed JSON object"))
        .otherwise(F.lit("not a JSON object"))
    )


def latest_per_receipt(landing: DataFrame) -> DataFrame:
    """Keep the newest landed row per receipt_id (latest created_at, then greatest source_file).

    Files delivered twice and receipts uploaded again collapse to one row. Rows
    that tie on both keys are ordered by a hash of their payload
    (``payload_hash``, when present), so reruns pick the same row. The
    ``row_number() = 1`` filter lets Spark apply a per-partition group limit
    before the shuffle on receipt_id, so repeated copies are dropped map-side.
    """
    order = [F.col("created_at").desc(), F.col("source_file").desc()]
    if "payload_hash" in landing.columns:
        order.append(F.col("payload_hash").desc())
    elif "payload" in landing.columns:
        order.append(F.xxhash64("payload").desc())
    w = Window.partitionBy("receipt_id").orderBy(*order)
    return landing.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def read_ocr_payloads(landing: DataFrame) -> DataFrame:
    """One row per landed file with its shape, reply status, result presence and line count.

    Repeats are kept; ``reject_reason`` is set exactly for rejected files, so
    accepted plus rejected rows equal the input.
    """
    parsed = with_reply(landing)
    return parsed.select(
        "receipt_id",
        "created_at",
        "source_file",
        "shape",
        F.col("reply_status"),
        F.col("R").isNotNull().alias("has_result"),
        F.size(F.col("R")["lineItems"]).alias("line_count").cast("int"),
        reject_reason(F.col("payload"), F.col("shape")).alias("reject_reason"),
    ).withColumn("line_count", F.when(F.col("line_count") >= 0, F.col("line_count")))


def payload_rejects(landing: DataFrame) -> DataFrame:
    """Rejected landed files with their file name and reason (a reject table)."""
    return (
        with_reply(landing)
        .filter(F.col("shape") == "rejected")
        .select(
            "receipt_id",
            "user_id",
            "created_at",
            "source_file",
            reject_reason(F.col("payload"), F.col("shape")).alias("reject_reason"),
        )
    )
