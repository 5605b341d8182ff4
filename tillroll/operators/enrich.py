"""Enhanced layer: unify stored payloads, then derive store, basket, quality and item enrichments.

Stored payloads (``llm_processed_data``) are normalized documents. When their
``rawData.result`` is an object it is the OCR result as is; otherwise the
document's ``receipt`` is converted into the same result shape with the
converter's fallbacks ("else" also applies to 0 and empty values). The payload
is parsed once with an explicit schema whose leaves are VARIANT values, so
values keep their JSON identity (``9.48`` versus ``"$9.48"``) where that
matters, without re-encoding whole documents.

Enrichment is rule based: chain rules for stores, keyword classes for items,
total- and size-based basket insights, and a completeness / confidence score.
Amounts use the enhanced layer's value rule: a JSON number, or text that starts
with a number (``"$9.48"`` has no value), in exact decimals, turned into whole
cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import cents, leading_number, out_of_range
from tillroll.functions.rules import chain_match, item_class, nutrition_of
from tillroll.functions.text import empty_to_null
from tillroll.operators.ingest import parse_date_text, receipt_date_of, receipt_time_of
from tillroll.sources.ocr import is_json_object

DEFAULT_CONVERTED_CONFIDENCE = 0.9
DEFAULT_OCR_CONFIDENCE = 0.8
UNKNOWN_STORE = "Unknown Store"

LINE_TYPE = (
    "struct<desc:string,descClean:string,qty:string,price:string,lineTotal:string,lineTotal_json:string,"
    "unit:string,confidence:string>"
)
NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def _v(v: Column, path: str, t: str = "variant") -> Column:
    return F.try_variant_get(v, path, t)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _falsy(x: Column) -> Column:
    """JavaScript falsiness of a JSON value: missing, null, false, "", or numeric zero."""
    js = F.to_json(x)
    is_num = F.coalesce(F.schema_of_variant(x).rlike(NUMERIC_TYPES), F.lit(False))
    return x.isNull() | js.isin("null", '""', "false") | (is_num & (_v(x, "$", "double") == 0))


def _first_truthy(*xs: Column) -> Column:
    """First value that is not falsy (as a variant), else NULL."""
    expr = None
    for x in xs:
        expr = F.when(~_falsy(x), x) if expr is None else expr.when(~_falsy(x), x)
    return expr


def _text(x: Column) -> Column:
    """A JSON scalar as text (numbers as written, strings unquoted)."""
    return _v(x, "$", "string")


def _num_text(c: Column) -> Column:
    """A decimal as JSON number text: integral values without a fraction, else trailing zeros dropped."""
    s = c.cast("string")
    return F.when(s.contains("."), F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")).otherwise(s)


def _js_number(x: Column) -> Column:
    """``Number(x)`` for a JSON scalar: numbers as is, numeric text (blanks allowed), empty text 0."""
    t = F.trim(_text(x))
    return F.when(t == "", F.lit(0)).otherwise(t.try_cast("decimal(38,10)"))


_V_LINE = (
    "struct<desc:variant,descClean:variant,qty:variant,price:variant,lineTotal:variant,unit:variant,confidence:variant>"
)
_V_RESULT = (
    "struct<establishment:variant,phoneNumber:variant,paymentMethod:variant,taxes:variant,date:variant,dateISO:variant,total:variant,subTotal:variant,tax:variant,"
    "currency:variant,establishmentConfidence:variant,totalConfidence:variant,dateConfidence:variant,"
    "addressNorm:struct<city:variant,state:variant,postcode:variant>,customFields:struct<URL:variant,StoreID:variant,CardLast4Digits:variant>,"
    f"lineItems:array<{_V_LINE}>>"
)
_V_ITEM = (
    "struct<name:variant,quantity:variant,unitPrice:variant,price:variant,unit_price:variant,totalPrice:variant,"
    "total:variant,line_total:variant,unit:variant,confidence:variant>"
)
# Stored payloads parsed once; leaves stay VARIANT so numbers and strings keep their JSON identity.
STORED_PAYLOAD_DDL = (
    "confidence variant, receipt struct<merchant:variant,date:variant,time:variant,total:variant,subtotal:variant,"
    f"tax:variant,items:array<{_V_ITEM}>>, rawData struct<result:{_V_RESULT}>"
)


def _raw_lines(lines: Column) -> Column:
    return F.transform(
        lines,
        lambda x: F.struct(
            _text(x["desc"]).alias("desc"),
            _text(x["descClean"]).alias("descClean"),
            _text(x["qty"]).alias("qty"),
            _text(x["price"]).alias("price"),
            _text(x["lineTotal"]).alias("lineTotal"),
            F.to_json(x["lineTotal"]).alias("lineTotal_json"),
            _text(x["unit"]).alias("unit"),
            _text(x["confidence"]).alias("confidence"),
        ),
    ).cast(f"array<{LINE_TYPE}>")


def _converted_lines(items: Column) -> Column:
    def one(x: Column, i: Column) -> Column:
        name = F.coalesce(_text(_first_truthy(x["name"])), F.concat(F.lit("Item "), (i + 1).cast("string")))
        qty_v = _first_truthy(x["quantity"])
        product = _js_number(x["unitPrice"]) * F.coalesce(_js_number(qty_v), F.lit(1))
        chosen = _first_truthy(x["totalPrice"], x["total"], x["line_total"])
        product_ok = F.coalesce(product != 0, F.lit(False))
        total_text = F.when(chosen.isNotNull(), _text(chosen)).when(product_ok, _num_text(product)).otherwise(F.lit("0"))
        total_json = F.when(chosen.isNotNull(), F.to_json(chosen)).when(product_ok, _num_text(product)).otherwise(F.lit("0"))
        price = _first_truthy(x["unitPrice"], x["price"], x["unit_price"])
        return F.struct(
            name.alias("desc"),
            name.alias("descClean"),
            F.coalesce(_text(qty_v), F.lit("1")).alias("qty"),
            F.coalesce(_text(price), F.lit("0")).alias("price"),
            total_text.alias("lineTotal"),
            total_json.alias("lineTotal_json"),
            F.coalesce(_text(_first_truthy(x["unit"])), F.lit("each")).alias("unit"),
            F.coalesce(_text(_first_truthy(x["confidence"])), F.lit(str(DEFAULT_CONVERTED_CONFIDENCE))).alias("confidence"),
        )

    return F.coalesce(F.transform(items, one), F.array()).cast(f"array<{LINE_TYPE}>")


def unified_results(receipts: DataFrame) -> DataFrame:
    """Completed receipts whose payload is a JSON object, with the unified OCR result ``R``.

    Adds ``source`` ('raw' or 'converted') and keeps the core receipt columns
    the enrichment needs. Payloads that are not objects appear in
    :func:`unify_errors` instead.
    """
    p = F.col("llm_processed_data")
    parsed = (
        receipts.filter(F.col("status") == "completed")
        .filter(is_json_object(p))
        .select(
            F.col("id").alias("receipt_id"), "user_id", "store_id", "total_amount", "created_at",
            F.from_json(p, STORED_PAYLOAD_DDL).alias("d"),
        )
    )
    d = F.col("d")
    raw = d["rawData"]["result"]
    receipt = d["receipt"]
    c = _first_truthy(d["confidence"])
    conf = F.coalesce(_text(c), F.lit(str(DEFAULT_CONVERTED_CONFIDENCE)))
    date_v = _first_truthy(receipt["date"])

    def amount(field: str) -> Column:
        return F.coalesce(_text(_first_truthy(receipt[field])), F.lit("0"))

    def amount_json(field: str) -> Column:
        return F.coalesce(F.to_json(_first_truthy(receipt[field])), F.lit("0"))

    raw_struct = F.struct(
        _text(raw["establishment"]).alias("establishment"),
        _text(raw["date"]).alias("date"),
        _text(raw["dateISO"]).alias("dateISO"),
        _text(raw["total"]).alias("total"),
        F.to_json(raw["total"]).alias("total_json"),
        _text(raw["subTotal"]).alias("subTotal"),
        _text(raw["tax"]).alias("tax"),
        _text(raw["currency"]).alias("currency"),
        _text(raw["establishmentConfidence"]).alias("establishmentConfidence"),
        _text(raw["totalConfidence"]).alias("totalConfidence"),
        _text(raw["dateConfidence"]).alias("dateConfidence"),
        _text(raw["addressNorm"]["city"]).alias("city"),
        _text(raw["addressNorm"]["state"]).alias("state"),
        _text(raw["addressNorm"]["postcode"]).alias("postcode"),
        _text(raw["customFields"]["URL"]).alias("url"),
        _text(raw["phoneNumber"]).alias("phoneNumber"),
        _text(raw["paymentMethod"]).alias("paymentMethod"),
        _text(raw["customFields"]["StoreID"]).alias("storeNumber"),
        _text(raw["customFields"]["CardLast4Digits"]).alias("cardLast4"),
        F.coalesce(F.transform(_v(raw["taxes"], "$", "array<variant>"), _text), F.array().cast("array<string>")).alias("taxes"),
        F.coalesce(_raw_lines(raw["lineItems"]), F.array().cast(f"array<{LINE_TYPE}>")).alias("lineItems"),
    )
    converted_struct = F.struct(
        F.coalesce(_text(_first_truthy(receipt["merchant"])), F.lit(UNKNOWN_STORE)).alias("establishment"),
        _text(date_v).alias("date"),
        F.when(
            date_v.isNotNull(),
            F.concat(_text(date_v), F.lit("T"), F.coalesce(_text(_first_truthy(receipt["time"])), F.lit("00:00:00"))),
        ).alias("dateISO"),
        amount("total").alias("total"),
        amount_json("total").alias("total_json"),
        amount("subtotal").alias("subTotal"),
        amount("tax").alias("tax"),
        F.lit("USD").alias("currency"),
        conf.alias("establishmentConfidence"),
        conf.alias("totalConfidence"),
        conf.alias("dateConfidence"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("postcode"),
        F.lit(None).cast("string").alias("url"),
        *(F.lit(None).cast("string").alias(c) for c in ("phoneNumber", "paymentMethod", "storeNumber", "cardLast4")),
        F.array().cast("array<string>").alias("taxes"),
        _converted_lines(receipt["items"]).alias("lineItems"),
    )
    is_raw = raw.isNotNull()
    return parsed.select(
        "receipt_id", "user_id", "store_id", "total_amount", "created_at",
        F.when(is_raw, F.lit("raw")).otherwise(F.lit("converted")).alias("source"),
        F.when(is_raw, raw_struct).otherwise(converted_struct).alias("R"),
    )


def unify_errors(receipts: DataFrame) -> DataFrame:
    """Completed receipts whose payload cannot be unified, with the reason."""
    p = F.col("llm_processed_data")
    return receipts.filter((F.col("status") == "completed") & ~is_json_object(p)).select(
        F.col("id").alias("receipt_id"),
        F.when(p.isNull(), F.lit("no payload stored"))
        .otherwise(F.lit("payload is not a JSON object")).alias("error"),
    )


def unify_payloads(unified: DataFrame) -> DataFrame:
    """Unified result summary per receipt: source, store, date, total JSON text, lines."""
    R = F.col("R")
    lines = R["lineItems"]
    return unified.select(
        "receipt_id", "source",
        R["establishment"].alias("establishment"),
        R["dateISO"].alias("date_iso"),
        R["total_json"].alias("total"),
        R["currency"].alias("currency"),
        R["establishmentConfidence"].try_cast("double").alias("establishment_confidence"),
        F.size(lines).cast("int").alias("line_count"),
        F.transform(lines, lambda x: F.coalesce(empty_to_null(x["descClean"]), x["desc"])).alias("line_names"),
        F.transform(lines, lambda x: x["lineTotal_json"]).alias("line_totals"),
    )


def transaction_date_text(R: Column) -> Column:
    """Date part of ``dateISO``, else the printed ``date`` (text)."""
    return F.coalesce(F.split(empty_to_null(R["dateISO"]), "T").getItem(0), R["date"])


def enhanced_frame(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    """Enhanced receipt rows with all derived columns."""
    u = unified_results(receipts)
    names = stores.select(F.col("id").alias("store_id"), F.col("name").alias("_registry_name"))
    R = F.col("R")
    store_name = F.coalesce(empty_to_null(R["establishment"]), F.col("_registry_name"))
    df = u.join(names, "store_id", "left").withColumn("store_name", store_name)
    low = F.lower(F.col("store_name"))
    T = F.coalesce(F.when(leading_number(R["total"]) != 0, leading_number(R["total"])), F.col("total_amount"), F.lit(0))
    n = F.size(R["lineItems"])
    conf = F.array_compact(
        F.array(
            R["establishmentConfidence"].try_cast("double"),
            R["totalConfidence"].try_cast("double"),
            R["dateConfidence"].try_cast("double"),
        )
    )
    df = (
        df.withColumn("chain", F.coalesce(chain_match(low, 1), F.col("store_name")))
        .withColumn("normalized_name", F.coalesce(chain_match(low, 1), F.col("store_name"), F.lit(UNKNOWN_STORE)))
        .withColumn("store_type", F.coalesce(chain_match(low, 2), F.lit("grocery")))
        .withColumn("price_range", chain_match(low, 3))
        .withColumn("T", T.cast("decimal(38,10)"))
        .withColumn("item_count", n.cast("int"))
        .withColumn("transaction_date_text", transaction_date_text(R))
        .withColumn(
            "ocr_confidence",
            F.when(F.size(conf) > 0, F.aggregate(conf, F.lit(0.0), lambda a, x: a + x) / F.size(conf)).otherwise(
                F.lit(DEFAULT_OCR_CONFIDENCE)
            ),
        )
    )
    passed = (
        F.coalesce(F.col("store_name") != "", F.lit(False)).cast("int")
        + F.coalesce(F.col("normalized_name") != "", F.lit(False)).cast("int")
        + F.coalesce(F.col("transaction_date_text") != "", F.lit(False)).cast("int")
        + (F.col("T") > 0).cast("int")
        + (F.col("item_count") > 0).cast("int")
        + F.coalesce(F.col("store_type") != "", F.lit(False)).cast("int")
    )
    df = (
        df.withColumn("grand_total_cents", cents(F.col("T")))
        .withColumn("shopping_category", F.when(F.col("T") > 50, F.lit("grocery")).otherwise(F.lit("convenience")))
        .withColumn("estimated_people", F.greatest(F.lit(1), F.floor(F.col("item_count") / 15)).cast("int"))
        .withColumn(
            "budget_category",
            F.when(F.col("T") < 25, F.lit("budget")).when(F.col("T") < 100, F.lit("moderate")).otherwise(F.lit("premium")),
        )
        .withColumn("data_completeness_score", F.floor(passed * 100 / 6 + 0.5).cast("int"))
        .withColumn(
            "ai_confidence_score",
            F.floor(
                (F.least(F.lit(95), F.col("data_completeness_score") + 10) + F.col("ocr_confidence") * 100) / 2 + 0.5
            ).cast("int"),
        )
        .withColumn("transaction_date", parse_date_text(F.col("transaction_date_text")))
    )
    return df.drop("_registry_name", "T")


def enhanced_headers(enhanced: DataFrame) -> DataFrame:
    """Published headers of enhanced receipts, with ``error``: why a receipt can't be published, else NULL.

    One value that its column can't take, in the header or in any line, holds back the whole receipt.
    """
    R = F.col("R")
    whole_cents = lambda text: F.coalesce(cents(leading_number(text)), F.lit(0))
    too_large = lambda text: out_of_range(text, cents(leading_number(text)))
    odd_line = F.exists(
        R["lineItems"],
        lambda x: too_large(x["price"]) | too_large(x["lineTotal"]) | out_of_range(x["qty"], leading_number(x["qty"]).try_cast("decimal(10,3)")),
    )
    odd = too_large(R["total"]) | too_large(R["subTotal"]) | too_large(R["tax"]) | F.exists(R["taxes"], too_large) | odd_line
    date = receipt_date_of(R)
    return enhanced.select(
        "receipt_id",
        "store_name",
        "normalized_name",
        R["city"].alias("city"),
        R["storeNumber"].alias("store_number"),
        R["phoneNumber"].alias("phone"),
        date.alias("transaction_date"),
        receipt_time_of(R).alias("transaction_time"),
        R["paymentMethod"].alias("payment_method"),
        R["cardLast4"].alias("card_last4"),
        F.coalesce(empty_to_null(R["currency"]), F.lit("USD")).alias("currency"),
        whole_cents(R["subTotal"]).alias("subtotal_cents"),
        whole_cents(R["tax"]).alias("tax_total_cents"),
        F.transform(R["taxes"], whole_cents).alias("tax_breakdown_cents"),
        *(F.lit(0).cast("long").alias(c) for c in ("fees_cents", "discounts_cents", "tips_cents")),
        "grand_total_cents",
        F.col("item_count").cast("long").alias("item_count"),
        "data_completeness_score",
        "ai_confidence_score",
        F.when(date.isNull(), "no transaction date").when(odd, "a value doesn't fit its column").alias("error"),
    )


def enhance_receipts(enhanced: DataFrame) -> DataFrame:
    return enhanced.select(
        "receipt_id", "store_name", "normalized_name", "store_type", "price_range", "grand_total_cents", "item_count",
        "shopping_category", "estimated_people", "budget_category", "data_completeness_score", "ai_confidence_score",
    )


def quality_scores(enhanced: DataFrame) -> DataFrame:
    return enhanced.select("receipt_id", "ocr_confidence", "data_completeness_score", "ai_confidence_score")


def enhanced_items(enhanced: DataFrame) -> DataFrame:
    """Every OCR line of every enhanced receipt with keyword class, nutrition label and cents."""
    lines = enhanced.select("receipt_id", F.posexplode(F.col("R")["lineItems"]).alias("line_no", "x"))
    x = F.col("x")
    name = F.coalesce(empty_to_null(x["descClean"]), x["desc"])
    qty = leading_number(x["qty"])
    price = leading_number(x["price"])
    total = leading_number(x["lineTotal"])
    return (
        lines.select(
            "receipt_id",
            F.col("line_no").cast("int").alias("line_no"),
            F.concat(F.lit("item_"), F.col("line_no").cast("string")).alias("item_id"),
            name.alias("name"),
            F.coalesce(F.when(qty != 0, qty), F.lit(1)).try_cast("decimal(10,3)").alias("quantity"),
            F.when(price != 0, cents(price)).alias("unit_price_cents"),
            F.coalesce(cents(total), F.lit(0)).cast("bigint").alias("line_total_cents"),
        )
        .withColumn("category", item_class(F.col("name")))
        .withColumn("nutrition_category", nutrition_of(F.col("category")))
    )


def resolve_enhanced_stores(enhanced: DataFrame) -> DataFrame:
    """One store per (lower-cased normalized name, city); attributes from the key's first receipt."""
    R = F.col("R")
    keyed = enhanced.select(
        F.lower("normalized_name").alias("_name_key"),
        empty_to_null(R["city"]).alias("city"),
        F.struct(F.col("created_at").alias("_t"), F.col("receipt_id").alias("_id")).alias("_o"),
        F.struct(
            "normalized_name", "chain", "store_type", "price_range",
            R["state"].alias("state"), R["postcode"].alias("zip_code"), R["url"].alias("website"),
        ).alias("attrs"),
    )
    return (
        keyed.groupBy("_name_key", "city")
        .agg(F.min_by("attrs", "_o").alias("a"), F.count(F.lit(1)).alias("receipt_count"))
        .select(
            F.col("a.normalized_name").alias("normalized_name"), "city", F.col("a.chain").alias("chain"),
            F.col("a.store_type").alias("store_type"), F.col("a.price_range").alias("price_range"),
            F.col("a.state").alias("state"), F.col("a.zip_code").alias("zip_code"), F.col("a.website").alias("website"),
            "receipt_count",
        )
    )


def merge_enhanced_stores(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Add new (name, city) keys to a stored store dimension; existing stores keep their attributes."""
    key = [F.lower(F.col("normalized_name")).alias("_k"), F.col("city").alias("_c")]
    s = stored.select("*", *key)
    f = fresh.select("*", *key)
    new = f.join(s.select("_k", "_c"), (f["_k"] == s["_k"]) & f["_c"].eqNullSafe(s["_c"]), "left_anti")
    return s.drop("_k", "_c").unionByName(new.drop("_k", "_c"))
