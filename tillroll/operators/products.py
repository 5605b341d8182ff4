"""Product analyses over the lines of all completed receipts: misread names, baskets and prices.

* :func:`match_product_names` joins names by edit distance without comparing all
  pairs. If two names differ in at most ``k`` characters, then of ``k + 1`` pieces of
  the one, at least one stands unchanged in the other, near the same place. Names
  meet on such pieces only, and only those that meet are compared.
* :func:`items_bought_together` drops products that too few baskets hold before it
  forms pairs, and splits long baskets into blocks whose pairs are spread over
  tasks. Pair counts are summed before they are shuffled.
* :func:`product_price_history` reduces lines to a row per product and month first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import fold
from tillroll.operators.dimensions import build_product_catalog, catalog_lines
from tillroll.operators.enrich import unified_results

#: Products of a basket that form pairs in one go.
BLOCK = 200


def _piece(place: Column, length: Column, edits: Column) -> tuple[Column, Column]:
    """Start and length of a name's piece number ``place``, if it is cut into ``edits + 1`` even pieces."""
    short, longer = F.floor(length / (edits + 1)), length % (edits + 1)
    first_longer = edits + 1 - longer
    return place * short + F.greatest(F.lit(0), place - first_longer), short + F.when(place >= first_longer, 1).otherwise(0)


def similar_names(names: DataFrame, products: DataFrame, max_share: float) -> DataFrame:
    """All pairs of ``name`` and ``product`` with an edit distance of at most ``max_share`` of the longer one, and that ``distance``."""
    if not 0 <= max_share < 0.5:
        raise ValueError("max_share must be at least 0 and below 0.5")
    allowed = lambda length: F.floor(length * F.lit(float(max_share))).cast("int")
    reach = lambda length: F.ceil(length / F.lit(1.0 - max_share)).cast("int")
    sized = products.select("product", F.length("product").alias("length"))
    cut = sized.select("*", F.explode(F.sequence(allowed(F.col("length")), allowed(reach(F.col("length"))))).alias("edits"))
    cut = cut.select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("place"))
    start, size = _piece(F.col("place"), F.col("length"), F.col("edits"))
    index = cut.select("product", "length", "edits", "place", F.substring("product", start + 1, size).alias("piece"))

    own = names.select("name", F.length("name").alias("own"))
    lengths = F.sequence(F.greatest(F.lit(1), F.col("own") - allowed(F.col("own"))), reach(F.col("own")))
    probes = own.select("*", F.explode(lengths).alias("length")).withColumn("edits", allowed(F.greatest("own", "length")))
    probes = probes.where(F.abs(F.col("own") - F.col("length")) <= F.col("edits"))
    probes = probes.select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("place"))
    start, size = _piece(F.col("place"), F.col("length"), F.col("edits"))
    # The piece moved by no more than the edits before it, and those after it must make up for the rest.
    shift, after = F.col("own") - F.col("length"), F.col("edits") - F.col("place")
    low = F.greatest(F.lit(0), start - F.col("place"), start + shift - after)
    high = F.least(F.col("own") - size, start + F.col("place"), start + shift + after)
    starts = F.when(low <= high, F.sequence(low, high))
    probes = probes.select("name", "length", "edits", "place", F.explode(F.array_distinct(F.transform(starts, lambda s: F.substring(F.col("name"), s + 1, size)))).alias("piece"))

    met = probes.join(index, ["length", "edits", "place", "piece"]).select("name", "product", "edits").distinct()
    return met.select("name", "product", F.levenshtein("name", "product").alias("distance"), "edits").where("distance <= edits").drop("edits")


def match_product_names(receipts: DataFrame, items: DataFrame, max_share: float = 0.2) -> DataFrame:
    """Every name that OCR read, with the catalog product that it most likely is.

    ``match_confidence`` is 1 less the edit distance as a share of the longer name.
    Ties go to the more frequent product, then to the first by name.
    """
    read = unified_results(receipts).select(F.explode(F.col("R")["lineItems"]).alias("x")).select(fold(F.col("x")["desc"]).alias("raw_name"))
    names = read.where("raw_name != ''").groupBy("raw_name").agg(F.count("*").alias("line_count"))
    catalog = build_product_catalog(items, receipts).select(F.col("normalized_name").alias("product"), "purchase_frequency")
    # A name that is in the catalog needs no search.
    unknown = names.join(catalog, names.raw_name == catalog.product, "left_anti").select(F.col("raw_name").alias("name"))
    found = similar_names(unknown, catalog, max_share).join(catalog, "product")
    found = found.withColumn("confidence", 1 - F.col("distance") / F.greatest(F.length("name"), F.length("product")))
    best = found.groupBy("name").agg(F.min_by(F.struct("product", "confidence"), F.struct(-F.col("confidence"), -F.col("purchase_frequency"), "product")).alias("best"))
    exact = catalog.select(F.col("product").alias("name"), F.struct("product", F.lit(1.0).alias("confidence")).alias("best"))
    return names.join(best.unionByName(exact), names.raw_name == F.col("name"), "left").select(
        "raw_name", "line_count", F.col("best.product").alias("product"), F.col("best.confidence").alias("match_confidence")
    )


def basket_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each pair of different items of a basket, ``item_a`` before ``item_b``. ``baskets`` has each ``basket`` and ``item`` once."""
    placed = baskets.withColumn("at", F.floor((F.row_number().over(Window.partitionBy("basket").orderBy("item")) - 1) / block))
    placed = placed.withColumn("last", F.max("at").over(Window.partitionBy("basket")))
    left = placed.select("basket", F.col("item").alias("item_a"), F.col("at").alias("block_a"), F.explode(F.sequence("at", "last")).alias("block_b"))
    right = placed.select("basket", F.col("item").alias("item_b"), F.col("at").alias("block_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("at"))).alias("block_a"))
    return left.join(right, ["basket", "block_a", "block_b"]).where("item_a < item_b").select("item_a", "item_b")


def items_bought_together(receipts: DataFrame, items: DataFrame, min_receipts: int = 2) -> DataFrame:
    """Support, confidence and lift of every pair of products that at least ``min_receipts`` baskets hold together."""
    baskets = catalog_lines(items, receipts).select(F.col("receipt_id").alias("basket"), F.col("normalized_name").alias("item")).distinct()
    held = baskets.groupBy("item").agg(F.count("*").alias("n"))
    common = baskets.join(held.where(F.col("n") >= min_receipts).select("item"), "item", "left_semi")
    pairs = basket_pairs(common).groupBy("item_a", "item_b").agg(F.count("*").alias("receipts_together")).where(F.col("receipts_together") >= min_receipts)
    every = baskets.select(F.count_distinct("basket").cast("double")).scalar()
    of = lambda side: held.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_{side}"))
    both = F.col("receipts_together")
    return pairs.join(of("a"), "item_a").join(of("b"), "item_b").withColumn("every", every).select(
        "item_a", "item_b", "receipts_together",
        (both / F.col("every")).alias("support"),
        (both / F.col("n_a")).alias("confidence_a_to_b"),
        (both / F.col("n_b")).alias("confidence_b_to_a"),
        (both / F.col("every") / ((F.col("n_a") / F.col("every")) * (F.col("n_b") / F.col("every")))).alias("lift"),
    )


def product_price_history(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Mean, lowest and highest price of every product and month, and the mean's ratio to the product's month before."""
    dates = receipts.where("receipt_date IS NOT NULL").select(F.col("id").alias("receipt_id"), F.trunc("receipt_date", "month").alias("month"))
    quantity = F.coalesce(F.nullif(F.col("quantity"), F.lit(0)), F.lit(1)).cast("double")
    price = F.when(F.col("unit_price") > 0, F.col("unit_price").cast("double")).otherwise(F.col("line_total").cast("double") / quantity)
    priced = catalog_lines(items, receipts).join(dates, "receipt_id").select("normalized_name", "month", price.alias("price")).where("price > 0")
    months = priced.groupBy("normalized_name", "month").agg(
        F.count("*").alias("line_count"), F.avg("price").alias("avg_price"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )
    before = Window.partitionBy("normalized_name").orderBy("month")
    return months.withColumn("previous_month", F.lag("month").over(before)).withColumn("price_ratio", F.col("avg_price") / F.lag("avg_price").over(before))
