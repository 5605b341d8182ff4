"""Benchmark passages in training texts, found by word n-grams with DataFrame functions only.

A benchmark item gives every run of ``size`` words. One word of each run, the
longest, is its anchor. Texts are scanned for anchors; around each anchor the run
that would fit is read and looked up among the benchmark's runs, whole and not
by hash. Only those few runs leave the row that holds the text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Benchmark runs that one scan of the texts looks for; a larger benchmark takes more scans.
RUNS_PER_SCAN = 100_000


def words_of(text: Column) -> Column:
    """Lower-case words: letters, digits and everything beyond ASCII. None for a null text."""
    spaced = F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NO_WORD, " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def benchmark_runs(benchmark: DataFrame, size: int, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every distinct run: its words, the anchor, the words before the anchor, its length and the items that have it."""
    words = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    starts = words.select("item", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))).alias("at"))
    runs = starts.select("item", F.slice("words", F.col("at"), F.lit(size)).alias("own"))
    sizes = F.transform("own", F.length)
    ahead = (F.array_position(sizes, F.array_max(sizes)) - 1).cast("int")
    shaped = runs.select("item", F.array_join("own", " ").alias("run"), F.get("own", ahead).alias("anchor"), ahead.alias("ahead"), F.size("own").alias("length"))
    return shaped.groupBy("run", "anchor", "ahead", "length").agg(F.collect_set("item").alias("items"))


def _scan(texts: DataFrame, runs: DataFrame, size: int) -> DataFrame:
    """A row for each text and benchmark run in it, or one with nulls. ``runs`` is small enough to ship."""
    shapes = runs.groupBy("anchor").agg(F.collect_set(F.struct("ahead", "length")).alias("shapes"))
    anchors = [r.anchor for r in shapes.select("anchor").collect()]
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(anchors), i)), lambda i: i.isNotNull())
    left = lambda i: F.greatest(i - size + 1, F.lit(0))
    around = F.transform(places, lambda i: F.struct(i.alias("at"), left(i).alias("left"), F.slice("words", left(i) + 1, F.lit(2 * size - 1)).alias("near")))
    near = texts.select("id", F.size("words").alias("n_words"), F.explode_outer(around).alias("p"))
    shaped = near.withColumn("anchor", F.get("p.near", F.col("p.at") - F.col("p.left"))).join(F.broadcast(shapes), "anchor", "left")
    start = F.col("p.at") - F.col("shape.ahead")
    inside = (start >= F.col("p.left")) & (start - F.col("p.left") + F.col("shape.length") <= F.size("p.near"))
    run = F.when(inside, F.array_join(F.slice("p.near", start - F.col("p.left") + 1, F.col("shape.length")), " "))
    read = shaped.select("id", "n_words", "p", F.explode_outer("shapes").alias("shape")).select("id", "n_words", start.alias("start"), F.col("shape.length").alias("length"), run.alias("run"))
    found = read.join(F.broadcast(runs.select("run", "items")), "run", "left")
    return found.select("id", "n_words", F.when(F.col("items").isNotNull(), F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("hit"), "items")


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark words in every whole text.

    Returns ``id_col``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    benchmark run) and ``items`` (the ids, as strings and sorted so, of the items
    whose runs occur). An item of fewer than ``size`` words is one run; one without
    words is none. A null or empty text has no words. Ids in ``docs`` must be
    unique; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    runs = benchmark_runs(benchmark, size)
    scans = max(1, -(-runs.count() // RUNS_PER_SCAN))
    found = reduce(DataFrame.unionByName, [_scan(texts, runs.where(F.pmod(F.xxhash64("run"), F.lit(scans)) == k), size) for k in range(scans)])
    covered = F.aggregate(
        F.array_sort("hits"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, h: F.struct((a.n + F.greatest(h.end - F.greatest(a.upto, h.start), F.lit(0))).alias("n"), F.greatest(a.upto, h.end).alias("upto")),
        lambda a: a.n,
    )
    summed = found.groupBy("id").agg(F.max("n_words").cast("long").alias("n_words"), F.collect_set("hit").alias("hits"), F.collect_set("items").alias("items"))
    return summed.select(F.col("id").alias(id_col), "n_words", covered.cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def contaminated(least_share: int = 20) -> Column:
    """At least one word in ``least_share`` belongs to a benchmark run."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * least_share >= F.col("n_words"))
