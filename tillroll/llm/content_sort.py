"""Exact copies of texts, found by sorting the texts themselves, with DataFrame functions only.

Spark samples splitters and deals the texts to ranges, and every task sorts its
range on disk where memory is short. Equal texts then stand side by side, so one
pass that compares each text with its neighbour, in full, finds every group.

Splitters hold the first characters of a text and a hash of the whole, not the
text: they reach Spark's driver, and texts have no bound. Copies are dealt by a
hash of their ids as well, so a group of any size is spread over many tasks;
only the largest id and the number of rows of each piece are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters of a text in a splitter.
HEAD = 24
#: Pieces that the rows of one text are dealt to.
PIECES = 256


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; a null text counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def sort_texts(docs: DataFrame) -> DataFrame:
    """Rows with ``id``, ``piece`` and ``text``, dealt to ranges of texts and sorted within each."""
    keyed = docs.select(F.substring("text", 1, HEAD).alias("head"), F.xxhash64("text").alias("hash"), "piece", "text", "id")
    return keyed.repartitionByRange("head", "hash", "piece").sortWithinPartitions("head", "hash", "piece", "text")


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of equal texts of every row.

    Returns a row for each row of ``docs``: ``id_col``, ``keep_id`` (the largest id
    of the group, whose row stays), ``group_size`` (its rows), ``kept`` and
    ``text_sha256`` of the normalised text. Null and empty texts are one group. Rows
    that repeat an id in a group count singly and share its verdict. Null ids are
    smaller than others: ``keep_id`` is null only if the whole group has none.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text")).withColumn("piece", F.pmod(F.xxhash64("id"), F.lit(PIECES)))
    # The largest id is taken of a struct: Spark then aggregates sorted rows as they come, one text at a time, not in a hash table of texts.
    runs = sort_texts(rows).groupBy("head", "hash", "piece", "text").agg(F.max(F.struct("id")).alias("last"), F.count("*").alias("rows"))
    group = Window.partitionBy("digest")
    groups = runs.select(F.sha2("text", 256).alias("digest"), "piece", "last", "rows").select(
        "digest", "piece", F.max("last").over(group)["id"].alias("keep_id"), F.sum("rows").over(group).alias("group_size")
    )
    members = rows.select("id", "piece", F.sha2("text", 256).alias("digest"))
    return members.join(groups, ["digest", "piece"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )
