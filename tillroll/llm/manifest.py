"""A hash tree over a table's rows: one digest for the whole, and a short proof for every row.

Rows are leaves of the tree of their group, in order; every ``fanout`` consecutive
nodes make a parent, and the roots of the groups are the leaves of a last tree.
At each level the children of a parent are spread into ``fanout`` slots by
conditional aggregates. All slots together, hashed, are the parent; without a
node's own slot, they are its siblings.

Levels are worked out some at a time: blocks of neighbouring nodes are dealt to
tasks once, and climb to one node without another shuffle. A group of any size
is thus many small blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Nodes that climb together, at most (for a fanout up to this).
BLOCK = 64
STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def _number(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds ``at``, the place of a node in its ``tree`` from 0, and ``of``, the nodes in that tree, by a sort over all tasks."""
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The place in the whole sort: the task's number in the upper bits, the row's in the lower 33.
    placed = materialize(dealt.withColumn("row", F.monotonically_increasing_id()).withColumn("task", F.shiftright("row", 33)))
    runs = placed.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = runs.select("tree", "task", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("of"))
    return placed.join(shifts, ["tree", "task"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def _climb(nodes: DataFrame, fanout: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds ``path``, the siblings before and after each ancestor, and the columns that ``crown`` gives for the roots.

    ``nodes`` have ``tree``, ``at``, ``of`` and ``digest``. ``crown`` takes the roots as such
    nodes and returns them with a ``path`` of their own and further columns.
    """
    levels = 1
    while fanout ** (levels + 1) <= BLOCK:
        levels += 1
    span = fanout**levels
    over = lambda size: F.floor(F.col("at") / F.lit(size))
    climbed = nodes.withColumn("block", over(span)).repartition("tree", "block").withColumn("top", F.col("digest"))
    for level in range(levels):
        slot, many = over(fanout**level) % fanout, F.col("of") > fanout**level
        climbed = climbed.withColumn("parent", over(fanout ** (level + 1)))
        siblings = Window.partitionBy("tree", "block", "parent")
        climbed = climbed.select("*", *(F.max(F.when(slot == i, F.col("top"))).over(siblings).alias(f"slot{i}") for i in range(fanout)))
        join = lambda held: F.concat_ws("", *(F.when(held(i), F.col(f"slot{i}")) for i in range(fanout)))
        step = F.struct(join(lambda i: slot > i).alias("before"), join(lambda i: slot < i).alias("after"))
        top = F.when(many, F.sha2(join(lambda i: F.lit(True)), 256)).otherwise(F.col("top"))
        climbed = climbed.withColumns({f"step{level}": F.when(many, step), "top": top}).drop("parent", *(f"slot{i}" for i in range(fanout)))
    tops = materialize(climbed.where(F.col("at") % span == 0).select("tree", F.col("block").alias("at"), F.ceil(F.col("of") / F.lit(span)).alias("of"), F.col("top").alias("digest")))
    tallest = tops.agg(F.max("of")).first()[0]
    above = _climb(tops, fanout, crown) if (tallest or 0) > 1 else crown(tops)
    above = above.drop("of", "digest").withColumnsRenamed({"at": "block", "path": "above"})
    own = F.filter(F.array(*(f"step{k}" for k in range(levels))), lambda s: s.isNotNull())
    return climbed.join(above, ["tree", "block"]).withColumn("path", F.concat(own, "above")).drop("block", "top", "above", *(f"step{k}" for k in range(levels)))


def prove(leaves: DataFrame, fanout: int = 2) -> DataFrame:
    """``path``, ``subroot`` and ``root`` of every leaf.

    ``leaves`` have ``tree`` (a string, not null), ``id``, ``digest`` and any other
    columns. Leaves of a tree go by id, null first, and by digest where ids repeat;
    trees by name. A tree of one leaf has that leaf as its root. No leaves, no rows.
    """
    rooted = lambda tops: tops.select("*", F.array().cast(STEPS).alias("path"), F.col("digest").alias("root"))

    def forest(subroots: DataFrame) -> DataFrame:
        named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.col("digest").alias("subroot"))
        return _climb(_number(named, "name"), fanout, rooted).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "path", "subroot", "root")

    return _climb(_number(leaves, "id", "digest"), fanout, forest).drop("at", "of")


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings on the way to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s.before, s.after)), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s.before, digest, s.after), 256))
