"""Groups of equal texts against a plain grouping in Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tillroll.llm import content_sort as cs

A_TO_Z = str.maketrans(cs.UPPER, cs.LOWER)


def direct(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate(A_TO_Z)].append(i)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=repr)


def test_equals_plain_grouping(spark):
    random.seed(3)
    words = ["Same", "same", "É", "é", " ", "\n", "x", ""]
    rows = [(i, "".join(random.choices(words, k=random.randint(0, 4)))) for i in range(1500)]
    # A text without a bound, texts that differ after it only, ties, repeated rows and missing values.
    long = "Long Text " * 20_000
    rows += [(5000, long), (5001, long.upper()), (5002, long + "."), (5003, None), (5003, None), (7, "x"), (7, "x"), (None, "x"), (None, "alone"), (None, None)]
    docs = spark.createDataFrame([(i, t, "h", 1, 2) for i, t in rows], "doc_id long, text string, head string, piece int, digest int")
    got = sorted((tuple(r) for r in cs.group_copies(docs).collect()), key=repr)
    assert got == direct(rows)


def test_one_text_only_and_none(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'Copy', 'copy') AS text")
    got = cs.group_copies(docs)
    assert [tuple(r) for r in got.select("keep_id", "group_size").distinct().collect()] == [(2999, 3000)]
    assert got.where("kept").count() == 1 and got.count() == 3000
    assert cs.group_copies(docs.limit(0)).count() == 0


def test_texts_are_sorted_once_and_without_python(spark):
    plan = cs.group_copies(spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1 and "Python" not in plan and "Arrow" not in plan
    grouped = [line for line in plan.splitlines() if "SortAggregate" in line]
    assert grouped and "ObjectHashAggregate" not in plan
