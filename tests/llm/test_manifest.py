"""Roots and proofs of a hash tree against one built level by level in Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import manifest as mf

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def direct_tree(leaves, fanout):
    """The root, and for every leaf its siblings in order."""
    level, paths = list(leaves), [[] for _ in leaves]
    over = list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[i : i + fanout] for i in range(0, len(level), fanout)]
        for leaf, node in enumerate(over):
            run, slot = runs[node // fanout], node % fanout
            paths[leaf] += run[:slot] + run[slot + 1 :]
        level, over = [sha("".join(r)) for r in runs], [node // fanout for node in over]
    return level[0], paths


@pytest.mark.parametrize(("fanout", "sizes"), [(2, {"": 1, "a": 2, "b": 3, "é": 200, "z": 65}), (5, {"a": 131, "b": 5, "c": 6, "d": 1, "e": 4, "f": 25}), (2, {"only": 1})])
def test_equals_a_direct_tree(spark, fanout, sizes):
    random.seed(1)
    rows = [(tree, i, sha(f"{tree}{i}")) for tree, n in sizes.items() for i in range(n)]
    random.shuffle(rows)
    got = mf.prove(spark.createDataFrame(rows, "tree string, id long, digest string"), fanout)
    got = got.select("*", mf.siblings_digest(F.col("path")).alias("proof"), mf.fold(F.col("digest"), F.col("path")).alias("folded"), mf.fold(F.lit("0"), F.col("path")).alias("forged")).collect()
    trees = {t: direct_tree([sha(f"{t}{i}") for i in range(n)], fanout) for t, n in sizes.items()}
    names = sorted(trees, key=lambda t: t.encode())
    root, upper = direct_tree([trees[t][0] for t in names], fanout)
    assert len(got) == len(rows)
    for r in got:
        siblings = trees[r.tree][1][r.id] + upper[names.index(r.tree)]
        assert (r.subroot, r.root, r.folded, r.proof) == (trees[r.tree][0], root, root, sha("".join(siblings)))
        assert r.forged != root


def test_leaves_and_odd_rows(spark):
    rows = spark.createDataFrame([(1, "é:", None), (None, "", 2)], "a long, b string, c int")
    assert [r[0] for r in rows.select(mf.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).collect()] == [sha("1:13:é:-"), sha("-0:1:2")]
    # Repeated and missing ids have a place each.
    leaves = spark.createDataFrame([("t", None, "c"), ("t", 1, "b"), ("t", 1, "b"), ("t", 1, "a")], "tree string, id long, digest string")
    assert {r.root for r in mf.prove(leaves).collect()} == {direct_tree(["c", "a", "b", "b"], 2)[0]}
    assert mf.prove(leaves.limit(0)).count() == 0
