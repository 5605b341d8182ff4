"""Text statistics against a direct count, and rules on made-up statistics with a known answer."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tillroll.llm import quality_rules as qr


def direct(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:i] for i, x in enumerate(lines)), len(covered)


def test_counts(spark):
    random.seed(7)
    texts = [None, "", "\n\n", "a", "a a a", "a a a a", "é ß\x85x\x1cy # |", "x y z\nx y z\n x y z", "ab " * 2000]
    texts += ["".join(random.choices(["a", "b", "é", " ", "\n", "#", "A!"], k=random.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for r in docs.select("doc_id", qr.text_counts(F.col("text")).alias("c")).collect():
        assert tuple(r.c)[:5] == direct(texts[r.doc_id]), repr(texts[r.doc_id])[:90]


def sample(n: int, seed: int) -> tuple[pd.DataFrame, np.ndarray]:
    rng = np.random.default_rng(seed)
    rows = pd.DataFrame({f: rng.random(n) for f in qr.FEATURES})
    return rows, ((rows.symbol_share > 0.8) & (rows.mean_word <= 0.5) | (rows.upper_share > 0.93)).to_numpy()


def test_rules_hold_on_unseen_rows():
    rules = qr.learn_rules(*sample(4000, 1))
    rows, poor = sample(4000, 2)
    caught = np.any([qr._caught(r, rows) for r in rules], axis=0)
    assert (caught & poor).sum() > 0.9 * poor.sum() and (caught & ~poor).sum() < 0.01 * (~poor).sum()


def test_no_rule_without_a_clear_pattern():
    rows, _ = sample(1000, 3)
    assert qr.learn_rules(rows, np.random.default_rng(4).random(1000) < 0.1) == []
    assert qr.learn_rules(rows, np.zeros(1000, bool)) == [] and qr.learn_rules(rows[:0], np.zeros(0, bool)) == []


def test_expression_equals_the_rules_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, f"word{i} " * 60 if i % 4 else " ".join(f"w{i}x{k}" for k in range(60))) for i in range(80)] + [(80, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 0) for i in range(81)] + [(None, 1, 1), (3, None, 0), (500, 0, 0)], "doc_id long, quality int, toxic int")
    rules = qr.learn_from(docs, labels, least=3)
    got = docs.withColumn("counts", qr.text_counts(F.col("text"))).select("doc_id", qr.rejected_by(rules).alias("rule")).collect()
    assert {r.doc_id for r in got if r.rule} >= {i for i in range(80) if i % 4} and not {r.doc_id for r in got if r.rule} & set(range(0, 80, 4))
    assert qr.learn_from(docs.limit(0), labels) == [] and qr.learn_from(docs, labels.limit(0)) == []
