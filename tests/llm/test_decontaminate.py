"""Benchmark runs in texts against a direct search."""

from __future__ import annotations

import random
import re

from tillroll.llm import decontaminate as dc


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(dc.UPPER, dc.LOWER)))


def direct(text: str | None, items: list[tuple], size: int) -> tuple:
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for run in {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else ():
            for k in range(len(own) - len(run) + 1):
                if tuple(own[k : k + len(run)]) == run:
                    hit |= set(range(k, k + len(run)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_equals_a_direct_search(spark, monkeypatch):
    random.seed(2)
    some = lambda n: " ".join(random.choices(["a", "bb", "Ccc", "é1", "dd,"], k=n))
    items = [(1, some(6)), (2, some(9)), (10, "bb a"), (3, None), (4, ""), (5, "!?"), (6, some(4)), (2, some(5))]
    texts = [None, "", "...", "a", "BB--a", *(some(random.randint(0, 60)) for _ in range(150)), "x " * 4000 + "bb a"]
    docs = spark.createDataFrame([(i, t, "q") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for runs_per_scan in (100_000, 5):
        monkeypatch.setattr(dc, "RUNS_PER_SCAN", runs_per_scan)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in dc.find_benchmark(docs, benchmark, 4).collect()}
        assert got == {i: direct(t, items, 4) for i, t in enumerate(texts)}
    none = dc.find_benchmark(docs, benchmark.limit(0)).agg({"n_hit": "sum", "doc_id": "count"}).first()
    assert sorted(none) == [0, len(texts)] and dc.find_benchmark(docs.limit(0), benchmark).count() == 0


def test_runs_no_python(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    plan = dc.find_benchmark(docs, docs.withColumnRenamed("doc_id", "item_id"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
