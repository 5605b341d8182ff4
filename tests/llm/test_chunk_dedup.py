"""Shared passages: planted ones are found and cut, other texts are left alone."""

from __future__ import annotations

import random

import numpy as np

from tillroll.llm import chunk_dedup as cd


def test_chunks_cover_the_text_and_resist_shifts():
    random.seed(1)
    gear = cd.gear_table()
    text = " ".join(str(random.randrange(10**6)) for _ in range(3000)).encode()
    ends = cd.chunk_ends(text, gear)
    assert ends[-1] == len(text) and (np.diff(ends) > 0).all() and np.diff(ends, prepend=0).max() <= cd.MOST_BYTES + 3
    shifted = cd.chunk_ends(b"inserted words " + text, gear) - 15
    assert len(np.intersect1d(ends, shifted)) > 0.98 * len(ends)
    assert len(cd.chunk_ends(b"", gear)) == 0
    assert cd.chunk_ends(b"a" * 1000, gear)[-1] == 1000
    for odd in ("é" * 999, "字" * 999, "🙂" * 999):
        raw, at = odd.encode(), 0
        for end in cd.chunk_ends(raw, gear).tolist():
            raw[at:end].decode()
            at = end


def test_finds_planted_passages(spark):
    random.seed(2)
    some = lambda n: " ".join(f"w{random.randrange(10**6)}" for _ in range(n))
    passages = [some(60) for _ in range(10)]
    texts: list[str | None] = [some(150) for _ in range(60)]
    planted = set()
    for k, passage in enumerate(passages):
        for i in (k, k + 20, k + 40):
            texts[i] = f"{some(30)} é {passage} {texts[i]}"
            planted.add(i)
    texts += [None, "", " ", "short line", "short line", ("own line again and again\n" * 40)]
    docs = spark.createDataFrame([*((i, t, 7) for i, t in enumerate(texts)), (None, passages[0], 7)], "doc_id long, text string, digest int")
    got = {r.doc_id: r for r in cd.repeated_passages(docs).collect()}
    assert set(got) == planted
    for k, passage in enumerate(passages):
        assert not got[k].cuts
        for i in (k + 20, k + 40):
            left = cd.cut_spans(texts[i].encode(), got[i].cuts).split()
            kept = [w for w in passage.encode().split() if w in left]
            assert len(kept) < 40 and texts[i].encode().split()[-150:] == left[-150:]


def test_finds_passages_without_spaces(spark):
    random.seed(3)
    scripts = ((0x4E00, 0x9FA0), (0x3041, 0x3097), (0x0E01, 0x0E2F))
    some = lambda script, n: "".join(chr(random.randrange(*script)) for _ in range(n))
    texts, planted = [], set()
    for script in scripts:
        passage = some(script, 120)
        for k in range(12):
            if k % 4 == 0:
                planted.add(len(texts))
            texts.append(some(script, 200) + (passage if k % 4 == 0 else "") + some(script, 200))
    # Korean has spaces: a shared run of few words is too short.
    texts += [f"{some((0xAC00, 0xD7A3), 90)} {some((0xAC00, 0xD7A3), 90)}"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in cd.repeated_passages(docs).collect()}
    assert set(got) == planted
    for i in planted:
        assert bool(got[i].cuts) == (i % 12 > 0)
        assert len(cd.cut_spans(texts[i].encode(), got[i].cuts).decode()) <= (520 if i % 12 == 0 else 460)


def test_empty_table(spark):
    assert cd.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
