"""License spans against a direct search for the longest template runs."""

from __future__ import annotations

import random

from tillroll.llm import license_matches as lm


def longest_run_ending(words: list[int], end: int, templates: list[list[int]]) -> int:
    best = 0
    for t in templates:
        for j in range(1, len(t) + 1):
            k = 0
            while k < min(j, end) and t[j - 1 - k] == words[end - 1 - k]:
                k += 1
            best = max(best, k)
    return best


def test_matching_statistics_equal_a_direct_search():
    random.seed(5)
    for _ in range(60):
        templates = [[random.randrange(4) for _ in range(random.randint(1, 12))] for _ in range(3)]
        automaton = lm.SuffixAutomaton()
        for i, t in enumerate(templates):
            automaton.add(t, i)
        automaton.finish()
        words = [random.randrange(5) for _ in range(40)]
        want = [longest_run_ending(words, e, templates) for e in range(1, 41)]
        maximal = {(e - n, e) for e, n in enumerate(want, 1) if n and (e == 40 or want[e] <= n)}
        got = list(automaton.longest_runs(words))
        assert {(a, b) for a, b, _ in got} == maximal
        for a, b, state in got:
            own = {i for i, t in enumerate(templates) if any(t[k : k + b - a] == words[a:b] for k in range(len(t)))}
            assert automaton.owners[state] == own


def test_phrases_and_reworded_notices(spark):
    texts = [
        None, "", "no words of interest here", "Released under the MIT\n * License.", "under the MIT license under the mit license",
        "licensed CC-BY-NC, x", "Apache License, Version 2.0", "it is licensed under the GNU General (GPL) Public License, version 3", "the terms of the license of this file",
        "über " * 5000 + "cc by nc",
    ]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in lm.find_licenses(docs).collect()}
    assert len(got) == len(texts)
    assert [(p.start, p.label) for p in got[4].phrases] == [(0, "mit"), (4, "mit")]
    assert got[9].n_words == 5003 and got[9].phrases[0].start == 5000
    assert [{s.label for s in got[i].spans} for i in (0, 1, 2, 3, 7, 8)] == [set(), set(), set(), {"mit"}, {"gpl-3"}, set()]
    assert lm.find_licenses(docs.limit(0)).count() == 0


def test_siblings_are_told_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    commons = "This work is licensed under a Creative Commons {} License."
    want = {
        gnu.format("General", "2"): "gpl-2",
        gnu.format("General", "3"): "gpl-3",
        gnu.format("Lesser General", "2.1"): "lgpl-2.1",
        gnu.format("Lesser General", "3"): "lgpl-3",
        gnu.format("Affero General", "3"): "agpl-3",
        "This work is licensed under the GNU General Public License v2.0": "gpl-2",
        commons.format("Attribution 4.0 International"): "cc-by",
        commons.format("Attribution-ShareAlike 4.0 International"): "cc-by-sa",
        commons.format("Attribution-NonCommercial 4.0 International"): "cc-by-nc",
        commons.format("Attribution-NonCommercial-ShareAlike 4.0 International"): "cc-by-nc-sa",
        commons.format("Attribution-NonCommercial-NoDerivs 3.0 Unported"): "cc-by-nc-nd",
        "Licensed under CC BY-SA 4.0.": "cc-by-sa",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
    }
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    got = {r.doc_id: {s.label for s in r.spans} for r in lm.find_licenses(docs).collect()}
    assert got == {i: {label} for i, label in enumerate(want.values())}
