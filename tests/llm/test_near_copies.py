"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from tillroll.llm import near_copies as nc


def direct(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_equals_all_pairs(spark):
    random.seed(6)
    some = lambda n: [f"w{random.randrange(5000)}" for _ in range(n)]
    texts: list[str | None] = [None, "", " \n", "a b", "A  b", "b a", "a b c d e", "ß\x85x", None]
    crowd = some(80)
    for n, changes in ((60, 3), (25, 1)):
        base = crowd if n == 60 else some(40)
        for _ in range(n):
            own = list(base)
            for _ in range(random.randint(0, changes)):
                own[random.randrange(len(own))] = random.choice(some(1))
            texts.append(" ".join(own))
    texts += [" ".join(some(30)) for _ in range(40)] + [texts[20]] * 15 + [" ".join(some(9000))] * 2
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, digest int").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nc.group_near_copies(docs).collect()}
    assert got == dict(enumerate(direct(texts)))


def test_copies_that_are_similar_to_their_original_only(spark):
    """Two originals in one crowd: half of their words are the same, and each copy has changes of its own."""
    random.seed(9)
    some = lambda n: [f"w{random.randrange(50000)}" for _ in range(n)]
    shared, texts = some(60), []
    for n in (1500, 700):
        base = shared + some(60)
        for k in range(n):
            own = list(base)
            for place in random.sample(range(3, 117, 6), 3) if k != n // 2 else ():
                own[place] = some(1)[0]
            texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in nc.group_near_copies(docs).collect()}
    assert got == {i: 0 if i < 1500 else 1500 for i in range(2200)}


def test_empty_table(spark):
    assert nc.group_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_grow_with_the_entries_and_not_with_their_square():
    region, group = np.zeros(5000, int), np.arange(5000)
    a, b = nc.pairs_in_order(region, group, 8)
    assert len({*zip(a, b)}) == sum(5000 - k for k in range(1, 9))
    # Two texts on both sides of a large group meet, and no pair lies within the group.
    group[1:-1] = 7
    assert {*zip(*nc.pairs_in_order(region, group, 8))} >= {(0, 4999), (0, 1), (4998, 4999)}
    a, b = nc.pairs_in_order(region, group, 8)
    assert len(a) < 40 and (group[a] != group[b]).all()


def test_components_are_the_same_however_few_links_a_task_holds(spark):
    random.seed(8)
    links = [(k, k + 1) for k in range(0, 120)] + [(random.randrange(200, 400), random.randrange(200, 400)) for _ in range(120)] + [(500, 500)]
    group = {i: i for pair in links for i in pair}
    for _ in links:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    random.shuffle(links)
    rows = spark.createDataFrame(links, "a long, b long").repartition(6)
    for held in (len(links), 40, 1):
        found = nc.components(rows, len(links), held).collect()
        assert len(found) == len(group) and {r.id: r.component for r in found} == group


def test_hubs_lead_to_the_first_place_in_few_steps():
    region = np.repeat([3, 4, 5], [1, 9000, 20])
    hub = dict(zip(*reversed(nc.hubs_in_order(region))))
    assert set(range(len(region))) - set(hub) == {0, 1, 9001}
    assert all(region[a] == region[b] and a < b for b, a in hub.items())
    assert max(np.bincount(list(hub.values()))) <= 60
    for place in (9000, 9020):
        steps = 0
        while place in hub:
            place, steps = hub[place], steps + 1
        assert place in (1, 9001) and steps <= 4
    assert min(nc.hubs_in_order(region, 50)[1]) == 50


def test_similar_sets_pass_the_sketch(spark):
    assert nc.least_agreement(100) == 96 and 45 < nc.least_agreement(75) < 60


def test_sketches_leave_out_pairs_that_are_not_similar_enough(spark):
    """Texts of 150 words with up to 29 of them changed; each change alters five shingles."""
    random.seed(4)
    some = lambda n: [f"w{random.randrange(50000)}" for _ in range(n)]
    base, texts = some(150), []
    for k in range(400):
        own = list(base)
        for place in random.sample(range(2, 148, 5), k % 30 if k else 0):
            own[place] = some(1)[0]
        texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sketch = np.array([np.frombuffer(r.sketch, np.uint8) for r in nc.signatures(docs, "doc_id", "text").orderBy("id").collect()])
    agree, near = nc.compared(np.repeat(sketch[:1], len(sketch), 0), sketch, 75)
    sets = [{*nc.shingles(t.encode(), nc.WordHashes()).tolist()} for t in texts]
    alike = np.array([len(sets[0] & s) / len(sets[0] | s) for s in sets])
    assert agree[0] == 96 and near[alike >= 0.75].all() and not near[alike < 0.6].any()
    assert (alike >= 0.75).sum() > 60 and ((alike > 0.4) & (alike < 0.6)).sum() > 50


def test_few_pairs_beside_a_large_group(spark, monkeypatch):
    """Half of the texts are copies of one text with a change each, the others are changed too much to be linked with it."""
    random.seed(5)
    some = lambda n: [f"w{random.randrange(50000)}" for _ in range(n)]
    base, texts, made = some(150), [], []
    for k in range(800):
        own = list(base)
        for place in random.sample(range(2, 148, 5), 1 if k < 400 else 8):
            own[place] = some(1)[0]
        texts.append(" ".join(own))
    linked = nc.linked
    monkeypatch.setattr(nc, "linked", lambda pairs, *more: made.append(pairs.count()) or linked(pairs, *more))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in nc.group_near_copies(docs).collect()}
    assert got == {i: 0 if i < 400 else i for i in range(800)}
    assert sum(made) < 5 * len(texts)
