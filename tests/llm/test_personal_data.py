"""Personal data: the patterns against plain regular expressions, and labels carried to repeated mentions."""

from __future__ import annotations

import random
import re

from tillroll.llm import personal_data as pd_


def direct(text: str) -> list[tuple[int, int, int]]:
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(s: str) -> bool:
        total = 0
        for i, d in enumerate(reversed(s)):
            v = int(d) * (1 + i % 2)
            total += v - 9 if v > 9 else v
        return total % 10 == 0

    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    )
    return [(k, *m.span()) for k, (p, holds) in enumerate(rules) for m in re.finditer(p, text) if holds(m[0])]


def test_patterns_equal_plain_expressions():
    random.seed(3)
    pieces = ["a.b", "@", "c-d.ef", ".", "12", "255", "300", " ", "-", "+4", "(", ")", "4111 1111 1111 1111", "é", "_", "x@y.zz", "0001.2.3.4", "\n", "７"]
    for _ in range(4000):
        text = "".join(random.choices(pieces, k=random.randint(1, 14)))
        assert pd_.pattern_spans(text) == direct(text), text


def test_long_runs_take_linear_time():
    for run in ("1" * 400_000, "a" * 400_000, "1." * 200_000, "a@" * 200_000, "+1" + "(" * 400_000):
        pd_.text_nodes(run)


def test_repeated_mentions_get_the_label(spark):
    # Made-up addresses and test card numbers, invented for this test.
    many = [(i, f"write to ann.{i}77@mail.example.org or ann.{i}77@mail.example.org, card 4111 1111 1111 1111 and 4111-1111-1111-1111", 1) for i in range(60)]
    odd = [
        (100, "card 4111 1111 1111 1111, again as 4111.1111.1111.1111; order 7000123", 1),
        (101, "order 4111.1111.1111.1112 only", 1),
        (102, None, 1),
        (103, "", None),
        (None, "é 10.0.0.7", 1),
    ]
    docs = spark.createDataFrame(many + odd, "doc_id long, text string, kinds int")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.matched) for s in r.spans] for r in pd_.find_personal_data(docs).collect()}
    assert got[100] == [("card", 5, 24, True), ("card", 35, 54, False)]
    assert got[101] == got[102] == got[103] == []
    assert got[None] == [("ip", 2, 10, True)]
    assert len(got[5]) == 4


def test_repeats_that_no_pattern_matches(spark):
    # Made-up addresses and phone numbers and a test card number, invented for this test.
    found = ["ann.{0}77@mail.example.org", "4111 1111 1111 1111", "+44 20 7946 0{0}"]
    again = ["ann.{0}77", "4111.1111.1111.1111", "020-7946-0{0}"]
    plain = "A well-known part, v2.0 of the so-called set, has the order number 70001234 and the e-book 12.345.678. " * 3
    texts = {i: [x.format(i) for x in (*found, *again)] for i in range(100, 160)}
    docs = spark.createDataFrame([(i, plain + " ; ".join(t) + ". " + plain) for i, t in texts.items()], "doc_id long, text string")
    rows = pd_.find_personal_data(docs).join(docs, "doc_id").collect()
    got = {r.doc_id: {(s.kind, r.text[s.start : s.end], s.matched) for s in r.spans} for r in rows}
    kinds = ("email", "card", "phone") * 2
    assert got == {i: {(k, x, n < 3) for n, (k, x) in enumerate(zip(kinds, t))} for i, t in texts.items()}


def test_empty_table(spark):
    assert pd_.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
