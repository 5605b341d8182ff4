"""Product analyses against plain comparisons of all pairs, and upload outcomes on made-up files."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from tests.test_ingest import T0, landing, line, reply
from tillroll.operators import products
from tillroll.plans.uploads import settle_upload_status


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("share", [0.0, 0.2, 0.34, 0.49])
def test_similar_names_equal_a_comparison_of_all(spark, share):
    random.seed(7)
    word = lambda: "".join(random.choices("abé", k=random.randint(1, 12)))
    listed = sorted({word() for _ in range(120)} | {"a", "ab", "organic bananas 1kg"})
    read = set(listed[:20]) | {word() for _ in range(60)} | {"organic bananes 1kg", "orgnic banana 1kg", "oranic bananasx1kg", "0rganic bananas 1 kg"}
    for name in listed[:40]:
        letters = list(name)
        for _ in range(random.randint(1, 3)):
            at = random.randint(0, len(letters))
            letters[at : at + random.randint(0, 1)] = random.choices("abéc", k=random.randint(0, 1))
        read.add("".join(letters) or "b")
    frame = lambda values, column: spark.createDataFrame([(v,) for v in sorted(values)], f"{column} string")
    got = {tuple(r) for r in products.similar_names(frame(read, "name"), frame(listed, "product"), share).collect()}
    assert got == {(a, b, d) for a in read for b in listed if (d := distance(a, b)) <= share * max(len(a), len(b))}


def test_shares_of_half_a_name_are_refused(spark):
    with pytest.raises(ValueError):
        products.similar_names(None, None, 0.5)


@pytest.mark.parametrize("block", [1, 3, 200])
def test_basket_pairs(spark, block):
    baskets = {"long": list("abcdefgh"), "pair": ["z", "é"], "one": ["a"]}
    rows = [(k, i) for k, items in baskets.items() for i in items]
    got = sorted(tuple(r) for r in products.basket_pairs(spark.createDataFrame(rows, "basket string, item string"), block).collect())
    assert got == sorted(p for items in baskets.values() for p in combinations(sorted(items), 2))


def test_upload_outcomes(spark):
    as_of = dt.datetime(2025, 3, 1, 13, tzinfo=dt.timezone.utc)
    early, late = T0, T0 + dt.timedelta(minutes=59, seconds=30)
    files = [(f"{k}.jpg", early, 10, "u", f"{k}.jpg") for k in ("good", "bad", "slow", "lost", "stray")] + [("x.pdf", early, 10, "u", "x.pdf"), ("new.jpg", late, 10, "u", "new.jpg"), ("held.jpg", early, 10, "u", "held.jpg")]
    registered = [(f"{k}.jpg", k, early) for k in ("good", "bad", "slow", "lost")] + [("x.pdf", "good", early), ("held.jpg", "held", late), ("good.jpg", "bad", late)]
    done = reply([line("A", 1)], establishment="S", total=1)
    replies = landing(spark, [("good", done, 0, "a"), ("slow", done, 90, "a"), ("bad", {"status": "error", "message": "blurred"}, 0, "a")])
    events = [(1, "slow", early, "uploaded", None), (2, "slow", early + dt.timedelta(seconds=61), "done", None), (3, "good", early, "done", None)]
    got = settle_upload_status(
        spark.createDataFrame(files, "path string, modification_time timestamp, length long, user_id string, original_name string"),
        spark.createDataFrame(registered, "path string, receipt_id string, created_at timestamp"), replies,
        spark.createDataFrame(events, "event_id long, receipt_id string, ts timestamp, status string, message string"), as_of,
    )
    timeout = "Processing timeout - results not available after polling"
    assert {r.path: tuple(r)[2:] for r in got.collect()} == {
        "good.jpg": ("good", "completed", None), "bad.jpg": ("bad", "failed", "Processing failed: blurred"), "slow.jpg": ("slow", "failed", timeout),
        "lost.jpg": ("lost", "failed", timeout), "stray.jpg": (None, "failed", timeout), "x.pdf": (None, "rejected", "Only image files are allowed!"),
        "new.jpg": (None, "processing", None), "held.jpg": ("held", "processing", None),
    }
