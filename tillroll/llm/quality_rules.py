"""Learned decision list that tells poor texts from good ones.

Statistics of labelled texts are covered rule by rule: each rule is grown on one
part of the sample by adding the threshold that gains most, pruned on the other
part, and kept only if it is nearly always right there. What a rule catches is
set aside before the next one is learned. The list becomes one ordered Spark
conditional expression, so applying it runs no Python.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_batches import raw_texts

SPACES = b" \t\n\r\x0b\f"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
CONTINUED = bytes(range(0x80, 0xC0))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper", "n_marks", "n_lines")
#: What the rules may test: shares, so that a threshold means the same for short and long texts.
FEATURES = {
    "n_words": lambda c: c("n_words").cast("double"),
    "mean_word": lambda c: _share(c("word_chars"), c("n_words")),
    "symbol_share": lambda c: _share(c("n_symbols"), c("word_chars")),
    "repeat_share": lambda c: _share(c("n_repeat_words"), c("n_words")),
    "dup_line_share": lambda c: _share(c("n_dup_lines"), c("n_lines")),
    "distinct_share": lambda c: _share(c("n_distinct_words"), c("n_words")),
    "upper_share": lambda c: _share(c("n_upper"), c("word_chars")),
    "mark_share": lambda c: _share(c("n_marks"), c("n_words")),
}


def _share(a: Column, b: Column) -> Column:
    return F.coalesce(a / F.nullif(b, F.lit(0)), F.lit(0.0))


def count_text(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of one text. Words are runs without ASCII white space."""
    words = text.split()
    size = len(text)
    without = lambda chars: size - len(text.translate(None, chars))
    characters = size - without(CONTINUED) - without(SPACES)
    seen: set[bytes] = set()
    repeated = lines = 0
    for line in text.split(b"\n"):
        if line.strip(SPACES):
            lines += 1
            repeated += line in seen
            seen.add(line)
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    covered = 0
    if len(words) > 3:
        # Number the word pairs first, so that codes of three words fit in 64 bits whatever the vocabulary.
        pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
        _, which, count = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        twice = np.concatenate([[False, False], count[which] > 1, [False, False]])
        covered = int((twice[2:] | twice[1:-1] | twice[:-2]).sum())
    return len(words), characters, without(SYMBOLS), repeated, covered, len(number), without(UPPER), without(b"!?"), lines


def text_counts(text: Column) -> Column:
    """The ``COUNTS`` of a text column as one struct; all zero for a null or empty text."""
    kind = pa.struct([(c, pa.int64()) for c in COUNTS])

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [count_text(t) for k in range(0, len(texts), 500) for t in raw_texts(texts.slice(k, 500))]
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(COUNTS), fields=list(kind))

    return counted(text)


@dataclass(frozen=True)
class Test:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Test, ...]


def _caught(rule: Sequence[Test], rows: pd.DataFrame) -> np.ndarray:
    return reduce(np.logical_and, (t.holds(rows) for t in rule), np.ones(len(rows), bool))


def _grow(rows: pd.DataFrame, poor: np.ndarray, most: int) -> Rule:
    """Add the test with the greatest gain in information until only poor texts are left."""
    rule: list[Test] = []
    inside = np.ones(len(rows), bool)
    while len(rule) < most and (~poor & inside).any() and (poor & inside).any():
        p, n = (poor & inside).sum(), (~poor & inside).sum()
        best, found = 1e-9, None
        for feature in FEATURES:
            values = rows[feature].to_numpy()[inside]
            for cut in np.unique(np.quantile(values, np.linspace(0.005, 0.995, 100))):
                for above in (True, False):
                    hit = values > cut if above else values <= cut
                    good = (~poor[inside] & hit).sum()
                    bad = hit.sum() - good
                    if bad and (gain := bad * (math.log2(bad / (bad + good)) - math.log2(p / (p + n)))) > best:
                        best, found = gain, Test(feature, above, float(cut))
        if not found:
            break
        rule.append(found)
        inside &= found.holds(rows)
    return tuple(rule)


def learn_rules(sample: pd.DataFrame, poor: np.ndarray, precision: float = 0.97, least: int = 5, most_tests: int = 4, most_rules: int = 12) -> list[Rule]:
    """An ordered list of rules, each a conjunction of thresholds that marks poor texts.

    A rule stays only if it is right for ``precision`` of what it catches in the
    whole sample and catches ``least`` texts; without such a rule the list is
    empty, and every text passes.
    """
    rules: list[Rule] = []
    grow = np.arange(len(sample)) % 3 > 0
    left = np.ones(len(sample), bool)
    while len(rules) < most_rules and (poor & left & grow).any():
        rule = _grow(sample[left & grow], poor[left & grow], most_tests)
        test, truth = sample[left & ~grow], poor[left & ~grow]

        def worth(r: Rule) -> float:
            hit = _caught(r, test)
            return (2.0 * (truth & hit).sum() + 1) / (hit.sum() + 2) if len(test) else 0.0

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())
        hit = _caught(rule, sample) & left
        if not rule or hit.sum() < least or (poor & hit).sum() < precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def features(counts: str = "counts") -> list[Column]:
    return [make(lambda c: F.col(f"{counts}.{c}")).alias(name) for name, make in FEATURES.items()]


def rejected_by(rules: Sequence[Rule], counts: str = "counts") -> Column:
    """The number of the first rule that catches a text, from 1; null where none does."""
    number = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        tests = [made > t.threshold if t.above else made <= t.threshold for t in rule for made in [FEATURES[t.feature](lambda c: F.col(f"{counts}.{c}"))]]
        number = F.when(reduce(lambda a, b: a & b, tests), k).otherwise(number)
    return number


def learn_from(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, **options) -> list[Rule]:
    """Rules learned from labelled documents.

    At most ``sample_rows`` labels are used, those whose ids have the smallest
    hashes, so the sample is even, repeatable and bounded. Labels without a
    quality, a text or a document are left out.
    """
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    counted = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("counts", text_counts(F.col("text")))
    sample = counted.select("doc_id", "quality", *features()).toPandas().sort_values(["n_words", "doc_id"], ignore_index=True)
    return learn_rules(sample, sample["quality"].to_numpy() == 0, **options)


def failed_basics(counts: str = "counts", least_words: int = 50, most_repeated: int = 50) -> Column:
    """Too short, or more than ``most_repeated`` per cent of the words stand in repeated runs of three."""
    n = F.col(f"{counts}.n_words")
    return (n < least_words) | (100 * F.col(f"{counts}.n_repeat_words") > most_repeated * n)
