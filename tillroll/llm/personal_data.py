"""Personal data in texts, by patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers; what
they find is fixed. Other numbers and names of the same look are nodes without a
label. Nodes that stand close together share a potential, and so do distant ones
that repeat the same digits or name, however they are written. Loopy message
passing then carries labels to the repeated mentions that no pattern matches, such
as a card number with dots or the name part of an address on its own.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_batches import ragged, text_slices
from tillroll.session import materialize

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can start in the middle of a run of digits only if one starts at its beginning.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may be personal data if it repeats some: numbers of seven digits or more, and words with a digit or mark inside.
NUMBER = re.compile(r"(?<![0-9])[0-9](?:[ ().:/_-]{0,2}[0-9]){6,}")
NAME = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z]++[0-9._%+-][A-Za-z0-9._%+-]*[A-Za-z0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")

#: Looks of nodes: numbers by their digits, names without and with a digit.
MOST_DIGITS, LOOKS = 20, 23
#: Nodes that begin at most so many characters apart are neighbours.
NEAR = 40
#: Before any pair is counted, so many repeated mentions are taken to agree for one that doesn't.
REPEATS_AGREE = 20
NODES = "kinds array<int>, starts array<int>, ends array<int>, looks array<int>, keys array<long>"
FIELDS = ("kinds", "starts", "ends", "looks", "keys")


def _passes_luhn(digits: str) -> bool:
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(2 * d - 9 * (d > 4) for d in own[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, each '@' looked at once."""
    low, at = 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        low = found.end() if found else at + 1
        if found:
            yield start, low
        at = text.find("@", low)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of everything that the patterns find, by kind and start."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (p.lstrip("0") for p in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = NO_DIGIT.sub("", m[0])
        if len(digits) <= 19 and _passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(NO_DIGIT.sub("", m[0])) <= 15]
    return found


def _look_and_key(value: str, is_name: bool) -> tuple[int, int]:
    """How a node looks, and what it has in common with its repetitions: its name, or its last nine digits."""
    if is_name:
        return MOST_DIGITS + 1 + any(c.isdigit() for c in value), xxhash.xxh3_64_intdigest(value.lower().strip("._%+-")) >> 1
    digits = NO_DIGIT.sub("", value)
    return min(len(digits), MOST_DIGITS), int(digits[-9:])


def text_nodes(text: str) -> list[tuple[int, int, int, int, int]]:
    """``FIELDS`` of the fixed nodes of a text, then of its nodes without a label."""
    fixed = pattern_spans(text)
    nodes = [(k, a, b, *_look_and_key(text[a:b].partition("@")[0], k == 0)) for k, a, b in fixed]
    taken: list[list[int]] = []
    for a, b in sorted((a, b) for _, a, b in fixed):
        if taken and a < taken[-1][1]:
            taken[-1][1] = max(taken[-1][1], b)
        else:
            taken.append([a, b])
    begins = [a for a, _ in taken]
    for pattern in (NUMBER, NAME):
        for m in pattern.finditer(text):
            a, b = m.span()
            before = bisect_right(begins, b - 1) - 1
            if before < 0 or taken[before][1] <= a:
                nodes.append((NONE, a, b, *_look_and_key(m[0], pattern is NAME)))
    return nodes


def find_nodes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and the nodes of every whole text, as lists of equal length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            per_text = [text_nodes(t) if t else [] for t in batch.column("text").to_pylist()]
            lengths = np.fromiter(map(len, per_text), np.int64, len(per_text))
            flat = np.array([n for nodes in per_text for n in nodes], np.int64).reshape(-1, 5)
            kinds = [pa.int32()] * 4 + [pa.int64()]
            columns = [ragged(flat[:, k].astype(t.to_pandas_dtype()), lengths, t) for k, t in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", *FIELDS])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {NODES}")


@dataclass(frozen=True)
class Graph:
    """The nodes of many texts, and the pairs that share a potential: ``near`` ones and ``repeated`` ones.

    ``twins`` has the kind of the fixed node that a node without a label repeats, else ``NONE``.
    """

    text: np.ndarray
    kinds: np.ndarray
    looks: np.ndarray
    near: np.ndarray
    repeated: np.ndarray
    twins: np.ndarray


def build_graph(batch: pa.RecordBatch) -> Graph:
    """Each repeated mention is tied to one fixed mention of its group, or to the first, so pairs grow with the nodes."""
    kinds, starts, ends, looks, keys = (batch.column(f).flatten().to_numpy(zero_copy_only=False) for f in FIELDS)
    text = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("kinds").offsets.to_numpy()))
    order = np.lexsort((starts, text))
    close = (np.diff(text[order]) == 0) & (np.diff(starts[order]) <= NEAR)
    near = np.stack([order[:-1][close], order[1:][close]])
    order = np.lexsort((starts, kinds == NONE, keys, looks > MOST_DIGITS, text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text[order]) != 0) | (np.diff(keys[order]) != 0) | (np.diff(looks[order] > MOST_DIGITS))
    head = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    first, again = head[~new], order[~new]
    # Two patterns that match at one place see one mention, not a repeated one.
    apart = (starts[again] >= ends[first]) | (starts[first] >= ends[again])
    first, again = first[apart], again[apart]
    twins = np.full(len(kinds), NONE)
    twins[again] = np.where(kinds[again] == NONE, kinds[first], NONE)
    return Graph(text, kinds, looks, near, np.stack([first, again]), twins)


@dataclass(frozen=True)
class Potentials:
    """Log weights: of a kind for each look, and of equal kinds for near and for repeated nodes.

    No kind weighs 0, but for repeated nodes as much as the strongest kind: else
    ordinary words that repeat often would talk each other into a kind.
    """

    looks: np.ndarray
    near: np.ndarray
    repeated: np.ndarray


def learn_potentials(nodes: DataFrame) -> Potentials:
    """Piecewise training on what the patterns found in all texts: each potential is the log odds of its own counts.

    Only pairs that the patterns matched on both sides tell how well repetition keeps
    the kind. A node without a label that repeats a matched one may well be personal
    data, so it counts neither for nor against a look or nearness. A look alone never
    outweighs the patterns, and no potential drives equal nodes apart. The counts are
    few, whatever the number of texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = NONE + 1
        seen = [np.zeros(LOOKS * size, np.int64), np.zeros(size * size, np.int64), np.zeros(size * size, np.int64)]
        for batch in batches:
            g = build_graph(batch)
            known = g.twins == NONE
            seen[0] += np.bincount((g.looks * size + g.kinds)[known], minlength=LOOKS * size)
            matched = (g.kinds != NONE)[g.repeated].all(0)
            for k, (a, b) in enumerate((g.near[:, known[g.near].all(0)], g.repeated[:, matched]), 1):
                seen[k] += np.bincount(g.kinds[a] * size + g.kinds[b], minlength=size * size)
        part = np.repeat(np.arange(3), [len(s) for s in seen]).astype(np.int32)
        cell = np.concatenate([np.arange(len(s)) for s in seen]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(cell), pa.array(np.concatenate(seen))], ["part", "cell", "n"])

    counted = nodes.select(*FIELDS).mapInArrow(run, "part int, cell int, n long").groupBy("part", "cell").agg(F.sum("n").alias("n")).where("n > 0").collect()
    looks, near, repeated = np.zeros((LOOKS, NONE + 1)), np.zeros((NONE + 1, NONE + 1)), np.zeros((NONE + 1, NONE + 1))
    for part, cell, n in counted:
        (looks, near, repeated)[part].flat[cell] = n

    def agreement(pairs: np.ndarray, expected: int = 1) -> np.ndarray:
        same = np.diag(pairs)[:NONE]
        other = (pairs.sum(0) + pairs.sum(1))[:NONE] - 2 * same
        return np.append(np.maximum(0, np.log((same + expected) / (other + 1))), 0)

    odds = np.log((looks + 0.5) / (looks[:, NONE:] + 0.5))
    again = agreement(repeated, REPEATS_AGREE)
    again[NONE] = again.max()
    return Potentials(np.minimum(0, odds), agreement(near), again)


def label_nodes(graph: Graph, potentials: Potentials, rounds: int = 12) -> np.ndarray:
    """The likeliest kind of every node after sum-product message passing; fixed nodes keep theirs.

    The look of a node doesn't speak against the kind of a fixed node that it repeats.
    """
    n = len(graph.kinds)
    own = potentials.looks[graph.looks].copy()
    again = np.flatnonzero(graph.twins != NONE)
    own[again, graph.twins[again]] = 0
    fixed = graph.kinds != NONE
    own[fixed] = -60
    own[fixed, graph.kinds[fixed]] = 0
    ends = np.concatenate([graph.near, graph.repeated], 1)
    weight = np.exp(np.repeat([potentials.near, potentials.repeated], [graph.near.shape[1], graph.repeated.shape[1]], 0)) - 1
    source, target, weight = np.concatenate([ends[0], ends[1]]), np.concatenate([ends[1], ends[0]]), np.concatenate([weight, weight])
    back = np.roll(np.arange(len(source)), len(source) // 2)
    told = np.zeros((len(source), NONE + 1))
    believed = own
    for _ in range(rounds):
        said = believed[source] - told[back]
        said = np.exp(said - said.max(1, keepdims=True))
        new = np.log(said.sum(1, keepdims=True) + weight * said)
        new -= new[:, NONE:]
        change = np.abs(new - told).max(initial=0)
        told = new
        believed = own + np.stack([np.bincount(target, told[:, k], n) for k in range(NONE + 1)], 1)
        if change < 1e-3:
            break
    return np.where(fixed, graph.kinds, np.where(believed.max(1) > believed[:, NONE] + 1e-9, believed.argmax(1), NONE))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Returns ``id_col`` and ``spans``: ``place`` of the kind in ``KINDS``, ``start``
    and ``end`` (characters, end exclusive), ``kind``, and ``matched``, false for
    those that only the random field found; in that order. A null or empty text has
    none. Repeated ids are kept apart; other columns are not read.
    """
    nodes = materialize(find_nodes(docs, id_col, text_col))
    potentials = learn_potentials(nodes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            graph = build_graph(batch)
            found = label_nodes(graph, potentials) if len(graph.kinds) else graph.kinds
            kept = np.flatnonzero(found != NONE)
            lengths = np.bincount(graph.text[kept], minlength=batch.num_rows)
            columns = [batch.column(f).flatten().to_numpy(zero_copy_only=False)[kept] for f in ("starts", "ends")]
            lists = [ragged(c.astype(np.int32), lengths, pa.int32()) for c in (found[kept], *columns)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *lists, ragged(graph.kinds[kept] != NONE, lengths, pa.bool_())], ["id", "place", "start", "end", "matched"])

    kind = nodes.schema["id"].dataType.simpleString()
    labelled = nodes.mapInArrow(run, f"id {kind}, place array<int>, start array<int>, end array<int>, matched array<boolean>")
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(
        F.arrays_zip("place", "start", "end", "matched"),
        lambda s: F.struct(s.place.alias("place"), s.start.alias("start"), s.end.alias("end"), F.get(names, s.place).alias("kind"), s.matched.alias("matched")),
    )
    return labelled.select(F.col("id").alias(id_col), F.array_sort(spans).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
