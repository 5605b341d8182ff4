"""Whitened embeddings: principal components found by contour integration.

Spark reduces the vectors to their covariance, a matrix whose size depends on
their length alone. Its largest eigenvalues lie in an interval that inertia
counts mark off. A contour around that interval, with a shifted complex system
solved at each of its points, projects a few vectors onto the eigenvectors
inside; Rayleigh-Ritz extracts them, and their number must equal the count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Points of the quadrature on the upper half of the contour.
POINTS = 12
#: Tasks that add up the tables of all others.
MERGERS = 16
EPS = float(np.finfo(float).eps)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of a symmetric elimination."""
    a, count = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        i, j = np.unravel_index(np.argmax(np.abs(a)), a.shape)
        d = int(np.argmax(np.abs(np.diag(a))))
        if a[i, j] == 0:
            break
        if abs(a[d, d]) >= 0.64 * abs(a[i, j]):
            pivot = [d]
            count += int(a[d, d] > 0)
        else:  # A pair of one positive and one negative eigenvalue.
            pivot = [i, j]
            count += 1
        rest = np.setdiff1d(np.arange(len(a)), pivot)
        a = a[np.ix_(rest, rest)] - a[np.ix_(rest, pivot)] @ np.linalg.solve(a[np.ix_(pivot, pivot)], a[np.ix_(pivot, rest)])
        a = (a + a.T) / 2
    return count


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi * (1 - nodes) / 2)
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 4)))
    scale = np.abs(matrix).sum(axis=1).max()
    best = np.inf
    for _ in range(60):
        projected = sum(w / 2 * (radius * t * np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, basis)).real for w, t in zip(weights, turns))
        frame = np.linalg.qr(projected)[0]
        values, turn = np.linalg.eigh(frame.T @ matrix @ frame)
        basis = frame @ turn
        inside = np.flatnonzero((values > low) & (values <= high))[::-1]
        off = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
        # Rounding sets the floor; a residual near it that no longer halves is there.
        if len(inside) == count and (off <= 4 * EPS * scale or off <= 1e-12 * scale and off > best / 2):
            return values[inside], basis[:, inside]
        best = off
    raise ArithmeticError(f"{len(inside)} of {count} eigenvalues found between {low} and {high}")


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues that aren't zero but for rounding, and their eigenvectors as columns."""
    high = float(np.abs(covariance).sum(axis=1).max(initial=0)) * (1 + 1e-9)
    low = high * len(covariance) * EPS
    inside = eigenvalues_above(covariance, low) if high else 0
    count = min(count, inside)
    if not count:
        return np.zeros(0), np.zeros((len(covariance), 0))
    upper = high
    # Narrow the interval to the wanted eigenvalues; equal ones stay together.
    while inside > count and upper - low > 1e-9 * high:
        middle = (low + upper) / 2
        if (above := eigenvalues_above(covariance, middle)) >= count:
            low, inside = middle, above
        else:
            upper = middle
    values, vectors = eigenpairs_between(covariance, low, high, inside)
    return values[:count], vectors[:, :count]


def to_integers(vector: Column, scale: int = 256) -> Column:
    """Each entry times ``scale``, rounded down, as a long; null if an entry is null or not finite."""
    doubles = vector.cast("array<double>")
    odd = F.exists(doubles, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~odd, F.transform(doubles, lambda c: F.floor(c * scale).cast("long")))


def _sum_tables(vectors: DataFrame, table: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of a small table that ``table`` makes of a batch of them.

    Each task sums its own, a few tasks sum theirs, and the driver adds up those few.
    """
    def add(make: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    part = make(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))
                    total = part if total is None else total + part
            if total is not None:
                yield pa.record_batch([pa.array([total.ravel().tolist()], type=pa.list_({"long": pa.int64(), "double": pa.float64()}[kind]))], names=["cells"])

        return sums

    own = vectors.select("x").mapInArrow(add(table), f"cells array<{kind}>")
    merged = own.repartition(MERGERS).mapInArrow(add(lambda t: t.sum(axis=0)), f"cells array<{kind}>")
    return np.sum([r.cells for r in merged.collect()], axis=0)


@dataclass(frozen=True)
class Whitening:
    """What turns integer vectors into whitened ones: distinct vectors, their sums, eigenvalues, eigenvectors and total variance."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    variance: float
    identity_error: float


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Learn from each distinct ``x`` (arrays of longs of one length) once."""
    distinct = materialize(vectors.select("x").distinct())
    size = distinct.select(F.size("x")).first()
    if size is None or not size[0]:
        return Whitening(distinct.count(), np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    size = size[0]
    sums = _sum_tables(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    count, sums = int(sums[-1]), sums[:-1]
    mean = sums / count
    covariance = _sum_tables(distinct, lambda x: (x - mean).T @ (x - mean), "double").reshape(size, size) / count
    values, axes = leading_components((covariance + covariance.T) / 2, components)
    error = 0.0
    if len(values):
        whiten = axes / np.sqrt(values)
        # The measured covariance of the whitened vectors, centred on their own mean.
        ones = lambda w: np.column_stack([w, np.ones(len(w))])
        moments = _sum_tables(distinct, lambda x: ones((x - mean) @ whiten).T @ ones((x - mean) @ whiten), "double").reshape(len(values) + 1, -1) / count
        error = float(np.abs(moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) - np.eye(len(values))).max())
    return Whitening(count, sums, values, axes, float(np.trace(covariance)), error)


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector on each of the leading components, scaled to unit variance.

    Returns ``id_col``, ``component`` (from 1), ``n`` (distinct vectors), ``deviation``
    (n squared times the squared distance from the mean, exact; null beyond a long),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``. Rows without a vector, or with an entry that is null or not
    finite, are left out, and so are those of another length than most (ties: the
    longest). Repeated rows and ids give rows each. Components without variance are
    left out, so equal vectors alone give no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), to_integers(F.col(vector_col)).alias("x")).where("x IS NOT NULL")
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("x") == (usual["size"] if usual else 0))
    model = fit(rows, components)
    number, sums, size = model.count, model.sums, len(model.sums)
    axes = model.vectors / np.sqrt(model.values)
    shares = model.values / model.variance if len(model.values) else model.values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(shares)
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            far = ((x.astype(float) * number - sums) ** 2).sum(axis=1) >= 2.0**63
            deviation = ((x * number - sums) ** 2).sum(axis=1)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k)))
            yield pa.record_batch(
                [ids, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.repeat(deviation, k), mask=np.repeat(far, k)),
                 pa.array(((x - sums / number) @ axes).ravel()), pa.array(np.tile(shares, len(x)))],
                names=["id", "component", "deviation", "whitened", "explained"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(project, f"id {kind}, component int, deviation long, whitened double, explained double").select(
        F.col("id").alias(id_col), "component", F.lit(number).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(model.identity_error).alias("identity_error")
    )
