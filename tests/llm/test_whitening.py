"""Eigenpairs against a full decomposition, and whitened vectors against a direct computation."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm import whitening as wh


@pytest.mark.parametrize("values", [
    np.linspace(1, 30, 30), [5.0] * 12, [9.0, 9, 9, 2, 2, 2, 1], [3.0, 1e-3, 1e-9, 0, 0, 0], [1.0, 1 - 1e-7, 1 - 2e-7, 1 - 3e-7, 1 - 4e-7, 0.5], [4.0], [1e12, 1e6, 1, 1e-3, 0, 0, 0],
])
def test_components_equal_a_full_decomposition(values):
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    matrix = (turn * np.array(values)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    whole = np.linalg.eigvalsh(matrix)[::-1]
    got, vectors = wh.leading_components(matrix, 4)
    wanted = [v for v in sorted(values, reverse=True)[:4] if v > max(values) * len(values) * 1e-15]
    assert len(got) == len(wanted)
    assert np.allclose(got, whole[: len(got)], rtol=0, atol=1e-13 * whole[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * got).max() < 1e-12 * whole[0]
    for shift in (-1.0, 0.3, 2.5, 8.3):
        assert wh.eigenvalues_above(matrix, shift) == (whole > shift).sum()


def test_no_variance():
    assert len(wh.leading_components(np.zeros((3, 3)), 4)[0]) == 0
    # Pivots off the diagonal only.
    assert wh.eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def test_equals_a_direct_computation(spark):
    rng = np.random.default_rng(2)
    clean = (rng.standard_normal((400, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).round(3)
    # Copies count once; odd vectors are left out.
    vectors = clean.tolist() + clean[:50].tolist() * 3
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("-inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(9000 + i, v, 1) for i, v in enumerate(odd)] + [(None, vectors[0], 1)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int")
    got = wh.whiten(docs).collect()
    x = np.floor(np.array(vectors) * 256).astype(int)
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(once.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 4 * (len(vectors) + 1) and {r.n for r in got} == {n}
    white = (x - sums / n) @ axes / np.sqrt(values)
    table = {(r.vec_id, r.component): r for r in got}
    for c in range(4):
        mine = np.array([table[i, c + 1].whitened for i in range(len(vectors))])
        assert np.allclose(mine * np.sign(mine[0] * white[0, c]), white[:, c], atol=1e-8)
        assert table[0, c + 1].explained == pytest.approx(values[c] / values.sum())
    assert [table[i, 1].deviation for i in range(len(vectors))] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert table[None, 2].whitened == table[0, 2].whitened and max(r.identity_error for r in got) < 1e-9


def test_equal_huge_and_missing_vectors(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert wh.whiten(frame([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert wh.whiten(frame([(1, None)])).count() == wh.whiten(frame([])).count() == wh.whiten(frame([(1, [])])).count() == 0
    huge = wh.whiten(frame([(1, [1e14, 0.0]), (2, [0.0, 0.0])])).collect()
    assert [(r.component, r.deviation) for r in huge] == [(1, None)] * 2 and [abs(round(r.whitened, 9)) for r in huge] == [1, 1]
