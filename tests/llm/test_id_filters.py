"""Filters let every value pass that they were made of, and few others while they are far from full."""

from __future__ import annotations

import numpy as np

from tillroll.llm.id_filters import BITS, make_filter, passes


def test_filter(spark):
    inside = np.concatenate([np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 5000), [0, 1, -1, BITS - 1, BITS, 32767, 32768, 2**63 - 1]])
    made = make_filter(spark.createDataFrame([(int(v),) for v in inside], "v long"), "v")
    assert passes(made, inside).all()
    assert passes(made, np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 100_000)).mean() < 0.002
    assert not make_filter(spark.createDataFrame([], "v long"), "v").any()
