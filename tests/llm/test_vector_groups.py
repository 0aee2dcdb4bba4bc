"""Vector groups that short neighbour lists alone would leave apart."""

from __future__ import annotations

import numpy as np

from carelake.llm import nn_descent


def _groups(spark, vectors, how=nn_descent.Descent()):
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    return {r.vec_id: (r.n_links, r.component_id) for r in nn_descent.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), how).collect()}


def test_links_between_two_tight_groups_are_found(spark):
    rng = np.random.default_rng(1)
    centres = np.zeros((2, 16))
    centres[0, 0], centres[1, :2] = 1, (0.95, (1 - 0.95**2) ** 0.5)
    # Each group alone is larger than a neighbour list.
    vectors = np.repeat(centres, 20, 0) + 0.001 * rng.standard_normal((40, 16))
    assert _groups(spark, vectors) == {i: (39, 0) for i in range(40)}


def test_small_groups_are_found_beside_a_large_one(spark):
    rng = np.random.default_rng(2)
    large = rng.standard_normal(64) + 0.01 * rng.standard_normal((400, 64))
    firsts = rng.standard_normal((100, 64))
    seconds = firsts + 0.25 * rng.standard_normal((100, 64))
    got = _groups(spark, np.concatenate([large, firsts, seconds]), nn_descent.Descent(splits=1, block=32))
    assert all(got[i] == (399, 0) for i in range(400))
    assert all(got[400 + i] == got[500 + i] == (1, 400 + i) for i in range(100))
