"""Whitening against a dense eigenvalue solver, and on odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from carelake.llm import whitening


def _with_spectrum(values: list[float]) -> np.ndarray:
    q, _ = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values), len(values))))
    return (q * values) @ q.T


@pytest.mark.parametrize("values", [[3.0], [2.0, 1.0], [5.0] * 4 + [1.0] * 6, [1e6, 1.0, 1.0 - 1e-9, 1e-3], [1.0, 0.5, 0.0, 0.0], list(np.geomspace(1, 1e-4, 60))])
def test_components_match_a_dense_solver(values):
    matrix = _with_spectrum(values)
    found, axes = whitening.leading_components((matrix + matrix.T) / 2, 32)
    wanted = np.sort([v for v in values if v])[::-1][:32]
    assert np.allclose(found, wanted, rtol=0, atol=1e-12 * max(values))
    assert np.allclose(axes @ axes.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ axes.T, axes.T * found, atol=1e-11 * max(values))


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    vectors = 1e6 + rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6))
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = whitening.usable_vectors(spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, line string").repartition(5))
    model = whitening.fit(table, 4)
    found = {r.vec_id: r.whitened for r in whitening.whiten(table, model).collect()}
    assert model.n == 400 and sorted(found) == list(range(400))
    assert np.allclose(np.cov(np.array([found[i] for i in range(400)]).T, bias=True), np.eye(4), atol=1e-9)
    wanted = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    assert np.allclose(model.variances, wanted[:4]) and np.isclose(model.total_variance, wanted.sum())


def test_nothing_to_whiten(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<double>")
    same = whitening.fit(table)
    assert same.n == 2 and len(same.variances) == 0
    assert [r.whitened for r in whitening.whiten(table, same).collect()] == [[], []]
    none = whitening.usable_vectors(table.limit(0))
    assert whitening.fit(none).n == 0 and whitening.whiten(none, whitening.fit(none)).collect() == []
