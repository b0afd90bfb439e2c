"""Whitening against a plain eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from relaylog.llm import whitening

VECTORS = "vec_id long, embedding array<float>, component string"


def whole(vectors):
    return np.floor(1024 * np.array(vectors, np.float32).astype(np.float64)).astype(np.int64) + 100_000


def test_rank_one_updates_keep_the_spectrum():
    rng = np.random.default_rng(1)
    x = whole(rng.standard_normal((900, 12)) * np.geomspace(1, 1e-3, 12))
    x[:, 5] = x[:, 4]
    found = whitening.Spectrum.empty(12)
    for part in np.array_split(x, 7):
        sums = part.sum(0)
        found.add(len(part), sums, part - sums / len(part))
    centred = x - x.mean(0)
    scatter = centred.T @ centred
    assert found.n == 900 and (found.sums == x.sum(0)).all()
    assert np.abs(found.vectors.T @ found.vectors - np.eye(12)).max() < 1e-12
    assert np.abs(found.vectors * found.values @ found.vectors.T - scatter).max() < 1e-11 * scatter.max()


@pytest.mark.parametrize("parts", [1, 5])
def test_equals_a_plain_eigendecomposition(spark, parts):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 10)) * np.arange(1, 11) / 10).astype(np.float32).tolist()
    vectors += [vectors[3]] * 150
    odd = [None, [], [None] + [0.5] * 9, [math.nan] + [0.5] * 9, [math.inf] + [0.5] * 9]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(parts)).toPandas()
    x = whole(vectors)
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 8 * n and (found.n == n).all() and found.identity_error.max() < 1e-10
    for k in range(1, 9):
        one = found[found.component == k].sort_values("vec_id")
        expected = centred @ directions[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(one.whitened - expected).max(), np.abs(one.whitened + expected).max()) < 1e-9
        assert (one.deviation.to_numpy() == ((n * x - sums) ** 2).sum(1)).all()
        assert np.allclose(one.explained, values[-k] / values.sum())


def test_vectors_without_variance(spark):
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "x")] * 5, VECTORS)).count() == 0
    flat = whitening.whiten(spark.createDataFrame([(i, [1.0, float(i)], "x") for i in range(5)], VECTORS))
    assert {r.component for r in flat.collect()} == {1}
