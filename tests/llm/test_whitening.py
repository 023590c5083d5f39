"""Whitened embeddings and eigenpairs against dense linear algebra."""

from __future__ import annotations

import numpy as np
import pytest

from tabloom.llm import spectrum, whitening


def turned(values: list[float]) -> np.ndarray:
    """A symmetric matrix with the given eigenvalues."""
    q, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((len(values), len(values))))
    return (q * values) @ q.T


@pytest.mark.parametrize(
    "values",
    [[3.0], [5.0, 5.0], [2.0] * 9, [9, 9, 9, 5, 5, 1, 1, 0], [7, 1, 0, 0, 0], [1e9, 2, 1, 0.5, 0.1], [9, 8.9999, 8.9998, 8.9, 8.8999, 1], list(range(1, 81))],
)
def test_largest_eigenpairs_are_those_of_the_matrix(values):
    a = turned(sorted(values, reverse=True))
    a = (a + a.T) / 2
    count = min(4, sum(v > 0 for v in values))
    found, vectors = spectrum.largest_eigenpairs(a, count)
    assert found == pytest.approx(sorted(values, reverse=True)[:count], rel=1e-9, abs=1e-14 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-6
    assert np.abs(a @ vectors - vectors * found).max() < 1e-12 * max(values)
    assert spectrum.Spectrum(a).above(min(values) - 1) == len(values)


def table(spark, vectors):
    return spark.createDataFrame([(k, v, 1, 2) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, n int, x int").repartition(3)


def test_whitened_vectors(spark):
    pick = np.random.default_rng(2)
    vectors = (pick.standard_normal((300, 12)) * np.arange(1, 13) / 9).astype(np.float32).tolist()
    vectors += [vectors[0]] * 50 + [None, [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12, vectors[1][:5]]
    got = whitening.whitened(table(spark, vectors)).collect()
    usable = {k: v + [0.0] * (12 - len(v)) for k, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all()}
    x = {k: np.floor(256 * np.array(v)).astype(np.int64) for k, v in usable.items()}
    fit = np.unique(list(x.values()), axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = {k: (v - fit.mean(0)) @ components[:, ::-1] / np.sqrt(values[::-1]) for k, v in x.items()}
    assert len(got) == 4 * len(usable) and {r["vec_id"] for r in got} == set(usable)
    sign = {r["component"]: np.sign(r["whitened"] * want[0][r["component"] - 1]) for r in got if r["vec_id"] == 0}
    for r in got:
        k = r["component"] - 1
        assert r["whitened"] == pytest.approx(sign[k + 1] * want[r["vec_id"]][k], abs=1e-8)
        assert r["explained"] == pytest.approx(values[-1 - k] / values.sum())
        assert r["n"] == len(fit) and r["identity_error"] < 1e-9
        assert r["deviation"] == ((len(fit) * x[r["vec_id"]] - fit.sum(0)) ** 2).sum()


def test_vectors_without_variance_or_beyond_64_bits(spark):
    assert whitening.whitened(table(spark, [])).count() == 0
    assert whitening.whitened(table(spark, [None, []])).count() == 0
    assert whitening.whitened(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    one = whitening.whitened(table(spark, [[1.0, 2.0], [3.0, 2.0]])).collect()
    assert sorted((r["component"], abs(r["whitened"]), r["deviation"]) for r in one) == [(1, 1.0, 512**2)] * 2
    huge = whitening.whitened(table(spark, [[1e12, 2.0], [3.0, 2.0]])).collect()
    assert [r["deviation"] for r in huge] == [None, None] and all(abs(r["whitened"]) == pytest.approx(1) for r in huge)
