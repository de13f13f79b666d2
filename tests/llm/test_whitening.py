"""Components against numpy's eigenvectors; all vectors are made up."""

import math

import numpy as np
import pytest

from revtide.llm import whitening


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(3)


def test_against_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) / 10).astype(np.float32)
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    rows += [(1000 + k, vectors[0].tolist(), 1) for k in range(200)]  # copies of one vector
    out = whitening.whiten(spark, table(spark, rows)).toPandas().sort_values(["vec_id", "component"])
    assert len(out) == 500 * 16 and set(out["n"]) == {300} and out["identity_error"].max() < 1e-9

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x - x.mean(axis=0), rowvar=False, bias=True))
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    found = out["whitened"].to_numpy().reshape(-1, 16)[:300]
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found, expected * signs, atol=1e-9)
    assert np.allclose(out["explained"].to_numpy()[:16], values[::-1][:16] / values.sum(), rtol=1e-12)
    deviation = ((300 * x.astype(object) - x.astype(object).sum(axis=0)) ** 2).sum(axis=1)
    assert out["deviation"].to_numpy().reshape(-1, 16)[:300, 0].tolist() == deviation.tolist()


def test_deviation_beyond_64_bits_is_null():
    model = whitening.Whitening(10**6, np.zeros(2, np.int64), np.eye(2), np.ones(2), np.ones(2))
    assert whitening.exact_deviation(model, np.array([[3, 4], [10**6, 10**6]])) == [25 * 10**12, None]


def test_factor_of_a_singular_matrix():
    a = np.random.default_rng(1).normal(size=(8, 3))
    factor = whitening.pivoted_cholesky(a @ a.T)
    assert factor.shape == (8, 3) and np.allclose(factor @ factor.T, a @ a.T)
    values, axes = whitening.one_sided_jacobi(factor)
    assert np.allclose(axes @ axes.T, np.eye(3)) and np.allclose(values, np.linalg.eigvalsh(a @ a.T)[::-1][:3])


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.25], 0), (2, [0.5, 0.25], 0)]])
def test_without_variance_there_is_no_row(spark, rows):
    assert whitening.whiten(spark, table(spark, rows)).count() == 0


def test_odd_rows(spark):
    bad = [None, [], [1.0, None], [math.nan, 1.0], [1.0, math.inf], [1.0, 2.0, 3.0]]
    rows = [(k, v, 0) for k, v in enumerate(bad)] + [(10, [1.0, 0.0], 0), (10, [1.0, 0.0], 0), (None, [0.0, 0.0], 0)]
    out = whitening.whiten(spark, table(spark, rows)).collect()
    assert sorted(((r["vec_id"], r["component"], round(abs(r["whitened"]), 9)) for r in out), key=str) == [(10, 1, 1.0), (10, 1, 1.0), (None, 1, 1.0)]
