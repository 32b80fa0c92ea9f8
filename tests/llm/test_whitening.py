import numpy as np
import pytest

from reviewprep.llm import whitening


def test_matches_a_dense_solution(spark):
    pick = np.random.default_rng(1)
    x = np.floor(pick.standard_normal((400, 60)) * np.linspace(5, 1, 60) * 100).astype(int) + 1000
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, x array<long>").repartition(4)
    fitted = whitening.fit_whitening(rows, "x", 5)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(fitted.values, values[::-1][:5], rtol=1e-12)
    assert np.isclose(fitted.trace, values.sum())
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    out = whitening.whiten(rows, "x", fitted)
    got = np.array([r.whitened for r in out.orderBy("vec_id").collect()])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-10
    assert whitening.identity_error(out, "whitened", fitted) < 1e-10
    deviations = out.orderBy("vec_id").select(whitening.squared_deviation("x", fitted)).collect()
    assert [int(d[0]) for d in deviations] == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_directions_that_are_alike_are_followed_together(spark):
    # All 40 directions have the same variance, so any eight orthogonal ones are right.
    x = np.vstack([np.eye(40), -np.eye(40)])
    rows = spark.createDataFrame([(v.tolist(),) for v in x], "x array<double>")
    fitted = whitening.fit_whitening(rows, "x", 8)
    assert np.allclose(fitted.values, 1 / 40) and np.allclose(fitted.vectors.T @ fitted.vectors, np.eye(8))


def test_vectors_without_variance_have_no_component(spark):
    one = spark.createDataFrame([([1.0, 2.0],)], "x array<double>")
    for rows in (one, one.union(one), one.limit(0)):
        fitted = whitening.fit_whitening(rows, "x", 2)
        assert len(fitted.values) == 0 and all(r.whitened == [] for r in whitening.whiten(rows, "x", fitted).collect())
    line = spark.createDataFrame([([float(i), 2.0 * i],) for i in range(5)], "x array<double>")
    assert len(whitening.fit_whitening(line, "x", 2).values) == 1


def test_odd_vectors(spark):
    rows = [(None,), ([1.0, None],), ([1.0, float("nan")],), ([float("-inf"), 1.0],), ([1.0, 2.0],), ([],)]
    frame = spark.createDataFrame(rows, "x array<float>")
    assert [r.x for r in frame.where(whitening.finite("x")).collect()] == [[1.0, 2.0], []]
    with pytest.raises(ValueError, match="length"):
        whitening.fit_whitening(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "x array<double>"), "x", 1)
