import numpy as np
import pytest

from charstats.llm.whitening import fit_whitening


def whitened(spark, rows, count=3):
    vectors = spark.createDataFrame([(r,) for r in rows], "x array<bigint>").repartition(3)
    fitted = fit_whitening(vectors)
    return fitted, vectors.select("x", fitted.column("x", count).alias("w")).collect()


def test_matches_the_covariance_of_different_vectors(spark):
    random = np.random.default_rng(5)
    values = (random.normal(size=(500, 6)) @ random.normal(size=(6, 6)) * 100 + 1000).astype(int)
    fitted, rows = whitened(spark, values.tolist() + [values[0].tolist()] * 700 + [None])
    covariance = np.cov(values.T, bias=True)
    assert fitted.n == 500 and fitted.sums == values.sum(axis=0).tolist()
    np.testing.assert_allclose(fitted.covariance, covariance, rtol=1e-12, atol=1e-9)
    np.testing.assert_allclose(fitted.explained, np.linalg.eigvalsh(covariance)[::-1] / np.trace(covariance), rtol=1e-9)
    result = {tuple(r.x): r.w for r in rows if r.x is not None}
    assert [r.w for r in rows if r.x is None] == [None]
    assert len(result) == 500
    np.testing.assert_allclose(np.cov(np.array(list(result.values())).T, bias=True), np.eye(3), atol=1e-9)
    assert fitted.identity_error(3) < 1e-9


@pytest.mark.parametrize("far", [0, 2**40, -(2**50)])
def test_sums_stay_exact_far_from_zero(spark, far):
    values = [[far + 3, 7], [far + 1, 9], [far, 7], [far + 3, 7]]
    fitted, _ = whitened(spark, values)
    assert fitted.sums == [3 * far + 4, 23]
    np.testing.assert_allclose(fitted.covariance, np.cov([[3, 1, 0], [7, 9, 7]], bias=True), rtol=1e-14)


def test_vectors_that_agree_short_vectors_and_no_vectors(spark):
    fitted, rows = whitened(spark, [[1, 5], [3, 5], [3, 5]], count=2)
    assert sorted(abs(r.w[0]) for r in rows) == [1, 1, 1] and all(np.isnan(r.w[1]) for r in rows)
    fitted, _ = whitened(spark, [[1], [3, 5], []])
    assert fitted.n == 3 and fitted.sums == [4, 5]
    for rows in ([None], [[]], [[2, 2]]):
        fitted, found = whitened(spark, rows)
        assert len(found) == 1 and fitted.identity_error(3) == 0
