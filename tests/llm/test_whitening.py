import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.llm import queries, whitening


def covariance_of(values):
    centred = values - values.mean(axis=0)
    return centred.T @ centred / len(values)


def test_leading_eigenvectors_match_a_full_decomposition():
    random = np.random.default_rng(3)
    turn, _ = np.linalg.qr(random.standard_normal((40, 40)))
    for spectrum in (np.arange(1, 41.0), np.ones(40), 1 + 1e-9 * np.arange(40), np.repeat([7.0, 7 + 1e-13, 2, 1e-3], 10), 10.0 ** -np.arange(40)):
        a = turn @ np.diag(spectrum) @ turn.T
        a = (a + a.T) / 2
        values, vectors = whitening.leading_eigenvectors(a, 12)
        assert len(values) == min(12, (spectrum > whitening.LEAST_SHARE * a.diagonal().max()).sum())
        assert np.allclose(values, np.sort(spectrum)[::-1][: len(values)], rtol=1e-5)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
        assert np.allclose(a @ vectors.T, vectors.T * values, atol=1e-12 * spectrum.max())


def test_counts_of_eigenvalues_above_a_shift():
    random = np.random.default_rng(4)
    a = covariance_of(random.standard_normal((30, 12)))
    known = np.linalg.eigvalsh(a)
    for shift in (*((known[1:] + known[:-1]) / 2), 0.0, 100.0):
        assert whitening.eigenvalues_above(*whitening.tridiagonal(a), shift) == (known > shift).sum()


def test_components_match_plain_numbers(spark, data_dir):
    found = queries.whiten_embeddings(spark, f"{data_dir}/sf0.001").toPandas()
    rows = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").collect()
    steps = np.array([np.floor(64 * np.array(r.embedding, float)) + 1_000_000 for r in rows]).astype(object)
    n, sums = len(steps), steps.sum(axis=0)
    a = covariance_of(steps.astype(float))
    values = np.linalg.eigvalsh(a)[::-1]
    deviation = dict(zip([r.vec_id for r in rows], ((n * steps - sums) ** 2).sum(axis=1)))
    assert len(found) == 32 * n and set(found.n) == {n}
    assert all(deviation[v] == d for v, d in zip(found.vec_id, found.deviation))
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(covariance_of(wide), np.eye(32), atol=1e-9)
    assert found.identity_error.max() < 1e-9
    assert np.allclose(found.groupby("component").explained.first(), values[:32] / values.sum())


def test_odd_vectors(spark):
    vectors = [[1.0, 2.0], [3.0, -1.0], [0.0, 0.5], None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [], [1.0], [1e30, 0.0], [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, components string")
    w = whitening.fit_whitening(table)
    assert w.n == 4 and len(w.variances) == 2
    got = {r.vec_id: r.w for r in table.select("vec_id", whitening.whiten(w).alias("w")).collect()}
    assert [i for i, x in got.items() if x is not None] == [0, 1, 2, 10] and got[0] == got[10]
    assert whitening.identity_error(table, w) < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_without_variance_there_are_no_components(spark, vectors):
    table = spark.createDataFrame([(v,) for v in vectors], "embedding array<float>")
    w = whitening.fit_whitening(table)
    assert len(w.variances) == 0 and whitening.identity_error(table, w) == 0
    assert table.select(F.explode(whitening.whiten(w)["components"])).count() == 0
