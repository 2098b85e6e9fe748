"""Whitened embeddings against a direct eigenvalue decomposition.  All vectors are made up for the tests."""

import math

import numpy as np

from webtrail.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, vector, "clash", 1) for i, vector in enumerate(vectors)], SCHEMA)


def direct(vectors, components):
    x = np.floor(256 * np.array(vectors, np.float32).astype(float))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    deviation = ((len(fit) * x - fit.sum(0)) ** 2).sum(1)
    return len(fit), deviation, (x - fit.mean(0)) @ axes[:, :components] / np.sqrt(values[:components]), values[:components] / values.sum()


def test_whitening_equals_a_direct_decomposition(spark):
    random = np.random.default_rng(1)
    vectors = (random.standard_normal((400, 48)) * np.linspace(1, 3, 48) + 5).astype(np.float32).tolist()
    vectors += vectors[:1] * 300
    odd = [None, [], [1.0] * 47, [1.0] * 47 + [None], [math.nan] * 48, [math.inf] + [0.0] * 47, [3e38] * 48]
    rows = sorted(whiten(spark, table(spark, vectors + odd)).collect())
    count, deviation, expected, explained = direct(vectors, 4)
    assert [row.vec_id for row in rows] == [i for i in range(len(vectors)) for _ in range(4)]
    assert {row.n for row in rows} == {count} and [row.deviation for row in rows[::4]] == deviation.tolist()
    got = np.array([row.whitened for row in rows]).reshape(-1, 4)
    got *= np.sign((got * expected).sum(0))
    assert np.abs(got - expected).max() < 1e-8
    assert np.allclose([row.explained for row in rows[:4]], explained, rtol=1e-9)
    assert max(row.identity_error for row in rows) < 1e-9


def test_fewer_components_than_asked_for(spark):
    line = whiten(spark, table(spark, [[float(i), 2.0 * i, 0.0] for i in range(5)])).collect()
    assert [row.component for row in line] == [1] * 5 and math.isclose(line[0].explained, 1)
    for vectors in ([], [None], [[]], [[1.0, 2.0]] * 3):
        assert whiten(spark, table(spark, vectors)).collect() == []


def test_sums_beyond_64_bits_have_no_deviation(spark):
    far = 2.0**44
    rows = whiten(spark, table(spark, [[far, 0.0], [-far, 0.0], [0.0, 1.0]]), components=1).collect()
    assert [row.deviation for row in rows] == [None, None, (3 * 256 - 256) ** 2]


def test_filter_converges_for_flat_steep_and_repeated_spectra():
    random = np.random.default_rng(2)
    axes = np.linalg.qr(random.standard_normal((120, 120)))[0]
    for spectrum in (np.linspace(1, 1.2, 120), 10.0 ** -np.arange(120), np.repeat([5.0, 1.0], 60), np.append(np.ones(2), np.zeros(118))):
        matrix = (axes * spectrum) @ axes.T
        values, vectors = leading_eigenpairs(lambda block: matrix @ block, 120, 4)
        assert np.allclose(values, np.sort(spectrum)[::-1][:4], atol=1e-10)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-10
