import numpy as np
import pytest

from webtally.llm import whitening


def vectors_of(spark, rows):
    return spark.createDataFrame([(i, None if x is None else [v if v is None else int(v) for v in x])
                                  for i, x in enumerate(rows)], "vec_id bigint, x array<bigint>")


def plain(rows):
    """Distinct vectors, their mean, and eigenvalues and eigenvectors by falling eigenvalue."""
    x = np.unique(np.array(rows, np.int64), axis=0)
    off = x - x.mean(0)
    values, axes = np.linalg.eigh(off.T @ off / len(x))
    return x, values[::-1], axes[:, ::-1].T


def test_same_as_eigh_with_repeated_rows_and_a_large_offset(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(500, 9)) @ rng.normal(size=(9, 9)) * 64) + 1_000_000
    x = np.vstack([x, np.repeat(x[:1], 200, 0)])
    rows = [*x, None, [None] * 9, [5] * 4]  # the last three take no part
    rows[-2] = None
    vectors = vectors_of(spark, rows)
    model = whitening.fit(vectors, 5)
    distinct, values, axes = plain(x)
    assert model.n == len(distinct) and model.sums == distinct.sum(0).tolist()
    np.testing.assert_allclose(model.variances, values[:5], rtol=1e-10)
    np.testing.assert_allclose(model.total_variance, values.sum(), rtol=1e-10)
    np.testing.assert_allclose(np.abs((model.axes * axes[:5]).sum(1)), 1, atol=1e-12)
    assert model.identity_error < 1e-9
    got = whitening.transform(vectors, model).orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == list(range(len(x)))
    want = (x - distinct.mean(0)) @ (model.axes / np.sqrt(values[:5])[:, None]).T
    np.testing.assert_allclose([r.whitened for r in got], want, atol=1e-6)
    n, sums = len(distinct), distinct.sum(0).tolist()
    assert [r.deviation for r in got] == [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]


def test_factorisation_of_matrices_of_any_rank():
    rng = np.random.default_rng(2)
    for d, rank in ((1, 1), (2, 2), (7, 7), (40, 13), (64, 64), (5, 0)):
        half = rng.normal(size=(d, rank)) * np.logspace(0, -5, rank) if rank else np.zeros((d, 0))
        v = half @ half.T
        factor = whitening.pivoted_cholesky(v)
        assert factor.shape == (d, rank)
        np.testing.assert_allclose(factor @ factor.T, v, atol=1e-14 * max(np.abs(v).max(initial=0), 1) * d)
        values, axes = whitening.jacobi(factor)
        np.testing.assert_allclose(axes.T @ axes, np.eye(rank), atol=1e-12)
        np.testing.assert_allclose((axes * values) @ axes.T, v, atol=1e-13 * d)


@pytest.mark.parametrize("rows, components", [([], None), ([None], None), ([[7, 8]] * 3, 0), ([[1, 2], [3, 4], [3, 4]], 1)])
def test_few_vectors(spark, rows, components):
    vectors = vectors_of(spark, rows)
    model = whitening.fit(vectors)
    assert (model and len(model.variances)) == components
    out = whitening.transform(vectors, model).collect()
    assert len(out) == sum(r is not None for r in rows)
    assert all(len(r.whitened) == components for r in out)


def test_deviation_is_null_beyond_64_bits(spark):
    vectors = vectors_of(spark, [[0], [1 << 39], [1 << 39]])
    out = whitening.transform(vectors, whitening.fit(vectors)).collect()
    assert [r.deviation for r in out] == [None, None, None]


def test_to_integers(spark):
    nan, inf = float("nan"), float("inf")
    rows = [[0.5, -0.01], None, [1.0, None], [nan, 0.0], [inf, 0.0], [1e30, 0.0], []]
    df = spark.createDataFrame([(r,) for r in rows], "v array<float>")
    got = [r[0] for r in df.select(whitening.to_integers("v", 64, 1000)).collect()]
    assert got == [[1032, 999], None, None, None, None, None, []]
