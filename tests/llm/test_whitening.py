import numpy as np
import pytest

from shoplayer.llm import whitening


def matrices():
    rng = np.random.default_rng(2)
    square = rng.standard_normal((40, 40))
    turned = np.linalg.qr(square)[0]
    return {
        "random": square,
        "graded": turned * np.logspace(0, -12, 40) @ np.linalg.qr(rng.standard_normal((40, 40)))[0],
        "equal values": turned * 3.0,
        "two groups of equal values": turned * np.repeat([5.0, 2.0], 20) @ np.linalg.qr(rng.standard_normal((40, 40)))[0],
        "nearly equal values": turned * (1 + 1e-9 * np.arange(40)) @ np.linalg.qr(rng.standard_normal((40, 40)))[0],
        "low rank": square[:, :5] @ rng.standard_normal((5, 40)),
        "diagonal": np.diag(np.arange(40.0)),
        "zero": np.zeros((40, 40)),
        "single": np.array([[2.0]]),
    }


@pytest.mark.parametrize("name", matrices())
def test_directions_match_a_plain_decomposition(name):
    matrix = matrices()[name]
    values, vectors = whitening.singular_directions(matrix)
    want = np.linalg.svd(matrix)[1] ** 2
    assert values == pytest.approx(want, rel=1e-9, abs=1e-13 * (want[0] or 1))
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-9
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * values).max() <= 1e-10 * (want[0] or 1)


def test_small_singular_values_are_accurate_relative_to_themselves():
    """Of this bidiagonal matrix the smallest value is known: the determinant over the others."""
    diagonal, above = np.logspace(0, -9, 10), np.logspace(0, -9, 10)[:-1]
    values = whitening.squared_singular_values(diagonal, above)
    assert np.prod(values) == pytest.approx(np.prod(diagonal ** 2), rel=1e-12)


@pytest.mark.parametrize("fan_bytes", [1 << 26, 1])
def test_whitened_vectors_are_uncorrelated(spark, monkeypatch, fan_bytes):
    monkeypatch.setattr(whitening, "JOINED_BYTES", fan_bytes)
    rng = np.random.default_rng(3)
    own = (rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12)) * 50 + 1e6).astype(int)
    rows = np.vstack([own, np.repeat(own[:1], 300, axis=0)])
    table = spark.createDataFrame([(k, v.tolist(), "x") for k, v in enumerate(rows)], "vec_id long, v array<long>, whitened string").repartition(5)
    model = whitening.fit(table, "v")
    distinct = np.unique(own, axis=0)
    assert model.n == len(distinct) and model.sums.tolist() == distinct.sum(axis=0).tolist()
    centred = distinct - distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(distinct))
    assert model.variances == pytest.approx(values[::-1], rel=1e-9) and model.total_variance == pytest.approx(values.sum())
    assert np.abs(np.abs(model.directions.T @ vectors[:, ::-1]) - np.eye(12)).max() < 1e-7
    first = whitening.leading(model, 5)
    assert whitening.identity_error(table, first, "v") < 1e-9
    found = {r.vec_id: r.whitened for r in whitening.whiten(table, first, "v").collect()}
    assert np.array([found[k] for k in range(len(rows))]) == pytest.approx(first.scores(rows), abs=1e-12)
    assert np.cov(first.scores(distinct), rowvar=False, bias=True) == pytest.approx(np.eye(5), abs=1e-9)


def test_few_vectors_and_none(spark):
    table = lambda rows: spark.createDataFrame([(k, v) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
    assert whitening.fit(table([])) is None
    alone = whitening.fit(table([[1.0, 2.0, 4.0]] * 3))
    assert alone.n == 1 and not alone.variances.any() and whitening.identity_error(table([[1.0, 2.0, 4.0]]), alone) is None
    assert whitening.whiten(table([[1.0, 2.0, 4.0]]), alone).first().whitened == [None] * 3
    two = whitening.fit(table([[1.0, 2.0, 4.0], [1.0, 4.0, 4.0]]))
    assert (two.variances > 0).sum() == 1 and two.variances[0] == pytest.approx(1.0)
    assert whitening.whiten(table([[1.0, 2.0, 4.0]]), two).first().whitened == [pytest.approx(abs(1), abs=3), None, None]
