"""Whitened components against an eigendecomposition of the covariance matrix."""

import numpy as np
import pytest

from wardwatch.llm.whitening import whitened

VECTORS = "vec_id bigint, embedding array<bigint>, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else int(x) for x in v], "clash") for i, v in enumerate(vectors)], VECTORS)


def spread_vectors(n: int, spreads, offset: int, seed: int) -> np.ndarray:
    """Made-up vectors whose directions vary by ``spreads``, far from zero."""
    random = np.random.default_rng(seed)
    turn = np.linalg.qr(random.normal(size=(len(spreads), len(spreads))))[0]
    return np.floor(random.normal(size=(n, len(spreads))) * spreads @ turn).astype(int) + offset


@pytest.mark.parametrize("spreads", [[9.0, 5.0, 30.0, 2.0], [1e6, 1e4, 100.0, 3.0, 50.0]])
def test_components_match_the_covariance(spark, spreads):
    x = spread_vectors(400, spreads, 1_000_000, 1)
    x[50:250] = x[3]
    rows = whitened(table(spark, x), 3).orderBy("vec_id", "component").toPandas()
    fitted = np.unique(x, axis=0)
    n = len(fitted)
    centred = fitted - fitted.sum(axis=0) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:3], directions[:, ::-1][:, :3]
    expected = (x - fitted.sum(axis=0) / n) @ directions / np.sqrt(values)
    got = rows["whitened"].to_numpy().reshape(-1, 3)
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got * signs, expected, rtol=1e-6, atol=1e-6)
    assert np.allclose(rows["explained"][:3], values / np.trace(centred.T @ centred / n), rtol=1e-6)
    assert set(rows["n"]) == {n} and rows["identity_error"].max() < 1e-8
    plain = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, fitted.sum(axis=0))) for row in x]
    assert rows["deviation"].tolist() == [d for d in plain for _ in range(3)]


def test_constant_directions_have_no_component(spark):
    x = spread_vectors(100, [5.0, 7.0], 10, 2)
    x = np.column_stack((x, np.full(100, 3), x[:, 0]))
    rows = whitened(table(spark, x)).toPandas()
    assert sorted(set(rows["component"])) == [1, 2] and rows["identity_error"].max() < 1e-6


def test_unusable_vectors_are_left_out(spark):
    x = [*spread_vectors(20, [5.0, 7.0], 10, 3), None, [], [1, None], [1, 2, 3]]
    assert {r["vec_id"] for r in whitened(table(spark, x)).collect()} == set(range(20))
    assert whitened(table(spark, [])).collect() == []
    assert whitened(table(spark, [[1, 2], [1, 2]])).collect() == []
