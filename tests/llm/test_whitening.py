"""Whitening against a direct calculation."""

import math

import numpy as np

from tickcast.llm import whitening
from tickcast.llm.whitening import identity_error, whiten


def _directly(x: np.ndarray, components: int) -> np.ndarray:
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    return (centred @ directions / np.sqrt(values))[:, ::-1][:, :components]


def test_whitened_components(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(4)
    x = 1e5 + rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    x[7] = x[8]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)]
    # Rows without a usable vector.
    rows += [(900, None, "b"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "b"), (902, [math.nan] * 6, "b"),
             (903, [math.inf] * 6, "b"), (904, [1.0, 2.0], "b"), (905, [], "b")]
    vectors = spark.createDataFrame(rows, "row int, vector array<double>, whitened string")
    monkeypatch.setattr(whitening, "BLOCK_CELLS", 6 * 40)  # many blocks, several a task
    got = whiten(vectors.repartition(5), "vector", str(tmp_path / "a"), components=4)
    assert got.count == 300 and got.rows.columns == ["row", "vector", "whitened"]
    found = np.array([r.whitened for r in got.rows.orderBy("row").collect()])
    want = _directly(x, 4)
    signs = np.sign((found * want).sum(axis=0))
    np.testing.assert_allclose(found * signs, want, atol=1e-7)
    assert identity_error(got) < 1e-8
    np.testing.assert_allclose(got.total_variance, x.var(axis=0).sum())


def test_more_components_than_dimensions_and_equal_vectors(spark, tmp_path):
    two = spark.createDataFrame([([1, 5],), ([2, 5],), ([3, 5],)], "v array<bigint>")
    got = whiten(two, "v", str(tmp_path / "a"))
    assert got.sums == [6, 15] and got.variances[1] == 0
    assert sorted(abs(r.whitened[0]) for r in got.rows.collect()) == [0, 1.5 ** 0.5, 1.5 ** 0.5]
    same = whiten(two.selectExpr("array(4D, 4D) AS v"), "v", str(tmp_path / "b"))
    assert [r.whitened for r in same.rows.collect()] == [[0, 0]] * 3
    assert identity_error(same) == 0


def test_no_vectors(spark, tmp_path):
    got = whiten(spark.createDataFrame([(None,)], "v array<float>"), "v", str(tmp_path / "a"))
    assert got.rows.collect() == [] and got.count == 0
