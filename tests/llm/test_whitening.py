"""Whitening against an eigenvalue decomposition, on vectors made up for the tests."""

import numpy as np
import pytest

from casewise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


def _expected(vectors):
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (distinct * n - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    return n, ((x * n - sums)**2).sum(axis=1), (x * n - sums) / n @ axes[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


def test_equals_the_eigenvectors_of_the_distinct_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.7, 0.4]).astype(np.float32).tolist()
    vectors += vectors[:1] * 200  # copies don't count
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1004, [])]
    rows = [(i, v, "x", 7) for i, v in [*enumerate(vectors), *odd]]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), components=4).toPandas()
    n, deviation, white, explained = _expected(vectors)
    found = found.sort_values(["vec_id", "component"])
    assert len(found) == 4 * len(vectors) and set(found.n) == {n}
    assert found.deviation[found.component == 1].astype(int).tolist() == deviation.tolist()
    ours = found.whitened.to_numpy().reshape(-1, 4)
    sign = np.sign((ours * white[:, :4]).sum(axis=0))
    assert np.allclose(ours * sign, white[:, :4], atol=1e-10)
    assert np.allclose(found.explained[:4], explained[:4], rtol=1e-10)
    assert found.identity_error.max() < 1e-10


def test_directions_without_variance_have_no_component(spark):
    draw = np.random.default_rng(6)
    plane = draw.normal(size=(50, 2))
    rows = [(i, [a, b, 0.25, 0.5], None, None) for i, (a, b) in enumerate(plane.tolist())] + [(99, [1.0, 2.0], "other size", 1)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert set(found.component) == {1, 2} and 99 not in set(found.vec_id)
    assert found.identity_error.max() < 1e-8
    assert np.allclose(found.groupby("component").whitened.std(ddof=0), 1)


@pytest.mark.parametrize("rows", [[], [(1, None, "a", 1)], [(1, [0.5, 1.0], "a", 1), (2, [0.5, 1.0], "a", 1)]])
def test_tables_without_two_different_vectors_give_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
