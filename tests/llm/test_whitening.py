"""Whitening against an eigendecomposition of the covariance, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from pushlens.llm.whitening import whitened

SCHEMA = "id int, v array<float>, n string, component string"


def check(spark, vectors: list[tuple], components: int) -> int:
    """Compare every column with plain numpy; the number of components found."""
    found = whitened(spark.createDataFrame([(*v, "x", "y") for v in vectors], SCHEMA), "id", "v", components).toPandas()
    sound = [(i, v) for i, v in vectors if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    width = max(len(v) for _, v in sound)
    rows = np.array([[int(np.floor(np.float32(c) * 256.0)) for c in v] + [0] * (width - len(v)) for _, v in sound])
    fitted = np.unique(rows, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    most = np.argsort(-values)[:components]
    most = most[values[most] > values.sum() * 1e-11]
    assert len(found) == len(sound) * len(most) and set(found.n) == {n}
    order = sorted(range(len(sound)), key=lambda i: (sound[i][0] is not None, sound[i][0] or 0, ((n * rows[i] - sums) ** 2).sum()))
    found = found.sort_values(["id", "deviation", "component"], na_position="first")
    assert list(found.deviation[:: 1])[:: len(most)] == [((n * rows[i] - sums) ** 2).sum() for i in order]
    got = found.whitened.to_numpy().reshape(-1, len(most))
    want = ((rows[order] - sums / n) @ axes[:, most]) / np.sqrt(values[most])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-7)
    assert np.allclose(found.explained.to_numpy().reshape(-1, len(most))[0], values[most] / values.sum())
    assert (found.identity_error < 1e-9).all()
    return len(most)


def test_equals_an_eigendecomposition(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(300, 5)) * [4, 2, 1, 0.5, 0.01]
    # The last two dimensions depend on others, one is constant, and some vectors are copies or odd.
    vectors = [[*map(float, row), 1.0, float(row[0]), float(row[1])] for row in np.floor(base * 256) / 256]
    odd = [None, [None] * 8, [float("nan")] * 8, [1.0, float("inf")], [], [0.25], [-0.0] * 8]
    rows = list(enumerate(vectors + [vectors[0]] * 90 + odd)) + [(None, vectors[1])]
    assert check(spark, rows, 4) == 4
    assert check(spark, rows, 99) < 8


def test_fewer_vectors_than_dimensions(spark):
    assert check(spark, [(1, [1.0, 0.0, 3.0]), (2, [0.0, 2.0, 3.0])], 4) == 1


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, vectors):
    assert whitened(spark.createDataFrame([(*v, "x", "y") for v in vectors], SCHEMA), "id", "v", 4).collect() == []


def test_deviation_beyond_64_bits_is_null(spark):
    rows = whitened(spark.createDataFrame([(1, [3e7], "", ""), (2, [-3e7], "", ""), (3, [0.0], "", "")], SCHEMA), "id", "v", 1).collect()
    assert {r.id: r.deviation for r in rows} == {1: None, 2: None, 3: 0}
