"""Embedding whitening against NumPy over all distinct vectors at once."""

from __future__ import annotations

import numpy as np
import pytest

from tickflow.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors, weigh_copies):
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int) + 1_000_000
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    return n, ((n * x - total) ** 2).sum(axis=1), (x - total / n) @ axes[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_matches_numpy(spark, weigh_copies):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]
    vectors = np.concatenate([vectors, np.tile(vectors[7], (150, 1))])
    rows = whiten(table(spark, vectors), components=4, weigh_copies=weigh_copies).orderBy("vec_id").collect()
    n, deviation, whitened, explained = expected(vectors, weigh_copies)
    assert [r.vec_id for r in rows] == list(range(450))
    assert {r.n for r in rows} == {n} and [r.deviation for r in rows] == deviation.tolist()
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(whitened[:, :4]), atol=1e-8)
    assert np.allclose(rows[0].explained, explained[:4])
    assert rows[0].identity_error < 1e-9


def test_odd_vectors(spark):
    good = [[1, 2], [3, 1], [0, 5], [0, 5]]
    odd = [None, [], [None, 1], [float("nan"), 1], [float("inf"), 1], [1, 2, 3]]
    rows = whiten(table(spark, good + odd)).collect()
    assert sorted(r.vec_id for r in rows) == [0, 1, 2, 3]
    assert {r.n for r in rows} == {3}


def test_equal_vectors_and_empty_tables(spark):
    rows = whiten(table(spark, [[1, 2], [1, 2]])).collect()
    assert [(r.whitened, r.deviation, r.n) for r in rows] == [([], 0, 1)] * 2
    assert whiten(table(spark, [])).collect() == []
    assert whiten(table(spark, [None])).columns == whiten(table(spark, [[1.0]])).columns
