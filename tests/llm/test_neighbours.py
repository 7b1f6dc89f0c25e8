"""Nearest neighbours against comparing all pairs, on vectors that the tests make up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from floodmesh.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>"


def all_pairs(rows, every, k):
    """{query: [(id, score), ...]} with products added up coordinate by coordinate."""
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(float)
    result = {}
    for i, v in zip(ids, x, strict=True):
        if i % every == 0:
            scores = np.zeros(len(ids))
            for d, c in enumerate(v):
                scores += c * x[:, d]
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            result[int(i)] = [(int(ids[j]), float(scores[j])) for j in best]
    return result


def found(spark, rows, every=20, k=20, schema=SCHEMA, **options):
    df = spark.createDataFrame(rows, schema).repartition(4)
    result = {}
    for r in neighbours.nearest(df, F.col("vec_id") % every == 0, k, **options).orderBy("query_id", "rank").collect():
        result.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(result[r.query_id])
    return result


def made_up_vectors(n, size=24, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, size)) + 0.5 * rng.normal(size=(6, size))[rng.integers(0, 6, n)]
    x[n // 2 : n // 2 + n // 4] = x[0]  # a quarter of all rows are copies of one vector
    return [(i, v.tolist()) for i, v in enumerate((x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32))]


def test_full_recall_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE_QUERIES", 10_000)
    rows = made_up_vectors(1500)
    assert found(spark, rows, recall=1.0) == all_pairs(rows, 20, 20)


@pytest.mark.parametrize("tables", [1, 3])
def test_recall_is_kept(spark, tables):
    rows = made_up_vectors(3000, 40, seed=2)
    got, want = found(spark, rows, tables=tables), all_pairs(rows, 20, 20)
    assert set(got) == set(want) and all(len(v) == 20 for v in got.values())
    hits = sum(len(dict(want[q]).keys() & dict(got[q]).keys()) for q in want)
    assert hits >= 0.9 * 20 * len(want)


def test_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0, 2.0]), (20, [0.0, 1.0, 1.0]), (3, [1.0, 1.0, 1.0]), (3, [1.0, 1.0, 1.0]), (4, [2.0, 0.0, 0.0])]
    odd = [(40, None), (None, [1.0, 1.0, 1.0]), (5, [0.0] * 3), (6, [1.0, None, 1.0]), (7, [nan, 1.0, 1.0]), (60, [inf, 1.0, 1.0]), (80, [1.0]), (9, [])]
    want = {0: [(3, 3.0), (4, 2.0), (20, 2.0)], 20: [(0, 2.0), (3, 2.0), (4, 0.0)]}
    schema = SCHEMA + ", id string, vector int, cell int, score int"
    assert found(spark, [(*r, "x", 1, 1, 1) for r in rows + odd], schema=schema) == want
    assert found(spark, []) == {} and found(spark, odd[:1]) == {} and found(spark, rows[:1]) == {}


def test_pseudo_rotation_keeps_products():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(9, 20))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    turned = neighbours.rotated(x, rng.choice([-1.0, 1.0], (3, 32)))
    assert np.allclose(turned @ turned.T, x @ x.T)
