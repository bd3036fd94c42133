"""Clusters against plain k-means, and bounds that skip work without changing it."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from qavault.llm import kmeans


def plain(vectors, k, rounds):
    centroids = vectors[:k].copy()
    for i in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        found = distances.argmin(1)
        if i < rounds:
            for c in set(found):
                centroids[c] = vectors[found == c].sum(0) // (found == c).sum()
    return found, distances.min(1)


def points(n, scale, seed=3):
    rng = np.random.default_rng(seed)
    spots = rng.integers(-scale, scale, (6, 4))
    return (spots[rng.integers(0, 6, n)] + rng.normal(0, scale / 20, (n, 4))).astype(np.int64)


@pytest.mark.parametrize("scale", [100, 1 << 14, 1 << 25])
def test_equals_plain_clusters(spark, scale):
    vectors = points(600, scale)
    vectors[50:300] = vectors[50]  # many equal vectors
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id bigint, v array<bigint>, cluster string").repartition(5)
    got = {r.vec_id: r for r in kmeans.cluster(df, F.col("vec_id"), k=9, rounds=4, dimensions=4).collect()}
    found, distance = plain(vectors, 9, 4)
    assert [got[i].cluster for i in range(600)] == found.tolist()
    assert [got[i].distance for i in range(600)] == distance.tolist()
    assert {r.inertia for r in got.values()} == {int(distance.sum())}
    assert all(r.cluster_inertia == int(distance[found == r.cluster].sum()) for r in got.values())


def test_bounds_skip_vectors_but_no_change():
    rng = np.random.default_rng(5)
    centroids = np.eye(4, dtype=np.int64) * 1000
    vectors = centroids[rng.integers(0, 4, 2000)] + rng.integers(-300, 300, (2000, 4))
    bounds = kmeans.Bounds(np.zeros(2000, kmeans.Bounds.FIELDS))
    bounds.state["round"] = -1
    history, compared = [centroids], []
    for step in range(12):
        compared.append(bounds.assign(vectors, history))
        assert (bounds.state["cluster"] == kmeans.squared_distances(vectors, history[-1]).argmin(1)).all()
        # centroids that go to and fro: their ways add up to 1,200, their displacement to 100 at most
        history.append(centroids + (0 if step % 2 else 50) * np.array([1, -1, 1, -1]))
    assert compared[0] == 2000 and sum(compared[1:]) < 2000


def test_odd_tables(spark):
    schema = "vec_id bigint, v array<bigint>"
    assert kmeans.cluster(spark.createDataFrame([], schema), F.col("vec_id"), 3, 2, 2).count() == 0
    # fewer rows than clusters; a row without an id and one that repeats another
    few = spark.createDataFrame([(None, [1, 1]), (7, [5, 5]), (7, [5, 5])], schema)
    got = sorted((r.vec_id or 0, r.cluster, r.distance) for r in kmeans.cluster(few, F.col("vec_id"), 3, 2, 2).collect())
    assert got == [(0, 2, 0), (7, 0, 0), (7, 0, 0)]
    with pytest.raises(Exception, match="below"):
        kmeans.cluster(spark.createDataFrame([(1, [1 << 40, 0])], schema), F.col("vec_id"), 1, 1, 2).count()
