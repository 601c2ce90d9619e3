"""Centroid clustering against a plain version with all distances in Python integers."""

import hashlib
import math

import numpy as np
import pytest

from tripflow.llm import centroids


def plain_clusters(rows, clusters, rounds):
    kept = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    points = [v for _, v in kept[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p)), i) for i, p in enumerate(points))

    for _ in range(rounds):
        own = [[] for _ in points]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        points = [[sum(c) // len(vs) for c in zip(*vs)] if vs else p for p, vs in zip(points, own)]
    found = {i: nearest(v) for i, v in kept}
    inertia = [sum(d for d, c in found.values() if c == i) for i in range(len(points))]
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    return {(i, c, d, inertia[c], sum(inertia), digests[c]) for i, (d, c) in found.items()}


@pytest.mark.parametrize("count", [0, 1, 5, 400])
def test_clusters_equal_a_plain_version(spark, count):
    rng = np.random.default_rng(count)
    vectors = (rng.normal(size=(count, 64)) + 2 * rng.integers(0, 3, (count, 1))).astype(np.float32).tolist()
    if count > 100:
        vectors[20:60] = [vectors[0]] * 40
        vectors[60] = [0.0] * 64
    rows = [*enumerate(vectors), (900, None), (901, [1.0] * 63), (902, [float("nan")] * 64), (903, [None] * 64), (904, [float("inf")] * 64), (905, [])]
    got = centroids.centroid_clusters(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), rounds=4)
    assert {tuple(r) for r in got.collect()} == plain_clusters(rows, 8, 4)


def test_bounds_leave_few_distances_to_measure(monkeypatch):
    rng = np.random.default_rng(1)
    middles = rng.integers(-900, 900, (8, 64))
    vectors = middles[rng.integers(0, 8, 4000)] + rng.integers(-40, 40, (4000, 64))
    own = centroids.Centroids(middles, middles)
    cached, measured, exact = centroids.to_pivots(vectors, middles), [], centroids.distances
    monkeypatch.setattr(centroids, "distances", lambda v, p: measured.append(len(v)) or exact(v, p))
    cluster, distance = centroids.nearest_centroid(vectors, cached, own)
    pairs = sum(measured) - 2 * 64
    every = np.stack([exact(vectors, p) for p in middles], axis=1)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert pairs < 0.1 * len(vectors) * 8
