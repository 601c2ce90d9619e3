"""Centroid clustering in whole numbers, with Ptolemy's inequality in place of most distances.

For four points, the products of opposite sides bound the product of the diagonals. With
two fixed pivots as two of the points, the distances of a vector and of a centroid to the
pivots bound the distance between vector and centroid from below. A vector keeps its
distances to the pivots; only centroids that the bounds can't rule out are measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import map_batches
from tripflow.session import work_dir

#: Components below this keep every squared distance within 64 bits.
TOO_LARGE = 1 << 27
#: Far more than the rounding of a sum of two products, relative to their size.
ROUNDING = 1e-13


class Centroids(NamedTuple):
    """Centroids and the fixed pivots, each a whole-number vector in a row."""
    points: np.ndarray
    pivots: np.ndarray


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to a point."""
    return np.square(vectors - point).sum(axis=1)


def to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([distances(vectors, p) for p in pivots], axis=1).astype(float))


def pivot_pairs(centroids: Centroids) -> list[np.ndarray]:
    """For each centroid, what turns a vector's pivot distances into one bound for each pair of pivots."""
    between = to_pivots(centroids.pivots, centroids.pivots)
    pairs = [(p, q) for p, q in combinations(range(len(between)), 2) if between[p, q] > 0]
    out = []
    for own in to_pivots(centroids.points, centroids.pivots):
        bound = np.zeros((len(between), max(1, len(pairs))))
        for i, (p, q) in enumerate(pairs):
            bound[q, i], bound[p, i] = own[p] / between[p, q], -own[q] / between[p, q]
        out.append(bound)
    return out


def nearest_centroid(vectors: np.ndarray, cached: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    least = np.stack([(np.abs(cached @ b) - ROUNDING * (cached @ np.abs(b))).max(axis=1) for b in pivot_pairs(centroids)], axis=1)
    least = np.square(np.maximum(least, 0)) * (1 - ROUNDING)
    cluster = least.argmin(axis=1)
    distance = np.square(vectors - centroids.points[cluster]).sum(axis=1)
    for i, point in enumerate(centroids.points):
        open_rows = np.flatnonzero((least[:, i] <= distance) & (cluster != i))
        found = distances(vectors[open_rows], point)
        closer = (found < distance[open_rows]) | (found == distance[open_rows]) & (i < cluster[open_rows])
        cluster[open_rows[closer]], distance[open_rows[closer]] = i, found[closer]
    return cluster, distance


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def whole_numbers(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Usable vectors, each component ``x`` as ``floor(scale * x)``, packed into ``point``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, size) * scale)
            good = (np.abs(values) < TOO_LARGE).all(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(good)), pa.array([v.tobytes() for v in values[good].astype(np.int32)], pa.binary())],
                                             names=["vec_id", "point"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where((F.size("embedding") == size) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x)))
    return map_batches(usable, run, "vec_id long, point binary")


def cluster_sums(stored: DataFrame, centroids: Centroids) -> dict[int, np.ndarray]:
    """For each centroid with vectors: their component sums, their number and their summed distances.

    Each task adds up its own vectors, so a few rows a task are shuffled, however many
    vectors one cluster holds.
    """
    size = centroids.points.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids.points), size + 2), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("point"), np.int32).astype(np.int64)
                cluster, distance = nearest_centroid(vectors, matrix(batch.column("cached"), float), centroids)
                for i in np.unique(cluster):
                    own = cluster == i
                    sums[i] += np.concatenate([vectors[own].sum(axis=0), [own.sum(), distance[own].sum()]])
        clusters, places = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(clusters.ravel()), pa.array(places.ravel()), pa.array(sums.ravel())], names=["cluster", "place", "value"])

    rows = map_batches(stored, run, "cluster long, place long, value long").groupBy("cluster", "place").agg(F.sum("value").alias("value")).collect()
    found = {r["cluster"]: np.zeros(size + 2, np.int64) for r in rows}
    for r in rows:
        found[r["cluster"]][r["place"]] = r["value"]
    return {i: sums for i, sums in found.items() if sums[size]}


def centroid_clusters(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Assign each vector to one of ``clusters`` centroids, after ``rounds`` rounds of moving them.

    Components count as ``floor(scale * x)``, so every step is exact and does not depend
    on how rows are dealt to tasks. Centroids start as the vectors whose ``seed:vec_id`` has
    the smallest SHA-256, and move to the floor of their vectors' mean; one without vectors
    stays. Equally near centroids: the first counts.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed), ``centroid_sha256`` (of its components, joined by
    commas). Left out are vectors that are null, of another length than ``size``, or with
    null or non-finite components or some of 2**27 / ``scale`` and more. Repeated rows
    count one by one; with fewer vectors than ``clusters`` each starts a centroid.
    Vectors are stored below ``spark.checkpoint.dir``.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "centroids")
    whole_numbers(vectors, size, scale).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    draw = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id")), 256)
    first = points.orderBy(F.col("vec_id").isNull(), draw, "point").limit(clusters).select("point").collect()
    names = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], names)
    pivots = np.stack([np.frombuffer(r["point"], np.int32).astype(np.int64) for r in first])

    def keep_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch.column("point"), np.int32).astype(np.int64).reshape(-1, size)
            cached = [row.tobytes() for row in to_pivots(own, pivots)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cached, pa.binary())], names=["vec_id", "point", "cached"])

    map_batches(points, keep_distances, "vec_id long, point binary, cached binary").write.parquet(f"{folder}/cached")
    stored = spark.read.parquet(f"{folder}/cached")
    centroids = Centroids(pivots, pivots)
    for _ in range(rounds):
        moved = centroids.points.copy()
        for i, sums in cluster_sums(stored, centroids).items():
            moved[i] = sums[:size] // sums[size]
        centroids = Centroids(moved, pivots)
    inertia = np.zeros(len(pivots), np.int64)
    for i, sums in cluster_sums(stored, centroids).items():
        inertia[i] = sums[size + 1]
    digests = np.array([hashlib.sha256(",".join(map(str, p.tolist())).encode()).hexdigest() for p in centroids.points])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest_centroid(matrix(batch.column("point"), np.int32).astype(np.int64), matrix(batch.column("cached"), float), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance), pa.array(inertia[cluster]),
                     pa.array(np.full(len(cluster), inertia.sum())), pa.array(digests[cluster])],
                    names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return map_batches(stored, assign, names)
