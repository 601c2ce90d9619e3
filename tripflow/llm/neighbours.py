"""Approximate nearest neighbours: neighbour graphs by NN-descent, and greedy search in them.

The table is dealt to parts of bounded size. Each part has a graph of its own and every
query searches all of them, so a search is as thorough in a large table as in a small one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.arrow import map_batches, whole_groups
from tripflow.session import work_dir

#: The most nodes of a part, about.
PART = 8192
#: Rows compared with each other when a graph begins.
BLOCK = 4096
#: Rows that numpy handles at once.
STRIP = 128


def matrix(column: pa.ListArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def units(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, in single precision."""
    exact = vectors.astype(np.float64)
    return (exact / np.sqrt((exact ** 2).sum(axis=1))[:, None]).astype(np.float32)


def stored(frame: DataFrame, folder: str) -> DataFrame:
    """The frame written as a table below ``folder`` and read again, so Spark knows its size before it joins."""
    path = f"{folder}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows that can be compared: ``vec_id``, ``raw`` (the vector as given) and ``alike``, a hash of it.

    Null and zero vectors and those holding null or non-finite numbers are left out.
    """
    single = vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType(), vectors.schema["embedding"].dataType.containsNull)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>" if single else "array<double>").alias("raw"))
    length = F.aggregate("raw", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return rows.where((length > 0) & (length < float("inf")) & F.col("vec_id").isNotNull()).withColumn("alike", F.xxhash64("raw"))


def points(vectors: DataFrame, same: int) -> DataFrame:
    """Usable vectors of the most usual length, equal ones numbered in ``turn`` by id, up to ``same`` of them."""
    rows = usable(vectors)
    sizes = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n")
    turn = F.row_number().over(Window.partitionBy("alike").orderBy("vec_id"))
    return rows.where(F.size("raw") == (sizes.first() or [1])[0]).withColumn("turn", turn).where(F.col("turn") <= same)


def part_count(nodes: DataFrame) -> int:
    return max(1, -(-nodes.count() // PART))


def part_of(vec_id: str, parts: int) -> Column:
    """Deals nodes evenly to the parts, whatever their ids and vectors are."""
    return F.pmod(F.xxhash64(vec_id, F.lit(1)), F.lit(parts)).alias("part")


def repeated(rows: np.ndarray) -> np.ndarray:
    """Sorts every row in place and marks what stands in it a second time."""
    rows.sort(axis=1)
    again = np.zeros(rows.shape, bool)
    again[:, 1:] = rows[:, 1:] == rows[:, :-1]
    return again


def highest(likeness: np.ndarray, count: int) -> np.ndarray:
    """Places of each row's ``count`` highest numbers, in any order."""
    return np.argpartition(-likeness, min(count, likeness.shape[1]) - 1, axis=1)[:, :count]


def listed(nodes: np.ndarray, links: np.ndarray, size: int, count: int) -> np.ndarray:
    """Up to ``count`` links of each of ``size`` nodes, as rows; the node itself fills up short ones."""
    order = np.argsort(nodes, kind="stable")
    nodes, links = nodes[order], links[order]
    place = np.arange(len(nodes)) - np.searchsorted(nodes, nodes)
    rows = np.repeat(np.arange(size, dtype=np.int32)[:, None], count, axis=1)
    rows[nodes[place < count], place[place < count]] = links[place < count]
    return rows


def both_ways(near: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Each node's neighbours, and up to ``count`` random ones of the nodes that name it."""
    order = rng.permutation(len(near)).astype(np.int32)
    return np.concatenate([near, listed(near[order].ravel(), np.repeat(order, near.shape[1]), len(near), count)], axis=1)


def closest(vectors: np.ndarray, nodes: np.ndarray, found: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` most alike of those found for each node; the node itself where there are fewer."""
    again = repeated(found) | (found == nodes[:, None])
    likeness = np.matmul(vectors[found], vectors[nodes][:, :, None])[:, :, 0]
    likeness[again] = -2
    top = highest(likeness, count)
    return np.where(np.take_along_axis(likeness, top, axis=1) > -2, np.take_along_axis(found, top, axis=1), nodes[:, None])


def strips(size: int) -> list[np.ndarray]:
    return [np.arange(i, min(size, i + STRIP)) for i in range(0, size, STRIP)]


def first_links(vectors: np.ndarray, count: int, orders: int, block: int, seed: int) -> np.ndarray:
    """Neighbours within blocks of vectors that lie on the same sides of random planes."""
    found = np.repeat(np.arange(len(vectors), dtype=np.int32)[:, None], orders * (count + 1), axis=1)
    for order in range(orders):
        planes = np.random.default_rng([seed, order]).normal(size=(vectors.shape[1], 24)).astype(np.float32)
        sides = np.argsort((vectors @ planes > 0) @ (1 << np.arange(24)), kind="stable")
        for rows in np.array_split(sides, max(1, round(len(sides) / block))):
            for own in np.array_split(rows, -(-len(rows) // STRIP)):
                top = rows[highest(vectors[own] @ vectors[rows].T, count + 1)]
                found[own, order * (count + 1): order * (count + 1) + top.shape[1]] = top
    return np.concatenate([closest(vectors, rows, found[rows], count) for rows in strips(len(vectors))])


def descend(vectors: np.ndarray, near: np.ndarray, seed: int) -> np.ndarray:
    """NN-descent: neighbours' neighbours replace neighbours that are less alike, until under one in a hundred changes."""
    rng, changed = np.random.default_rng(seed), 1.0
    while changed >= 0.01:
        ways, before = both_ways(near, near.shape[1] // 2, rng), near
        near = np.concatenate([closest(vectors, rows, np.concatenate([ways[rows], before[ways[rows]].reshape(len(rows), -1)], axis=1), near.shape[1])
                               for rows in strips(len(near))])
        changed = np.mean(np.sort(near, axis=1) != np.sort(before, axis=1))
    return near


def neighbour_graph(nodes: DataFrame, folder: str, count: int = 20, orders: int = 3, seed: int = 7) -> DataFrame:
    """Edges (``node``, ``near``) from each node to the ``count`` nearest found in its part, by NN-descent.

    ``orders`` says how many times nodes are sorted and compared in blocks to begin with.
    The edges are stored below ``folder``.
    """
    parts, block = part_count(nodes), BLOCK

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches):
            for a, b in zip(starts, starts[1:]):
                ids, vectors = rows.column("vec_id").to_numpy()[a:b], units(matrix(rows.column("raw")[a:b].combine_chunks()))
                near = descend(vectors, first_links(vectors, count, orders, block, seed), seed)
                node, place = np.nonzero(near != np.arange(b - a)[:, None])
                yield pa.RecordBatch.from_arrays([pa.array(ids[node]), pa.array(ids[near[node, place]])], names=["node", "near"])

    dealt = nodes.select(part_of("vec_id", parts), "vec_id", "raw").repartition(4 * parts, "part").sortWithinPartitions("part", "vec_id")
    return stored(map_batches(dealt, link, "node long, near long"), folder)


def greedy_search(vectors: np.ndarray, links: np.ndarray, wanted: np.ndarray, width: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nodes found most alike for each wanted vector, and their likeness (-2: none).

    A search begins at the best of every eighth node. Each step follows the links of the
    best nodes not followed yet, half of ``width`` at a time, until all of the best are.
    """
    query = np.arange(len(wanted))[:, None]
    found = np.tile(np.arange(0, len(vectors), 8, dtype=np.int32), (len(wanted), 1))
    likeness = wanted @ vectors[found[0]].T
    seen, done = np.zeros((len(wanted), len(vectors)), bool), np.zeros(found.shape, bool)
    seen[query, found] = True
    while True:
        top = highest(likeness, width)
        found, likeness, done = (np.take_along_axis(x, top, axis=1) for x in (found, likeness, done))
        if done.all():
            return found, likeness
        ahead = highest(np.where(done, -3, likeness), width // 2)
        nodes, old = np.take_along_axis(found, ahead, axis=1), np.take_along_axis(done, ahead, axis=1)
        np.put_along_axis(done, ahead, True, axis=1)
        met = np.where(old[:, :, None], nodes[:, :, None], links[nodes]).reshape(len(wanted), -1)
        known = repeated(met) | seen[query, met]
        seen[query, met] = True
        row, place = np.nonzero(~known)
        new = np.full(met.shape, -2, np.float32)
        new[row, place] = np.einsum("ij,ij->i", wanted[row], vectors[met[row, place]])
        found, likeness, done = (np.concatenate(x, axis=1) for x in ((found, met), (likeness, new), (done, known)))


class Part:
    """The nodes of one part with their graph, ready to be searched."""

    def __init__(self, rows: pa.Table):
        nodes, self.same = rows.column("vec_id").to_numpy(), rows.column("same").combine_chunks()
        self.raw, near = matrix(rows.column("raw").combine_chunks()), rows.column("near").combine_chunks()
        owners = np.repeat(np.arange(len(nodes)), near.value_lengths().to_numpy())
        links = np.searchsorted(nodes, near.flatten().to_numpy()).astype(np.int32)
        own = listed(owners, links, len(nodes), max(1, int(np.bincount(owners, minlength=1).max())))
        self.vectors, self.links = units(self.raw), both_ways(own, own.shape[1], np.random.default_rng(0))

    def answers(self, ids: np.ndarray, asked: np.ndarray, count: int) -> pa.RecordBatch:
        """The ``count`` best rows for each query, by the cosine in double precision."""
        found, likeness = greedy_search(self.vectors, self.links, units(asked))
        top = highest(likeness, 4 * count)
        query, place = np.nonzero(np.take_along_axis(likeness, top, axis=1) > -2)
        nodes = np.take_along_axis(found, top, axis=1)[query, place]
        a, b = asked[query].astype(np.float64), self.raw[nodes].astype(np.float64)
        score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
        same = self.same.take(pa.array(nodes))
        copies = same.value_lengths().to_numpy()
        query, score, near = np.repeat(query, copies), np.repeat(score, copies), same.flatten().to_numpy()
        other = near != ids[query]
        query, score, near = query[other], score[other], near[other]
        order = np.lexsort((near, -score, query))
        order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < count]
        return pa.RecordBatch.from_arrays([pa.array(ids[query[order]]), pa.array(near[order]), pa.array(score[order])],
                                          names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query, count: int = 5) -> DataFrame:
    """For each vector that ``is_query`` picks, the ``count`` others with the largest cosine.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double
    precision on the vectors as given; equal scores rank by ``vec_id``. All vectors are
    indexed; one node stands for equal ones. Unusable vectors (see ``usable``), and those of
    another length than most, neither ask nor answer. With fewer others than ``count`` all
    of them come back. Nodes and edges are stored below ``spark.checkpoint.dir``.
    """
    folder = work_dir(vectors.sparkSession, "vectors")
    nodes = stored(points(vectors, count + 1).groupBy("alike").agg(F.sort_array(F.collect_list("vec_id")).alias("same"), F.first("raw").alias("raw"))
                   .select(F.col("same")[0].alias("vec_id"), "same", "raw"), folder)
    parts = part_count(nodes)
    edges = neighbour_graph(nodes, folder).groupBy(F.col("node").alias("vec_id")).agg(F.collect_list("near").alias("near"))
    linked = nodes.join(edges, "vec_id", "left").select(part_of("vec_id", parts), F.lit(False).alias("asks"), "vec_id", "raw", "same",
                                                        F.coalesce("near", F.array().cast("array<long>")).alias("near"))
    size = nodes.select(F.size("raw")).first()
    none = F.lit(None).cast("array<long>")
    asked = usable(vectors.where(is_query)).where(F.size("raw") == (size or [0])[0]).select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")).alias("part"), F.lit(True).alias("asks"), "vec_id", "raw",
        none.alias("same"), none.alias("near"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, part = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in ("part", "asks")])
            bounds = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for a, b in zip(bounds, bounds[1:]):
                if a < b and keys[0, a] != now:
                    now, held, part = keys[0, a], [], None
                if a < b and not keys[1, a]:
                    held.append(batch.slice(a, b - a))
                elif a < b and held:
                    part = part or Part(pa.Table.from_batches(held))
                    for i in range(a, b, STRIP):
                        rows = batch.slice(i, min(b - i, STRIP))
                        yield part.answers(rows.column("vec_id").to_numpy(), matrix(rows.column("raw")), count)

    dealt = linked.union(asked).repartition(4 * parts, "part").sortWithinPartitions("part", "asks", "vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (map_batches(dealt, search, "query_id long, vec_id long, score double").withColumn("rank", rank)
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))
