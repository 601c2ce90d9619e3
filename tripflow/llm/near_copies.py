"""Group documents whose sets of five-word shingles are at least 80% alike.

Texts with equal sets are one class. Classes that share a rare shingle meet in a
bucket. In a small one all are compared by which small groups hold an odd number of shingles; in a large
one an R-tree over their shingle counts by group finds those that can be alike. Their
sets are then compared in full. Counts of unrelated texts lie close together, so the tree
alone would compare nearly all of them; the buckets keep its points few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import add_column, map_batches, slices, whole_groups
from tripflow.llm.components import connected_components
from tripflow.llm.shingles import LEAST, OF, fold, group_counts, has_partner, marks, matching, most_common, needed, prefix, shingle_sets
from tripflow.llm.text import mix
from tripflow.session import work_dir

#: A shingle in more than one of so many documents counts as frequent.
FREQUENT = 2000
#: Shingles whose copies are counted together, some tens of MB of them.
COUNTED = 3_000_000
LEAF = 16
#: Shingles of the classes that are searched together; a class counts for ``LIGHT`` at least.
TILE = 8_000_000
LIGHT = 1000
#: Shingles of a bucket whose classes are all compared at once, and pairs it may give for each class.
SMALL = 500_000
PAIRS = 64


def signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def set_name(shingles: np.ndarray) -> int | None:
    """The class of a text: a hash of its whole set, null without words."""
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
    """Shingles of several documents that more than one in ``FREQUENT`` of them, and more than one, hold."""
    every = np.concatenate([np.empty(0, np.uint64), *sets])
    every.sort()
    often = max(1, len(sets) // FREQUENT)
    found = np.unique(every[often:][every[often:] == every[:-often]])
    counts = np.searchsorted(every, found, "right") - np.searchsorted(every, found)
    return pa.RecordBatch.from_arrays([pa.array(signed(found)), pa.array(counts)], names=["shingle", "found"])


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles that more than one in ``FREQUENT`` documents hold, from counts over all of them.

    Such a shingle is as frequent in at least some parts of a task's documents, so each
    part reports only its own. As documents hold a bounded number of shingles on average,
    few can be frequent. Results don't depend on which are: they only order the keys.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for batch in slices(batches):
            for own in shingle_sets(batch.column("text")):
                sets.append(own)
                size += len(own)
            if size >= COUNTED:
                yield repeated(sets)
                sets, size = [], 0
        yield repeated(sets)

    counts = map_batches(texts.select("text"), run, "shingle long, found long").groupBy("shingle").agg(F.sum("found").alias("found"))
    least = max(20, texts.count() // FREQUENT)
    return np.sort(counts.where(F.col("found") >= least).select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def row_id() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def signatures(docs: DataFrame) -> DataFrame:
    """Each document's class (``set_id``, null without words), set size, prefix keys and group counts.

    ``row_id`` tells rows apart by id and text, where an id is null or repeated. Of the documents of a class only the first one in a task carries keys and counts, so
    large groups of copies stay small in what follows.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            ids, sizes, keys, counts, held = [], [], [], [], []
            for own in shingle_sets(batch.column("text")):
                name = set_name(own)
                first = name is not None and name not in seen
                seen.add(name)
                ids.append(name)
                sizes.append(len(own))
                keys.append(signed(prefix(own, frequent.value)) if first else None)
                counts.append(group_counts(own).tobytes() if first else None)
                held.append(marks(own).tobytes() if first else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(counts, pa.binary()), pa.array(held, pa.binary())],
                names=["doc_id", "row_id", "set_id", "n_shingles", "keys", "counts", "marks"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), row_id().alias("row_id"), "text"), run,
                       "doc_id long, row_id long, set_id long, n_shingles long, keys array<long>, counts binary, marks binary")


def buckets(signed_docs: DataFrame) -> DataFrame:
    """Classes that share a key and can be alike, as rows (``bucket``, ``set_id``, ``n_shingles``, ``whole``).

    The first key that two sets share bounds what they have in common by what follows it in
    either. A class that this parts from all others of a key needs no place there. A bucket
    is named by its members, so the many keys that the same classes share make one bucket.
    ``whole`` is the load of all its classes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches):
            key, place, member = (c.to_numpy() for c in rows.columns)
            new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (member[1:] != member[:-1])]))
            group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[new]
            member, size, left = member[new], place[new] >> 32, place[new] & 0xFFFFFFFF
            able = has_partner(group, size, left)
            group, member, size = group[able], member[able], size[able]
            firsts = np.flatnonzero(np.diff(group, prepend=-1))
            counts = np.diff(firsts, append=len(group))
            names = np.add.reduceat(mix(member.view(np.uint64)), firsts) + counts.astype(np.uint64) if len(group) else counts.view(np.uint64)
            whole = np.add.reduceat(np.maximum(size, LIGHT), firsts) if len(group) else counts
            yield pa.RecordBatch.from_arrays([pa.array(signed(np.repeat(names, counts))), pa.array(member), pa.array(size), pa.array(np.repeat(whole, counts))],
                                             names=["bucket", "set_id", "n_shingles", "whole"])

    keys = (signed_docs.where("keys is not null").select("set_id", "n_shingles", F.posexplode("keys").alias("before", "key"))
            .select("key", (F.shiftleft("n_shingles", 32) + F.col("n_shingles") - F.col("before")).alias("place"), "set_id"))
    return map_batches(keys.repartition("key").sortWithinPartitions("key", "place", "set_id"), run,
                       "bucket long, set_id long, n_shingles long, whole long").distinct()


def compare_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of a small bucket's classes whose small groups allow 80% likeness.

    A bucket with over ``PAIRS`` pairs for each class gives none, but a row with its name as
    ``a`` and no ``b``, so pairs grow with the classes and not with their square.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches):
            names, ids, sizes = (rows.column(n).to_numpy() for n in ("bucket", "set_id", "n_shingles"))
            held, found = [np.frombuffer(m.as_buffer(), np.uint8) for m in rows.column("marks")], [np.empty((2, 0), np.int64)]
            crowded = []
            for start, end in zip(starts, starts[1:]):
                x, y = matching(sizes[start:end], held[start:end])
                if len(x) > PAIRS * (end - start):
                    crowded.append(names[start])
                else:
                    found.append(np.sort([ids[start + x], ids[start + y]], axis=0))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([*a, *crowded], pa.int64()), pa.array([*b, *[None] * len(crowded)], pa.int64())], names=["a", "b"])

    rows = members.join(classes.select("set_id", "marks"), "set_id").select("bucket", "set_id", "n_shingles", "marks")
    return map_batches(rows.repartition("bucket").sortWithinPartitions("bucket"), run, "a long, b long").distinct()


class CountIndex:
    """An R-tree over points of group counts.

    Two sets share no more shingles than the smaller count of each group, summed. With
    the largest counts under a node this bounds all its points at once.
    """

    def __init__(self, sizes: np.ndarray, counts: list[np.ndarray]):
        groups = min(map(len, counts))
        self.sizes, self.points = sizes, np.stack([fold(c, groups) for c in counts])
        self.root = self._node(np.arange(len(sizes)))

    def _node(self, rows: np.ndarray):
        points, sizes = self.points[rows], self.sizes[rows]
        if len(rows) <= LEAF:
            return points.max(axis=0), sizes.min(), sizes.max(), rows, None
        values = sizes if sizes.max() > sizes.min() * 1.25 else points[:, points.var(axis=0).argmax()]
        order, half = np.argsort(values, kind="stable"), len(rows) // 2
        return points.max(axis=0), sizes.min(), sizes.max(), None, (self._node(rows[order[:half]]), self._node(rows[order[half:]]))

    def near(self, row: int) -> np.ndarray:
        """Rows whose sets can be alike to this one's, those with most in common first."""
        size, point, todo = self.sizes[row], self.points[row], [self.root]
        found, shared = [np.empty(0, int)], [np.empty(0, int)]
        while todo:
            most, low, high, rows, children = todo.pop()
            if OF * size < LEAST * low or OF * high < LEAST * size or np.minimum(most, point).sum() < needed(size, low):
                continue
            if children:
                todo += children
            else:
                common = np.minimum(self.points[rows], point).sum(axis=1)
                enough = common >= needed(size, self.sizes[rows])
                found.append(rows[enough])
                shared.append(common[enough])
        return np.concatenate(found)[np.argsort(-np.concatenate(shared), kind="stable")]


def can_match(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) whose small groups allow 80% likeness, a closer bound than the tree's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, m, n, x, y = (c.to_pylist() for c in batch.columns)
            good = [most_common(p, i, q, j) >= needed(i, j) for i, j, p, q in zip(m, n, x, y)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    sides = classes.select("set_id", "n_shingles", "marks")
    rows = (pairs.join(sides.toDF("a", "m", "x"), "a").join(sides.toDF("b", "n", "y"), "b")
            .where(f"100 * m >= {LEAST} * n and 100 * n >= {LEAST} * m").select("a", "b", "m", "n", "x", "y"))
    return map_batches(rows, run, "a long, b long")


def load() -> Column:
    return F.greatest("n_shingles", F.lit(LIGHT))


def cut(members: DataFrame, most: int) -> DataFrame:
    """Add ``part`` to a bucket's classes: runs of similar set size that hold up to ``most`` shingles.

    A part is named by its first class. Where Spark splits a bucket between tasks, a new one begins.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part, held = None, None, 0
        for batch in batches:
            parts = []
            for bucket, name, own in zip(*(batch.column(n).to_pylist() for n in ("bucket", "set_id", "load"))):
                held += own
                if bucket != last or held > most:
                    last, part, held = bucket, name, own
                parts.append(part)
            yield add_column(batch, "part", pa.array(parts, pa.int64()))

    order = ("bucket", "n_shingles", "set_id")
    rows = members.select("bucket", "set_id", "component", "n_shingles", load().alias("load"))
    return map_batches(rows.repartitionByRange(*order).sortWithinPartitions(*order), run,
                       "bucket long, set_id long, component long, n_shingles long, load long, part long")


def tiles(members: DataFrame, most: int, folder: str) -> DataFrame:
    """Classes by the ``tile`` in which they are searched together, from buckets of several components.

    A bucket of up to ``most`` shingles is one tile. A larger one is cut into parts, and each
    two whose set sizes allow 80% likeness make a tile; there only classes of different ``side``
    meet. So no task holds a whole large bucket. Bucket loads and parts are stored in ``folder``.
    """
    spark = members.sparkSession
    (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum(load()).alias("load"))
     .where("low <> high").select("bucket", "load").write.parquet(f"{folder}/loads"))
    loads = spark.read.parquet(f"{folder}/loads")
    whole = (members.join(loads.where(F.col("load") <= most), "bucket", "left_semi")
             .select(F.col("bucket").alias("tile"), F.lit(0).cast("long").alias("side"), "set_id", "component", "n_shingles"))
    large = loads.where(F.col("load") > most)
    if large.isEmpty():
        return whole
    cut(members.join(large, "bucket", "left_semi"), most).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    spans = parts.groupBy("bucket", "part").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"),
                                                F.min("component").alias("low"), F.max("component").alias("high"))
    x, y = spans.alias("x"), spans.alias("y")
    meet = (x.join(y, "bucket").where("x.part <= y.part and least(x.low, y.low) <> greatest(x.high, y.high)")
            .where(f"100 * x.most >= {LEAST} * y.least and 100 * y.most >= {LEAST} * x.least")
            .select("bucket", F.xxhash64("bucket", "x.part", "y.part").alias("tile"),
                    F.explode(F.array_distinct(F.array("x.part", "y.part"))).alias("part")))
    return whole.union(parts.join(meet, ["bucket", "part"]).select("tile", "part", "set_id", "component", "n_shingles"))


def search_tiles(members: DataFrame, most: int | None) -> DataFrame:
    """Pairs of a tile's classes from different components that can be alike, found by its R-tree.

    ``most`` limits how many come for each class, the likeliest first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (rows.slice(a, b - a) for rows, starts in whole_groups(batches) for a, b in zip(starts, starts[1:])):
            sides, ids, parts, sizes = (tile.column(n).to_numpy() for n in ("side", "set_id", "component", "n_shingles"))
            counts, lone = tile.column("counts"), (sides == sides[0]).all()
            index = CountIndex(sizes, [np.frombuffer(c, np.uint8) for c in counts.to_pylist()])
            common = np.unique(parts, return_counts=True)
            largest = common[0][common[1].argmax()]
            pairs = []
            for i in np.flatnonzero(parts != largest):
                near = index.near(i)
                pairs += [(ids[i], ids[j]) for j in near[(parts[near] != parts[i]) & (lone | (sides[near] != sides[i]))][:most]]
            found = np.array(pairs, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found.min(axis=1)), pa.array(found.max(axis=1))], names=["a", "b"])

    return map_batches(members.repartition("tile").sortWithinPartitions("tile"), run, "a long, b long").distinct()


def verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """The pairs whose whole sets are at least 80% alike, from the texts of one document of each class.

    The list of documents to read is stored in ``folder``, so Spark knows its size and
    sends it to where the documents are while it is short.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(classes, "set_id").select("row_id").distinct()
    wanted.write.parquet(folder)
    texts = docs.select(row_id().alias("row_id"), "text").join(docs.sparkSession.read.parquet(folder), "row_id", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(map(set_name, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["set_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "x"):
            good = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(OF * both >= LEAST * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    sets = map_batches(texts, run, "set_id long, shingles binary").where("set_id is not null").dropDuplicates(["set_id"])
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return map_batches(both, compare, "a long, b long")


def large_links(members: DataFrame, links: DataFrame, own: DataFrame, docs: DataFrame, tile: int, folder: str) -> DataFrame:
    """Add to ``links`` those that join the groups of large buckets' classes, whose signatures are in ``own``."""
    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return frame.sparkSession.read.parquet(f"{folder}/{name}")

    own = own.where("counts is not null").select("set_id", "row_id", "n_shingles", "counts", "marks")
    classes = stored(own.join(members.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"]), "large-classes")
    centres = members.groupBy("bucket").agg(F.min(F.struct("set_id", "n_shingles")).alias("centre")).select("bucket", "centre.*").toDF("bucket", "a", "m")
    stars = (members.join(centres, "bucket").where(f"a <> set_id and 100 * m >= {LEAST} * n_shingles and 100 * n_shingles >= {LEAST} * m")
             .select("a", F.col("set_id").alias("b")).distinct())
    links = links.union(stored(verified(stored(can_match(stars, classes), "stars"), classes, docs, f"{folder}/read"), "links"))
    tried = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    for most in (1, None):
        joined = connected_components(links).toDF("set_id", "component")
        placed = members.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        rest = (tiles(placed, tile, f"{folder}/tiles-{most}").join(classes.select("set_id", "counts"), "set_id")
                .select("tile", "side", "set_id", "component", "n_shingles", "counts"))
        pairs = stored(search_tiles(rest, most).join(tried, ["a", "b"], "left_anti"), f"pairs-{most}")
        likely = stored(can_match(pairs, classes), f"likely-{most}")
        links = links.union(stored(verified(likely, classes, docs, f"{folder}/read-{most}"), f"links-{most}"))
        tried = tried.union(pairs)
    return links


def near_copies(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, itself included. Two
    documents link if 100 times their common shingles is at least 80 times all of theirs.
    Texts without words, null or empty, link with nothing. Repeated rows come back as often
    as they came; a row without an id gets that of its group, or null alone.

    Small buckets give all pairs that can be alike. First each class is compared in full with
    the smallest of its partners, then with those of other groups. In large buckets, and those
    with very many pairs, classes are first compared with one of their own, then each with the
    likeliest of another group, and at last all still apart are searched for. That joins groups
    of near copies, however large, without listing their pairs. A bucket of more than ``tile``
    shingles is searched in parts, with the same result. Set sizes, classes and buckets are
    stored below ``spark.checkpoint.dir``.
    """
    return grouped(docs, tile).select("doc_id", "n_shingles", "component_id")


def grouped(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """The rows of ``near_copies`` with their ``row_id`` and ``component``, null without words."""
    spark = docs.sparkSession
    folder = work_dir(spark, "near-copies")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    own = stored(signatures(docs), "signatures")
    members = stored(buckets(own), "buckets")
    shared = members.select("set_id").distinct()
    classes = stored(own.where("marks is not null").select("set_id", "row_id", "marks")
                     .join(shared, "set_id", "left_semi").dropDuplicates(["set_id"]), "classes")
    small = min(SMALL, tile)
    found = stored(compare_buckets(members.where(F.col("whole") <= small), classes), "found")
    pairs = found.where("b is not null")
    first = stored(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "first")
    links = stored(verified(first, classes, docs, f"{folder}/read-first"), "links-first")
    joined = connected_components(links)
    apart = stored(pairs.join(first, ["a", "b"], "left_anti").join(joined.toDF("a", "x"), "a", "left").join(joined.toDF("b", "y"), "b", "left")
                   .where("coalesce(x, a) <> coalesce(y, b)").select("a", "b"), "apart")
    if not apart.isEmpty():
        links = links.union(stored(verified(apart, classes, docs, f"{folder}/read-apart"), "links-apart"))
    crowded = found.where("b is null").select(F.col("a").alias("bucket"))
    large = stored(members.where(F.col("whole") > small).union(members.join(crowded, "bucket", "left_semi").select(*members.columns)), "large")
    if not large.isEmpty():
        links = large_links(large, links, own, docs, tile, folder)
    joined = connected_components(links).toDF("set_id", "component")
    placed = own.select("doc_id", "row_id", "set_id", "n_shingles").join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select("doc_id", "row_id", "component", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies: the one with the smallest ``doc_id``.

    One with an id goes before one without. Of different texts under that id, the first by
    a hash of the text stays. Texts without words are no copies of each other, but rows that
    repeat both id and text count as one. The rows to drop are stored in a list, as they are
    mostly few: Spark then sends it to the texts and moves no text.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "chosen")
    grouped(docs).groupBy("component", "row_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("found")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_last"), "doc_id", "row_id", "found")).alias("first")
    (rows.groupBy("component", F.when(F.col("component").isNull(), F.col("row_id")).alias("_alone")).agg(first)
     .select("first.row_id", "first.found").write.parquet(f"{folder}/kept"))
    chosen = spark.read.parquet(f"{folder}/kept")
    rows.join(chosen, "row_id", "left_anti").select(F.col("row_id").alias("_row")).write.parquet(f"{folder}/dropped")
    kept = docs.withColumn("_row", row_id()).join(spark.read.parquet(f"{folder}/dropped"), "_row", "left_anti")
    if not chosen.where("found > 1").isEmpty():
        kept = kept.dropDuplicates(["_row"])
    return kept.select(*docs.columns)
