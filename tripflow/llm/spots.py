"""SpotSigs fingerprints: chains of content words that follow very common words."""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrow import with_columns
from tripflow.llm.text import PUNCTUATION, Hasher, blocks, mix, word_hash, words

#: Common words that anchor a chain, in English, German, French and Spanish.
ANCHORS = """a an and are as at be by for from in is it of on or that the this to was were with
das dem den der des die ein eine einen für im in ist mit nicht sich und von zu
au avec ce dans de des du en est et la le les par pas pour que qui sur un une
con de del el en es las lo los no para por que se su un una y""".split()
CHAIN = 3
STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
_anchors = np.sort(np.array([word_hash(w) for w in set(ANCHORS)], np.uint64))


def fingerprints(column: pa.Array) -> list[np.ndarray]:
    """The sorted, distinct 32-bit signatures of each text.

    A signature joins an anchor with the next three content words after it. A text
    without any stands for itself as one signature, and an empty one has none.
    """
    out = []
    for block in blocks(column):
        found = words(block, PUNCTUATION)
        hashes = Hasher(block.data)
        own = hashes(found.starts, found.ends)
        anchor = _anchors[np.minimum(np.searchsorted(_anchors, own), len(_anchors) - 1)] == own
        content, places = own[~anchor], np.flatnonzero(anchor)
        after = places - np.arange(len(places))
        text = np.searchsorted(found.bounds, places, "right") - 1
        before = np.concatenate([[0], np.cumsum(anchor)])
        last_content = found.bounds - before[found.bounds]
        whole = after + CHAIN <= last_content[text + 1]
        after, text, places = after[whole], text[whole], places[whole]
        joined = own[places] * STEPS[0]
        for i in range(CHAIN):
            joined = joined + content[after + i] * STEPS[i + 1]
        signatures = (mix(joined) >> np.uint64(32)).astype(np.uint32)
        bounds = np.searchsorted(text, np.arange(len(block.bounds)))
        alone = (mix(hashes(block.bounds[:-1], block.bounds[1:])) >> np.uint64(32)).astype(np.uint32)
        for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
            if start < end:
                out.append(np.unique(signatures[start:end]))
            else:
                out.append(alone[i: i + int(block.bounds[i] < block.bounds[i + 1])])
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints; two empty ones are alike."""
    if not len(a) and not len(b):
        return 1.0
    if min(len(a), len(b)) == 0:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``signatures``, the fingerprint of each whole ``text`` as a list of longs."""
    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([f.astype(np.int64) for f in fingerprints(batch.column("text"))], pa.list_(pa.int64()))]

    return with_columns(docs, columns, {"signatures": "array<long>"})


def alike_pairs(signed: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of documents whose ``signatures`` have a Jaccard similarity of ``least`` or more.

    Documents with equal fingerprints are one class, named by its smallest ``doc_id``;
    pairs are between classes. Classes are partitioned by the length of their sets, in
    steps of ``least``: only equal or neighbouring partitions can hold a pair. Within
    them, two sets that are alike share one of their rarest signatures, so only those
    are joined, and lengths are compared before sets.
    """
    classes = (signed.where(F.size("signatures") > 0).groupBy("signatures").agg(F.min("doc_id").alias("doc_id"))
               .withColumn("_size", F.size("signatures")))
    rows = classes.select("doc_id", "_size", F.explode("signatures").alias("_signature"))
    counts = rows.groupBy("_signature").agg(F.count("*").alias("_found"))
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy("_found", "_signature"))
    rare = (rows.join(counts, "_signature").where("_found > 1").withColumn("_turn", turn)
            .where(F.col("_turn") <= F.col("_size") - F.ceil(F.col("_size") * least) + 1)
            .withColumn("_part", F.floor(F.log(F.col("_size").cast("double")) / -float(np.log(least)))))
    left = rare.select("_signature", F.col("doc_id").alias("a"), F.col("_size").alias("_a"), F.explode(
        F.array("_part", F.col("_part") + 1)).alias("_part"))
    right = rare.select("_signature", "_part", F.col("doc_id").alias("b"), F.col("_size").alias("_b"))
    near = (left.join(right, ["_signature", "_part"])
            .where((F.col("_a") < F.col("_b")) | (F.col("_a") == F.col("_b")) & (F.col("a") < F.col("b")))
            .where(F.col("_a") >= F.col("_b") * least).select("a", "b").distinct())
    sets = classes.select("doc_id", "signatures")
    both = F.size(F.array_intersect("_x", "_y"))
    return (near.join(sets.toDF("a", "_x"), "a").join(sets.toDF("b", "_y"), "b")
            .withColumn("likeness", both / (F.size("_x") + F.size("_y") - both))
            .where(F.col("likeness") >= least).select("a", "b", "likeness"))


def written(fingerprint: np.ndarray) -> str:
    """The signatures in order, as eight hexadecimal digits each."""
    return fingerprint.astype(">u4").tobytes().hex()


def compare_versions(docs: DataFrame, others: tuple[str, ...]) -> DataFrame:
    """Fingerprint ``text`` and other text columns, and compare it with each of them.

    Adds ``fingerprint``, and for each other column ``<name>_fingerprint`` and
    ``near_<name>``, the likeness from 0 to 1. Null texts count as empty; equal texts
    have equal fingerprints. Columns of the added names are replaced.
    """
    kinds = {"fingerprint": "string"} | {f"{o}_fingerprint": "string" for o in others} | {f"near_{o}": "double" for o in others}

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        own = fingerprints(batch.column("text"))
        found = [fingerprints(batch.column(o)) for o in others]
        return [*(pa.array(map(written, f), pa.string()) for f in (own, *found)),
                *(pa.array(map(likeness, own, f), pa.float64()) for f in found)]

    return with_columns(docs, columns, kinds)
