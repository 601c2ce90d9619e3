"""Which tokens of two tokenizers cover the same bytes of a text.

In each batch ``merge_asof`` finds for every token start the token of the other side that
covers it; both directions together give all overlaps. Places where tokens of both sides
end cut a text into groups that correspond as a whole.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import bpe
from tripflow.llm.arrow import map_batches
from tripflow.llm.text import ragged
from tripflow.session import work_dir

#: Bytes of text that are tokenized and aligned at once; a longer text goes alone.
BLOCK_BYTES = 2 << 20
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>").fullmatch


class Side(NamedTuple):
    """One tokenizer's tokens of several texts, end to end."""
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Pieces:
    """The bytes of each token of one tokenizer."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.sizes = np.array([len(p) for p in pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self.bytes[ragged(self.starts[ids], self.sizes[ids])[0]]

    def side(self, tokens: list[list[int]]) -> Side:
        bounds = np.cumsum([0, *map(len, tokens)])
        ids = np.fromiter(chain.from_iterable(tokens), np.int64, bounds[-1])
        ends = np.cumsum(self.sizes[ids])
        return Side(ids, ends - self.sizes[ids], ends, bounds)


class Tokenizers:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, content: str, model: bytes):
        own = bpe.Vocabulary(content)
        ranks = {piece: i for i, piece in own.pieces.items() if i not in set(own.special.values())}
        self.first = tiktoken.Encoding("first", pat_str=bpe.SPLIT.format(**bpe.CLASSES), mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.pieces = (Pieces([own.pieces.get(i, b"") for i in range(max(own.pieces) + 1)]),
                       Pieces([bytes([int(m[1], 16)]) if (m := BYTE_PIECE(n)) else n.replace("▁", " ").encode() for n in names]))
        # Each id as text with the mark after it, once within a group's part and once at its end.
        self.written = [[f"{i}{mark}".encode() for mark in marks for i in range(len(side.pieces))] for side, marks in zip(self.pieces, (",|", ",;"))]

    def encode(self, texts: list[str]) -> list[Side]:
        """Tokens of a blank and each text; none where either side's bytes differ from that."""
        found = [[self.first.encode_ordinary(" " + t) if t else [] for t in texts], self.second.encode(texts, num_threads=1)]
        sides = [own.side(tokens) for own, tokens in zip(self.pieces, found)]
        whole = [(" " + t).encode("utf-8", "replace") if t else b"" for t in texts]
        ends, data = np.cumsum([0, *map(len, whole)]), np.frombuffer(b"".join(whole), np.uint8)
        if all(np.array_equal(np.append(0, s.ends)[s.bounds], ends) and np.array_equal(own.join(s.ids), data) for own, s in zip(self.pieces, sides)):
            return sides
        for i, text in enumerate(whole):
            if any(b"".join(map(own.pieces.__getitem__, tokens[i])) != text for own, tokens in zip(self.pieces, found)):
                found[0][i] = found[1][i] = []
        return [own.side(tokens) for own, tokens in zip(self.pieces, found)]


def covering(starts: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each token start, the other side's token that covers it."""
    found = pd.merge_asof(pd.DataFrame({"at": starts}), pd.DataFrame({"at": others, "token": np.arange(len(others))}), on="at")
    return found["token"].to_numpy(np.int64)


def overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share a byte, as their places on both sides, in order.

    Texts lie end to end on one line of bytes, as long on both sides, so a place on it also
    says which document it belongs to. Of two tokens that overlap, the later start lies in
    the other one; equal starts are found from either side and counted once.
    """
    left, right = covering(a.starts, b.starts), covering(b.starts, a.starts)
    later = a.starts[right] < b.starts
    x = np.concatenate([np.arange(len(a.ids)), right[later]])
    y = np.concatenate([left, np.flatnonzero(later)])
    order = np.argsort(x + y, kind="stable")
    return x[order], y[order]


def written_groups(a: Side, b: Side, written: list[list[bytes]]) -> tuple[np.ndarray, list[str]]:
    """Number of groups of each text, and the SHA-256 of its groups as ``a1,a2|b1;a3|b2,b3``."""
    ends = np.zeros((2, 1 + a.ends.max(initial=0)), bool)
    ends[0, a.ends] = ends[1, b.ends] = True
    last_a, last_b = ends[1, a.ends], ends[0, b.ends]
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    ends_a, ends_b = np.append(0, np.flatnonzero(last_a) + 1), np.append(0, np.flatnonzero(last_b) + 1)
    place_a, place_b = np.arange(len(a.ids)) + ends_b[group_a], np.arange(len(b.ids)) + ends_a[group_b + 1]
    code = np.empty(len(a.ids) + len(b.ids), np.int64)
    code[place_a] = a.ids + last_a * (len(written[0]) // 2)
    code[place_b] = b.ids + last_b * (len(written[1]) // 2) + len(written[0])
    names, bounds = written[0] + written[1], a.bounds + b.bounds
    digests = [hashlib.sha256(b"".join(map(names.__getitem__, code[i:j].tolist()))[:-1]).hexdigest() if i < j else "" for i, j in zip(bounds, bounds[1:])]
    return np.diff(np.append(0, np.cumsum(last_a))[a.bounds]), digests


def planes(values: np.ndarray) -> bytes:
    """32-bit integers with all first bytes first, then all second ones: small ones pack well."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


_loaded: dict[int, Tokenizers] = {}


def tokenizers(shared: Broadcast) -> Tokenizers:
    """Both tokenizers, built once in each Python process."""
    key = hash(shared.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Tokenizers(*shared.value)
    return _loaded[key]


def text_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    """Whole texts of a batch, about ``BLOCK_BYTES`` at a time, with the first one's place."""
    column, first, texts, size = batch.column("text"), 0, [], 0
    for i, text in enumerate(column):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= BLOCK_BYTES or i + 1 == len(column):
            yield first, texts
            first, texts, size = i + 1, [], 0


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, block string, linked binary, times binary, pairs array<long>, found array<long>"


def aligned_blocks(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Each document's alignment, with its links as numbers of its block's id pairs.

    The first row of a block lists those ``pairs`` (first id times 2**32 plus second id) and
    how many links each has in the block.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizers(shared)
        for batch in batches:
            for first, texts in text_blocks(batch):
                a, b = own.encode(texts)
                x, y = overlaps(a, b)
                number, pairs = pd.factorize((a.ids[x] << 32) + b.ids[y])
                found = np.bincount(number, minlength=len(pairs))
                # The commonest pairs get the smallest numbers, which pack best.
                order = np.argsort(-found, kind="stable")
                turn = np.empty(len(order), np.int64)
                turn[order] = np.arange(len(order))
                number, bounds = turn[number], np.searchsorted(x, a.bounds)
                each = [np.unique(number[i:j], return_counts=True) for i, j in zip(bounds, bounds[1:])]
                groups, digests = written_groups(a, b, own.written)
                ids = batch.column("doc_id").slice(first, len(texts))
                name = uuid.uuid4().hex
                rest = [None] * (len(texts) - 1)
                yield pa.RecordBatch.from_arrays(
                    [ids, *map(pa.array, (np.diff(a.bounds), np.diff(b.bounds), groups, np.diff(bounds), digests, [name] * len(texts))),
                     pa.array([planes(np.diff(n, prepend=0)) for n, _ in each], pa.binary()), pa.array([planes(t) for _, t in each], pa.binary()),
                     pa.array([pairs[order], *rest], pa.list_(pa.int64())), pa.array([found[order], *rest], pa.list_(pa.int64()))],
                    names=[part.split()[0] for part in ALIGNED.split(", ")])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, ALIGNED)


def align(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """Align a byte-level BPE (``first``, a JSON file) with a piece model (``second``) on each whole text.

    Both encode a blank and the text; strings of special tokens are plain text. Returns for
    each document its numbers of tokens ``n_a`` and ``n_b``, of groups and of links
    (overlapping tokens). A pair of ids counts as often as it is linked in all documents:
    ``count_sum`` adds this up over the links, and ``n_best`` has the links whose count is the
    highest of their second id. ``groups_sha256`` digests the groups' ids.

    A text that is null, empty or changed by a tokenizer has no tokens: zeros and an empty
    digest. Repeated rows count one by one. Alignments are stored below
    ``spark.checkpoint.dir``; links stay packed by block, so only each block's distinct pairs
    are joined with their counts.
    """
    spark = docs.sparkSession
    with open(first or bpe.vocabulary_file(), encoding="utf-8") as file, open(second or bpe.vocabulary_file("piece_bpe_32k.model"), "rb") as model:
        shared = spark.sparkContext.broadcast((file.read(), model.read()))
    folder = work_dir(spark, "alignment")
    aligned_blocks(docs, shared).write.parquet(folder)
    stored = spark.read.parquet(folder)
    asked = stored.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "found")).alias("number", "_pair")).select("block", "number", "_pair.*")
    counts = asked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("found").alias("total"))
    highest = counts.groupBy(F.col("pair").bitwiseAND((1 << 32) - 1).alias("_b")).agg(F.max("total").alias("_most"))
    rated = (counts.withColumn("_b", F.col("pair").bitwiseAND((1 << 32) - 1)).join(highest, "_b")
             .select("pair", F.when(F.col("total") == F.col("_most"), F.col("total")).otherwise(-F.col("total")).alias("total")))
    answers = asked.join(rated, asked["pairs"] == rated["pair"]).select(F.col("block").alias("_block"), "number", "total")
    texts = stored.drop("pairs", "found")

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        total = np.zeros(answers.num_rows, np.int64)
        total[answers.column("number").to_numpy()] = answers.column("total").to_numpy()
        best, sums = [], []
        for linked, times in zip(texts.column("linked"), texts.column("times")):
            own, times = total[np.cumsum(from_planes(linked.as_py()))], from_planes(times.as_py()).astype(np.int64)
            best.append(int(times[own > 0].sum()))
            sums.append(int(np.abs(own) @ times))
        return texts.drop(["block", "linked", "times"]).append_column("n_best", pa.array(best, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))

    done = texts.groupBy("block").cogroup(answers.groupBy("_block")).applyInArrow(
        add_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    return done.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
