"""Language of a text: known words by their frequency in each language, others by their letters.

A word that the model knows adds the logarithm of its frequency in each language. An
unknown one falls back to the longest character n-grams of it that are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import map_batches, with_columns
from tripflow.llm.text import PUNCTUATION, Block, Hasher, blocks, mix, ragged, words
from tripflow.session import work_dir

LONGEST = 4
#: A language keeps the words and n-grams that make up at least one in so many of its own,
#: so it keeps no more than this many of each length, however large the corpus.
RAREST = 50_000
#: Added to every count, so that what one language lacks does not rule it out.
SMOOTHING = 0.5
UNKNOWN = "und"


class Found(NamedTuple):
    """Words of a block that hold a letter: where they are, their hashes and their texts."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    texts: np.ndarray


def letter_words(block: Block, hasher: Hasher) -> Found:
    """Words with an ASCII letter or a character beyond ASCII."""
    found = words(block, PUNCTUATION)
    letters = np.concatenate([[0], np.cumsum((block.data >= 128) | (block.data | 32 >= 97) & (block.data | 32 <= 122))])
    good = letters[found.ends] > letters[found.starts]
    texts = np.repeat(np.arange(len(block.bounds) - 1), np.diff(found.bounds))
    starts, ends = found.starts[good], found.ends[good]
    return Found(starts, ends, hasher(starts, ends), texts[good])


class Letters:
    """Character n-grams of words; those at a word's beginning or end differ from others."""

    def __init__(self, block: Block, hasher: Hasher):
        self.hasher = hasher
        self.places = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))

    def grams(self, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-grams of one length, and the word each comes from."""
        first, last = np.searchsorted(self.places, starts), np.searchsorted(self.places, ends)
        at, word = ragged(first, np.maximum(last - first - length + 1, 0))
        edges = (at == first[word]) + 2 * (at + length == last[word])
        return mix(self.hasher(self.places[at], self.places[at + length]) + edges.astype(np.uint64)), word


def held_out(doc_id: Column) -> Column:
    """Rows whose language no model may learn from: a quarter, by a checksum of the id; false without one."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each language uses each word (``length`` 0) and n-gram, over all documents.

    Each batch adds up its own before anything is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("lang").dictionary_encode()
            langs, codes = known.dictionary, known.indices.to_numpy()
            for block in blocks(batch.column("text")):
                hasher = Hasher(block.data)
                found = letter_words(block, hasher)
                own = codes[block.first + found.texts]
                order = np.lexsort((own, found.hashes))
                new = np.flatnonzero((np.diff(found.hashes[order], prepend=0) != 0) | (np.diff(own[order], prepend=-1) != 0))
                if not len(new):
                    continue
                times, kept = np.diff(new, append=len(order)), order[new]
                letters = Letters(block, hasher)
                parts = [(found.hashes[kept], np.arange(len(kept)))]
                parts += [letters.grams(found.starts[kept], found.ends[kept], n) for n in range(1, LONGEST + 1)]
                for length, (hashes, word) in enumerate(parts):
                    key = mix(hashes + np.uint64(1)) ^ own[kept][word].astype(np.uint64)
                    _, first, group = np.unique(key, return_index=True, return_inverse=True)
                    total = np.bincount(group, times[word], len(first)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(own[kept][word[first]])), pa.array(np.full(len(first), length)),
                         pa.array(hashes[first].view(np.int64)), pa.array(total)], names=["lang", "length", "gram", "found"])

    rows = docs.select(F.col("lang").cast("string").alias("lang"), "text").where("lang is not null and text is not null")
    return (map_batches(rows, run, "lang string, length long, gram long, found long")
            .groupBy("lang", "length", "gram").agg(F.sum("found").alias("found")))


class Table(NamedTuple):
    """What languages add to a text for each known word or n-gram of one length.

    ``keys[i]`` has the entries from ``bounds[i]`` on: a language, and by how much its
    frequency's logarithm exceeds ``floors``, that of a word it never uses.
    """
    keys: np.ndarray
    bounds: np.ndarray
    langs: np.ndarray
    gains: np.ndarray
    floors: np.ndarray

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash in ``keys``, -1 where it is unknown."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)

    def add(self, scores: np.ndarray, at: np.ndarray, texts: np.ndarray, weights: np.ndarray) -> None:
        """Add known words or n-grams, each with its weight, to their texts' scores."""
        count = len(self.floors)
        entry, row = ragged(self.bounds[at], self.bounds[at + 1] - self.bounds[at])
        gains = np.bincount(texts[row] * count + self.langs[entry], self.gains[entry] * weights[row], scores.size)
        scores += gains.reshape(scores.shape) + np.bincount(texts, weights, len(scores))[:, None] * self.floors


class LanguageModel(NamedTuple):
    """Languages in order, with a table for words and one for each length of n-grams."""
    langs: list[str]
    tables: list[Table]

    def guess(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Number and probability of each text's likeliest language, the first of equally likely ones."""
        hasher, scores = Hasher(block.data), np.zeros((len(block.bounds) - 1, len(self.langs)))
        found = letter_words(block, hasher)
        at = self.tables[0].known(found.hashes)
        self.tables[0].add(scores, at[at >= 0], found.texts[at >= 0], np.ones((at >= 0).sum()))
        starts, ends, texts = (x[at < 0] for x in (found.starts, found.ends, found.texts))
        letters = Letters(block, hasher)
        for length in range(LONGEST, 0, -1):
            hashes, word = letters.grams(starts, ends, length)
            at = self.tables[length].known(hashes)
            at, word = at[at >= 0], word[at >= 0]
            times = np.bincount(word, minlength=len(starts))
            self.tables[length].add(scores, at, texts[word], 1 / times[word])
            starts, ends, texts = (x[times == 0] for x in (starts, ends, texts))
        best = scores.argmax(axis=1)
        return best, 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)


def train(docs: DataFrame) -> LanguageModel:
    """Learn from every document with a ``text`` and a ``lang``.

    Counts cover all of them and are stored below ``spark.checkpoint.dir``; the driver gets
    what is frequent in its language (see ``RAREST``).
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "languages")
    count_grams(docs).write.parquet(folder)
    counts = spark.read.parquet(folder)
    totals = counts.groupBy("lang", "length").agg(F.sum("found").alias("total"))
    frequent = counts.join(totals, ["lang", "length"]).where(F.col("found") * RAREST >= F.col("total")).drop("total").toPandas()
    whole = {(r["lang"], r["length"]): r["total"] for r in totals.collect()}
    langs, tables = sorted({lang for lang, _ in whole}), []
    for length in range(LONGEST + 1):
        own = frequent[frequent["length"] == length]
        codes, hashes = np.searchsorted(langs, own["lang"].to_numpy(str)), own["gram"].to_numpy(np.int64).view(np.uint64)
        order = np.lexsort((codes, hashes))
        keys, firsts = np.unique(hashes[order], return_index=True)
        gains = np.log1p(own["found"].to_numpy(float)[order] / SMOOTHING).astype(np.float32)
        sums = np.array([whole.get((lang, length), 0) for lang in langs], float)
        tables.append(Table(keys, np.append(firsts, len(order)), codes[order].astype(np.int32), gains, np.log(SMOOTHING / (sums + SMOOTHING * (len(keys) + 1)))))
    return LanguageModel(langs, tables)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the likeliest language of each whole ``text``, and its probability as ``score``.

    The result depends on the text alone. A text that is null or without a letter is
    ``und`` with score 0, as is every text if the model learned no language. Columns of
    the added names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        if not model_langs or not batch.num_rows:
            return [pa.array([""] * batch.num_rows), pa.array(np.zeros(batch.num_rows))]
        best, score = (np.concatenate(x) for x in zip(*map(shared.value.guess, blocks(batch.column("text")))))
        return [pa.array(model_langs).take(pa.array(best)), pa.array(score)]

    model_langs = model.langs
    guessed = with_columns(docs, columns, {"lang_pred": "string", "score": "double"})
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model_langs))
    return guessed.withColumns({"lang_pred": F.when(readable, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(readable, F.col("score")).otherwise(0.0)})
