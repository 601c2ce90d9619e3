"""Toxicity scores from a small convolutional text classifier, trained with numpy."""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.arrow import map_batches, slices, with_columns
from tripflow.llm.text import PUNCTUATION, Block, Hasher, blocks, word_hash, words

BUCKETS = 1 << 15
DIMENSIONS = 16
WIDTHS = (1, 2, 3)
FILTERS = 16
PREFIX_BYTES = 4
CUT = 0.7
#: Thresholds to choose from.
GRID = np.linspace(0.3, 0.97, 68)
#: Frequent words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the and of to is that was with are this",
    "de": "der die und das ist nicht ein eine den mit",
    "fr": "le les des est une dans pour sur avec au",
    "es": "el los las por con una para del se lo",
}
LANGUAGES = ["", *FUNCTION_WORDS]


def _language_of_bucket() -> np.ndarray:
    table = np.zeros(BUCKETS + 1, np.int8)
    for i, own in enumerate(FUNCTION_WORDS.values(), 1):
        for word in own.split():
            table[word_hash(word) % BUCKETS] = i
    return table


def features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word and of its first letters, with gaps between texts; where texts begin.

    A gap is as long as the widest filter, so no filter sees two texts and an
    empty text still has a place.
    """
    found = words(block, PUNCTUATION)
    hasher, gap = Hasher(block.data), max(WIDTHS)
    texts = len(block.bounds) - 1
    counts = np.diff(found.bounds)
    places = np.arange(len(found.starts)) + gap * np.repeat(np.arange(texts), counts)
    ids = np.full((2, len(found.starts) + gap * texts), BUCKETS, np.int32)
    ids[0, places] = hasher(found.starts, found.ends) % np.uint64(BUCKETS)
    ids[1, places] = hasher(found.starts, np.minimum(found.starts + PREFIX_BYTES, found.ends)) % np.uint64(BUCKETS)
    return ids[0], ids[1], found.bounds[:-1] + gap * np.arange(texts)


@dataclass
class TextFilters:
    """Hashed word embeddings, filters of several widths, the largest response of each, one output."""
    seed: int = 5
    cuts: dict[int, float] = field(default_factory=dict)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.embeddings = rng.normal(0, 0.01, (2, BUCKETS + 1, DIMENSIONS)).astype(np.float32)
        self.embeddings[:, BUCKETS] = 0
        self.filters = rng.normal(0, 0.25, (sum(WIDTHS), DIMENSIONS, FILTERS)).astype(np.float32)
        self.output = rng.normal(0, 0.25, FILTERS * len(WIDTHS)).astype(np.float32)
        self.bias = np.zeros(1, np.float32)
        self.languages = _language_of_bucket()
        self.squares = [np.full(p.shape, 1e-3, np.float32) for p in self.parameters()]

    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, self.filters, self.output, self.bias]

    def numbers(self) -> np.ndarray:
        """All parameters as rows of equal length, each word's embedding in a row of its own."""
        return np.concatenate([*(p.ravel() for p in self.parameters()), np.zeros(DIMENSIONS - 1, np.float32)]).reshape(-1, DIMENSIONS)

    def change(self, rows: np.ndarray, by: np.ndarray) -> None:
        """Add to some rows of ``numbers``."""
        flat, at = self.numbers(), 0
        flat[rows] += by.astype(np.float32)
        for p in self.parameters():
            p[...] = flat.ravel()[at: at + p.size].reshape(p.shape)
            at += p.size

    def responses(self, whole: np.ndarray, prefix: np.ndarray) -> np.ndarray:
        """Each filter's response at each place, for all widths side by side."""
        vectors = self.embeddings[0][whole] + self.embeddings[1][prefix]
        parts = vectors @ self.filters.transpose(1, 0, 2).reshape(DIMENSIONS, -1)
        out, at = np.empty((len(whole), FILTERS * len(WIDTHS)), np.float32), 0
        for i, width in enumerate(WIDTHS):
            own = out[:, i * FILTERS: (i + 1) * FILTERS]
            own[:] = parts[:, at * FILTERS: (at + 1) * FILTERS]
            for shift in range(1, width):
                own[:-shift] += parts[shift:, (at + shift) * FILTERS: (at + shift + 1) * FILTERS]
            at += width
        return out

    def probabilities(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Raw probability and guessed language of each text in a block."""
        whole, prefix, starts = features(block)
        pooled = np.maximum(np.maximum.reduceat(self.responses(whole, prefix), starts), 0)
        texts = np.repeat(np.arange(len(starts)), np.diff([*starts, len(whole)]))
        hits = np.bincount(texts * len(LANGUAGES) + self.languages[whole], minlength=len(starts) * len(LANGUAGES))
        hits = hits.reshape(-1, len(LANGUAGES))
        hits[:, 0] = 0
        return 1 / (1 + np.exp(-(pooled @ self.output + self.bias[0]).astype(float))), hits.argmax(axis=1)

    def scores(self, block: Block) -> np.ndarray:
        """Probabilities bent so that each language's own threshold comes to lie at ``CUT``."""
        raw, language = self.probabilities(block)
        cuts = np.array([self.cuts.get(i, self.cuts.get(-1, CUT)) for i in range(len(LANGUAGES))])
        return np.clip(raw, 1e-12, 1 - 1e-12) ** (np.log(CUT) / np.log(cuts[language]))

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 4, batch_texts: int = 32, rate: float = 0.05) -> TextFilters:
        """Adagrad on the log loss; only the places that gave a filter its largest response learn."""
        rng = np.random.default_rng(self.seed)
        squares = self.squares
        column = pa.array(texts, pa.string())
        inputs = [features(next(blocks(column.slice(i, 1), 1 << 40))) for i in range(len(texts))]
        positive = max(1, int(labels.sum()))
        weight = np.where(labels == 1, len(labels) / (2 * positive), len(labels) / (2 * max(1, len(labels) - positive)))
        width_of = np.repeat(np.arange(len(WIDTHS)), FILTERS)
        first = np.concatenate([[0], np.cumsum(WIDTHS)])
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for chosen in (order[i: i + batch_texts] for i in range(0, len(order), batch_texts)):
                whole = np.concatenate([inputs[i][0] for i in chosen])
                prefix = np.concatenate([inputs[i][1] for i in chosen])
                ends = np.cumsum([len(inputs[i][0]) for i in chosen])
                starts = np.concatenate([[0], ends[:-1]])
                response = self.responses(whole, prefix)
                best = np.stack([s + response[s:e].argmax(axis=0) for s, e in zip(starts, ends)])
                top = np.take_along_axis(response, best, axis=0)
                pooled = np.maximum(top, 0)
                odds = np.clip(pooled @ self.output + self.bias[0], -30, 30)
                error = ((1 / (1 + np.exp(-odds)) - labels[chosen]) * weight[chosen] / len(chosen)).astype(np.float32)
                back = error[:, None] * self.output * (top > 0)
                self._step(self.output, squares[2], slice(None), pooled.T @ error)
                self._step(self.bias, squares[3], slice(None), error.sum(keepdims=True))
                change = np.zeros_like(self.filters)
                touched, moves = [], []
                for i, width in enumerate(WIDTHS):
                    own = width_of == i
                    place, slope = best[:, own], back[:, own]
                    for shift in range(width):
                        at = np.minimum(place + shift, len(whole) - 1)
                        seen = self.embeddings[0][whole[at]] + self.embeddings[1][prefix[at]]
                        change[first[i] + shift] = np.einsum("tfd,tf->df", seen, slope)
                        touched.append(at.ravel())
                        moves.append((slope[:, :, None] * self.filters[first[i] + shift].T[None]).reshape(-1, DIMENSIONS))
                self._step(self.filters, squares[1], slice(None), change)
                touched, moves = np.concatenate(touched), np.concatenate(moves)
                for side, ids in enumerate((whole, prefix)):
                    rows, group = np.unique(ids[touched], return_inverse=True)
                    total = np.zeros((len(rows), DIMENSIONS), np.float32)
                    np.add.at(total, group, moves)
                    self._step(self.embeddings[side], squares[0][side], rows, total, rate)
                    self.embeddings[side, BUCKETS] = 0
        return self

    @staticmethod
    def _step(values: np.ndarray, squares: np.ndarray, rows, slope: np.ndarray, rate: float = 0.05) -> None:
        squares[rows] += slope * slope
        values[rows] -= rate * slope / np.sqrt(squares[rows])

    def learn(self, rows: DataFrame) -> None:
        """Go on learning from all rows (``_text``, ``_toxic``), each task from its own.

        Every row of ``numbers`` moves by the mean over the tasks that changed it, so rare
        words count as much in many tasks as in one. Sums are of whole numbers, so their
        order doesn't matter.
        """
        shared, names, scale = rows.sparkSession.sparkContext.broadcast(self), [f"c{i}" for i in range(DIMENSIONS)], 1 << 24

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = copy.deepcopy(shared.value)
            for batch in slices(batches, "_text"):
                own.fit(batch.column("_text").to_pylist(), batch.column("_toxic").to_numpy(), epochs=1)
            moved = np.round((own.numbers() - shared.value.numbers()).astype(float) * scale).astype(np.int64)
            changed = np.flatnonzero(moved.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(changed), *map(pa.array, moved[changed].T)], names=["row", *names])

        moves = map_batches(rows, run, ", ".join(f"{n} long" for n in ("row", *names)))
        mean = moves.groupBy("row").agg(*[(F.sum(n) / F.count(n) / scale).alias(n) for n in names]).toPandas()
        self.change(mean["row"].to_numpy(int), mean[names].to_numpy(float))

    def calibrate(self, docs: DataFrame, labels: DataFrame, least: int = 20) -> None:
        """Set for each language the threshold with the fewest errors over all labelled texts.

        Texts (``doc_id``, ``_text``) are scored where they lie; only their scores move to the
        labels (``doc_id``, ``_toxic``). Languages with under ``least`` toxic texts share one
        threshold for all.
        """
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "_text"):
                raw, language = (np.concatenate(x) for x in zip(*map(shared.value.probabilities, blocks(batch.column("_text")))))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(language), pa.array(np.searchsorted(GRID, raw, "right"))],
                                                 names=["doc_id", "language", "over"])

        texts = np.zeros((2, len(LANGUAGES), len(GRID) + 1), int)
        kinds = T.StructType([docs.schema["doc_id"], T.StructField("language", T.LongType()), T.StructField("over", T.LongType())])
        for toxic, language, over, count in map_batches(docs, run, kinds).join(labels, "doc_id").groupBy("_toxic", "language", "over").count().collect():
            texts[toxic, language, over] = count
        for i in (-1, *range(1, len(LANGUAGES))):
            clean, toxic = texts.sum(axis=1) if i == -1 else texts[:, i]
            if toxic.sum() >= (1 if i == -1 else least):
                errors = clean.sum() - clean.cumsum()[:-1] + toxic.cumsum()[:-1]
                self.cuts[i] = float(np.median(GRID[errors == errors.min()]))


def held_out(doc_id: Column) -> Column:
    """Rows whose labels no model may learn from: a third, by a checksum of the id; false without one."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> TextFilters:
    """Fit the classifier to all labelled documents.

    It begins with at most ``sample_rows`` of them, half of them toxic, the first of each
    class by a hash of the id; where ids repeat, there are still no more texts. From there
    it learns from every labelled text, and all of them set the thresholds. Rows without a
    label and held-out rows are passed over. With no toxic or no clean example left the
    untrained model gives every text a score of 0.

    Texts are dealt to the learning tasks by id, once, so that each learns from a mixed
    part of them however the table is stored and however short the list of labels is.
    """
    usable = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("long").alias("_toxic")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    order = F.xxhash64("doc_id", F.lit(11))
    chosen = [usable.where(F.col("_toxic") == i).orderBy(order, "doc_id").limit(sample_rows // 2) for i in (0, 1)]
    first = (texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
             .select("_text", "_toxic", order.alias("_order")).orderBy("_order", "_text").limit(sample_rows).toPandas().sort_values(["_order", "_text"]))
    model = TextFilters()
    if first["_toxic"].nunique() < 2:
        model.output[:], model.bias[:] = 0, -30
        return model
    model.fit(first["_text"].tolist(), first["_toxic"].to_numpy(int))
    open_texts = texts.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    model.learn(open_texts.join(usable.hint("merge"), "doc_id").select("_text", "_toxic"))
    model.squares = []
    model.calibrate(open_texts, usable)
    return model


def score(docs: DataFrame, model: TextFilters) -> DataFrame:
    """Add ``toxicity``: the score of each whole ``text``, 0 to 1; 0.7 and over counts as toxic.

    The score depends on the text alone. Null texts count as empty and get a score
    too; a column named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(np.concatenate([np.empty(0), *map(shared.value.scores, blocks(batch.column("text")))]))]

    return with_columns(docs, columns, {"toxicity": "double"})
