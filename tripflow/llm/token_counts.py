"""Token counts that follow edits without encoding the whole text again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripflow.llm.arrow import map_batches, slices
from tripflow.llm.bpe import BEYOND_LATIN, Vocabulary, share_vocabulary, vocabulary

#: A word's end can depend on this many characters after it.
LOOKAHEAD = 2
#: A stored tree: what text it counts, and the characters and tokens of its leaves.
TREE = pa.struct([("text_hash", pa.int64()), ("lengths", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


class CountTree:
    """Sums of characters and tokens over the words of a text, as a segment tree.

    Node ``i`` sums nodes ``2i`` and ``2i + 1``; the words are the last ``size`` nodes. After
    an edit a leaf may stand for several words or for none. ``leaves`` of an earlier tree of
    this text save encoding it again.
    """

    def __init__(self, text: str, own: Vocabulary, leaves: np.ndarray | None = None):
        self.text, self.own, self.encoded = text, own, 0
        if leaves is None:
            found = own.split(text)
            leaves = np.array([list(map(len, found)), [self.count(w) for w in found]], np.int64)
        self.size = 1 << max(0, leaves.shape[1] - 1).bit_length()
        self.sums = np.zeros((2, 2 * self.size), np.int64)
        self.sums[:, self.size: self.size + leaves.shape[1]] = leaves
        level = self.size
        while level > 1:
            self.sums[:, level // 2: level] = self.sums[:, level: 2 * level: 2] + self.sums[:, level + 1: 2 * level: 2]
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def leaves(self) -> np.ndarray:
        """Characters and tokens of each leaf that still holds any."""
        own = self.sums[:, self.size:]
        return own[:, own[0] > 0]

    def count(self, word: str) -> int:
        known = self.own.counts
        found = known[word]
        if found is None:
            found = len(self.own.encode_word(word.encode("utf-8", "replace")))
            known.keep(word, found)
        return found

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf begins."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            left = int(self.sums[0, node])
            if place >= start + left:
                start += left
                node += 1
        return node, start

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``.

        Words are split again from the last one that can't see the edit until a split
        falls on an old one behind it; all others keep their counts.
        """
        first, begin = self.leaf_at(max(0, start - LOOKAHEAD))
        moved = len(new) - (end - start)
        old_length = len(self.text)
        self.text = self.text[:start] + new + self.text[end:]
        leaf, old = first, begin
        at, tokens = begin, 0
        pattern = self.own.scan_any if BEYOND_LATIN(self.text) else self.own.scan_latin
        for word in pattern(self.text, begin):
            while leaf < 2 * self.size and (old < end or old + moved < at) and old < old_length:
                old += int(self.sums[0, leaf])
                leaf += 1
            if old >= end and old + moved == at and at > begin:
                break
            tokens += self.count(word[0])
            self.encoded += 1
            at = word.end()
        else:
            leaf = 2 * self.size
        change = np.zeros((2, max(1, leaf - first)), np.int64)
        change[:, : leaf - first] = -self.sums[:, first: leaf]
        change[:, 0] += (at - begin, tokens)
        for i in range(change.shape[1]):
            node = first + i
            while node and change[:, i].any():
                self.sums[:, node] += change[:, i]
                node //= 2


def text_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def leaves_of(stored: dict | None, text: str) -> np.ndarray | None:
    """The leaves in a stored tree, or none if there is no tree or it belongs to another text."""
    if not stored or stored["text_hash"] != text_hash(text):
        return None
    return np.array([stored["lengths"], stored["tokens"]], np.int64)


def count_edited(docs: DataFrame, path: str | None = None, tree: str | None = None) -> DataFrame:
    """Token counts of each whole ``text`` before and after its ``edits``.

    ``edits`` lists start, end (code points, end exclusive) and ``new`` text; edits don't
    overlap. Returns ``doc_id``, ``n_tokens``, ``n_edits``, ``n_tokens_edited`` and
    ``n_words_encoded``, the words encoded again for the edits. Null texts count as empty,
    a null list of edits as none. Special tokens count as ordinary text.

    ``tree`` names a column that keeps the count trees from one round of edits to the next.
    It is returned with the edited ``text``: store both, add new ``edits`` and pass them in
    again, and only the words around those are encoded. A text without a tree, or with that
    of another text, is encoded whole.
    """
    shared = share_vocabulary(docs.sparkSession, path)
    names = ["doc_id", "n_tokens", "n_edits", "n_tokens_edited", "n_words_encoded"]
    known = tree is not None and tree in docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            edits, rows, texts, kept = batch.column("edits"), [], [], []
            stored = batch.column(tree) if known else None
            for i, text in enumerate(batch.column("text").to_pylist()):
                own, text = edits[i].as_py() or [], text or ""
                counts = CountTree(text, vocabulary(shared), leaves_of(stored[i].as_py(), text) if known else None)
                before = counts.tokens
                for edit in sorted(own, key=lambda e: (e["start"], e["end"]), reverse=True):
                    counts.replace(edit["start"], edit["end"], edit["new"])
                rows.append((before, len(own), counts.tokens, counts.encoded))
                if tree:
                    lengths, tokens = counts.leaves.tolist()
                    texts.append(counts.text)
                    kept.append({"text_hash": text_hash(counts.text),
                                 "lengths": lengths, "tokens": tokens})
            columns = [batch.column("doc_id"), *map(pa.array, np.array(rows, np.int64).reshape(-1, 4).T)]
            if tree:
                columns += [pa.array(texts, pa.string()), pa.array(kept, TREE)]
            yield pa.RecordBatch.from_arrays(columns, names=names + (["text", tree] if tree else []))

    fields = [docs.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in names[1:])]
    if tree:
        fields += [T.StructField("text", T.StringType()), T.StructField(tree, T.DataType.fromDDL("struct<text_hash:bigint,lengths:array<int>,tokens:array<int>>"))]
    return map_batches(docs.select("doc_id", "text", "edits", *([tree] if known else [])), run, T.StructType(fields))
