"""Byte-level BPE: encode texts to token ids and decode ids to text.

A word's bytes are parts between boundaries, with the rank of each neighbouring
pair in one contiguous list. The pair of lowest rank loses its boundary and the
ranks beside it are looked up again, until no pair can merge.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.arrow import with_columns

SPLIT = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
#: Letters, numbers and white space of the split pattern: in all of Unicode, and below code point 256.
CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"}
LATIN = {"L": "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "N": "0-9\xb2\xb3\xb9\xbc-\xbe", "S": r"\t-\r \x85\xa0"}
NO_PAIR = 1 << 30
SHORT = 256
#: Of the words encoded last so many stay known, some ten MB, and as many before them.
REMEMBERED = 60_000
BEYOND_LATIN = re.compile(r"[^\x00-\xff]").search


def vocabulary_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Recent(dict):
    """What was used last: when full, only what is asked for again stays."""

    def __init__(self):
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is not None:
            self.keep(key, value)
        return value

    def keep(self, key, value) -> None:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[key] = value


class Vocabulary:
    """Pieces and merge ranks of a vocabulary file, with the words encoded last."""

    def __init__(self, content: str):
        loaded = json.loads(content)
        ids, letters = loaded["model"]["vocab"], byte_letters()
        self.pieces = {i: bytes(letters[c] for c in piece) for piece, i in ids.items()}
        self.byte_ids = [0] * 256
        for i, piece in self.pieces.items():
            if len(piece) == 1:
                self.byte_ids[piece[0]] = i
        pairs = (m.split(" ") if isinstance(m, str) else m for m in loaded["model"]["merges"])
        self.merged = []
        self.ranks = {}
        for rank, (a, b) in enumerate(pairs):
            self.ranks[ids[a], ids[b]] = rank
            self.merged.append(ids[a + b])
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.pieces |= {i: text.encode() for text, i in self.special.items()}
        self.special_split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        every, latin = regex.compile(SPLIT.format(**CLASSES)), re.compile(SPLIT.format(**LATIN))
        self.find_any, self.find_latin = every.findall, latin.findall
        self.scan_any, self.scan_latin = every.finditer, latin.finditer
        self.known, self.counts = Recent(), Recent()

    def encode_word(self, word: bytes) -> list[int]:
        if len(word) > SHORT:
            return self.encode_long_word(word)
        parts = [self.byte_ids[b] for b in word]
        rank = self.ranks.get
        ranks = [rank(pair, NO_PAIR) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NO_PAIR:
            i = ranks.index(lowest)
            parts[i: i + 2] = [self.merged[lowest]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_PAIR)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NO_PAIR)
        return parts

    def encode_long_word(self, word: bytes) -> list[int]:
        """The same merges from a queue, so time stays near the word's length."""
        parts: list[int | None] = [self.byte_ids[b] for b in word]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (rank := self.ranks.get((parts[i], parts[after[i]]))) is not None:
                heapq.heappush(queue, (rank, i, parts[i], parts[after[i]]))

        for i in range(len(parts)):
            offer(i)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = self.merged[rank], None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [p for p in parts if p is not None]

    def split(self, text: str) -> list[str]:
        """The text cut into words, each with the blank before it; most texts take the quicker pattern."""
        return self.find_any(text) if BEYOND_LATIN(text) else self.find_latin(text)

    def packed(self, text: str) -> bytes:
        """Token ids of a text without special tokens, as 32-bit integers end to end."""
        known, out = self.known, []
        for word in self.split(text):
            ids = known[word]
            if ids is None:
                ids = array("i", self.encode_word(word.encode("utf-8", "replace"))).tobytes()
                known.keep(word, ids)
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Token ids of a text; a special token's own text becomes its id."""
        if not any(s in text for s in self.special):
            return self.packed(text)
        out, at = [], 0
        for m in self.special_split.finditer(text):
            out += [self.packed(text[at: m.start()]), np.int32(self.special[m[0]]).tobytes()]
            at = m.end()
        return b"".join([*out, self.packed(text[at:])])

    def decode(self, ids: list[int]) -> str:
        """Text of token ids; bytes that aren't UTF-8 become the replacement character."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """A vocabulary file's text, a few MB, sent once to every executor."""
    with open(path or vocabulary_file(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


_loaded: dict[int, Vocabulary] = {}


def vocabulary(shared: Broadcast) -> Vocabulary:
    """The shared vocabulary, built once in each Python process; words stay known between tasks."""
    key = hash(shared.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary(shared.value)
    return _loaded[key]


def token_column(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``token_ids``: the token ids of each whole ``text``.

    An empty or null text gets an empty list. A column named ``token_ids`` is replaced.
    """
    shared = share_vocabulary(docs.sparkSession, path)

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        own = vocabulary(shared)
        return [token_column([own.encode(text or "") for text in batch.column("text").to_pylist()])]

    return with_columns(docs, columns, {"token_ids": "array<int>"})


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``decoded``: the text of each row's ``token_ids``; a null list gives an empty text."""
    shared = share_vocabulary(encoded.sparkSession, path)

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        own, ids = vocabulary(shared), batch.column("token_ids")
        offsets = ids.offsets.to_numpy()
        values = ids.values.to_numpy(zero_copy_only=False)
        return [pa.array([own.decode(values[a:b].tolist()) for a, b in zip(offsets, offsets[1:])], pa.string())]

    return with_columns(encoded, columns, {"decoded": "string"})


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add both ``token_ids`` and ``decoded``, as ``decode(encode(docs))`` does, in one pass over the texts."""
    shared = share_vocabulary(docs.sparkSession, path)

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        own = vocabulary(shared)
        packed = [own.encode(text or "") for text in batch.column("text").to_pylist()]
        return [token_column(packed), pa.array([own.decode(np.frombuffer(p, np.int32).tolist()) for p in packed], pa.string())]

    return with_columns(docs, columns, {"token_ids": "array<int>", "decoded": "string"})
