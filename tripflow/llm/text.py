"""Words of UTF-8 text as 64-bit hashes, for whole Arrow columns at once.

Hashes are the same in every process, so they can be shuffled and joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = bytes([9, 10, 11, 12, 13, 32])
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
SLICE_BYTES = 1 << 20


class Block(NamedTuple):
    """Consecutive texts of a column: their bytes end to end, and where each begins."""
    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a block in order; ``bounds`` says where each text's words begin."""
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def blocks(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null text counts as empty.

    A block is about ``slice_bytes`` long, or one text where that is longer, so
    memory follows the longest text and not the batch.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + slice_bytes, "right")) - 1)
        yield Block(first, data[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first])
        first = last


def words(block: Block, separators: bytes = SPACE) -> Words:
    """Maximal runs of bytes outside ``separators``; no word spans two texts."""
    split = np.zeros(256, bool)
    split[list(separators)] = True
    inside = ~split[block.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    seams = block.bounds[1:-1]
    seams = seams[(seams > 0) & (seams < len(inside))]
    begins[seams] = inside[seams]
    stops[seams - 1] = inside[seams - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, block.bounds))


def ragged(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``start, start + 1, ...`` of each row, and the row each belongs to."""
    rows = np.repeat(np.arange(len(starts)), counts)
    return starts[rows] + np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts), rows


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A random number for each byte; capital and small ASCII letters share theirs."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[65:91] = values[97:123]
    return values


BASE = 0x5851F42D4C957F2D


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    steps = np.ones((2, length), np.uint64)
    steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    powers = np.multiply.accumulate(steps, axis=1)
    return powers[0], powers[1]


class Hasher:
    """Hashes any span of a block in constant time, after one pass over its bytes."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(1 << max(20, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_letters()[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def word_hash(word: str) -> int:
    """The hash that a block's word of this spelling gets."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(Hasher(data)(np.array([0]), np.array([len(data)]))[0])
