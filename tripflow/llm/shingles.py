"""Sets of word shingles, the keys that similar sets share, and their counts by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tripflow.llm.text import SPACE, Hasher, blocks, mix, words

WORDS = 5
STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
LEAST, OF = 80, 100


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted, distinct 64-bit hashes of each text's shingles of five words.

    Words are lower-cased in A-Z and parted by ASCII white space. A text of one to four
    words is one shingle; one without words has none.
    """
    for block in blocks(column):
        found = words(block, SPACE)
        own = np.concatenate([Hasher(block.data)(found.starts, found.ends), np.zeros(WORDS, np.uint64)])
        counts = np.diff(found.bounds)
        joined = own[:-WORDS] * STEPS[0]
        for i in range(1, WORDS):
            joined = joined + own[i: len(own) - WORDS + i] * STEPS[i]
        joined = mix(joined)
        for start, count in zip(found.bounds, counts):
            if count >= WORDS:
                yield np.unique(joined[start: start + count - WORDS + 1])
            elif count:
                yield mix((own[start: start + count] * STEPS[:count]).sum(keepdims=True) + np.uint64(count))
            else:
                yield joined[:0]


def prefix(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Shingles of which any two sets of at least 80% similarity share one.

    All sets are ordered alike, frequent shingles last. Sets that are alike miss at most
    a fifth of each other, so the first fifth and one more hold a common shingle.
    """
    length = len(hashes) - -(-LEAST * len(hashes) // OF) + 1
    if len(frequent) and len(hashes):
        often = frequent[np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)] == hashes
        hashes = np.concatenate([hashes[~often], hashes[often]])
    return hashes[:length]


def largest(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The largest of ``values[low:high]`` for each pair of bounds; -1 where that is empty."""
    width = np.maximum(high - low, 0)
    level = np.frexp(width)[1] - 1
    result, step = np.full(len(low), -1), 1
    for i in range(level.max(initial=-1) + 1):
        rows = np.flatnonzero(level == i)
        result[rows] = np.maximum(values[low[rows]], values[high[rows] - step])
        values, step = np.maximum(values[:-step], values[step:]), 2 * step
    return result


def has_partner(group: np.ndarray, size: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Whether another set of the same group can be 80% alike, with rows sorted by group and size.

    ``left`` counts the shingles from the shared one on; two sets have no more in common
    than the smaller of the two counts, if that shingle is the first they share.
    """
    most = OF * left // LEAST + left - size
    order = (group << 32) + size
    low, high = np.searchsorted(group, group), np.searchsorted(order, (group << 32) + np.maximum(most, 0), "right")
    own = np.arange(len(group))
    return np.maximum(largest(most, low, np.minimum(own, high)), largest(most, own + 1, high)) >= size


def group_counts(hashes: np.ndarray) -> np.ndarray:
    """How many shingles fall into each group; two to four a group, in a power of two groups.

    A group is the hash's first bits, so adding neighbours
    gives the counts for half as many.
    """
    bits = max(3, (len(hashes) // 4).bit_length())
    return np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint8)


def marks(hashes: np.ndarray) -> np.ndarray:
    """Which of many small groups hold an odd number of shingles, as bits; there are one or two groups for each."""
    bits = max(3, len(hashes).bit_length())
    counts = np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.packbits((counts & 1).astype(bool))


def odd(held: np.ndarray, groups: int) -> np.ndarray:
    """The marks of a set for as many groups or fewer: merged groups are odd if an odd number of them were."""
    return np.bitwise_xor.reduce(np.unpackbits(held).reshape(groups, -1), axis=1)


def most_common(a: bytes, size_a: int, b: bytes, size_b: int) -> int:
    """A bound on common shingles: each group that is odd in one set alone has a shingle that only one holds."""
    groups = 8 * min(len(a), len(b))
    x, y = (odd(np.frombuffer(m, np.uint8), groups) for m in (a, b))
    return min(size_a, size_b, (size_a + size_b - int((x != y).sum())) // 2)


def matching(sizes: np.ndarray, held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs among some sets that ``most_common`` allows to be 80% alike, from their marks.

    Sets that can be alike have equally many groups, or one twice as many as the other.
    """
    lengths, pairs = np.array([len(m) for m in held]), []
    for length in np.unique(lengths):
        own = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        size, short = sizes[own], lengths[own] == length
        groups = np.stack([odd(held[i], 8 * length) for i in own]).astype(np.float32)
        both = groups @ groups.T
        left = size - np.diag(both)
        most = np.minimum(np.minimum(size[:, None], size), (left[:, None] + left) // 2 + both)
        enough = (most >= needed(size[:, None], size)) & (short[:, None] | short)
        pairs.append(own[np.stack(np.nonzero(np.triu(enough, 1)))])
    return tuple(np.concatenate(pairs, axis=1))


def fold(counts: np.ndarray, groups: int) -> np.ndarray:
    """The counts for fewer groups."""
    return counts.reshape(groups, -1).sum(axis=1, dtype=np.uint32)


def needed(a, b):
    """The fewest common shingles with which sets of these sizes are 80% alike."""
    return -(-LEAST * (a + b) // (LEAST + OF))
