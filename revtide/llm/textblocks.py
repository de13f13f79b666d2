"""Vectorised word tables over Arrow text columns.

Operators that read whole texts inside ``mapInArrow`` share these helpers.
An Arrow string column is one contiguous UTF-8 buffer, so words are found and
hashed with numpy over thousands of documents at a time.  Blocks hold whole
documents and about ``BLOCK_BYTES`` of text, which bounds the memory of a task
whatever the length of the Arrow batches; one longer document makes one
longer block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

# An odd multiplier has an inverse modulo 2**64, so the hash of any substring
# follows from two prefix sums.
_BASE = 0x9E3779B97F4A7C15 | 3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Digits, ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    ALPHANUMERIC[_first : _last + 1] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 4096), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


class SubstringHasher:
    """Hashes of any substrings of ``data`` (bytes as ``uint8``), equal for equal content."""

    def __init__(self, data: np.ndarray):
        self._inverse = _power_table(len(data) + 1)[1]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _powers[0][: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Block:
    """Some whole documents of a batch: rows ``first`` to ``first + len(bounds) - 1``.

    Text ``k`` is ``data[bounds[k]:bounds[k + 1] - 1]``; one newline follows each text.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a block in text order; ``row`` is the document's place in the block."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    counts: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each document's first word, and the number of all words."""
        return np.concatenate(([0], np.cumsum(self.counts)))


def blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole documents (null texts are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    block_of = np.cumsum(sizes) // block_bytes
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(block_of)) + 1, [len(sizes)])) if len(sizes) else [0]
    for first, last in zip(cuts[:-1], cuts[1:]):
        part = pc.fill_null(texts.slice(first, last - first), b"")
        joined = pc.binary_join_element_wise(part, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
        offsets = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1, joined.offset * 8)
        data = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        yield Block(int(first), data, offsets - offsets[0])


def words(block: Block, is_word: np.ndarray) -> Words:
    """Maximal runs of bytes for which the 256-entry table ``is_word`` holds."""
    inside = np.zeros(len(block.data) + 1, np.int8)
    inside[1:] = is_word[block.data]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    edges = np.searchsorted(start, block.bounds)
    counts = np.diff(edges)
    return Words(start, end, np.repeat(np.arange(block.rows), counts), counts)


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words and the index of each one's first word.

    A document with fewer words, but not none, gives its whole sequence as one.
    """
    first = np.concatenate(([0], np.cumsum(counts)))[:-1]
    room = np.repeat(first + np.maximum(counts - size, 0), counts)
    at = np.flatnonzero(np.arange(len(hashes)) <= room)
    at = at[(counts >= size).repeat(counts)[at] | np.isin(at, first[counts > 0])] if len(at) else at
    last = np.repeat(first + counts, counts)
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = at + k < last[at]
        out[there] = mix(out[there] * np.uint64(_BASE) + hashes[np.minimum(at + k, len(hashes) - 1)][there])
    return out, at
