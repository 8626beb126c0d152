"""Vectorized scanning of UTF-8 text inside Arrow batches: words, their hashes and positions.

Texts are looked at as bytes, a slice of a batch at a time, so memory stays at a
small multiple of ``SLICE_BYTES`` or of the longest text. Every class of separators
used here is ASCII, so splitting bytes equals splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


class Slice(NamedTuple):
    """Some consecutive rows of a batch: row numbers, their bytes and where each row begins."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray


_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of rows of about ``limit`` bytes; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hash before each byte, and the factors that undo the position."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * up[:-1], out=sums[1:])
    return sums, down


class WordScanner:
    """Finds words: runs of bytes outside ``separators``, optionally with A-Z lower-cased."""

    def __init__(self, separators: bytes, lower: bool = False):
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[list(separators)] = False
        self.fold = np.arange(256, dtype=np.uint8)
        if lower:
            self.fold[65:91] += 32
            self.is_word[65:91] = self.is_word[97:123]

    def scan(self, part: Slice) -> Words:
        inside = np.zeros(len(part.data) + 2, dtype=bool)
        inside[1:-1] = self.is_word[part.data]
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = part.bounds[1:-1]
        joined = cuts[inside[cuts] & inside[cuts + 1]]
        begins[joined] = ends[joined] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(ends)
        sums, down = prefix_hashes(self.fold[part.data])
        code = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
        row = np.searchsorted(part.bounds, start, side="right") - 1
        return Words(row, start, end, code)
