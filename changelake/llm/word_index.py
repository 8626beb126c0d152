"""A full-text index over word codes: suffix order, Burrows-Wheeler transform and wavelet ranks.

Built in numpy for one shard of text at a time. Phrases are found by backward search,
all phrases at once; their places come from sampled suffix positions.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def pair_order(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """The order of rows by (major, minor), non-negative integers."""
    place = max(int(len(major) - 1).bit_length(), 1)
    low = max(int(minor.max()).bit_length(), 1)
    if int(major.max()).bit_length() + low + place > 64:
        return np.lexsort((minor, major))
    packed = (major.astype(np.uint64) << np.uint64(low + place)) | (minor.astype(np.uint64) << np.uint64(place))
    packed |= np.arange(len(major), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << place) - 1)).astype(np.int64)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by prefix doubling.

    After each doubling only suffixes that still tie are sorted again.
    """
    n = len(symbols)
    rank = symbols.astype(np.int64) + 1
    ahead = np.append(rank[1:], 0)
    order = pair_order(rank, ahead)
    fresh = np.concatenate(([True], (rank[order][1:] != rank[order][:-1]) | (ahead[order][1:] != ahead[order][:-1])))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    width = 2
    while True:
        tied = ~(fresh & np.append(fresh[1:], True))
        slots = np.flatnonzero(tied)
        if not len(slots):
            return order
        at = order[slots]
        group = rank[at]
        following = np.where(at + width < n, rank[np.minimum(at + width, n - 1)] + 1, 0)
        inner = pair_order(group, following)
        at, group, following = at[inner], group[inner], following[inner]
        order[slots] = at
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (following[1:] != following[:-1])))
        fresh[slots] = new
        rank[at] = np.maximum.accumulate(np.where(new, slots, 0))
        width *= 2


class WordIndex:
    """Backward search over a sequence of symbols in ``range(sigma)``."""

    def __init__(self, symbols: np.ndarray, sigma: int):
        symbols = np.append(symbols + 1, 0)  # ends with a symbol of its own, smaller than all others
        order = suffix_order(symbols)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=sigma + 1))))
        row = symbols[order - 1].astype(np.int32)
        self.last = row
        sampled = order % SAMPLE == 0
        self.sampled = sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.places = order[sampled]
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(max(int(sigma).bit_length(), 1))):
            ones = (row >> bit) & 1 == 1
            count = np.zeros(len(row) + 1, dtype=np.int32)
            np.cumsum(ones, out=count[1:])
            self.levels.append((bit, count, len(row) - int(count[-1])))
            row = np.concatenate((row[~ones], row[ones]))

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``upto`` entries of the transform."""
        start, end = np.zeros_like(upto), upto
        for bit, ones, zeros in self.levels:
            high = (symbol >> bit) & 1 == 1
            a, b = ones[start], ones[end]
            start, end = np.where(high, zeros + a, start - a), np.where(high, zeros + b, end - b)
        return end - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase number, place)`` of every occurrence of every phrase (rows padded on the right)."""
        live = np.arange(len(phrases))
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        for step in range(1, phrases.shape[1] + 1):
            going = live[lengths[live] >= step]
            if not len(going):
                break
            symbol = phrases[going, lengths[going] - step].astype(np.int64) + 1
            low[going] = self.before[symbol] + self.rank(symbol, low[going])
            high[going] = self.before[symbol] + self.rank(symbol, high[going])
            live = live[low[live] < high[live]]
        count = high[live] - low[live]
        which = np.repeat(live, count)
        rows = np.repeat(low[live] - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(int(count.sum()))
        return which, self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text places of rows in suffix order: step back to the nearest sampled suffix."""
        place = np.zeros(len(rows), dtype=np.int64)
        walking, steps = np.arange(len(rows)), 0
        rows = rows.copy()
        while len(walking):
            done = self.sampled[rows[walking]]
            place[walking[done]] = self.places[self.sample_rank[rows[walking[done]]]] + steps
            walking, steps = walking[~done], steps + 1
            symbol = self.last[rows[walking]].astype(np.int64)
            rows[walking] = self.before[symbol] + self.rank(symbol, rows[walking])
        return place
