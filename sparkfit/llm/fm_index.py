"""An FM-index over a sequence of integer symbols, built and searched with NumPy.

The index keeps the Burrows-Wheeler transform of the sequence in a wavelet
matrix. Patterns are found by backward search, all patterns at once; the place
of an occurrence comes from the nearest sampled suffix position.
"""

from __future__ import annotations

import numpy as np


class RankedBits:
    """A bit vector that counts the ones before any position in constant time."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.words), out=self.before[1:])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    rank, step = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        following = np.zeros_like(rank)
        following[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 1) + following
        order = np.argsort(key, kind="stable")
        changes = np.diff(key[order]) != 0
        rank[order] = np.concatenate([[0], np.cumsum(changes)])
        if changes.all():
            return order
        step *= 2


class FMIndex:
    """Index of ``symbols``, which are integers from 1; 0 marks the end and is added here."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 32):
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_array(text)
        self.size = len(text)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = list(range(int(text.max()).bit_length()))[::-1]
        column = text[order - 1]
        self.bits: list[RankedBits] = []
        self.zeros: list[int] = []
        for level in self.levels:
            ones = (column >> level) & 1 != 0
            self.bits.append(RankedBits(ones))
            self.zeros.append(int(len(ones) - ones.sum()))
            column = np.concatenate([column[~ones], column[ones]])
        sampled = order % sample_every == 0
        self.sampled = RankedBits(sampled)
        self.samples = order[sampled]

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands in the transform before position ``at``."""
        start = np.zeros_like(at)
        for level, bits, zeros in zip(self.levels, self.bits, self.zeros):
            one = (symbol >> level) & 1 != 0
            start_ones, at_ones = bits.ones(start), bits.ones(at)
            start = np.where(one, zeros + start_ones, start - start_ones)
            at = np.where(one, zeros + at_ones, at - at_ones)
        return at - start

    def _symbol(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for level, bits, zeros in zip(self.levels, self.bits, self.zeros):
            one, ones = bits[at], bits.ones(at)
            symbol |= one.astype(np.int64) << level
            at = np.where(one, zeros + ones, at - ones)
        return symbol

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges ``[low, high)`` of all patterns.

        Each row of ``patterns`` ends with its pattern, whose length is in ``lengths``.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size)
        for step in range(1, patterns.shape[1] + 1):
            live = np.flatnonzero((lengths >= step) & (low < high))
            symbol = patterns[live, -step].astype(np.int64)
            absent = symbol >= len(self.smaller) - 1
            high[live[absent]] = low[live[absent]]
            live, symbol = live[~absent], symbol[~absent]
            low[live] = self.smaller[symbol] + self._rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self._rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in the given rows of the suffix order."""
        found = np.empty(len(rows), np.int64)
        waiting, at, steps = np.arange(len(rows)), rows.astype(np.int64), 0
        while len(waiting):
            known = self.sampled[at]
            found[waiting[known]] = self.samples[self.sampled.ones(at[known])] + steps
            waiting, at = waiting[~known], at[~known]
            symbol = self._symbol(at)
            at = self.smaller[symbol] + self._rank(symbol, at)
            steps += 1
        return found
