"""A full-text index of a sequence of symbols: suffix array, wavelet matrix, sampled positions.

Symbols are whole numbers; 0 separates stretches, and nothing is found across
it.  Searches and look-ups take many patterns or rows at a time.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 8  # every so many positions are stored; the others are reached from them


class _Bits:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        data = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(data)] = data
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The places of all suffixes in order; of two separators, the earlier is the smaller.

    Ranks by the first 1, 2, 4, ... symbols; only suffixes that still tie are sorted again.
    """
    n = len(symbols)
    key = np.where(symbols == 0, np.arange(n), symbols.astype(np.int64) + n)
    out = np.argsort(key, kind="stable")
    rank = np.zeros(n + 1, np.int64)
    rows, size, key = np.arange(n), 1, key[out]
    while len(rows):
        head = np.ones(len(rows), bool)
        head[1:] = key[1:] != key[:-1]
        heads = np.flatnonzero(head)
        group = np.cumsum(head) - 1
        rank[out[rows]] = rows[heads][group] + 1  # 0 is the end
        ties = np.diff(np.append(heads, len(rows)))[group] > 1
        rows = rows[ties]
        suffix = out[rows]
        key = rank[suffix] * (n + 1) + rank[np.minimum(suffix + size, n)]
        order = np.argsort(key, kind="stable")
        out[rows], key = suffix[order], key[order]
        size *= 2
    return out


class FMIndex:
    """Finds sequences in ``symbols``, an array of small whole numbers."""

    def __init__(self, symbols: np.ndarray):
        n, order = len(symbols), suffix_array(symbols)
        before = symbols[order - 1]
        before[order == 0] = 0  # in front of the first symbol
        self.size, largest = n, int(symbols.max(initial=0))
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=largest + 1))))
        # A stretch's first place is stored, so no look-up walks past it.
        stored = (order % SAMPLED == 0) | (before == 0)
        self.stored, self.places = _Bits(stored), order[stored]
        self.levels: list[tuple[int, _Bits, int]] = []
        for level in reversed(range(max(1, largest.bit_length()))):
            ones = (before >> level & 1).astype(bool)
            self.levels.append((level, _Bits(ones), n - int(np.count_nonzero(ones))))
            before = np.concatenate((before[~ones], before[ones]))
        self.start = np.zeros(largest + 1, np.int64)  # of each symbol in the lowest level
        self.start = self._down(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many times ``symbol`` stands before row ``at`` of the preceding symbols."""
        for level, bits, zeros in self.levels:
            ones = bits.rank(at)
            at = np.where(symbol >> level & 1, zeros + ones, at - ones)
        return at - self.start[symbol]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end of the suffixes that begin with each pattern (a row of ``patterns``)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        live = np.arange(len(patterns))
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[live, column]
            known = symbol < len(self.start)
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.first[symbol] + self._down(symbol, low[live])
            high[live] = self.first[symbol] + self._down(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The places in the sequence of the suffixes in ``rows``."""
        out, rows = np.zeros(len(rows), np.int64), rows.copy()
        live, steps = np.arange(len(rows)), 0
        while len(live):
            here = self.stored.get(rows[live])
            done = live[here]
            out[done] = self.places[self.stored.rank(rows[done])] + steps
            live = live[~here]
            rows[live] = self._previous(rows[live])
            steps += 1
        return out

    def _previous(self, at: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that begin one place earlier."""
        symbol = np.zeros(len(at), np.int64)
        for level, bits, zeros in self.levels:
            one, ones = bits.get(at), bits.rank(at)
            symbol |= one.astype(np.int64) << level
            at = np.where(one, zeros + ones, at - ones)
        return self.first[symbol] + at - self.start[symbol]
