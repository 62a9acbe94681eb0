"""Words of many texts as arrays: positions, 64-bit codes, and codes of word sequences.

A word is a run of bytes other than space and the five ASCII control
characters from tab to carriage return, which is also where ``bytes.split``
cuts.  Everything works on one bounded block of texts inside a task.
"""

from __future__ import annotations

import hashlib

import numpy as np

_STEP = 1 << 20  # bytes hashed at a time; bounds the working arrays
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW: np.ndarray | None = None
_INV: np.ndarray | None = None


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (invertible)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def sequence_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """Code of each run of ``n`` consecutive codes, built by doubling."""
    if len(codes) < n:
        return np.empty(0, np.uint64)
    size, power, part = 1, _BASE, codes
    out, done = None, 0
    while True:
        if n & size:
            if out is None:
                out, done = part, size
            else:
                # the longer part stands in front of what is already covered
                keep = len(codes) - (done + size) + 1
                out = part[:keep] * np.uint64(pow(_BASE, done, 1 << 64)) + out[size:size + keep]
                done += size
        if size * 2 > n:
            return mix(out + np.uint64(n))
        part = part[:-size] * np.uint64(power) + part[size:]
        power = power * power & _MASK
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value in each window of ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


class WordBlock:
    """The words of a list of texts (bytes or None), in order.

    ``buf`` holds the words joined by one space within a text and by a line
    feed between texts; ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: list[bytes | None], lower: bool = False):
        docs = [b" ".join((t.lower() if lower else t).split()) if t else b"" for t in texts]
        self._set(b"\n".join([d for d in docs if d]))
        full = np.fromiter(map(bool, docs), bool, len(docs))
        self.first = self.first[np.append(0, np.cumsum(full))]

    @classmethod
    def of_lines(cls, data: bytes) -> WordBlock:
        """From texts that are joined already; none is empty."""
        out = cls.__new__(cls)
        out._set(data)
        return out

    def _set(self, data: bytes) -> None:
        self.data, self.buf = data, np.frombuffer(data, np.uint8)
        if not data:
            self.starts = self.ends = np.empty(0, np.int64)
            self.first = np.zeros(1, np.int64)
            return
        gaps = np.flatnonzero((self.buf == 32) | (self.buf == 10))
        self.starts = np.append(0, gaps + 1)
        self.ends = np.append(gaps, len(data))
        self.first = np.concatenate(([0], np.flatnonzero(self.buf[gaps] == 10) + 1, [len(self.starts)]))

    def __len__(self) -> int:
        return len(self.starts)

    def codes(self) -> np.ndarray:
        """A 64-bit code per word: equal words have equal codes."""
        global _POW, _INV
        if _POW is None:
            _POW = _powers(_BASE, _STEP + 1)
            _INV = _powers(pow(_BASE, -1, 1 << 64), _STEP + 1)
        out = np.empty(len(self), np.uint64)
        at = 0
        while at < len(self):
            lo = self.starts[at]
            to = int(np.searchsorted(self.ends, lo + _STEP, side="right"))
            if to <= at:  # one word longer than a step
                word = self.data[lo:self.ends[at]]
                out[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
                at += 1
                continue
            part = self.buf[lo:self.ends[to - 1]]
            values = part.astype(np.uint64)
            values += np.uint64(1)
            values[(part == 32) | (part == 10)] = 0
            values *= _POW[:len(part)]
            starts = self.starts[at:to] - lo
            out[at:to] = np.add.reduceat(values, starts) * _INV[starts]
            at = to
        return mix(out)

    def sequence_ok(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on lie in one text."""
        size = np.diff(self.first)
        left = np.repeat(self.first[1:], size) - np.arange(len(self))
        return left[:max(0, len(self) - n + 1)] >= n
