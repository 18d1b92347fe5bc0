"""Elias-Fano coding of ascending integers, searched in place with array operations.

Low bits are packed side by side.  High parts are a bit string with a one for each
value and a zero for each step of the high part.  A directory counts the zeros before
each 64-bit word, so any value or successor is found without decoding the others.
"""

from __future__ import annotations

import numpy as np

_ONE, _WORD = np.uint64(1), 64


def encode(values: np.ndarray) -> np.ndarray:
    """Ascending unsigned integers as one array of 64-bit words."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
    lows = (values & np.uint64((1 << low_bits) - 1)).view(np.uint8).reshape(n, 8)
    packed = np.packbits(np.unpackbits(lows, axis=1, bitorder="little", count=low_bits), bitorder="little") if low_bits and n else np.zeros(0, np.uint8)
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    bits = np.zeros(((int(ones[-1]) if n else 0) // _WORD + 2) * _WORD, bool)
    bits[ones] = True
    high = np.packbits(bits, bitorder="little").view(np.uint64)
    counts = np.bitwise_count(high).astype(np.int64)
    zeros = np.arange(len(high)) * _WORD - (np.cumsum(counts) - counts)
    low = np.zeros(len(packed) // 8 + 2, np.uint64)
    low.view(np.uint8)[: len(packed)] = packed
    return np.concatenate((np.array([n, low_bits, len(low), len(high)], np.uint64), low, high, zeros.astype(np.uint64)))


class EliasFano:
    """Reads an encoded, possibly memory-mapped array."""

    def __init__(self, words: np.ndarray) -> None:
        self.n, self.low_bits, n_low, n_high = (int(x) for x in words[:4])
        self.low, self.high, self.zeros = np.split(words[4 : 4 + n_low + 2 * n_high], [n_low, n_low + n_high])

    def _select(self, k: np.ndarray, one: bool) -> np.ndarray:
        """Position of the k-th one or zero."""
        before = np.arange(len(self.zeros), dtype=np.int64) * _WORD - self.zeros.astype(np.int64) if one else self.zeros.astype(np.int64)
        word = np.searchsorted(before, k, "right") - 1
        left, bits = k - before[word], self.high[word] if one else ~self.high[word]
        place = word * _WORD
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            further = left >= count
            left = left - np.where(further, count, 0)
            bits = np.where(further, bits >> np.uint64(width), bits)
            place = place + np.where(further, width, 0)
        return place

    def _lows(self, i: np.ndarray) -> np.ndarray:
        at = i * self.low_bits
        word, shift = at // _WORD, (at % _WORD).astype(np.uint64)
        upper = np.where(shift > 0, self.low[word + 1] << ((np.uint64(_WORD) - shift) % np.uint64(_WORD)), np.uint64(0))
        return ((self.low[word] >> shift) | upper) & np.uint64((1 << self.low_bits) - 1)

    def at(self, i: np.ndarray) -> np.ndarray:
        """The i-th values."""
        i = np.asarray(i, np.int64)
        return ((self._select(i, True) - i).astype(np.uint64) << np.uint64(self.low_bits)) | self._lows(i)

    def all(self) -> np.ndarray:
        """All values in order."""
        bits = np.unpackbits(np.ascontiguousarray(self.high).view(np.uint8), bitorder="little")
        i = np.arange(self.n)
        return ((np.flatnonzero(bits)[: self.n] - i).astype(np.uint64) << np.uint64(self.low_bits)) | self._lows(i)

    def find(self, values: np.ndarray, start: np.ndarray | int = 0, stop: np.ndarray | None = None) -> np.ndarray:
        """Indexes of the values, or -1, each searched from ``start`` up to ``stop``."""
        values = np.asarray(values, np.uint64)
        if not self.n or not len(values):
            return np.full(len(values), -1)
        last = len(self.high) * _WORD - self.n - 1  # number of the last zero
        high = np.minimum(values >> np.uint64(self.low_bits), np.uint64(last)).astype(np.int64)
        low = values & np.uint64((1 << self.low_bits) - 1)
        left = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) + 1 - high, 0)
        end = self._select(high, False) - high
        left, end = np.maximum(left, start), end if stop is None else np.minimum(end, stop)
        right = end.copy()
        while (open_ := np.flatnonzero(left < right)).size:
            middle = (left[open_] + right[open_]) // 2
            less = self._lows(middle) < low[open_]
            left[open_[less]] = middle[less] + 1
            right[open_[~less]] = middle[~less]
        known = np.flatnonzero(left < end)
        known = known[(self._lows(left[known]) == low[known]) & ((values[known] >> np.uint64(self.low_bits)).astype(np.int64) == high[known])]
        found = np.full(len(values), -1)
        found[known] = left[known]
        return found
