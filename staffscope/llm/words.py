"""Vectorised word and word-window hashing of whole texts.

Words are runs of bytes other than ASCII white space (0x20, 0x09-0x0D).  All
functions work on a bounded batch of documents at a time, so one task holds a
few dozen megabytes whatever its partition holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (SplitMix finaliser)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 7)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, BATCH_BYTES * 2)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def text_batches(batch: pa.RecordBatch, column: str = "text",
                 limit: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut an Arrow batch into slices of about ``limit`` bytes of text, with the texts as bytes.

    A null text becomes an empty one.  A single longer text is a slice of its own.
    """
    texts = batch.column(column)
    sizes = np.cumsum([0 if n is None else n for n in pc.binary_length(texts).to_pylist()] or [0])
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        part = batch.slice(start, end - start)
        yield part, [t or b"" for t in part.column(column).cast(pa.binary()).to_pylist()]
        start = end


def word_spans(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a line end, and where words start and end in them."""
    joined = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    change = np.flatnonzero(np.diff(_SPACE[raw], prepend=True))
    return raw, change[::2], change[1::2]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of a sequence, whose members are given as well-spread 64-bit values."""
    up, down = _powers(len(values))
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts in order, and where each text's words start.

    The second array has one entry more than there are texts.
    """
    raw, starts, ends = word_spans(texts, lower)
    hashes = span_hashes(_BYTE_VALUES[raw], starts, ends)
    at = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, at)


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int, seed: int = 0,
                  whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words that lie within one text.

    Returns the hashes, the index of each window's first word, and where each
    text's windows start in them.  A text with fewer words has no window, or one
    over all its words with ``whole_if_short``.
    """
    factor = pow(_BASE, 2 * seed + 3, 2**64)
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total += words[k : k + len(total)] * np.uint64(pow(factor, k + 1, 2**64))
    counts = np.diff(bounds)
    per_text = np.maximum(counts - size + 1, 0)
    first = np.repeat(bounds[:-1], per_text) + _within(per_text)
    hashes = mix(total[first], seed)
    if whole_if_short and (short := np.flatnonzero((counts > 0) & (counts < size))).size:
        lone = []
        for t in short:
            value = seed + 1
            for w in words[bounds[t] : bounds[t + 1]].tolist():
                value = (value * factor + w) % 2**64
            lone.append(value)
        place = np.concatenate(([0], np.cumsum(per_text)))[short]
        hashes = np.insert(hashes, place, mix(np.array(lone, np.uint64), seed + 1))
        first = np.insert(first, place, bounds[:-1][short])
        per_text[short] = 1
    return hashes, first, np.concatenate(([0], np.cumsum(per_text)))


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of consecutive groups of these sizes."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def to_planes(values: np.ndarray) -> bytes:
    """Fixed-width integers with their first bytes together, then their second bytes, and so on.

    High bytes of small numbers are then long runs of zeros, which the compression
    of shuffled data removes.
    """
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, dtype) -> np.ndarray:
    """The inverse of ``to_planes``."""
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).reshape(-1).view(dtype)
