"""Removal of passages that an earlier document already holds.

A count-min sketch of all 13-word windows tells which windows may occur more than
once.  It can only overestimate, so a second pass that groups just those windows
exactly loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.shared_files import mapped, write_once
from staffscope.llm.tables import saved, texts_of
from staffscope.llm.words import from_planes, text_batches, to_planes, window_hashes, word_hashes
from staffscope.llm.worker_memory import let_go
from staffscope.session import work_dir

WINDOW_WORDS = 13
SKETCH_ROWS = 2
SLICE_BITS = 24
# A row of the sketch has at most this many cells (512 MB of bits).  Beyond some
# two billion windows more of them pass the sketch; the result stays the same.
MAX_ROW_BITS = 32
# Text whose windows are sorted and thinned out together within a task.
GATHER_BYTES = 16 << 20
SHARD_BYTES = 16 << 20

_COVERED = "bucket int, row_keys binary, doc binary, start binary"
_FOUND = f"shard int, {_COVERED}, first binary, second binary, ids binary"


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Cut every word covered by a window that also starts in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, kept`` for each row of ``documents`` that
    has an id; ``kept`` is the remaining words joined by single spaces.  Windows are
    judged on the input, not on what is left.  Texts of fewer than 13 words have no
    window.  A null text has no words.  Rows that share an id never cut each other.
    """
    folder = work_dir(documents.sparkSession, "substring-dedup")
    texts = texts_of(documents)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    row_bits = min(MAX_ROW_BITS, max(SLICE_BITS, (n_bytes // 3).bit_length()))
    _write_sketch(texts, row_bits, folder)
    buckets = max(1, n_bytes // SHARD_BYTES)
    covered = _covered_windows(texts, row_bits, buckets, folder)
    # Both sides meet in buckets of about equal size, by hash of the row.
    spread = texts.withColumn("bucket", F.pmod("row_key", F.lit(buckets)).cast("int"))
    return spread.groupBy("bucket").cogroup(covered.groupBy("bucket")).applyInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")


def _cells(hashes: np.ndarray, row: int, row_bits: int) -> np.ndarray:
    """The cell of each window in one row of the sketch."""
    return (hashes * np.uint64((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)[row])) >> np.uint64(64 - row_bits)


def _gathered(batches: Iterator[pa.RecordBatch], use) -> Iterator[tuple[list, list]]:
    """Call ``use`` on small slices of a partition; hand out its results for ``GATHER_BYTES`` of text at a time."""
    let_go()
    rows, results, size = [], [], 0
    for batch in batches:
        for part, texts in text_batches(batch):
            rows.append(part.select(["doc_id", "row_key"]))
            results.append(use(texts))
            size += sum(map(len, texts))
            if size >= GATHER_BYTES:
                yield rows, results
                rows, results, size = [], [], 0
    if results:
        yield rows, results


def _write_sketch(texts: DataFrame, row_bits: int, folder: str) -> None:
    """Sketch each part of the corpus, merge the parts slice by slice and write which cells count two or more."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def windows(part: list[bytes]) -> np.ndarray:
            return window_hashes(*word_hashes(part), WINDOW_WORDS)[0]

        for _, found in _gathered(batches, windows):
            hashes, slices, cells = np.concatenate(found), [], []
            for row in range(SKETCH_ROWS):
                own = np.sort(_cells(hashes, row, row_bits))
                own = own[np.concatenate((np.ones(min(2, own.size), bool), own[2:] != own[:-2]))]  # 2 stands for any more
                numbers, starts = np.unique(own >> np.uint64(SLICE_BITS), return_index=True)
                for number, part in zip(numbers.tolist(), np.split(own, starts[1:]), strict=False):
                    slices.append((row << (row_bits - SLICE_BITS)) + number)
                    cells.append(to_planes(np.diff(part & np.uint64(2**SLICE_BITS - 1), prepend=np.uint64(0)).astype(np.uint32)))
            yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(cells, pa.binary())], names=["slice", "cells"])

    def merge(part: pa.Table) -> pa.Table:
        once, more = np.zeros(2**SLICE_BITS, bool), np.zeros(2**SLICE_BITS, bool)
        for data in part.column("cells"):
            cells = np.cumsum(from_planes(data.as_py(), np.uint32))
            more[cells[1:][cells[1:] == cells[:-1]]] = True
            more[cells[once[cells]]] = True
            once[cells] = True
        number = part.column("slice")[0].as_py()
        write_once(f"{folder}/sketch/{number}", np.packbits(more).tobytes())
        return pa.table({"slice": pa.array([number], pa.int32()), "repeated": pa.array([int(more.sum())], pa.int64())})

    parts = texts.select("doc_id", "row_key", "text").mapInArrow(sketch, "slice int, cells binary")
    saved(parts.groupBy("slice").applyInArrow(merge, "slice int, repeated long"), folder, "sketch-sizes")


def _may_repeat(hashes: np.ndarray, row_bits: int, folder: str) -> np.ndarray:
    """Indexes of the windows that the sketch counts at least twice."""
    left = np.arange(len(hashes))
    for row in range(SKETCH_ROWS):
        cells = _cells(hashes[left], row, row_bits)
        slices = (cells >> np.uint64(SLICE_BITS)).astype(np.uint16)
        order = np.argsort(slices, kind="stable")
        numbers, starts = np.unique(slices[order], return_index=True)
        keep = np.zeros(len(left), bool)
        for number, part in zip(numbers.tolist(), np.split(order, starts[1:]), strict=False):
            bits = mapped(f"{folder}/sketch/{(row << (row_bits - SLICE_BITS)) + number}")
            at = (cells[part] & np.uint64(2**SLICE_BITS - 1)).astype(np.int64)
            keep[part] = (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
        left = left[keep]
    return left


def _covered_windows(texts: DataFrame, row_bits: int, shards: int, folder: str) -> DataFrame:
    """Windows that a document with a smaller id holds too, as packed lists for each bucket of documents.

    A task settles the windows of its own documents first and passes on only the
    smallest id for each, so a passage that a third of the corpus shares reaches
    the exact grouping once per task.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def candidates(part: list[bytes]) -> tuple:
            words, bounds = word_hashes(part)
            hashes, first, starts = window_hashes(words, bounds, WINDOW_WORDS)
            at = _may_repeat(hashes, row_bits, folder)
            second = window_hashes(words, bounds, WINDOW_WORDS, seed=1)[0][at] >> np.uint64(32)
            doc = np.searchsorted(starts, at, "right") - 1
            return hashes[at], second.astype(np.uint32), doc, (first[at] - bounds[doc]).astype(np.uint32), len(part)

        for rows, found in _gathered(batches, candidates):
            rows = pa.Table.from_batches(rows)
            ids, keys = (rows.column(c).to_numpy() for c in ("doc_id", "row_key"))
            base = np.cumsum([0, *(f[4] for f in found)])
            first, second, start = (np.concatenate([f[k] for f in found]) for k in (0, 1, 3))
            doc = np.concatenate([f[2] + b for f, b in zip(found, base[:-1], strict=True)]).astype(np.uint32)
            first, second, doc, start, covered = _by_window(first, second, doc, start, ids)
            yield from _packed(doc[covered], start[covered], keys, shards)
            first, second, doc, start = (x[~covered] for x in (first, second, doc, start))
            shard = (first % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            numbers, cuts = np.unique(shard[order], return_index=True)
            for number, part in zip(numbers.tolist(), np.split(order, cuts[1:]), strict=False):
                used, own = np.unique(doc[part], return_inverse=True)
                yield _rows(_FOUND, shard=[number], first=[to_planes(np.diff(first[part], prepend=np.uint64(0)))], second=[to_planes(second[part])],
                                  doc=[to_planes(own.astype(np.uint32))], start=[to_planes(start[part])],
                                  ids=[to_planes(ids[used])], row_keys=[to_planes(keys[used])])

    def settle(part: pa.Table) -> pa.Table:
        known = part.column("first").is_null()
        names = [c.split()[0] for c in _COVERED.split(", ")]
        settled = part.filter(known).select(names)
        rows = part.filter(pc.invert(known)).to_pylist()
        if not rows:
            return settled
        first = np.concatenate([np.cumsum(from_planes(r["first"], np.uint64), dtype=np.uint64) for r in rows])
        second, start = (np.concatenate([from_planes(r[c], np.uint32) for r in rows]) for c in ("second", "start"))
        ids, keys = (np.concatenate([from_planes(r[c], np.int64) for r in rows]) for c in ("ids", "row_keys"))
        base = np.cumsum([0, *(len(r["ids"]) // 8 for r in rows)])
        doc = np.concatenate([from_planes(r["doc"], np.uint32) + np.uint32(b) for r, b in zip(rows, base[:-1], strict=True)])
        _, _, doc, start, covered = _by_window(first, second, doc, start, ids)
        found = [b.select(names) for b in _packed(doc[covered], start[covered], keys, shards)]
        return pa.concat_tables([settled, pa.Table.from_batches(found, settled.schema)])

    found = texts.select("doc_id", "row_key", "text").mapInArrow(find, _FOUND)
    return found.groupBy("shard").applyInArrow(settle, _COVERED)


def _by_window(first, second, doc, start, ids) -> tuple:
    """Sort occurrences by window, and tell which lie in a document with a larger id than the window's smallest."""
    order = np.lexsort((second, first))
    first, second, doc, start = (x[order] for x in (first, second, doc, start))
    if not len(first):
        return first, second, doc, start, np.zeros(0, bool)
    new = np.concatenate(([True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
    own = ids[doc]
    smallest = np.minimum.reduceat(own, np.flatnonzero(new))
    return first, second, doc, start, own > smallest[np.cumsum(new) - 1]


def _packed(doc: np.ndarray, start: np.ndarray, keys: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """A row for each bucket with the documents and starts of its covered windows."""
    bucket = keys[doc] % buckets
    order = np.lexsort((start, doc, bucket))
    numbers, cuts = np.unique(bucket[order], return_index=True)
    for number, part in zip(numbers.tolist(), np.split(order, cuts[1:]), strict=False):
        used, own = np.unique(doc[part], return_inverse=True)
        yield _rows(_FOUND, shard=[number], bucket=[number], row_keys=[to_planes(keys[used])], doc=[to_planes(np.diff(own.astype(np.uint32), prepend=np.uint32(0)))],
                    start=[to_planes(np.diff(start[part], prepend=np.uint32(0)))])


def _rows(schema: str, **columns: list) -> pa.RecordBatch:
    """One row; columns that are not given are null."""
    kinds = dict(c.split() for c in schema.split(", "))
    return pa.RecordBatch.from_arrays([pa.array(columns.get(c, [None]), pa.int32() if k == "int" else pa.binary()) for c, k in kinds.items()], names=[*kinds])


def _cut(documents: pa.Table, covered: pa.Table) -> pa.Table:
    """Remove the covered words of a bucket's documents."""
    let_go()
    keys, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for row in covered.to_pylist():
        doc = np.cumsum(from_planes(row["doc"], np.uint32), dtype=np.uint32)
        keys.append(from_planes(row["row_keys"], np.int64)[doc])
        starts.append(np.cumsum(from_planes(row["start"], np.uint32), dtype=np.uint32))
    keys, starts = np.concatenate(keys), np.concatenate(starts).astype(np.int64)
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    own_keys = documents.column("row_key").to_numpy()
    begin, end = np.searchsorted(keys, own_keys), np.searchsorted(keys, own_keys, "right")
    n_words, n_removed, kept = [], [], []
    for text, first, last in zip(documents.column("text").cast(pa.binary()), begin.tolist(), end.tolist(), strict=True):
        words = (text.as_py() or b"").split()
        n_words.append(len(words))
        if first < last:
            depth = np.zeros(len(words) + 1, np.int32)
            own = np.unique(starts[first:last])
            depth[own] += 1
            depth[own + WINDOW_WORDS] -= 1
            words = [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
        n_removed.append(n_words[-1] - len(words))
        kept.append(b" ".join(words))
    return pa.table({"doc_id": documents.column("doc_id"), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                     "kept": pa.array(kept, pa.binary()).cast(pa.string())})
