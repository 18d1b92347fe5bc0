"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Two permutations give all signature coordinates: the first scatters the
shingles, and the second is applied after a circular shift that differs for
each coordinate.  Bands of coordinates propose pairs; the full shingle sets
decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.components import connected_components
from staffscope.llm.tables import saved, texts_of
from staffscope.llm.words import mix, text_batches, window_hashes, word_hashes
from staffscope.llm.worker_memory import let_go
from staffscope.session import work_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# 32 bands of 4 coordinates miss a pair at the threshold with a chance of 5 in a million.
BANDS, ROWS = 32, 4
# Documents that one task compares with each other.
BLOCK_DOCUMENTS = 2000


def near_duplicates(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Returns ``doc_id, n_shingles, component_id, kept`` for each row of ``documents``
    that has an id.  Shingles are runs of five words in lower case; a shorter text
    is one shingle.  Two documents are linked when the intersection of their sets
    is at least ``percent`` per cent of the union.  ``component_id`` is the smallest
    id in the group, and only that document is kept.  A null or blank text has no
    shingles and stays alone.  Repeated rows get equal results.
    """
    folder = work_dir(documents.sparkSession, "near-dedup")
    texts = texts_of(documents)
    features = saved(texts.mapInArrow(_features, "doc_id long, row_key long, n_shingles long, set_a long, set_b long, bands array<long>"),
                     folder, "features")
    # Equal sets form one class, so thousands of exact copies cost one row from here on.
    classes = saved(features.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                    .agg(F.min(F.struct("doc_id", "row_key")).alias("first"), F.first("bands").alias("bands"))
                    .select("set_a", "set_b", "n_shingles", "first.doc_id", "first.row_key", "bands"),
                    folder, "classes")
    groups = _linked_classes(classes, texts, percent, folder)
    named = (classes.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
             .select("set_a", "set_b", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
    return (features.join(named, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _linked_classes(classes: DataFrame, texts: DataFrame, percent: int, folder: str) -> DataFrame:
    """Components of classes, as ``id, component``.

    Classes that share a bucket, directly or through others, form a neighbourhood, and
    every link lies within one.  Tasks compare whole neighbourhoods by their shingle
    sets.  A large one is cut into blocks of which each two meet in a task.  A task
    returns only links that join two groups, so never more than it has documents.
    """
    banded = classes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a != last").drop("last")
    proposed = saved(banded.join(shared, "bucket").where("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct(), folder, "proposed")
    near = connected_components(proposed, f"{folder}/neighbourhoods").select(F.col("id").alias("doc_id"), F.col("component").alias("place"))
    sizes = near.groupBy("place").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    shares = max(1, near.count() // BLOCK_DOCUMENTS)

    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    met = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("place"), F.lit(shares)))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.xxhash64("place", F.least(own, other), F.greatest(own, other))))
    dealt = near.join(sizes, "place").select("doc_id", met.alias("tasks")).join(classes.select("doc_id", "row_key"), "doc_id")
    compared = (texts.select("row_key", "text").join(dealt, "row_key").dropDuplicates(["row_key"])
                .select("doc_id", "text", F.explode("tasks").alias("task")))
    links = compared.groupBy("task").applyInArrow(lambda block: _links(block, percent), "a long, b long")
    return connected_components(saved(links, folder, "links"), f"{folder}/components")


def _links(block: pa.Table, percent: int) -> pa.Table:
    """Links that join the similar documents of a block, found through lists of the documents that hold each shingle."""
    ids = block.column("doc_id").to_numpy()
    sets = [s for batch in block.select(["text"]).to_batches() for _, texts in text_batches(batch) for s in _shingle_sets(texts)]
    sizes = np.array([s.size for s in sets])
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holder = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    begin = np.cumsum(holders) - holders
    group, links = np.arange(len(sets)), []
    for k, own in enumerate(np.split(shingle, np.cumsum(sizes)[:-1])):
        own = own[holders[own] > 1]
        if not own.size:
            continue
        counts = holders[own]
        at = np.repeat(begin[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        both = np.bincount(holder[at], minlength=len(sets))
        similar = np.flatnonzero(100 * both >= percent * (sizes + sizes[k] - both))
        groups, first = np.unique(group[similar], return_index=True)
        for other, example in zip(groups.tolist(), similar[first].tolist(), strict=True):
            if other != group[k]:
                links.append((ids[k], ids[example]))
                group[group == other] = group[k]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    words, bounds = word_hashes(texts, lower=True)
    hashes, _, starts = window_hashes(words, bounds, SHINGLE_WORDS, whole_if_short=True)
    return [np.unique(hashes[s:e]) for s, e in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, 128-bit set fingerprint and band hashes of each text."""
    let_go()
    for batch in batches:
        for part, texts in text_batches(batch):
            sets = _shingle_sets(texts)
            sizes = np.array([s.size for s in sets])
            full = np.flatnonzero(sizes)
            sums, bands = np.zeros((2, len(sets)), np.uint64), np.zeros((len(sets), BANDS), np.uint64)
            if full.size:
                hashes = np.concatenate(sets)
                starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                for k in range(2):
                    sums[k, full] = np.add.reduceat(mix(hashes, k + 1), starts)
                bands[full] = _band_hashes(signatures(hashes, starts))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row_key"), pa.array(sizes, pa.int64()),
                 pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.reshape(-1).view(np.int64))],
                names=["doc_id", "row_key", "n_shingles", "set_a", "set_b", "bands"])


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Circulant MinHash signatures, a row per set, of the sets that begin at ``starts``."""
    scattered = (mix(hashes) >> np.uint64(32)).astype(np.uint32)  # first permutation
    result = np.empty((len(starts), BANDS * ROWS), np.uint32)
    x, high = np.empty_like(scattered), np.empty_like(scattered)
    for shift in range(BANDS * ROWS):
        np.add(scattered, np.uint32(shift), out=x)  # circular shift, then the second permutation
        for bits, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            np.right_shift(x, np.uint32(bits), out=high)
            np.bitwise_xor(x, high, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        np.right_shift(x, np.uint32(16), out=high)
        np.bitwise_xor(x, high, out=x)
        result[:, shift] = np.minimum.reduceat(x, starts)
    return result


def _band_hashes(signature: np.ndarray) -> np.ndarray:
    rows = signature.reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
    for k in range(ROWS):
        total = mix(total ^ rows[:, :, k], k)
    return total
