"""N-gram language model in an Elias-Fano trie of memory-mapped levels.

The first level holds the words as ascending hashes, each further one the successors
of the n-grams before it in ascending order, up to the model's order.  Ascending
pointers lead from an n-gram to its successors.  Each n-gram has its discounted
probability after its context, and each context the weight that it leaves to the
shorter one (interpolated absolute discounting), both as 16-bit steps of their
logarithm.  Words are dealt into shards by their
hash and n-grams by the number of their context, so the successors of a frequent
word spread, and building never gathers more than one shard in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.llm.elias_fano import EliasFano, encode
from staffscope.llm.shared_files import mapped, write_once
from staffscope.llm.tables import saved, texts_of
from staffscope.llm.words import from_planes, mix, text_batches, to_planes, word_hashes
from staffscope.session import work_dir

SHARD_BYTES = 16 << 20
GATHER_BYTES = 16 << 20
# Probabilities down to 2**-48, as whole numbers of equal steps of their logarithm.
STEP = 48 * np.log(2) / (2**16 - 1)
# Stands for the end of a text, and for what comes before its first word.
END = mix(np.array([0x454E44], np.uint64), 99)[0]


class Level(NamedTuple):
    """The n-grams of one length: the number of each shard's first, then of all, and what is taken off each count."""

    bases: np.ndarray
    discount: float


class Model(NamedTuple):
    """What tasks need to know to read the trie; its levels stay in ``folder``."""

    folder: str
    shard_bits: int
    tokens: int
    levels: tuple[Level, ...]

    @property
    def words(self) -> int:
        return int(self.levels[0].bases[-1])


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and an end after them, and where each text's tokens start."""
    words, bounds = word_hashes(texts, lower=True)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Tokens, text starts and rows of ``GATHER_BYTES`` of text at a time."""
    tokens, starts, rows, size, count = [], [], [], 0, 0
    for batch in batches:
        for part, texts in text_batches(batch):
            own, bounds = _tokens(texts)
            tokens.append(own)
            starts.append(bounds[:-1] + count)
            rows.append(part.column("doc_id"))
            size, count = size + sum(map(len, texts)), count + len(own)
            if size >= GATHER_BYTES:
                yield np.concatenate(tokens), np.concatenate(starts), rows
                tokens, starts, rows, size, count = [], [], [], 0, 0
    if tokens:
        yield np.concatenate(tokens), np.concatenate(starts), rows


def _by_shard(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Shards with their ascending keys and the keys' counts, as one row each."""
    return pa.RecordBatch.from_arrays(
        [pa.array([shard for shard, _, _ in parts], pa.int32()), pa.array([to_planes(np.diff(k, prepend=np.uint64(0))) for _, k, _ in parts], pa.binary()),
         pa.array([to_planes(c.astype(np.uint32)) for _, _, c in parts], pa.binary())], names=["shard", "keys", "counts"])


def _merged(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts that tasks found for one shard."""
    keys = np.concatenate([np.cumsum(from_planes(k.as_py(), np.uint64), dtype=np.uint64) for k in part.column("keys")])
    counts = np.concatenate([from_planes(c.as_py(), np.uint32) for c in part.column("counts")])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first)


def _discount(once: int, twice: int) -> float:
    """The usual estimate of absolute discounting, kept away from 0 and 1 on tiny corpora."""
    return min(0.95, max(0.1, once / (once + 2 * twice))) if once else 0.5


def _steps(probabilities: np.ndarray) -> np.ndarray:
    """Positive probabilities as steps, rounded down so that those after one context never exceed 1 together."""
    return np.clip(np.ceil(np.log(probabilities) / -STEP), 0, 2**16 - 1).astype(np.uint16)


def _from_steps(steps: np.ndarray) -> np.ndarray:
    return np.exp(steps * -STEP)


def train(documents: DataFrame, order: int = 3) -> Model:
    """Count all n-grams of up to ``order`` words of ``documents`` and write the trie's levels."""
    if order < 1:
        raise ValueError("order must be at least 1")
    folder = work_dir(documents.sparkSession, "ngram-trie")
    texts = texts_of(documents).select("doc_id", "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = Model(folder, max(1, int(n_bytes // SHARD_BYTES).bit_length()), 0, ())
    for _ in range(order):
        model = _with_next_level(texts, model)
    return model


def _with_next_level(texts: DataFrame, model: Model) -> Model:
    """Count the n-grams that are one word longer than those of the last level, and write them as a new one."""
    length = len(model.levels) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, starts, _ in _gathered(batches):
            if length == 1:
                keys, counts = np.unique(tokens, return_counts=True)
                shards, cuts = np.unique(keys >> np.uint64(64 - model.shard_bits), return_index=True)
                yield _by_shard(list(zip(shards.tolist(), np.split(keys, cuts[1:]), np.split(counts, cuts[1:]), strict=True)))
                continue
            numbers, inverse = _word_numbers(tokens, model)
            words = numbers[inverse]
            context = _before(words, starts, words[-1])
            for shorter in range(2, length):
                found = np.full(len(words), -1)
                for shard, own, _, of, at in _matches(shorter, context, words, model):
                    found[own] = _numbered(at, shorter, shard, model)[of]
                context = _before(found, starts, -1)
            yield _by_shard([(shard, *np.unique(keys, return_counts=True)) for shard, _, keys in _dealt(context, words, model)])

    def write(part: pa.Table) -> pa.Table:
        shard = part.column("shard")[0].as_py()
        keys, counts = _merged(part)
        write_once(f"{model.folder}/keys-{length}-{shard}", encode(keys).tobytes())
        if length == 1:
            write_once(f"{model.folder}/counts-1-{shard}", counts.tobytes())
        else:
            place = (keys // np.uint64(model.words + 1)).astype(np.int64)
            n_contexts = len(range(shard, int(model.levels[-1].bases[-1]), 2**model.shard_bits))
            write_once(f"{model.folder}/pointers-{length}-{shard}", encode(np.searchsorted(place, np.arange(n_contexts + 1))).tobytes())
            write_once(f"{model.folder}/sums-{length}-{shard}", encode(np.append(0, np.cumsum(counts))).tobytes())
        return pa.table({"shard": pa.array([shard], pa.int32()), **{k: pa.array([int(v)], pa.int64()) for k, v in
                         {"entries": len(keys), "tokens": counts.sum(), "once": (counts == 1).sum(), "twice": (counts == 2).sum()}.items()}})

    found = saved(texts.mapInArrow(count, "shard int, keys binary, counts binary").groupBy("shard")
                  .applyInArrow(write, "shard int, entries long, tokens long, once long, twice long"), model.folder, f"totals-{length}").collect()
    entries = np.zeros(2**model.shard_bits, np.int64)
    for r in found:
        entries[r.shard] = r.entries
    level = Level(np.concatenate(([0], np.cumsum(entries))), _discount(sum(r.once for r in found), sum(r.twice for r in found)))
    model = model._replace(tokens=model.tokens or sum(r.tokens for r in found), levels=(*model.levels, level))
    if length > 1:
        _write_probabilities(texts.sparkSession, model)
    return model


def _write_probabilities(spark: SparkSession, model: Model) -> None:
    """Turn the counts of the last level into probabilities, now that its discount is known."""
    length, (bases, discount) = len(model.levels), model.levels[-1]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                if bases[shard + 1] > bases[shard]:
                    sums, pointers = (_level(f"{model.folder}/{name}-{length}-{shard}").all().astype(np.int64) for name in ("sums", "pointers"))
                    kinds, totals = np.diff(pointers), np.diff(sums[pointers])
                    write_once(f"{model.folder}/probabilities-{length}-{shard}", _steps((np.diff(sums) - discount) / np.repeat(totals, kinds)).tobytes())
                    write_once(f"{model.folder}/backoffs-{length}-{shard}", _steps(np.where(kinds > 0, discount * kinds / np.maximum(totals, 1), 1)).tobytes())
            yield batch

    spark.range(len(bases) - 1).mapInArrow(weigh, "id long").agg(F.count("id")).collect()  # one row


def _alone(counts: np.ndarray, model: Model) -> np.ndarray:
    """Smoothed probability of words by themselves; a count of 0 stands for any unseen word."""
    discount = model.levels[0].discount
    spare = discount * model.words / max(1, model.tokens)
    return np.maximum(counts - discount, 0) / max(1, model.tokens) + (spare if model.tokens else 1.0) / (model.words + 1)


@lru_cache(maxsize=4096)
def _level(uri: str) -> EliasFano:
    return EliasFano(mapped(uri, np.uint64))


def _numbered(places: np.ndarray, length: int, shard: int, model: Model) -> np.ndarray:
    """Numbers, among all n-grams of a length, of those at these places of a shard; -1 stays."""
    return np.where(places >= 0, places + model.levels[length - 1].bases[shard], -1)


def _word_numbers(tokens: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of distinct tokens among all words, or -1, and each token's place among the distinct ones."""
    distinct, inverse = np.unique(tokens, return_inverse=True)
    numbers = np.full(len(distinct), -1)
    shards, cuts = np.unique(distinct >> np.uint64(64 - model.shard_bits), return_index=True)
    for shard, own in zip(shards.tolist(), np.split(np.arange(len(distinct)), cuts[1:]), strict=True):
        if model.levels[0].bases[shard + 1] > model.levels[0].bases[shard]:
            numbers[own] = _numbered(_level(f"{model.folder}/keys-1-{shard}").find(distinct[own]), 1, shard, model)
    return numbers, inverse


def _before(numbers: np.ndarray, starts: np.ndarray, first: int) -> np.ndarray:
    """The number at the token before each token, and ``first`` at the start of a text."""
    before = np.empty_like(numbers)
    before[1:] = numbers[:-1]
    before[starts] = first
    return before


def _dealt(context: np.ndarray, words: np.ndarray, model: Model) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shards, the tokens whose known contexts they hold, and the keys of context and word there.

    A key counts contexts within the shard, and words from 1; 0 stands for unseen words.
    """
    known = np.flatnonzero(context >= 0)
    shards = (context[known] & (2**model.shard_bits - 1)).astype(np.uint16 if model.shard_bits <= 16 else np.uint32)
    known = known[np.argsort(shards, kind="stable")]
    keys = ((context[known] >> model.shard_bits) * (model.words + 1) + words[known] + 1).astype(np.uint64)
    ends = np.cumsum(np.bincount(shards, minlength=1))
    for shard in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
        own = slice(ends[shard - 1] if shard else 0, ends[shard])
        yield shard, known[own], keys[own]


def _matches(length: int, context: np.ndarray, words: np.ndarray, model: Model) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Look up n-grams of a length: shards, their tokens, distinct keys, each token's key among them, and the keys' places or -1."""
    bases = model.levels[length - 1].bases
    for shard, own, keys in _dealt(context, words, model):
        if bases[shard + 1] > bases[shard]:
            distinct, of = np.unique(keys, return_inverse=True)
            yield shard, own, distinct, of, _successors(length, shard, distinct, model)


def _successors(length: int, shard: int, keys: np.ndarray, model: Model) -> np.ndarray:
    """Places of ascending keys, or -1, each searched only between the pointers of its context."""
    contexts, of = np.unique((keys // np.uint64(model.words + 1)).astype(np.int64), return_inverse=True)
    pointers = _level(f"{model.folder}/pointers-{length}-{shard}")
    start, stop = (pointers.at(contexts + k).astype(np.int64)[of] for k in (0, 1))
    return _level(f"{model.folder}/keys-{length}-{shard}").find(keys, start, stop)


def _weights(length: int, shard: int, keys: np.ndarray, places: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For keys and their places, the stored probability of each after its context, and the weight of the shorter context."""
    share, seen = np.zeros(len(keys)), places >= 0
    share[seen] = _from_steps(mapped(f"{model.folder}/probabilities-{length}-{shard}", np.uint16)[places[seen]])
    contexts = (keys // np.uint64(model.words + 1)).astype(np.int64)
    return share, _from_steps(mapped(f"{model.folder}/backoffs-{length}-{shard}", np.uint16)[contexts])


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Score every whole text.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row
    that has an id.  Tokens are lower-case words and an end, and known ones occur in
    training.  ``score`` is the log10 probability of the text, and ``base_score`` that
    of single words with one added to each count.  A null text has only its end.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, starts, ids in _gathered(batches):
            numbers, inverse = _word_numbers(tokens, model)
            counts = np.zeros(len(numbers), np.int64)
            known = np.flatnonzero(numbers >= 0)  # distinct words and their numbers ascend together
            bases = model.levels[0].bases
            for shard in np.unique(np.searchsorted(bases, numbers[known], "right") - 1).tolist():
                own = known[slice(*np.searchsorted(numbers[known], bases[shard : shard + 2]))]
                counts[own] = mapped(f"{model.folder}/counts-1-{shard}", np.int64)[numbers[own] - bases[shard]]
            words, probability = numbers[inverse], _alone(counts, model)[inverse]
            context = _before(words, starts, words[-1])  # every text ends with the end token
            for length in range(2, len(model.levels) + 1):
                found = np.full(len(words), -1)
                for shard, own, keys, of, at in _matches(length, context, words, model):
                    share, left = _weights(length, shard, keys, at, model)
                    probability[own] = share[of] + left[of] * probability[own]
                    found[own] = _numbered(at, length, shard, model)[of]
                context = _before(found, starts, -1)
            base = np.log10((counts + 1) / (model.tokens + model.words + 1))
            n_tokens = np.diff(np.append(starts, len(tokens)))
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids), pa.array(n_tokens), pa.array(np.add.reduceat((counts > 0)[inverse].astype(np.int64), starts)), pa.array(np.full(len(starts), model.tokens)),
                 pa.array(np.add.reduceat(base[inverse], starts)), pa.array(np.add.reduceat(np.log10(probability), starts))],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return texts_of(documents).select("doc_id", "text").mapInArrow(
        rate, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def train_and_score(documents: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Learn from the documents that are not held out, and score all of them."""
    return score(documents, train(documents.where(~held_out), order))
