"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded by itself, gated attention
weighs the codes, and the weighted sum gives the document's score.  Only documents
have labels; the model learns which passages decide them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.tables import texts_of
from staffscope.llm.words import text_batches, word_hashes, word_spans
from staffscope.llm.worker_memory import let_go

PASSAGE_WORDS = 64
# The model is fitted on about this many labelled documents, chosen by hash.
TRAINING_SAMPLE = 4000
HIDDEN = 16
EPOCHS = 40
ACCEPTED = 0.7

_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((range(0x41, 0x5B), range(0x61, 0x7B), range(0x30, 0x3A), b".,;:'\"?-()", b"!", b"#*$%&@^~_=+", b"|<>{}[]\\/`", range(0x80, 0x100), b"\n"), 1):
    _KINDS[list(_bytes)] = _kind
_N_KINDS = int(_KINDS.max())
_LAGS = (1, 2, 3, 8)
_N_TRAITS = _N_KINDS + len(_LAGS) + 3
# Words, and runs of three characters, are counted in this many hash buckets each.
BUCKETS = 256
# Buckets count for less than traits, so that a few labels do not tie the score to chance words.
BUCKET_SCALE = 0.05


def _bucket_shares(owner: np.ndarray, buckets: np.ndarray, passages: int) -> np.ndarray:
    """For each passage, the share of its items that fall into each bucket."""
    counts = np.bincount(owner * BUCKETS + buckets, minlength=passages * BUCKETS).reshape(passages, BUCKETS)
    return (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _character_runs(raw: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The passage and bucket of every run of three characters, in lower case, that lies within one passage."""
    first = int(begin[0]) if len(begin) else 0
    small = np.where((raw >= 0x41) & (raw <= 0x5A), raw | 0x20, raw)[first:].astype(np.uint32)
    owner = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(raw))))[: max(0, len(small) - 2)]
    within = np.arange(first, first + len(owner)) + 2 < stop[owner]
    runs = (small[:-2] << np.uint32(16) | small[1:-1] << np.uint32(8) | small[2:])[within] * np.uint32(0x9E3779B1)
    return owner[within], (runs >> np.uint32(24)).astype(np.int64) % BUCKETS


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and where each text's passages start.

    Features are traits (the shares of kinds of characters and of words that repeat one
    shortly before, the mean length of words and the passage's size), then the shares of
    its words and of its runs of three characters in each hash bucket.  A text without
    words is one passage without any.
    """
    raw, starts, ends = word_spans(texts)
    hashes, bounds = word_hashes(texts, lower=True)
    counts = np.diff(bounds)
    passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    at = np.concatenate(([0], np.cumsum(passages)))
    owner = np.repeat(np.arange(len(texts)), passages)
    first = np.minimum(bounds[owner] + (np.arange(at[-1]) - at[owner]) * PASSAGE_WORDS, bounds[owner + 1])
    last = np.minimum(first + PASSAGE_WORDS, bounds[owner + 1])
    n = last - first
    columns = []
    begin = np.append(starts, len(raw))[first]
    stop = np.where(n > 0, np.append(ends, 0)[np.maximum(last - 1, 0)] if len(ends) else 0, begin)
    size = np.maximum(stop - begin, 1)
    kinds = _KINDS[raw]
    for kind in range(1, _N_KINDS + 1):
        sums = np.concatenate(([0], np.cumsum(kinds == kind, dtype=np.int32)))
        columns.append((sums[stop] - sums[begin]) / size)
    for lag in _LAGS:
        same = np.zeros(len(hashes) + 1, np.int32)
        same[lag + 1 :] = np.cumsum(hashes[lag:] == hashes[:-lag]) if len(hashes) > lag else 0
        from_word = np.minimum(first + lag, last)  # pairs within the passage
        columns.append((same[last] - same[from_word]) / np.maximum(n, 1))
    columns += [np.log1p(size / np.maximum(n, 1)), np.log1p(n), n == 0]
    words = _bucket_shares(np.repeat(np.arange(at[-1]), n), (hashes % np.uint64(BUCKETS)).astype(np.int64), at[-1])
    return np.hstack((np.array(columns, np.float32).T, words, _bucket_shares(*_character_runs(raw, begin, stop), at[-1]))), at


class AttentionModel:
    """Gated attention over encoded passages, fitted by Adam on the log loss."""

    def __init__(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        self.scale[_N_TRAITS:] /= BUCKET_SCALE
        shapes = {"W": (features.shape[1], HIDDEN), "b": (HIDDEN,), "V": (HIDDEN, HIDDEN), "U": (HIDDEN, HIDDEN), "w": (HIDDEN,), "c": (HIDDEN,), "d": (1,)}
        self.weights = {k: rng.normal(0, 0.3, s) if len(s) > 1 or k in "wc" else np.zeros(s) for k, s in shapes.items()}
        moments = {k: (np.zeros(s), np.zeros(s)) for k, s in shapes.items()}
        self.weights["W"][_N_TRAITS:] = 0
        step, sizes = 0, np.diff(starts)
        for _ in range(EPOCHS):
            for own in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 128)):
                rows = np.concatenate([np.arange(starts[k], starts[k + 1]) for k in own.tolist()])
                gradients = self._gradients(features[rows], np.cumsum(sizes[own]) - sizes[own], labels[own])
                step += 1
                for k, g in gradients.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.weights[k] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _forward(self, features: np.ndarray, starts: np.ndarray) -> tuple:
        p = self.weights
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        code = np.tanh(x @ p["W"] + p["b"])
        signal, gate = np.tanh(code @ p["V"]), 1 / (1 + np.exp(-code @ p["U"]))
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        weight = np.exp((signal * gate) @ p["w"])
        weight /= np.add.reduceat(weight, starts)[owner]
        bag = np.add.reduceat(weight[:, None] * code, starts)
        return x, code, signal, gate, owner, weight, bag, 1 / (1 + np.exp(-(bag @ p["c"] + p["d"])))

    def score(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each document whose passages begin at ``starts``."""
        return self._forward(features, starts)[-1]

    def _gradients(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p = self.weights
        x, code, signal, gate, owner, weight, bag, score = self._forward(features, starts)
        error = (score - labels) / len(labels)
        up = (error[:, None] * p["c"])[owner]
        d_weight = (up * code).sum(axis=1)
        d_raw = weight * (d_weight - np.add.reduceat(weight * d_weight, starts)[owner])
        d_both = d_raw[:, None] * p["w"]
        d_signal, d_gate = d_both * gate * (1 - signal**2), d_both * signal * gate * (1 - gate)
        d_code = (weight[:, None] * up + d_signal @ p["V"].T + d_gate @ p["U"].T) * (1 - code**2)
        return {"W": x.T @ d_code, "b": d_code.sum(axis=0), "V": code.T @ d_signal, "U": code.T @ d_gate,
                "w": (signal * gate).T @ d_raw, "c": bag.T @ error, "d": error.sum(keepdims=True)}


def fit(documents: DataFrame, labels: DataFrame) -> AttentionModel | None:
    """Fit on a bounded sample of ``labels`` (``doc_id, quality``); None without any usable label.

    Rows with a null id or label are left out.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    share = max(1, usable.count() // TRAINING_SAMPLE)
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).limit(2 * TRAINING_SAMPLE)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_batches(batch):
                features, starts = passage_features(texts)
                own = [features[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array(own, pa.binary())], names=["doc_id", "quality", "features"])

    # The sample's size is bounded above, so it can go to every task.
    rows = (texts_of(documents).select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .mapInArrow(encode, "doc_id long, quality int, features binary").toPandas().sort_values(["doc_id", "quality"]))
    if rows.empty:
        return None
    bags = [np.frombuffer(f, np.float32).reshape(-1, _N_TRAITS + 2 * BUCKETS) for f in rows["features"]]
    return AttentionModel(np.concatenate(bags), np.cumsum([0, *map(len, bags)]), rows["quality"].to_numpy(float))


def score_quality(documents: DataFrame, labels: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """Score every whole text with a model fitted on ``labels``.

    Returns ``doc_id, score, predicted`` for each row that has an id: the chance that
    the document is good, and 1 where that is at least 0.7, else 0.  A null text counts
    as an empty one.  Without usable labels every score is 1.  The labels name rows of
    ``examples``, or of ``documents`` if that is not given.
    """
    model = fit(documents if examples is None else examples, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            for part, texts in text_batches(batch):
                features, starts = passage_features(texts)
                scores = np.ones(len(texts)) if model is None else model.score(features, starts[:-1])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), pa.array((scores >= ACCEPTED).astype(np.int32))],
                                                 names=["doc_id", "score", "predicted"])

    return texts_of(documents).select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")
