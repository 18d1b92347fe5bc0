"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from staffscope.llm.tables import texts_of
from staffscope.llm.words import text_batches
from staffscope.llm.worker_memory import kept

# Words whose encoding a worker remembers; at the limit it starts afresh.
REMEMBERED = 800_000
_NONE = np.int64(1) << 62


class PairEncoder:
    """Encodes as a tokenizer file prescribes, special tokens in the text included."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        whole = Tokenizer.from_file(path)
        self.normalizer, self.splitter = whole.normalizer, whole.pre_tokenizer
        model = spec["model"]
        self.vocabulary, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([(self.vocabulary[a] << 32) + self.vocabulary[b] for a, b in merges], np.int64)
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        self.merged = np.array([self.vocabulary[a + b] for a, b in merges], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (self.vocabulary | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None
        self.words: dict[str, tuple[bytes, str]] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of symbols, or -1; a missing symbol is -1."""
        wanted = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.pair_ranks[at], -1)

    def merge(self, pieces: list[list[int]]) -> list[list[int]]:
        """Merge in each piece the leftmost pair of the lowest rank until no known pair is left."""
        result: list[list[int]] = [[]] * len(pieces)
        depths = np.array([max(1, (len(p) - 1).bit_length()) for p in pieces], np.int64)
        for depth in np.unique(depths).tolist():
            own = np.flatnonzero(depths == depth).tolist()
            for at, ids in zip(own, self._merge_alike([pieces[k] for k in own], depth), strict=True):
                result[at] = ids
        return result

    def _merge_alike(self, pieces: list[list[int]], depth: int) -> list[list[int]]:
        """Merge pieces of up to ``2 ** depth`` symbols side by side.

        Every piece has a segment tree.  Its leaf i holds the rank and position of the
        pair that starts at symbol i, so the root names the next merge, and a merge
        changes three leaves and their paths to the root.
        """
        size = 1 << depth
        symbols = np.full((len(pieces), size + 1), -1, np.int64)  # the last column stands for "no symbol"
        for row, piece in zip(symbols, pieces, strict=True):
            row[: len(piece)] = piece
        after = np.tile(np.minimum(np.arange(1, size + 2), size), (len(pieces), 1))
        before = np.tile(np.concatenate(([size], np.arange(size))), (len(pieces), 1))
        tree = np.full((len(pieces), 2 * size), _NONE)
        places = np.arange(size)

        def leaves(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(ranks >= 0, ranks * size + at, _NONE)

        tree[:, size:] = leaves(self._ranks(symbols[:, :-1], symbols[:, 1:]), places)
        for level in range(depth - 1, -1, -1):
            below = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(below[:, ::2], below[:, 1::2])
        rows = np.arange(len(pieces))
        while (rows := rows[tree[rows, 1] != _NONE]).size:
            rank, i = np.divmod(tree[rows, 1], size)
            gone, left = after[rows, i], before[rows, i]
            right = after[rows, gone]
            new = self.merged[rank]
            symbols[rows, i], symbols[rows, gone] = new, -1
            after[rows, i], before[rows, right] = right, i
            ranks = self._ranks(np.concatenate((new, symbols[rows, left])), np.concatenate((symbols[rows, right], new)))
            tree[rows, size + gone] = _NONE
            tree[rows, size + i] = leaves(ranks[: rows.size], i)
            has_left = left < size
            tree[rows[has_left], size + left[has_left]] = leaves(ranks[rows.size :], left)[has_left]
            left = np.where(has_left, left, i)
            for level in range(1, depth + 1):
                for leaf in (gone, i, left):
                    node = (size + leaf) >> level
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        return [row[row >= 0].tolist() for row in symbols]

    def _learn(self, words: list[str]) -> None:
        """Encode words that are not remembered yet, all at once."""
        plain = [w for w in words if not any(map(str.isspace, w))] if not " ".join(words).isascii() else [w for w in words if len(w.split()) == 1]
        groups = [plain, *([w] for w in set(words).difference(plain))]
        pieces, owner, names = [], [], []
        for group in filter(None, groups):
            text = " ".join(group)
            text = self.normalizer.normalize_str(text) if self.normalizer else text
            blanks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32) if len(group) > 1 else np.zeros(0, int)
            found = self.splitter.pre_tokenize_str(text)
            owner.append(len(names) + np.searchsorted(blanks, [at[0] for _, at in found]))
            pieces += [p for p, _ in found]
            names += group
        distinct = {p: k for k, p in enumerate(dict.fromkeys(pieces))}
        known = self.vocabulary
        merged = self.merge([[k for k in [*map(known.get, p[:-1]), known.get(p[-1] + self.suffix)] if k is not None] for p in distinct])
        ids: list[list[int]] = [[] for _ in names]
        for word, piece in zip(np.concatenate(owner).astype(int).tolist() if owner else [], pieces, strict=True):
            ids[word] += merged[distinct[piece]]
        tokens = self.names
        for word, own in zip(names, ids, strict=True):
            self.words[word] = (np.array(own, "<u4").tobytes(), " ".join([tokens[i] for i in own]))

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """For each text its ids, as little-endian unsigned 32-bit integers, and the text they decode to.

        Blanks and line ends always separate tokens here, so each word is encoded by itself and once.
        """
        if len(self.words) > REMEMBERED:
            self.words.clear()
        split = [self.special_pattern.split(t) if self.special_pattern else [t] for t in texts]
        parts = [[[p] if p in self.special else p.replace("\n", " ").split(" ") for p in s] for s in split]
        words = self.words
        words[""] = (b"", "")
        for token, number in self.special.items():
            words[token] = (np.array([number], "<u4").tobytes(), token)
        if unknown := {w for text in parts for part in text for w in part if w not in words}:
            self._learn(list(unknown))
        found = [[words[w] for part in text for w in part] for text in parts]
        return [(b"".join([f[0] for f in own]), " ".join([f[1] for f in own if f[0]])) for own in found]


def encode_and_decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole text and decode it again.

    ``tokenizer`` is the path of a BPE tokenizer file whose splitter drops white
    space.  Returns ``doc_id, n_tokens, ids, decoded`` for each row that has an id;
    ``ids`` are little-endian unsigned 32-bit integers, and ``decoded`` joins the
    tokens by blanks.  A null or blank text has no tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept(PairEncoder, tokenizer)
        for batch in batches:
            for part, texts in text_batches(batch):
                results = known.encode([t.decode() for t in texts])
                ids = [r[0] for r in results]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array([r[1] for r in results], pa.string())],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    return texts_of(documents).select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded string")
