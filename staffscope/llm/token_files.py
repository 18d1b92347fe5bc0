"""Token ids of a corpus as compressed binary files with an index for single documents.

A file starts with a header (``TOKZ``, the width of an id in bytes, the SHA-256 of
the shared dictionary), followed by one zstandard frame for each document.  The
index table says where each frame lies.
"""

from __future__ import annotations

import hashlib
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from tokenizers import Tokenizer

from staffscope.llm.shared_files import locate, read_ranges, write_once
from staffscope.llm.tables import saved, texts_of
from staffscope.llm.words import mix, span_hashes, text_batches
from staffscope.llm.worker_memory import kept

# The dictionary learns from about this many documents, spread over the corpus by hash.
DICTIONARY_SAMPLE = 400
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 64 << 10
FILE_BYTES = 32 << 20
PARTITION_BYTES = 32 << 20
REMEMBERED = 800_000
LINES = 1000
_HEADER = "<4sB32s"
_HEADER_BYTES = struct.calcsize(_HEADER)
_INDEX = "doc_id long, file string, offset long, length long, file_start long, n_tokens long"

# Up to this character the classes of letters, digits and blanks are fixed, so the
# pieces that byte-level tokenizers split a text into can be told here.
_LAST_FIXED = 0x24F
_BETWEEN, _BLANK, _LETTER, _DIGIT, _OTHER = range(5)
# Separates texts that are split together; texts that hold it are unusual.
_SEPARATOR = "\x1c"
_SHORT_ENDINGS = [ord(c) for c in "stmd"]
_LONG_ENDINGS = [ord(a) << 16 | ord(b) for a, b in ("re", "ve", "ll")]


def _class_of(char: str) -> int:
    return _BLANK if char.isspace() else {"L": _LETTER, "N": _DIGIT}.get(unicodedata.category(char)[0], _OTHER)


_CLASSES = np.array([_class_of(chr(c)) for c in range(_LAST_FIXED + 1)], np.uint8)
_CLASSES[ord(_SEPARATOR)] = _BETWEEN
_UNUSUAL_CHAR = re.compile(rf"[^\x00-\x1b\x20-{chr(_LAST_FIXED)}]")
_CHAR_VALUES = mix(np.arange(_LAST_FIXED + 1, dtype=np.uint64), 11)


def _piece_starts(chars: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pieces start: at each run of letters, digits, blanks or other characters.

    The last space of a run of blanks goes with what follows, any other last blank stands
    alone, and an apostrophe takes an English ending with it.  ``chars`` ends with a separator.
    """
    start = np.concatenate(([True], classes[1:] != classes[:-1]))
    after = np.flatnonzero(start[1:] & (classes[:-1] == _BLANK) & (classes[1:] != _BETWEEN)) + 1
    start[after - 1] = True
    start[after[chars[after - 1] == 0x20]] = False
    quote = np.flatnonzero((chars[:-1] == ord("'")) & start[:-1] & (classes[1:] == _LETTER))
    first, second = chars[quote + 1], chars[quote + 2]
    length = np.where(np.isin(first, _SHORT_ENDINGS), 1, np.where(np.isin(first << 16 | second, _LONG_ENDINGS), 2, 0))
    quote, length = quote[length > 0], length[length > 0]
    start[quote + 1] = False
    start[quote + 1 + length] = True
    return np.flatnonzero(start)


class PieceEncoder:
    """A byte-level BPE tokenizer that remembers the ids of the pieces it has seen.

    Pieces are told apart by 64 bits of hash and looked up many at a time.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_end = self._whole(["\n"])[0]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, self.kind)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where each hash's ids lie

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode many pieces as the lines of one text, since a line end is always a token of its own between them."""
        blank = np.array([p.isspace() for p in pieces])
        ids = self._whole([p for p in pieces if p.isspace()])
        counts = [np.array([len(i) for i in ids], np.int64)]
        lines = [p for p in pieces if not p.isspace()]
        for at in range(0, len(lines), LINES):
            own = self._whole(["\n".join(lines[at : at + LINES])])[0]
            between = own == self.line_end
            counts.append(np.diff(np.flatnonzero(between), prepend=-1, append=len(own)) - 1)
            ids.append(own[~between])
        count, hashes = np.concatenate(counts), np.concatenate((hashes[blank], hashes[~blank]))
        first, order = len(self.ids) + np.cumsum(count) - count, np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes, self.first, self.count = (np.insert(old, at, new[order]) for old, new in ((self.hashes, hashes), (self.first, first), (self.count, count)))
        self.ids = np.concatenate((self.ids, *ids))

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes

    def _split(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts without unusual characters, by their pieces."""
        if len(self.hashes) > REMEMBERED:
            self._forget()
        joined = _SEPARATOR.join(texts) + _SEPARATOR
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        classes = _CLASSES[chars]
        starts = _piece_starts(chars, classes)
        ends = np.append(starts[1:], len(chars))
        real = classes[starts] != _BETWEEN
        starts, ends = starts[real], ends[real]
        codes, hashes = pd.factorize(span_hashes(_CHAR_VALUES[chars], starts, ends))
        new = np.flatnonzero(~self._known(hashes))
        if len(new):
            some = np.empty(len(hashes), np.int64)
            some[codes] = np.arange(len(codes))  # any place of each piece
            self._learn(hashes[new], [joined[a:b] for a, b in zip(starts[some[new]].tolist(), ends[some[new]].tolist(), strict=True)])
        place = np.searchsorted(self.hashes, hashes)
        count = self.count[place][codes]
        before = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(self.first[place][codes] - before[:-1], count) + np.arange(before[-1])]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        return np.split(ids, before[np.searchsorted(starts, text_ends)][:-1])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text.  Texts with special tokens or unusual characters are encoded in one piece."""
        whole = [any(s in t for s in self.special) or bool(_UNUSUAL_CHAR.search(t)) for t in texts]
        odd = iter(self._whole([t for t, own in zip(texts, whole, strict=True) if own]))
        plain = [t for t, own in zip(texts, whole, strict=True) if not own]
        usual = iter(self._split(plain) if plain else [])
        return [next(odd if own else usual).tobytes() for own in whole]


def _dictionary(texts: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A zstandard dictionary trained on the serialised ids of a bounded sample, up to ``SAMPLE_BYTES`` of each text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept(PieceEncoder, tokenizer)
        end = np.array([end_id], known.kind).tobytes()
        for batch in batches:
            for _, raw in text_batches(batch):
                yield pa.record_batch([pa.array([(i + end)[-SAMPLE_BYTES:] for i in known.encode([t.decode() for t in raw])], pa.binary())], ["ids"])

    every = max(1, texts.count() // DICTIONARY_SAMPLE)
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text").limit(2 * DICTIONARY_SAMPLE)
    ids = sorted(bytes(r.ids) for r in sample.mapInArrow(encode, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:  # too little text to learn from: use it as it is
        return b"".join(ids)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the ids in ascending order of ``doc_id``.

    Returns the index: ``doc_id, file, offset, length, file_start, n_tokens``, where
    ``file_start`` counts the ids before the document in its file.  Names of files
    ascend with the ids.  A null text is an empty one.  Repeated rows are all written,
    and texts that share an id come in a fixed order.
    """
    texts = texts_of(documents)
    dictionary = _dictionary(texts, tokenizer, end_id)
    write_once(f"{folder}/dictionary", dictionary)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept(PieceEncoder, tokenizer)
        end = np.array([end_id], known.kind).tobytes()
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        header = struct.pack(_HEADER, b"TOKZ", len(end), hashlib.sha256(dictionary).digest())
        task = TaskContext.get()

        def closed(number: int, ids: list[int], frames: list[bytes], counts: list[int]) -> pa.RecordBatch:
            name = f"{task.partitionId():08d}-{number:06d}-{task.taskAttemptId()}"  # a repeated task leaves the first one's files as they are
            write_once(f"{folder}/{name}", header + b"".join(frames))
            lengths = np.array([len(f) for f in frames])
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([name] * len(ids)), pa.array(_HEADER_BYTES + np.cumsum(lengths) - lengths), pa.array(lengths),
                 pa.array(np.cumsum(counts) - counts), pa.array(counts, pa.int64())], names=[c.split()[0] for c in _INDEX.split(", ")])

        number, size, ids, frames, counts = 0, 0, [], [], []
        for batch in batches:
            for rows, raw in text_batches(batch):
                for doc_id, own in zip(rows.column("doc_id").to_pylist(), known.encode([t.decode() for t in raw]), strict=True):
                    ids.append(doc_id)
                    frames.append(compressor.compress(own + end))
                    counts.append(len(own) // len(end) + 1)
                    size += len(frames[-1])
                if size >= FILE_BYTES:
                    yield closed(number, ids, frames, counts)
                    number, size, ids, frames, counts = number + 1, 0, [], [], []
        if ids:
            yield closed(number, ids, frames, counts)

    parts = max(texts.sparkSession.sparkContext.defaultParallelism, n_bytes // PARTITION_BYTES)
    ordered = texts.repartitionByRange(parts, "doc_id", "row_key").sortWithinPartitions("doc_id", "row_key")
    return saved(ordered.mapInArrow(write, _INDEX), folder, "index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read the documents of ``index`` back from their files.

    Returns ``doc_id, start, n_tokens, ids``: the number of ids of all documents
    before it, its own number and its ids as little-endian unsigned 32-bit integers.
    ``index`` may be any selection of rows; ``start`` still counts the whole corpus.
    """
    whole = index.sparkSession.read.parquet(f"{folder}/index")
    files = whole.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    bases = files.select("file", (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = locate(f"{folder}/dictionary")
        with system.open_input_file(path) as source:
            dictionary = source.read()
        expander = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                names = rows.column("file").to_numpy(zero_copy_only=False)
                cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
                ids: list[bytes] = []
                for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                    header = read_ranges(f"{folder}/{names[first]}", [0], [_HEADER_BYTES])[0]
                    mark, width, digest = struct.unpack(_HEADER, header)
                    if mark != b"TOKZ" or digest != hashlib.sha256(dictionary).digest():
                        raise ValueError(f"{names[first]} was not written with the dictionary in {folder}")
                    own = rows.slice(first, last - first)
                    frames = read_ranges(f"{folder}/{names[first]}", own.column("offset").to_pylist(), own.column("length").to_pylist())
                    ids += [np.frombuffer(expander.decompress(f), f"<u{width}").astype("<u4").tobytes() for f in frames]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("start"), rows.column("n_tokens"), pa.array(ids, pa.binary())],
                                                 names=["doc_id", "start", "n_tokens", "ids"])

    placed = index.join(bases, "file").withColumn("start", F.col("base") + F.col("file_start"))
    spread = placed.repartition("file", F.floor(F.col("offset") / (4 << 20))).sortWithinPartitions("file", "offset")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def checksum(ids: DataFrame) -> DataFrame:
    """Replace ``ids`` by their CRC-32, ``ids_crc32``."""
    return ids.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
