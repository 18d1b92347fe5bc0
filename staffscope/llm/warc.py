"""WARC archives of crawled pages, with an index of every record.

Each record is a gzip member of its own, as web archives keep them, so one record
can be read by its byte range alone.
"""

from __future__ import annotations

import base64
import gzip
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.shared_files import read_ranges, write_once
from staffscope.llm.tables import saved
from staffscope.llm.words import text_batches

# Smaller payloads are stored again instead of being referred to.
REVISIT_BYTES = 1000
FILE_BYTES = 64 << 20
_INDEX = "page_id long, url string, digest string, file string, offset long, length long"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` that has a ``page_id``, and return the index.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest id
    is stored as a response and the others as revisits of it, without the payload.
    A null ``html`` is an empty payload.  A null ``url`` becomes ``urn:page:<id>``.
    Blanks and control characters in a URL are percent-encoded.  Of repeated rows
    with the largest id, each is a response.
    """
    texts = (pages.where(F.col("page_id").isNotNull())
             .select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("text"))
             .withColumn("digest", F.sha1(F.col("text").cast("binary"))))
    # Only payloads that occur under several ids get here, so the html is not shuffled for the rest.
    repeated = saved(texts.where(F.octet_length("text") >= REVISIT_BYTES).groupBy("digest")
                     .agg(F.max("page_id").alias("original"), F.min("page_id").alias("least")).where("original != least").drop("least"),
                     folder, "repeated")
    placed = texts.join(repeated, "digest", "left").select(
        "page_id", "url", "text", "digest", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get()
        number, size, rows, records = 0, 0, [], []

        def closed() -> pa.RecordBatch:
            # An attempt has files of its own: rows may come in another order when a task is repeated.
            name = f"{part.partitionId():08d}-{part.taskAttemptId()}-{number:06d}.warc.gz"
            write_once(f"{folder}/{name}", b"".join(records))
            lengths = np.array([len(r) for r in records])
            columns = list(zip(*rows, strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string()),
                 pa.array([name] * len(rows)), pa.array(np.cumsum(lengths) - lengths), pa.array(lengths)], names=[c.split()[0] for c in _INDEX.split(", ")])

        for batch in batches:
            for own, payloads in text_batches(batch):
                for row, payload in zip(own.select(["page_id", "url", "digest", "refers_to"]).to_pylist(), payloads, strict=True):
                    rows.append((row["page_id"], row["url"], row["digest"]))
                    records.append(gzip.compress(_record(row, payload, date), 3, mtime=0))
                    size += len(records[-1])
                if size >= FILE_BYTES:
                    yield closed()
                    number, size, rows, records = number + 1, 0, [], []
        if rows:
            yield closed()

    return saved(placed.mapInArrow(write, _INDEX), folder, "index")


def _record(row: dict, payload: bytes, date: str) -> bytes:
    name = f"urn:page:{row['page_id']}"
    url = _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", row["url"] or name)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{row['refers_to']}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_archives(selected: DataFrame, folder: str) -> DataFrame:
    """Read the records of the selected index rows, with neighbouring byte ranges in one read.

    Returns ``page_id, url, record_type, refers_to, payload_bytes, payload_digest,
    payload``.  Size and digest describe the full payload; ``payload`` itself is null
    for revisits.
    """
    kinds = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                names = rows.column("file").to_numpy(zero_copy_only=False)
                cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
                found = []
                for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                    own = rows.slice(first, last - first)
                    ranges = read_ranges(f"{folder}/{names[first]}", own.column("offset").to_pylist(), own.column("length").to_pylist())
                    found += [parse_record(gzip.decompress(r)) for r in ranges]
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema(
                    [(c.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]]) for c in kinds.split(", ")]))

    spread = selected.repartition("file", F.floor(F.col("offset") / (8 << 20))).sortWithinPartitions("file", "offset")
    return spread.mapInArrow(read, kinds)


def parse_record(record: bytes) -> dict:
    """The fields of one response or revisit record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and len(payload) != size:
        raise ValueError(f"{fields['WARC-Record-ID']} is cut short")
    number = {k: int(fields[k].strip("<>").rpartition(":")[2]) for k in ("WARC-Record-ID", "WARC-Refers-To") if k in fields}
    return {"page_id": number["WARC-Record-ID"], "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number.get("WARC-Refers-To"), "payload_bytes": size,
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(), "payload": None if revisit else payload}
