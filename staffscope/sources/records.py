"""Delimited text read in parallel although quoted fields hold line breaks.

Each task reads a range of a file, line by line.  An odd number of quotes before a range
means that it begins inside a quoted field.  Counting the quotes of all ranges first tells
every task how its range begins, so it can join the lines of its records as it reads them.
Only records that two ranges share are put together afterwards.  Ranges without line breaks
in quotes need none of this: there each line is a record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.session import work_dir

RANGE = ["file", "start", "size"]


def _reader(spark: SparkSession) -> SparkSession:
    """A session that cuts files into the same ranges each time, whatever changes in ``spark`` or its cluster."""
    reader = spark.newSession()
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        reader.conf.set(name, spark.conf.get(name))
    reader.conf.set("spark.sql.files.minPartitionNum", spark.conf.get("spark.sql.files.minPartitionNum", None) or str(spark.sparkContext.defaultParallelism))
    return reader


def stored_lines(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Every line of a file or folder, without its line feed, with its ``number`` within its ``file`` from 0.

    ``position`` numbers the lines of all files together, in the order of their names; there only
    the first file's header counts, and that of others is null.  ``inside`` tells whether the range
    of the file that a task reads begins within quotes, ``cut`` whether it begins or ends there, and
    ``broken`` whether it has line breaks within quotes.
    What is known of the ranges is stored, in ``folder`` if given.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = _reader(spark).read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("_metadata.file_size").alias("size"),
        F.col("value").alias("line"), quotes.alias("quotes"), F.monotonically_increasing_id().alias("place"))
    counts = lines.groupBy(*RANGE).agg(F.count("*").alias("n"), F.min("place").alias("first"), F.sum("quotes").alias("quotes"), (F.count_if(F.col("quotes") % 2 == 1) > 0).alias("odd"))
    every, own = Window.orderBy("file", "start"), Window.partitionBy("file").orderBy("start")  # one row for each range
    number, total, quotes = (F.coalesce(F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) for c, w in (("n", own), ("n", every), ("quotes", own)))
    files = F.dense_rank().over(Window.orderBy("file")) - 1
    inside, ends_inside = quotes % 2 == 1, (quotes + F.col("quotes")) % 2 == 1
    folder = folder or work_dir(spark, "ranges")
    counts.select(F.col("file").alias("f"), F.col("start").alias("s"), F.col("size").alias("z"), (number - F.col("first")).alias("in_file"), (total - files - F.col("first")).alias("in_all"),
                  (files == 0).alias("leads"), inside.alias("inside"), (inside | ends_inside).alias("cut"), (inside | F.col("odd")).alias("broken")).write.parquet(folder)
    known = spark.read.parquet(folder)
    found = known.agg(F.bool_or("cut").alias("cut"), F.bool_or("broken").alias("broken")).first()
    # Where no range has such lines, a constant saves readers the search for them.
    cut, broken = ((F.col(c) if found[c] else F.lit(False)).alias(c) for c in ("cut", "broken"))
    same = (F.col("file") == F.col("f")) & (F.col("start") == F.col("s")) & (F.col("size") == F.col("z"))
    number = F.coalesce(F.col("place") + F.col("in_file"), F.raise_error(F.concat(F.lit("changed while it was read: "), "file")).cast("bigint"))
    return F.broadcast(known).join(lines, same, "right").select(
        *RANGE, "line", number.alias("number"), "quotes", "inside", cut, broken,
        F.when(F.col("leads") | (F.col("place") + F.col("in_file") > 0), F.col("place") + F.col("in_all")).alias("position"))


def _fingerprint(number: str) -> Column:
    """128 bits that all numbered lines and their numbers determine, followed by the size of their text."""
    marks = [F.bit_xor(F.when(F.col(number).isNotNull(), F.xxhash64(F.lit(seed), number, "line"))) for seed in ("a", "b")]
    size = F.sum(F.when(F.col("number") == 0, F.col("size")).otherwise(0) - F.when(F.col(number).isNull(), F.octet_length("line") + 1).otherwise(0))
    return F.concat_ws("-", *(F.lpad(F.hex(m), 16, "0") for m in marks), size.cast("string")).alias("fingerprint")


def fingerprints(lines: DataFrame) -> DataFrame:
    """``file, fingerprint`` for every file with lines: the same for the same content, whatever its name."""
    return lines.groupBy("file").agg(_fingerprint("number"))


def joint_fingerprint(lines: DataFrame) -> str:
    """The fingerprint of all files as one: the same however their rows are dealt out to headed files."""
    return lines.agg(_fingerprint("position")).first().fingerprint


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join lines, which come in order, to the records of their range.

    ``opens`` is null for a whole record.  For a piece of a record that another range
    shares, it tells whether the record begins with that piece.
    """
    names = ["file", "number", "position", "record", "opens"]
    held: list[pa.RecordBatch] = []  # lines of a record that has not ended
    last, inside, begun = None, False, True

    def joined(lines: pa.RecordBatch, ends: np.ndarray, opens: list[bool | None]) -> pa.RecordBatch:
        """Records that end before the line numbers ``ends``."""
        starts = pa.array(np.concatenate([[0], ends[:-1]]), pa.int64())
        texts = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), lines["line"].slice(0, int(ends[-1])))
        firsts = [lines[c].take(starts) for c in names[:3]]
        return pa.RecordBatch.from_arrays([*firsts, pc.binary_join(texts, "\n"), pa.array(opens, pa.bool_())], names)

    def piece() -> pa.RecordBatch:
        lines = pa.concat_batches(held)
        return joined(lines, np.array([lines.num_rows]), [begun])

    for batch in batches:
        file, start = batch["file"], batch["start"].to_numpy()
        new = np.flatnonzero((start[1:] != start[:-1]) | pc.not_equal(file[1:], file[:-1]).to_numpy(zero_copy_only=False)) + 1
        for low, high in zip([0, *new], [*new, batch.num_rows], strict=True):
            if low == high:
                continue
            lines = batch.slice(low, high - low)
            if (key := (lines["file"][0], lines["start"][0])) != last:
                if held:
                    yield piece()
                last, held, inside = key, [], lines["inside"][0].as_py()
                begun = not inside
            odd = (np.cumsum(lines["quotes"].to_numpy()) + inside) % 2
            inside, ends = bool(odd[-1]), np.flatnonzero(odd == 0) + 1
            if len(ends):
                before = sum(h.num_rows for h in held)
                whole = pa.concat_batches([*held, lines])
                yield joined(whole, ends + before, [None if begun else False, *[None] * (len(ends) - 1)])
                held, begun = [], True
                lines = lines.slice(int(ends[-1]))
            if lines.num_rows:
                held.append(lines)
    if held:
        yield piece()


def records(lines: DataFrame) -> DataFrame:
    """``file, number, position, record``: the records of every file, numbered as their first line.

    Records end at line ends outside quotes, which are not part of them; lines that are empty there are left out.
    """
    def read(some: DataFrame) -> DataFrame:
        return some.select("file", "start", "number", "position", "line", F.col("quotes").cast("bigint"), "inside") \
            .mapInArrow(_joined, "file string, number bigint, position bigint, record string, opens boolean")

    pieces = read(lines.where("cut")).where("opens is not null")
    first = F.max(F.when(F.col("opens"), F.struct("number", "position"))).over(Window.partitionBy("file").orderBy("number"))
    shared = pieces.withColumn("first", first).groupBy("file", "first").agg(F.array_sort(F.collect_list(F.struct("number", "record"))).alias("parts")) \
        .select("file", "first.number", "first.position", F.array_join("parts.record", "\n").alias("record"))
    # A line of an unknown range stays, so that it stops the job.  The text itself depends on the condition,
    # as Spark may test what a later filter asks of it before other lines are left out.
    alone = ~F.coalesce("broken", F.lit(False))
    whole = lines.where(alone).select("file", "number", "position", F.when(alone, F.col("line")).alias("record"))
    every = whole.union(read(lines.where("broken")).where("opens is null").drop("opens")).union(shared)
    ended = F.when(F.contains("record", F.lit("\r")), F.regexp_replace("record", "\r$", "")).otherwise(F.col("record"))
    return every.withColumn("record", ended).where("record != ''")


def parsed_records(lines: DataFrame, columns: list[str], delimiter: str = ",", mode: str = "PERMISSIVE", order: str = "number") -> DataFrame:
    """The data rows of headed files as text columns, in the order of ``number`` within a ``file``.

    With the order "position", ``number`` goes on from file to file.  Null is an empty field without quotes.  The first record of each file is its header.
    With the mode "FAILFAST", a record of another width than the header stops the job.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    options = {"sep": delimiter, "escape": '"', "nullValue": "\u0000", "mode": mode, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}
    row: Column = F.from_csv(F.when(F.col("number") > 0, F.col("record")), schema, options)  # never a header, also for later filters
    return records(lines).where("number > 0").select("file", F.col(order).alias("number"), row.alias("row")).select("file", "number", "row.*")
