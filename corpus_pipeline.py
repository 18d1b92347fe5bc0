"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode.

``run`` applies the stages to the ``documents`` table in order.  Each stage takes all
that the one before it kept, and each but the last returns documents with their
columns unchanged.  Each row is judged by its own text, also where several rows
share a ``doc_id`` or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.llm import bpe, decontamination, near_dedup, quality, substring_dedup
from staffscope.llm.jobs import tokenizer_file
from staffscope.llm.tables import held_out, read_table, saved
from staffscope.session import work_dir


def told_apart(docs: DataFrame) -> DataFrame:
    """Move ``doc_id`` to ``own_id``, and put an id in its place that only equal rows share.

    An id with several texts stays with one of them.  The other texts, and rows without
    an id, get hashes from 2**62 on, so they count as later than documents with smaller ids.
    """
    keyed = docs.withColumn("own_id", F.col("doc_id")).withColumn("own_key", F.xxhash64("doc_id", "text"))
    several = (keyed.where("own_id is not null").groupBy("own_id").agg(F.min("own_key").alias("first_key"), F.max("own_key").alias("last_key"))
               .where("first_key != last_key").drop("last_key"))
    # Stored, its size is known: it is mostly small, and then no text moves for the join.
    several = saved(several, work_dir(docs.sparkSession, "shared-ids"), "several")
    other = F.col("own_key").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    keeps_id = F.col("own_id").isNotNull() & (F.col("first_key").isNull() | (F.col("first_key") == F.col("own_key")))
    return (keyed.join(several, "own_id", "left").withColumn("doc_id", F.when(keeps_id, F.col("own_id").cast("long")).otherwise(other))
            .drop("own_key", "first_key"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with their own ids."""
    return rows.withColumn("doc_id", F.col("own_id")).select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 4, 2))
    rows = told_apart(docs)
    rejected = quality.score_quality(rows, labels, examples=docs).where("predicted = 0").select("doc_id").distinct()
    return _restored(rows.join(rejected, "doc_id", "left_anti"), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows with equal id and text."""
    rows = told_apart(docs)
    copies = near_dedup.near_duplicates(rows).where("not kept").select("doc_id").distinct()
    return _restored(rows.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"]), docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; other texts stay as they are."""
    rows = told_apart(docs)
    cut = substring_dedup.remove_repeats(rows).where("n_removed > 0").select("doc_id", "kept").distinct()
    changed = rows.withColumnRenamed("text", "whole").join(cut, "doc_id", "left").withColumn("text", F.coalesce("kept", "whole"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(F.length("kept")).cast(docs.schema["n_chars"].dataType))
    return _restored(changed, docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows = told_apart(docs)
    leaks = decontamination.contaminated_documents(rows, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return _restored(rows.join(leaks, "doc_id", "left_anti"), docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    path = tokenizer_file("word_bpe_49k.json")
    named = bpe.encode_and_decode(docs, path)
    nameless = bpe.encode_and_decode(docs.where("doc_id is null").withColumn("doc_id", F.lit(0)), path)
    return named.union(nameless.withColumn("doc_id", F.lit(None).cast("long"))).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of all documents that the stages keep."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, tables_dir), folder, f"stage-{number}")
    return docs
