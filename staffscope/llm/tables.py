"""Small table helpers that several corpus operators share."""

from __future__ import annotations

import tempfile
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE = Path(__file__).parents[1]


@cache
def _send_package(context: SparkContext) -> None:
    archive = f"{tempfile.mkdtemp(prefix='code-')}/{PACKAGE.name}.zip"  # executors fetch it from here at any time
    with zipfile.ZipFile(archive, "w") as file:
        for source in sorted(PACKAGE.rglob("*.py")):
            file.write(source, source.relative_to(PACKAGE.parent))
    context.addPyFile(archive)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder.  Python workers get this package first, in case they lack it."""
    _send_package(spark.sparkContext)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table below the run's shared folder and read it back, which cuts its lineage."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(documents: DataFrame) -> DataFrame:
    """The id and text of every document that has an id, and a key of the row's content.

    Repeated rows share their key, so joins on it stay right where an id comes
    with several texts.  All other columns are left aside.
    """
    return (documents.where(F.col("doc_id").isNotNull())
            .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .withColumn("row_key", F.xxhash64("doc_id", "text")))


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """True for ids whose CRC-32, taken of their decimal text, leaves the remainder ``fold``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
