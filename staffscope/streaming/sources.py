"""Streaming reads of Parquet tables that grow by new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a Parquet table given as a folder or as one file.

    The schema is read from the table once (metadata only); the stream then
    picks up files as they arrive and its checkpoint records what was read.
    A single-file table is streamed from its folder with a name filter.
    """
    path = path.rstrip("/")
    probe = spark.read.parquet(path)
    schema = probe.schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = probe.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.split(":", 1)[-1]):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
