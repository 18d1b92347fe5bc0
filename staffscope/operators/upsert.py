"""Small blocks for Parquet tables: optional reads, replaced partitions, inserts by key.

Tables that must change together, or survive a stopped job, belong in a
``sources.table_store.TableStore``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet.

    A table that is there but cannot be read raises, so that no load takes it for empty.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def insert_missing(target: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``candidates`` whose key the target lacks, one per key."""
    new = candidates.join(target.select(*keys), keys, "left_anti")
    return new.dropDuplicates(keys)
