"""Data-quality primitives.  Each returns failing rows or failure counts as a
DataFrame, computed with one aggregation pass per table where possible."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, rows, nulls (NaN is a value)."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"n{i}")
                                                 for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                        for i, c in enumerate(df.columns)])
    return wide.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(entries)) \
        .select("table_name", "column_name", "rows", "nulls")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values occurring more than once, with counts of rows and distinct rows.

    Repeated keys are found first with a plain count; whole rows are compared
    only for rows carrying one of them, so the wide distinct count never runs
    over the rest of the table.  Equal rows are counted together first, so that
    a key with very many copies leaves few rows to compare.
    """
    repeated = df.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1)
    carrying = df.join(repeated.select(key), key, "left_semi")
    copies = carrying.groupBy(F.col(key), F.struct(*df.columns).alias("_row")).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy(key).agg(F.sum("_copies").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))


def values_outside(df: DataFrame, column: str, allowed: list) -> DataFrame:
    """Non-null values outside ``allowed`` (exact comparison) with their row counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Count child rows (and distinct values) whose non-null reference has no parent."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    missing = child.select(F.col(child_col).alias("_child_key")).filter(F.col("_child_key").isNotNull()) \
        .join(keys, F.col("_child_key") == F.col("_parent_key"), "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orphan_rows"),
                       F.count_distinct("_child_key").alias("orphan_values"))


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Required column names absent from the table (exact, case-sensitive)."""
    present = set(df.columns)
    return [c for c in required if c not in present]
