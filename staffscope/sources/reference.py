"""Seeding the warehouse's reference tables with declared types and defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.sources.tables import INPUT_TABLES, REFERENCE_TABLES

# Declared defaults applied to NULLs only: {table: {column: value}}.
DEFAULTS = {"pay_bands": {"currency": "PEN"}}


def typed_reference_table(df: DataFrame, table: str, run_ts=None) -> DataFrame:
    stamp = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    cols = []
    for name, kind in INPUT_TABLES[table]:
        value = F.col(name).cast(kind)
        if name in DEFAULTS.get(table, {}):
            value = F.coalesce(value, F.lit(DEFAULTS[table][name]).cast(kind))
        cols.append(value.alias(name))
    typed = df.select(*cols)
    if "created_at" in df.columns:
        typed = typed.withColumn("created_at", F.coalesce(F.col("created_at"), stamp))
    return typed


def load_reference_tables(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str,
                          run_ts=None) -> DataFrame:
    """Write each typed table (replacing the earlier one) and report rows and key problems."""
    report = []
    for table in REFERENCE_TABLES:
        location = f"{warehouse.rstrip('/')}/{table}"
        typed_reference_table(tables[table], table, run_ts).write.mode("overwrite").parquet(location)
        stored = spark.read.parquet(location)
        key = stored.columns[0]
        per_key = stored.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        report.append(per_key.agg(
            F.sum("n").cast("bigint").alias("rows_loaded"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
        ).select(F.lit(table).alias("table_name"), "rows_loaded", "null_keys", "repeated_keys"))
    out = report[0]
    for r in report[1:]:
        out = out.unionByName(r)
    return out
