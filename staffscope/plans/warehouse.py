"""The HR warehouse built from its two files: raw tables, cleaned employees, performance mart and checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.plans import employees, performance, quality
from staffscope.sources.raw import write_raw_tables
from staffscope.sources.table_store import TableStore

log = logging.getLogger(__name__)

# The checks name the raw reviews in short.
CHECKED_AS = {"raw_performance_reviews": "raw_reviews"}


def build_warehouse(spark: SparkSession, employee_file: str, review_file: str, store: TableStore) -> DataFrame:
    """Build all four tables from the files and publish them together.

    Returns ``table_name, rows, checks, failed_checks``.  Failed checks are reported and
    do not stop the build.  A missing column, an empty file or a stop at any point
    leaves the earlier tables as they are.  Only the raw tables hold names and email.
    """
    parts = write_raw_tables(spark, employee_file, review_file, store, null_texts=True)
    people, reviews = (store.written(spark, parts[t]) for t in ("raw_employees", "raw_performance_reviews"))
    for table, df in (("employee_staging", employees.employee_staging(people)), ("performance_mart", performance.performance_mart(reviews, people))):
        parts[table] = store.write(df, table)
    tables = {table: store.written(spark, part) for table, part in parts.items()}
    report = quality.quality_report({CHECKED_AS.get(table, table): df for table, df in tables.items()})
    found = {r.model: r for r in report.groupBy("model").agg(F.count("*").alias("checks"), F.count_if(F.col("failures") > 0).alias("failed")).collect()}
    rows = [(table, df.count(), found[CHECKED_AS.get(table, table)].checks, found[CHECKED_AS.get(table, table)].failed) for table, df in tables.items()]
    store.commit(spark, parts, replace=True)
    for row in rows:
        log.info("%s: %d rows, %d checks, %d failed", *row)
    return spark.createDataFrame(rows, "table_name string, rows bigint, checks int, failed_checks int")
