"""Landing the raw HR files as typed raw tables.

Both files are read and checked (required columns, at least one row), and both raw
tables change in one step, so a failed check or a stopped run leaves the earlier
tables as they were.  Rows are kept exactly as exported, repeats and dirty values
included.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from staffscope.sources.csv import NULL_TOKENS, EmptyInputError, read_typed_csv
from staffscope.sources.table_store import Parts, TableStore
from staffscope.sources.tables import INPUT_TABLES

log = logging.getLogger(__name__)

RAW_EMPLOYEES_REQUIRED = ["employee_id", "hire_date"]
RAW_REVIEWS_REQUIRED = ["review_id", "employee_id", "review_date", "overall_rating"]


def write_raw_tables(spark: SparkSession, employee_file: str, review_file: str, store: TableStore, null_texts: bool = False) -> dict[str, Parts]:
    """Parse both files completely into new parts of ``raw_employees`` and ``raw_performance_reviews``, for a commit.

    Fields may hold line breaks within quotes, and null tokens for missing numbers, dates
    and flags; with ``null_texts`` also for missing texts.
    """
    options = {"multi_line": True, "null_tokens": tuple(t for t in NULL_TOKENS if t != "NaN") if not null_texts else NULL_TOKENS, "null_texts": null_texts}
    employees = read_typed_csv(spark, employee_file, INPUT_TABLES["hr_extract"], required=RAW_EMPLOYEES_REQUIRED, **options)
    reviews = read_typed_csv(spark, review_file, INPUT_TABLES["review_extract"], required=RAW_REVIEWS_REQUIRED, optional=["reviewer_id"], **options)
    parts = {}
    for table, df in (("raw_employees", employees), ("raw_performance_reviews", reviews)):
        parts[table] = store.write(df, table)
        if store.written(spark, parts[table]).isEmpty():
            raise EmptyInputError(f"the file for {table} has no data rows")
    return parts


def refresh_raw_tables(spark: SparkSession, employee_file: str, review_file: str, raw_root: str) -> DataFrame:
    """Replace ``raw_employees`` and ``raw_performance_reviews``; one row per table with its row count."""
    store = TableStore(raw_root)
    parts = write_raw_tables(spark, employee_file, review_file, store)
    store.commit(spark, parts, replace=True)
    counts = [(table, store.written(spark, part).count()) for table, part in parts.items()]
    for table, rows in counts:
        log.info("loaded %s rows into %s", rows, table)
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def raw_table(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    return TableStore(raw_root).read(spark, table)
