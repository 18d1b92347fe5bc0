"""Erasing former employees once their retention period is over."""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.sources.table_store import TableStore

ERASE_BEFORE = dt.date(2021, 7, 1)
BY_ID = ["staff_master", "hr_extract", "review_extract", "pay_history", "tetrad_results", "holland_results", "incentive_plans", "kpi_results"]
BY_CODE = "assessment_inbox"
PERSONAL_TABLES = [*BY_ID, BY_CODE]
# Columns of kept rows that can name an erased person.
REFERENCES = {"staff_master": "manager_id", "review_extract": "reviewer_id"}


def erase_former_staff(tables: dict[str, DataFrame], store: TableStore, erase_before: dt.date = ERASE_BEFORE) -> DataFrame:
    """Write the personal tables to ``store`` without employees whose employment ended before ``erase_before``.

    Rows of the inbox are found by employee code, whatever its outer blanks and the case of
    A to Z.  References to erased people become null; all else stays, unknown and
    null ids included.  Returns ``table_name, rows_erased, rows_kept, references_cleared``.

    Only rows that stay are ever written, and all tables appear in one step, so a
    stopped run leaves no copy of an erased row and can simply run again.  The tables
    given are only read: deleting them is up to their owner.
    """
    staff = tables["staff_master"]
    spark = staff.sparkSession
    gone = staff.where(F.col("termination_date") < erase_before).select(F.col("employee_id").alias("gone")).where("gone is not null").distinct()
    codes = staff.join(gone, F.col("employee_id") == F.col("gone"), "left_semi").select(_plain("employee_code").alias("gone")).where("gone is not null")
    changes, report = {}, []
    for name in PERSONAL_TABLES:
        table = tables[name]
        kept = table.join(codes, _plain("employee_code") == F.col("gone"), "left_anti") if name == BY_CODE else table.join(gone, F.col("employee_id") == F.col("gone"), "left_anti")
        cleared, reference = 0, REFERENCES.get(name)
        if reference:
            cleared = kept.select(reference).join(gone, F.col(reference) == F.col("gone"), "left_semi").count()
            kept = kept.join(gone, F.col(reference) == F.col("gone"), "left").withColumn(reference, F.when(F.col("gone").isNull(), F.col(reference))).select(*table.columns)
        changes[name] = store.write(kept, name)
        stays = store.written(spark, changes[name]).count()
        report.append((name, table.count() - stays, stays, cleared))
    store.commit(spark, changes, replace=True)
    return spark.createDataFrame(report, "table_name string, rows_erased bigint, rows_kept bigint, references_cleared bigint")


def _plain(code: str) -> Column:
    return F.translate(F.btrim(code), string.ascii_uppercase, string.ascii_lowercase)


def _erasure_sql() -> str:
    def plain(code: str) -> str:
        return f"translate(trim({code}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

    parts = []
    for name in PERSONAL_TABLES:
        erased = (f"coalesce({plain('employee_code')} IN (SELECT {plain('employee_code')} FROM staff_master WHERE employee_id IN (FROM gone) AND employee_code IS NOT NULL), FALSE)"
                  if name == BY_CODE else "coalesce(employee_id IN (FROM gone), FALSE)")
        cleared = f"count(*) FILTER (NOT {erased} AND coalesce({REFERENCES[name]} IN (FROM gone), FALSE))" if name in REFERENCES else "0"
        parts.append(f"SELECT '{name}' AS table_name, count(*) FILTER ({erased}) AS rows_erased, count(*) FILTER (NOT {erased}) AS rows_kept, {cleared} AS references_cleared FROM {name}")
    return (f"WITH gone AS (SELECT employee_id FROM staff_master WHERE termination_date < DATE '{ERASE_BEFORE}' AND employee_id IS NOT NULL)\n"
            + "\nUNION ALL ".join(parts))


ERASED_ROWS_SQL = _erasure_sql()
