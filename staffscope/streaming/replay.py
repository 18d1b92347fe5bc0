"""Assessments and employees that arrive in any order.

Rows of employees who are not known yet wait among the rejects.  The batch in which the
employee appears loads them.  Both come from the same store as the regular loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.plans.loads import LOADED_TYPES, AssessmentStore, classify, load_batch, pending
from staffscope.sources.staging import INBOX_COLUMNS
from staffscope.streaming.sources import parquet_stream

STAFF_COLUMNS = ["employee_id", "employee_code", "created_at"]


def run_replay_stream(spark: SparkSession, inbox_path: str, staff_path: str, store: AssessmentStore, max_files_per_trigger: int | None = None) -> None:
    """Load assessments as they and their employees arrive, until both folders are read."""
    rows = parquet_stream(spark, inbox_path, max_files_per_trigger).select(F.struct(*INBOX_COLUMNS).alias("row"))
    staff = parquet_stream(spark, staff_path, max_files_per_trigger).select(F.struct(*STAFF_COLUMNS).alias("employee"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # A repeated batch takes the place of its own earlier employees.
        store.tables.commit(spark, {"employees": store.tables.write(batch.where("employee is not null").select("employee.*"), "employees", str(batch_id))})
        load_batch(spark, store, batch.where("row is not null").select("row.*"), store.tables.read(spark, "employees"), batch_id)

    (rows.unionByName(staff, allowMissingColumns=True).writeStream.foreachBatch(each_batch)
     .option("checkpointLocation", f"{store.root}/replay-checkpoint").trigger(availableNow=True).start().awaitTermination())


def parked_assessments(inbox: DataFrame, staff: DataFrame, store: AssessmentStore) -> DataFrame:
    """Every row that arrived before its employee, when it was released and what became of it.

    ``store`` holds the facts that were loaded from both.  An employee without
    ``created_at`` was there from the start.
    """
    spark = inbox.sparkSession
    rows = pending(inbox, None, LOADED_TYPES).where("employee_code is not null")
    times = staff.select(F.col("employee_code").alias("code"), F.col("created_at").alias("released_at"), F.lit(True).alias("known"))
    told = classify(rows, staff).select("staging_id", "assessment_type", "employee_code", "employee_id", "reason")
    told = told.join(rows.select(F.col("id").alias("staging_id"), F.col("created_at").alias("parked_at")), "staging_id")
    told = told.join(times, F.col("employee_code") == F.col("code"), "left").where(F.col("known").isNull() | (F.col("released_at") > F.col("parked_at")))
    facts = [f.select("staging_id", F.lit(kind).alias("assessment_type"), F.lit(True).alias("held")) for kind in LOADED_TYPES if (f := store.facts(spark, kind)) is not None]
    held = facts[0] if facts else told.select("staging_id", "assessment_type", F.lit(True).alias("held")).limit(0)
    for more in facts[1:]:
        held = held.unionByName(more)
    outcome = F.when(F.col("known").isNull(), "waiting").when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("held"), "loaded").otherwise("superseded")
    return told.join(held, ["staging_id", "assessment_type"], "left").select(
        "staging_id", "assessment_type", "employee_code", "parked_at", "employee_id", "released_at", outcome.alias("outcome"))


# The same rows stated in SQL (DuckDB) from the whole tables.
PARKED_ASSESSMENTS_SQL = """
WITH p AS (
    SELECT i.*, s.employee_id, s.created_at AS released_at,
        CASE WHEN i.assessment_date IS NULL OR i.assessment_date NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN 'unknown_date'
             WHEN NOT coalesce(CASE WHEN json_valid(i.raw_data) THEN json_type(i.raw_data) = 'OBJECT' END, FALSE) THEN 'bad_payload' END AS reason
    FROM assessment_inbox i LEFT JOIN staff_master s USING (employee_code)
    WHERE NOT i.processed AND i.assessment_type IN ('BigFive', 'PsyCap') AND i.employee_code IS NOT NULL
), ranked AS (
    SELECT *, max(id) FILTER (reason IS NULL) OVER (PARTITION BY assessment_type, employee_id, assessment_date) AS newest FROM p
)
SELECT id AS staging_id, assessment_type, employee_code, created_at AS parked_at, employee_id, released_at,
    CASE WHEN employee_id IS NULL THEN 'waiting' WHEN reason IS NOT NULL THEN reason WHEN newest > id THEN 'superseded' ELSE 'loaded' END AS outcome
FROM ranked WHERE employee_id IS NULL OR released_at > created_at
"""
