"""Continuous assessment loads and inbox arrival monitoring.

``assessment_stream`` reads the staging inbox as a file stream and applies the
batch load to each micro-batch through ``foreachBatch``.  The stream
checkpoint records consumed files; the load itself is idempotent per batch id
(its ledger, rejects and report partitions are replaced on replay, and fact
upserts keep the highest staging id), so a restart neither loses nor doubles
rows, and any split into batches ends in the same fact tables.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.operators.upsert import overwrite_partitions, read_if_exists
from staffscope.plans.loads import PENDING_ROWS_SQL, AssessmentStore, load_batch, outcome_summary
from staffscope.streaming.sources import parquet_stream

LATE_AFTER_DAYS = 30

log = logging.getLogger(__name__)


def run_assessment_stream(spark: SparkSession, inbox_path: str, staff_master: DataFrame,
                          store: AssessmentStore, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = parquet_stream(spark, inbox_path, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        counts = load_batch(spark, store, batch, staff_master, batch_id)
        log.info("assessment batch %d: %d rows resolved, %d rejected", batch_id, counts["resolved"],
                 counts["rejected"])

    query = (stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", store.checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return outcome_summary(spark, store)


class ArrivalStore:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.partials_path = f"{self.root}/partials"
        self.checkpoint_path = f"{self.root}/checkpoint"


def arrival_partials(batch: DataFrame, batch_id: int) -> DataFrame:
    """Per batch: rows and late rows per (type, arrival day, code)."""
    late = F.col("created_at") > (F.col("assessment_date").cast("timestamp_ntz")
                                  + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS"))
    return (batch.select("assessment_type", "employee_code", F.to_date("created_at").alias("arrival_date"),
                         F.coalesce(late, F.lit(False)).alias("late"))
            .groupBy("assessment_type", "arrival_date", "employee_code")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows"))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint")))


def arrival_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("assessment_type", "arrival_date").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.count_distinct("employee_code").alias("codes"))


def run_inbox_arrival_monitor(spark: SparkSession, inbox_path: str, store: ArrivalStore,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Count arrivals per type and day; late rows count on their arrival day.

    Each micro-batch is pre-aggregated to (type, day, code) and stored in a
    partition keyed by batch id, replaced on replay; the final counts merge
    the partials, taking distinct codes exactly.
    """
    stream = parquet_stream(spark, inbox_path, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(arrival_partials(batch, batch_id), store.partials_path, ["batch_id"])

    query = (stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", store.checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    partials = read_if_exists(spark, store.partials_path)
    if partials is None:
        return spark.createDataFrame([], "assessment_type string, arrival_date date, rows bigint, "
                                         "late_rows bigint, codes bigint")
    return arrival_counts(partials)


# The same counts stated in SQL (DuckDB) over the whole inbox, used as a test oracle.
INBOX_ARRIVAL_MONITOR_SQL = f"""
SELECT assessment_type, CAST(created_at AS DATE) AS arrival_date, count(*) AS rows,
    count(*) FILTER (WHERE created_at > CAST(assessment_date AS TIMESTAMP) + INTERVAL {LATE_AFTER_DAYS} DAY)
        AS late_rows,
    count(DISTINCT employee_code) AS codes
FROM assessment_inbox GROUP BY ALL
"""

# Outcome counts of one complete load stated in SQL (DuckDB), used as a test oracle:
# resolved rows collapse to one fact per employee and date, the rest are superseded.
ASSESSMENT_STREAM_SQL = """
WITH p AS (""" + PENDING_ROWS_SQL + """),
types(assessment_type) AS (VALUES ('BigFive'), ('PsyCap')),
outcomes(outcome) AS (VALUES ('loaded'), ('superseded'), ('unknown_employee'), ('unknown_date'), ('bad_payload')),
counts AS (
    SELECT assessment_type, 'loaded' AS outcome, count(DISTINCT (employee_id, assessment_date)) AS rows
    FROM p WHERE reason IS NULL GROUP BY 1
    UNION ALL
    SELECT assessment_type, 'superseded', count(*) - count(DISTINCT (employee_id, assessment_date))
    FROM p WHERE reason IS NULL GROUP BY 1
    UNION ALL
    SELECT assessment_type, reason, count(*) FROM p WHERE reason IS NOT NULL GROUP BY 1, 2
)
SELECT t.assessment_type, o.outcome, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM types t, outcomes o LEFT JOIN counts c ON c.assessment_type = t.assessment_type AND c.outcome = o.outcome
"""


def run_assessment_file_stream(spark: SparkSession, folder: str, assessment_type: str, columns: list[str],
                               inbox_path: str, staff_master: DataFrame, store: AssessmentStore,
                               code_column: str = "employee_code", date_column: str = "assessment_date",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Take newly arrived assessment files of one type through staging to facts.

    The headed CSV files in ``folder`` (with ``columns``) are read as a stream;
    each micro-batch is appended to the inbox and then loaded from the rows it
    staged.  The stream checkpoint records the files consumed, so a file is
    staged once; the load's ledger and idempotent upserts make a replayed
    batch harmless.  Returns the outcome counts over all batches.
    """
    from staffscope.sources.staging import append_once, staged_rows

    schema = ", ".join(f"`{c}` string" for c in columns)
    reader = spark.readStream.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.csv(folder)

    stream_id = hashlib.sha256(f"{folder} {store.root}".encode()).hexdigest()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = staged_rows(batch, assessment_type, code_column, date_column)
        new_rows = append_once(rows, f"{stream_id}-{batch_id}", inbox_path)
        counts = load_batch(spark, store, new_rows, staff_master, batch_id)
        log.info("file batch %d: %d rows resolved, %d rejected", batch_id, counts["resolved"], counts["rejected"])

    query = (stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", f"{store.root}/file-checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return outcome_summary(spark, store)
