"""The performance mart kept current as reviews arrive.

Each micro-batch of reviews is stored by review week and batch.  The department-weeks the batch touches are then
recomputed from every stored review of those weeks -- including reviews that
arrived earlier -- with the mart's own rules, and only the touched week
partitions of the mart are rewritten: the untouched departments of a week are
carried over as they were.  Reviews and mart change in one step, so a stopped
batch has changed nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.plans.performance import (MART_COLUMNS, PARTITION_KEYS, attach_employees, kept_reviews,
                                          review_placements)
from staffscope.sources.table_store import TableStore
from staffscope.streaming.sources import parquet_stream

STREAM_MART_COLUMNS = [c for c in MART_COLUMNS if c != "_calculated_at"]
REVIEW_COLUMNS = ["review_id", "employee_id", "review_date", "overall_rating", "department_id"]


class MartStore:
    """Stored reviews, by week and batch, and the mart, by week; both change at once."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.tables = TableStore(f"{self.root}/tables")
        self.checkpoint_path = f"{self.root}/checkpoint"

    def mart(self, spark: SparkSession) -> DataFrame | None:
        return self.tables.read(spark, "mart")


def _is_touched() -> list[Column]:
    return [F.col(k).eqNullSafe(F.col(f"t_{k}")) for k in PARTITION_KEYS]


def reviews_to_place(new: DataFrame, earlier: DataFrame | None, touched: DataFrame) -> DataFrame:
    """The new reviews, and the earlier ones of the ``touched`` department-weeks.

    New reviews touch their own department-weeks, so they need no comparison.
    """
    new = new.select(*REVIEW_COLUMNS)
    return new if earlier is None else new.unionByName(earlier.join(touched, _is_touched(), "left_semi").select(*REVIEW_COLUMNS))


def refresh_batch(spark: SparkSession, store: MartStore, batch: DataFrame, batch_id: int,
                  staged_employees: DataFrame) -> None:
    tables = store.tables
    part = F.concat_ws("_", F.col("review_week").cast("string"), F.lit(str(batch_id)))
    arrived = tables.write_by(kept_reviews(batch).withColumn("part", part), "reviews", "part")
    if not arrived:
        return
    new = tables.written(spark, arrived).drop("part")
    # The calendar bounds the touched weeks, and their names select the stored parts.
    weeks = {name.split("_")[0] for name in arrived}
    # A repeated batch takes the place of its own earlier reviews.
    earlier = tables.read(spark, "reviews", lambda name: name.split("_")[0] in weeks and name not in arrived)
    # At most one row for each department and week, sent to all tasks so that reviews stay where they are read.
    touched = F.broadcast(new.select(*[F.col(k).alias(f"t_{k}") for k in PARTITION_KEYS]).distinct())
    placed = attach_employees(review_placements(reviews_to_place(new, earlier, touched)), staged_employees).select(*STREAM_MART_COLUMNS)
    mart = tables.read(spark, "mart", weeks.__contains__)
    if mart is not None:
        placed = placed.unionByName(mart.join(touched, _is_touched(), "left_anti").select(*STREAM_MART_COLUMNS))
    tables.commit(spark, {"reviews": arrived, "mart": tables.write_by(placed, "mart", "review_week")})


def run_performance_mart_stream(spark: SparkSession, reviews_path: str, staged_employees: DataFrame,
                                store: MartStore, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = parquet_stream(spark, reviews_path, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(spark, store, batch.select(*REVIEW_COLUMNS), batch_id, staged_employees)

    query = (stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", store.checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    mart = store.mart(spark)
    if mart is None:
        return placed_schema_empty(spark)
    return mart.select(*STREAM_MART_COLUMNS)


def placed_schema_empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ", ".join([
        "review_id bigint", "employee_id bigint", "first_name_hash string", "last_name_hash string",
        "department_id bigint", "is_active boolean", "tenure_days int", "review_week date", "review_date date",
        "overall_rating double", "performance_percentile double", "department_rank int",
        "peers_evaluated bigint", "department_avg_rating double", "department_stddev_rating double",
        "performance_tier string", "z_score double"]))
