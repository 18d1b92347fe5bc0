"""Positions of rows in their groups, for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope.llm.tables import saved


def numbered(rows: DataFrame, group: str, order: list[Column], folder: str) -> DataFrame:
    """Add ``position``, the row's place in its group from 0, ``group_size`` and ``group_start``.

    ``group_start`` is unique to the group and grows in the order of groups, nulls first.
    The rows are sorted over all tasks, so a large group lies in several neighbouring
    tasks and none of them holds it whole.  ``order`` must leave no ties between rows
    that differ, and its values should be short, since Spark samples them.
    """
    keys = [F.col(group).asc_nulls_first(), *order]
    placed = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("placed", F.monotonically_increasing_id()), folder, "sorted")
    task = F.shiftright("placed", 33)
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote the sorted rows.
    starts = placed.groupBy(task.alias("task")).count().select("task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("task_start"))
    placed = placed.join(F.broadcast(starts), task == F.col("task")).withColumn("placed", F.col("task_start") + F.col("placed").bitwiseAND(F.lit(2**33 - 1)))
    groups = placed.groupBy(F.col(group).alias("of_group")).agg(F.min("placed").alias("group_start"), F.count("*").alias("group_size"))
    return (placed.join(groups, F.col(group).eqNullSafe(F.col("of_group")))
            .withColumn("position", F.col("placed") - F.col("group_start")).drop("task", "task_start", "placed", "of_group"))
