"""The employee dimension with validity periods, kept from successive extracts.

Periods lie in a ``TableStore``: the table ``current`` holds those still open, and
``past`` gets a part for each extract that ended some.  An extract therefore joins with
one row for each present employee, however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.sources.table_store import TableStore

CURRENT, PAST = "current", "past"


def apply_extract(store: TableStore, extract: DataFrame, day: dt.date) -> None:
    """Bring the periods up to the extract of ``day``: one row per ``employee_id``, with any attributes.

    A period starts when an employee is new, returns or differs in an attribute (null
    equals null), and ends at the next extract that differs or lacks them.  Of several rows for
    an employee, the one with the largest attributes counts; rows without an id are left out.
    An extract that was read before changes nothing.  One that is older than the last raises
    ``ValueError``.  All changes show in one step.
    """
    spark = extract.sparkSession
    read = store.parts(spark, PAST)
    if day.isoformat() in read:
        return
    if read and day.isoformat() < max(read):
        raise ValueError(f"the extract of {day} is older than that of {max(read)}")
    attributes = [c for c in extract.columns if c != "employee_id"]
    seen = extract.where("employee_id is not null").groupBy("employee_id").agg(F.max(F.struct(*attributes)).alias("now"))
    current = store.read(spark, CURRENT)
    if current is None:
        current = extract.where(F.lit(False)).select("employee_id", F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), *attributes)
    known = current.select("employee_id", "valid_from", F.struct(*attributes).alias("before"))
    both = known.join(seen, "employee_id", "full_outer")
    same = F.col("before").eqNullSafe(F.col("now"))

    def period(start, end, values: str):
        return F.struct(start.alias("valid_from"), end.cast("date").alias("valid_to"), F.col(values).alias("values"))

    kept = F.when(F.col("before").isNotNull(), period(F.col("valid_from"), F.when(~same, F.lit(day)), "before"))
    begun = F.when(F.col("now").isNotNull() & ~same, period(F.lit(day), F.lit(None), "now"))
    periods = (both.select("employee_id", F.explode(F.array_compact(F.array(kept, begun))).alias("p"))
               .select("employee_id", "p.valid_from", "p.valid_to", "p.values.*")
               .withColumn("state", F.when(F.col("valid_to").isNull(), CURRENT).otherwise(PAST)))
    made = store.write_by(periods, "periods", "state")
    for state in {CURRENT, PAST} - set(made):  # nobody left, or nobody changed
        made |= store.write(periods.where(F.lit(False)), "periods", state)
    store.commit(spark, {CURRENT: {day.isoformat(): made[CURRENT]}, PAST: read | {day.isoformat(): made[PAST]}}, replace=True)


def periods(spark: SparkSession, store: TableStore) -> DataFrame:
    """All periods: ``employee_id, valid_from, valid_to`` (exclusive, null while open) and the attributes."""
    return store.read(spark, PAST).unionByName(store.read(spark, CURRENT)).drop("state")


def as_of(rows: DataFrame, history: DataFrame, day: str) -> DataFrame:
    """``rows`` with the period and attributes that their employee had on the date in column ``day``.

    Every row comes back once, with nulls where its employee had no period that day.
    An attribute takes the place of a column of the same name.
    """
    found = history.withColumnRenamed("employee_id", "_employee")
    at = F.col(f"rows.{day}")
    inside = (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    kept = [c for c in rows.columns if c not in found.columns]
    return (rows.alias("rows").join(found.alias("history"), (F.col("rows.employee_id") == F.col("_employee")) & inside, "left")
            .select(*[f"rows.{c}" for c in kept], *[f"history.{c}" for c in found.columns if c != "_employee"]))


def reviews_per_period(history: DataFrame, dated_reviews: DataFrame) -> DataFrame:
    """``history`` with the number of reviews that ``as_of`` placed in each period."""
    counts = dated_reviews.where("valid_from is not null").groupBy("employee_id", "valid_from").agg(F.count("*").alias("reviews"))
    return history.join(counts, ["employee_id", "valid_from"], "left").fillna(0, ["reviews"])
