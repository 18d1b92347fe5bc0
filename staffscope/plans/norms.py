"""Big Five norms that are stored and grow with each month's responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope.plans.psychometrics import TRAITS, big_five_responses
from staffscope.sources.table_store import TableStore

COLUMNS = ["batch_month", "trait", "batch_n", "n", "mean", "std", "batch_t"]
STATE = "struct<n:long,mean:double,squares:double,lowest:double,highest:double>"


def _merged(a: Column, b: Column) -> Column:
    """Count, mean and sum of squared deviations of two samples together."""
    n, gap = a["n"] + b["n"], b["mean"] - a["mean"]
    both = F.struct(n.alias("n"), (a["mean"] + gap * b["n"] / n).alias("mean"), (a["squares"] + b["squares"] + gap * gap * a["n"] * b["n"] / n).alias("squares"),
                    F.least(a["lowest"], b["lowest"]).alias("lowest"), F.greatest(a["highest"], b["highest"]).alias("highest"))
    return F.when(a["n"] == 0, b).when(b["n"] == 0, a).otherwise(both).cast(STATE)


def extend_norms(inbox: DataFrame, store: TableStore) -> DataFrame:
    """Add the months after the last stored one to the norms, and return the norms after every month.

    Each month's responses are read once; what came before enters through the stored
    norms alone.  ``batch_t`` places a month's mean on the norms before it.  Rows of
    months that are already stored change nothing.
    """
    spark = inbox.sparkSession
    stored = store.read(spark, "norms")
    last = None if stored is None else stored.agg(F.max("batch_month")).first()[0]  # one date
    rows = big_five_responses(inbox, extra=["created_at"]).withColumn("batch_month", F.trunc("created_at", "month"))
    if last:
        rows = rows.where(F.col("batch_month") > F.lit(last))
    values = rows.unpivot("batch_month", TRAITS, "trait", "value")
    n = F.count("value")
    state = F.struct(n.alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * n).alias("squares"), F.min("value").alias("lowest"), F.max("value").alias("highest"))
    months = values.groupBy("batch_month", "trait").agg(state.cast(STATE).alias("batch"))
    if last:
        months = months.unionByName(stored.where(F.col("batch_month") == F.lit(last)).select("batch_month", "trait", F.col("state").alias("batch")))
    # One row for each trait and month, so the calendar bounds what a window holds.
    order = Window.partitionBy("trait").orderBy("batch_month")
    none = F.struct(F.lit(0).alias("n"), *(F.lit(None).alias(c) for c in ("mean", "squares", "lowest", "highest"))).cast(STATE)
    grown = months.withColumn("state", F.aggregate(F.collect_list("batch").over(order), none, _merged))
    same = F.col("state.lowest") == F.col("state.highest")
    grown = grown.select("*", F.col("batch.n").alias("batch_n"), F.col("state.n").alias("n"), F.when(same, F.col("state.lowest")).otherwise(F.col("state.mean")).alias("mean"),
                         F.when(F.col("state.n") > 1, F.when(same, 0.0).otherwise(F.sqrt(F.col("state.squares") / (F.col("state.n") - 1)))).alias("std"))
    before_mean, before_std = F.lag("mean").over(order), F.lag("std").over(order)
    place = F.when(F.col("batch_n") > 0, F.when(before_std == 0, 50.0).when(before_std > 0, 50 + 10 * (F.col("batch.mean") - before_mean) / before_std))
    new = grown.withColumn("batch_t", place).select(*COLUMNS, "state")
    if last:
        new = new.where(F.col("batch_month") > F.lit(last))
    store.commit(spark, {"norms": store.write_by(new, "norms", "batch_month")})
    found = store.read(spark, "norms")
    return (new if found is None else found).select(*COLUMNS)
