"""Latest-row selection per key.

``rows_on_latest_date`` keeps every row on each key's maximum date (ties all
kept).  It aggregates the maximum first -- a partial, map-side-combined
aggregation, so a key with very many rows never forces one task to hold them
-- and then semi-joins the rows back.

``latest_row`` keeps exactly one row per key by an ordering, with ties broken
by further columns.  It uses ``max_by`` over a struct of the ordering columns,
which Spark also combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_on_latest_date(df: DataFrame, key: str, date_col: str) -> DataFrame:
    dated = df.filter(F.col(key).isNotNull() & F.col(date_col).isNotNull())
    latest = dated.groupBy(key).agg(F.max(date_col).alias("_latest_date")) \
        .withColumnRenamed(key, "_latest_key")
    return dated.join(latest, (F.col(key) == F.col("_latest_key")) & (F.col(date_col) == F.col("_latest_date")),
                      "left_semi")


def latest_row(df: DataFrame, keys: list[str], order: list[Column | str], columns: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple.

    ``order`` lists the sort columns from most to least significant, all
    descending; ``columns`` are the values to return for that row.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranking = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    payload = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.max_by(payload, ranking).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def keep_defined(df: DataFrame, expr: Column, name: str, columns: list[str]) -> DataFrame:
    """``columns`` plus ``expr`` as ``name``, keeping only rows where ``expr`` is not NULL.

    Rows are dropped by exploding a zero-or-one element array instead of a
    filter: a filter on an expensive expression (JSON parsing, say) is pushed
    below the projection and the expression copied into it, evaluating it
    twice or more; a generator cannot be pushed through that way.
    """
    computed = df.select(*columns, expr.alias(name))
    return computed.select(*columns, F.explode(F.array_compact(F.array(F.col(name)))).alias(name))
