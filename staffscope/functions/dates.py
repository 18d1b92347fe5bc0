"""Calendar expressions and the date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default "today" for tenure; results never depend on the wall clock.
DEFAULT_AS_OF = dt.date(2026, 7, 1)
# Span of the warehouse date dimension.
DATE_DIM_START = dt.date(2020, 1, 1)
DATE_DIM_END = dt.date(2030, 12, 31)


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("date")


def iso_week_start(d: Column) -> Column:
    """Monday of the ISO week holding ``d``."""
    return F.date_trunc("week", d).cast("date")


def quarter_start(d: Column) -> Column:
    return F.date_trunc("quarter", d).cast("date")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def date_id(d: Column) -> Column:
    """yyyymmdd surrogate key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")



def in_date_dimension(d: Column, start: dt.date = DATE_DIM_START, end: dt.date = DATE_DIM_END) -> Column:
    return d.between(F.lit(start), F.lit(end))


def tenure_days(hire: Column, termination: Column | None = None, as_of=DEFAULT_AS_OF) -> Column:
    """Days from hire to termination (when given and set) or to ``as_of``."""
    end = as_date(as_of) if termination is None else F.coalesce(termination, as_date(as_of))
    return F.datediff(end, hire)


def tenure_years(hire: Column, as_of=DEFAULT_AS_OF) -> Column:
    return F.datediff(as_date(as_of), hire).cast("double") / F.lit(365.25)


def date_dimension(spark: SparkSession, start: dt.date = DATE_DIM_START,
                   end: dt.date = DATE_DIM_END) -> DataFrame:
    """One row per day with calendar attributes (weekday 0 is Sunday)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_id(d).alias("date_id"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        (F.dayofweek(d) - 1).isin(0, 6).alias("is_weekend"),
    )
