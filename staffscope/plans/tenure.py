"""How long people stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2026, 7, 1)


def tenure_survival(staff_master: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per department and length of service at which someone left: the share of staff still employed after it.

    A product-limit estimate: people still present count as staff up to their tenure
    so far, and not as stayers for good.  People hired after ``as_of``, or whose
    termination precedes their hiring, are left out.
    """
    end, day = F.col("termination_date"), F.lit(as_of)
    people = staff_master.where((F.col("hire_date") <= day) & (end.isNull() | (end >= F.col("hire_date"))))
    left = F.coalesce(end <= day, F.lit(False))
    days = people.select("department_id", F.date_diff(F.when(left, end).otherwise(day), "hire_date").alias("tenure_days"), left.alias("gone"))
    # One row for each length of service, so a window holds no more rows than days.
    counts = days.groupBy("department_id", "tenure_days").agg(F.count("*").alias("people"), F.count_if("gone").alias("leavers"))
    order = Window.partitionBy("department_id").orderBy("tenure_days")
    risk = counts.withColumn("at_risk", F.sum("people").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return (risk.withColumn("survival", F.product(1 - F.col("leavers") / F.col("at_risk")).over(order))
            .where("leavers > 0").select("department_id", "tenure_days", "at_risk", "leavers", "survival"))


TENURE_SURVIVAL_SQL = f"""
WITH days AS (
    SELECT department_id, coalesce(termination_date <= DATE '{DEFAULT_AS_OF}', FALSE) AS gone,
        CASE WHEN termination_date <= DATE '{DEFAULT_AS_OF}' THEN termination_date ELSE DATE '{DEFAULT_AS_OF}' END - hire_date AS tenure_days
    FROM staff_master
    WHERE hire_date <= DATE '{DEFAULT_AS_OF}' AND (termination_date IS NULL OR termination_date >= hire_date)
), steps AS (
    SELECT d.department_id, d.tenure_days, count(*) FILTER (d.gone) AS leavers,
        (SELECT count(*) FROM days o WHERE o.department_id IS NOT DISTINCT FROM d.department_id AND o.tenure_days >= d.tenure_days) AS at_risk
    FROM days d GROUP BY ALL HAVING leavers > 0
)
SELECT department_id, CAST(tenure_days AS INTEGER) AS tenure_days, at_risk, leavers,
    product(1 - leavers / at_risk) OVER (PARTITION BY department_id ORDER BY tenure_days) AS survival
FROM steps
"""
