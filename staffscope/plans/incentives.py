"""Variable pay against its target, weighed by the results it is meant to reward."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTERS = 4


def incentive_payout_summary(staff_master: DataFrame, incentive_plans: DataFrame, kpi_results: DataFrame) -> DataFrame:
    """Payout, target and weighted results of each employee and quarter with a plan.

    Several plans of one quarter add up.  ``kpi_pct`` is the weighted mean of actual
    over target; results without a target, value or weight cannot be weighed and are
    left out, and a result recorded twice counts once.  ``earned`` is the target times
    those results, and ``payout_gap`` what was paid beyond it.  Quarters are compared
    in upper case without outer spaces; plans without a quarter form one group.
    """
    quarter = F.upper(F.btrim("period")).alias("period")
    plans = incentive_plans.select("employee_id", quarter, "oti_annual", "actual_payout").groupBy("employee_id", "period").agg(
        F.count("*").alias("plans"), (F.sum("oti_annual") / QUARTERS).cast("decimal(18,2)").alias("target"), F.sum("actual_payout").cast("decimal(18,2)").alias("payout"))
    results = kpi_results.select("employee_id", quarter, "kpi_name", "target_value", "actual_value", "weight") \
        .where("target_value > 0 and actual_value is not null and weight > 0").distinct()
    achieved = results.groupBy(F.col("employee_id").alias("k_employee"), F.col("period").alias("k_period")).agg(
        (F.sum(F.col("weight").cast("double") * F.col("actual_value").cast("double") / F.col("target_value").cast("double"))
         / F.sum("weight").cast("double") * 100).alias("kpi_pct"))
    staff = staff_master.select(F.col("employee_id").alias("s_employee"), "department_id")
    joined = plans.join(achieved, (F.col("employee_id") == F.col("k_employee")) & (F.col("period") == F.col("k_period")), "left") \
        .join(staff, F.col("employee_id") == F.col("s_employee"), "left")
    earned = F.col("target").cast("double") * F.col("kpi_pct") / 100
    return joined.select(
        "employee_id", "period", "department_id", "plans", "target", "payout",
        (F.try_divide(F.col("payout").cast("double"), F.col("target").cast("double")) * 100).alias("payout_pct"),
        "kpi_pct", earned.alias("earned"), (F.col("payout").cast("double") - earned).alias("payout_gap"))


# The same result in SQL (DuckDB).
INCENTIVE_PAYOUT_SUMMARY_SQL = """
WITH p AS (
    SELECT employee_id, upper(trim(period)) AS period, count(*) AS plans,
        CAST(round(sum(oti_annual) * 25) AS DECIMAL(18,0)) / 100 AS target, CAST(sum(actual_payout) AS DOUBLE) AS payout
    FROM incentive_plans GROUP BY ALL
), k AS (
    SELECT employee_id, period, sum(w * a / t) / sum(w) * 100 AS kpi_pct FROM (
        SELECT DISTINCT employee_id, upper(trim(period)) AS period, kpi_name, CAST(target_value AS DOUBLE) AS t,
            CAST(actual_value AS DOUBLE) AS a, CAST(weight AS DOUBLE) AS w
        FROM kpi_results WHERE target_value > 0 AND actual_value IS NOT NULL AND weight > 0)
    GROUP BY ALL
)
SELECT p.employee_id, p.period, s.department_id, plans, target, payout, payout / nullif(target, 0) * 100 AS payout_pct,
    kpi_pct, target * kpi_pct / 100 AS earned, payout - target * kpi_pct / 100 AS payout_gap
FROM p LEFT JOIN k ON k.employee_id = p.employee_id AND k.period = p.period
LEFT JOIN staff_master s ON s.employee_id = p.employee_id
"""
