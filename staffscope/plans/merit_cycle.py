"""The list that managers get for the yearly merit increase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.operators.latest import latest_row
from staffscope.plans.compensation import COMPA_RATIO_SQL, RANGE_PENETRATION_SQL, SALARY_CHANGE_HISTORY_SQL, range_position, range_rows, ratio_to_midpoint, salary_change_history
from staffscope.plans.profiles import latest_rating


def merit_cycle_list(staff_master: DataFrame, pay_history: DataFrame, job_catalog: DataFrame, pay_bands: DataFrame, review_extract: DataFrame) -> DataFrame:
    """Each current pay with its place in the band, the latest valid rating and the last raise.

    Employees with several current pay rows appear once for each.  The rating is null
    without a valid review, and the raise where pay never rose.
    """
    raises = salary_change_history(pay_history).where("base_salary > previous_salary")
    last_raise = latest_row(raises, ["employee_id"], ["effective_date", "salary_id"], ["effective_date", "change_pct"]) \
        .withColumnsRenamed({"effective_date": "last_raise_date", "change_pct": "last_raise_pct"})
    current = range_rows(staff_master, pay_history, job_catalog, pay_bands).select(
        "employee_id", "salary_id", "department_id", "job_title", "base_salary", ratio_to_midpoint().alias("compa_ratio"), *range_position())
    rating = latest_rating(review_extract).select("employee_id", F.col("overall_rating").cast("decimal(3,2)").alias("latest_performance_rating"))
    return current.join(rating, "employee_id", "left").join(last_raise, "employee_id", "left")


MERIT_CYCLE_SQL = f"""
WITH compa AS ({COMPA_RATIO_SQL}), place AS ({RANGE_PENETRATION_SQL}), raises AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, salary_id DESC) AS k
    FROM ({SALARY_CHANGE_HISTORY_SQL}) WHERE base_salary > previous_salary
), ratings AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY review_date DESC, review_id DESC, overall_rating DESC) AS k
    FROM review_extract WHERE review_date IS NOT NULL AND NOT isnan(overall_rating) AND overall_rating BETWEEN 1 AND 5
)
SELECT p.employee_id, p.salary_id, s.department_id, p.job_title, p.base_salary, c.compa_ratio, p.range_penetration, p.quartile,
    CAST(r.overall_rating AS DECIMAL(3,2)) AS latest_performance_rating, w.effective_date AS last_raise_date, w.change_pct AS last_raise_pct
FROM place p JOIN compa c ON c.salary_id = p.salary_id AND c.job_title IS NOT DISTINCT FROM p.job_title
JOIN staff_master s ON s.employee_id = p.employee_id
LEFT JOIN ratings r ON r.employee_id = p.employee_id AND r.k = 1
LEFT JOIN raises w ON w.employee_id = p.employee_id AND w.k = 1
"""
