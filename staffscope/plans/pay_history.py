"""Pay over time: monthly payroll of each department, and pay against its band."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffscope.functions import dates

FIRST_MONTH = dt.date(2020, 1, 1)


def monthly_payroll(staff_master: DataFrame, pay_history: DataFrame, as_of: dt.date = dates.DEFAULT_AS_OF) -> DataFrame:
    """Staff on pay and their payroll at each month's end since 2020, per present department.

    Pay holds from its date until the person's next one, and all rows of one date add
    up.  Each such span adds to the month it starts in and takes off in the month it
    ends in, so only sums per department and month are put in order.
    """
    paid = pay_history.where("employee_id is not null and effective_date is not null").groupBy("employee_id", "effective_date") \
        .agg(F.coalesce(F.sum("base_salary"), F.lit(0)).alias("pay"))
    spans = paid.withColumn("next_date", F.lead("effective_date").over(Window.partitionBy("employee_id").orderBy("effective_date")))
    staff = staff_master.select("employee_id", "department_id", "hire_date", "termination_date")
    held = spans.join(staff, "employee_id").select(
        "department_id", "pay",
        F.trunc(F.greatest("effective_date", "hire_date", F.lit(FIRST_MONTH)), "month").alias("start"),
        F.trunc(F.least("next_date", "termination_date"), "month").alias("stop")).where("stop is null or start < stop")
    moves = held.select("department_id", F.inline(F.array(
        F.struct(F.col("start").alias("month"), F.lit(1).alias("people"), F.col("pay").alias("amount")),
        F.struct(F.col("stop").alias("month"), F.lit(-1).alias("people"), (-F.col("pay")).alias("amount"))))).where("month is not null")
    last = as_of.replace(day=1)
    months = F.explode(F.sequence(F.lit(FIRST_MONTH), F.add_months(F.lit(last), -1), F.expr("interval 1 month"))).alias("month")
    grid = staff.select("department_id").distinct().select("department_id", months, F.lit(0).alias("people"), F.lit(0).alias("amount"))
    changes = moves.unionByName(grid).groupBy("department_id", "month").agg(F.sum("people").alias("people"), F.sum("amount").alias("amount"))
    so_far = Window.partitionBy("department_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "department_id", "month", F.sum("people").over(so_far).alias("employees"),
        F.sum("amount").over(so_far).cast("decimal(20,2)").alias("monthly_payroll")).where((F.col("employees") > 0) & (F.col("month") < last))


def salary_band_history(staff_master: DataFrame, pay_history: DataFrame, job_catalog: DataFrame, pay_bands: DataFrame) -> DataFrame:
    """Every dated pay row against the band of the person's present job.

    The drift is measured from the person's first pay with an amount.  Both share one
    midpoint, so the drift is a single exact quotient.
    """
    pay = pay_history.where("employee_id is not null and effective_date is not null").select("employee_id", "salary_id", "effective_date", "base_salary")
    first = pay.where("base_salary is not null").groupBy("employee_id") \
        .agg(F.min(F.struct("effective_date", "salary_id", "base_salary")).alias("first")).select("employee_id", F.col("first.base_salary").alias("first_salary"))
    banded = staff_master.select("employee_id", "job_id").join(job_catalog.select("job_id", F.col("salary_band_id").alias("band_id")), "job_id") \
        .join(pay_bands.select("band_id", "midpoint", "minimum", "maximum"), "band_id").join(first, "employee_id", "left")
    salary, midpoint = F.col("base_salary"), F.col("midpoint")

    def percent(amount):
        return F.round(F.try_divide(amount * 100, midpoint), 2).cast("decimal(18,2)")

    place = F.when(salary.isNull() | F.col("minimum").isNull() | F.col("maximum").isNull(), None) \
        .when(salary < F.col("minimum"), "below").when(salary > F.col("maximum"), "above").otherwise("inside")
    return pay.join(banded, "employee_id").select(
        "employee_id", "salary_id", "effective_date", "band_id", "base_salary", "midpoint",
        percent(salary).alias("compa_ratio"), percent(salary - F.col("first_salary")).alias("compa_drift"), place.alias("band_position"))


# SQL statements of the same results (DuckDB).

MONTHLY_PAYROLL_SQL = """
WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
), dated AS (
    SELECT s.department_id, s.employee_id, m.month, p.base_salary,
        rank() OVER (PARTITION BY s.employee_id, m.month ORDER BY p.effective_date DESC) AS age
    FROM staff_master s
    JOIN months m ON s.hire_date <= last_day(m.month)
        AND (s.termination_date IS NULL OR s.termination_date > last_day(m.month))
    JOIN pay_history p ON p.employee_id = s.employee_id AND p.effective_date <= last_day(m.month)
)
SELECT department_id, month, count(DISTINCT employee_id) AS employees,
    CAST(coalesce(sum(base_salary), 0) AS DECIMAL(20,2)) AS monthly_payroll
FROM dated WHERE age = 1 GROUP BY department_id, month
"""

# Percentages are rounded in whole numbers, since DuckDB divides decimals as doubles.
SALARY_BAND_HISTORY_SQL = """
WITH b AS (
    SELECT p.employee_id, p.salary_id, p.effective_date, b.band_id, p.base_salary, b.midpoint, b.minimum, b.maximum,
        first_value(p.base_salary IGNORE NULLS) OVER (PARTITION BY p.employee_id ORDER BY p.effective_date, p.salary_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_salary
    FROM pay_history p JOIN staff_master s USING (employee_id) JOIN job_catalog j ON j.job_id = s.job_id
    JOIN pay_bands b ON b.band_id = j.salary_band_id
    WHERE p.effective_date IS NOT NULL
), c AS (
    SELECT *, CAST(base_salary * 100 AS HUGEINT) AS pay, CAST((base_salary - first_salary) * 100 AS HUGEINT) AS gained,
        CAST(nullif(midpoint, 0) * 100 AS HUGEINT) AS middle
    FROM b
)
SELECT employee_id, salary_id, effective_date, band_id, base_salary, midpoint,
    sign(pay) * ((abs(pay) * 20000 + middle) // (2 * middle)) / 100 AS compa_ratio,
    sign(gained) * ((abs(gained) * 20000 + middle) // (2 * middle)) / 100 AS compa_drift,
    CASE WHEN base_salary IS NULL OR minimum IS NULL OR maximum IS NULL THEN NULL WHEN base_salary < minimum THEN 'below'
        WHEN base_salary > maximum THEN 'above' ELSE 'inside' END AS band_position
FROM c
"""
