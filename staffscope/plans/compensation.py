"""Compensation analytics over current pay.

Every report starts from ``current_salaries``: active employees with each pay
row on their latest effective date (future dates count, same-day rows are all
kept).  Money stays in decimals; ratios are computed as exact decimal
quotients and labelled from the unrounded value, then rounded half away from
zero.  The reference tables (jobs, bands, departments, market survey) are
small dimensions; Spark broadcasts them after checking their size against
``spark.sql.autoBroadcastJoinThreshold``, and shuffles otherwise.
"""

from __future__ import annotations

import datetime as dt

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope.functions import bands, dates, text
from staffscope.functions.numeric import round_half_up
from staffscope.operators.latest import rows_on_latest_date

DEFAULT_SURVEY_YEAR = 2023
ACTIVE_STATUS = "Active"


def current_salaries(staff_master: DataFrame, pay_history: DataFrame, active_only: bool = True) -> DataFrame:
    staff = staff_master.filter(F.col("status") == ACTIVE_STATUS) if active_only else staff_master
    staff = staff.select(F.col("employee_id").alias("staff_id"), "first_name", "last_name", "hire_date",
                         "job_id", "department_id")
    current = rows_on_latest_date(
        pay_history.select("salary_id", "employee_id", "effective_date", "base_salary"),
        "employee_id", "effective_date")
    return current.join(staff, current["employee_id"] == staff["staff_id"], "inner").select(
        "employee_id", "salary_id", "effective_date", "base_salary", "first_name", "last_name", "hire_date",
        "job_id", "department_id")


def _with_job(current: DataFrame, job_catalog: DataFrame) -> DataFrame:
    jobs = job_catalog.select(F.col("job_id").alias("j_job_id"), "job_title", "job_level", "salary_band_id")
    return current.join(jobs, current["job_id"] == jobs["j_job_id"], "inner").drop("j_job_id")


def _with_band(rows: DataFrame, pay_bands: DataFrame) -> DataFrame:
    band = pay_bands.select(F.col("band_id"), "midpoint", "minimum", "maximum")
    return rows.join(band, rows["salary_band_id"] == band["band_id"], "inner").drop("band_id")


def _with_department(rows: DataFrame, org_units: DataFrame) -> DataFrame:
    units = org_units.select(F.col("department_id").alias("d_department_id"), "department_name")
    return rows.join(units, rows["department_id"] == units["d_department_id"], "inner").drop("d_department_id")


def _ratio_x100(numerator, denominator):
    """numerator * 100 / denominator as an exact decimal; NULL for a zero denominator."""
    return F.when(denominator != 0, (numerator * F.lit(100)) / denominator)


def salary_roster(staff_master, pay_history, job_catalog, org_units) -> DataFrame:
    rows = _with_department(_with_job(current_salaries(staff_master, pay_history), job_catalog), org_units)
    return rows.select("employee_id", "salary_id",
                       text.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
                       "job_title", "department_name", "base_salary")


def ratio_to_midpoint() -> Column:
    """The compa-ratio of a row with pay and band, as reports show it."""
    return F.round(_ratio_x100(F.col("base_salary"), F.col("midpoint")), 2).cast("decimal(12,2)")


def compa_rows(staff_master, pay_history, job_catalog, pay_bands, active_only: bool = True) -> DataFrame:
    """Current pay with job, band and the unrounded compa-ratio ``ratio``."""
    rows = _with_band(_with_job(current_salaries(staff_master, pay_history, active_only), job_catalog), pay_bands)
    return rows.withColumn("ratio", _ratio_x100(F.col("base_salary"), F.col("midpoint")))


def compa_ratio(staff_master, pay_history, job_catalog, pay_bands, active_only: bool = True) -> DataFrame:
    rows = compa_rows(staff_master, pay_history, job_catalog, pay_bands, active_only)
    label = F.when(F.col("midpoint") == 0, F.lit(None).cast("string")).otherwise(
        bands.band(F.col("ratio"), bands.POSITION_STATUS, bands.POSITION_STATUS_ELSE))
    return rows.select(
        "employee_id", "salary_id",
        text.full_name(F.col("first_name"), F.col("last_name")).alias("employee_name"),
        "job_title", F.col("base_salary").alias("current_salary"), F.col("midpoint").alias("band_midpoint"),
        F.round(F.col("ratio"), 2).cast("decimal(12,2)").alias("compa_ratio"),
        label.alias("position_status"),
    ).orderBy(F.col("compa_ratio").asc_nulls_last(), "salary_id")


def range_rows(staff_master, pay_history, job_catalog, pay_bands) -> DataFrame:
    rows = _with_band(_with_job(current_salaries(staff_master, pay_history), job_catalog), pay_bands)
    return rows.withColumn("penetration", _ratio_x100(F.col("base_salary") - F.col("minimum"),
                                                      F.col("maximum") - F.col("minimum")))


def range_position() -> list[Column]:
    """``range_penetration`` and ``quartile`` of the rows of ``range_rows``."""
    zero_width = (F.col("maximum") - F.col("minimum")) == 0
    label = F.when(zero_width, F.lit(None).cast("string")).otherwise(
        bands.band(F.col("penetration"), bands.RANGE_QUARTILE, bands.RANGE_QUARTILE_ELSE))
    return [F.round(F.col("penetration"), 2).cast("decimal(12,2)").alias("range_penetration"), label.alias("quartile")]


def range_penetration(staff_master, pay_history, job_catalog, pay_bands) -> DataFrame:
    rows = range_rows(staff_master, pay_history, job_catalog, pay_bands)
    return rows.select(
        "employee_id", "salary_id",
        text.full_name(F.col("first_name"), F.col("last_name")).alias("employee_name"),
        "job_title", "base_salary", "minimum", "maximum", *range_position(),
    ).orderBy(F.col("range_penetration").asc_nulls_last(), "salary_id")


def _market_rows(staff_master, pay_history, job_catalog, market_survey, survey_year: int) -> DataFrame:
    current = _with_job(current_salaries(staff_master, pay_history), job_catalog)
    market = market_survey.filter(F.col("survey_year") == survey_year).select(
        "market_id", F.col("job_title").alias("m_job_title"), "percentile_50")
    return current.join(market, current["job_title"] == market["m_job_title"], "inner").drop("m_job_title")


def market_comparison(staff_master, pay_history, job_catalog, market_survey,
                      survey_year: int = DEFAULT_SURVEY_YEAR) -> DataFrame:
    rows = _market_rows(staff_master, pay_history, job_catalog, market_survey, survey_year)
    grouped = rows.groupBy("job_title", "percentile_50").agg(
        F.count_distinct("employee_id").alias("num_employees"),
        F.sum("base_salary").alias("pay_sum"),
        F.count("base_salary").alias("pay_rows"))
    market = F.col("percentile_50") * F.col("pay_rows")
    grouped = grouped.withColumns({"gap_cents": ((F.col("pay_sum") - market) * 100).cast("decimal(24,0)"), "market_cents": (market * 100).cast("decimal(24,0)")})
    mean = F.col("pay_sum") / F.col("pay_rows")
    p50 = F.col("percentile_50")
    # (mean - p50) / p50 * 100 in hundredths, rounded once by whole-number division.
    hundredths = F.expr("(2 * 10000 * abs(gap_cents) + abs(market_cents)) div (2 * abs(market_cents))")
    variance = F.when((p50 != 0) & (F.col("pay_rows") > 0),
                      hundredths.cast("decimal(16,0)") * F.signum(F.col("gap_cents") * F.signum(p50).cast("decimal(1,0)")).cast("decimal(1,0)") * F.lit(Decimal("0.01")))
    # The label compares products, since a quotient is cut to a few places.
    market_sum = F.abs(p50) * F.col("pay_rows")
    gap = (F.col("pay_sum") - p50 * F.col("pay_rows")) * F.lit(100) * F.signum(p50).cast("decimal(1,0)")
    label = F.when(p50 == 0, F.lit(None).cast("string")).otherwise(
        bands.band(gap, [(op, F.lit(t) * market_sum, name) for op, t, name in bands.MARKET_POSITION], bands.MARKET_POSITION_ELSE))
    return grouped.select(
        "job_title", "num_employees",
        F.round(mean, 2).cast("decimal(14,2)").alias("avg_internal_salary"),
        p50.alias("market_p50"),
        variance.cast("decimal(14,2)").alias("variance_from_market_pct"),
        label.alias("market_position"),
    ).orderBy(F.col("variance_from_market_pct").asc_nulls_last(), "job_title")


def pay_equity(staff_master, pay_history, job_catalog, org_units, min_rows: int = 2) -> DataFrame:
    rows = _with_department(_with_job(current_salaries(staff_master, pay_history), job_catalog), org_units)
    grouped = rows.groupBy("department_name", "job_level").agg(
        F.count(F.lit(1)).alias("num_employees"),
        F.sum("base_salary").alias("pay_sum"),
        F.count("base_salary").alias("pay_rows"),
        F.min("base_salary").alias("min_salary"),
        F.max("base_salary").alias("max_salary"),
        F.stddev_samp("base_salary").alias("sd"))
    mean = F.col("pay_sum") / F.col("pay_rows")
    return grouped.filter(F.col("num_employees") >= min_rows).select(
        "department_name", "job_level", "num_employees",
        F.round(mean, 2).cast("decimal(14,2)").alias("avg_salary"),
        "min_salary", "max_salary",
        round_half_up(F.col("sd"), 2).alias("std_dev"),
        round_half_up(F.try_divide(F.col("sd"), mean.cast("double")) * F.lit(100.0), 2).alias("coefficient_variation"),
    ).orderBy(F.col("department_name").asc_nulls_last(), F.col("job_level").asc_nulls_last())


def payroll_budget(staff_master, pay_history, org_units) -> DataFrame:
    rows = _with_department(current_salaries(staff_master, pay_history), org_units)
    grouped = rows.groupBy("department_name").agg(
        F.count_distinct("employee_id").alias("headcount"),
        F.sum("base_salary").alias("pay_sum"),
        F.count("base_salary").alias("pay_rows"))
    monthly = F.col("pay_sum").cast("decimal(20,2)")
    return grouped.select(
        "department_name", "headcount",
        monthly.alias("monthly_payroll"),
        (monthly * F.lit(12)).cast("decimal(20,2)").alias("annual_payroll"),
        F.round(F.col("pay_sum") / F.col("pay_rows"), 2).cast("decimal(14,2)").alias("avg_salary"),
    ).orderBy(F.col("annual_payroll").desc_nulls_first(), "department_name")


def adjustment_candidates(staff_master, pay_history, job_catalog, pay_bands,
                          as_of: dt.date = dates.DEFAULT_AS_OF, threshold: int = 90) -> DataFrame:
    rows = compa_rows(staff_master, pay_history, job_catalog, pay_bands)
    years = dates.tenure_years(F.col("hire_date"), as_of)
    picked = rows.filter((F.col("ratio") < threshold) & (years > 1))
    return picked.select(
        "employee_id", "salary_id",
        text.full_name(F.col("first_name"), F.col("last_name")).alias("employee_name"),
        "job_title", "base_salary", "midpoint",
        F.round(F.col("ratio"), 2).cast("decimal(12,2)").alias("compa_ratio"),
        F.round(F.lit(threshold).cast("decimal(3,0)") / F.lit(100) * F.col("midpoint") - F.col("base_salary"), 2)
        .cast("decimal(12,2)").alias("gap_to_90_pct"),
        years.alias("tenure_years"),
    ).orderBy(F.col("compa_ratio").asc_nulls_last(), "salary_id")


def _dispersion(rows: DataFrame, min_rows: int, min_variation: float) -> DataFrame:
    grouped = rows.groupBy("job_title").agg(
        F.count(F.lit(1)).alias("employees"),
        F.avg(F.col("base_salary").cast("double")).alias("avg_salary"),
        F.stddev_samp(F.col("base_salary").cast("double")).alias("sd"))
    variation = F.try_divide(F.col("sd"), F.col("avg_salary")) * F.lit(100.0)
    return grouped.select("job_title", "employees", "avg_salary", variation.alias("coef_variation")) \
        .filter((F.col("employees") >= min_rows) & (F.col("coef_variation") > min_variation))


def job_pay_dispersion(staff_master, pay_history, job_catalog, min_rows: int = 3,
                       min_variation: float = 15.0) -> DataFrame:
    """Over all pay history, every status and date."""
    staff = staff_master.select(F.col("employee_id").alias("staff_id"), "job_id")
    rows = pay_history.join(staff, pay_history["employee_id"] == staff["staff_id"], "inner")
    return _dispersion(_with_job(rows, job_catalog), min_rows, min_variation)


def current_pay_dispersion(staff_master, pay_history, job_catalog, min_rows: int = 3,
                           min_variation: float = 15.0) -> DataFrame:
    return _dispersion(_with_job(current_salaries(staff_master, pay_history), job_catalog), min_rows, min_variation)


def compa_ratio_by_level(staff_master, pay_history, job_catalog, pay_bands) -> DataFrame:
    rows = compa_rows(staff_master, pay_history, job_catalog, pay_bands).filter(F.col("ratio").isNotNull())
    return rows.groupBy("job_level").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("employee_id").alias("employees"),
        F.round(F.avg("ratio"), 2).cast("double").alias("avg_compa_ratio"),
        F.count_if(F.col("ratio") < 90).alias("below_90"),
    )


def furthest_below_market(staff_master, pay_history, job_catalog, market_survey, k: int = 5,
                          survey_year: int = DEFAULT_SURVEY_YEAR) -> DataFrame:
    """The k lowest gaps; ``orderBy().limit()`` keeps a top-k per partition, then merges."""
    rows = _market_rows(staff_master, pay_history, job_catalog, market_survey, survey_year)
    p50 = F.col("percentile_50")
    rows = rows.filter(F.col("base_salary").isNotNull() & p50.isNotNull() & (p50 != 0))
    rows = rows.withColumn("gap", (F.col("base_salary") - p50) * F.lit(100) / p50)
    top = rows.orderBy("gap", "employee_id", "market_id").limit(k)
    return top.select("employee_id", "salary_id", "market_id", "job_title", "base_salary",
                      p50.alias("market_p50"), F.round("gap", 2).cast("double").alias("gap_pct"))


def raise_to_95_cost(staff_master, pay_history, job_catalog, pay_bands, below: int = 90,
                     target: str = "0.95") -> DataFrame:
    rows = compa_rows(staff_master, pay_history, job_catalog, pay_bands).filter(F.col("ratio") < below)
    cost = F.lit(target).cast("decimal(3,2)") * F.col("midpoint") - F.col("base_salary")
    totals = rows.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_distinct("employee_id").alias("employees"),
                      F.sum(cost).alias("monthly"))
    monthly = F.coalesce(F.col("monthly"), F.lit(0)).cast("decimal(20,2)")
    return totals.select("rows", "employees", monthly.alias("monthly_cost"),
                         (monthly * F.lit(12)).cast("decimal(20,2)").alias("annual_cost"))


def merit_budget(staff_master, pay_history, org_units, rate: str = "0.05") -> DataFrame:
    budget = payroll_budget(staff_master, pay_history, org_units)
    increase = F.round(F.col("annual_payroll") * F.lit(rate).cast("decimal(10,6)"), 2).cast("decimal(20,2)")
    return budget.select("department_name", "annual_payroll", increase.alias("increase")) \
        .withColumn("new_annual_payroll", (F.col("annual_payroll") + F.col("increase")).cast("decimal(20,2)"))


def salary_change_history(pay_history: DataFrame) -> DataFrame:
    """Each pay change against the previous one of the same employee.

    The window is per employee; a person's pay history is bounded by a
    career, so no single partition of this window can grow with the table.
    """
    rows = pay_history.filter(F.col("employee_id").isNotNull() & F.col("effective_date").isNotNull()
                              & F.col("base_salary").isNotNull())
    w = Window.partitionBy("employee_id").orderBy("effective_date", "salary_id")
    prev = F.lag("base_salary").over(w)
    prev_date = F.lag("effective_date").over(w)
    with_prev = rows.select("salary_id", "employee_id", "effective_date", "base_salary",
                            prev.alias("previous_salary"), prev_date.alias("previous_date"))
    change = F.when(F.col("previous_salary") != 0,
                    F.round((F.col("base_salary") - F.col("previous_salary")) * F.lit(100)
                            / F.col("previous_salary"), 2).cast("double"))
    return with_prev.select("salary_id", "employee_id", "effective_date", "base_salary", "previous_salary",
                            change.alias("change_pct"),
                            F.datediff("effective_date", "previous_date").alias("days_since_previous"))


def salary_outliers(staff_master, pay_history, job_catalog, z_limit: float = 2.0, min_rows: int = 3) -> DataFrame:
    rows = _with_job(current_salaries(staff_master, pay_history), job_catalog) \
        .filter(F.col("base_salary").isNotNull())
    stats = rows.groupBy(F.col("job_id").alias("s_job_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("base_salary").cast("double")).alias("job_mean"),
        F.stddev_samp(F.col("base_salary").cast("double")).alias("job_std"))
    stats = stats.filter((F.col("n") >= min_rows) & (F.col("job_std") != 0))
    joined = rows.join(stats, rows["job_id"] == stats["s_job_id"], "inner")
    z = (F.col("base_salary").cast("double") - F.col("job_mean")) / F.col("job_std")
    return joined.filter(F.abs(z) > z_limit).select(
        "employee_id", "salary_id", "job_id", "job_title", "base_salary", "job_mean", "job_std",
        round_half_up(z, 2).alias("z_score"))


def out_of_band_salaries(staff_master, pay_history, job_catalog, pay_bands) -> DataFrame:
    rows = range_rows(staff_master, pay_history, job_catalog, pay_bands).filter(
        F.col("base_salary").isNotNull() & F.col("minimum").isNotNull() & F.col("maximum").isNotNull())
    below = F.col("base_salary") < F.col("minimum")
    above = F.col("base_salary") > F.col("maximum")
    return rows.filter(below | above).select(
        "employee_id", "salary_id", "job_title", "base_salary", "minimum", "maximum",
        F.when(below, "below").otherwise("above").alias("band_position"),
        F.when(below, F.col("minimum") - F.col("base_salary"))
        .otherwise(F.col("base_salary") - F.col("maximum")).cast("decimal(12,2)").alias("distance"))


# Job levels in promotion order.
JOB_LEVEL_ORDER = ["Entry", "Professional", "Senior", "Manager", "Executive"]


def promotion_band_gap(staff_master, pay_history, job_catalog, pay_bands) -> DataFrame:
    """Distance from current pay to the band of the next level in the same job family.

    The promotion target of a job is the next level up that its family has; when
    several jobs sit at that level, the one whose band starts lowest (then the
    lowest job id) is the target.  Gaps are zero once pay already reaches the
    target's minimum or midpoint.
    """
    level_rank = F.array_position(F.array(*[F.lit(v) for v in JOB_LEVEL_ORDER]), F.col("job_level"))
    jobs = job_catalog.withColumn("level_rank", level_rank).filter(F.col("level_rank") > 0)
    band = pay_bands.select("band_id", "minimum", "midpoint", "maximum")
    targets = jobs.join(band, jobs["salary_band_id"] == band["band_id"], "inner") \
        .filter(F.col("minimum").isNotNull())
    best = targets.groupBy("job_family", "level_rank").agg(
        F.min_by(F.struct(F.col("job_id").alias("target_job_id"), F.col("job_title").alias("target_job_title"),
                          F.col("job_level").alias("target_level"), F.col("minimum").alias("target_minimum"),
                          F.col("midpoint").alias("target_midpoint")),
                 F.struct("minimum", "job_id")).alias("t"))
    # A target serves every level from the family's level below it, also where levels are skipped.
    below = F.coalesce(F.lag("level_rank").over(Window.partitionBy("job_family").orderBy("level_rank")), F.lit(1))
    best = best.withColumn("below", below).where("below < level_rank").select(
        F.col("job_family").alias("t_family"), F.explode(F.sequence("below", F.col("level_rank") - 1)).alias("from_rank"), "t.*")
    current = _with_job(current_salaries(staff_master, pay_history), job_catalog)
    current = current.join(job_catalog.select(F.col("job_id").alias("f_job_id"), "job_family"),
                           current["job_id"] == F.col("f_job_id"), "inner") \
        .withColumn("level_rank", level_rank)
    joined = current.join(best, (current["job_family"] == best["t_family"])
                          & (current["level_rank"] == best["from_rank"]), "inner")
    zero = F.lit(0).cast("decimal(12,2)")
    to_min = F.greatest(F.col("target_minimum") - F.col("base_salary"), zero).cast("decimal(12,2)")
    to_mid = F.greatest(F.col("target_midpoint") - F.col("base_salary"), zero).cast("decimal(12,2)")
    return joined.filter(F.col("base_salary").isNotNull()).select(
        "employee_id", "salary_id", "job_id", "job_title", "job_level", "base_salary",
        "target_job_id", "target_job_title", "target_level", "target_minimum", "target_midpoint",
        to_min.alias("gap_to_target_minimum"), to_mid.alias("gap_to_target_midpoint"),
        F.when(F.col("base_salary") != 0, F.round(to_min * F.lit(100) / F.col("base_salary"), 2))
        .cast("double").alias("raise_pct_to_minimum"),
        (to_min * F.lit(12)).cast("decimal(14,2)").alias("annual_cost_to_minimum"))


# Independent SQL statements of the reports (DuckDB), used as test oracles.
# They use the direct forms: a correlated MAX for current pay, and exact
# integer arithmetic on cents for ratios, since DuckDB divides decimals as
# doubles.

def _sql_pct_round(num: str, den: str) -> str:
    """round_half_up(num / den * 100, 2) for integer num and positive integer den."""
    return (f"(CAST(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) * 10000 + ({den})) // (2 * ({den})) "
            f"ELSE -((2 * (-({num})) * 10000 + ({den})) // (2 * ({den}))) END AS DECIMAL(38,0)) * 0.01)")


def _sql_div_round(num: str, den: str) -> str:
    """round_half_up(num / den) for integer num and positive integer den, in the same unit."""
    return (f"(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) + ({den})) // (2 * ({den})) "
            f"ELSE -((2 * (-({num})) + ({den})) // (2 * ({den}))) END)")


CURRENT_SALARIES_SQL = """
WITH dated AS (
    SELECT * FROM pay_history WHERE employee_id IS NOT NULL AND effective_date IS NOT NULL
)
SELECT p.employee_id, p.salary_id, p.effective_date, p.base_salary, s.first_name, s.last_name, s.hire_date,
       s.job_id, s.department_id
FROM dated p JOIN staff_master s ON p.employee_id = s.employee_id
WHERE s.status = 'Active'
  AND p.effective_date = (SELECT max(d.effective_date) FROM dated d WHERE d.employee_id = p.employee_id)
"""

_CURRENT_CTE = "WITH cur AS (" + CURRENT_SALARIES_SQL + ")"

_BANDED_CTE = _CURRENT_CTE + """,
banded AS (
    SELECT c.*, j.job_title, j.job_level, b.midpoint, b.minimum, b.maximum,
        CAST(round(c.base_salary * 100) AS HUGEINT) AS s_c, CAST(round(b.midpoint * 100) AS HUGEINT) AS m_c,
        CAST(round(b.minimum * 100) AS HUGEINT) AS lo_c, CAST(round(b.maximum * 100) AS HUGEINT) AS hi_c
    FROM cur c JOIN job_catalog j ON c.job_id = j.job_id JOIN pay_bands b ON j.salary_band_id = b.band_id
)"""

SALARY_ROSTER_SQL = _CURRENT_CTE + """
SELECT c.employee_id, c.salary_id, c.first_name || ' ' || c.last_name AS full_name, j.job_title,
       o.department_name, c.base_salary
FROM cur c JOIN job_catalog j ON c.job_id = j.job_id JOIN org_units o ON c.department_id = o.department_id
"""

COMPA_RATIO_SQL = _BANDED_CTE + f"""
SELECT employee_id, salary_id, first_name || ' ' || last_name AS employee_name, job_title,
    base_salary AS current_salary, midpoint AS band_midpoint,
    CASE WHEN m_c > 0 AND s_c IS NOT NULL THEN CAST({_sql_pct_round('s_c', 'm_c')} AS DECIMAL(12,2)) END
        AS compa_ratio,
    CASE WHEN m_c = 0 THEN NULL
         WHEN s_c * 100 < 80 * m_c THEN 'Muy por debajo'
         WHEN s_c * 100 < 90 * m_c THEN 'Debajo de mercado'
         WHEN s_c * 100 <= 110 * m_c THEN 'En línea'
         WHEN s_c * 100 <= 120 * m_c THEN 'Por encima'
         ELSE 'Muy por encima' END AS position_status
FROM banded
"""

RANGE_PENETRATION_SQL = _BANDED_CTE + f"""
SELECT employee_id, salary_id, first_name || ' ' || last_name AS employee_name, job_title, base_salary,
    minimum, maximum,
    CASE WHEN hi_c - lo_c > 0 AND s_c IS NOT NULL
         THEN CAST({_sql_pct_round('s_c - lo_c', 'hi_c - lo_c')} AS DECIMAL(12,2)) END AS range_penetration,
    CASE WHEN hi_c - lo_c = 0 THEN NULL
         WHEN (s_c - lo_c) * 100 < 25 * (hi_c - lo_c) THEN 'Q1 - Nuevo'
         WHEN (s_c - lo_c) * 100 < 50 * (hi_c - lo_c) THEN 'Q2 - En desarrollo'
         WHEN (s_c - lo_c) * 100 < 75 * (hi_c - lo_c) THEN 'Q3 - Competente'
         ELSE 'Q4 - Experto' END AS quartile
FROM banded
"""

MARKET_COMPARISON_SQL = _CURRENT_CTE + f""",
grouped AS (
    SELECT j.job_title, m.percentile_50, count(DISTINCT c.employee_id) AS num_employees,
        CAST(sum(round(c.base_salary * 100)) AS HUGEINT) AS sum_c, count(c.base_salary) AS n,
        CAST(round(m.percentile_50 * 100) AS HUGEINT) AS p_c
    FROM cur c JOIN job_catalog j ON c.job_id = j.job_id
    JOIN market_survey m ON m.job_title = j.job_title AND m.survey_year = 2023
    GROUP BY j.job_title, m.percentile_50
)
SELECT job_title, num_employees,
    CASE WHEN n > 0 THEN CAST(CAST({_sql_div_round('sum_c', 'n')} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END
        AS avg_internal_salary,
    percentile_50 AS market_p50,
    CASE WHEN p_c > 0 AND n > 0
         THEN CAST({_sql_pct_round('sum_c - p_c * n', 'p_c * n')} AS DECIMAL(14,2)) END
        AS variance_from_market_pct,
    CASE WHEN p_c = 0 THEN NULL
         WHEN n > 0 AND p_c > 0 AND (sum_c - p_c * n) * 10 < -(p_c * n) THEN 'Por debajo de mercado'
         WHEN n > 0 AND p_c > 0 AND (sum_c - p_c * n) * 10 <= p_c * n THEN 'En línea con mercado'
         ELSE 'Por encima de mercado' END AS market_position
FROM grouped
"""

PAY_EQUITY_SQL = _CURRENT_CTE + f""",
grouped AS (
    SELECT o.department_name, j.job_level, count(*) AS num_employees,
        CAST(sum(round(c.base_salary * 100)) AS HUGEINT) AS sum_c, count(c.base_salary) AS n,
        min(c.base_salary) AS min_salary, max(c.base_salary) AS max_salary,
        stddev_samp(CAST(c.base_salary AS DOUBLE)) AS sd, avg(CAST(c.base_salary AS DOUBLE)) AS mean
    FROM cur c JOIN job_catalog j ON c.job_id = j.job_id JOIN org_units o ON c.department_id = o.department_id
    GROUP BY o.department_name, j.job_level
)
SELECT department_name, job_level, num_employees,
    CASE WHEN n > 0 THEN CAST(CAST({_sql_div_round('sum_c', 'n')} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END
        AS avg_salary,
    min_salary, max_salary,
    CAST(round(CAST(sd AS DECIMAL(28,12)), 2) AS DOUBLE) AS std_dev,
    CAST(round(CAST(sd / mean * 100 AS DECIMAL(28,12)), 2) AS DOUBLE) AS coefficient_variation
FROM grouped WHERE num_employees >= 2
"""

PAYROLL_BUDGET_SQL = _CURRENT_CTE + f""",
grouped AS (
    SELECT o.department_name, count(DISTINCT c.employee_id) AS headcount, sum(c.base_salary) AS monthly,
        CAST(sum(round(c.base_salary * 100)) AS HUGEINT) AS sum_c, count(c.base_salary) AS n
    FROM cur c JOIN org_units o ON c.department_id = o.department_id
    GROUP BY o.department_name
)
SELECT department_name, headcount, CAST(monthly AS DECIMAL(20,2)) AS monthly_payroll,
    CAST(monthly * 12 AS DECIMAL(20,2)) AS annual_payroll,
    CASE WHEN n > 0 THEN CAST(CAST({_sql_div_round('sum_c', 'n')} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END
        AS avg_salary
FROM grouped
"""

MERIT_BUDGET_SQL = _CURRENT_CTE + f""",
grouped AS (
    SELECT o.department_name, CAST(sum(round(c.base_salary * 100)) AS HUGEINT) * 12 AS annual_c
    FROM cur c JOIN org_units o ON c.department_id = o.department_id
    GROUP BY o.department_name
)
SELECT department_name, CAST(CAST(annual_c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS annual_payroll,
    CAST(CAST({_sql_div_round('annual_c * 5', '100')} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS increase,
    CAST(CAST(annual_c + {_sql_div_round('annual_c * 5', '100')} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))
        AS new_annual_payroll
FROM grouped
"""

ADJUSTMENT_CANDIDATES_SQL = _BANDED_CTE + f"""
SELECT employee_id, salary_id, first_name || ' ' || last_name AS employee_name, job_title, base_salary, midpoint,
    CAST({_sql_pct_round('s_c', 'm_c')} AS DECIMAL(12,2)) AS compa_ratio,
    CAST(CAST({_sql_div_round('90 * m_c - 100 * s_c', '100')} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2))
        AS gap_to_90_pct,
    (DATE '2026-07-01' - hire_date) / 365.25 AS tenure_years
FROM banded
WHERE m_c > 0 AND s_c IS NOT NULL AND s_c * 100 < 90 * m_c AND (DATE '2026-07-01' - hire_date) / 365.25 > 1
"""

JOB_PAY_DISPERSION_SQL = """
SELECT j.job_title, count(*) AS employees, avg(CAST(p.base_salary AS DOUBLE)) AS avg_salary,
    stddev_samp(CAST(p.base_salary AS DOUBLE)) / avg(CAST(p.base_salary AS DOUBLE)) * 100 AS coef_variation
FROM pay_history p JOIN staff_master s ON p.employee_id = s.employee_id JOIN job_catalog j ON s.job_id = j.job_id
GROUP BY j.job_title
HAVING count(*) >= 3
   AND stddev_samp(CAST(p.base_salary AS DOUBLE)) / avg(CAST(p.base_salary AS DOUBLE)) * 100 > 15
"""

CURRENT_PAY_DISPERSION_SQL = _CURRENT_CTE + """
SELECT j.job_title, count(*) AS employees, avg(CAST(c.base_salary AS DOUBLE)) AS avg_salary,
    stddev_samp(CAST(c.base_salary AS DOUBLE)) / avg(CAST(c.base_salary AS DOUBLE)) * 100 AS coef_variation
FROM cur c JOIN job_catalog j ON c.job_id = j.job_id
GROUP BY j.job_title
HAVING count(*) >= 3
   AND stddev_samp(CAST(c.base_salary AS DOUBLE)) / avg(CAST(c.base_salary AS DOUBLE)) * 100 > 15
"""

COMPA_RATIO_BY_LEVEL_SQL = _BANDED_CTE + """
SELECT job_level, count(*) AS rows, count(DISTINCT employee_id) AS employees,
    CAST(round(CAST(avg(CAST(s_c AS DOUBLE) * 100 / CAST(m_c AS DOUBLE)) AS DECIMAL(28,12)), 2) AS DOUBLE)
        AS avg_compa_ratio,
    count(*) FILTER (WHERE s_c * 100 < 90 * m_c) AS below_90
FROM banded WHERE m_c > 0 AND s_c IS NOT NULL
GROUP BY job_level
"""

FURTHEST_BELOW_MARKET_SQL = _CURRENT_CTE + f""",
pairs AS (
    SELECT c.employee_id, c.salary_id, m.market_id, j.job_title, c.base_salary, m.percentile_50 AS market_p50,
        CAST(round(c.base_salary * 100) AS HUGEINT) AS s_c, CAST(round(m.percentile_50 * 100) AS HUGEINT) AS p_c
    FROM cur c JOIN job_catalog j ON c.job_id = j.job_id
    JOIN market_survey m ON m.job_title = j.job_title AND m.survey_year = 2023
    WHERE c.base_salary IS NOT NULL AND m.percentile_50 IS NOT NULL AND m.percentile_50 <> 0
)
SELECT employee_id, salary_id, market_id, job_title, base_salary, market_p50,
    CAST({_sql_pct_round('s_c - p_c', 'p_c')} AS DOUBLE) AS gap_pct
FROM pairs
ORDER BY (CAST(s_c AS DOUBLE) - p_c) / p_c, employee_id, market_id
LIMIT 5
"""

RAISE_TO_95_COST_SQL = _BANDED_CTE + """
SELECT count(*) AS rows, count(DISTINCT employee_id) AS employees,
    CAST(coalesce(sum(0.95 * midpoint - base_salary), 0) AS DECIMAL(20,2)) AS monthly_cost,
    CAST(coalesce(sum(0.95 * midpoint - base_salary), 0) * 12 AS DECIMAL(20,2)) AS annual_cost
FROM banded WHERE m_c > 0 AND s_c IS NOT NULL AND s_c * 100 < 90 * m_c
"""

SALARY_CHANGE_HISTORY_SQL = f"""
WITH rows AS (
    SELECT salary_id, employee_id, effective_date, base_salary,
        lag(base_salary) OVER (PARTITION BY employee_id ORDER BY effective_date, salary_id) AS previous_salary,
        lag(effective_date) OVER (PARTITION BY employee_id ORDER BY effective_date, salary_id) AS previous_date
    FROM pay_history
    WHERE employee_id IS NOT NULL AND effective_date IS NOT NULL AND base_salary IS NOT NULL
), cents AS (
    SELECT *, CAST(round(base_salary * 100) AS HUGEINT) AS s_c, CAST(round(previous_salary * 100) AS HUGEINT) AS p_c
    FROM rows
)
SELECT salary_id, employee_id, effective_date, base_salary, previous_salary,
    CASE WHEN p_c > 0 THEN CAST({_sql_pct_round('s_c - p_c', 'p_c')} AS DOUBLE) END AS change_pct,
    CAST(effective_date - previous_date AS INTEGER) AS days_since_previous
FROM cents
"""

SALARY_OUTLIERS_SQL = _CURRENT_CTE + """,
rows AS (
    SELECT c.employee_id, c.salary_id, c.job_id, j.job_title, c.base_salary
    FROM cur c JOIN job_catalog j ON c.job_id = j.job_id WHERE c.base_salary IS NOT NULL
), stats AS (
    SELECT job_id, count(*) AS n, avg(CAST(base_salary AS DOUBLE)) AS job_mean,
        stddev_samp(CAST(base_salary AS DOUBLE)) AS job_std
    FROM rows GROUP BY job_id
)
SELECT r.employee_id, r.salary_id, r.job_id, r.job_title, r.base_salary, s.job_mean, s.job_std,
    CAST(round(CAST((r.base_salary - s.job_mean) / s.job_std AS DECIMAL(28,12)), 2) AS DOUBLE) AS z_score
FROM rows r JOIN stats s ON r.job_id = s.job_id
WHERE s.n >= 3 AND s.job_std <> 0 AND abs((r.base_salary - s.job_mean) / s.job_std) > 2
"""

OUT_OF_BAND_SALARIES_SQL = _BANDED_CTE + """
SELECT employee_id, salary_id, job_title, base_salary, minimum, maximum,
    CASE WHEN base_salary < minimum THEN 'below' ELSE 'above' END AS band_position,
    CAST(CASE WHEN base_salary < minimum THEN minimum - base_salary ELSE base_salary - maximum END AS DECIMAL(12,2))
        AS distance
FROM banded
WHERE base_salary IS NOT NULL AND minimum IS NOT NULL AND maximum IS NOT NULL
  AND (base_salary < minimum OR base_salary > maximum)
"""
