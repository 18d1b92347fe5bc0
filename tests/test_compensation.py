import datetime as dt
from decimal import Decimal

import pytest

from staffscope import jobs
from staffscope.plans import compensation as comp
from tests.oracle import assert_same_rows

STAFF = "employee_id bigint, employee_code string, first_name string, last_name string, email string, " \
        "hire_date date, termination_date date, is_active boolean, department_id bigint, position_id bigint, " \
        "job_id bigint, manager_id bigint, status string, created_at timestamp_ntz, updated_at timestamp_ntz"
PAY = "salary_id bigint, employee_id bigint, effective_date date, base_salary decimal(10,2), " \
      "salary_type string, change_reason string"
JOBS = "job_id bigint, job_title string, job_family string, job_level string, hay_points int, salary_band_id bigint"
BANDS = "band_id bigint, band_name string, midpoint decimal(10,2), minimum decimal(10,2), " \
        "maximum decimal(10,2), range_spread decimal(5,2), currency string"


def _staff(spark, rows):
    # Employees, names and emails are made up for the test.
    return spark.createDataFrame(
        [(i, f"EMP{i:010d}", f"N{i}", f"L{i}", f"e{i}@x", hire, None, True, 1, 1, job, None, status, None, None)
         for i, hire, job, status in rows], STAFF)


@pytest.fixture()
def small(spark):
    staff = _staff(spark, [(1, dt.date(2020, 1, 1), 10, "Active"), (2, dt.date(2020, 1, 1), 10, "Active"),
                           (3, dt.date(2020, 1, 1), 10, "On Leave"), (4, dt.date(2026, 1, 1), 10, "Active"),
                           (5, dt.date(2020, 1, 1), 11, "Active"), (6, dt.date(2020, 1, 1), 12, "active")])
    pay = spark.createDataFrame([
        (1, 1, dt.date(2023, 1, 1), Decimal("5000.00"), "Mensual", "x"),
        (2, 1, dt.date(2030, 1, 1), Decimal("6600.00"), "Mensual", "future"),
        (3, 2, dt.date(2024, 1, 1), Decimal("7200.00"), "Mensual", "a"),
        (4, 2, dt.date(2024, 1, 1), Decimal("4800.00"), "Mensual", "same day"),
        (5, 3, dt.date(2024, 1, 1), Decimal("3000.00"), "Mensual", "leave"),
        (6, 4, dt.date(2026, 2, 1), Decimal("5000.00"), "Mensual", "new"),
        (7, 5, dt.date(2024, 1, 1), Decimal("100.00"), "Mensual", "zero band"),
        (8, 2, None, Decimal("1.00"), "Mensual", "undated"),
        (9, None, dt.date(2024, 1, 1), Decimal("1.00"), "Mensual", "no one"),
    ], PAY)
    jobs_ = spark.createDataFrame([(10, "Analista", "F", "Entry", 1, 1), (11, "Zero", "F", "Senior", 1, 2),
                                   (12, "Other", "F", "Entry", 1, 1)], JOBS)
    bands_ = spark.createDataFrame([(1, "B1", Decimal("6000.00"), Decimal("4500.00"), Decimal("7500.00"), None, "PEN"),
                                    (2, "B0", Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), None, None)], BANDS)
    return staff, pay, jobs_, bands_


def test_current_salaries_rules(small):
    staff, pay, _, _ = small
    got = sorted(r.salary_id for r in comp.current_salaries(staff, pay).collect())
    # Future-dated pay is current; same-day rows both stay; On Leave and 'active' are out.
    assert got == [2, 3, 4, 6, 7]


def test_compa_ratio_boundaries_and_zero_midpoint(small):
    staff, pay, jobs_, bands_ = small
    rows = {r.salary_id: r for r in comp.compa_ratio(staff, pay, jobs_, bands_).collect()}
    assert rows[2].compa_ratio == Decimal("110.00") and rows[2].position_status == "En línea"
    assert rows[3].compa_ratio == Decimal("120.00") and rows[3].position_status == "Por encima"
    assert rows[4].compa_ratio == Decimal("80.00") and rows[4].position_status == "Debajo de mercado"
    assert rows[7].compa_ratio is None and rows[7].position_status is None
    everyone = {r.salary_id for r in comp.compa_ratio(staff, pay, jobs_, bands_, active_only=False).collect()}
    assert 5 in everyone


def test_adjustment_candidates_tenure(small):
    staff, pay, jobs_, bands_ = small
    got = comp.adjustment_candidates(staff, pay, jobs_, bands_).collect()
    # Employee 2's 4800 is at 80% with six years; employee 4 is under a year.
    assert [(r.salary_id, r.gap_to_90_pct) for r in got] == [(4, Decimal("600.00"))]


def test_raise_cost_empty_is_zero(small, spark):
    staff, pay, jobs_, bands_ = small
    none = comp.raise_to_95_cost(staff.limit(0), pay, jobs_, bands_).collect()
    assert [tuple(r) for r in none] == [(0, 0, Decimal("0.00"), Decimal("0.00"))]


REPORTS = [
    ("current_salaries", comp.CURRENT_SALARIES_SQL),
    ("salary_roster", comp.SALARY_ROSTER_SQL),
    ("compa_ratio", comp.COMPA_RATIO_SQL),
    ("range_penetration", comp.RANGE_PENETRATION_SQL),
    ("market_comparison", comp.MARKET_COMPARISON_SQL),
    ("pay_equity", comp.PAY_EQUITY_SQL),
    ("payroll_budget", comp.PAYROLL_BUDGET_SQL),
    ("merit_budget", comp.MERIT_BUDGET_SQL),
    ("adjustment_candidates", comp.ADJUSTMENT_CANDIDATES_SQL),
    ("job_pay_dispersion", comp.JOB_PAY_DISPERSION_SQL),
    ("current_pay_dispersion", comp.CURRENT_PAY_DISPERSION_SQL),
    ("compa_ratio_by_level", comp.COMPA_RATIO_BY_LEVEL_SQL),
    ("furthest_below_market", comp.FURTHEST_BELOW_MARKET_SQL),
    ("raise_to_95_cost", comp.RAISE_TO_95_COST_SQL),
    ("salary_change_history", comp.SALARY_CHANGE_HISTORY_SQL),
    ("salary_outliers", comp.SALARY_OUTLIERS_SQL),
    ("out_of_band_salaries", comp.OUT_OF_BAND_SALARIES_SQL),
]


@pytest.mark.parametrize("name,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, sf01, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf01), sf01, sql)


def test_sorted_outputs(spark, sf01):
    ratios = [r.compa_ratio for r in jobs.compa_ratio(spark, sf01).collect()]
    present = [r for r in ratios if r is not None]
    assert present == sorted(present) and ratios[:len(present)] == present
    annual = [r.annual_payroll for r in jobs.payroll_budget(spark, sf01).collect() if r.annual_payroll is not None]
    assert annual == sorted(annual, reverse=True)


def test_promotion_band_gap_runs(spark, sf01):
    rows = jobs.promotion_band_gap(spark, sf01).collect()
    assert rows and all(r.gap_to_target_minimum >= 0 for r in rows)
