"""Reports over time: payroll, bands, incentives, reviewers, risk and daily activity."""

import datetime as dt
from decimal import Decimal

import pytest

from staffscope import jobs
from staffscope.plans import incentives, organization, pay_history


def test_payroll_follows_raises_and_leavers(spark):
    staff = spark.createDataFrame([(1, 7, dt.date(2026, 1, 31), dt.date(2026, 4, 30))],
                                  "employee_id long, department_id long, hire_date date, termination_date date")
    pay = spark.createDataFrame([(1, dt.date(2025, 1, 1), Decimal(100)), (1, dt.date(2026, 3, 31), Decimal(150)), (1, dt.date(2026, 3, 31), None)],
                                "employee_id long, effective_date date, base_salary decimal(10,2)")
    got = {r.month.month: (r.employees, int(r.monthly_payroll)) for r in pay_history.monthly_payroll(staff, pay).collect()}
    assert got == {1: (1, 100), 2: (1, 100), 3: (1, 150)}


def test_merging_again_updates_nothing(spark, sf001):
    t = jobs.Tables(spark, sf001)
    once = organization.merge_changes(t.hr_extract, t.staff_master)
    again = organization.merge_changes(t.hr_extract, once.drop("outcome"))
    assert once.where("outcome = 'updated'").count() > 0
    assert again.where("outcome = 'updated'").count() == 0
    assert again.where("outcome = 'conflict'").count() == once.where("outcome = 'conflict'").count()
