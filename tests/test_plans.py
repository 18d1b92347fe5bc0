"""Plan shape: native expressions only, no funnel into one partition, pruned scans."""

import pytest

from staffscope import jobs

# Reports whose physical plans are checked.
REPORTS = ["department_week_summary", "tier_distribution", "current_salaries", "compa_ratio", "market_comparison",
           "pay_equity", "big_five_scores", "psycap_scores", "payload_validation", "duplicate_assessments",
           "employee_profile", "turnover_risk", "department_psychometrics", "manager_team_performance",
           "null_check", "duplicate_keys", "orphan_check", "salary_change_history"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Reports that end in whole-table totals: their single-partition step only
# receives one partial aggregate per partition.
GLOBAL_TOTALS = {"null_check", "orphan_check"}


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_single_partition(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert name in GLOBAL_TOTALS, line
            child = next(x for x in lines[i + 1:] if x.strip())
            assert "HashAggregate" in child and "partial_" in child, child


def test_compensation_prunes_staff_columns(spark, sf001):
    plan = _plan(jobs.payroll_budget(spark, sf001))
    assert "email" not in plan and "manager_id" not in plan
