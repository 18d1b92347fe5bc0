
import pytest
from pyspark.sql import functions as F

from staffscope import jobs
from staffscope.plans import organization as org
from staffscope.plans import attrition, profiles
from staffscope.sources.tables import Tables
from tests.oracle import assert_same_rows

STAFF = "employee_id bigint, manager_id bigint, is_active boolean"


ORACLES = [
    ("employee_profile", profiles.EMPLOYEE_PROFILE_SQL),
    ("turnover_risk", profiles.TURNOVER_RISK_SQL),
    ("risk_by_department", profiles.RISK_BY_DEPARTMENT_SQL),
    ("assessment_coverage", profiles.ASSESSMENT_COVERAGE_SQL),
    ("department_psychometrics", profiles.DEPARTMENT_PSYCHOMETRICS_SQL),
    ("department_psychometrics_unweighted", profiles.DEPARTMENT_PSYCHOMETRICS_UNWEIGHTED_SQL),
    ("headcount_by_department", profiles.HEADCOUNT_BY_DEPARTMENT_SQL),
    ("attrition_summary", profiles.ATTRITION_SUMMARY_SQL),
    ("manager_span", org.MANAGER_SPAN_SQL),
    ("reporting_chain", org.REPORTING_CHAIN_SQL),
    ("department_rollup", org.DEPARTMENT_ROLLUP_SQL),
    ("hr_change_detection", org.HR_CHANGE_DETECTION_SQL),
    ("manager_team_performance", org.MANAGER_TEAM_PERFORMANCE_SQL),
    ("workforce_flow", org.WORKFORCE_FLOW_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql(spark, sf01, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf01), sf01, sql)


def test_reporting_chain_cycles_and_self(spark):
    staff = spark.createDataFrame([
        (1, None, True), (2, 1, True), (3, 2, False), (4, 3, True),
        (5, 5, True),          # manages itself: its own top
        (6, 7, True), (7, 6, True), (8, 6, True),  # 6 and 7 form a cycle; 8 hangs below it
        (9, 99, True),         # manager unknown: its own top
    ], "employee_id bigint, manager_id bigint, is_active boolean")
    got = {r.employee_id: (r.top_manager_id, r.depth) for r in org.reporting_chain(staff).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0), 6: (None, None), 7: (None, None),
                   8: (None, None), 9: (9, 0)}


def test_weighted_average_equals_fanout_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same_rows(jobs.department_psychometrics(spark, odd), odd, profiles.DEPARTMENT_PSYCHOMETRICS_SQL)


def test_dimension_sync_adds_once(spark, sf01):
    t = jobs.Tables(spark, sf01)
    added = org.new_dimension_rows(t.hr_extract, t.staff_master)
    rows = added.collect()
    assert rows and all(r.employee_code == f"EMP{r.employee_id:010d}" for r in rows)
    grown = t.staff_master.select("employee_id").unionByName(added.select("employee_id"))
    assert org.new_dimension_rows(t.hr_extract, grown).count() == 0


def test_department_rollup_tree_cycle_and_orphan(spark):
    units = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 4), (7, 99)],
        "department_id bigint, parent_department_id bigint")
    staff_rows = [(i, d, True) for i, d in enumerate([1, 2, 2, 3, 4, 5, 6, 6, 6, 7, 999], start=1)]
    staff_rows.append((50, 1, False))
    staff = spark.createDataFrame(staff_rows, "employee_id bigint, department_id bigint, is_active boolean")
    got = {r.department_id: (r.root_department_id, r.level, r.direct_headcount, r.total_headcount)
           for r in org.department_rollup(units, staff).collect()}
    assert got == {1: (1, 0, 1, 4), 2: (1, 1, 2, 3), 3: (1, 2, 1, 1), 4: (None, None, 1, 1),
                   5: (None, None, 1, 1), 6: (None, None, 3, 3), 7: (7, 0, 1, 1)}


def test_attrition_features_know_nothing_of_the_time_after_leaving(spark, sf001):
    t = Tables(spark, sf001)
    leaver = t.staff_master.where("termination_date > hire_date").limit(1)
    day = leaver.first()
    # Reviews made up for the test: one before the employee left and one on the day itself.
    reviews = leaver.select("employee_id", F.explode(F.array(F.date_sub("termination_date", 1), "termination_date")).alias("review_date")) \
        .withColumn("overall_rating", F.when(F.col("review_date") == day.termination_date, 1.0).otherwise(4.0))
    row = attrition.employee_features(leaver, reviews, t.assessment_inbox, t.pay_history, t.job_catalog).first()
    assert (row.label, row.avg_rating, row.last_rating) == (1.0, 4.0, 4.0)
