"""Employee history, erasure, retest reliability and the merit list.  Values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staffscope import jobs
from staffscope.plans import employee_history, erasure, merit_cycle, reliability
from staffscope.sources.table_store import TableStore
from staffscope.sources.tables import Tables
from tests.oracle import assert_same_rows
from tests.stops import stopped_at

DAYS = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
EXTRACTS = [
    [(1, 10, None), (2, 10, 5), (None, 1, 1)],
    [(1, 10, None), (2, 20, 5), (3, 10, 5), (3, 10, 4)],  # a move, and an employee listed twice
    [(1, 10, None)],
    [(2, 20, 5)],  # one returns, one leaves
]
PERIODS = [(1, DAYS[0], DAYS[3], 10, None), (2, DAYS[0], DAYS[1], 10, 5), (2, DAYS[1], DAYS[2], 20, 5), (2, DAYS[3], None, 20, 5), (3, DAYS[1], DAYS[2], 10, 5)]


def extract(spark, rows):
    return spark.createDataFrame(rows, "employee_id long, department_id long, pay long")


def history(spark, store):
    return sorted(map(tuple, employee_history.periods(spark, store).collect()), key=lambda p: p[:2])


def test_periods_from_extracts(spark, tmp_path):
    store = TableStore(str(tmp_path))
    for day, rows in zip(DAYS, EXTRACTS, strict=True):
        employee_history.apply_extract(store, extract(spark, rows), day)
    assert history(spark, store) == PERIODS
    employee_history.apply_extract(store, extract(spark, EXTRACTS[-1]), DAYS[-1])
    assert history(spark, store) == PERIODS
    with pytest.raises(ValueError, match="older"):
        employee_history.apply_extract(store, extract(spark, EXTRACTS[0]), dt.date(2023, 1, 1))
    employee_history.apply_extract(store, extract(spark, []), dt.date(2024, 5, 1))
    assert all(p[2] for p in history(spark, store))


def test_rows_meet_the_attributes_of_their_day(spark, tmp_path):
    store = TableStore(str(tmp_path))
    for day, rows in zip(DAYS, EXTRACTS, strict=True):
        employee_history.apply_extract(store, extract(spark, rows), day)
    reviews = [(1, 2, DAYS[0], 99), (2, 2, DAYS[1], 99), (3, 2, DAYS[2], 99), (4, 2, None, 99), (5, None, DAYS[0], 99), (6, 2, DAYS[1], 99), (7, 2, dt.date(2030, 1, 1), 99)]
    rows = spark.createDataFrame(reviews, "review_id long, employee_id long, review_date date, department_id long")
    periods = employee_history.periods(spark, store)
    dated = employee_history.as_of(rows, periods, "review_date")
    assert {r.review_id: r.department_id for r in dated.collect()} == {1: 10, 2: 20, 3: None, 4: None, 5: None, 6: 20, 7: 20}
    counts = employee_history.reviews_per_period(periods, dated).where("reviews > 0")
    assert {(r.employee_id, r.valid_from): r.reviews for r in counts.collect()} == {(2, DAYS[0]): 1, (2, DAYS[1]): 2, (2, DAYS[3]): 1}


@pytest.mark.parametrize("write", [1, 2])
def test_a_stopped_extract_changes_nothing(spark, tmp_path, write):
    store = TableStore(str(tmp_path))
    employee_history.apply_extract(store, extract(spark, EXTRACTS[0]), DAYS[0])
    before = history(spark, store)
    with stopped_at(write) as state:
        employee_history.apply_extract(store, extract(spark, EXTRACTS[1]), DAYS[1])
    assert not state.done and history(spark, store) == before
    for day, rows in zip(DAYS[1:], EXTRACTS[1:], strict=True):
        employee_history.apply_extract(store, extract(spark, rows), day)
    assert history(spark, store) == PERIODS


def test_erasure_leaves_nothing_to_erase(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    tables = {name: t.get(name) for name in erasure.PERSONAL_TABLES}
    store = TableStore(f"{tmp_path}/first")
    with stopped_at(5) as state:
        erasure.erase_former_staff(tables, store)
    assert not state.done and store.read(spark, "staff_master") is None
    first = erasure.erase_former_staff(tables, store).collect()
    assert sum(r.rows_erased for r in first) > 0 and sum(r.references_cleared for r in first) > 0
    # Not even files of the stopped run hold an erased person.
    kept = spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_path}/first/staff_master")
    assert kept.where(F.col("termination_date") < erasure.ERASE_BEFORE).count() == 0
    left = {name: store.read(spark, name) for name in erasure.PERSONAL_TABLES}
    assert all(left[name].schema == tables[name].schema for name in left)
    again = erasure.erase_former_staff(left, TableStore(f"{tmp_path}/second")).collect()
    assert [(r.rows_erased, r.rows_kept, r.references_cleared) for r in again] == [(0, r.rows_kept, 0) for r in first]


def test_reliability_of_few_and_equal_values(spark):
    staff = spark.createDataFrame([(1, "E1"), (2, "E2")], "employee_id long, employee_code string")
    answers = [("E1", 1, 3.1, 2), ("E1", 2, 3.1, 4), ("E1", 3, 3.1, None), ("E1", 4, 3.1, 5), ("E2", 1, 3.1, 3), ("E2", 2, 3.1, 5), ("E9", 3, 1, 1)]
    rows = [(i, code, "PsyCap", dt.date(2024, m, 1), f'{{"hope": {hope}, "optimism": {"null" if o is None else o}}}', True) for i, (code, m, hope, o) in enumerate(answers)]
    inbox = spark.createDataFrame(rows, "id long, employee_code string, assessment_type string, assessment_date date, raw_data string, processed boolean")
    got = {r.measure: tuple(r)[1:] for r in reliability.retest_reliability(inbox, staff).collect()}
    assert len(got) == 10 and got["hope"] == (4, None, 0) and got["optimism"] == (2, 1, 2)
    assert got["psycap"] == got["openness"] == (0, None, None)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same_rows(jobs.merit_cycle_list(spark, folder), folder, merit_cycle.MERIT_CYCLE_SQL)
    assert_same_rows(jobs.retest_reliability(spark, folder), folder, reliability.RETEST_RELIABILITY_SQL)
    assert_same_rows(jobs.personal_data_erasure(spark, folder), folder, erasure.ERASED_ROWS_SQL)
