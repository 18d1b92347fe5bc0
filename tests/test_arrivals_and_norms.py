"""Norms that grow by month, tenure, code suggestions.  Values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staffscope.plans import code_suggestions, norms, psychometrics, tenure
from staffscope.sources.table_store import TableStore
from staffscope.sources.tables import Tables
from tests.oracle import assert_same_rows


def test_norms_do_not_depend_on_the_batches(spark, sf001, tmp_path):
    inbox = Tables(spark, sf001).assessment_inbox
    whole = norms.extend_norms(inbox, TableStore(f"{tmp_path}/whole")).collect()
    store = TableStore(f"{tmp_path}/parts")
    early = inbox.where("created_at < '2025-03-01'")
    first = norms.extend_norms(early, store).collect()
    parts = norms.extend_norms(inbox.where("created_at >= '2025-03-01'").unionByName(early.limit(50)), store).collect()
    assert 0 < len(first) < len(parts) == len(whole)
    want = {(r.batch_month, r.trait): r for r in whole}
    for r in parts:
        assert tuple(r)[:4] == tuple(want[r.batch_month, r.trait])[:4]
        for got, value in zip(tuple(r)[4:], tuple(want[r.batch_month, r.trait])[4:], strict=True):
            assert got == (value if value is None else pytest.approx(value, rel=1e-9))
    last = max(r.batch_month for r in whole)
    for r in psychometrics.sample_norms(inbox).collect():
        assert (r.n, r["mean"], r["std"]) == pytest.approx(tuple(want[last, r.trait])[3:6], rel=1e-9)


def test_norms_of_few_and_equal_values(spark, tmp_path):
    payloads = [(1, 1, 3.3), (2, 1, 3.3), (3, 2, 3.3), (4, 3, None), (5, 4, 4.3)]
    rows = [(i, "E", "BigFive", dt.date(2024, m, 1), "{}" if v is None else f'{{"openness": {v}}}', False, dt.datetime(2024, m, 2)) for i, m, v in payloads]
    inbox = spark.createDataFrame(rows, "id long, employee_code string, assessment_type string, assessment_date date, raw_data string, processed boolean, created_at timestamp_ntz")
    got = norms.extend_norms(inbox, TableStore(str(tmp_path))).where("trait = 'openness'").orderBy("batch_month").collect()
    assert [tuple(r)[2:5] for r in got] == [(2, 2, 3.3), (1, 3, 3.3), (0, 3, 3.3), (1, 4, pytest.approx(3.55))]
    assert [r["std"] for r in got] == [0, 0, 0, pytest.approx(0.5)] and [r.batch_t for r in got] == [None, 50, None, 50]


def test_survival_of_a_worked_example(spark):
    start = dt.date(2020, 1, 1)
    people = [(1, start, start + dt.timedelta(100)), (1, start, start + dt.timedelta(300)), (1, tenure.DEFAULT_AS_OF - dt.timedelta(200), None),
              (1, tenure.DEFAULT_AS_OF - dt.timedelta(300), tenure.DEFAULT_AS_OF + dt.timedelta(9)), (1, start, start - dt.timedelta(1)), (2, start, start)]
    got = tenure.tenure_survival(spark.createDataFrame(people, "department_id long, hire_date date, termination_date date"))
    assert sorted(map(tuple, got.collect())) == [(1, 100, 4, 1, 0.75), (1, 300, 2, 1, 0.375), (2, 0, 1, 1, 0.0)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_survival_and_suggestions_match_sql(spark, data_root, tables):
    t = Tables(spark, f"{data_root}/{tables}")
    assert_same_rows(tenure.tenure_survival(t.staff_master), f"{data_root}/{tables}", tenure.TENURE_SURVIVAL_SQL)
    assert_same_rows(code_suggestions.employee_code_suggestions(t.assessment_inbox, t.staff_master), f"{data_root}/{tables}", code_suggestions.CODE_SUGGESTIONS_SQL)


def test_suggestions_one_edit_away(spark):
    inbox = spark.createDataFrame([(c,) for c in (" ab1 ", "AB12", "A1", "B", "BA1", "AC1", "", "x" * 5000, "AB1", None)], "employee_code string")
    staff = spark.createDataFrame([("AB1",), ("AB2",), ("ab1",)], "employee_code string")
    got = {}
    for r in code_suggestions.employee_code_suggestions(inbox, staff).collect():
        got.setdefault(r.employee_code, set()).add((r.suggested_code, r.edits))
    assert got == {" ab1 ": {("AB1", 0), ("ab1", 0)}, "AB12": {("AB1", 1), ("AB2", 1), ("ab1", 1)}, "A1": {("AB1", 1), ("ab1", 1)}, "AC1": {("AB1", 1), ("ab1", 1)},
                   "B": {(None, None)}, "BA1": {(None, None)}, "": {(None, None)}, "x" * 5000: {(None, None)}}
    empty = inbox.where(F.lit(False))
    assert code_suggestions.employee_code_suggestions(empty, staff).count() == 0 and code_suggestions.employee_code_suggestions(inbox, empty).count() == 8 + 1
