"""Inputs that once lost rows, stopped a job or gave a wrong label.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffscope import jobs
from staffscope.functions import payload
from staffscope.functions.numeric import round_half_up
from staffscope.operators.upsert import read_if_exists
from staffscope.plans import compensation, loads, organization
from staffscope.sources import csv as csv_source
from staffscope.sources import raw, staging
from staffscope.sources.tables import Tables
from tests.stops import stopped_at

DAY = dt.date(2024, 1, 15)
INBOX = "id bigint, employee_code string, assessment_type string, assessment_date date, raw_data string, processed boolean"
STAFF = "employee_id bigint, status string, job_id bigint, first_name string, last_name string, hire_date date, department_id bigint"
CATALOG = "job_id bigint, job_title string, job_family string, job_level string, salary_band_id bigint"
TRAITS = ["openness", "conscientiousness", "extraversion", "agreeableness", "neuroticism"]


def big_five(value) -> str:
    return json.dumps(dict.fromkeys(TRAITS, 3) | {"openness": value})


@pytest.mark.parametrize("text,is_object", [
    ('{"a":1}', True), (' {"a":1} ', True), ("{}", True), ('{"a":1,"a":2}', True), ('{"a":1} garbage', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ('{"a":1}],[', False), ('{"a":1}}', False), ("[1]", False), ("3", False), ('{"a":', False), ("", False), (None, False)])
def test_only_one_json_object_is_a_payload(spark, sf001, text, is_object):
    Tables(spark, sf001)
    row = spark.createDataFrame([(text,)], "t string").select(payload.is_object(payload.parsed(F.col("t"))).alias("ok")).first()
    assert row.ok is is_object


@pytest.mark.parametrize("text,number", [("1.5", 1.5), (" 2 ", 2.0), ("1e2", 100.0), ("-.5", -0.5), ("1.5d", None), ("0x1p3", None), ("NaN", None), ("n/a", None)])
def test_numbers_in_payloads(spark, text, number):
    row = spark.createDataFrame([(json.dumps({"k": text}),)], "t string").select(payload.number(payload.parsed(F.col("t")), "k").alias("n")).first()
    assert row.n == number


def test_a_value_too_large_for_its_column_does_not_stop_a_load_and_a_rerun_keeps_the_ledger(spark):
    staff = spark.createDataFrame([("EMP1", 1), ("EMP2", 2)], "employee_code string, employee_id bigint")
    store = loads.AssessmentStore(tempfile.mkdtemp(prefix="store-"))
    rows = [(1, "EMP1", "BigFive", DAY, big_five(62), False), (2, "EMP2", "BigFive", DAY, big_five(4), False)]
    assert loads.load_batch(spark, store, spark.createDataFrame(rows, INBOX), staff, 1)["resolved"] == 2
    facts = {r.employee_id: r for r in store.facts(spark, "BigFive").collect()}
    assert facts[1].openness_t_score is None and facts[1].neuroticism_t_score is not None and facts[2].openness_t_score is not None
    rows.append((3, "EMP2", "BigFive", DAY + dt.timedelta(40), big_five(2), False))
    assert loads.load_batch(spark, store, spark.createDataFrame(rows, INBOX), staff, 1)["resolved"] == 1
    assert sorted(r.staging_id for r in store.ledger(spark).collect()) == [1, 2, 3]
    assert loads.load_batch(spark, store, spark.createDataFrame(rows, INBOX), staff, 1)["resolved"] == 0


def test_text_under_a_numeric_key_stays_in_the_payload(spark):
    raw = spark.createDataFrame([("E", "2024-01-01", "n/a", "4.5", ' "x"\\')], "code string, day string, hope string, optimism string, note string")
    assert json.loads(staging.staged_rows(raw, "PsyCap", "code", "day").first().raw_data) == {"hope": "n/a", "optimism": 4.5, "note": ' "x"\\'}


def test_groups_without_pay_and_exact_market_labels(spark):
    staff = spark.createDataFrame([(i, "Active", 1 if i < 3 else 2, "A", "B", DAY, 1) for i in range(1, 5)], STAFF)
    pay = spark.createDataFrame([(i, i, DAY, Decimal(p)) for i, p in ((1, "0"), (2, "0"), (3, "89999999.93"), (4, "90000000.00"))],
                                "salary_id bigint, employee_id bigint, effective_date date, base_salary decimal(10,2)")
    catalog = spark.createDataFrame([(1, "Intern", "F", "Entry", 1), (2, "Chief", "F", "Executive", 1)], CATALOG)
    assert compensation.job_pay_dispersion(staff, pay, catalog, min_rows=1).collect() == []
    market = spark.createDataFrame([(1, "Chief", 2023, Decimal("99999999.99"))], "market_id bigint, job_title string, survey_year int, percentile_50 decimal(10,2)")
    # Two salaries average a hair under 90 % of the median.
    row = compensation.market_comparison(staff, pay, catalog, market).first()
    assert row.market_position == "Por debajo de mercado" and row.variance_from_market_pct == Decimal("-10.00")


def test_long_employee_ids_keep_their_digits(spark, sf001):
    tables = Tables(spark, sf001)
    extract = tables.hr_extract.limit(1).withColumn("employee_id", F.explode(F.array(F.lit(12345678901), F.lit(12345678902), F.lit(9999999))))
    codes = {r.employee_code for r in organization.new_dimension_rows(extract, tables.staff_master).collect()}
    assert codes == {"EMP12345678901", "EMP12345678902", "EMP0009999999"}


def test_the_grown_dimension_reads_back_whole(spark, sf001):
    before = Tables(spark, sf001).staff_master
    path = tempfile.mkdtemp(prefix="dimension-") + "/staff"
    before.write.parquet(path)
    added = jobs.employee_dimension_sync(spark, sf001, path).count()
    after = spark.read.parquet(path)
    assert after.columns == before.columns and after.count() == before.count() + added and added > 0
    assert before.exceptAll(after).isEmpty()
    assert jobs.employee_dimension_sync(spark, sf001, path).count() == 0


def test_promotion_targets_reach_over_missing_levels(spark):
    staff = spark.createDataFrame([(1, "Active", 1, "A", "B", DAY, 1)], STAFF)
    pay = spark.createDataFrame([(1, 1, DAY, Decimal("100"))], "salary_id bigint, employee_id bigint, effective_date date, base_salary decimal(10,2)")
    catalog = spark.createDataFrame([(1, "Clerk", "Legal", "Professional", 1), (2, "Head", "Legal", "Manager", 2)],
                                    CATALOG)
    band = spark.createDataFrame([(1, *map(Decimal, (80, 100, 120))), (2, *map(Decimal, (150, 200, 250)))], "band_id bigint, minimum decimal(10,2), midpoint decimal(10,2), maximum decimal(10,2)")
    row = compensation.promotion_band_gap(staff, pay, catalog, band).first()
    assert row.target_job_id == 2 and row.gap_to_target_minimum == 50


def test_strict_scores_leave_out_refused_responses(spark, sf001):
    scored = {r.staging_id for r in jobs.psycap_strict_scores(spark, sf001).where("psycap_composite is not null and psycap_category is not null").collect()}
    refused = {r.staging_id for r in jobs.psycap_validation(spark, sf001).collect()}
    assert scored and not scored & refused
    assert scored | refused == {r.staging_id for r in jobs.psycap_scores(spark, sf001).collect()}


def test_landing_keeps_rows_like_the_header_and_reports_misfits(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name\n1,"x, ""y"""\n  \n\nid,name\n2\n3,b,c\n,\n')
    rows = csv_source.land_text(spark, str(tmp_path), misfit_column="line")
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [("1", 'x, "y"', None), ("id", "name", None), ("2", "", "2"), ("3", "b", "3,b,c"), ("", "", None)], key=str)
    assert rows.count() == 5 and rows.select("name").count() == 5


def test_landing_reads_line_breaks_in_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name\n1,"two\nlines"\n2,b\n')
    assert {tuple(r) for r in csv_source.land_text(spark, str(tmp_path), multi_line=True).collect()} == {("1", "two\nlines"), ("2", "b")}


def test_staging_stopped_at_any_write_can_run_again(spark, tmp_path):
    # Codes and answers are made up for the test.
    (tmp_path / "a.csv").write_text("employee_code,assessment_date,hope,note\nEMP1,2024-01-01,3,\"two\nlines, \"\"b\"\"\"\nEMP2,2024-01-01,4,\n")
    inbox = f"{tmp_path}/inbox"
    for stop_at in range(1, 9):
        with stopped_at(stop_at) as writes:
            staging.take_in_file(spark, inbox, f"{tmp_path}/a.csv", "PsyCap")
        if writes.done:
            break
        assert read_if_exists(spark, inbox) is None
    assert stop_at == 4  # after a stop at each of its three writes
    (tmp_path / "a.csv").rename(tmp_path / "b.csv")
    assert staging.take_in_file(spark, inbox, f"{tmp_path}/b.csv", "PsyCap") == (0, True)
    rows = spark.read.parquet(inbox).orderBy("id").collect()
    assert [(r.employee_code, json.loads(r.raw_data)) for r in rows] == [("EMP1", {"hope": 3.0, "note": 'two\nlines, "b"'}), ("EMP2", {"hope": 4.0})]
    (tmp_path / "b.csv").write_text((tmp_path / "b.csv").read_text().replace("EMP2", "EMP3"))
    assert staging.take_in_file(spark, inbox, f"{tmp_path}/b.csv", "PsyCap") == (2, False)
    assert staging.take_in_file(spark, inbox, f"{tmp_path}/b.csv", "BigFive") == (2, False)


def test_one_huge_value_stops_no_report(spark):
    values = spark.createDataFrame([(1e20,), (2.345,), (-2.345,), (float("nan"),), (None,), (float("inf"),)], "v double")
    assert [r[0] for r in values.select(round_half_up(F.col("v"), 2)).collect()] == [1e20, 2.35, -2.35, None, None, float("inf")]


def test_market_gap_is_rounded_once(spark):
    # The exact gap is 0.00499999975 %.
    staff = spark.createDataFrame([(1, "Active", 1, "A", "B", DAY, 1)], STAFF)
    pay = spark.createDataFrame([(1, 1, DAY, Decimal("200210.02"))], "salary_id bigint, employee_id bigint, effective_date date, base_salary decimal(10,2)")
    catalog = spark.createDataFrame([(1, "Clerk", "F", "Entry", 1)], CATALOG)
    market = spark.createDataFrame([(1, "Clerk", 2023, Decimal("200200.01"))], "market_id bigint, job_title string, survey_year int, percentile_50 decimal(10,2)")
    gap = (Decimal("200210.02") - Decimal("200200.01")) / Decimal("200200.01") * 100
    assert Decimal("0.00499") < gap < Decimal("0.005")
    assert compensation.market_comparison(staff, pay, catalog, market).first().variance_from_market_pct == 0


def test_numbers_with_a_type_letter_are_not_numeric(spark):
    row = (1, "E", "PsyCap", DAY, json.dumps({"hope": "4.5d", "self_efficacy": 4, "resilience": 4, "optimism": 4}), False)
    assert loads.payload_validation(spark.createDataFrame([row], INBOX)).first().problem == "non_numeric"


def test_files_without_lines_count_zero(spark, tmp_path):
    for name, text in (("empty", ""), ("blank", "\n\n"), ("header", "a\n"), ("one", "a\n1\n")):
        (tmp_path / name).write_text(text)
    assert {tuple(r) for r in csv_source.count_data_lines(spark, str(tmp_path)).collect()} == {("empty", 0), ("blank", 0), ("header", 0), ("one", 1)}


def test_raw_files_with_line_breaks_and_null_tokens_land_together(spark, tmp_path):
    # Names are made up for the test.
    (tmp_path / "hr.csv").write_text('employee_id,first_name,last_name,hire_date,salary\n1,Ana,"De la\nCruz",2020-01-01,NA\n2,NA,"",2021-01-01,5.50\n')
    (tmp_path / "reviews.csv").write_text("review_id,employee_id,review_date,overall_rating,department_id\n1,1,2024-01-01,NA,3\n2,1,2024-01-01,NaN,N/A\n")
    for stop_at in range(1, 20):
        with stopped_at(stop_at) as writes:
            raw.refresh_raw_tables(spark, f"{tmp_path}/hr.csv", f"{tmp_path}/reviews.csv", f"{tmp_path}/raw")
        if writes.done:
            break
        assert raw.raw_table(spark, f"{tmp_path}/raw", "raw_employees") is None and raw.raw_table(spark, f"{tmp_path}/raw", "raw_performance_reviews") is None
    people = {r.employee_id: r for r in raw.raw_table(spark, f"{tmp_path}/raw", "raw_employees").collect()}
    assert (people[1].last_name, people[1].salary, people[2].first_name, people[2].last_name) == ("De la\nCruz", None, "NA", "")
    ratings = {r.review_id: r for r in raw.raw_table(spark, f"{tmp_path}/raw", "raw_performance_reviews").collect()}
    assert ratings[1].overall_rating is None and ratings[2].overall_rating != ratings[2].overall_rating and ratings[2].department_id is None
