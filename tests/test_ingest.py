import datetime as dt
import hashlib
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffscope import jobs
from staffscope.operators.upsert import read_if_exists
from staffscope.sources import csv as csv_source
from staffscope.sources import raw, reference, staging
from staffscope.sources.tables import INPUT_TABLES, Tables


def _write(text: str, name: str = "f.csv", newline: str = "\n") -> str:
    folder = tempfile.mkdtemp(prefix="ingest-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text.replace("\n", newline))
    return path


def test_land_text_dialect(spark):
    # File contents are made up for the test.
    path = _write('id;name;note\n1; Ana ;"a;b"\n\n   \n2;"Jo ""JJ"" Pérez";\n3;\t x y \t;""\n')
    got = sorted(tuple(r) for r in csv_source.land_text(spark, path, delimiter=";").collect())
    assert got == [("1", "Ana", "a;b"), ("2", 'Jo "JJ" Pérez', ""), ("3", "x y", "")]


def test_count_data_lines_rules(spark):
    folder = tempfile.mkdtemp(prefix="counts-")
    with open(os.path.join(folder, "a"), "w", newline="") as fh:
        fh.write("h1,h2\r\n1,2\r\n3,4\r\n\r\n\r\n  \r\n\t\r\n")
    with open(os.path.join(folder, "b"), "w", newline="") as fh:
        fh.write("h1,h2\n")
    got = {r.file_name: r.data_lines for r in csv_source.count_data_lines(spark, folder).collect()}
    assert got == {"a": 4, "b": 0}


def test_typed_read_requires_columns(spark):
    path = _write("employee_id,first_name\n1,Ana\n")
    with pytest.raises(csv_source.MissingColumnsError, match="hire_date"):
        csv_source.read_typed_csv(spark, path, INPUT_TABLES["hr_extract"], required=["employee_id", "hire_date"])


def test_raw_refresh_keeps_tables_on_failure(spark):
    # File contents are made up for the test.
    root = tempfile.mkdtemp(prefix="raw-")
    emp = _write("employee_id,first_name,last_name,email,department_id,position_id,hire_date,termination_date,"
                 "is_active,salary\n1,Ana,,\"a,b@x\",3,4,2020-01-01,,true,10.50\n2,,,,,,2021-02-03,,,\n")
    rev = _write("review_id,employee_id,review_date,overall_rating,department_id\n1,1,2024-01-01,NaN,3\n")
    out = {r.table_name: r.rows for r in raw.refresh_raw_tables(spark, emp, rev, root).collect()}
    assert out == {"raw_employees": 2, "raw_performance_reviews": 1}
    stored = raw.raw_table(spark, root, "raw_performance_reviews").first()
    assert stored.reviewer_id is None and stored.overall_rating != stored.overall_rating
    first = sorted(map(tuple, raw.raw_table(spark, root, "raw_employees").collect()))
    assert first[0][3] == "a,b@x" and first[0][9] == Decimal("10.50")
    bad_reviews = _write("review_id,employee_id,review_date\n1,1,2024-01-01\n")
    with pytest.raises(csv_source.MissingColumnsError):
        raw.refresh_raw_tables(spark, emp, bad_reviews, root)
    empty = _write("review_id,employee_id,review_date,overall_rating\n")
    with pytest.raises(csv_source.EmptyInputError):
        raw.refresh_raw_tables(spark, emp, empty, root)
    assert sorted(map(tuple, raw.raw_table(spark, root, "raw_employees").collect())) == first


def test_stage_files_isolates_failures_and_skips_restaged(spark):
    # Assessment rows are made up for the test.
    good = _write("employee_code,assessment_date,hope,self_efficacy,resilience,optimism,form\n"
                  "EMP1,2024-01-02,4.5,5,,4.8,B\n,2024-01-03,1,2,3,4,\n")
    broken = _write("assessment_date,hope\n2024-01-02,4\n")
    inbox = os.path.join(tempfile.mkdtemp(prefix="inbox-"), "inbox")
    files = [("PsyCap", good, "PsyCap"), ("broken", broken, "PsyCap")]
    result = {r.source: (r.rows_staged, r.error) for r in staging.stage_files(spark, inbox, files).collect()}
    assert result["PsyCap"] == (2, None)
    assert result["broken"][0] == 0 and "employee_code" in result["broken"][1]
    rows = sorted(spark.read.parquet(inbox).collect(), key=lambda r: r.id)
    assert rows[0].raw_data == '{"hope":4.5,"self_efficacy":5.0,"optimism":4.8,"form":"B"}'
    assert rows[0].assessment_date == dt.date(2024, 1, 2) and rows[1].employee_code is None
    assert rows[0].id < rows[1].id and not rows[0].processed
    again = {r.source: r.rows_staged for r in staging.stage_files(spark, inbox, files[:1]).collect()}
    assert again == {"PsyCap": 0} and spark.read.parquet(inbox).count() == 2


def test_reference_defaults_and_key_report(spark, sf001):
    t = Tables(spark, sf001)
    typed = reference.typed_reference_table(t.pay_bands, "pay_bands")
    assert typed.filter(F.col("currency").isNull()).count() == 0
    assert typed.filter(F.col("currency") == "PEN").count() >= t.pay_bands.filter(F.col("currency").isNull()).count()
    report = {r.table_name: tuple(r)[1:] for r in jobs.reference_table_load(spark, sf001).collect()}
    assert report["org_units"] == (40, 0, 0) and report["pay_bands"] == (14, 0, 0)


HR = "employee_id bigint, first_name string, last_name string, email string, department_id bigint, " \
     "position_id bigint, hire_date date, termination_date date, is_active boolean, salary decimal(12,2)"


def test_inbox_export_with_line_breaks_and_null_tokens(spark):
    # The exported rows are made up for the test.
    path = _write('id,employee_code,assessment_type,assessment_date,raw_data,processed,created_at\n'
                  '1," Año 1 ",BigFive,2024-05-06,"{""a"":1,\n""b"":""N/A""}",false,2024-05-07T01:02:03.000004\n'
                  '2,"N/A",PsyCap,NULL,"",true,2024-05-07T00:00:00.000000\n')
    got = [tuple(r) for r in staging.read_inbox_export(spark, path).orderBy("id").collect()]
    assert got == [
        (1, " Año 1 ", "BigFive", dt.date(2024, 5, 6), '{"a":1,\n"b":"N/A"}', False, dt.datetime(2024, 5, 7, 1, 2, 3, 4)),
        (2, None, "PsyCap", None, None, True, dt.datetime(2024, 5, 7))]
    kept = staging.read_inbox_export(spark, path, null_tokens=("NULL",)).where("id = 2").first()
    assert kept.employee_code == "N/A" and kept.raw_data == ""


def test_unreadable_table_is_not_taken_for_a_missing_one(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    assert read_if_exists(spark, f"{folder}/none") is None
    with open(f"{folder}/part-0.parquet", "wb") as file:
        file.write(b"no table")  # deliberately corrupt
    with pytest.raises(Exception, match="part-0"):
        read_if_exists(spark, folder)


def _parts(folder, rows: list[str], size: int) -> str:
    """Headed parts of ``size`` rows each."""
    folder.mkdir()
    for n in range(0, len(rows), size):
        (folder / f"part-{n:03d}.csv").write_text("\n".join(["employee_code,assessment_date,hope", *rows[n:n + size]]) + "\n")
    return str(folder)


def test_parts_of_a_file_are_staged_in_order_under_ids_of_their_own(spark, tmp_path):
    rows = [f"EMP{n},2024-01-02,{n % 6}" for n in range(20)]  # made up for the test
    inbox = f"{tmp_path}/inbox"
    assert staging.take_in_file(spark, inbox, _parts(tmp_path / "a", rows, 7), "PsyCap") == (20, False)
    staged = spark.read.parquet(inbox).orderBy("id").collect()
    assert [r.employee_code for r in staged] == [f"EMP{n}" for n in range(20)] and len({r.id for r in staged}) == 20


def test_a_file_delivered_again_in_other_parts_is_recognised(spark, tmp_path):
    rows = [f"EMP{n},2024-01-02,{n % 6}" for n in range(20)]  # made up for the test
    files = [("PsyCap", n, _parts(tmp_path / str(n), own, size), "PsyCap")
             for n, own, size in ((1, rows, 7), (2, rows, 20), (3, [*rows, rows[0]], 7), (4, rows[::-1], 7))]
    got = staging.take_in_deliveries(spark, f"{tmp_path}/inbox", files).orderBy("delivery").collect()
    assert [(r.outcome, r.rows_staged) for r in got] == [("staged", 20), ("repeated", 0), ("staged", 21), ("staged", 20)]


def test_staged_fields_are_computed_once(spark):
    raw = spark.createDataFrame([("EMP1", "2024-01-02", "4.50", "1.5d", " ", 'a "b"]')], "employee_code string, assessment_date string, hope string, optimism string, resilience string, note string")
    rows = staging.staged_rows(raw, "PsyCap", "employee_code", "assessment_date")
    assert rows.first().raw_data == '{"hope":4.5,"optimism":"1.5d","note":"a \\"b\\"]"}'
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as double") <= 2 * 3  # three numeric fields, each in a condition and its result
