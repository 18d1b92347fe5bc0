import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F
from staffscope.session import work_dir
from staffscope.sources.tables import Tables
from staffscope.streaming import assessments, reviews
from tests.oracle import assert_same_rows


def _split_files(df, parts: int, shuffle_seed: int | None = None) -> str:
    """Write ``df`` as ``parts`` files in one folder, optionally in a shuffled arrival order."""
    staging = os.path.join(tempfile.mkdtemp(prefix="split-"), "data")
    df.withColumn("_part", (F.abs(F.xxhash64(*df.columns)) % parts).cast("int")) \
        .write.partitionBy("_part").parquet(staging)
    landing = tempfile.mkdtemp(prefix="landing-")
    order = list(range(parts))
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(order)
    for n, p in enumerate(order):
        folder = os.path.join(staging, f"_part={p}")
        for k, name in enumerate(sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))):
            target = os.path.join(landing, f"batch-{n:03d}-{k}.parquet")
            os.link(os.path.join(folder, name), target)
            os.utime(target, (1_700_000_000 + n, 1_700_000_000 + n))
    return landing


def test_arrival_monitor_matches_sql_and_restarts(spark, sf001):
    inbox = Tables(spark, sf001).assessment_inbox
    landing = _split_files(inbox, 3)
    store = assessments.ArrivalStore(work_dir(spark, "t-arrivals"))
    counts = assessments.run_inbox_arrival_monitor(spark, landing, store, max_files_per_trigger=1)
    assert_same_rows(counts, sf001, assessments.INBOX_ARRIVAL_MONITOR_SQL)
    again = assessments.run_inbox_arrival_monitor(spark, landing, store, max_files_per_trigger=1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, counts.collect()))


def test_file_stream_stages_and_loads_once(spark):
    from staffscope.plans import loads
    # Assessment files and employee codes are made up for the test.
    folder = tempfile.mkdtemp(prefix="arrivals-")
    header = "employee_code,assessment_date,hope,self_efficacy,resilience,optimism\n"
    files = {"a.csv": header + "EMP1,2024-01-02,4.5,5.0,4.2,4.8\nEMP9,2024-01-02,4,4,4,4\n",
             "b.csv": header + "EMP1,2024-01-02,3.0,3.0,3.0,3.0\nEMP2,2024-02-03,4,,4,4\n"}
    for n, (name, body) in enumerate(sorted(files.items())):
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write(body)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    staff = spark.createDataFrame([(1, "EMP1"), (2, "EMP2")], "employee_id bigint, employee_code string")
    root = work_dir(spark, "t-file-stream")
    store = loads.AssessmentStore(f"{root}/store")
    inbox = f"{root}/inbox"
    columns = ["employee_code", "assessment_date", "hope", "self_efficacy", "resilience", "optimism"]
    summary = {(r.assessment_type, r.outcome): r.rows for r in assessments.run_assessment_file_stream(
        spark, folder, "PsyCap", columns, inbox, staff, store, max_files_per_trigger=1).collect()}
    assert summary[("PsyCap", "loaded")] == 2 and summary[("PsyCap", "superseded")] == 1
    assert summary[("PsyCap", "unknown_employee")] == 1
    facts = {r.employee_id: r for r in store.facts(spark, "PsyCap").collect()}
    assert float(facts[1].psycap_composite) == 3.0 and facts[2].psycap_composite is None
    assert spark.read.parquet(inbox).count() == 4
    again = assessments.run_assessment_file_stream(spark, folder, "PsyCap", columns, inbox, staff, store,
                                                    max_files_per_trigger=1)
    assert spark.read.parquet(inbox).count() == 4
    assert {(r.assessment_type, r.outcome): r.rows for r in again.collect()} == summary


def test_new_reviews_are_placed_without_moving_them_first(spark):
    given = spark.createDataFrame([(1, 1, dt.date(2024, 1, 2), 3.0, 5, dt.date(2024, 1, 1)), (2, 1, dt.date(2024, 1, 9), 4.0, None, dt.date(2024, 1, 8))],
                                    "review_id long, employee_id long, review_date date, overall_rating double, department_id long, review_week date")
    touched = given.where("review_id = 2").selectExpr("department_id t_department_id", "review_week t_review_week").distinct()
    alone = reviews.reviews_to_place(given, None, touched)
    assert "Exchange" not in alone._jdf.queryExecution().executedPlan().toString() and alone.count() == 2
    assert sorted(r.review_id for r in reviews.reviews_to_place(given.where("review_id = 2"), given, touched).collect()) == [2, 2]
