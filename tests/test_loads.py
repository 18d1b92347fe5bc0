import datetime as dt
import json
import os
import tempfile
from itertools import count

import pytest
from pyspark.sql import functions as F

from staffscope import jobs
from staffscope.plans import loads
from staffscope.session import work_dir
from staffscope.sources.tables import Tables
from staffscope.streaming import assessments as streaming
from tests.oracle import assert_same_rows
from tests.stops import stopped_at

INBOX = "id bigint, employee_code string, assessment_type string, assessment_date date, raw_data string, " \
        "processed boolean, created_at timestamp_ntz"
STAFF = "employee_id bigint, employee_code string"
BIG5 = {"openness": 4.5, "conscientiousness": 3.2, "extraversion": 4.1, "agreeableness": 3.8, "neuroticism": 2.1}


def _row(i, code="EMP0000000001", kind="BigFive", day=dt.date(2024, 5, 1), body=None, processed=False):
    body = BIG5 if body is None else body
    text = body if isinstance(body, str) else json.dumps(body)
    return (i, code, kind, day, text, processed, dt.datetime(2024, 6, 1) + dt.timedelta(minutes=i))


@pytest.fixture()
def staff(spark):
    return spark.createDataFrame([(1, "EMP0000000001"), (2, "EMP0000000002")], STAFF)


def test_rejects_and_precedence(spark, staff):
    # Payloads are made up for the test.
    inbox = spark.createDataFrame([
        _row(1), _row(2, code=None), _row(3, code="emp0000000001"), _row(4, code="X", day=None),
        _row(5, day=dt.date(2019, 12, 31)), _row(6, body='{"openness": 4.'), _row(7, body="[1]"),
        _row(8, processed=True, code=None), _row(9, kind="Holland", code=None),
    ], INBOX)
    got = {r.staging_id: r.reason for r in loads.assessment_rejects(inbox, staff).collect()}
    assert got == {2: "unknown_employee", 3: "unknown_employee", 4: "unknown_employee", 5: "unknown_date",
                   6: "bad_payload", 7: "bad_payload"}


def test_a_load_writes_one_file_for_each_month(spark, staff):
    """However many tasks merge the facts; a file of each task for each month would slow every later read."""
    days = [dt.date(2024, 1 + n % 4, 1 + n // 4) for n in range(80)]
    inbox = spark.createDataFrame([_row(n, day=day) for n, day in enumerate(days)], INBOX)
    store = loads.AssessmentStore(work_dir(spark, "t-months"))
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "4"}
    before = {name: spark.conf.get(name) for name in [*changed, "spark.sql.codegen.hugeMethodLimit"]}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        loads.load_batch(spark, store, inbox, staff, 0)
        assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == before["spark.sql.codegen.hugeMethodLimit"]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    facts = store.facts(spark, "BigFive")
    assert facts.count() == 80 and len(facts.inputFiles()) == 4


def test_load_upsert_last_id_wins_even_with_nulls(spark, staff):
    store = loads.AssessmentStore(work_dir(spark, "t-load"))
    first = spark.createDataFrame([_row(1), _row(2, code="EMP0000000002")], INBOX)
    assert loads.load_batch(spark, store, first, staff, 0) == {"resolved": 2, "rejected": 0}
    correction = spark.createDataFrame([_row(3, body={"openness": 2.0, "conscientiousness": None})], INBOX)
    loads.load_batch(spark, store, correction, staff, 1)
    facts = {(r.employee_id, r.staging_id): r for r in store.facts(spark, "BigFive").collect()}
    assert sorted(facts) == [(1, 3), (2, 2)]
    fixed = facts[(1, 3)]
    assert float(fixed.openness_raw_score) == 2.0 and fixed.conscientiousness_raw_score is None
    assert fixed.assessment_date_id == 20240501
    # A replay of an already consumed batch changes nothing; an empty backlog is a no-op.
    assert loads.load_batch(spark, store, first, staff, 2) == {"resolved": 0, "rejected": 0}
    assert store.facts(spark, "BigFive").count() == 2


def contents(spark, store):
    tables = [store.facts(spark, kind) for kind in loads.LOADED_TYPES] + [store.ledger(spark), store.rejects(spark), store.reports(spark)]
    return [None if t is None else sorted(map(tuple, t.collect()), key=repr) for t in tables]


def test_a_load_stopped_at_any_write_changes_nothing_and_can_run_again(spark, staff):
    first = spark.createDataFrame([_row(1), _row(2), _row(5, code="EMP0000000002"), _row(6, code="NEW")], INBOX)
    second = spark.createDataFrame([_row(7, body={"openness": 2}), _row(8, kind="PsyCap", body={"hope": 4}), _row(9, code=None)], INBOX)
    staff_then = staff.unionByName(spark.createDataFrame([(3, "NEW")], STAFF))
    whole = loads.AssessmentStore(work_dir(spark, "t-whole"))
    loads.load_batch(spark, whole, first, staff, 0)
    loads.load_batch(spark, whole, second, staff_then, 1)
    store = loads.AssessmentStore(work_dir(spark, "t-stopped"))
    loads.load_batch(spark, store, first, staff, 0)
    before = contents(spark, store)
    for stop_at in count(1):
        with stopped_at(stop_at) as writes:
            loads.load_batch(spark, store, second, staff_then, 1)
        if writes.done:
            break
        assert contents(spark, store) == before
    assert stop_at > 6 and contents(spark, store) == contents(spark, whole) != before
    assert loads.load_batch(spark, store, second, staff_then, 2) == {"resolved": 0, "rejected": 0}
    assert contents(spark, store) == contents(spark, whole)


def test_rejected_rows_load_once_their_employee_appears(spark, staff):
    rows = [_row(1, code="LATE"), _row(2, code="LATE", day=None), _row(3, code="NEVER"), _row(4, code="LATE", kind="PsyCap", body={"hope": 4}), _row(5)]
    inbox, none = spark.createDataFrame(rows, INBOX), spark.createDataFrame([], INBOX)
    everyone = staff.unionByName(spark.createDataFrame([(9, "LATE")], STAFF))
    store, known = loads.AssessmentStore(work_dir(spark, "t-late")), loads.AssessmentStore(work_dir(spark, "t-known"))
    assert loads.load_batch(spark, store, inbox, staff, 0) == {"resolved": 1, "rejected": 4}
    assert {r.staging_id for r in store.parked(spark).collect()} == {1, 2, 3, 4}
    newer = spark.createDataFrame([_row(7, code="LATE", body={"openness": 1})], INBOX)  # arrives before the older row is taken up
    assert loads.load_batch(spark, store, newer, everyone, 1) == {"resolved": 3, "rejected": 1}
    assert loads.load_batch(spark, store, none, everyone, 2) == {"resolved": 0, "rejected": 0}
    loads.load_batch(spark, known, inbox.unionByName(newer), everyone, 0)
    for kind in loads.LOADED_TYPES:
        assert sorted(map(tuple, store.facts(spark, kind).collect())) == sorted(map(tuple, known.facts(spark, kind).collect()))
    assert {(r.staging_id, r.reason) for r in store.rejects(spark).collect()} == {(2, "unknown_date"), (3, "unknown_employee")}
    summaries = [sorted(map(tuple, loads.outcome_summary(spark, s).collect())) for s in (store, known)]
    assert summaries[0] == summaries[1]


def test_stream_split_equals_one_batch(spark, sf001):
    inbox = Tables(spark, sf001).assessment_inbox
    staff = Tables(spark, sf001).staff_master
    folder = tempfile.mkdtemp(prefix="inbox-parts-")
    # Three arrival files in id order.
    bounds = inbox.agg(F.min("id"), F.max("id")).first()
    step = (bounds[1] - bounds[0]) // 3 + 1
    for k in range(3):
        part = inbox.filter((F.col("id") >= bounds[0] + k * step) & (F.col("id") < bounds[0] + (k + 1) * step))
        part.coalesce(1).write.parquet(f"{folder}/part{k}")
        os.utime(folder)
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet"))
    landing = tempfile.mkdtemp(prefix="inbox-landing-")
    for k, f in enumerate(files):
        os.link(f, f"{landing}/inbox-{k}.parquet")
    store = loads.AssessmentStore(work_dir(spark, "t-stream"))
    summary = streaming.run_assessment_stream(spark, landing, staff, store, max_files_per_trigger=1)
    assert store.ledger(spark).select("batch_id").distinct().count() == 3
    one = loads.AssessmentStore(work_dir(spark, "t-one"))
    loads.load_batch(spark, one, inbox, staff, 0)
    for kind in loads.LOADED_TYPES:
        assert sorted(map(tuple, store.facts(spark, kind).collect())) == \
            sorted(map(tuple, one.facts(spark, kind).collect()))
    totals = {r.assessment_type: r.rows for r in summary.groupBy("assessment_type").sum("rows")
              .withColumnRenamed("sum(rows)", "rows").collect()}
    pending = {r.assessment_type: r["count"] for r in
               loads.pending(inbox, None, loads.LOADED_TYPES).groupBy("assessment_type").count().collect()}
    assert totals == pending
    # A restart finds nothing new.
    again = streaming.run_assessment_stream(spark, landing, staff, store, max_files_per_trigger=1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, summary.collect()))


ORACLES = [
    ("assessment_rejects", loads.ASSESSMENT_REJECTS_SQL),
    ("assessment_backlog", loads.ASSESSMENT_BACKLOG_SQL),
    ("big_five_load", loads.BIG_FIVE_LOAD_SQL),
    ("psycap_load", loads.PSYCAP_LOAD_SQL),
    ("duplicate_assessments", loads.DUPLICATE_ASSESSMENTS_SQL),
    ("payload_validation", loads.PAYLOAD_VALIDATION_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_load_matches_sql(spark, sf01, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf01), sf01, sql)


def test_duplicates_split_blocks(spark):
    rows = [(i, "EMP1", "BigFive", None, "{}", False, None) for i in range(1, 41)]
    inbox = spark.createDataFrame(rows, INBOX)
    got = sorted((r.staging_id, r.first_id, r.copy_number) for r in loads.duplicate_assessments(inbox, 2).collect())
    assert got == [(i, 1, i) for i in range(2, 41)]


def test_insert_missing_adds_only_new_keys(spark):
    from staffscope.operators.upsert import insert_missing
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    candidates = spark.createDataFrame([(2, "x"), (3, "c"), (3, "c"), (4, "d")], "k bigint, v string")
    got = sorted(tuple(r) for r in insert_missing(target, candidates, ["k"]).collect())
    assert got == [(3, "c"), (4, "d")]
