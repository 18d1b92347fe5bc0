"""Loading staged assessments into Big Five and PsyCap facts.

A load reads the pending backlog (unprocessed inbox rows not yet in the
ledger), resolves each row's employee code and assessment date to warehouse
keys, rejects what cannot be resolved with a reason, scores the rest,
upserts the facts by (employee, assessment date) -- the highest staging id
wins, even when its scores are null -- and records the consumed staging ids in
the ledger.  Facts, rejects and ledger change in one step at the end, so a load
stopped at any point has changed nothing and can simply be rerun.  Rows of
unknown employees wait, and a later load takes them up once their employee appears.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions import dates, payload, scoring
from staffscope.operators.latest import keep_defined, latest_row
from staffscope.plans.psychometrics import PSYCAP, TRAITS, _sql_number, _sql_pct, _sql_py_round
from staffscope.session import compilable_methods
from staffscope.sources.table_store import Parts, TableStore, hadoop_path


LOADED_TYPES = ("BigFive", "PsyCap")
REJECT_REASONS = ["unknown_employee", "unknown_date", "bad_payload"]
OUTCOMES = ["loaded", "superseded"] + REJECT_REASONS
FACT_KEYS = ["employee_id", "assessment_date_id"]


def pending(inbox: DataFrame, ledger: DataFrame | None = None, types=None) -> DataFrame:
    """Unprocessed inbox rows not yet consumed; ``types`` filters exact type texts."""
    rows = inbox.filter(F.col("processed") == F.lit(False))
    if types:
        rows = rows.filter(F.col("assessment_type").isin(list(types)))
    if ledger is not None:
        consumed = ledger.select(F.col("staging_id").alias("id"))
        rows = rows.join(consumed, "id", "left_anti")
    return rows


def backlog(inbox: DataFrame, ledger: DataFrame | None = None, assessment_type: str | None = None) -> DataFrame:
    """Pending rows per exact type text, plus a total row with a NULL type."""
    rows = pending(inbox, ledger, [assessment_type] if assessment_type else None)
    per_type = rows.groupBy("assessment_type").agg(F.count(F.lit(1)).alias("pending"))
    total = rows.agg(F.count(F.lit(1)).alias("pending")) \
        .select(F.lit(None).cast("string").alias("assessment_type"), "pending")
    return per_type.unionByName(total)


def classify(rows: DataFrame, staff_master: DataFrame) -> DataFrame:
    """Resolve keys, parse payloads into ``fields`` and attach a reject reason (NULL when the row can load)."""
    staff = staff_master.select(F.col("employee_code").alias("s_code"), F.col("employee_id"))
    # Rows without a code cannot match; they skip the join so a large share of
    # NULL codes never lands in the one shuffle partition NULL keys hash to.
    coded = rows.filter(F.col("employee_code").isNotNull())
    uncoded = rows.filter(F.col("employee_code").isNull()) \
        .withColumn("s_code", F.lit(None).cast("string")).withColumn("employee_id", F.lit(None).cast("bigint"))
    joined = coded.join(staff, coded["employee_code"] == staff["s_code"], "left").unionByName(uncoded) \
        .withColumn("fields", payload.parsed(F.col("raw_data")))
    d = F.col("assessment_date")
    is_object = payload.is_object(F.col("fields"))
    reason = (F.when(F.col("employee_id").isNull(), "unknown_employee")
              .when(d.isNull() | ~dates.in_date_dimension(d), "unknown_date")
              .when(~is_object, "bad_payload"))
    return joined.select(
        F.col("id").alias("staging_id"), "assessment_type", "employee_code", "assessment_date", "raw_data",
        "employee_id", dates.date_id(d).alias("assessment_date_id"), reason.alias("reason"), "fields")


def assessment_rejects(inbox: DataFrame, staff_master: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    classified = classify(pending(inbox, ledger, LOADED_TYPES), staff_master)
    return classified.filter(F.col("reason").isNotNull()).select(
        "staging_id", "assessment_type", "employee_code", "assessment_date", "reason")


def _dec(col):
    """As the fact columns hold it; a value too large for them is NULL instead of stopping the load."""
    return col.try_cast("decimal(5,2)")


def big_five_fact_rows(resolved: DataFrame, norms=None) -> DataFrame:
    """Scored Big Five rows in the fact layout, one per resolved staging row."""
    norms = {**scoring.DEFAULT_NORMS, **(norms or {})}
    rows = resolved.filter(F.col("assessment_type") == "BigFive").select(
        "employee_id", "assessment_date_id", "staging_id", *[payload.number(F.col("fields"), t).alias(t) for t in TRAITS])
    with_t = rows.select("employee_id", "assessment_date_id", "staging_id", *[
        c for t in TRAITS for c in (F.col(t), scoring.t_score(F.col(t), *norms[t]).alias(f"{t}_t"))])
    with_t = scoring.with_percentiles(with_t, [(f"{t}_t", f"{t}_percentile") for t in TRAITS])
    out = ["employee_id", "assessment_date_id", "staging_id"]
    cols = []
    for t in TRAITS:
        cols += [_dec(F.col(t)).alias(f"{t}_raw_score"), _dec(F.col(f"{t}_t")).alias(f"{t}_t_score"),
                 F.col(f"{t}_percentile")]
    return with_t.select(*out, *cols)


def psycap_fact_rows(resolved: DataFrame) -> DataFrame:
    rows = resolved.filter(F.col("assessment_type") == "PsyCap").select(
        "employee_id", "assessment_date_id", "staging_id", *[payload.number(F.col("fields"), k).alias(k) for k in PSYCAP])
    composite = scoring.psycap_composite(*[F.col(k) for k in PSYCAP])
    return rows.select(
        "employee_id", "assessment_date_id", "staging_id",
        *[_dec(F.col(k)).alias(f"{k}_score") for k in PSYCAP],
        _dec(composite).alias("psycap_composite"),
        scoring.psycap_category(composite).alias("psycap_category"))


FACT_BUILDERS = {"BigFive": big_five_fact_rows, "PsyCap": psycap_fact_rows}


def facts_from_inbox(inbox: DataFrame, staff_master: DataFrame, assessment_type: str) -> DataFrame:
    """The facts one load over the whole backlog produces, as a lazy DataFrame."""
    classified = classify(pending(inbox, None, [assessment_type]), staff_master)
    rows = FACT_BUILDERS[assessment_type](classified.filter(F.col("reason").isNull()))
    values = [c for c in rows.columns if c not in FACT_KEYS]
    return latest_row(rows, FACT_KEYS, ["staging_id"], values).select(*rows.columns)


class AssessmentStore:
    """Tables that loads maintain, under one root folder; each batch changes all of them at once.

    Facts are kept by assessment month, everything else by batch.  The ledger lists all
    staging ids ever read.  Rejects keep their payload, so that those of unknown employees
    can be loaded later; ``released`` lists the ones that were taken up again.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.tables = TableStore(f"{self.root}/tables")
        self.checkpoint_path = f"{self.root}/checkpoint"

    def ledger(self, spark: SparkSession) -> DataFrame | None:
        return self.tables.read(spark, "ledger")

    def reports(self, spark: SparkSession) -> DataFrame | None:
        return self.tables.read(spark, "reports")

    def facts(self, spark: SparkSession, assessment_type: str) -> DataFrame | None:
        table = self.tables.read(spark, assessment_type)
        return None if table is None else table.drop("assessment_month")

    def rejects(self, spark: SparkSession) -> DataFrame | None:
        """Rows that are rejected as things stand."""
        rejects, released = (self.tables.read(spark, name) for name in ("rejects", "released"))
        if rejects is None or released is None:
            return rejects
        unknown = F.col("reason") == "unknown_employee"
        return rejects.where(~unknown).unionByName(rejects.where(unknown).join(released.select("staging_id"), "staging_id", "left_anti"))

    def parked(self, spark: SparkSession) -> DataFrame | None:
        """Rejects that wait for an employee with their code."""
        rejects = self.rejects(spark)
        return None if rejects is None else rejects.where("reason = 'unknown_employee' and employee_code is not null")


def _free_batch_id(ledger: DataFrame, batch_id: int) -> int:
    """``batch_id``, or the next unused one when a finished batch has it, so that its records stay."""
    used = ledger.agg(F.max("batch_id").alias("last"), F.count_if(F.col("batch_id") == batch_id).alias("n")).first()
    return used["last"] + 1 if used["n"] else batch_id


def _upserted(spark: SparkSession, store: AssessmentStore, kind: str, resolved: DataFrame) -> Parts:
    """New parts for the months that ``resolved`` touches, with the highest staging id of each employee and date."""
    facts = FACT_BUILDERS[kind](resolved)
    month = (F.col("assessment_date_id") / 100).cast("bigint")
    values = [c for c in facts.columns if c not in FACT_KEYS]
    # The date dimension bounds the number of months.
    touched = {str(r[0]) for r in resolved.where(F.col("assessment_type") == kind).select(month).distinct().collect()}
    stored = store.tables.read(spark, kind, touched.__contains__)
    if stored is not None:
        facts = facts.unionByName(stored.drop("assessment_month"))
    merged = latest_row(facts, FACT_KEYS, ["staging_id"], values).select(*facts.columns, month.alias("assessment_month"))
    # Each month's rows are brought together first; otherwise every task would write a file for every month.
    with compilable_methods(spark):
        return store.tables.write_by(merged.hint("rebalance", "assessment_month"), kind, "assessment_month") if touched else {}


def load_batch(spark: SparkSession, store: AssessmentStore, inbox_rows: DataFrame, staff_master: DataFrame,
               batch_id: int, types=LOADED_TYPES) -> dict[str, int]:
    """Load one batch of inbox rows; returns counts of resolved and rejected rows.

    Earlier rejects whose employee is known by now are loaded with the batch, whether it
    has rows of its own or not.  Only ledger entries inside the batch's id range can match
    its rows, so the anti-join reads just those: ledger files are sorted by staging id.
    """
    bounds = inbox_rows.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    ledger, parked = store.ledger(spark), store.parked(spark)
    if bounds["lo"] is None and parked is None:
        return {"resolved": 0, "rejected": 0}
    if ledger is not None:
        batch_id = _free_batch_id(ledger, batch_id)
        ledger = ledger.filter(F.col("staging_id").between(bounds["lo"], bounds["hi"])) if bounds["lo"] is not None else None
    rows = classify(pending(inbox_rows, ledger, types), staff_master).withColumn("again", F.lit(False))
    if parked is not None:
        found = parked.where(F.col("assessment_type").isin(list(types))).join(staff_master.select("employee_code"), "employee_code", "left_semi")
        rows = rows.unionByName(classify(found.withColumnRenamed("staging_id", "id"), staff_master).withColumn("again", F.lit(True)))
    snapshot_path = f"{store.root}/snapshots/{uuid.uuid4().hex}"
    # Rows that load need only their parsed fields from here on, and rejects only their text.
    resolved = F.col("reason").isNull()
    rows.withColumns({"fields": F.when(resolved, F.col("fields")), "raw_data": F.when(~resolved, F.col("raw_data"))}).write.parquet(snapshot_path)
    snapshot = spark.read.parquet(snapshot_path)

    outcome = F.coalesce("reason", F.lit("resolved")).alias("outcome")
    report = snapshot.groupBy("assessment_type", outcome, "again").agg(F.count(F.lit(1)).alias("rows")).collect()  # a few rows for each type
    batch = F.lit(batch_id).cast("bigint").alias("batch_id")
    if report:
        # A row that is taken up again no longer counts as rejected for its employee.
        counts = [(r.assessment_type, r.outcome, r.rows) for r in report] + [(r.assessment_type, "unknown_employee", -r.rows) for r in report if r.again]
        part = str(batch_id)
        changes = {kind: _upserted(spark, store, kind, snapshot.filter(F.col("reason").isNull())) for kind in types}
        rejects = snapshot.filter(F.col("reason").isNotNull()).select(
            "staging_id", "assessment_type", "employee_code", "assessment_date", "raw_data", "reason", batch)
        changes["rejects"] = store.tables.write(rejects, "rejects", part)
        changes["reports"] = store.tables.write(spark.createDataFrame(counts, "assessment_type string, outcome string, rows bigint").select("*", batch), "reports", part)
        read = snapshot.filter(~F.col("again")).select("staging_id", "assessment_type", batch)
        changes["ledger"] = store.tables.write(read.sortWithinPartitions("staging_id"), "ledger", part)
        if any(r.again for r in report):
            changes["released"] = store.tables.write(snapshot.filter("again").select("staging_id", batch), "released", part)
        store.tables.commit(spark, changes)
    path, files = hadoop_path(spark, snapshot_path)
    files.delete(path, True)
    return {"resolved": sum(r.rows for r in report if r.outcome == "resolved"), "rejected": sum(r.rows for r in report if r.outcome != "resolved")}


def outcome_summary(spark: SparkSession, store: AssessmentStore, types=LOADED_TYPES) -> DataFrame:
    """Rows per assessment type and outcome over every committed batch.

    loaded is the fact rows held; superseded is resolved rows replaced by a
    later row with the same key; the reject reasons count rejected rows.
    Every outcome appears, with 0 when none.
    """
    grid = spark.createDataFrame([(t, o) for t in types for o in OUTCOMES], "assessment_type string, outcome string")
    parts = []
    reports = store.reports(spark)
    if reports is not None:
        parts.append(reports.groupBy("assessment_type", "outcome").agg(F.sum("rows").alias("rows")))
    for kind in types:
        facts = store.facts(spark, kind)
        if facts is not None:
            parts.append(facts.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(kind).alias("assessment_type"), F.lit("loaded").alias("outcome"), "rows"))
    if not parts:
        return grid.withColumn("rows", F.lit(0).cast("bigint"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    wide = counts.groupBy("assessment_type").pivot("outcome", ["resolved", "loaded"] + REJECT_REASONS).sum("rows")
    stacked = wide.select("assessment_type", F.inline(F.array(
        F.struct(F.lit("loaded").alias("outcome"), F.coalesce(F.col("loaded"), F.lit(0)).alias("rows")),
        F.struct(F.lit("superseded").alias("outcome"),
                 (F.coalesce(F.col("resolved"), F.lit(0)) - F.coalesce(F.col("loaded"), F.lit(0))).alias("rows")),
        *[F.struct(F.lit(r).alias("outcome"), F.coalesce(F.col(r), F.lit(0)).alias("rows")) for r in REJECT_REASONS],
    )))
    joined = grid.join(stacked, ["assessment_type", "outcome"], "left")
    return joined.select("assessment_type", "outcome", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


COPY_KEYS = ["employee_code", "assessment_type", "assessment_date", "raw_data"]


def duplicate_assessments(inbox: DataFrame, block_bits: int = 16) -> DataFrame:
    """Rows that repeat an earlier staged row exactly (code, type, date, payload).

    A file staged many times makes one group of copies very large, so the
    copy number is not taken from a window over the whole group.  Rows are cut
    into blocks of consecutive ids; rows per (group, block) are counted, the
    counts of earlier blocks are summed on that small table, and a window
    numbers rows only inside its (group, block).
    """
    from pyspark.sql import Window
    rows = inbox.select("id", *COPY_KEYS).withColumn("block", F.shiftright(F.col("id"), block_bits))
    per_block = rows.groupBy(*COPY_KEYS, "block").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("block_first"))
    group = Window.partitionBy(*COPY_KEYS)
    earlier = group.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        *[F.col(k).alias(f"o_{k}") for k in COPY_KEYS], F.col("block").alias("o_block"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
        F.min("block_first").over(group).alias("first_id"))
    numbered = rows.withColumn(
        "in_block", F.row_number().over(Window.partitionBy(*COPY_KEYS, "block").orderBy("id")))
    cond = [F.col(k).eqNullSafe(F.col(f"o_{k}")) for k in COPY_KEYS] + [F.col("block") == F.col("o_block")]
    joined = numbered.join(offsets, cond, "inner")
    copy_number = (F.col("offset") + F.col("in_block")).cast("int")
    return joined.filter(copy_number > 1).select(
        F.col("id").alias("staging_id"), "first_id", copy_number.alias("copy_number"))


def payload_validation(inbox: DataFrame) -> DataFrame:
    """The first problem of each staged payload, checked against its exact type.

    Each payload is parsed once into a key-to-text map and each instrument key
    read once into its own column; the checks then compare plain columns.
    """
    scales = {"BigFive": (1.0, 5.0), "PsyCap": (1.0, 6.0)}
    keys = sorted({k for ks in payload.ASSESSMENT_KEYS.values() for k in ks})
    parsed = inbox.select(F.col("id").alias("staging_id"), "assessment_type",
                          payload.parsed(F.col("raw_data")).alias("_m"))
    values = parsed.select("staging_id", "assessment_type", payload.is_object(F.col("_m")).alias("_object"),
                           *[F.col("_m")[k].alias(f"_t_{k}") for k in keys])
    numbers = values.select("staging_id", "assessment_type", "_object",
                            *[F.col(f"_t_{k}").isNotNull().alias(f"_has_{k}") for k in keys],
                            *[payload.finite_number(F.col(f"_t_{k}")).alias(f"_n_{k}") for k in keys])
    kind = F.col("assessment_type")

    def number(k):
        return F.col(f"_n_{k}")

    def any_of(conds):
        out = F.lit(False)
        for c in conds:
            out = out | c
        return out

    def per_type(check) -> F.Column:
        expr = None
        for name, ks in payload.ASSESSMENT_KEYS.items():
            cond = check(name, ks)
            expr = F.when(kind == name, cond) if expr is None else expr.when(kind == name, cond)
        return F.coalesce(expr, F.lit(False))

    def out_of_scale(name, ks):
        if name not in scales:
            return F.lit(False)
        return any_of([~number(k).between(*scales[name]) for k in ks])

    problem = (F.when(~kind.isin(list(payload.ASSESSMENT_KEYS)), "unknown_type")
               .when(~F.col("_object"), "not_object")
               .when(per_type(lambda n, ks: any_of([~F.col(f"_has_{k}") for k in ks])), "missing_key")
               .when(per_type(lambda n, ks: any_of([number(k).isNull() for k in ks])), "non_numeric")
               .when(per_type(out_of_scale), "out_of_scale"))
    return keep_defined(numbers, problem, "problem", ["staging_id", "assessment_type"])


# SQL statements of the same results (DuckDB), used as test oracles.

PENDING_ROWS_SQL = """
SELECT i.*, s.employee_id,
    CASE WHEN s.employee_id IS NULL THEN 'unknown_employee'
         WHEN i.assessment_date IS NULL OR i.assessment_date NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
              THEN 'unknown_date'
         WHEN NOT coalesce(CASE WHEN json_valid(i.raw_data) THEN json_type(i.raw_data) = 'OBJECT' END, FALSE) THEN 'bad_payload' END AS reason
FROM assessment_inbox i LEFT JOIN staff_master s ON i.employee_code = s.employee_code
WHERE i.processed = FALSE AND i.assessment_type IN ('BigFive', 'PsyCap')
"""

ASSESSMENT_REJECTS_SQL = ("SELECT id AS staging_id, assessment_type, employee_code, assessment_date, reason FROM ("
                          + PENDING_ROWS_SQL + ") WHERE reason IS NOT NULL")

ASSESSMENT_BACKLOG_SQL = """
SELECT assessment_type, count(*) AS pending FROM assessment_inbox WHERE processed = FALSE GROUP BY assessment_type
UNION ALL
SELECT NULL, count(*) FROM assessment_inbox WHERE processed = FALSE
"""

_LATEST_RESOLVED = ("WITH p AS (" + PENDING_ROWS_SQL + "), r AS (SELECT *, CAST(strftime(assessment_date, '%Y%m%d') AS BIGINT) "
                    "AS assessment_date_id, row_number() OVER (PARTITION BY assessment_type, employee_id, "
                    "strftime(assessment_date, '%Y%m%d') ORDER BY id DESC) AS k FROM p WHERE reason IS NULL)")

BIG_FIVE_LOAD_SQL = (
    _LATEST_RESOLVED + ", v AS (SELECT employee_id, assessment_date_id, id AS staging_id, "
    + ", ".join(f"{_sql_number(t)} AS {t}" for t in TRAITS)
    + " FROM r WHERE k = 1 AND assessment_type = 'BigFive'), t AS (SELECT *, "
    + ", ".join(f"{_sql_py_round(f'(({t} - {scoring.DEFAULT_NORMS[t][0]}) / {scoring.DEFAULT_NORMS[t][1]}) * 10 + 50')}"
                f" AS {t}_t" for t in TRAITS)
    + " FROM v) SELECT employee_id, assessment_date_id, staging_id, "
    + ", ".join(f"CAST({t} AS DECIMAL(5,2)) AS {t}_raw_score, CAST({t}_t AS DECIMAL(5,2)) AS {t}_t_score, "
                f"{_sql_pct(t + '_t')} AS {t}_percentile" for t in TRAITS)
    + " FROM t")

PSYCAP_LOAD_SQL = (
    _LATEST_RESOLVED + ", v AS (SELECT employee_id, assessment_date_id, id AS staging_id, "
    + ", ".join(f"{_sql_number(k)} AS {k}" for k in PSYCAP)
    + " FROM r WHERE k = 1 AND assessment_type = 'PsyCap'), c AS (SELECT *, "
    + _sql_py_round("(hope + self_efficacy + resilience + optimism) / 4") + " AS composite FROM v) "
    "SELECT employee_id, assessment_date_id, staging_id, "
    + ", ".join(f"CAST({k} AS DECIMAL(5,2)) AS {k}_score" for k in PSYCAP)
    + ", CAST(composite AS DECIMAL(5,2)) AS psycap_composite, CASE WHEN composite IS NULL THEN NULL "
    "WHEN composite < 3.5 THEN 'Low' WHEN composite < 4.5 THEN 'Medium' ELSE 'High' END AS psycap_category FROM c")

DUPLICATE_ASSESSMENTS_SQL = """
SELECT staging_id, first_id, copy_number FROM (
    SELECT id AS staging_id,
        min(id) OVER (PARTITION BY employee_code, assessment_type, assessment_date, raw_data) AS first_id,
        CAST(row_number() OVER (PARTITION BY employee_code, assessment_type, assessment_date, raw_data ORDER BY id)
             AS INTEGER) AS copy_number
    FROM assessment_inbox) WHERE copy_number > 1
"""


def _sql_payload_conditions(kind: str, keys: list[str], scale) -> tuple[str, str, str]:
    present = " OR ".join(f"coalesce(CASE WHEN json_valid(raw_data) THEN json_type(raw_data, '$.{k}') END, 'NULL') "
                          f"= 'NULL'" for k in keys)
    numeric = " OR ".join(f"({_sql_number(k)}) IS NULL" for k in keys)
    if scale is None:
        out = "FALSE"
    else:
        out = " OR ".join(f"NOT (({_sql_number(k)}) BETWEEN {scale[0]} AND {scale[1]})" for k in keys)
    return present, numeric, out


def _payload_sql() -> str:
    scales = {"BigFive": (1, 5), "PsyCap": (1, 6)}
    cases = []
    for label, idx in (("missing_key", 0), ("non_numeric", 1), ("out_of_scale", 2)):
        for kind, keys in payload.ASSESSMENT_KEYS.items():
            cases.append(f"WHEN assessment_type = '{kind}' AND ({_sql_payload_conditions(kind, keys, scales.get(kind))[idx]}) "
                         f"THEN '{label}'")
    return ("SELECT staging_id, assessment_type, problem FROM (SELECT id AS staging_id, assessment_type, CASE "
            "WHEN assessment_type NOT IN ('BigFive', 'PsyCap', 'DarkTetrad', 'Holland') THEN 'unknown_type' "
            "WHEN NOT coalesce(CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'OBJECT' END, FALSE) THEN 'not_object' "
            + " ".join(cases) + " END AS problem FROM assessment_inbox) WHERE problem IS NOT NULL")


PAYLOAD_VALIDATION_SQL = _payload_sql()
