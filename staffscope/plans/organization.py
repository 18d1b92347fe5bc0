"""Organisation structure: span of control, reporting lines, department
roll-ups, manager team performance, and keeping the employee dimension in
step with the raw HR extract."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffscope.functions import dates
from staffscope.operators.hierarchy import ancestor_pairs, resolve_tops
from staffscope.plans.profiles import performance_facts

COMPARED_COLUMNS = ["department_id", "position_id", "hire_date", "termination_date", "is_active"]


def manager_span(staff_master: DataFrame) -> DataFrame:
    reports = staff_master.filter(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("employee_id")))
    spans = reports.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("direct_reports"),
        F.count_if(F.col("is_active") == F.lit(True)).alias("active_direct_reports"))
    known = staff_master.select(F.col("employee_id").alias("manager_id")).distinct() \
        .withColumn("manager_known", F.lit(True))
    return spans.join(known, "manager_id", "left").withColumn(
        "manager_known", F.coalesce(F.col("manager_known"), F.lit(False)))


def reporting_chain(staff_master: DataFrame) -> DataFrame:
    staff = staff_master.select("employee_id", "manager_id")
    ids = staff.select(F.col("employee_id").alias("m_id"))
    linked = staff.join(ids, staff["manager_id"] == ids["m_id"], "left")
    parent = F.when(F.col("m_id").isNotNull() & (F.col("manager_id") != F.col("employee_id")), F.col("manager_id"))
    edges = linked.select(F.col("employee_id").alias("node"), parent.alias("parent"))
    tops = resolve_tops(edges)
    return tops.select(F.col("node").alias("employee_id"), F.col("top").alias("top_manager_id"),
                       F.col("depth").cast("int").alias("depth"))


def department_rollup(org_units: DataFrame, staff_master: DataFrame) -> DataFrame:
    units = org_units.select("department_id", "parent_department_id")
    ids = units.select(F.col("department_id").alias("p_id"))
    linked = units.join(ids, units["parent_department_id"] == ids["p_id"], "left")
    edges = linked.select(F.col("department_id").alias("node"),
                          F.when(F.col("p_id").isNotNull(), F.col("parent_department_id")).alias("parent"))
    pairs = ancestor_pairs(edges)
    on_cycle = pairs.filter(F.col("node") == F.col("ancestor")).select(F.col("node").alias("c_node")).distinct()
    # Roots are units without a parent; a unit that never reaches one sits on or below a cycle.
    roots = edges.filter(F.col("parent").isNull()).select(F.col("node").alias("root"))
    reach = pairs.join(roots, pairs["ancestor"] == roots["root"], "inner") \
        .select(F.col("node").alias("r_node"), "root", F.col("distance").alias("level"))
    direct = staff_master.filter(F.col("is_active") == F.lit(True)).groupBy("department_id") \
        .agg(F.count(F.lit(1)).alias("direct_headcount"))
    base = edges.select(F.col("node").alias("department_id"), "parent") \
        .join(direct, "department_id", "left") \
        .withColumn("direct_headcount", F.coalesce(F.col("direct_headcount"), F.lit(0)))
    below = pairs.join(base.select(F.col("department_id").alias("d_node"), "direct_headcount"),
                       pairs["node"] == F.col("d_node"), "inner") \
        .groupBy(F.col("ancestor").alias("a_node")).agg(F.sum("direct_headcount").alias("below"))
    out = (base.join(reach, base["department_id"] == reach["r_node"], "left")
           .join(on_cycle, base["department_id"] == on_cycle["c_node"], "left")
           .join(below, base["department_id"] == below["a_node"], "left"))
    is_root = F.col("parent").isNull()
    root = F.when(is_root, F.col("department_id")).otherwise(F.col("root"))
    level = F.when(is_root, F.lit(0)).otherwise(F.col("level"))
    total = F.when(F.col("c_node").isNotNull(), F.col("direct_headcount")) \
        .otherwise(F.col("direct_headcount") + F.coalesce(F.col("below"), F.lit(0)))
    return out.select("department_id", root.cast("bigint").alias("root_department_id"),
                      level.cast("int").alias("level"), F.col("direct_headcount").cast("bigint"),
                      total.cast("bigint").alias("total_headcount"))


def hr_change_detection(hr_extract: DataFrame, staff_master: DataFrame) -> DataFrame:
    staff = staff_master.select(F.col("employee_id").alias("s_id"),
                                *[F.col(c).alias(f"s_{c}") for c in COMPARED_COLUMNS])
    rows = hr_extract.filter(F.col("employee_id").isNotNull())
    joined = rows.join(staff, rows["employee_id"] == staff["s_id"], "inner")
    aggs = [F.count(F.lit(1)).alias("extract_rows"),
            F.count_distinct(F.struct(*COMPARED_COLUMNS)).alias("extract_versions")]
    aggs += [F.max((~F.col(c).eqNullSafe(F.col(f"s_{c}"))).cast("int")).alias(f"d_{c}") for c in COMPARED_COLUMNS]
    grouped = joined.groupBy("employee_id").agg(*aggs)
    changed = F.filter(F.array(*[F.when(F.col(f"d_{c}") == 1, F.lit(c)) for c in COMPARED_COLUMNS]),
                       lambda x: x.isNotNull())
    return grouped.select("employee_id", changed.alias("changed_columns"), "extract_rows", "extract_versions") \
        .filter(F.size("changed_columns") > 0)


def new_dimension_rows(hr_extract: DataFrame, dimension: DataFrame, run_ts=None) -> DataFrame:
    """Employees of the extract that the dimension lacks, with codes and defaults.

    When an id has several extract rows the greatest row (by its values) is
    taken, so the choice is deterministic.
    """
    created_at = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    def trim(c):
        return F.btrim(F.col(c), F.lit(" "))
    candidates = hr_extract.filter(F.col("employee_id").isNotNull()).select(
        "employee_id", F.struct(trim("first_name").alias("first_name"), trim("last_name").alias("last_name"),
                                trim("email").alias("email"), "hire_date", "termination_date",
                                F.coalesce("is_active", F.lit(True)).alias("is_active")).alias("v"))
    fresh = candidates.join(dimension.select("employee_id"), "employee_id", "left_anti")
    one = fresh.groupBy("employee_id").agg(F.max("v").alias("v"))
    return one.select(
        "employee_id", F.concat(F.lit("EMP"), F.lpad(F.col("employee_id").cast("string"), F.greatest(F.length(F.col("employee_id").cast("string")), F.lit(10)), F.lit("0")))
        .alias("employee_code"), "v.first_name", "v.last_name", "v.email", "v.hire_date", "v.termination_date",
        "v.is_active", created_at.alias("created_at"))


def merge_changes(hr_extract: DataFrame, dimension: DataFrame, run_ts=None) -> DataFrame:
    """The employee dimension with the extract's changes, and an ``outcome`` for each row.

    A null in the extract says nothing.  An employee whose extract rows hold two values
    for one column is in ``conflict`` and keeps all values.  Others are ``updated`` when
    a value changed, else ``unchanged``; only updated rows get a new ``updated_at``.
    """
    said = hr_extract.where("employee_id is not null").groupBy(F.col("employee_id").alias("x_id")).agg(
        *[F.min(c).alias(f"x_{c}") for c in COMPARED_COLUMNS],
        F.greatest(*[F.coalesce(F.min(c) != F.max(c), F.lit(False)) for c in COMPARED_COLUMNS]).alias("x_conflict"))
    changed = reduce(or_, [F.col(f"x_{c}").isNotNull() & ~F.col(f"x_{c}").eqNullSafe(F.col(c)) for c in COMPARED_COLUMNS])
    outcome = F.when(F.col("x_conflict"), "conflict").when(changed, "updated").otherwise("unchanged")
    rows = dimension.join(said, F.col("employee_id") == F.col("x_id"), "left").withColumn("outcome", outcome)
    updated = F.col("outcome") == "updated"
    now = (F.current_timestamp() if run_ts is None else F.lit(run_ts)).cast(dimension.schema["updated_at"].dataType)
    new = {c: F.when(updated, F.coalesce(f"x_{c}", c)).otherwise(F.col(c)) for c in COMPARED_COLUMNS}
    new["updated_at"] = F.when(updated, now).otherwise(F.col("updated_at"))
    return rows.select(*[new.get(c, F.col(c)).alias(c) for c in dimension.columns], "outcome")


def daily_activity(date_dimension: DataFrame, staff_master: DataFrame, review_extract: DataFrame, inbox: DataFrame) -> DataFrame:
    """How many people joined, left, were reviewed or were assessed on each day of the dimension."""
    dated = {"hires": staff_master.select(F.col("hire_date").alias("full_date")),
             "leavers": staff_master.select(F.col("termination_date").alias("full_date")),
             "reviews": review_extract.select(F.col("review_date").alias("full_date")),
             "assessments": inbox.select(F.col("assessment_date").alias("full_date"))}
    events = reduce(DataFrame.unionByName, [rows.withColumn("kind", F.lit(kind)) for kind, rows in dated.items()])
    counts = events.where("full_date is not null").groupBy("full_date").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in dated])
    return date_dimension.join(counts, "full_date", "left").select(
        *date_dimension.columns, *[F.coalesce(F.col(kind), F.lit(0)).alias(kind) for kind in dated])


def workforce_flow(staff_master: DataFrame, as_of: dt.date = dates.DEFAULT_AS_OF) -> DataFrame:
    """Opening headcount, hires, leavers and closing headcount of each department and month since 2020.

    Staff count in their present department.  Terminations before the hire date are
    errors, and their rows are left out.  Only counts per department and month are
    put in order, never the staff themselves.
    """
    staff = staff_master.where(F.col("termination_date").isNull() | (F.col("termination_date") >= F.col("hire_date")))
    moves = staff.select("department_id", F.inline(F.array(
        F.struct(F.trunc("hire_date", "month").alias("month"), F.lit(1).alias("hired"), F.lit(0).alias("left")),
        F.struct(F.trunc("termination_date", "month").alias("month"), F.lit(0).alias("hired"), F.lit(1).alias("left"))))).where("month is not null")
    first, last = dt.date(2020, 1, 1), as_of.replace(day=1)
    months = F.explode(F.sequence(F.lit(first), F.add_months(F.lit(last), -1), F.expr("interval 1 month"))).alias("month")
    grid = staff.select("department_id").distinct().select("department_id", months, F.lit(0).alias("hired"), F.lit(0).alias("left"))
    counts = moves.unionByName(grid).groupBy("department_id", "month").agg(F.sum("hired").alias("hires"), F.sum("left").alias("leavers"))
    before = Window.partitionBy("department_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("hires") - F.col("leavers")).over(before), F.lit(0))
    flow = counts.withColumn("opening_headcount", opening).withColumn("closing_headcount", F.col("opening_headcount") + F.col("hires") - F.col("leavers"))
    mean = (F.col("opening_headcount") + F.col("closing_headcount")) / 2
    return flow.where(F.col("month").between(first, last) & (F.col("month") < last)).select(
        "department_id", "month", "opening_headcount", "hires", "leavers", "closing_headcount",
        (F.try_divide(F.col("leavers").cast("double"), mean) * 100).alias("turnover_pct"))


def manager_team_performance(staff_master: DataFrame, review_extract: DataFrame) -> DataFrame:
    reviews = performance_facts(review_extract)
    staff = staff_master.select(F.col("employee_id").alias("s_id"), "manager_id") \
        .filter(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("s_id")))
    joined = reviews.join(staff, reviews["employee_id"] == staff["s_id"], "inner")
    return joined.groupBy("manager_id").agg(
        F.count_distinct("employee_id").alias("team_size"),
        F.count(F.lit(1)).alias("reviews"),
        F.avg("overall_rating").alias("avg_rating"),
        (F.count_if(F.col("overall_rating") < 3.0) / F.count(F.lit(1))).alias("low_share"))


# SQL statements of the same results (DuckDB), used as test oracles.

MANAGER_SPAN_SQL = """
SELECT r.manager_id, count(*) AS direct_reports, count(*) FILTER (WHERE r.is_active) AS active_direct_reports,
    r.manager_id IN (SELECT employee_id FROM staff_master) AS manager_known
FROM staff_master r WHERE r.manager_id IS NOT NULL AND r.manager_id <> r.employee_id GROUP BY r.manager_id
"""

REPORTING_CHAIN_SQL = """
WITH RECURSIVE edges AS (
    SELECT s.employee_id AS node,
        CASE WHEN s.manager_id <> s.employee_id AND m.employee_id IS NOT NULL THEN s.manager_id END AS parent
    FROM staff_master s LEFT JOIN staff_master m ON s.manager_id = m.employee_id
), walk(start, cur, depth, seen, cyc) AS (
    SELECT node, node, 0, [node], FALSE FROM edges
    UNION ALL
    SELECT w.start, e.parent, w.depth + 1, list_append(w.seen, e.parent), list_contains(w.seen, e.parent)
    FROM walk w JOIN edges e ON e.node = w.cur
    WHERE e.parent IS NOT NULL AND NOT w.cyc
), ends AS (
    SELECT w.start, w.cur, w.depth, w.cyc, e.parent FROM walk w JOIN edges e ON e.node = w.cur
)
SELECT e.node AS employee_id,
    (SELECT max(cur) FROM ends x WHERE x.start = e.node AND x.parent IS NULL AND NOT x.cyc) AS top_manager_id,
    (SELECT CAST(max(depth) AS INTEGER) FROM ends x WHERE x.start = e.node AND x.parent IS NULL AND NOT x.cyc)
        AS depth
FROM edges e
"""

DEPARTMENT_ROLLUP_SQL = """
WITH RECURSIVE edges AS (
    SELECT u.department_id AS node, CASE WHEN p.department_id IS NOT NULL THEN u.parent_department_id END AS parent
    FROM org_units u LEFT JOIN org_units p ON u.parent_department_id = p.department_id
), walk(start, cur, depth, seen, cyc) AS (
    SELECT node, node, 0, [node], FALSE FROM edges
    UNION ALL
    SELECT w.start, e.parent, w.depth + 1, list_append(w.seen, e.parent), list_contains(w.seen, e.parent)
    FROM walk w JOIN edges e ON e.node = w.cur
    WHERE e.parent IS NOT NULL AND NOT w.cyc
), direct AS (
    SELECT e.node, count(s.employee_id) AS n FROM edges e
    LEFT JOIN staff_master s ON s.department_id = e.node AND s.is_active GROUP BY e.node
), on_cycle AS (
    SELECT DISTINCT start AS node FROM walk WHERE cyc AND cur = start
)
SELECT e.node AS department_id,
    (SELECT max(w.cur) FROM walk w JOIN edges x ON x.node = w.cur
        WHERE w.start = e.node AND x.parent IS NULL AND NOT w.cyc) AS root_department_id,
    (SELECT CAST(max(w.depth) AS INTEGER) FROM walk w JOIN edges x ON x.node = w.cur
        WHERE w.start = e.node AND x.parent IS NULL AND NOT w.cyc) AS level,
    d.n AS direct_headcount,
    CAST(CASE WHEN e.node IN (SELECT node FROM on_cycle) THEN d.n
         ELSE (SELECT sum(d2.n) FROM walk w JOIN direct d2 ON d2.node = w.start
               WHERE w.cur = e.node AND NOT w.cyc) END AS BIGINT) AS total_headcount
FROM edges e JOIN direct d ON d.node = e.node
"""

HR_CHANGE_DETECTION_SQL = """
WITH j AS (
    SELECT h.*, s.department_id AS s_department_id, s.position_id AS s_position_id, s.hire_date AS s_hire_date,
        s.termination_date AS s_termination_date, s.is_active AS s_is_active
    FROM hr_extract h JOIN staff_master s ON h.employee_id = s.employee_id
), g AS (
    SELECT employee_id, count(*) AS extract_rows,
        count(DISTINCT (department_id, position_id, hire_date, termination_date, is_active)) AS extract_versions,
        bool_or(department_id IS DISTINCT FROM s_department_id) AS d1,
        bool_or(position_id IS DISTINCT FROM s_position_id) AS d2,
        bool_or(hire_date IS DISTINCT FROM s_hire_date) AS d3,
        bool_or(termination_date IS DISTINCT FROM s_termination_date) AS d4,
        bool_or(is_active IS DISTINCT FROM s_is_active) AS d5
    FROM j GROUP BY employee_id
)
SELECT employee_id,
    list_filter(['department_id', 'position_id', 'hire_date', 'termination_date', 'is_active'],
                lambda x, i: [d1, d2, d3, d4, d5][i]) AS changed_columns,
    extract_rows, extract_versions
FROM g WHERE d1 OR d2 OR d3 OR d4 OR d5
"""

MANAGER_TEAM_PERFORMANCE_SQL = """
WITH r AS (SELECT * FROM review_extract
           WHERE review_date IS NOT NULL AND NOT isnan(overall_rating) AND overall_rating BETWEEN 1 AND 5)
SELECT s.manager_id, count(DISTINCT r.employee_id) AS team_size, count(*) AS reviews,
    avg(r.overall_rating) AS avg_rating, avg(CASE WHEN r.overall_rating < 3.0 THEN 1.0 ELSE 0.0 END) AS low_share
FROM r JOIN staff_master s ON r.employee_id = s.employee_id
WHERE s.manager_id IS NOT NULL AND s.manager_id <> s.employee_id
GROUP BY s.manager_id
"""

WORKFORCE_FLOW_SQL = """
WITH staff AS (
    SELECT * FROM staff_master WHERE termination_date IS NULL OR termination_date >= hire_date
), grid AS (
    SELECT d.department_id, CAST(m.month AS DATE) AS month
    FROM (SELECT DISTINCT department_id FROM staff) d,
         (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS month) m
), flow AS (
    SELECT g.department_id, g.month,
        count(*) FILTER (WHERE s.hire_date < g.month AND (s.termination_date IS NULL OR s.termination_date >= g.month)) AS opening_headcount,
        count(*) FILTER (WHERE date_trunc('month', s.hire_date) = g.month) AS hires,
        count(*) FILTER (WHERE date_trunc('month', s.termination_date) = g.month) AS leavers
    FROM grid g JOIN staff s ON s.department_id IS NOT DISTINCT FROM g.department_id GROUP BY 1, 2
)
SELECT *, opening_headcount + hires - leavers AS closing_headcount,
    leavers / nullif((2 * opening_headcount + hires - leavers) / 2.0, 0) * 100 AS turnover_pct
FROM flow
"""

EMPLOYEE_CHANGE_MERGE_SQL = (
    "WITH x AS (SELECT employee_id, " + ", ".join(f"min({c}) AS {c}" for c in COMPARED_COLUMNS)
    + ", " + " OR ".join(f"count(DISTINCT {c}) > 1" for c in COMPARED_COLUMNS) + " AS conflict FROM hr_extract GROUP BY employee_id) "
    "SELECT s.employee_id, " + ", ".join(f"CASE WHEN x.conflict THEN s.{c} ELSE coalesce(x.{c}, s.{c}) END AS {c}" for c in COMPARED_COLUMNS)
    + ", CASE WHEN x.conflict THEN 'conflict' WHEN "
    + " OR ".join(f"coalesce(x.{c}, s.{c}) IS DISTINCT FROM s.{c}" for c in COMPARED_COLUMNS)
    + " THEN 'updated' ELSE 'unchanged' END AS outcome FROM staff_master s LEFT JOIN x ON x.employee_id = s.employee_id")

DAILY_ACTIVITY_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS full_date)
SELECT CAST(strftime(full_date, '%Y%m%d') AS BIGINT) AS date_id, full_date, year(full_date) AS year, quarter(full_date) AS quarter,
    month(full_date) AS month, rpad(monthname(full_date), 9, ' ') AS month_name, weekofyear(full_date) AS week,
    day(full_date) AS day_of_month, dayofweek(full_date) AS day_of_week, rpad(dayname(full_date), 9, ' ') AS day_name,
    dayofweek(full_date) IN (0, 6) AS is_weekend, FALSE AS is_holiday,
    (SELECT count(*) FROM staff_master WHERE hire_date = full_date) AS hires,
    (SELECT count(*) FROM staff_master WHERE termination_date = full_date) AS leavers,
    (SELECT count(*) FROM review_extract WHERE review_date = full_date) AS reviews,
    (SELECT count(*) FROM assessment_inbox WHERE assessment_date = full_date) AS assessments
FROM d
"""
