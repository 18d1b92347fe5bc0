"""How stable psychometric measures are when the same person is assessed again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope.operators.latest import latest_row
from staffscope.plans.loads import BIG_FIVE_LOAD_SQL, FACT_BUILDERS, FACT_KEYS, PSYCAP_LOAD_SQL, classify
from staffscope.plans.psychometrics import PSYCAP, TRAITS

MEASURES = {
    "BigFive": {t: f"{t}_t_score" for t in TRAITS},
    "PsyCap": {k: f"{k}_score" for k in PSYCAP} | {"psycap": "psycap_composite"},
}


def retest_reliability(inbox: DataFrame, staff_master: DataFrame) -> DataFrame:
    """Per measure: pairs of successive assessments, their correlation and the mean change.

    All staged rows that can load count, processed or not; of several on one day, the last
    staged one.  A pair counts for a measure that both assessments have.  The correlation is
    null for fewer than two pairs or where either side never varies.
    """
    return _of_type(inbox, staff_master, "BigFive").unionByName(_of_type(inbox, staff_master, "PsyCap"))


def _of_type(inbox: DataFrame, staff_master: DataFrame, kind: str) -> DataFrame:
    accepted = classify(inbox.where(F.col("assessment_type") == kind), staff_master).where("reason is null")
    columns = list(MEASURES[kind].values())
    facts = latest_row(FACT_BUILDERS[kind](accepted), FACT_KEYS, ["staging_id"], columns)
    # A person has at most one fact a day, so no window grows with the table.
    following = Window.partitionBy("employee_id").orderBy("assessment_date_id")
    pairs = facts.select(*columns, *[F.lead(c).over(following).alias(f"{c}_next") for c in columns])
    sums = pairs.agg(*[_sums(F.col(c), F.col(f"{c}_next")).alias(c) for c in columns])
    rows = sums.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(c).alias("s")) for m, c in MEASURES[kind].items()])))
    return rows.select("measure", F.col("s.n").alias("pairs"), _correlation(), (F.try_divide(F.col("s.y") - F.col("s.x"), F.col("s.n") * 100.0)).alias("mean_change"))


def _sums(x: Column, y: Column) -> Column:
    """Exact sums over pairs, in hundredths, so that values which never vary are told for certain."""
    both = x.isNotNull() & y.isNotNull()
    x, y = ((v * 100).cast("decimal(7,0)") for v in (x, y))
    terms = {"x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y}
    return F.struct(F.count_if(both).alias("n"), *[F.sum(F.when(both, v)).cast("decimal(28,0)").alias(k) for k, v in terms.items()])


def _correlation() -> Column:
    n, x, y = F.col("s.n").cast("decimal(10,0)"), F.col("s.x").cast("decimal(18,0)"), F.col("s.y").cast("decimal(18,0)")
    spread = [(n * F.col(f"s.{k}{k}") - v * v).cast("double") for k, v in (("x", x), ("y", y))]
    together = (n * F.col("s.xy") - x * y).cast("double")
    value = F.try_divide(together, F.sqrt(spread[0]) * F.sqrt(spread[1]))
    return F.when(value.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))).alias("correlation")


def _reliability_sql() -> str:
    facts = {"BigFive": BIG_FIVE_LOAD_SQL, "PsyCap": PSYCAP_LOAD_SQL}
    rows = " UNION ALL ".join(
        f"SELECT '{m}' AS measure, CAST({c} AS DOUBLE) AS x, CAST(lead({c}) OVER (PARTITION BY employee_id ORDER BY assessment_date_id) AS DOUBLE) AS y FROM {kind}"
        for kind, names in MEASURES.items() for m, c in names.items())
    return ("WITH assessment_inbox AS (SELECT * REPLACE (FALSE AS processed) FROM main.assessment_inbox), "
            + ", ".join(f"{kind} AS ({sql})" for kind, sql in facts.items()) + f", v AS ({rows})"
            """
SELECT measure, count(*) FILTER (x IS NOT NULL AND y IS NOT NULL) AS pairs,
    CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1 THEN corr(y, x) END AS correlation,
    avg(y - x) AS mean_change
FROM v GROUP BY measure
""")


RETEST_RELIABILITY_SQL = _reliability_sql()
