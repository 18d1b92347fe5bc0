"""Employee-level views across instruments: profiles, turnover risk, coverage
and department psychometric averages.

``big_five`` and ``psycap`` are fact tables, either stored by a load or as
``facts_from_inbox`` gives them; Dark Tetrad and Holland results are read as
delivered; performance facts are reviews with a date and a rating on the 1-5 scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.functions import bands, dates, text
from staffscope.functions.payload import DARK_TETRAD_TRAITS
from staffscope.functions.numeric import nan_to_null
from staffscope.operators.latest import latest_row
from staffscope.plans.loads import BIG_FIVE_LOAD_SQL, FACT_BUILDERS, PSYCAP_LOAD_SQL, classify
from staffscope.plans.psychometrics import PSYCAP, TRAITS

RISK_POINTS = {"agreeableness_below": (40, 30), "psycap_below": (4.0, 30), "rating_below": (3.0, 20),
               "tenure_below": (180, 20)}


def active_staff(staff_master: DataFrame) -> DataFrame:
    return staff_master.filter(F.col("is_active") == F.lit(True))


def performance_facts(review_extract: DataFrame) -> DataFrame:
    rating = nan_to_null(F.col("overall_rating"))
    return review_extract.select("review_id", "employee_id", "review_date", rating.alias("overall_rating")) \
        .filter(F.col("review_date").isNotNull() & F.col("overall_rating").between(1.0, 5.0))


def _latest(facts: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    return latest_row(facts, ["employee_id"], ["assessment_date_id", id_col], columns)


def _with_org(staff: DataFrame, org_units: DataFrame, positions: DataFrame) -> DataFrame:
    units = org_units.select(F.col("department_id").alias("o_department_id"), "department_name")
    pos = positions.select(F.col("position_id").alias("p_position_id"), "position_title")
    return (staff.join(units, staff["department_id"] == units["o_department_id"], "left")
            .join(pos, staff["position_id"] == pos["p_position_id"], "left"))


def employee_profile(staff_master, org_units, positions, big_five, psycap, tetrad_results, holland_results) -> DataFrame:
    staff = _with_org(active_staff(staff_master), org_units, positions)
    big_five = _latest(big_five, "staging_id", [f"{t}_t_score" for t in TRAITS])
    psycap = _latest(psycap, "staging_id", ["psycap_composite"] + [f"{k}_score" for k in PSYCAP])
    tetrad = _latest(tetrad_results, "assessment_id", [f"{t}_standardized" for t in DARK_TETRAD_TRAITS])
    holland = _latest(holland_results, "assessment_id",
                      ["holland_code_primary", "holland_code_secondary", "holland_code_tertiary"])
    out = staff.select("employee_id", "employee_code", "first_name", "last_name", "department_name", "position_title")
    for facts in (big_five, tetrad, holland, psycap):
        out = out.join(facts, "employee_id", "left")
    return out.select(
        "employee_id", "employee_code", "first_name", "last_name", "department_name", "position_title",
        *[f"{t}_t_score" for t in TRAITS], *[f"{t}_standardized" for t in DARK_TETRAD_TRAITS],
        "holland_code_primary", "holland_code_secondary", "holland_code_tertiary",
        "psycap_composite", *[f"{k}_score" for k in PSYCAP])


def latest_rating(review_extract: DataFrame) -> DataFrame:
    facts = performance_facts(review_extract)
    return latest_row(facts, ["employee_id"], ["review_date", "review_id", "overall_rating"], ["overall_rating"])


def risk_score(agreeableness: Column, psycap: Column, rating: Column, tenure_days: Column) -> Column:
    """Points for each sign of leaving, 0 to 100; what is not known adds none."""
    def points(cond, value):
        return F.when(cond, F.lit(value)).otherwise(F.lit(0))

    return (points(agreeableness < 40, 30) + points(psycap < 4.0, 30) + points(rating < 3.0, 20)
            + points(tenure_days < 180, 20)).cast("int")


def turnover_risk(staff_master, org_units, positions, big_five, psycap, review_extract,
                  as_of: dt.date = dates.DEFAULT_AS_OF) -> DataFrame:
    staff = _with_org(active_staff(staff_master), org_units, positions)
    big_five = _latest(big_five, "staging_id", ["agreeableness_t_score"])
    psycap = _latest(psycap, "staging_id", ["psycap_composite"])
    rating = latest_rating(review_extract)
    joined = (staff.join(big_five, "employee_id", "left").join(psycap, "employee_id", "left")
              .join(rating, "employee_id", "left"))
    tenure = dates.tenure_days(F.col("hire_date"), None, as_of)
    agree, composite, perf = F.col("agreeableness_t_score"), F.col("psycap_composite"), F.col("overall_rating")
    return joined.select(
        "employee_id", "employee_code", text.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "department_name", "position_title", tenure.cast("int").alias("tenure_days"),
        bands.band(agree, bands.AGREEABLENESS_RISK, bands.RISK_ELSE).alias("agreeableness_risk"),
        bands.band(composite, bands.PSYCAP_RISK, bands.RISK_ELSE).alias("psycap_risk"),
        perf.cast("decimal(3,2)").alias("latest_performance_rating"),
        risk_score(agree, composite, perf, tenure).alias("risk_score"),
    ).orderBy(F.col("risk_score").desc(), "employee_id")


def turnover_risk_backtest(staff_master: DataFrame, inbox: DataFrame, review_extract: DataFrame,
                           cutoff: dt.date = dt.date(2025, 7, 1), horizon: int = 365) -> DataFrame:
    """Who left within ``horizon`` days of ``cutoff``, by the risk score that day's data gave.

    Only reviews and assessments that were dated and had arrived before the cutoff count.
    """
    staff = staff_master.where((F.col("hire_date") < cutoff) & (F.col("termination_date").isNull() | (F.col("termination_date") >= cutoff))) \
        .select("employee_id", "hire_date", "termination_date")
    known = inbox.where((F.col("assessment_date") < cutoff) & (F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz")))

    def latest_score(kind: str, score: str) -> DataFrame:
        accepted = classify(known.where(F.col("assessment_type") == kind), staff_master).where("reason is null")
        return _latest(FACT_BUILDERS[kind](accepted), "staging_id", [score])

    joined = (staff.join(latest_score("BigFive", "agreeableness_t_score"), "employee_id", "left")
              .join(latest_score("PsyCap", "psycap_composite"), "employee_id", "left")
              .join(latest_rating(review_extract.where(F.col("review_date") < cutoff)), "employee_id", "left"))
    score = risk_score(F.col("agreeableness_t_score"), F.col("psycap_composite"), F.col("overall_rating"), F.datediff(F.lit(cutoff), "hire_date"))
    left = F.count_if(F.col("termination_date") < cutoff + dt.timedelta(days=horizon))
    return joined.groupBy(score.alias("risk_score")).agg(
        F.count("*").alias("employees"), left.alias("leavers"), (left / F.count("*")).alias("leave_rate"))


def trait_performance_correlation(profile: DataFrame, review_extract: DataFrame) -> DataFrame:
    """Pearson's correlation of each psychometric measure with the mean review rating.

    ``profile`` is the result of ``employee_profile``.  The correlation is null for
    fewer than two employees, or where a side is the same for all.
    """
    columns = {t: f"{t}_t_score" for t in TRAITS} | {t: f"{t}_standardized" for t in DARK_TETRAD_TRAITS} | {"psycap": "psycap_composite"}
    ratings = performance_facts(review_extract).groupBy("employee_id").agg(F.avg("overall_rating").alias("rating"))
    rated = profile.select("employee_id", *[F.col(c).cast("double").alias(m) for m, c in columns.items()]).join(ratings, "employee_id")

    def summary(measure: str) -> Column:
        x, y = F.col(measure), F.when(F.col(measure).isNotNull(), F.col("rating"))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        related = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
        return F.struct(F.lit(measure).alias("measure"), F.count(x).alias("employees"),
                        F.when(varies, F.greatest(F.least(related, F.lit(1.0)), F.lit(-1.0))).alias("correlation"))

    return rated.agg(F.array(*[summary(m) for m in columns]).alias("measures")).select(F.inline("measures"))


def risk_by_department(staff_master, org_units, positions, big_five, psycap, review_extract,
                       as_of: dt.date = dates.DEFAULT_AS_OF) -> DataFrame:
    risk = turnover_risk(staff_master, org_units, positions, big_five, psycap, review_extract, as_of)
    assessed = big_five.select("employee_id").unionByName(psycap.select("employee_id")) \
        .distinct().withColumn("assessed", F.lit(True))
    joined = risk.join(assessed, "employee_id", "left")
    return joined.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("employees"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.count_if(F.col("risk_score") >= 60).alias("high_risk"),
        F.count_if(F.col("assessed").isNull()).alias("unassessed"))


def assessment_coverage(staff_master, big_five, psycap, tetrad_results, holland_results, review_extract) -> DataFrame:
    staff = active_staff(staff_master).select("employee_id")
    kinds = {
        "has_big_five": big_five,
        "has_psycap": psycap,
        "has_dark_tetrad": tetrad_results,
        "has_holland": holland_results,
        "has_performance": performance_facts(review_extract),
    }
    out = staff
    for name, facts in kinds.items():
        present = facts.select("employee_id").distinct().withColumn(name, F.lit(True))
        out = out.join(present, "employee_id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
    count = sum((F.col(n).cast("int") for n in kinds), F.lit(0))
    return out.withColumn("instruments", count.cast("int"))


# Department psychometrics ---------------------------------------------------------

MEASURES = {
    "big_five": [(f"avg_{t}", f"{t}_t_score") for t in TRAITS],
    "psycap": [("avg_psycap", "psycap_composite")],
    "tetrad": [("avg_machiavellianism", "machiavellianism_standardized")],
    "performance": [("avg_performance_rating", "overall_rating")],
}


def _per_employee(facts: DataFrame, kind: str) -> DataFrame:
    """Per employee: fact count ``n_<kind>`` and, per measure, sum and non-null count."""
    aggs = [F.count(F.lit(1)).alias(f"n_{kind}")]
    for out, col in MEASURES[kind]:
        value = F.col(col).cast("double")
        aggs += [F.sum(value).alias(f"s_{out}"), F.count(value).alias(f"c_{out}")]
    return facts.groupBy("employee_id").agg(*aggs)


def department_psychometrics(staff_master, org_units, big_five, psycap, tetrad_results, review_extract,
                             weighted: bool = True) -> DataFrame:
    """Department averages over all history.

    Weighted (the default) gives the averages of the four-way join that pairs
    every fact of an employee with every combination of their other facts,
    without building it: each employee's facts of one kind count
    ``prod(max(n_other, 1))`` times, the product over the other three kinds.
    Unweighted counts every fact once.
    """
    staff = active_staff(staff_master).select("employee_id", "department_id")
    units = org_units.select("department_id", "department_name")
    staff = staff.join(units, "department_id", "inner")
    facts = {
        "big_five": big_five,
        "psycap": psycap,
        "tetrad": tetrad_results,
        "performance": performance_facts(review_extract),
    }
    per = staff
    for kind, rows in facts.items():
        per = per.join(_per_employee(rows, kind), "employee_id", "left")
    aggs = [F.count_distinct("employee_id").alias("employee_count")]
    for kind in facts:
        if weighted:
            weight = F.lit(1).cast("double")
            for other in facts:
                if other != kind:
                    weight = weight * F.greatest(F.coalesce(F.col(f"n_{other}"), F.lit(0)), F.lit(1))
        else:
            weight = F.lit(1.0)
        for out, _ in MEASURES[kind]:
            aggs += [F.sum(weight * F.col(f"s_{out}")).alias(f"ws_{out}"),
                     F.sum(weight * F.col(f"c_{out}")).alias(f"wc_{out}")]
    grouped = per.groupBy("department_id", "department_name").agg(*aggs)
    outs = [out for kind in facts for out, _ in MEASURES[kind]]
    return grouped.select("department_id", "department_name", "employee_count",
                          *[F.when(F.col(f"wc_{o}") > 0, F.col(f"ws_{o}") / F.col(f"wc_{o}")).alias(o)
                            for o in outs])


def headcount_by_department(staff_master, org_units, as_of: dt.date = dates.DEFAULT_AS_OF) -> DataFrame:
    staff = active_staff(staff_master)
    units = org_units.select(F.col("department_id").alias("o_department_id"), "department_name")
    grouped = staff.groupBy("department_id").agg(
        F.count_distinct("employee_id").alias("active_headcount"),
        F.count_distinct(F.when(F.col("status") == "On Leave", F.col("employee_id"))).alias("on_leave"),
        F.avg(dates.tenure_days(F.col("hire_date"), None, as_of).cast("double")).alias("avg_tenure_days"))
    return grouped.join(units, grouped["department_id"] == units["o_department_id"], "left").select(
        "department_id", "department_name", "active_headcount", "on_leave", "avg_tenure_days")


def attrition_summary(staff_master) -> DataFrame:
    leavers = staff_master.filter(F.col("termination_date") >= F.col("hire_date"))
    tenure = F.datediff("termination_date", "hire_date")
    return leavers.groupBy("department_id", F.year("termination_date").alias("year")).agg(
        F.count(F.lit(1)).alias("leavers"),
        F.avg(tenure.cast("double")).alias("avg_tenure_days"),
        F.count_if(tenure < 180).alias("early_leavers"))


# SQL statements of the same results (DuckDB), used as test oracles.  They use
# the direct forms: a latest row by ROW_NUMBER and the full four-way fan-out.

_FACT_CTES = ("WITH bf AS (" + BIG_FIVE_LOAD_SQL + "), pc AS (" + PSYCAP_LOAD_SQL + "), "
              "perf AS (SELECT review_id, employee_id, review_date, overall_rating FROM review_extract "
              "WHERE review_date IS NOT NULL AND NOT isnan(overall_rating) AND overall_rating BETWEEN 1 AND 5)")


def _sql_latest(table: str, id_col: str) -> str:
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY assessment_date_id DESC, "
            f"{id_col} DESC) AS k FROM {table}) WHERE k = 1)")


EMPLOYEE_PROFILE_SQL = _FACT_CTES + """
SELECT s.employee_id, s.employee_code, s.first_name, s.last_name, o.department_name, p.position_title,
    b.openness_t_score, b.conscientiousness_t_score, b.extraversion_t_score, b.agreeableness_t_score,
    b.neuroticism_t_score, t.machiavellianism_standardized, t.narcissism_standardized,
    t.psychopathy_standardized, t.sadism_standardized, h.holland_code_primary, h.holland_code_secondary,
    h.holland_code_tertiary, c.psycap_composite, c.hope_score, c.self_efficacy_score, c.resilience_score,
    c.optimism_score
FROM staff_master s
LEFT JOIN org_units o ON s.department_id = o.department_id
LEFT JOIN positions p ON s.position_id = p.position_id
LEFT JOIN """ + _sql_latest("bf", "staging_id") + """ b ON b.employee_id = s.employee_id
LEFT JOIN """ + _sql_latest("tetrad_results", "assessment_id") + """ t ON t.employee_id = s.employee_id
LEFT JOIN """ + _sql_latest("holland_results", "assessment_id") + """ h ON h.employee_id = s.employee_id
LEFT JOIN """ + _sql_latest("pc", "staging_id") + """ c ON c.employee_id = s.employee_id
WHERE s.is_active
"""

TURNOVER_RISK_SQL = _FACT_CTES + """,
lr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id
        ORDER BY review_date DESC, review_id DESC, overall_rating DESC) AS k FROM perf) WHERE k = 1),
base AS (
    SELECT s.employee_id, s.employee_code, s.first_name || ' ' || s.last_name AS full_name, o.department_name,
        p.position_title, CAST(DATE '2026-07-01' - s.hire_date AS INTEGER) AS tenure_days,
        b.agreeableness_t_score AS agree, c.psycap_composite AS composite, lr.overall_rating AS rating
    FROM staff_master s
    LEFT JOIN org_units o ON s.department_id = o.department_id
    LEFT JOIN positions p ON s.position_id = p.position_id
    LEFT JOIN """ + _sql_latest("bf", "staging_id") + """ b ON b.employee_id = s.employee_id
    LEFT JOIN """ + _sql_latest("pc", "staging_id") + """ c ON c.employee_id = s.employee_id
    LEFT JOIN lr ON lr.employee_id = s.employee_id
    WHERE s.is_active
)
SELECT employee_id, employee_code, full_name, department_name, position_title, tenure_days,
    CASE WHEN agree < 30 THEN 'High Risk' WHEN agree < 40 THEN 'Medium Risk' ELSE 'Low Risk' END
        AS agreeableness_risk,
    CASE WHEN composite < 3.5 THEN 'High Risk' WHEN composite < 4.5 THEN 'Medium Risk' ELSE 'Low Risk' END
        AS psycap_risk,
    CAST(rating AS DECIMAL(3,2)) AS latest_performance_rating,
    CAST((CASE WHEN agree < 40 THEN 30 ELSE 0 END) + (CASE WHEN composite < 4.0 THEN 30 ELSE 0 END)
        + (CASE WHEN rating < 3.0 THEN 20 ELSE 0 END) + (CASE WHEN tenure_days < 180 THEN 20 ELSE 0 END)
        AS INTEGER) AS risk_score
FROM base
"""

RISK_BY_DEPARTMENT_SQL = ("WITH r AS (" + TURNOVER_RISK_SQL.replace("WITH bf AS", "WITH bf AS", 1) + "), "
                          "a AS (SELECT employee_id FROM (" + BIG_FIVE_LOAD_SQL + ") UNION SELECT employee_id FROM ("
                          + PSYCAP_LOAD_SQL + ")) "
                          "SELECT department_name, count(*) AS employees, avg(risk_score) AS avg_risk_score, "
                          "count(*) FILTER (WHERE risk_score >= 60) AS high_risk, "
                          "count(*) FILTER (WHERE a.employee_id IS NULL) AS unassessed "
                          "FROM r LEFT JOIN a ON r.employee_id = a.employee_id GROUP BY department_name")

ASSESSMENT_COVERAGE_SQL = _FACT_CTES + """,
flags AS (
    SELECT s.employee_id,
        EXISTS (SELECT 1 FROM bf WHERE bf.employee_id = s.employee_id) AS has_big_five,
        EXISTS (SELECT 1 FROM pc WHERE pc.employee_id = s.employee_id) AS has_psycap,
        EXISTS (SELECT 1 FROM tetrad_results t WHERE t.employee_id = s.employee_id) AS has_dark_tetrad,
        EXISTS (SELECT 1 FROM holland_results h WHERE h.employee_id = s.employee_id) AS has_holland,
        EXISTS (SELECT 1 FROM perf WHERE perf.employee_id = s.employee_id) AS has_performance
    FROM staff_master s WHERE s.is_active
)
SELECT *, CAST(has_big_five AS INTEGER) + CAST(has_psycap AS INTEGER) + CAST(has_dark_tetrad AS INTEGER)
    + CAST(has_holland AS INTEGER) + CAST(has_performance AS INTEGER) AS instruments
FROM flags
"""

DEPARTMENT_PSYCHOMETRICS_SQL = _FACT_CTES + """
SELECT o.department_id, o.department_name, count(DISTINCT s.employee_id) AS employee_count,
    avg(CAST(b.openness_t_score AS DOUBLE)) AS avg_openness,
    avg(CAST(b.conscientiousness_t_score AS DOUBLE)) AS avg_conscientiousness,
    avg(CAST(b.extraversion_t_score AS DOUBLE)) AS avg_extraversion,
    avg(CAST(b.agreeableness_t_score AS DOUBLE)) AS avg_agreeableness,
    avg(CAST(b.neuroticism_t_score AS DOUBLE)) AS avg_neuroticism,
    avg(CAST(c.psycap_composite AS DOUBLE)) AS avg_psycap,
    avg(CAST(t.machiavellianism_standardized AS DOUBLE)) AS avg_machiavellianism,
    avg(r.overall_rating) AS avg_performance_rating
FROM staff_master s JOIN org_units o ON s.department_id = o.department_id
LEFT JOIN bf b ON b.employee_id = s.employee_id
LEFT JOIN pc c ON c.employee_id = s.employee_id
LEFT JOIN tetrad_results t ON t.employee_id = s.employee_id
LEFT JOIN perf r ON r.employee_id = s.employee_id
WHERE s.is_active
GROUP BY o.department_id, o.department_name
"""

DEPARTMENT_PSYCHOMETRICS_UNWEIGHTED_SQL = _FACT_CTES + """,
staff AS (SELECT s.employee_id, o.department_id, o.department_name
          FROM staff_master s JOIN org_units o ON s.department_id = o.department_id WHERE s.is_active)
SELECT department_id, department_name, count(DISTINCT employee_id) AS employee_count,
    (SELECT avg(CAST(openness_t_score AS DOUBLE)) FROM bf JOIN staff x USING (employee_id) WHERE x.department_id = g.department_id) AS avg_openness,
    (SELECT avg(CAST(conscientiousness_t_score AS DOUBLE)) FROM bf JOIN staff x USING (employee_id) WHERE x.department_id = g.department_id) AS avg_conscientiousness,
    (SELECT avg(CAST(extraversion_t_score AS DOUBLE)) FROM bf JOIN staff x USING (employee_id) WHERE x.department_id = g.department_id) AS avg_extraversion,
    (SELECT avg(CAST(agreeableness_t_score AS DOUBLE)) FROM bf JOIN staff x USING (employee_id) WHERE x.department_id = g.department_id) AS avg_agreeableness,
    (SELECT avg(CAST(neuroticism_t_score AS DOUBLE)) FROM bf JOIN staff x USING (employee_id) WHERE x.department_id = g.department_id) AS avg_neuroticism,
    (SELECT avg(CAST(psycap_composite AS DOUBLE)) FROM pc JOIN staff x USING (employee_id) WHERE x.department_id = g.department_id) AS avg_psycap,
    (SELECT avg(CAST(machiavellianism_standardized AS DOUBLE)) FROM tetrad_results JOIN staff x USING (employee_id) WHERE x.department_id = g.department_id) AS avg_machiavellianism,
    (SELECT avg(overall_rating) FROM perf JOIN staff x USING (employee_id) WHERE x.department_id = g.department_id) AS avg_performance_rating
FROM staff g GROUP BY department_id, department_name
"""

HEADCOUNT_BY_DEPARTMENT_SQL = """
SELECT s.department_id, o.department_name, count(DISTINCT s.employee_id) AS active_headcount,
    count(DISTINCT s.employee_id) FILTER (WHERE s.status = 'On Leave') AS on_leave,
    avg(CAST(DATE '2026-07-01' - s.hire_date AS DOUBLE)) AS avg_tenure_days
FROM staff_master s LEFT JOIN org_units o ON s.department_id = o.department_id
WHERE s.is_active GROUP BY s.department_id, o.department_name
"""

ATTRITION_SUMMARY_SQL = """
SELECT department_id, CAST(year(termination_date) AS INTEGER) AS year, count(*) AS leavers,
    avg(CAST(termination_date - hire_date AS DOUBLE)) AS avg_tenure_days,
    count(*) FILTER (WHERE termination_date - hire_date < 180) AS early_leavers
FROM staff_master WHERE termination_date >= hire_date GROUP BY ALL
"""

TRAIT_PERFORMANCE_CORRELATION_SQL = (
    "WITH p AS (" + EMPLOYEE_PROFILE_SQL + """), r AS (
    SELECT employee_id, avg(overall_rating) AS rating FROM review_extract
    WHERE review_date IS NOT NULL AND NOT isnan(overall_rating) AND overall_rating BETWEEN 1 AND 5 GROUP BY employee_id
)
""" + " UNION ALL ".join(
        f"SELECT '{name}' AS measure, count({column}) AS employees, CASE WHEN min({column}) < max({column}) AND min(rating) < max(rating) "
        f"THEN corr({column}, rating) END AS correlation FROM p JOIN r USING (employee_id) WHERE {column} IS NOT NULL"
        for name, column in [*((t, f"{t}_t_score") for t in TRAITS), *((t, f"{t}_standardized") for t in DARK_TETRAD_TRAITS),
                             ("psycap", "psycap_composite")]))

# The loads' SQL reads an inbox that holds only what was known at the cutoff.
TURNOVER_RISK_BACKTEST_SQL = """
WITH assessment_inbox AS (
    SELECT * REPLACE (FALSE AS processed) FROM main.assessment_inbox
    WHERE assessment_date < DATE '2025-07-01' AND created_at < TIMESTAMP '2025-07-01'
), bf AS (""" + BIG_FIVE_LOAD_SQL + "), pc AS (" + PSYCAP_LOAD_SQL + """), perf AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY review_date DESC, review_id DESC, overall_rating DESC) AS k
    FROM review_extract WHERE review_date < DATE '2025-07-01' AND NOT isnan(overall_rating) AND overall_rating BETWEEN 1 AND 5
), scored AS (
    SELECT s.termination_date, CAST((CASE WHEN b.agreeableness_t_score < 40 THEN 30 ELSE 0 END)
        + (CASE WHEN c.psycap_composite < 4.0 THEN 30 ELSE 0 END) + (CASE WHEN r.overall_rating < 3.0 THEN 20 ELSE 0 END)
        + (CASE WHEN DATE '2025-07-01' - s.hire_date < 180 THEN 20 ELSE 0 END) AS INTEGER) AS risk_score
    FROM staff_master s
    LEFT JOIN """ + _sql_latest("bf", "staging_id") + """ b ON b.employee_id = s.employee_id
    LEFT JOIN """ + _sql_latest("pc", "staging_id") + """ c ON c.employee_id = s.employee_id
    LEFT JOIN perf r ON r.employee_id = s.employee_id AND r.k = 1
    WHERE s.hire_date < DATE '2025-07-01' AND (s.termination_date IS NULL OR s.termination_date >= DATE '2025-07-01')
)
SELECT risk_score, count(*) AS employees, count(*) FILTER (WHERE termination_date < DATE '2026-07-01') AS leavers,
    count(*) FILTER (WHERE termination_date < DATE '2026-07-01') / count(*) AS leave_rate
FROM scored GROUP BY risk_score
"""
