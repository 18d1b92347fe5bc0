"""Scoring of staged assessment responses.

Responses are inbox rows of one exact assessment type whose payload is a JSON
object.  Payloads are parsed once into a VARIANT and the instrument's values
read from it; everything else is native column arithmetic.  Sample norms are
a single-row aggregate that the scoring plan reads as a scalar subquery, so
no join or cross product is needed to apply them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.functions import payload, scoring
from staffscope.operators.latest import keep_defined

TRAITS = payload.BIG_FIVE_TRAITS
PSYCAP = payload.PSYCAP_DIMENSIONS


def responses(inbox: DataFrame, assessment_type: str, keys: list[str], extra: list[str] = ()) -> DataFrame:
    """Inbox rows of one exact type with an object payload, values as doubles."""
    v = payload.parsed(F.col("raw_data"))
    rows = inbox.filter(F.col("assessment_type") == assessment_type).select(
        F.col("id").alias("staging_id"), *extra, v.alias("_payload"))
    values = F.when(payload.is_object(F.col("_payload")),
                    F.struct(*[payload.number(F.col("_payload"), k).alias(k) for k in keys]))
    kept = keep_defined(rows, values, "_values", ["staging_id", *extra])
    return kept.select("staging_id", *extra, *[F.col(f"_values.{k}").alias(k) for k in keys])


def big_five_responses(inbox: DataFrame, extra: list[str] = ()) -> DataFrame:
    return responses(inbox, "BigFive", TRAITS, extra)


def score_big_five(rows: DataFrame, norms: dict[str, tuple] | None = None) -> DataFrame:
    """Adds ``<trait>_t_score`` and ``<trait>_percentile`` next to each raw value.

    ``norms`` maps a trait to (mean, std), each a number or a Column; absent
    traits keep the default population norms.
    """
    norms = {**scoring.DEFAULT_NORMS, **(norms or {})}
    passthrough = [c for c in rows.columns if c not in TRAITS]
    with_t = rows.select(*passthrough, *[
        c for trait in TRAITS
        for c in (F.col(trait), scoring.t_score(F.col(trait), *norms[trait]).alias(f"{trait}_t_score"))])
    scored = scoring.with_percentiles(with_t, [(f"{t}_t_score", f"{t}_percentile") for t in TRAITS])
    cols = [c for t in TRAITS for c in (t, f"{t}_t_score", f"{t}_percentile")]
    return scored.select(*passthrough, *cols)


def big_five_scores(inbox: DataFrame, norms: dict[str, tuple] | None = None) -> DataFrame:
    return score_big_five(big_five_responses(inbox), norms)


def _norm_aggregates(trait: str) -> list[Column]:
    return [F.count(trait).alias(f"{trait}_n"), F.avg(trait).alias(f"{trait}_mean"),
            F.stddev_samp(trait).alias(f"{trait}_std")]


def _stack_traits(wide: DataFrame, keys: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(t).alias("trait"), F.col(f"{t}_n").alias("n"),
                                 F.col(f"{t}_mean").alias("mean"), F.col(f"{t}_std").alias("std"))
                        for t in TRAITS])
    return wide.select(*keys, F.inline(entries))


def sample_norms(inbox: DataFrame) -> DataFrame:
    """Mean and sample deviation per trait over all staged Big Five responses."""
    rows = big_five_responses(inbox)
    wide = rows.agg(*[a for t in TRAITS for a in _norm_aggregates(t)])
    return _stack_traits(wide, [])


def big_five_sample_scored(inbox: DataFrame, norms: dict[str, tuple] | None = None) -> DataFrame:
    """Score on norms fitted from the same responses, or on ``norms`` when given."""
    rows = big_five_responses(inbox)
    if norms is None:
        fitted = rows.agg(F.struct(*[F.struct(F.avg(t).alias("mean"), F.stddev_samp(t).alias("std")).alias(t)
                                     for t in TRAITS]).alias("norms"))
        # One row, one column: evaluated once as a scalar subquery.
        scalar = fitted.scalar()
        norms = {t: (scalar[t]["mean"], scalar[t]["std"]) for t in TRAITS}
    return score_big_five(rows, norms)


def big_five_db_t_scores(inbox: DataFrame, norms: dict[str, tuple] | None = None) -> DataFrame:
    """Unrounded T-scores with no guard for a zero deviation (division fails)."""
    norms = {**scoring.DEFAULT_NORMS, **(norms or {})}
    rows = big_five_responses(inbox)
    cols = [scoring.t_score_unrounded(F.col(t), norms[t][0], norms[t][1]).alias(f"{t}_t_db") for t in TRAITS]
    return rows.select("staging_id", *cols)


def big_five_department_norms(inbox: DataFrame, staff_master: DataFrame) -> DataFrame:
    rows = big_five_responses(inbox, extra=["employee_code"])
    staff = staff_master.select(F.col("employee_code").alias("s_code"), "department_id")
    joined = rows.join(staff, rows["employee_code"] == staff["s_code"], "inner")
    wide = joined.groupBy("department_id").agg(*[a for t in TRAITS for a in _norm_aggregates(t)])
    return _stack_traits(wide, ["department_id"])


# PsyCap -----------------------------------------------------------------------

def psycap_responses(inbox: DataFrame, extra: list[str] = ()) -> DataFrame:
    return responses(inbox, "PsyCap", PSYCAP, extra)


def score_psycap(rows: DataFrame) -> DataFrame:
    composite = scoring.psycap_composite(*[F.col(k) for k in PSYCAP])
    return rows.withColumn("psycap_composite", composite) \
        .withColumn("psycap_category", scoring.psycap_category(F.col("psycap_composite")))


def require_columns(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def psycap_scores(inbox: DataFrame) -> DataFrame:
    return score_psycap(psycap_responses(inbox))


def psycap_validation(inbox: DataFrame, scale_min: float = 1.0, scale_max: float = 6.0) -> DataFrame:
    """Responses that strict scoring refuses, with the reason."""
    rows = psycap_responses(inbox)
    values = [F.col(k) for k in PSYCAP]
    missing = F.lit(False)
    for v in values:
        missing = missing | v.isNull()
    valid = scoring.scale_valid(values, scale_min, scale_max)
    return rows.filter(~valid).select(
        "staging_id", F.when(missing, "missing").otherwise("out_of_range").alias("reason"))


def psycap_strict(inbox: DataFrame, scale_min: float = 1.0, scale_max: float = 6.0) -> tuple[DataFrame, DataFrame]:
    """(scored valid responses, rejected responses with reason)."""
    rows = psycap_responses(inbox)
    valid = scoring.scale_valid([F.col(k) for k in PSYCAP], scale_min, scale_max)
    return score_psycap(rows.filter(valid)), psycap_validation(inbox, scale_min, scale_max)


def psycap_strengths(inbox: DataFrame) -> DataFrame:
    rows = psycap_responses(inbox)
    return rows.select("staging_id", *[scoring.strength_level(F.col(k)).alias(f"{k}_level") for k in PSYCAP])


def psycap_category_audit(inbox: DataFrame) -> DataFrame:
    scored = psycap_scores(inbox).filter(F.col("psycap_composite").isNotNull())
    app = scoring.psycap_category(F.col("psycap_composite"))
    db = scoring.psycap_db_category(F.col("psycap_composite"))
    return scored.select("staging_id", "psycap_composite", app.alias("app_category"), db.alias("db_category"),
                         (app != db).alias("differs"))


def psycap_distribution(inbox: DataFrame) -> DataFrame:
    return psycap_scores(inbox).groupBy("psycap_category").agg(F.count(F.lit(1)).alias("rows"))


# Holland and Dark Tetrad --------------------------------------------------------

def holland_code_derivation(inbox: DataFrame) -> DataFrame:
    rows = responses(inbox, "Holland", payload.HOLLAND_TYPES)
    complete = F.lit(True)
    for k in payload.HOLLAND_TYPES:
        complete = complete & F.col(k).isNotNull()
    letters = scoring.holland_letters([F.col(k) for k in payload.HOLLAND_TYPES])
    coded = keep_defined(rows, F.when(complete, letters), "letters", ["staging_id"])
    return coded.select(
        "staging_id",
        F.col("letters")[0].alias("holland_code_primary"),
        F.col("letters")[1].alias("holland_code_secondary"),
        F.col("letters")[2].alias("holland_code_tertiary"),
        F.concat(F.col("letters")[0], F.col("letters")[1], F.col("letters")[2]).alias("holland_code_full"))


def dark_tetrad_composite(inbox: DataFrame) -> DataFrame:
    rows = responses(inbox, "DarkTetrad", payload.DARK_TETRAD_TRAITS)
    return rows.withColumn("dark_tetrad_composite",
                           scoring.mean_rounded([F.col(k) for k in payload.DARK_TETRAD_TRAITS], 2))


# SQL statements of the same results (DuckDB), used as test oracles.

def _sql_number(key: str) -> str:
    return (f"CASE WHEN NOT json_valid(raw_data) THEN NULL "
            f"WHEN json_type(raw_data, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(raw_data, '$.{key}') AS DOUBLE) "
            f"WHEN json_type(raw_data, '$.{key}') = 'VARCHAR' "
            f"AND isfinite(TRY_CAST(json_extract_string(raw_data, '$.{key}') AS DOUBLE)) "
            f"THEN TRY_CAST(json_extract_string(raw_data, '$.{key}') AS DOUBLE) END")


def _sql_responses(kind: str, keys: list[str], extra: str = "") -> str:
    cols = ", ".join(f"{_sql_number(k)} AS {k}" for k in keys)
    return (f"SELECT id AS staging_id{extra}, {cols} FROM assessment_inbox "
            f"WHERE assessment_type = '{kind}' AND coalesce(CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'OBJECT' END, FALSE)")


def _sql_py_round(expr: str) -> str:
    return f"CAST(printf('%.2f', {expr}) AS DOUBLE)"


def _sql_t(trait: str, mean: float, std: float) -> str:
    return _sql_py_round(f"(({trait} - {mean}) / {std}) * 10 + 50")


def _sql_pct(t: str) -> str:
    cuts = ", ".join(repr(c) for c in scoring.PERCENTILE_CUTS)
    return f"CASE WHEN ({t}) IS NOT NULL THEN CAST(len(list_filter([{cuts}], lambda c: c <= ({t}))) AS INTEGER) END"


BIG_FIVE_SCORES_SQL = (
    "WITH r AS (" + _sql_responses("BigFive", TRAITS) + "), t AS (SELECT staging_id, "
    + ", ".join(f"{k}, {_sql_t(k, *scoring.DEFAULT_NORMS[k])} AS {k}_t_score" for k in TRAITS)
    + " FROM r) SELECT staging_id, "
    + ", ".join(f"{k}, {k}_t_score, {_sql_pct(k + '_t_score')} AS {k}_percentile" for k in TRAITS)
    + " FROM t")

SAMPLE_NORMS_SQL = (
    "WITH r AS (" + _sql_responses("BigFive", TRAITS) + ") "
    + " UNION ALL ".join(f"SELECT '{k}' AS trait, count({k}) AS n, avg({k}) AS mean, stddev_samp({k}) AS std FROM r"
                         for k in TRAITS))

PSYCAP_SCORES_SQL = (
    "WITH r AS (" + _sql_responses("PsyCap", PSYCAP) + "), c AS (SELECT *, "
    + _sql_py_round("(hope + self_efficacy + resilience + optimism) / 4") + " AS psycap_composite FROM r) "
    "SELECT *, CASE WHEN psycap_composite IS NULL THEN NULL WHEN psycap_composite < 3.5 THEN 'Low' "
    "WHEN psycap_composite < 4.5 THEN 'Medium' ELSE 'High' END AS psycap_category FROM c")

PSYCAP_VALIDATION_SQL = (
    "WITH r AS (" + _sql_responses("PsyCap", PSYCAP) + ") SELECT staging_id, CASE WHEN "
    + " OR ".join(f"{k} IS NULL" for k in PSYCAP) + " THEN 'missing' ELSE 'out_of_range' END AS reason FROM r "
    "WHERE NOT coalesce(" + " AND ".join(f"{k} BETWEEN 1 AND 6" for k in PSYCAP) + ", FALSE)")

PSYCAP_STRENGTHS_SQL = (
    "WITH r AS (" + _sql_responses("PsyCap", PSYCAP) + ") SELECT staging_id, "
    + ", ".join(f"CASE WHEN {k} IS NULL THEN NULL WHEN {k} >= 5 THEN 'Strength' WHEN {k} >= 4 THEN 'Average' "
                f"ELSE 'Weakness' END AS {k}_level" for k in PSYCAP) + " FROM r")

PSYCAP_CATEGORY_AUDIT_SQL = (
    "WITH s AS (" + PSYCAP_SCORES_SQL + ") SELECT staging_id, psycap_composite, psycap_category AS app_category, "
    "CASE WHEN psycap_composite >= 5.0 THEN 'High' WHEN psycap_composite >= 4.0 THEN 'Medium' ELSE 'Low' END "
    "AS db_category, psycap_category <> CASE WHEN psycap_composite >= 5.0 THEN 'High' "
    "WHEN psycap_composite >= 4.0 THEN 'Medium' ELSE 'Low' END AS differs FROM s WHERE psycap_composite IS NOT NULL")

PSYCAP_DISTRIBUTION_SQL = ("WITH s AS (" + PSYCAP_SCORES_SQL + ") "
                           "SELECT psycap_category, count(*) AS rows FROM s GROUP BY psycap_category")

DARK_TETRAD_COMPOSITE_SQL = (
    "WITH r AS (" + _sql_responses("DarkTetrad", payload.DARK_TETRAD_TRAITS) + ") SELECT *, "
    "CAST(round(CAST((machiavellianism + narcissism + psychopathy + sadism) / 4 AS DECIMAL(28,12)), 2) AS DOUBLE) "
    "AS dark_tetrad_composite FROM r")

HOLLAND_CODE_DERIVATION_SQL = (
    "WITH r AS (" + _sql_responses("Holland", payload.HOLLAND_TYPES) + "), "
    "u AS (SELECT staging_id, letter, pos, score FROM r, LATERAL (VALUES "
    + ", ".join(f"('{letter}', {i}, {k})" for i, (letter, k) in enumerate(zip(payload.HOLLAND_LETTERS,
                                                                               payload.HOLLAND_TYPES)))
    + ") v(letter, pos, score) WHERE " + " AND ".join(f"{k} IS NOT NULL" for k in payload.HOLLAND_TYPES) + "), "
    "o AS (SELECT staging_id, letter, row_number() OVER (PARTITION BY staging_id ORDER BY score DESC, pos) AS k "
    "FROM u) SELECT staging_id, max(letter) FILTER (WHERE k = 1) AS holland_code_primary, "
    "max(letter) FILTER (WHERE k = 2) AS holland_code_secondary, max(letter) FILTER (WHERE k = 3) "
    "AS holland_code_tertiary, max(letter) FILTER (WHERE k = 1) || max(letter) FILTER (WHERE k = 2) "
    "|| max(letter) FILTER (WHERE k = 3) AS holland_code_full FROM o GROUP BY staging_id")

BIG_FIVE_DEPARTMENT_NORMS_SQL = (
    "WITH r AS (" + _sql_responses("BigFive", TRAITS, ", employee_code") + "), "
    "j AS (SELECT s.department_id, r.* FROM r JOIN staff_master s ON r.employee_code = s.employee_code) "
    + " UNION ALL ".join(f"SELECT department_id, '{k}' AS trait, count({k}) AS n, avg({k}) AS mean, "
                         f"stddev_samp({k}) AS std FROM j GROUP BY department_id" for k in TRAITS))
