"""Data-quality reports over the input tables and the published models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.functions.bands import TIER_NAMES
from staffscope.operators.checks import missing_columns, null_counts, orphans, repeated_keys, union_all, \
    values_outside
from staffscope.sources.tables import INPUT_TABLES

# Coded columns and their allowed values.
ACCEPTED_VALUES = [
    ("staff_master", "status", ["Active", "On Leave", "Terminated"]),
    ("assessment_inbox", "assessment_type", ["BigFive", "PsyCap", "DarkTetrad", "Holland"]),
    ("pay_history", "salary_type", ["Mensual", "Por hora"]),
    ("job_catalog", "job_level", ["Entry", "Professional", "Senior", "Manager", "Executive"]),
]

# References checked for orphans: (child table, column, parent table, column).
LINKS = [
    ("staff_master", "department_id", "org_units", "department_id"),
    ("hr_extract", "department_id", "org_units", "department_id"),
    ("review_extract", "department_id", "org_units", "department_id"),
    ("org_units", "parent_department_id", "org_units", "department_id"),
    ("staff_master", "position_id", "positions", "position_id"),
    ("staff_master", "job_id", "job_catalog", "job_id"),
    ("job_catalog", "salary_band_id", "pay_bands", "band_id"),
    ("staff_master", "manager_id", "staff_master", "employee_id"),
    ("review_extract", "employee_id", "staff_master", "employee_id"),
    ("pay_history", "employee_id", "staff_master", "employee_id"),
    ("tetrad_results", "employee_id", "staff_master", "employee_id"),
    ("holland_results", "employee_id", "staff_master", "employee_id"),
]

# Warehouse column widths in characters.
TEXT_BOUNDS = [
    ("staff_master", "employee_code", 50), ("staff_master", "first_name", 100),
    ("staff_master", "last_name", 100), ("staff_master", "email", 255),
    ("org_units", "department_name", 100), ("org_units", "department_code", 20),
    ("job_catalog", "job_title", 100),
    ("assessment_inbox", "employee_code", 50), ("assessment_inbox", "assessment_type", 50),
]

# The twenty declared checks: (model, column, check, allowed values).
DECLARED_CHECKS = [
    ("raw_employees", "employee_id", "unique", None),
    ("raw_employees", "employee_id", "not_null", None),
    ("raw_reviews", "review_id", "unique", None),
    ("raw_reviews", "review_id", "not_null", None),
    ("raw_reviews", "employee_id", "not_null", None),
    ("employee_staging", "employee_id", "unique", None),
    ("employee_staging", "employee_id", "not_null", None),
    ("employee_staging", "first_name_hash", "not_null", None),
    ("employee_staging", "last_name_hash", "not_null", None),
    ("employee_staging", "email_hash", "not_null", None),
    ("employee_staging", "department_id", "not_null", None),
    ("employee_staging", "is_active", "not_null", None),
    ("employee_staging", "is_active", "accepted_values", [True, False]),
    ("performance_mart", "review_id", "unique", None),
    ("performance_mart", "review_id", "not_null", None),
    ("performance_mart", "employee_id", "not_null", None),
    ("performance_mart", "performance_percentile", "not_null", None),
    ("performance_mart", "review_week", "not_null", None),
    ("performance_mart", "department_rank", "not_null", None),
    ("performance_mart", "performance_tier", "accepted_values", TIER_NAMES),
]


def checked_columns(model: str) -> list[str]:
    """The columns of a model that the declared checks read."""
    return list(dict.fromkeys(column for name, column, _, _ in DECLARED_CHECKS if name == model))


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """Failures per declared check: null rows, repeated values, or values outside the list.

    Null and accepted-value checks of one model share one aggregation pass;
    each uniqueness check is one grouped count.
    """
    frames = []
    for model, df in models.items():
        checks = [c for c in DECLARED_CHECKS if c[0] == model]
        single_pass = []
        for _, column, check, allowed in checks:
            if check == "not_null":
                single_pass.append(F.count_if(F.col(column).isNull()).alias(f"{column}__{check}"))
            elif check == "accepted_values":
                outside = F.when(F.col(column).isNotNull() & ~F.col(column).isin(allowed), F.col(column))
                single_pass.append(F.count_distinct(outside).alias(f"{column}__{check}"))
        if single_pass:
            wide = df.agg(*single_pass)
            entries = F.array(*[F.struct(F.lit(name.split("__")[0]).alias("column_name"),
                                         F.lit(name.split("__")[1]).alias("check_name"),
                                         F.col(name).cast("bigint").alias("failures"))
                                for name in wide.columns])
            frames.append(wide.select(F.lit(model).alias("model"), F.inline(entries)))
        for _, column, check, _ in checks:
            if check == "unique":
                repeated = df.filter(F.col(column).isNotNull()).groupBy(column).count() \
                    .filter(F.col("count") > 1)
                frames.append(repeated.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.lit("unique").alias("check_name"), "failures"))
    report = union_all(frames)
    return report.select("model", "column_name", "check_name", "failures",
                         (F.col("failures") == 0).alias("passed"))


def null_check(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([null_counts(df, name) for name, df in tables.items()])


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated values of each table's first column, and of staff codes and emails."""
    targets = [(name, df.columns[0]) for name, df in tables.items()]
    if "staff_master" in tables:
        targets += [("staff_master", "employee_code"), ("staff_master", "email")]
    frames = []
    for name, column in targets:
        rep = repeated_keys(tables[name], column)
        frames.append(rep.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                                 F.col(column).cast("string").alias("key_value"), "occurrences", "distinct_rows"))
    return union_all(frames)


def accepted_values_check(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([
        values_outside(tables[t], c, allowed).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                                     F.col("value").cast("string").alias("value"), "rows")
        for t, c, allowed in ACCEPTED_VALUES])


def rating_range_check(review_extract: DataFrame) -> DataFrame:
    rating = F.col("overall_rating")
    inside = F.coalesce(rating.between(1.0, 5.0) & ~F.isnan(rating), F.lit(False))
    return review_extract.filter(~inside).select("review_id", "employee_id", "review_date", "overall_rating")


def orphan_check(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([
        orphans(tables[ct], cc, tables[pt], pc).select(F.lit(f"{ct}.{cc}").alias("child"),
                                                       F.lit(f"{pt}.{pc}").alias("parent"),
                                                       "orphan_rows", "orphan_values")
        for ct, cc, pt, pc in LINKS])


def length_bounds_check(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    by_table: dict[str, list] = {}
    for t, c, n in TEXT_BOUNDS:
        by_table.setdefault(t, []).append((c, str(n), F.count_if(F.char_length(F.col(c)) > n)))
    rating = F.col("overall_rating")
    by_table.setdefault("review_extract", []).append(
        ("overall_rating", "decimal(3,2)", F.count_if(F.isnan(rating) | (F.abs(rating) >= 10))))
    for t, checks in by_table.items():
        wide = tables[t].agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(b).alias("bound"),
                                     F.col(f"c{i}").alias("failures")) for i, (c, b, _) in enumerate(checks)])
        frames.append(wide.select(F.lit(t).alias("table_name"), F.inline(entries)))
    return union_all(frames)


class SchemaGateError(ValueError):
    pass


def schema_gate(tables: dict[str, DataFrame], required: dict[str, list[tuple[str, str]]] = INPUT_TABLES,
                raise_on_failure: bool = False) -> DataFrame:
    """Per table: missing required columns, row count and whether it may be loaded."""
    frames = []
    for name, df in tables.items():
        missing = missing_columns(df, [c for c, _ in required.get(name, [])])
        arr = F.array(*[F.lit(m) for m in missing]).cast("array<string>")
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), arr.alias("missing_columns"), "row_count",
            ((F.size(arr) == 0) & (F.col("row_count") > 0)).alias("passed")))
    report = union_all(frames)
    if raise_on_failure:
        failed = report.filter(~F.col("passed")).collect()
        if failed:
            raise SchemaGateError("tables failed the schema gate: " + ", ".join(
                f"{r.table_name} (missing {list(r.missing_columns)}, rows {r.row_count})" for r in failed))
    return report


# SQL statements of the same results (DuckDB), used as test oracles.

def _null_sql() -> str:
    parts = []
    for table, cols in INPUT_TABLES.items():
        for c, _ in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                         f"count(*) - count({c}) AS nulls FROM {table}")
    return "\nUNION ALL ".join(parts)


def _duplicate_sql() -> str:
    targets = [(t, cols[0][0]) for t, cols in INPUT_TABLES.items()]
    targets += [("staff_master", "employee_code"), ("staff_master", "email")]
    parts = []
    for t, c in targets:
        whole = ", ".join(col for col, _ in INPUT_TABLES[t])
        parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, "
                     f"count(*) AS occurrences, count(DISTINCT row({whole})) AS distinct_rows FROM {t} "
                     f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1")
    return "\nUNION ALL ".join(parts)


def _accepted_sql() -> str:
    parts = []
    for t, c, allowed in ACCEPTED_VALUES:
        lst = ", ".join(f"'{v}'" for v in allowed)
        parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows "
                     f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({lst}) GROUP BY {c}")
    return "\nUNION ALL ".join(parts)


def _orphan_sql() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{ct}.{cc}' AS child, '{pt}.{pc}' AS parent, count(*) AS orphan_rows, "
        f"count(DISTINCT c.{cc}) AS orphan_values FROM {ct} c WHERE c.{cc} IS NOT NULL "
        f"AND c.{cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)"
        for ct, cc, pt, pc in LINKS)


def _bounds_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{n}' AS bound, "
             f"count(*) FILTER (WHERE length({c}) > {n}) AS failures FROM {t}" for t, c, n in TEXT_BOUNDS]
    parts.append("SELECT 'review_extract', 'overall_rating', 'decimal(3,2)', count(*) FILTER "
                 "(WHERE isnan(overall_rating) OR abs(overall_rating) >= 10) FROM review_extract")
    return "\nUNION ALL ".join(parts)


def _schema_gate_sql() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST([] AS VARCHAR[]) AS missing_columns, count(*) AS row_count, "
        f"count(*) > 0 AS passed FROM {t}" for t in INPUT_TABLES)


NULL_CHECK_SQL = _null_sql()
DUPLICATE_KEYS_SQL = _duplicate_sql()
ACCEPTED_VALUES_CHECK_SQL = _accepted_sql()
ORPHAN_CHECK_SQL = _orphan_sql()
LENGTH_BOUNDS_CHECK_SQL = _bounds_sql()
SCHEMA_GATE_SQL = _schema_gate_sql()

RATING_RANGE_CHECK_SQL = """
SELECT review_id, employee_id, review_date, overall_rating FROM review_extract
WHERE overall_rating IS NULL OR isnan(overall_rating) OR NOT (overall_rating BETWEEN 1 AND 5)
"""
