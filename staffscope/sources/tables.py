"""Declared input tables and a loader for a folder of Parquet tables.

Each input table is one Parquet dataset named ``<table>.parquet`` inside a
tables folder.  ``INPUT_TABLES`` declares the columns and types every job may
rely on; the schema gate checks a delivery against it before loads run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared columns of the twelve workforce input tables, in their stated order.
INPUT_TABLES: dict[str, list[tuple[str, str]]] = {
    "org_units": [
        ("department_id", "bigint"), ("department_name", "string"), ("department_code", "string"),
        ("parent_department_id", "bigint"), ("cost_center", "string"), ("location", "string"),
    ],
    "positions": [
        ("position_id", "bigint"), ("position_title", "string"), ("position_code", "string"),
        ("position_level", "int"), ("salary_band_min", "decimal(10,2)"), ("salary_band_max", "decimal(10,2)"),
    ],
    "job_catalog": [
        ("job_id", "bigint"), ("job_title", "string"), ("job_family", "string"), ("job_level", "string"),
        ("hay_points", "int"), ("salary_band_id", "bigint"),
    ],
    "pay_bands": [
        ("band_id", "bigint"), ("band_name", "string"), ("midpoint", "decimal(10,2)"),
        ("minimum", "decimal(10,2)"), ("maximum", "decimal(10,2)"), ("range_spread", "decimal(5,2)"),
        ("currency", "string"),
    ],
    "market_survey": [
        ("market_id", "bigint"), ("job_title", "string"), ("source", "string"), ("survey_year", "int"),
        ("percentile_25", "decimal(10,2)"), ("percentile_50", "decimal(10,2)"),
        ("percentile_75", "decimal(10,2)"), ("sample_size", "int"),
    ],
    "staff_master": [
        ("employee_id", "bigint"), ("employee_code", "string"), ("first_name", "string"),
        ("last_name", "string"), ("email", "string"), ("hire_date", "date"), ("termination_date", "date"),
        ("is_active", "boolean"), ("department_id", "bigint"), ("position_id", "bigint"),
        ("job_id", "bigint"), ("manager_id", "bigint"), ("status", "string"),
        ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"),
    ],
    "hr_extract": [
        ("employee_id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("email", "string"),
        ("department_id", "bigint"), ("position_id", "bigint"), ("hire_date", "date"),
        ("termination_date", "date"), ("is_active", "boolean"), ("salary", "decimal(12,2)"),
    ],
    "review_extract": [
        ("review_id", "bigint"), ("employee_id", "bigint"), ("review_date", "date"),
        ("overall_rating", "double"), ("department_id", "bigint"), ("reviewer_id", "bigint"),
    ],
    "assessment_inbox": [
        ("id", "bigint"), ("employee_code", "string"), ("assessment_type", "string"),
        ("assessment_date", "date"), ("raw_data", "string"), ("processed", "boolean"),
        ("created_at", "timestamp_ntz"),
    ],
    "pay_history": [
        ("salary_id", "bigint"), ("employee_id", "bigint"), ("effective_date", "date"),
        ("base_salary", "decimal(10,2)"), ("salary_type", "string"), ("change_reason", "string"),
    ],
    "tetrad_results": [
        ("assessment_id", "bigint"), ("employee_id", "bigint"), ("assessment_date_id", "bigint"),
        ("machiavellianism_raw_score", "decimal(5,2)"), ("machiavellianism_standardized", "decimal(5,2)"),
        ("narcissism_raw_score", "decimal(5,2)"), ("narcissism_standardized", "decimal(5,2)"),
        ("psychopathy_raw_score", "decimal(5,2)"), ("psychopathy_standardized", "decimal(5,2)"),
        ("sadism_raw_score", "decimal(5,2)"), ("sadism_standardized", "decimal(5,2)"),
        ("dark_tetrad_composite", "decimal(5,2)"), ("assessment_version", "string"),
        ("created_at", "timestamp_ntz"),
    ],
    "holland_results": [
        ("assessment_id", "bigint"), ("employee_id", "bigint"), ("assessment_date_id", "bigint"),
        ("realistic_score", "decimal(5,2)"), ("investigative_score", "decimal(5,2)"),
        ("artistic_score", "decimal(5,2)"), ("social_score", "decimal(5,2)"),
        ("enterprising_score", "decimal(5,2)"), ("conventional_score", "decimal(5,2)"),
        ("holland_code_primary", "string"), ("holland_code_secondary", "string"),
        ("holland_code_tertiary", "string"), ("holland_code_full", "string"),
        ("assessment_version", "string"), ("created_at", "timestamp_ntz"),
    ],
}

REFERENCE_TABLES = ["org_units", "positions", "job_catalog", "pay_bands", "market_survey"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; later selects prune the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the input tables of one folder: ``Tables(spark, d).staff_master``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}
        # A payload that repeats a key is still a JSON object; the last value counts.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
