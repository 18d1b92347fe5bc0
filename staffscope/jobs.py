"""Runnable jobs: one function per report or load, taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Each job reads what it needs, runs the plan functions and returns the result
DataFrame (lazily, except for jobs that publish tables, which return the
published copy).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope import session as sess
from staffscope.functions import dates
from staffscope.operators.upsert import read_if_exists
from staffscope.plans import attrition, code_suggestions, erasure, merit_cycle, norms, reliability, tenure
from staffscope.plans import compensation as comp
from staffscope.plans import employees, incentives, loads, organization, pay_history, performance, profiles, quality
from staffscope.plans import psychometrics as psy
from staffscope.sources import jdbc, raw, reference, staging
from staffscope.sources.table_store import TableStore
from staffscope.sources.tables import INPUT_TABLES, REFERENCE_TABLES, Tables, table_path
from staffscope.streaming import assessments as assessment_streaming
from staffscope.streaming import reviews as review_streaming


# Employees -------------------------------------------------------------------

def employee_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, pseudonymised employee extract, published as a view."""
    return employees.publish_staging_view(Tables(spark, tables_dir).hr_extract)


def salted_pseudonyms(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Salted SHA-256 pseudonyms; the salt comes from ``staffscope.pseudonym.salt``."""
    salt = salt if salt is not None else spark.conf.get("staffscope.pseudonym.salt", employees.DEFAULT_SALT)
    return employees.salted_pseudonyms(Tables(spark, tables_dir).hr_extract, salt)


# Performance -----------------------------------------------------------------

def performance_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly department placements of every review, stored as a table."""
    t = Tables(spark, tables_dir)
    mart = performance.performance_mart(t.review_extract, t.hr_extract)
    location = f"{sess.warehouse_dir(spark)}/performance_mart"
    return performance.materialize_mart(mart, location)


def department_week_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.department_week_summary(Tables(spark, tables_dir).review_extract)


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.tier_distribution(Tables(spark, tables_dir).review_extract)


def department_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.department_rating_quantiles(Tables(spark, tables_dir).review_extract)


def approx_reviewed_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.approx_reviewed_headcount(Tables(spark, tables_dir).review_extract)


def reviewer_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.reviewer_calibration(Tables(spark, tables_dir).review_extract)


# Compensation ----------------------------------------------------------------


def current_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.current_salaries(t.staff_master, t.pay_history)


def salary_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.salary_roster(t.staff_master, t.pay_history, t.job_catalog, t.org_units)


def compa_ratio(spark: SparkSession, tables_dir: str, active_only: bool = True) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.compa_ratio(t.staff_master, t.pay_history, t.job_catalog, t.pay_bands, active_only)


def range_penetration(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.range_penetration(t.staff_master, t.pay_history, t.job_catalog, t.pay_bands)


def market_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.market_comparison(t.staff_master, t.pay_history, t.job_catalog, t.market_survey)


def pay_equity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.pay_equity(t.staff_master, t.pay_history, t.job_catalog, t.org_units)


def payroll_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.payroll_budget(t.staff_master, t.pay_history, t.org_units)


def adjustment_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.adjustment_candidates(t.staff_master, t.pay_history, t.job_catalog, t.pay_bands)


def job_pay_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.job_pay_dispersion(t.staff_master, t.pay_history, t.job_catalog)


def current_pay_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.current_pay_dispersion(t.staff_master, t.pay_history, t.job_catalog)


def compa_ratio_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.compa_ratio_by_level(t.staff_master, t.pay_history, t.job_catalog, t.pay_bands)


def furthest_below_market(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.furthest_below_market(t.staff_master, t.pay_history, t.job_catalog, t.market_survey, k)


def raise_to_95_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.raise_to_95_cost(t.staff_master, t.pay_history, t.job_catalog, t.pay_bands)


def merit_budget(spark: SparkSession, tables_dir: str, rate: str = "0.05") -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.merit_budget(t.staff_master, t.pay_history, t.org_units, rate)


def monthly_payroll_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pay_history.monthly_payroll(t.staff_master, t.pay_history)


def salary_band_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pay_history.salary_band_history(t.staff_master, t.pay_history, t.job_catalog, t.pay_bands)


def incentive_payout_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return incentives.incentive_payout_summary(t.staff_master, t.incentive_plans, t.kpi_results)


def salary_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comp.salary_change_history(Tables(spark, tables_dir).pay_history)


def salary_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.salary_outliers(t.staff_master, t.pay_history, t.job_catalog)


def out_of_band_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.out_of_band_salaries(t.staff_master, t.pay_history, t.job_catalog, t.pay_bands)


def promotion_band_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comp.promotion_band_gap(t.staff_master, t.pay_history, t.job_catalog, t.pay_bands)


# Psychometric scoring of staged responses --------------------------------------

def big_five_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return psy.big_five_scores(Tables(spark, tables_dir).assessment_inbox)


def sample_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return psy.sample_norms(Tables(spark, tables_dir).assessment_inbox)


def big_five_sample_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return psy.big_five_sample_scored(Tables(spark, tables_dir).assessment_inbox)


def big_five_db_t_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return psy.big_five_db_t_scores(Tables(spark, tables_dir).assessment_inbox)


def big_five_department_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return psy.big_five_department_norms(t.assessment_inbox, t.staff_master)


def psycap_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return psy.psycap_scores(Tables(spark, tables_dir).assessment_inbox)


def psycap_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid PsyCap responses, written to a rejects table, which is returned."""
    rejects = psy.psycap_validation(Tables(spark, tables_dir).assessment_inbox)
    location = f"{sess.warehouse_dir(spark)}/psycap_rejects"
    rejects.write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def psycap_strict_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of complete responses within the scale."""
    return psy.psycap_strict(Tables(spark, tables_dir).assessment_inbox)[0]


def workforce_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return organization.workforce_flow(Tables(spark, tables_dir).staff_master)


def psycap_strengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return psy.psycap_strengths(Tables(spark, tables_dir).assessment_inbox)


def psycap_category_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return psy.psycap_category_audit(Tables(spark, tables_dir).assessment_inbox)


def psycap_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return psy.psycap_distribution(Tables(spark, tables_dir).assessment_inbox)


def holland_code_derivation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return psy.holland_code_derivation(Tables(spark, tables_dir).assessment_inbox)


def dark_tetrad_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return psy.dark_tetrad_composite(Tables(spark, tables_dir).assessment_inbox)


# Assessment loads ------------------------------------------------------------------

def _load_store(spark: SparkSession, purpose: str) -> loads.AssessmentStore:
    return loads.AssessmentStore(sess.work_dir(spark, purpose))


def assessment_backlog(spark: SparkSession, tables_dir: str, assessment_type: str | None = None) -> DataFrame:
    return loads.backlog(Tables(spark, tables_dir).assessment_inbox, None, assessment_type)


def assessment_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unloadable pending rows with their reason, written to a rejects table."""
    t = Tables(spark, tables_dir)
    rejects = loads.assessment_rejects(t.assessment_inbox, t.staff_master)
    location = f"{sess.warehouse_dir(spark)}/assessment_rejects"
    rejects.write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def _gate_load_inputs(spark: SparkSession, tables_dir: str) -> None:
    """Raise before any load when the inbox or the employee dimension fails the schema gate."""
    quality.schema_gate(_inputs(spark, tables_dir, ["assessment_inbox", "staff_master"]), raise_on_failure=True)


def _load_one(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    _gate_load_inputs(spark, tables_dir)
    t = Tables(spark, tables_dir)
    store = _load_store(spark, f"{kind.lower()}-load")
    counts = loads.load_batch(spark, store, t.assessment_inbox, t.staff_master, batch_id=0, types=(kind,))
    logging.getLogger(__name__).info("%s load: %d rows resolved, %d rejected", kind, counts["resolved"],
                                     counts["rejected"])
    facts = store.facts(spark, kind)
    if facts is None:
        return loads.FACT_BUILDERS[kind](loads.classify(t.assessment_inbox.limit(0), t.staff_master))
    return facts


def big_five_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the pending Big Five backlog into an empty fact table and return it."""
    return _load_one(spark, tables_dir, "BigFive")


def psycap_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the pending PsyCap backlog into an empty fact table and return it."""
    return _load_one(spark, tables_dir, "PsyCap")


def big_five_norm_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Big Five norms after each month, and how far the month lies from those before it."""
    return norms.extend_norms(Tables(spark, tables_dir).assessment_inbox, TableStore(sess.work_dir(spark, "norms")))


def employee_code_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return code_suggestions.employee_code_suggestions(t.assessment_inbox, t.staff_master)


def assessment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the inbox through both loads; rows per type and outcome."""
    _gate_load_inputs(spark, tables_dir)
    t = Tables(spark, tables_dir)
    store = _load_store(spark, "assessment-stream")
    return assessment_streaming.run_assessment_stream(
        spark, table_path(tables_dir, "assessment_inbox"), t.staff_master, store)


def daily_assessment_run(spark: SparkSession, tables_dir: str, files: list[tuple[str, str, str]], root: str) -> DataFrame:
    """Stage assessment files, load both fact tables and store the profile, risk and department reports.

    ``files`` lists (source name, path, assessment type); ``root`` is the folder of the
    inbox, the facts and the reports.  A run that was stopped, or is repeated on the same
    files, stages and loads nothing twice.  Raises when a file could not be staged, before
    anything is loaded.  Returns the row count of each stored table.
    """
    t = Tables(spark, tables_dir)
    inbox_path, store = f"{root}/inbox", loads.AssessmentStore(f"{root}/store")
    failed = staging.stage_files(spark, inbox_path, files).where("error is not null").collect()  # one row per file
    if failed:
        raise ValueError("; ".join(f"{r.source}: {r.error}" for r in failed))
    inbox = read_if_exists(spark, inbox_path)
    if inbox is None:
        inbox = t.assessment_inbox.limit(0)
    loads.load_batch(spark, store, inbox, t.staff_master, batch_id=0)
    empty = loads.classify(inbox.limit(0), t.staff_master)
    facts = []
    for kind in loads.LOADED_TYPES:
        stored = store.facts(spark, kind)
        facts.append(loads.FACT_BUILDERS[kind](empty) if stored is None else stored)
    reports = {
        "employee_profile": profiles.employee_profile(t.staff_master, t.org_units, t.positions, *facts, t.tetrad_results, t.holland_results),
        "turnover_risk": profiles.turnover_risk(t.staff_master, t.org_units, t.positions, *facts, t.review_extract),
        "department_psychometrics": profiles.department_psychometrics(t.staff_master, t.org_units, *facts, t.tetrad_results, t.review_extract),
    }
    tables = {"staged_assessments": inbox, "rejected_assessments": store.rejects(spark),
              "big_five_facts": facts[0], "psycap_facts": facts[1]}
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{root}/reports/{name}")
        tables[name] = spark.read.parquet(f"{root}/reports/{name}")
    counts = [(name, 0 if table is None else table.count()) for name, table in tables.items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def inbox_arrival_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = assessment_streaming.ArrivalStore(sess.work_dir(spark, "inbox-arrivals"))
    return assessment_streaming.run_inbox_arrival_monitor(spark, table_path(tables_dir, "assessment_inbox"), store)


def performance_mart_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = review_streaming.MartStore(sess.work_dir(spark, "mart-stream"))
    staged = employees.employee_staging(t.hr_extract)
    return review_streaming.run_performance_mart_stream(spark, table_path(tables_dir, "review_extract"),
                                                        staged, store)


def duplicate_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.duplicate_assessments(Tables(spark, tables_dir).assessment_inbox)


def payload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.payload_validation(Tables(spark, tables_dir).assessment_inbox)


# Profiles and department views ----------------------------------------------------

def _facts(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Big Five and PsyCap facts of the whole inbox."""
    return tuple(loads.facts_from_inbox(t.assessment_inbox, t.staff_master, kind) for kind in loads.LOADED_TYPES)


def employee_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.employee_profile(t.staff_master, t.org_units, t.positions, *_facts(t), t.tetrad_results, t.holland_results)


def turnover_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.turnover_risk(t.staff_master, t.org_units, t.positions, *_facts(t), t.review_extract)


def risk_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk scores per department; the facts are used twice, so they are stored first."""
    t = Tables(spark, tables_dir)
    folder = sess.work_dir(spark, "department-risk")
    stored = []
    for kind, facts in zip(loads.LOADED_TYPES, _facts(t), strict=True):
        facts.write.parquet(f"{folder}/{kind}")
        stored.append(spark.read.parquet(f"{folder}/{kind}"))
    return profiles.risk_by_department(t.staff_master, t.org_units, t.positions, *stored, t.review_extract)


def assessment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.assessment_coverage(t.staff_master, *_facts(t), t.tetrad_results, t.holland_results, t.review_extract)


def department_psychometrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.department_psychometrics(t.staff_master, t.org_units, *_facts(t), t.tetrad_results, t.review_extract, weighted=True)


def department_psychometrics_unweighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.department_psychometrics(t.staff_master, t.org_units, *_facts(t), t.tetrad_results, t.review_extract, weighted=False)


def headcount_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.headcount_by_department(t.staff_master, t.org_units)


def attrition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.attrition_summary(Tables(spark, tables_dir).staff_master)


def tenure_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tenure.tenure_survival(Tables(spark, tables_dir).staff_master)


def turnover_risk_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.turnover_risk_backtest(t.staff_master, t.assessment_inbox, t.review_extract)


def trait_performance_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.trait_performance_correlation(employee_profile(spark, tables_dir), t.review_extract)


# Organisation --------------------------------------------------------------------------

def manager_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return organization.manager_span(Tables(spark, tables_dir).staff_master)


def reporting_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return organization.reporting_chain(Tables(spark, tables_dir).staff_master)


def department_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return organization.department_rollup(t.org_units, t.staff_master)


def hr_change_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change set of the extract against the dimension, written for review."""
    t = Tables(spark, tables_dir)
    changes = organization.hr_change_detection(t.hr_extract, t.staff_master)
    location = f"{sess.warehouse_dir(spark)}/hr_change_set"
    changes.write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def employee_dimension_sync(spark: SparkSession, tables_dir: str, dimension_path: str | None = None) -> DataFrame:
    """Append new extract employees to the employee dimension; return the added rows.

    ``dimension_path`` names the dimension table to grow.  Without it, a copy
    of the delivered ``staff_master`` is made for this run, so the delivered
    table itself is never changed.
    """
    t = Tables(spark, tables_dir)
    location = dimension_path
    if location is None:
        location = f"{sess.work_dir(spark, 'employee-dimension')}/dim_employee"
        t.staff_master.write.mode("overwrite").parquet(location)
    added = organization.new_dimension_rows(t.hr_extract, spark.read.parquet(location))
    staged = f"{location}-added"
    added.write.mode("overwrite").parquet(staged)
    added = spark.read.parquet(staged)
    # The table keeps all its columns; those the extract does not tell are null.
    kinds = spark.read.parquet(location).schema
    added.select(*[(F.col(f.name) if f.name in added.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in kinds]) \
        .write.mode("append").parquet(location)
    return added


def manager_team_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return organization.manager_team_performance(t.staff_master, t.review_extract)


def employee_change_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the extract's changes into a new copy of the employee dimension.

    The copy is written beside a quarantine table, which keeps the extract rows of
    employees in conflict.  Returns the merged columns and each row's outcome.
    """
    t = Tables(spark, tables_dir)
    folder = sess.work_dir(spark, "employee-changes")
    organization.merge_changes(t.hr_extract, t.staff_master).write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    merged.drop("outcome").write.parquet(f"{folder}/dim_employee")
    t.hr_extract.join(merged.where("outcome = 'conflict'").select("employee_id"), "employee_id", "left_semi").write.parquet(f"{folder}/quarantine")
    return merged.select("employee_id", *organization.COMPARED_COLUMNS, "outcome")


def merit_cycle_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pay with band position, latest rating and last raise, for the merit increase."""
    t = Tables(spark, tables_dir)
    return merit_cycle.merit_cycle_list(t.staff_master, t.pay_history, t.job_catalog, t.pay_bands, t.review_extract)


def retest_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation and mean change of each psychometric measure between successive assessments."""
    t = Tables(spark, tables_dir)
    return reliability.retest_reliability(t.assessment_inbox, t.staff_master)


def personal_data_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New copies of the personal tables without employees whose retention period is over."""
    return erasure.erase_former_staff(_inputs(spark, tables_dir, erasure.PERSONAL_TABLES), TableStore(sess.work_dir(spark, "erasure")))


def date_dimension_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the date dimension and count each day's hires, leavers, reviews and assessments."""
    t = Tables(spark, tables_dir)
    location = f"{sess.warehouse_dir(spark)}/dim_date"
    dates.date_dimension(spark).withColumnRenamed("week_of_year", "week").withColumn("is_holiday", F.lit(False)).write.mode("overwrite").parquet(location)
    return organization.daily_activity(spark.read.parquet(location), t.staff_master, t.review_extract, t.assessment_inbox)


# Data quality ------------------------------------------------------------------------

def _inputs(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {name: t.get(name) for name in (names or INPUT_TABLES)}


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared checks on raw data, the staging model and the mart."""
    t = Tables(spark, tables_dir)
    sess.checkpoint_root(spark)
    models = {
        "raw_employees": t.hr_extract,
        "raw_reviews": t.review_extract,
        "employee_staging": employees.employee_staging(t.hr_extract),
        # Checked twice (one aggregate, one uniqueness count), so computed once
        # into the checkpoint folder rather than replacing the published mart.
        "performance_mart": performance.performance_mart(t.review_extract, t.hr_extract)
        .select(*quality.checked_columns("performance_mart")).checkpoint(),
    }
    return quality.quality_report(models)


def null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_check(_inputs(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(_inputs(spark, tables_dir))


def accepted_values_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.accepted_values_check(_inputs(spark, tables_dir))


def rating_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rating_range_check(Tables(spark, tables_dir).review_extract)


def orphan_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_check(_inputs(spark, tables_dir))


def length_bounds_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.length_bounds_check(_inputs(spark, tables_dir))


def schema_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.schema_gate(_inputs(spark, tables_dir))


# Ingestion -------------------------------------------------------------------------------

def reference_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the typed reference tables into the warehouse and report key problems."""
    tables = _inputs(spark, tables_dir, REFERENCE_TABLES)
    return reference.load_reference_tables(spark, tables, f"{sess.warehouse_dir(spark)}/reference")


def refresh_raw_files(spark: SparkSession, employee_file: str, review_file: str) -> DataFrame:
    """Land the raw employee and review files as typed raw tables."""
    return raw.refresh_raw_tables(spark, employee_file, review_file, f"{sess.warehouse_dir(spark)}/raw")


def mart_database_export(spark: SparkSession, tables_dir: str, url: str | None = None,
                         table: str = "PERFORMANCE_MART") -> DataFrame:
    """Publish the performance mart to a database over JDBC and read it back by review_id ranges.

    The database URL comes from ``url`` or ``staffscope.jdbc.url``; without
    either, a local session uses an in-memory embedded database of its own JVM.
    """
    url = url or spark.conf.get("staffscope.jdbc.url", None)
    props = {}
    if not url:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set staffscope.jdbc.url to a database that all executors can reach")
        url, props = jdbc.embedded_derby_url("staffscope"), dict(jdbc.DERBY_PROPERTIES)
    mart = performance_mart(spark, tables_dir).select(*EXPORT_COLUMNS)
    jdbc.write_table(mart, url, table, props)
    return jdbc.read_table(spark, url, table, "review_id", properties=props).select(*EXPORT_COLUMNS)


EXPORT_COLUMNS = ["review_id", "employee_id", "department_id", "review_week", "review_date", "overall_rating",
                  "performance_percentile", "department_rank", "peers_evaluated", "performance_tier", "z_score"]


# Attrition ---------------------------------------------------------------------------------

def attrition_propensity(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Fit the attrition model (stored in the warehouse), log the held-out ROC area, score everyone."""
    t = Tables(spark, tables_dir)
    features = attrition.employee_features(t.staff_master, t.review_extract, t.assessment_inbox, t.pay_history,
                                           t.job_catalog)
    location = f"{sess.work_dir(spark, 'attrition')}"
    features.write.mode("overwrite").parquet(f"{location}/features")
    features = spark.read.parquet(f"{location}/features")
    model, auc = attrition.fit_attrition(features, f"{location}/model", seed=seed)
    spark.createDataFrame([(float(auc),)], "heldout_roc_auc double").write.mode("overwrite") \
        .parquet(f"{location}/metrics")
    logging.getLogger(__name__).info("attrition model held-out ROC area %.4f", auc)
    return attrition.attrition_propensity(features, model)


def review_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.review_cadence(Tables(spark, tables_dir).review_extract)
