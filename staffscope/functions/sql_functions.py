"""Scoring functions callable from Spark SQL.

``calculate_t_score(raw, mean, std)`` is the unrounded T-score with no guard
for a zero deviation; ``categorize_psycap(composite)`` is the stricter PsyCap
category (High from 5.0, Medium from 4.0, else Low, NULL included).  Both are
SQL functions, so they are inlined into the query plan like any expression.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from staffscope.functions.scoring import PSYCAP_DB_BANDS

T_SCORE_SQL = ("CREATE OR REPLACE TEMPORARY FUNCTION calculate_t_score(raw_score DOUBLE, mean DOUBLE, std DOUBLE) "
               "RETURNS DOUBLE RETURN ((raw_score - mean) / std) * 10 + 50")

PSYCAP_CATEGORY_SQL = ("CREATE OR REPLACE TEMPORARY FUNCTION categorize_psycap(composite DOUBLE) RETURNS STRING "
                       f"RETURN CASE WHEN composite >= {PSYCAP_DB_BANDS[1]} THEN 'High' "
                       f"WHEN composite >= {PSYCAP_DB_BANDS[0]} THEN 'Medium' ELSE 'Low' END")


def register_sql_functions(spark: SparkSession) -> None:
    spark.sql(T_SCORE_SQL)
    spark.sql(PSYCAP_CATEGORY_SQL)
