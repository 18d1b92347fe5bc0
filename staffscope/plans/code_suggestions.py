"""Employees that unknown employee codes may have meant."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _plain(code: Column) -> Column:
    return F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)


def _shortened(text: Column) -> Column:
    """The text and all that is left of it without one of its characters.

    Two texts one edit apart always share one of these.
    """
    cut = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, cut).otherwise(F.array().cast("array<string>"))))


def employee_code_suggestions(inbox: DataFrame, staff_master: DataFrame) -> DataFrame:
    """Every unknown code of the inbox with the staff codes nearest to it.

    Codes are compared without outer blanks and in capitals.  Staff codes that are then
    equal are suggested, or else those one inserted, deleted or replaced character
    away; all ties count.  A code without any has one row with null suggestion.
    """
    codes = inbox.where("employee_code is not null").groupBy("employee_code").agg(F.count("*").alias("inbox_rows"))
    staff = staff_master.where("employee_code is not null").select(F.col("employee_code").alias("suggested_code")).distinct()
    unknown = codes.join(staff, F.col("employee_code") == F.col("suggested_code"), "left_anti").withColumn("code", _plain(F.col("employee_code")))
    known = staff.withColumn("known", _plain(F.col("suggested_code")))
    longest = known.agg(F.max(F.length("known"))).first()[0] or 0
    equal = unknown.join(known, F.col("code") == F.col("known")).select("employee_code", "suggested_code", F.lit(0).alias("edits"))
    # Longer codes are more than one edit away from all others.
    other = unknown.where(F.length("code") <= longest + 1).join(equal.select("employee_code").distinct(), "employee_code", "left_anti")
    near = (other.select("employee_code", "code", F.explode(_shortened(F.col("code"))).alias("shortened"))
            .join(known.select("suggested_code", "known", F.explode(_shortened(F.col("known"))).alias("shortened")), "shortened")
            .where(F.levenshtein("code", "known") == 1).select("employee_code", "suggested_code", F.lit(1).alias("edits")).distinct())
    return unknown.join(equal.union(near), "employee_code", "left").select("employee_code", "suggested_code", "edits", "inbox_rows")


_SQL_PLAIN = "translate(trim({0}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

# Compares every unknown code with every staff code.
CODE_SUGGESTIONS_SQL = f"""
WITH unknown AS (
    SELECT employee_code, count(*) AS inbox_rows FROM assessment_inbox
    WHERE employee_code IS NOT NULL AND employee_code NOT IN (SELECT employee_code FROM staff_master) GROUP BY 1
), pairs AS (
    SELECT u.employee_code, s.employee_code AS suggested_code, levenshtein({_SQL_PLAIN.format('u.employee_code')}, {_SQL_PLAIN.format('s.employee_code')}) AS edits
    FROM unknown u, (SELECT DISTINCT employee_code FROM staff_master) s
), best AS (SELECT * FROM pairs WHERE edits <= 1 QUALIFY edits = min(edits) OVER (PARTITION BY employee_code))
SELECT employee_code, suggested_code, CAST(edits AS INTEGER) AS edits, inbox_rows FROM unknown LEFT JOIN best USING (employee_code)
"""
