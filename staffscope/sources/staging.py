"""Staging assessment files into the inbox.

Each file is one assessment type.  Its employee-code and date columns (names
are parameters) become columns of the inbox; every other non-empty field goes
into a JSON payload, numeric for the instrument's known keys and text
otherwise.  A file that fails its checks stages nothing and the others go on.

The inbox is a folder with a subfolder for each staged file, named for the file's type
and content and moved into place in one step.  So a file is staged wholly or not at all,
and the subfolder itself tells a file that is delivered again, under whatever name.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions.payload import ASSESSMENT_KEYS, finite_number
from staffscope.operators.upsert import read_if_exists
from staffscope.session import work_dir
from staffscope.sources import table_store
from staffscope.sources.csv import NULL_TOKENS, MissingColumnsError, header_columns, read_typed_csv
from staffscope.sources.records import joint_fingerprint, parsed_records, stored_lines
from staffscope.sources.tables import INPUT_TABLES

INBOX_COLUMNS = ["id", "employee_code", "assessment_type", "assessment_date", "raw_data", "processed", "created_at"]
LINE = "\u0001line"  # no file has a column of this name


def staged_rows(raw: DataFrame, assessment_type: str, code_column: str, date_column: str) -> DataFrame:
    """Inbox rows from a frame of one type's file columns, all text.

    Instead of ids they have a ``position``: the number of their line where that is known, or the order of ``raw``.
    """
    numeric = set(ASSESSMENT_KEYS.get(assessment_type, []))
    names = [c for c in raw.columns if c not in (code_column, date_column, LINE)]
    position = F.col(f"`{LINE}`") if LINE in raw.columns else F.monotonically_increasing_id()
    # Fields are columns of their own first: what is built from them repeats its inputs, which would be computed each time.
    filled = raw.select(F.col(f"`{code_column}`").alias("code"), F.col(f"`{date_column}`").alias("date"), position.alias("position"),
                        *[F.when(F.btrim(f"`{c}`") != "", F.col(f"`{c}`")).alias(f"_{n}") for n, c in enumerate(names)])
    fields = []
    for n, c in enumerate(names):
        text = F.col(f"_{n}")
        if c in numeric:  # text that is no number stays as it is
            text = F.coalesce(finite_number(text).cast("variant"), text.cast("variant"))
        fields.append(text.alias(c))
    # Empty fields are NULL here and are omitted from the payload.
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}) if fields else F.lit("{}")
    return filled.select(
        F.col("code").alias("employee_code"),
        F.lit(assessment_type).alias("assessment_type"),
        F.col("date").try_cast("date").alias("assessment_date"),
        payload.alias("raw_data"),
        F.lit(False).alias("processed"),
        F.current_timestamp().cast("timestamp_ntz").alias("created_at"), "position")


def file_rows(lines: DataFrame, columns: list[str], assessment_type: str, code_column: str, date_column: str) -> DataFrame:
    """Staged rows of one file's ``lines``, before ids are assigned."""
    missing = [c for c in (code_column, date_column) if c not in columns]
    if missing:
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")
    names = [f"_{n}" for n in range(len(columns))]
    rows = parsed_records(lines, names, order="position").select(F.col("number").alias(LINE), *[F.col(n).alias(c) for n, c in zip(names, columns, strict=True)])
    return staged_rows(rows, assessment_type, code_column, date_column)


def read_inbox_export(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """The inbox as its delimited export files hold it, payloads of several lines included."""
    return read_typed_csv(spark, path, INPUT_TABLES["assessment_inbox"], required=INBOX_COLUMNS, multi_line=True,
                          null_tokens=null_tokens)


def append_once(rows: DataFrame, key: str, inbox_path: str) -> DataFrame:
    """Append rows with a ``position`` to the inbox under ``key``, unless it holds that key, and return what it holds there.

    Ids follow the inbox's largest one, in the order of positions.
    """
    spark = rows.sparkSession
    target = f"{inbox_path}/file={key}"
    if not table_store.file_names(spark, target):
        inbox = read_if_exists(spark, inbox_path)
        start = 0 if inbox is None else (inbox.agg(F.max("id")).first()[0] or 0)
        incoming = f"{inbox_path}/_incoming/{uuid.uuid4().hex}"
        rows.withColumn("id", F.lit(start + 1) + F.col("position")).select(*INBOX_COLUMNS).write.parquet(incoming)
        table_store.rename(spark, incoming, target)
    return spark.read.parquet(target)


def take_in_file(spark: SparkSession, inbox_path: str, path: str, assessment_type: str, code_column: str = "employee_code",
                 date_column: str = "assessment_date") -> tuple[int, bool]:
    """Stage one file, or a folder of headed files as one, in the order of their names; the number of rows staged, and whether its content was staged before."""
    columns, ranges = header_columns(spark, path), work_dir(spark, "staged-ranges")
    lines = stored_lines(spark, path, ranges)
    rows = file_rows(lines, columns, assessment_type, code_column, date_column)
    key = hashlib.sha256(json.dumps([assessment_type, code_column, date_column, joint_fingerprint(lines)]).encode()).hexdigest()
    repeated = bool(table_store.file_names(spark, f"{inbox_path}/file={key}"))
    count = 0 if repeated else append_once(rows, key, inbox_path).count()
    folder, files = table_store.hadoop_path(spark, ranges)
    files.delete(folder, True)  # made above
    return count, repeated


def stage_files(spark: SparkSession, inbox_path: str, files: list[tuple[str, str, str]],
                code_column: str = "employee_code", date_column: str = "assessment_date") -> DataFrame:
    """Stage ``files`` [(source name, path, assessment type)] into the inbox at ``inbox_path``.

    Returns one row per file: source, rows_staged and error.
    """
    results = []
    for source, path, assessment_type in files:
        try:
            results.append((source, take_in_file(spark, inbox_path, path, assessment_type, code_column, date_column)[0], None))
        except Exception as err:  # a failed file counts 0 and the others continue
            results.append((source, 0, f"{type(err).__name__}: {err}"))
    return spark.createDataFrame(results, "source string, rows_staged bigint, error string")


def take_in_deliveries(spark: SparkSession, inbox_path: str, files: list[tuple[str, int, str, str]]) -> DataFrame:
    """Stage delivered ``files`` [(source, delivery, path, assessment type)] in order, each content once.

    Returns ``source, delivery, outcome, rows_staged``; the outcome is "repeated" for
    content of that type which the inbox already holds, else "staged".
    """
    results = []
    for source, delivery, path, assessment_type in files:
        rows, repeated = take_in_file(spark, inbox_path, path, assessment_type)
        results.append((source, delivery, "repeated" if repeated else "staged", rows))
    return spark.createDataFrame(results, "source string, delivery int, outcome string, rows_staged bigint")
