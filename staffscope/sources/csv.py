"""Delimited files: typed reads, untyped text landing and line counts.

Typed reads use Spark's CSV reader with an explicit schema (no inference pass).
Text landing keeps every field as text: quoted delimiters and doubled quotes come
back as the original characters, every field is trimmed of spaces, tabs, CR and LF,
and an empty field is the empty string.  Blank lines are skipped.
"""

from __future__ import annotations

import csv as csv_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.sources.records import parsed_records, stored_lines

WHITESPACE = " \t\r\n"
NULL_MARKER = "\u0000"
# Texts that exports write for a missing value: the empty field and the tokens that pandas reads as missing.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
               "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


class MissingColumnsError(ValueError):
    pass


class EmptyInputError(ValueError):
    pass


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a file, or of the first data file in a folder.

    Read through the Hadoop FileSystem of the path (local, HDFS or object
    store alike) without starting a Spark job.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    if fs.getFileStatus(target).isDirectory():
        names = sorted(
            (st.getPath() for st in fs.listStatus(target)
             if st.isFile() and not st.getPath().getName().startswith(("_", "."))),
            key=lambda p: p.getName())
        if not names:
            raise EmptyInputError(f"no files in {path}")
        target = names[0]
    stream = fs.open(target)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    if line is None:
        raise EmptyInputError(f"{path} is empty")
    return line.lstrip("\ufeff")


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a folder, or of the file itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(target)
    return [f.getPath().getName() for f in found if f.isFile() and not f.getPath().getName().startswith(("_", "."))]


def header_columns(spark: SparkSession, path: str, delimiter: str = ",") -> list[str]:
    """Column names from the header line, honouring quotes."""
    return next(csv_module.reader([first_line(spark, path)], delimiter=delimiter, quotechar='"'))


def read_typed_csv(spark: SparkSession, path: str, declared: list[tuple[str, str]], delimiter: str = ",",
                   required: list[str] = (), optional: list[str] = (), multi_line: bool = False,
                   null_tokens: tuple[str, ...] = (), null_texts: bool = True) -> DataFrame:
    """Read a headed file, or a folder of them, with the declared types of the columns it has.

    Raises ``MissingColumnsError`` when a required column is absent.  Optional
    columns that are absent come back as NULLs of their declared type.
    ``multi_line`` allows line breaks within quotes, at the price of an extra pass over the lines.
    A field that equals one of ``null_tokens``, quoted or not, is NULL; without
    ``null_texts``, text columns keep them.
    """
    present = header_columns(spark, path, delimiter)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")
    types = {} if null_tokens or multi_line else dict(declared)  # tokens are told from values before types apply
    schema = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in present)
    # An unquoted empty field is NULL and a quoted one ("") empty text: the
    # NULL marker is a character that never occurs in the files.
    if multi_line:
        df = parsed_records(stored_lines(spark, path), present, delimiter, "FAILFAST")
    else:
        df = (spark.read.schema(schema).option("header", True).option("sep", delimiter).option("escape", '"')
              .option("nullValue", NULL_MARKER).option("mode", "FAILFAST").option("enforceSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    if null_tokens or multi_line:
        df = df.select(*[(F.when(~F.col(name).isin(*null_tokens), F.col(name)) if null_tokens and (null_texts or kind != "string") else F.col(name)).cast(kind).alias(name)
                         for name, kind in declared if name in present])
    for name, kind in declared:
        if name not in present and name in optional:
            df = df.withColumn(name, F.lit(None).cast(kind))
    return df.select(*[c for c, _ in declared if c in df.columns])


def land_text(spark: SparkSession, path: str, delimiter: str = ",", multi_line: bool = False, misfit_column: str | None = None) -> DataFrame:
    """Untyped, trimmed text rows of a headed delimited file (or folder of files).

    ``multi_line`` allows line breaks within quotes, at the price of one task per file.
    A row with too few fields is filled up with empty text; of one with too many, the
    rest has no column.  ``misfit_column`` names an extra column that holds the whole
    line of such rows, and null for all others.
    """
    columns = header_columns(spark, path, delimiter)
    names = [f"_c{i}" for i in range(len(columns))]
    rows = (spark.read.schema(", ".join(f"{c} string" for c in [*names, "_line"]))
            .option("header", True).option("sep", delimiter).option("escape", '"').option("multiLine", multi_line)
            .option("columnNameOfCorruptRecord", "_line").csv(path))
    # Spark tells a row's width only while all of its fields are read, so the filter names them all.
    blank = F.btrim(F.concat_ws("", *names), F.lit(WHITESPACE)) == ""
    if len(columns) > 1:
        blank &= F.btrim("_line", F.lit(WHITESPACE)) == ""
    extra = [F.col("_line").alias(misfit_column)] if misfit_column else []
    return rows.where(~F.coalesce(blank, F.lit(False))).select(
        *[F.coalesce(F.btrim(c, F.lit(WHITESPACE)), F.lit("")).alias(name) for c, name in zip(names, columns, strict=True)], *extra)


def count_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Per file: non-empty lines less the header; no field parsing.

    A line holding only spaces or tabs counts; an empty line (also a lone CR
    before LF) does not.  An empty file and one of empty lines have 0.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), (F.col("value") != "").cast("int").alias("filled"))
    # Files without any line are known by name only.
    names = spark.createDataFrame([(name, 0) for name in data_files(spark, path)], "file_name string, filled int")
    return lines.union(names).groupBy("file_name").agg(F.greatest(F.sum("filled") - 1, F.lit(0)).alias("data_lines"))
