"""Sets of Parquet tables that change together.

A table is a set of named parts, such as months or batches, each a folder of files that
is never changed once written.  A version is one small file that lists the parts of all
tables.  Writing new parts changes nothing for readers; renaming the next version's file
into place shows all of them at once.  A job that stops before that step has changed
nothing, and can simply run again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Parts = dict[str, str]
PART = "_part"


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as the session reaches them."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    path, files = hadoop_path(spark, folder)
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder in one step; fails if the target exists."""
    jvm = spark.sparkContext._jvm
    (start, _), (end, _) = hadoop_path(spark, source), hadoop_path(spark, target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(end.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.mkdir(end.getParent(), None, True)
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context.rename(context.makeQualified(start), context.makeQualified(end), options)


class TableStore:
    """The tables under one root folder.  One job at a time may change them."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _latest(self, spark: SparkSession) -> tuple[int, dict[str, Parts]]:
        names = [n for n in file_names(spark, f"{self.root}/_versions") if n.isdigit()]
        if not names:
            return 0, {}
        text = spark.read.text(f"{self.root}/_versions/{names[-1]}", wholetext=True).first()[0]
        return int(names[-1]), json.loads(text)

    def parts(self, spark: SparkSession, table: str) -> Parts:
        return self._latest(spark)[1].get(table, {})

    def read(self, spark: SparkSession, table: str, wanted: Callable[[str], bool] | None = None) -> DataFrame | None:
        """The table, or only its ``wanted`` parts; None where there is none."""
        folders = [f"{self.root}/{folder}" for part, folder in sorted(self.parts(spark, table).items()) if wanted is None or wanted(part)]
        return spark.read.parquet(*folders) if folders else None

    def write(self, df: DataFrame, table: str, part: str = "all") -> Parts:
        """Write a new part, for ``commit`` to show."""
        folder = f"{table}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return {part: folder}

    def write_by(self, df: DataFrame, table: str, column: str) -> Parts:
        """Write a new part for each value of ``column``, which must be neither null nor hold characters that paths escape."""
        folder = f"{table}/{uuid.uuid4().hex}"
        df.withColumn(PART, F.col(column).cast("string")).write.partitionBy(PART).parquet(f"{self.root}/{folder}")
        names = [n for n in file_names(df.sparkSession, f"{self.root}/{folder}") if n.startswith(f"{PART}=")]
        return {name.removeprefix(f"{PART}="): f"{folder}/{name}" for name in names}

    def written(self, spark: SparkSession, parts: Parts) -> DataFrame:
        """Parts that may not be shown yet, for the job that wrote them."""
        return spark.read.parquet(*[f"{self.root}/{folder}" for folder in parts.values()])

    def commit(self, spark: SparkSession, changes: dict[str, Parts], replace: bool = False) -> int:
        """Show new parts of several tables at once, in place of parts with the same names.

        With ``replace``, the tables named consist of their new parts alone.  Fails if another
        job has committed meanwhile.  Returns the new version's number.
        """
        number, tables = self._latest(spark)
        tables |= {table: parts if replace else tables.get(table, {}) | parts for table, parts in changes.items()}
        made = f"{self.root}/_versions/.{uuid.uuid4().hex}"
        path, files = hadoop_path(spark, made)
        out = files.create(path)
        out.write(bytearray(json.dumps(tables).encode()))
        out.close()
        rename(spark, made, f"{self.root}/_versions/{number + 1:012d}")
        return number + 1
