"""Session construction and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution for skewed
# department-weeks, and Arrow for callers that convert results to pandas.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "staffscope",
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Spark's own number of shuffle partitions holds unless one is given.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def compilable_methods(spark: SparkSession) -> Iterator[None]:
    """For jobs with many expressions for each row.

    The JVM never compiles a method of more than 8000 bytes, and interprets it for every row.
    Within the block, Spark splits generated methods that are larger.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage that every executor can
    reach.  It is only set here when the session has none (a local test run),
    in which case a fresh folder under the system temp area is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="staffscope-ckpt-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Some deployments refuse to change core settings at run time; the
            # SparkContext's checkpoint folder below is what the jobs rely on.
            pass
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"



def warehouse_dir(spark: SparkSession) -> str:
    """Root of the tables the jobs publish.

    ``staffscope.warehouse.dir`` names it explicitly; otherwise it lives in the
    shared checkpoint folder so every executor can read what a job wrote.
    """
    explicit = spark.conf.get("staffscope.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_root(spark)}/warehouse"
