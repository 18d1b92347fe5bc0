"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from staffscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="staffscope-tests-")
    session = build_session(
        "local[8]", "staffscope-tests", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                    "spark.sql.warehouse.dir": f"{scratch}/spark-warehouse",
                    "spark.driver.memory": "8g"})
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"
