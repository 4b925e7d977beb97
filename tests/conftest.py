"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from comparison import duck_over
from pyspark.sql import SparkSession

from thermolake.session import DEFAULT_CONF


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("thermolake-tests")
    for key, value in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": "8"}.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="thermolake-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(folder):
    return duck_over(folder)
