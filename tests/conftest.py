"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="wagewise-tests-")


@pytest.fixture(scope="session")
def spark(scratch_dir: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("wagewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch_dir, "warehouse"))
        .config("spark.wagewise.output.dir", os.path.join(scratch_dir, "output"))
        .config("spark.checkpoint.dir", os.path.join(scratch_dir, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(os.path.join(scratch_dir, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
