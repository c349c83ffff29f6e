"""Shared Spark session and test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; the small ``odd`` copy (nulls, repeats) sits beside them.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from encore.session import recommended_conf


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="encore-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = SparkSession.builder.master("local[*]").appName("encore-tests")
    for k, v in recommended_conf(8).items():
        builder = builder.config(k, v)
    builder = (builder.config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.driver.memory", "8g"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Tests own their session, so they name its checkpoint folder.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(_data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables beside the scale folders")
    return path
