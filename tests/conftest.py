"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd``; it has no default.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panel-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("panel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/shared")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
