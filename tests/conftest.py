"""Shared fixtures: one local Spark session and the folder of source tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets (and the small
``odd`` set) comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("exposurekit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    )
    session = builder.getOrCreate()
    # The shared folder for checkpoints and staging; set here only because a
    # test session has none of its own.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoint")
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoint")
    session.sparkContext.setLogLevel("ERROR")
    session.scratch = scratch
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scratch_dir(spark) -> str:
    return tempfile.mkdtemp(prefix="case-", dir=spark.scratch)
