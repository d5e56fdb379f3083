"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
HERE = os.path.dirname(os.path.abspath(__file__))
# Spark's Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
if HERE not in sys.path:
    sys.path.insert(0, HERE)


@pytest.fixture(scope="session")
def spark():
    from salesmart.session import build_session
    checkpoints = tempfile.mkdtemp(prefix="salesmart-test-")
    session = build_session(
        "local[4]", app_name="salesmart-tests", shuffle_partitions=4,
        **{"spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": checkpoints,
           "spark.sql.warehouse.dir": os.path.join(checkpoints, "spark-warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def scratch(spark):
    """A fresh folder under the session's checkpoint folder."""
    from salesmart.session import local_path, scratch_path
    return local_path(scratch_path(spark, "test"))
