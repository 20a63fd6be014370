"""Shared fixtures: one local Spark session and the bundled test tables."""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

# Collected timestamps come back as naive local times; pin local time to UTC.
os.environ["TZ"] = "UTC"
time.tzset()

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from citygauge.session import build_session
    scratch = tempfile.mkdtemp(prefix="citygauge-tests-")
    session = build_session("local[4]", 4, extra={"spark.checkpoint.dir": scratch})
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "rdd"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="citygauge-case-")
