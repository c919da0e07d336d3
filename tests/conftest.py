"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from riskfeatures.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        master="local[8]",
        app_name="riskfeatures-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="riskfeatures-tests-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{DATA_ROOT}/odd"
