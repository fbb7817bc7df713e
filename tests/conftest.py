"""Shared fixtures: one local Spark session, the data folder and a fresh storage root per test."""

from __future__ import annotations

import os
import tempfile

import pytest

from quarry.session import local_session
from quarry.sources.store import ensure_checkpoint_dir


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quarry-tests-")
    session = local_session(
        "quarry-tests",
        # Comparisons fetch whole results, which need more than the default memory.
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"), "spark.driver.memory": "6g"},
    )
    ensure_checkpoint_dir(session, os.path.join(scratch, "store"))
    yield session


@pytest.fixture
def store_root():
    return tempfile.mkdtemp(prefix="quarry-store-")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
