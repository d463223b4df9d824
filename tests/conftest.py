"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from brickyield.session import build_session
from tests.awkward_market import make_edge_case_tables
from tests.support import CLUSTER_LIKE_SETTINGS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("tests", local_cores=8, settings=settings)
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark):
    """Disable broadcast joins and partition coalescing to simulate large tables."""
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_market(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_market(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(params=["small_market", "awkward_market"])
def market(request) -> str:
    """Parametrize over the two market datasets that are small enough for brute-force checks."""
    return request.getfixturevalue(request.param)
