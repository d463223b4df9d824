"""Tests that each job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from brickyield.statements import list_sql_jobs
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_reference_query,
    run_selected_jobs,
    session_settings,
)


@pytest.fixture(scope="module")
def medium_runs(request, spark, medium_market):
    return run_selected_jobs(request, spark, medium_market)


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_market):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        return run_selected_jobs(request, spark, awkward_market)


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_query(medium_runs, medium_market, name):
    assert_matches_reference_query(medium_runs[name].result(), medium_market, name)


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_on_skewed_dirty_data_without_broadcasts(
    awkward_runs, awkward_market, name
):
    assert_matches_reference_query(awkward_runs[name].result(), awkward_market, name)
