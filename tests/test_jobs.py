"""Tests for behavior common to all jobs and for the CLI."""

import inspect

import pytest

from brickyield.__main__ import build_parser, main
from brickyield.jobs import catalogue
from brickyield.sources.outputs import OutputFolder
from tests.awkward_market import make_edge_case_tables
from tests.support import collect_sorted_rows, run_selected_jobs, write_tables

# The forest model guarantees a prediction for every unit; the others need extra input files.
JOBS_REQUIRING_ROWS = (
    "price_forest_model",
    *(
        "import_csv_files",
        "cash_flow_from_purchase_files",
        "resolve_point_files",
        "score_targets",
    ),
)
# Jobs that return one row per field, fold, coefficient or budget, regardless of the input data.
FIXED_ROW_COUNTS = {
    "address_audit": 3,
    "approx_distinct_locations": 3,
    "budget_frontier": 6,
    "feature_contributions": 13,
    "fitted_feature_contributions": 13,
    "fit_chosen_models": 16,
    "input_quality_report": 16,
    "lasso_alpha_search": 5,
    "lasso_cross_validate": 10,
    "ols_fit": 15,
    "piecewise_price_curve": 9,
    "price_model": 4,
    "publish_models": 15,
    "selection_summary": 1,
    "stream_price_model": 4,
    "time_to_sell_model": 11,
    "validate_saved_models": 2,
}


@pytest.fixture(scope="module")
def empty_market(tmp_path_factory):
    saved_models = make_edge_case_tables()["saved_models"]
    return write_tables(tmp_path_factory.mktemp("empty"), saved_models=saved_models)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_market):
    return run_selected_jobs(request, spark, empty_market)


@pytest.mark.parametrize(
    "name", [name for name in catalogue() if name not in JOBS_REQUIRING_ROWS]
)
def test_job_handles_empty_tables(empty_runs, name):
    assert empty_runs[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)


def test_forest_model_raises_on_empty_training_set(spark, empty_market):
    with pytest.raises(ValueError, match="no labelled rows"):
        catalogue()["price_forest_model"](spark, empty_market)


def test_every_job_has_docstring_and_appears_in_cli_help():
    assert all(inspect.getdoc(job) for job in catalogue().values())
    assert all(name in build_parser().format_help() for name in catalogue())


def test_cli_passes_options_and_publishes_result(spark, small_market, tmp_path, capsys):
    options = ["--inputs", small_market, "--output-dir", str(tmp_path), "--show", "1"]
    main(["cap_columns", *options, "--time-caps", '{"rooms": 0}'])
    result = OutputFolder(spark, str(tmp_path)).read("result")
    assert set(collect_sorted_rows(result.filter("cap_set = 'time'"), "rooms")) == {
        (0,)
    }
    assert "cap_set" in capsys.readouterr().out
