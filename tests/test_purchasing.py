"""End-to-end tests for purchase plans, from raw tables to published purchase lists."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from brickyield.plans import evaluation, purchasing, scenarios, scoring
from brickyield.plans.preparation import unscored_targets
from brickyield.session import create_small_df
from brickyield.sources.csv_files import read_csv
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.schemas import SCHEMAS
from tests import brute_force
from tests.brute_force import (
    FEATURES,
    KEY_COLUMNS,
    load_model_inputs,
    apply_time_caps,
    load_training_set,
)
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    run_reference_query,
    write_tables,
)

BUDGET = 30_000_000
PLAN_COLUMNS = [
    "neighborhood_group",
    "predicted_price",
    "predicted_days",
    "cost",
    "profit",
]


def with_predictions(input_dir, targets):
    price_coefs, time_coefs = (
        brute_force.fit_lasso(*load_training_set(input_dir, name)) for name in FEATURES
    )
    price = brute_force.predict(price_coefs, targets[FEATURES["price"]])
    days = brute_force.predict(
        time_coefs, apply_time_caps(targets).assign(value=price)[FEATURES["time"]]
    )
    return targets.assign(predicted_price=price, predicted_days=days)


def assert_best_selection(plan, eligible):
    selected = plan[plan.selected == 1]
    optimum = brute_force.best_total(eligible.cost, eligible.profit_per_day, BUDGET)
    assert set(plan.selected) == {0, 1} and set(selected.index) <= set(eligible.index)
    assert selected.cost.sum() <= BUDGET
    assert selected.profit_per_day.sum() == pytest.approx(optimum, rel=1e-9)


def test_purchase_plan(spark, market, tmp_path):
    result_df = purchasing.purchase_plan(spark, market, str(tmp_path), budget=BUDGET)
    targets = with_predictions(market, load_model_inputs(market, "targets"))
    targets["cost"] = apply_time_caps(targets).value
    targets["profit"] = targets.predicted_price - targets.cost
    expected = targets[KEY_COLUMNS + PLAN_COLUMNS].assign(
        profit_per_day=targets.profit / targets.predicted_days
    )
    assert_same_rows(result_df.drop("selected"), expected, 1e-6)
    plan = result_df.toPandas()
    assert_best_selection(plan, plan.query("cost >= 0 and profit_per_day > 0"))

    version = OutputFolder(spark, str(tmp_path)).latest()
    saved_df = version.read_csv("purchase_list", SCHEMAS["purchases"])
    selected = collect_sorted_rows(
        result_df.where("selected = 1"), "unit_id", "cost", "predicted_days", "profit"
    )
    assert collect_sorted_rows(saved_df.drop("round_id")) == selected
    assert collect_sorted_rows(version.read("summary"), "status", "units") == [
        ("optimal", len(selected))
    ]
    assert [
        version.read(name).count() for name in ("feature_errors", "model_scores")
    ] == [8, 10]
    assert not any(
        version.read(f"{status}_residuals").isEmpty() for status in ("sold", "unsold")
    )
    residuals_df = version.read("sold_residuals").unionByName(
        version.read("unsold_residuals")
    )
    for diagnostics_df, job in [
        (version.read("feature_errors"), evaluation.feature_error_by_fold),
        (version.read("model_scores"), evaluation.lasso_cross_validate),
        (residuals_df, evaluation.time_model_residuals),
    ]:
        assert_same_rows(diagnostics_df, job(spark, market).toArrow(), 1e-6)

    inputs_without_listings = {
        name: f"{market}/{name}.parquet" for name in ("targets", "addresses")
    }
    rescored_df = scoring.score_targets(
        spark, inputs_without_listings, models_dir=str(tmp_path)
    )
    matched_df = rescored_df.where("status != 'unknown_neighborhood'").drop("status")
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        result_df, *matched_df.columns
    )

    unscored_ids = [
        unit_id
        for (unit_id,) in collect_sorted_rows(
            unscored_targets(spark, market), "unit_id"
        )
    ]
    all_target_ids = sorted(
        target["unit_id"] for target in read_rows(market, "targets")
    )
    assert sorted([*set(plan.unit_id), *unscored_ids]) == all_target_ids


def test_purchase_plan_at_asking_cost(cluster_like, market):
    result_df = purchasing.purchase_plan_asking_cost(
        cluster_like, market, budget=BUDGET
    )
    targets = run_reference_query(market, "target_features_with_fallback").sort_values(
        KEY_COLUMNS
    )
    targets = with_predictions(market, targets.drop_duplicates("unit_id"))
    targets = targets.assign(
        cost=targets.value, profit=targets.predicted_price - targets.value
    )
    profit_per_day = (targets.profit / targets.predicted_days).where(
        targets.predicted_days > 0
    )
    expected = targets[["unit_id", *PLAN_COLUMNS]].assign(profit_per_day=profit_per_day)
    assert_same_rows(result_df.drop("selected"), expected, 1e-6)
    plan = result_df.toPandas()
    assert_best_selection(plan, plan.query("cost > 0 and profit_per_day > 0"))


def test_plan_by_neighborhood(spark, small_market, tmp_path):
    result_df = purchasing.plan_by_neighborhood(spark, small_market, str(tmp_path))
    selected = (
        OutputFolder(spark, str(tmp_path)).read("plan").where("selected = 1").toPandas()
    )
    expected = selected.groupby("neighborhood_group", as_index=False).agg(
        units=("cost", "size"),
        spend=("cost", "sum"),
        profit=("profit", "sum"),
        profit_per_day=("profit_per_day", "sum"),
    )
    assert_same_rows(
        result_df, expected.assign(spend_share=expected.spend / selected.cost.sum())
    )


def test_plan_sell_through(spark, small_market, tmp_path):
    result_df = purchasing.plan_sell_through(spark, small_market, str(tmp_path))
    selected = (
        OutputFolder(spark, str(tmp_path)).read("plan").where("selected = 1").toPandas()
    )
    binned = selected.assign(week_bin=(selected.predicted_days // 7 * 7).astype(int))
    expected = binned.groupby("week_bin", as_index=False).agg(
        expected_sales=("profit", "size"), profit=("profit", "sum")
    )
    assert_same_rows(
        result_df, expected.assign(cumulative_profit=np.cumsum(expected.profit))
    )


def test_plan_appraisal_check(spark, small_market, tmp_path):
    result_df = purchasing.plan_appraisal_check(spark, small_market, str(tmp_path))
    selected = (
        OutputFolder(spark, str(tmp_path)).read("plan").where("selected = 1").toPandas()
    )
    expected = selected.merge(
        pd.DataFrame(read_rows(small_market, "appraisals")), "left"
    )
    expected["appraised_profit"] = expected.point_estimate - expected.cost
    assert_same_rows(result_df, expected[result_df.columns])


def test_scoring_reports_reason_for_unscored_targets(spark, awkward_market, tmp_path):
    scored_df = scoring.score_with_published_models(
        spark, awkward_market, str(tmp_path)
    )
    matched = with_predictions(
        awkward_market, load_model_inputs(awkward_market, "targets")
    )
    matched["status"] = np.where(
        matched.predicted_days.isna(), "missing_feature", "scored"
    )
    expected = run_reference_query(awkward_market, "matched_targets")[
        KEY_COLUMNS
    ].merge(matched[scored_df.columns], "left")
    expected = expected.fillna({"status": "unknown_neighborhood"})
    assert expected.status.nunique() == 3
    assert_same_rows(
        OutputFolder(spark, str(tmp_path)).read("scored_targets"), expected, 1e-6
    )


def test_scoring_raises_on_missing_or_incomplete_models(spark, small_market, tmp_path):
    def score():
        scoring.score_targets(spark, small_market, models_dir=str(tmp_path))

    with pytest.raises(FileNotFoundError, match="No run has finished"):
        score()
    with OutputFolder(spark, str(tmp_path)).publish():
        pass
    with pytest.raises(
        FileNotFoundError, match="lacks coefficients.parquet, models.json"
    ):
        score()


def test_plan_backtest_matches_plan_on_point_in_time_data(
    spark, awkward_market, tmp_path
):
    history = {
        row["unit_id"]: row for row in read_rows(awkward_market, "listing_history")
    }
    past_listings, future_listings = [], []
    for listing in read_rows(awkward_market, "listings"):
        if advertised_on := history.get(listing["unit_id"], {}).get("advertised_on"):
            age_days = (date(2023, 7, 1) - advertised_on).days
            if age_days > 0 and (listing["time_on_market"] or 0) > age_days:
                listing |= {"time_on_market": age_days, "sold": 0}
            (past_listings if age_days > 0 else future_listings).append(
                listing | history[listing["unit_id"]]
            )
    snapshot_inputs = write_tables(
        tmp_path,
        listings=past_listings,
        targets=future_listings,
        addresses=read_rows(awkward_market, "addresses"),
    )
    expected = purchasing.purchase_plan_asking_cost(
        spark, snapshot_inputs, budget=BUDGET
    ).toPandas()
    expected = expected.merge(pd.DataFrame(future_listings))
    expected["actual_profit"] = (expected.price_paid - expected.cost).where(
        expected.sold == 1
    )
    days = expected.time_on_market
    expected["actual_profit_per_day"] = expected.actual_profit / days.where(days > 0)

    result_df = scenarios.plan_backtest(
        spark, awkward_market, str(tmp_path / "out"), budget=BUDGET
    )
    assert_same_rows(result_df, expected[result_df.columns], 1e-6)
    selected = expected[expected.selected == 1]
    has_outcome = selected.actual_profit_per_day.notna()
    totals = selected[has_outcome][["profit_per_day", "actual_profit_per_day"]].sum()
    expected_outcome = (
        has_outcome.sum(),
        (~has_outcome).sum(),
        *totals,
        selected[~has_outcome].cost.sum(),
    )
    outcome_df = OutputFolder(spark, str(tmp_path / "out")).read("outcome")
    assert collect_sorted_rows(outcome_df) == [pytest.approx(expected_outcome)]


def test_plan_with_renovation(spark, market, tmp_path):
    rates = {
        rate["from_quality"]: rate for rate in read_rows(market, "renovation_rates")
    }
    areas = {
        row["unit_id"]: row["useful_area"] or 0 for row in read_rows(market, "targets")
    }
    targets = run_reference_query(market, "target_features_with_fallback")
    units = targets.sort_values(KEY_COLUMNS).drop_duplicates("unit_id")
    versions = []
    for unit in units.assign(upgrades=0, work_cost=0.0, work_days=0.0).to_dict(
        "records"
    ):
        versions.append(dict(unit))
        while areas[unit["unit_id"]] > 0 and (
            rate := rates.get(unit["interior_quality"])
        ):
            unit["work_cost"] += rate["cost_per_m2"] * areas[unit["unit_id"]]
            unit["work_days"] += rate["work_days"]
            unit |= {name: unit[name] + 1 for name in ("upgrades", "interior_quality")}
            versions.append(dict(unit))
    options = pd.DataFrame(versions)
    price_features = [*FEATURES["price"], "interior_quality"]
    listings = load_model_inputs(market, "listings").dropna(
        subset=[*price_features, "value"]
    )
    price_coefs = brute_force.fit_lasso(
        listings[price_features].to_numpy(float), listings.value.to_numpy()
    )
    price = brute_force.predict(price_coefs, options[price_features])
    time_inputs = apply_time_caps(options).assign(value=price)[FEATURES["time"]]
    days = brute_force.predict(
        brute_force.fit_lasso(*load_training_set(market, "time")), time_inputs
    )
    options = options.assign(
        grade=options.interior_quality, predicted_price=price, predicted_days=days
    )
    options = options.assign(
        cost=options.value + options.work_cost,
        profit=price - options.value - options.work_cost,
    )
    duration = days + options.work_days
    options["profit_per_day"] = options.profit / duration.where(
        (days > 0) & (duration > 0)
    )

    result_df = scenarios.plan_with_renovation(
        spark, market, str(tmp_path), budget=BUDGET
    )
    assert_same_rows(result_df.drop("selected"), options[result_df.columns[:-1]], 1e-6)
    plan = result_df.toPandas()
    selected = plan[plan.selected == 1]
    eligible = plan.query("cost > 0 and profit_per_day > 0")
    gains = eligible.profit_per_day
    optimum = brute_force.best_total(eligible.cost, gains, BUDGET, eligible.unit_id)
    assert selected.unit_id.is_unique and selected.cost.sum() <= BUDGET
    assert selected.profit_per_day.sum() == pytest.approx(optimum, rel=1e-9)
    saved_df = read_csv(
        spark, OutputFolder(spark, str(tmp_path)).finished().path("purchase_list.csv")
    )
    columns = ["unit_id", "grade", "work_cost", "work_days"]
    assert collect_sorted_rows(saved_df, *columns) == collect_sorted_rows(
        result_df.where("selected = 1"), *columns
    )


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([(1, 2.0, 1), (1, 2.0, 1)], "repeat a unit"),
        ([(1, 6.0, 1), (2, 4.01, 1)], "spends more"),
    ],
)
def test_validate_plan_raises_on_duplicate_units_or_exceeded_budget(
    spark, rows, complaint
):
    plan_df = create_small_df(
        spark, [*rows, (9, 99.0, 0)], "unit_id bigint, cost double, selected int"
    )
    with pytest.raises(purchasing.InvalidPlanError, match=complaint):
        purchasing.validate_plan(plan_df, 10)
