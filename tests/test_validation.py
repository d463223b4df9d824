"""Tests for fold assignment, held-out errors and residuals against locally refitted models."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from brickyield.models.folds import Folds, with_contiguous_folds, with_folds
from brickyield.models.linear import LinearModel
from brickyield.models.validation import FeatureValidation
from brickyield.plans import evaluation
from brickyield.plans.market_data import MarketData
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.tables import MissingColumnsError
from tests import brute_force
from tests.awkward_market import SUPPLIED_MODELS
from tests.brute_force import (
    FEATURES,
    KEY_COLUMNS,
    LABELS,
    load_model_inputs,
    apply_time_caps,
    load_training_set,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    rows_read,
    run_reference_query,
    write_tables,
)

GROUP_MEAN_SOURCE_COLUMNS = {
    "group_rooms": "rooms",
    "group_garages": "garages",
    "group_area": "useful_area",
    "group_value": "value",
    "group_days": "time_on_market",
}


@pytest.mark.parametrize(
    ("rows", "sizes"), [(10, [3, 3, 2, 2]), (8, [2, 2, 2, 2]), (2, [1, 1])]
)
def test_remainder_rows_are_assigned_to_first_folds(cluster_like, rows, sizes):
    folds_df = with_contiguous_folds(cluster_like.range(rows), ["id"], 4)
    assert [fold for _, fold in collect_sorted_rows(folds_df)] == list(
        np.repeat(range(len(sizes)), sizes)
    )


def test_shuffled_folds_depend_on_seed_not_partitioning_or_order(cluster_like):
    ids_df = cluster_like.range(1000)
    fold_spec = Folds.shuffled(["id"])
    reseeded_spec = Folds.shuffled(["id"], seed=1)
    folds = collect_sorted_rows(with_folds(ids_df, fold_spec))
    assert (
        collect_sorted_rows(
            with_folds(ids_df.repartition(3).orderBy(desc("id")), fold_spec)
        )
        == folds
    )
    assert collect_sorted_rows(with_folds(ids_df, reseeded_spec)) != folds


def test_assign_folds(spark, market):
    folds = evaluation.assign_folds(spark, market).orderBy("unit_id").toPandas()
    for column, num_folds in (("contiguous_fold", 5), ("shuffled_fold", 4)):
        assert list(np.bincount(folds[column])) == list(
            map(len, np.array_split(folds.index, num_folds))
        )
    assert folds.contiguous_fold.is_monotonic_increasing
    assert abs(folds.contiguous_fold.corr(folds.shuffled_fold)) < 0.1


def recompute_group_means(train, rows):
    """Left-join neighborhood group means, computed from the training set only, onto `rows`."""
    train = train.dropna(subset="neighborhood")
    is_large = train.groupby("neighborhood").sold.transform("count") > 50
    groups = train.groupby(train.neighborhood.where(is_large, "outros"))
    means = train[["neighborhood"]].assign(
        **{
            feature: groups[column].transform("mean")
            for feature, column in GROUP_MEAN_SOURCE_COLUMNS.items()
        }
    )
    return rows.merge(means.drop_duplicates("neighborhood"), "left")


@pytest.mark.parametrize("model", ["price", "time"])
def test_feature_validation_fits_on_training_folds_only(
    cluster_like, market, tmp_path, model
):
    job = getattr(evaluation, f"validate_{model}_features")
    result_pdf = job(cluster_like, market, str(tmp_path)).toPandas()
    listings = run_reference_query(market, "matched_listings")
    rows = brute_force.apply_caps(listings, rooms=5, garages=5, useful_area=400).merge(
        result_pdf.drop(columns="sold", errors="ignore"), on=KEY_COLUMNS, validate="1:1"
    )
    assert (
        len(rows) == len(listings) == len(result_pdf)
        and np.ptp(np.bincount(rows.fold)) <= 1
    )

    def compute_relative_error(test, predicted):
        signed = (test.actual - predicted) / test.actual.abs().replace(0, np.nan)
        one_sided = [(-signed).clip(lower=0), signed.clip(lower=0)]
        by_status = np.select([test.sold == 1, test.sold == 0], one_sided, signed)
        return signed.abs() if model == "price" else by_status

    features = FEATURES[model]
    label = LABELS[model]
    fits = []
    for fold in range(4):
        train_folds = rows[rows.fold != fold]
        train = recompute_group_means(train_folds, train_folds).dropna(
            subset=[*features, label]
        )
        test = recompute_group_means(train_folds, rows[rows.fold == fold])
        fits.append(
            brute_force.fit_least_squares(train[features].to_numpy(float), train[label])
        )
        predicted, first_fit_predicted = (
            brute_force.predict(fits[i], test[features]) for i in (fold, 0)
        )
        np.testing.assert_array_equal(test.actual, test[label])
        np.testing.assert_allclose(test.predicted, predicted, rtol=1e-6)
        np.testing.assert_allclose(
            test.error, compute_relative_error(test, predicted), atol=1e-6
        )
        np.testing.assert_allclose(
            test.first_fit_error,
            compute_relative_error(test, first_fit_predicted),
            atol=1e-6,
        )

    fold_errors_df = (
        OutputFolder(cluster_like, str(tmp_path)).read("fold_errors").orderBy("fold")
    )
    np.testing.assert_allclose(
        fold_errors_df.toPandas().mean_error, rows.groupby("fold").error.mean()
    )


def test_supplied_model_is_validated_without_refitting(spark, small_market):
    validation = FeatureValidation.prepare(
        MarketData(spark, small_market).located_listings, []
    )
    errors = validation.errors_of(
        LinearModel(5.0, {"garages": 2.0}), "value"
    ).toPandas()
    np.testing.assert_array_equal(errors.predicted, 5 + 2 * errors.garages)
    np.testing.assert_allclose(errors.error, abs(1 - errors.predicted / errors.value))


def test_saved_model_fold_errors(spark, awkward_market, tmp_path):
    result_pdf = evaluation.saved_model_fold_errors(
        spark, awkward_market, str(tmp_path)
    ).toPandas()
    listings = run_reference_query(awkward_market, "matched_listings").drop(
        columns="sold"
    )
    listings = brute_force.apply_caps(listings, rooms=5, garages=5, useful_area=400)
    assert (
        len(result_pdf) == 2 * len(listings)
        and result_pdf.groupby(KEY_COLUMNS).fold.nunique().max() == 1
    )
    for (model, fold), test in result_pdf.merge(listings, on=KEY_COLUMNS).groupby(
        ["model_name", "fold"]
    ):
        train_folds = result_pdf.query(
            f"model_name == '{model}' and fold != {fold}"
        ).merge(listings, on=KEY_COLUMNS)
        test, weights = (
            recompute_group_means(train_folds, test).assign(intercept=1),
            SUPPLIED_MODELS[model],
        )
        np.testing.assert_allclose(
            test.predicted, sum(test[feature] * w for feature, w in weights.items())
        )
        np.testing.assert_array_equal(test.actual, test[LABELS[model]])
        np.testing.assert_allclose(test.fold_error, test.error.mean())
    assert OutputFolder(spark, str(tmp_path)).read("fold_errors").count() == 8


def write_single_building_tables(directory, listings, **models):
    coordinates = {"latitude": 1.0, "longitude": 2.0}
    return write_tables(
        directory,
        listings=[{**coordinates, **listing} for listing in listings],
        # Synthetic test address.
        addresses=[
            {"place_id": 1, **coordinates, "address": "R, 1 - Centro, C - X, 1, P"}
        ],
        saved_models=[
            {"model_name": name, "feature": feature, "coefficient": coefficient}
            for name, weights in models.items()
            for feature, coefficient in weights.items()
        ],
    )


def test_second_saved_model_does_not_rescan_listings(spark, tmp_path):
    listings = [{"unit_id": unit_id, "value": 1.0} for unit_id in range(2_000)]
    read_counts = []
    for names in (["time"], ["price", "time"]):
        inputs = write_single_building_tables(
            tmp_path / names[0], listings, **dict.fromkeys(names, {"rooms": 1.0})
        )
        with rows_read(spark, read_counts):
            actual = evaluation.saved_model_fold_errors(spark, inputs).collect()
        assert len(actual) == len(names) * len(listings)
    assert read_counts[1] - read_counts[0] < 100


def test_saved_models_are_scored_independently_with_nulls_and_duplicates(
    spark, tmp_path
):
    unpriced = {"unit_id": 1, "rooms": 2, "time_on_market": 10.0, "sold": 1}
    listings = [
        unpriced,
        unpriced,
        {"unit_id": 2, "value": 8.0},
        {"unit_id": 3, "latitude": None},
    ]
    models = {"price": {"value": 0.5}, "time": {"rooms": 10.0}}
    result_df = evaluation.saved_model_fold_errors(
        spark, write_single_building_tables(tmp_path, listings, **models)
    )
    assert collect_sorted_rows(
        result_df, "model_name", "unit_id", "actual", "predicted", "error"
    ) == [
        *[("price", 1, None, None, None)] * 2,
        ("price", 2, 8.0, 4.0, 0.5),
        *[("time", 1, 10.0, 20.0, 1.0)] * 2,
        ("time", 2, None, 50.0, None),
    ]
    empty_inputs = write_single_building_tables(tmp_path / "empty", [], **models)
    assert evaluation.saved_model_fold_errors(spark, empty_inputs).isEmpty()


def test_saved_model_cannot_use_other_model_prediction_as_feature(spark, tmp_path):
    inputs = write_single_building_tables(
        tmp_path, [], price={"rooms": 1.0}, time={"predicted": 1.0}
    )
    with pytest.raises(MissingColumnsError, match="lacks predicted"):
        evaluation.saved_model_fold_errors(spark, inputs)


def test_lasso_cross_validate(cluster_like, market):
    expected = []
    for model in ("price", "time"):
        x, y = load_training_set(market, model)
        for fold, error in enumerate(brute_force.held_out_errors(x, y)):
            denominator = np.maximum(abs(np.array_split(y, 5)[fold]), 2.0**-52)
            scores = (
                abs(error).mean(),
                (error**2).mean(),
                (abs(error) / denominator).mean(),
            )
            expected.append((model, fold, len(error), *scores))
    result_df = evaluation.lasso_cross_validate(cluster_like, market)
    assert_same_rows(result_df, pd.DataFrame(expected, columns=result_df.columns), 1e-7)


def test_lasso_alpha_search(spark, market, tmp_path):
    x, y = load_training_set(market, "time")
    expected = []
    for alpha in (0.1, 1.0, 10.0, 100.0, 1000.0):
        errors = brute_force.held_out_errors(x, y, alpha)
        mae, mse = np.mean(
            [(abs(error).mean(), (error**2).mean()) for error in errors], axis=0
        )
        expected.append(
            (alpha, mae, mse, np.count_nonzero(brute_force.fit_lasso(x, y, alpha)[1:]))
        )
    result_df = evaluation.lasso_alpha_search(spark, market, str(tmp_path))
    assert_same_rows(result_df, pd.DataFrame(expected, columns=result_df.columns), 1e-7)
    best = OutputFolder(spark, str(tmp_path)).read("best_alpha").first()
    assert best.alpha == min(expected, key=lambda trial: trial[2])[0]


def test_time_model_residuals(spark, market, tmp_path):
    rows = apply_time_caps(load_model_inputs(market, "listings")).query(
        "sold in (0, 1)"
    )
    coefficients = brute_force.fit_lasso(*load_training_set(market, "time"))
    predicted = brute_force.predict(coefficients, rows[FEATURES["time"]])
    is_penalized = (rows.sold == 1) | (rows.time_on_market > predicted)
    error = rows.time_on_market - predicted
    expected = rows[[*KEY_COLUMNS, "sold", "time_on_market"]].assign(
        predicted_days=predicted,
        error=error.where(is_penalized, 0),
        error_rate=(error / rows.time_on_market.replace(0, np.nan)).where(
            is_penalized, 0
        ),
    )
    assert_same_rows(
        evaluation.time_model_residuals(spark, market, str(tmp_path)), expected, 1e-7
    )
    unsold_df = OutputFolder(spark, str(tmp_path)).read("unsold_residuals")
    assert_same_rows(unsold_df, expected[expected.sold == 0], 1e-7)


def test_price_error_by_neighborhood(cluster_like, market):
    rows = load_model_inputs(market, "listings").query("value.notna() and value != 0")
    coefficients = brute_force.fit_lasso(*load_training_set(market, "price"))
    rows = rows.assign(
        predicted=brute_force.predict(coefficients, rows[FEATURES["price"]])
    )
    expected = (
        rows.assign(error=abs(1 - rows.predicted / rows.value))
        .groupby("neighborhood_group", as_index=False)
        .agg(
            listings=("error", "size"),
            mean_value=("value", "mean"),
            mean_predicted=("predicted", "mean"),
            mape=("error", "mean"),
            median_error=("error", "median"),
        )
    )
    assert_same_rows(
        evaluation.price_error_by_neighborhood(cluster_like, market), expected, 1e-7
    )


def test_feature_error_by_fold_aggregates_row_errors(spark, small_market):
    summary_df = evaluation.feature_error_by_fold(spark, small_market)
    for model in ("price", "time"):
        rows = getattr(evaluation, f"validate_{model}_features")(
            spark, small_market
        ).toPandas()
        expected = (
            rows.groupby("fold")
            .error.agg(scored="count", mean_error="mean")
            .reset_index()
        )
        assert_same_rows(
            summary_df.where(col("model_name") == model).drop("model_name"), expected
        )


def test_fitted_feature_contributions(spark, small_market):
    listings = load_model_inputs(small_market, "listings")
    expected = []
    for model, rows in [
        ("price", listings),
        ("time", apply_time_caps(listings.query("sold == 1"))),
    ]:
        means = rows[FEATURES[model]].mean()
        contributions = abs(
            means * brute_force.fit_lasso(*load_training_set(small_market, model))[1:]
        )
        expected += [
            (model, *row)
            for row in zip(
                means.index, means, contributions, contributions / contributions.sum()
            )
        ]
    result_df = evaluation.fitted_feature_contributions(spark, small_market)
    assert_same_rows(result_df, pd.DataFrame(expected, columns=result_df.columns), 1e-7)
