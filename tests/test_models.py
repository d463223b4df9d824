"""Tests for fitted models against NumPy reference fits on the full training set."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from brickyield.jobs import catalogue
from brickyield.models.adapters import SparkMLPredictor
from brickyield.models.curves import fit_prices_by_group
from brickyield.models.forest import PriceForest
from brickyield.models.moments import Moments, compute_moments
from brickyield.models.valuation import Valuation
from brickyield.operators.encoding import NeighborhoodEncoding
from brickyield.plans import modelling
from brickyield.plans.market_data import MarketData
from brickyield.session import create_small_df
from brickyield.settings import PRICE_MODEL, ModelSpec
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.tables import MissingColumnsError
from tests import brute_force
from tests.brute_force import (
    FEATURES,
    KEY_COLUMNS,
    TIME_FEATURES,
    load_model_inputs,
    apply_time_caps,
    load_training_set,
)
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    session_settings,
    write_tables,
)


def order_coefficients(coefficients_df, model_name):
    coefficients = dict(collect_sorted_rows(coefficients_df, "feature", "coefficient"))
    assert len(coefficients) == len(FEATURES[model_name]) + 1
    return np.array(
        [coefficients[name] for name in ["intercept", *FEATURES[model_name]]]
    )


def test_l1_penalty_shrinks_unstandardized_coefficient(spark):
    df = create_small_df(
        spark, [(-10, -20), (10, 20), (None, 5), (3, None)], "x int, y int"
    )
    moments = compute_moments(df, ModelSpec("line", "y", ("x",)))
    assert moments.rows == 2
    assert moments.fit().weights == pytest.approx({"x": 1.9})
    assert moments.fit(alpha=0).weights == pytest.approx({"x": 2.0})


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    rows=st.integers(2, 40),
    alpha=st.sampled_from([0, 1e-3, 0.1, 10, 1000]),
    offset=st.sampled_from([0, 30, 1000]),
)
@example(seed=220, rows=36, alpha=1e-3, offset=0)
def test_fit_minimizes_loss_with_collinear_and_constant_features(
    seed, rows, alpha, offset
):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(rows, 3))
    near_collinear = base[:, 0] + rng.choice([0, 1e-3]) * rng.normal(size=rows)
    x = np.c_[base, near_collinear, base[:, 1] - base[:, 2], np.zeros(rows)] + offset
    x *= 10.0 ** rng.integers(-1, 7, 6)
    y = base @ rng.normal(size=3) * 100 + rng.normal(size=rows) * 10

    def loss(weights):
        return np.var(y - x @ weights) / 2 + alpha * abs(weights).sum()

    augmented = np.c_[np.ones(rows), x, y]
    model = Moments(
        ModelSpec("made_up", "y", tuple("abcdef")), augmented.T @ augmented
    ).fit(alpha)
    weights = np.array(list(model.weights.values()))
    assert weights[-1] == 0
    assert loss(weights) <= loss(
        brute_force.fit_lasso(x, y, alpha)[1:]
    ) + 1e-8 * np.var(y)


def test_lasso_matches_spark_ml(spark, small_market):
    listings_df = MarketData(spark, small_market).located_listings
    valuation = Valuation.fit(listings_df, [PRICE_MODEL])
    features_df = valuation.lookup.transform(listings_df)
    assembled_df = VectorAssembler(
        inputCols=FEATURES["price"], outputCol="features"
    ).transform(features_df.dropna(subset="value"))
    regression = LinearRegression(
        labelCol="value",
        regParam=10,
        elasticNetParam=1,
        standardization=False,
        tol=1e-14,
    )
    spark_predictor = SparkMLPredictor(regression.fit(assembled_df), FEATURES["price"])
    predictions = spark_predictor.predict(
        valuation.with_price(features_df), "theirs"
    ).toPandas()
    np.testing.assert_allclose(
        predictions.predicted_price, predictions.theirs, atol=1.0
    )


@pytest.mark.parametrize(
    ("model", "job"),
    [("price", modelling.price_model), ("time", modelling.time_to_sell_model)],
)
def test_fitted_and_reloaded_lasso_models_match_reference(
    spark, market, tmp_path, model, job
):
    coefficients = order_coefficients(job(spark, market, str(tmp_path)), model)
    np.testing.assert_allclose(
        coefficients,
        brute_force.fit_lasso(*load_training_set(market, model)),
        rtol=1e-7,
    )

    version = OutputFolder(spark, str(tmp_path)).latest()
    assert version.read("scores").count() == 5
    valuation = Valuation.load(version)
    targets_df = valuation.lookup.transform(MarketData(spark, market).located_targets)
    scored = (
        valuation.models[model]
        .predict(targets_df, "score")
        .orderBy(KEY_COLUMNS)
        .toPandas()
    )
    inputs = load_model_inputs(market, "targets")
    inputs = apply_time_caps(inputs) if model == "time" else inputs
    np.testing.assert_allclose(
        scored.score, brute_force.predict(coefficients, inputs[FEATURES[model]])
    )


@pytest.mark.parametrize("model", ["price", "time"])
def test_ols_fit(spark, market, model):
    fit_df = modelling.ols_fit(spark, market).where(f"model_name = '{model}'")
    x, y = load_training_set(market, model)
    expected = brute_force.predict(brute_force.fit_least_squares(x, y), x)
    actual = brute_force.predict(order_coefficients(fit_df, model), x)
    np.testing.assert_allclose(actual, expected, atol=1e-7 * y.std())
    assert fit_df.first().rmse == pytest.approx(
        np.sqrt(np.mean((y - expected) ** 2)), rel=1e-9
    )


@pytest.mark.parametrize("name", ["ols_fit", "price_model", "stream_price_model"])
def test_fits_near_zero_variance_feature(spark, tmp_path, name):
    coordinates = {"latitude": 1.0, "longitude": 2.0}
    steps = np.arange(-50, 51)
    areas = 100 + steps * 1e-6
    listings = [
        {
            "unit_id": int(n),
            **coordinates,
            "garages": 1,
            "useful_area": area,
            "value": 2e6 + 3e4 * n,
        }
        for n, area in zip(steps, areas)
    ]
    addresses = [
        {"place_id": 1, **coordinates, "address": "R, 1 - Centro, C - X, 1, P"}
    ]
    fit_df = catalogue()[name](
        spark, write_tables(tmp_path, listings=listings, addresses=addresses)
    )
    weights = dict(collect_sorted_rows(fit_df.dropna(), "feature", "coefficient"))
    shrinkage = 0 if name == "ols_fit" else 10 / areas.var()
    assert weights["useful_area"] == pytest.approx(3e10 - shrinkage, rel=1e-7)
    assert weights["garages"] == 0


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (modelling.censored_time_model, "median_days"),
        (modelling.sale_probability_model, "probability"),
    ],
)
def test_reloaded_likelihood_models_reproduce_predictions(
    spark, small_market, tmp_path, job, name
):
    scored_df = job(spark, small_market, str(tmp_path))
    valuation = Valuation.load(OutputFolder(spark, str(tmp_path)).finished())
    targets_df = valuation.lookup.transform(
        MarketData(spark, small_market).located_targets
    )
    rescored_df = valuation.models[name].predict(targets_df, name)
    assert_same_rows(rescored_df.select(scored_df.columns), scored_df.toArrow())


def test_fit_chosen_models(cluster_like, market, tmp_path):
    appraisals = pd.DataFrame(read_rows(market, "appraisals"))
    listings = load_model_inputs(market, "listings").merge(appraisals, "left")
    expected = []
    for model in modelling.CHOSEN_MODELS:
        train = (
            apply_time_caps(listings[listings.sold == 1])
            if model["name"] == "short_time"
            else listings
        )
        train = train.dropna(subset=[*model["features"], model["label"]])
        x, y = train[model["features"]].to_numpy(float), train[model["label"]].to_numpy(
            float
        )
        abs_y_by_fold = np.array_split(np.maximum(abs(y), 2.0**-52), 5)
        folds = zip(brute_force.held_out_errors(x, y), abs_y_by_fold)
        scores = np.mean(
            [np.mean([abs(e), e**2, abs(e / abs_y)], 1) for e, abs_y in folds], 0
        )
        coefficients = zip(
            ["intercept", *model["features"]], brute_force.fit_lasso(x, y)
        )
        expected += [
            (model["name"], *coefficient, len(y), *scores)
            for coefficient in coefficients
        ]
    result_df = modelling.fit_chosen_models(cluster_like, market, str(tmp_path))
    assert_same_rows(result_df, pd.DataFrame(expected, columns=result_df.columns), 1e-7)
    valuation = Valuation.load(OutputFolder(cluster_like, str(tmp_path)).finished())
    assert valuation.models["short_time"].caps["value"] == 2_500_000


def test_fit_chosen_models_raises_on_unknown_column(spark, tmp_path):
    models = [{"name": "My model", "label": "value", "features": ["balconies"]}]
    with pytest.raises(MissingColumnsError, match="My model model lacks balconies"):
        modelling.fit_chosen_models(spark, write_tables(tmp_path), models=models)


def test_predict_price_raises_on_unknown_model_feature(spark, tmp_path):
    weights = [{"model_name": "price", "feature": "balconies", "coefficient": 1.0}]
    with pytest.raises(MissingColumnsError, match="lacks balconies"):
        modelling.predict_price(spark, write_tables(tmp_path, saved_models=weights))


def test_price_prediction_intervals(spark, market):
    actual = (
        modelling.price_prediction_intervals(spark, market)
        .orderBy(KEY_COLUMNS)
        .toPandas()
    )
    x, y = load_training_set(market, "price")
    errors = np.sort(abs(np.concatenate(brute_force.held_out_errors(x, y))))
    targets = load_model_inputs(market, "targets")[FEATURES["price"]]
    np.testing.assert_allclose(
        actual.margin, errors[math.ceil(9 * (len(y) + 1) / 10) - 1]
    )
    np.testing.assert_allclose(
        actual.predicted_price,
        brute_force.predict(brute_force.fit_lasso(x, y), targets),
    )


def test_piecewise_price_curve(spark, market):
    curve = modelling.piecewise_price_curve(spark, market).toPandas()
    listings = pd.DataFrame(read_rows(market, "listings")).query(
        "useful_area > 0 and value.notna()"
    )
    knots = np.arange(0, 401, 50)
    areas = listings.useful_area.clip(upper=400).to_numpy()
    hat_basis = np.maximum(1 - abs(areas[:, None] - knots) / 50, 0)
    knot_values = np.linalg.lstsq(hat_basis, listings.value, rcond=None)[0]
    assert list(curve.knot) == list(knots)
    np.testing.assert_allclose(curve.fitted_value, knot_values, rtol=1e-7)
    np.testing.assert_allclose(
        curve.slope, np.r_[np.diff(knot_values) / 50, np.nan], rtol=1e-7
    )


def test_neighborhood_price_models(spark, market):
    fits = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            modelling.neighborhood_price_models(spark, market)
        )
    }
    groups = (
        load_model_inputs(market, "listings")
        .dropna(subset="value")
        .groupby("neighborhood_group")
    )
    assert len(fits) == len(groups)
    for name, group in groups:
        x = group[["garages", "useful_area"]].to_numpy(float)
        y = group.value.to_numpy()
        assert fits[name] == pytest.approx(
            (len(group), *brute_force.fit_least_squares(x, y))
        )


def test_rank_deficient_groups_have_null_coefficients(spark):
    rows = [
        *[("two rows", n, 50.5 + n * n, 1e5 * n) for n in (1, 3)],
        *[
            (f"constant {k}", n, 50 + k / 10, 1e5 * n)
            for k in range(3, 99)
            for n in range(k)
        ],
        *[("collinear", n, 40.1 + 33.3 * n, 1e5 * n * n) for n in range(5)],
        *[("plane", n % 2, 10.0 * n, 5 + 3 * (n % 2) + 20.0 * n) for n in range(3)],
    ]
    df = create_small_df(
        spark, rows, "name string, garages int, useful_area double, value double"
    )
    fits = {
        row[0]: row[2:]
        for row in collect_sorted_rows(fit_prices_by_group(df.repartition(3), "name"))
    }
    assert fits.pop("plane") == pytest.approx((5, 3, 2))
    assert set(fits.values()) == {(None, None, None)}


def orthonormal_inputs(training, targets):
    """Whiten training and target features for Newton's method and prepend an intercept column."""
    x, x_target = (data[TIME_FEATURES].to_numpy(float) for data in (training, targets))
    x_scaled, x_target = (
        (data - x.mean(axis=0)) / x.std(axis=0) for data in (x, x_target)
    )
    _, singular_values, components = np.linalg.svd(
        x_scaled / np.sqrt(len(x)), full_matrices=False
    )
    basis = (
        components[singular_values > 1e-6].T / singular_values[singular_values > 1e-6]
    )
    return (np.c_[np.ones(len(data)), data @ basis] for data in (x_scaled, x_target))


def load_known_status_listings(input_dir):
    listings = apply_time_caps(load_model_inputs(input_dir, "listings")).dropna(
        subset=TIME_FEATURES
    )
    return listings[listings.sold.isin([0, 1])]


def test_censored_time_model(spark, market):
    listings = load_known_status_listings(market).query("time_on_market > 0")
    x, x_target = orthonormal_inputs(
        listings, apply_time_caps(load_model_inputs(market, "targets"))
    )
    # The Weibull log-likelihood is concave when parameterized by shape and weights * shape.
    design = np.c_[-x, np.log(listings.time_on_market / 100)]
    sold = listings.sold.to_numpy(float)
    shape_mask = np.eye(design.shape[1])[-1]
    params = shape_mask.copy()
    for _ in range(200):
        hazard = np.exp(design @ params)
        gradient = design.T @ (sold - hazard) + shape_mask * sold.sum() / params[-1]
        neg_hessian = (
            design.T * hazard @ design
            + np.diag(shape_mask) * sold.sum() / params[-1] ** 2
        )
        params += np.linalg.solve(neg_hessian, gradient) / 2
    medians = 100 * np.exp((x_target @ params[:-1] + np.log(np.log(2))) / params[-1])

    actual = (
        modelling.censored_time_model(spark, market).orderBy(KEY_COLUMNS).toPandas()
    )
    np.testing.assert_allclose(actual.median_days, medians, rtol=1e-6)


def test_sale_probability_model(spark, market):
    has_outcome = "time_on_market > 90 or (sold == 1 and time_on_market <= 90)"
    listings = load_known_status_listings(market).query(has_outcome)
    x, x_target = orthonormal_inputs(
        listings, apply_time_caps(load_model_inputs(market, "targets"))
    )
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        probability = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ ((listings.time_on_market <= 90) - probability)
        weights += np.linalg.solve(
            x.T * (probability * (1 - probability)) @ x, gradient
        )

    actual = (
        modelling.sale_probability_model(spark, market).orderBy(KEY_COLUMNS).toPandas()
    )
    np.testing.assert_allclose(
        actual.probability, 1 / (1 + np.exp(-x_target @ weights)), atol=1e-7
    )


def test_price_forest_is_accurate_deterministic_and_loadable(
    spark, small_market, tmp_path
):
    result_df = modelling.price_forest_model(spark, small_market, str(tmp_path))
    scored = result_df.toPandas().merge(
        pd.DataFrame(read_rows(small_market, "appraisals")), "left"
    )
    unit_ids = sorted(
        listing["unit_id"] for listing in read_rows(small_market, "listings")
    )
    is_labelled = (scored.source == "listings") & scored.point_estimate.notna()
    is_holdout = scored.unit_id >= np.array_split(unit_ids, 5)[4][0]
    train = scored[is_labelled & ~is_holdout]
    test = scored[is_labelled & is_holdout]
    assert [set(split.usage) for split in (train, test)] == [{"train"}, {"test"}]
    assert set(scored[~is_labelled].usage) == {"score"}
    assert scored.predicted_price.between(
        *train.point_estimate.agg(["min", "max"])
    ).all()

    version = OutputFolder(spark, str(tmp_path)).latest()
    forest_mae = abs(test.point_estimate - test.predicted_price).mean()
    baseline_mae = abs(test.point_estimate - train.point_estimate.mean()).mean()
    assert forest_mae <= 0.65 * baseline_mae
    assert tuple(version.read("test_error").first()) == pytest.approx(
        (forest_mae, baseline_mae)
    )

    targets_df = MarketData(spark, small_market).located_targets
    encoded_df = NeighborhoodEncoding.load(version).transform(
        targets_df, default_tier=5
    )
    rescored_df = PriceForest.load(version).predict(encoded_df, "predicted_price")
    columns = [*KEY_COLUMNS, "predicted_price"]
    assert collect_sorted_rows(rescored_df, *columns) == collect_sorted_rows(
        result_df.where("source = 'targets'"), *columns
    )
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        assert_same_rows(
            modelling.price_forest_model(spark, small_market), result_df.toArrow()
        )
