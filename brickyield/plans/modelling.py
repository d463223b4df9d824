"""Jobs that fit the price and time models and score units with fitted or supplied models."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnull, lit, when, zeroifnull

from brickyield.models import curves, likelihood
from brickyield.models.folds import CONTIGUOUS_FOLDS, with_contiguous_folds
from brickyield.models.forest import PriceForest
from brickyield.models.linear import LinearModel, coefficient_table
from brickyield.models.validation import CrossValidation, cross_validation_scores
from brickyield.models.valuation import VALUATION_MODELS, Valuation, fit_from_listings
from brickyield.operators.cleaning import union_tables
from brickyield.operators.encoding import with_estimate
from brickyield.operators.joins import join_lookup
from brickyield.operators.nearest import nearest
from brickyield.operators.neighborhoods import GROUP_COLUMN, NeighborhoodLookup
from brickyield.plans.features import encode_units
from brickyield.plans.market_data import MarketData
from brickyield.session import run_concurrently, fits_broadcast, create_small_df
from brickyield.settings import COORDINATES, PRICE_MODEL, ROW_KEY, TIME_MODEL, ModelSpec
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import Inputs, read_table, require_columns

_SIZE_AND_QUALITY_FEATURES = ["rooms", "garages", "useful_area", "interior_quality"]
CHOSEN_MODELS = (
    {"name": "own_price", "label": "value", "features": _SIZE_AND_QUALITY_FEATURES},
    {
        "name": "appraised",
        "label": "point_estimate",
        "features": [*_SIZE_AND_QUALITY_FEATURES, "group_value"],
    },
    {
        "name": "short_time",
        "label": "time_on_market",
        "features": ["useful_area", "value", "group_area", "group_days"],
        "caps": TIME_MODEL.caps,
        "sold_only": True,
    },
)


def price_model(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    alpha: float = PRICE_MODEL.alpha,
) -> DataFrame:
    """Fit the price model: a Lasso regression of value on garages, area and group mean value.

    Returns the coefficients. Publishes them as a loadable ``Valuation``, with five-fold ``scores``.
    """
    return _fit_single_model(
        spark, inputs, output_dir, replace(PRICE_MODEL, alpha=alpha)
    )


def time_to_sell_model(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    alpha: float = TIME_MODEL.alpha,
) -> DataFrame:
    """Fit the time model: a Lasso regression of sold listings' days on market on ten features.

    Returns the coefficients. Publishes them as a loadable ``Valuation``, with five-fold ``scores``.
    """
    return _fit_single_model(
        spark, inputs, output_dir, replace(TIME_MODEL, alpha=alpha)
    )


def fit_chosen_models(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    models: Sequence[Mapping] = CHOSEN_MODELS,
) -> DataFrame:
    """Fit and cross-validate the given Lasso models, sharing a few passes over the listings.

    Each model requires ``name``, ``label`` and ``features``; ``caps``, ``sold_only`` and ``alpha``
    are optional. Models can use listing columns, group means and appraisals. Returns the
    coefficients with each model's mean errors over five folds, and publishes the models as a
    loadable ``Valuation`` with their ``scores``.
    """
    specs = [
        ModelSpec(**{**model, "features": tuple(model["features"])}) for model in models
    ]
    if not specs or len({spec.name for spec in specs}) < len(specs):
        raise ValueError(
            "There must be at least one model, and each needs a name of its own"
        )
    data = MarketData(spark, inputs)
    lookup = NeighborhoodLookup.fit(data.reused_listings)
    features_df = lookup.featured(data.reused_listings).join(
        data["appraisals"], "unit_id", "left"
    )
    for spec in specs:
        require_columns(
            features_df,
            [*spec.variables, *spec.caps],
            f"The input of the {spec.name} model",
        )
    coefficients, scores = _fit_and_publish(lookup, features_df, specs, output_dir)
    mean_scores = scores.groupBy("model_name").agg(
        F.sum("test_rows").alias("training_rows"),
        *(avg(metric).alias(metric) for metric in ("mae", "mse", "mape")),
    )
    return coefficients.join(mean_scores, "model_name")


def _fit_single_model(
    spark: SparkSession, inputs: Inputs, output_dir: str | None, spec: ModelSpec
) -> DataFrame:
    listings = MarketData(spark, inputs).reused_listings
    lookup = NeighborhoodLookup.fit(listings)
    coefficients, _ = _fit_and_publish(
        lookup, lookup.featured(listings), [spec], output_dir
    )
    return coefficients.drop("model_name")


def _fit_and_publish(
    lookup: NeighborhoodLookup,
    df: DataFrame,
    specs: Sequence[ModelSpec],
    output_dir: str | None,
) -> list[DataFrame]:
    """Fit, cross-validate and publish the models, returning the saved coefficients and scores."""
    validations = CrossValidation.prepare(df, specs)
    valuation = Valuation(
        lookup, {cv.spec.name: cv.moments.fit() for cv in validations}
    )
    with OutputFolder(df.sparkSession, output_dir).publish() as version:
        return run_concurrently(
            df.sparkSession,
            lambda: valuation.save(version),
            lambda: version.report("scores", cross_validation_scores(validations)),
        )


def ols_fit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit unregularized baselines for both models and return coefficients and training RMSE."""
    listings = MarketData(spark, inputs).located_listings
    moments = {
        stats.spec.name: stats
        for stats in fit_from_listings(listings, VALUATION_MODELS)[1]
    }
    models = {name: stats.fit(alpha=0) for name, stats in moments.items()}
    errors = [(name, stats.rmse(models[name])) for name, stats in moments.items()]
    return coefficient_table(spark, models).join(
        create_small_df(spark, errors, "model_name string, rmse double"), "model_name"
    )


def predict_price(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict each listing's price with the supplied price model, without retraining."""
    data = MarketData(spark, inputs)
    valuation = Valuation.supplied(
        data.reused_listings, data["saved_models"], [PRICE_MODEL]
    )
    predictions = valuation.with_price(valuation.lookup.featured(data.reused_listings))
    return predictions.select(*ROW_KEY, "value", "predicted_price")


def chained_predict(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score targets with the supplied models: predict price, then days to sell at that price."""
    data = MarketData(spark, inputs)
    valuation = Valuation.supplied(data.located_listings, data["saved_models"])
    predictions = valuation.with_resale(
        valuation.lookup.transform(data.located_targets)
    )
    return predictions.select(*ROW_KEY, "predicted_price", "predicted_days")


def price_prediction_intervals(
    spark: SparkSession, inputs: Inputs, *, percent: int = 90
) -> DataFrame:
    """Predict each target's price with a prediction interval of plus or minus ``margin``.

    The margin is the conformal quantile of the price model's held-out errors on the listings.
    """
    data = MarketData(spark, inputs)
    lookup = NeighborhoodLookup.fit(data.reused_listings)
    (validation,) = CrossValidation.prepare(
        lookup.featured(data.reused_listings), [PRICE_MODEL]
    )
    margin = lit(validation.conformal_margin(percent)).cast("double")
    targets = lookup.transform(data.located_targets)
    predictions = validation.moments.fit().predict(targets, "predicted_price")
    return predictions.select(*ROW_KEY, "predicted_price", margin.alias("margin"))


def piecewise_price_curve(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit a piecewise linear regression of price on area to show where the marginal price peaks."""
    return curves.fit_piecewise_curve(read_table(spark, inputs, "listings"))


def neighborhood_price_models(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit a price model per neighborhood group to estimate local area and garage coefficients."""
    listings = MarketData(spark, inputs).reused_listings
    return curves.fit_prices_by_group(
        NeighborhoodLookup.fit(listings).featured(listings), GROUP_COLUMN
    )


def censored_time_model(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Predict each target's median days to sell, treating unsold listings as right-censored.

    Publishes the survival model as a loadable ``Valuation``.
    """
    return _score_targets(
        spark, inputs, output_dir, "median_days", likelihood.fit_median_days
    )


def sale_probability_model(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    horizon_days: float = likelihood.SALE_HORIZON_DAYS,
) -> DataFrame:
    """Estimate each target's probability of selling within the horizon at its asking price.

    Publishes the logistic model as a loadable ``Valuation``.
    """
    fit_model = partial(likelihood.fit_sale_chance, horizon_days=horizon_days)
    return _score_targets(spark, inputs, output_dir, "probability", fit_model)


def _score_targets(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None,
    name: str,
    fit_model: Callable[[DataFrame], LinearModel],
) -> DataFrame:
    data = MarketData(spark, inputs)
    lookup = NeighborhoodLookup.fit(data.reused_listings)
    model = fit_model(lookup.featured(data.reused_listings))
    with OutputFolder(spark, output_dir).publish() as version:
        Valuation(lookup, {name: model}).save(version)
    return model.predict(lookup.transform(data.located_targets), name).select(
        *ROW_KEY, name
    )


def price_forest_model(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Train a random forest on appraised prices and score all listings and targets.

    Appraised listings among the last fifth of the ids are held out as the ``test`` set. Publishes
    the forest, its encoding and ``test_error``, which compares its MAE with a mean baseline.
    """
    data = MarketData(spark, inputs)
    estimate = col("point_estimate")
    split = col("usage")
    # Join and materialize before encoding widens the rows. The price tiers and the forest
    # share a single join with the appraisals.
    required_cols = [*ROW_KEY, "neighborhood", *_SIZE_AND_QUALITY_FEATURES]
    appraised = with_estimate(
        data.located_listings.select(required_cols), data["appraisals"]
    )
    encoding, listings, targets = encode_units(
        materialize(
            appraised.withColumn("usage", _assign_forest_split(data["listings"])),
            "appraised",
        ),
        data.located_targets.select(required_cols).withColumn("usage", lit("score")),
    )
    units = union_tables("source", {"listings": listings, "targets": targets})
    units = units.drop("neighborhood", "label")
    if not fits_broadcast(encoding.table):
        units = materialize(units, "encoded")

    train_df = units.filter(split == "train")
    forest = PriceForest.fit(train_df, "point_estimate", seed=seed)
    predictions = forest.predict(units, "predicted_price")
    train_mean = train_df.agg(avg(estimate)).first()[0]
    test_error = predictions.filter(split == "test").agg(
        avg(F.abs(estimate - col("predicted_price"))).alias("forest_mae"),
        avg(F.abs(estimate - train_mean)).alias("train_mean_mae"),
    )
    with OutputFolder(spark, output_dir).publish() as version:
        run_concurrently(
            spark,
            lambda: version.report("test_error", test_error),
            lambda: encoding.save(version),
            lambda: forest.save(version),
        )
    return predictions.select("source", *ROW_KEY, split, "predicted_price")


def _assign_forest_split(listings: DataFrame) -> Column:
    """Return an expression assigning each row to the ``train``, ``test`` or ``score`` split."""
    folds = with_contiguous_folds(listings.select("unit_id"), ["unit_id"])
    first_test_id = folds.filter(col("fold") == CONTIGUOUS_FOLDS - 1).agg(
        F.min("unit_id")
    )
    return (
        when(isnull("point_estimate"), "score")
        .when(col("unit_id") >= first_test_id.scalar(), "test")
        .otherwise("train")
    )


def comparable_sales(
    spark: SparkSession, inputs: Inputs, *, count: int = 5, radius_m: float = 500.0
) -> DataFrame:
    """Estimate target prices from the nearest sold listings to cross-check the price model."""
    data = MarketData(spark, inputs)
    area, value = col("useful_area"), col("value")
    sales = data["listings"].filter((col("sold") == 1) & (value > 0) & (area > 0))
    prices = sales.select("unit_id", (value / area).alias("price_per_m2"), *COORDINATES)
    local_prices = (
        nearest(data["targets"], prices, "unit_id", radius_m, count)
        .groupBy(*COORDINATES)
        .agg(
            F.count("*").alias("comparables"),
            avg("price_per_m2").alias("mean_price_per_m2"),
        )
    )
    return join_lookup(data["targets"], local_prices, COORDINATES, "left").select(
        "unit_id",
        zeroifnull("comparables").cast("int").alias("comparables"),
        "mean_price_per_m2",
        when(area > 0, area * col("mean_price_per_m2")).alias("estimated_price"),
    )
