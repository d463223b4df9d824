"""Evaluation jobs for features, fitted models, supplied models and appraisals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from brickyield.models.folds import CONTIGUOUS_FOLDS, Folds, with_folds
from brickyield.models.linear import model_from_table
from brickyield.models.validation import (
    SCORE_COLUMNS,
    CrossValidation,
    FeatureValidation,
    cross_validation_scores,
    feature_set_errors,
    mean_error_by_fold,
    relative_error,
    time_residuals,
)
from brickyield.models.valuation import VALUATION_MODELS, Valuation
from brickyield.operators.cleaning import union_tables
from brickyield.operators.neighborhoods import GROUP_COLUMN, NeighborhoodLookup
from brickyield.operators.ordering import exact_medians
from brickyield.plans.market_data import MarketData
from brickyield.settings import PRICE_MODEL, ROW_KEY, TIME_MODEL, ModelSpec
from brickyield.sources.outputs import OutputFolder, Version
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import Inputs, read_table

ALPHAS = (0.1, 1.0, 10.0, 100.0, 1000.0)
ROW_ERROR_COLUMNS = (*ROW_KEY, "fold", "sold", "actual", "predicted", "error")


def assign_folds(spark: SparkSession, inputs: Inputs, *, seed: int = 0) -> DataFrame:
    """Split listings evenly into five contiguous folds and into four shuffled folds."""
    unit_ids = read_table(spark, inputs, "listings").select("unit_id")
    contiguous_folds = Folds("contiguous_fold", struct("unit_id"), CONTIGUOUS_FOLDS)
    shuffled_folds = Folds.shuffled(["unit_id"], seed=seed, name="shuffled_fold")
    return with_folds(unit_ids, contiguous_folds, shuffled_folds)


def validate_price_features(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Validate the price features on four shuffled folds, refitting groups and means per fold.

    Returns each listing's held-out error, and publishes the ``fold_errors``.
    """
    return _validate_features(spark, inputs, output_dir, PRICE_MODEL, seed).drop("sold")


def validate_time_features(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Validate the time features on four shuffled folds, with a one-sided error by sale status.

    Returns each listing's held-out error, and publishes the ``fold_errors``.
    """
    return _validate_features(spark, inputs, output_dir, TIME_MODEL, seed)


def _validate_features(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None,
    spec: ModelSpec,
    seed: int,
) -> DataFrame:
    listings = MarketData(spark, inputs).reused_listings
    errors = FeatureValidation.prepare(listings, [spec], seed=seed).errors(spec)
    with OutputFolder(spark, output_dir).publish() as version:
        errors = version.write(
            "errors", errors.select(*ROW_ERROR_COLUMNS, "first_fit_error")
        )
        version.report("fold_errors", mean_error_by_fold(errors))
        return errors


def saved_model_fold_errors(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Evaluate the supplied models on four shuffled folds, refitting only groups and means.

    Returns the error per listing and model along with the fold's mean error, and publishes those
    means as ``fold_errors``.
    """
    data = MarketData(spark, inputs)
    saved_models = data["saved_models"]
    specs = [
        s
        for s in VALUATION_MODELS
        if not saved_models.filter(col("model_name") == s.name).isEmpty()
    ]
    if not specs:
        raise ValueError("The saved models have neither a price nor a time model")
    validation = FeatureValidation.prepare(data.reused_listings, [], seed=seed)
    validation = replace(validation, rows=materialize(validation.rows, "listings"))
    models = {
        f"_{s.name}_": (model_from_table(saved_models, s.name), s.label) for s in specs
    }
    errors = validation.errors_side_by_side(models)
    names = [spec.name for spec in specs]
    fold_metrics = materialize(
        mean_error_by_fold(errors, prefixes=list(models)), "figures"
    )
    metrics_by_model = {
        name: fold_metrics.selectExpr(
            "fold", f"_{name}_scored AS scored", f"_{name}_mean_error AS mean_error"
        )
        for name in names
    }
    with OutputFolder(spark, output_dir).publish() as version:
        fold_errors = version.report(
            "fold_errors", union_tables("model_name", metrics_by_model)
        )

    def select_model_score(score: str) -> Column:
        cases = (
            when(col("model_name") == name, col(f"_{name}_{score}")) for name in names
        )
        return coalesce(*cases).alias(score)

    # Each fold has one mean per model, so the join fans out to one row per listing and model.
    return errors.join(broadcast(fold_errors), "fold").select(
        *("model_name", *ROW_KEY, "fold", "sold"),
        *map(select_model_score, SCORE_COLUMNS),
        col("mean_error").alias("fold_error"),
    )


def feature_error_by_fold(
    spark: SparkSession, inputs: Inputs, *, seed: int = 0
) -> DataFrame:
    """Compute the mean held-out error of the price and time feature sets per shuffled fold."""
    return feature_set_errors(MarketData(spark, inputs).reused_listings, seed=seed)


def lasso_cross_validate(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute absolute, squared and percentage errors for both models on five contiguous folds."""
    listings = MarketData(spark, inputs).reused_listings
    features = NeighborhoodLookup.fit(listings).featured(listings)
    return cross_validation_scores(CrossValidation.prepare(features, VALUATION_MODELS))


def lasso_alpha_search(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    alphas: Sequence[float] = ALPHAS,
) -> DataFrame:
    """Cross-validate L1 penalties for the time model and publish the ``best_alpha``."""
    listings = MarketData(spark, inputs).reused_listings
    features = NeighborhoodLookup.fit(listings).featured(listings)
    (validation,) = CrossValidation.prepare(features, [TIME_MODEL])
    with OutputFolder(spark, output_dir).publish() as version:
        trials = version.write("trials", validation.compare_penalties(alphas))
        version.report("best_alpha", trials.orderBy("mse", desc("alpha")).limit(1))
        return trials


def time_model_residuals(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Compute time model residuals, penalizing only underprediction for unsold listings.

    Publishes them as ``sold_residuals`` and ``unsold_residuals``.
    """
    listings = MarketData(spark, inputs).reused_listings
    valuation = Valuation.fit(listings, [TIME_MODEL])
    with OutputFolder(spark, output_dir).publish() as version:
        return write_time_residuals(
            version, valuation, valuation.lookup.featured(listings)
        )


def write_time_residuals(
    version: Version, valuation: Valuation, features: DataFrame
) -> DataFrame:
    """Write residuals for sold and unsold listings to separate tables and return their union."""
    residuals = time_residuals(features, valuation.models[TIME_MODEL.name])
    sold, unsold = version.write_all(
        {
            "sold_residuals": residuals.filter(col("sold") == 1),
            "unsold_residuals": residuals.filter(col("sold") == 0),
        }
    ).values()
    return sold.unionByName(unsold)


def price_error_by_neighborhood(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize the fitted price model's error and bias per neighborhood group."""
    listings = MarketData(spark, inputs).reused_listings
    valuation = Valuation.fit(listings, [PRICE_MODEL])
    errors = (
        valuation.with_price(valuation.lookup.featured(listings))
        .filter(col("value") != 0)
        .withColumn("error", relative_error("value", col("predicted_price")))
    )
    means = errors.groupBy(GROUP_COLUMN).agg(
        count("*").alias("listings"),
        avg("value").alias("mean_value"),
        avg("predicted_price").alias("mean_predicted"),
        avg("error").alias("mape"),
    )
    return means.join(
        exact_medians(errors, [GROUP_COLUMN], "error", "median_error", ROW_KEY),
        GROUP_COLUMN,
    )


def appraisal_errors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the relative error of the external price and time estimates per appraised listing."""
    data = MarketData(spark, inputs)
    return (
        data["listings"]
        .join(data["appraisals"], "unit_id")
        .select(
            *("unit_id", "sold"),
            relative_error("value", col("point_estimate")).alias("price_error"),
            relative_error("time_on_market", col("estimated_days")).alias("days_error"),
        )
    )


def validate_saved_models(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each supplied model's mean error on all listings, applying only the lookup's caps."""
    data = MarketData(spark, inputs)
    uncapped_specs = [spec.on_all_listings() for spec in VALUATION_MODELS]
    valuation = Valuation.supplied(
        data.reused_listings, data["saved_models"], uncapped_specs
    )
    scored = valuation.lookup.featured(data.reused_listings)
    for spec in VALUATION_MODELS:
        scored = valuation.models[spec.name].predict(scored, spec.name)
    errors = [
        relative_error(spec.label, col(spec.name)).alias(spec.name)
        for spec in VALUATION_MODELS
    ]
    summaries = [
        struct(
            lit(spec.name).alias("model_name"),
            count(spec.name).alias("scored"),
            avg(spec.name).alias("mean_error"),
        )
        for spec in VALUATION_MODELS
    ]
    return (
        scored.select(errors)
        .agg(array(summaries).alias("models"))
        .select(inline("models"))
    )


def feature_contributions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each feature's contribution to the supplied price and time models.

    A feature's magnitude is the absolute value of its coefficient times its mean over the
    listings that the model applies to.
    """
    data = MarketData(spark, inputs)
    valuation = Valuation.supplied(data.reused_listings, data["saved_models"])
    return valuation.contributions(data.reused_listings)


def fitted_feature_contributions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each feature's contribution to the models fitted by the purchase plan."""
    listings = MarketData(spark, inputs).reused_listings
    return Valuation.fit(listings).contributions(listings)
