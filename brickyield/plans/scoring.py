"""Jobs that train the price and time models once and reuse them to score targets in later runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from brickyield.models.valuation import VALUATION_MODELS, Valuation
from brickyield.operators.neighborhoods import GROUP_COLUMN
from brickyield.plans.market_data import MarketData
from brickyield.settings import ROW_KEY
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.tables import Inputs


def publish_models(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Fit the price and time models, and publish them with their caps, groups and means.

    Returns the coefficients. Pass the output folder to ``score_targets`` as ``models_dir``.
    """
    valuation = Valuation.fit(MarketData(spark, inputs).located_listings)
    with OutputFolder(spark, output_dir).publish() as version:
        return valuation.save(version)


def score_targets(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    models_dir: str,
) -> DataFrame:
    """Predict price and days to sell using models from ``publish_models`` or ``purchase_plan``.

    Reads only targets and addresses, and publishes ``scored_targets``. Each row's ``status`` is
    ``scored``, ``missing_feature``, or ``unknown_neighborhood`` if its neighborhood had no
    listings in the training data.
    """
    valuation = Valuation.load(OutputFolder(spark, models_dir).finished())
    if missing := [
        spec.name for spec in VALUATION_MODELS if spec.name not in valuation.models
    ]:
        raise ValueError(
            f"The models in {models_dir} lack the {' and '.join(missing)} model"
        )
    features_df = valuation.lookup.transform(
        MarketData(spark, inputs).located_targets, "left"
    )
    status = (
        when(isnull(GROUP_COLUMN), "unknown_neighborhood")
        .when(isnull("predicted_price") | isnull("predicted_days"), "missing_feature")
        .otherwise("scored")
    )
    scored_df = valuation.with_resale(features_df).select(
        *ROW_KEY,
        status.alias("status"),
        GROUP_COLUMN,
        "predicted_price",
        "predicted_days",
    )
    with OutputFolder(spark, output_dir).publish() as version:
        return version.write("scored_targets", scored_df)


def score_with_published_models(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Train and publish models to the ``models`` subfolder, then load them to score the targets."""
    output = OutputFolder(spark, output_dir).folder
    publish_models(spark, inputs, (output / "models").path)
    return score_targets(
        spark, inputs, output.path, models_dir=(output / "models").path
    )
