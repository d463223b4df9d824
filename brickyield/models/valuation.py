"""Fitted models bundled with the neighborhood lookup that supplies their features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide

from brickyield.models.linear import LinearModel, coefficient_table, model_from_table
from brickyield.models.moments import (
    Moments,
    compute_stable_moments,
    pool,
    sum_products,
)
from brickyield.operators.cleaning import apply_caps, union_tables
from brickyield.operators.neighborhoods import (
    NeighborhoodLookup,
    neighborhood_aggregates,
    with_group_means,
)
from brickyield.session import run_concurrently
from brickyield.settings import (
    PRICE_CAPS,
    PRICE_MODEL,
    RARE_THRESHOLD,
    TIME_MODEL,
    Caps,
    ModelSpec,
)
from brickyield.sources.outputs import Version
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import require_columns

VALUATION_MODELS = (PRICE_MODEL, TIME_MODEL)


def aggregate_training_stats(
    listings: DataFrame,
    specs: Sequence[ModelSpec],
    caps: Caps = PRICE_CAPS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the lookup's and models' sufficient statistics per neighborhood and ``by`` key."""
    valid_df = apply_caps(listings, caps).dropna(subset="neighborhood")
    return sum_products(
        valid_df, [*by, "neighborhood"], specs, neighborhood_aggregates()
    )


def fit_from_stats(
    stats_df: DataFrame,
    specs: Sequence[ModelSpec],
    caps: Caps = PRICE_CAPS,
    threshold: int = RARE_THRESHOLD,
) -> tuple[NeighborhoodLookup, list[Moments]]:
    """Build the lookup and each model's moments from stored ``aggregate_training_stats`` output."""
    lookup_df = with_group_means(stats_df, threshold)
    moments = run_concurrently(
        lookup_df.sparkSession, *(partial(pool, lookup_df, spec) for spec in specs)
    )
    return NeighborhoodLookup(lookup_df, caps), moments


def fit_from_listings(
    listings: DataFrame,
    specs: Sequence[ModelSpec],
    caps: Caps = PRICE_CAPS,
    threshold: int = RARE_THRESHOLD,
) -> tuple[NeighborhoodLookup, list[Moments]]:
    """Build the lookup and each model's moments from listings with assigned neighborhoods."""

    def aggregate(
        specs: Sequence[ModelSpec],
    ) -> tuple[NeighborhoodLookup, list[list[Moments]]]:
        stats_df = materialize(
            aggregate_training_stats(listings, specs, caps), "tallies"
        )
        lookup, moments = fit_from_stats(stats_df, specs, caps, threshold)
        return lookup, [[model_moments] for model_moments in moments]

    lookup, moments = compute_stable_moments(aggregate, specs)
    return lookup, [model_moments for (model_moments,) in moments]


@dataclass(frozen=True)
class Valuation:
    """The neighborhood lookup and named models needed to score a new unit."""

    lookup: NeighborhoodLookup
    models: Mapping[str, LinearModel]

    @classmethod
    def fit(
        cls,
        listings: DataFrame,
        specs: Sequence[ModelSpec] = VALUATION_MODELS,
        caps: Caps = PRICE_CAPS,
        threshold: int = RARE_THRESHOLD,
    ) -> Valuation:
        """Fit the lookup and all models in one pass over listings with assigned neighborhoods."""
        lookup, moments = fit_from_listings(listings, specs, caps, threshold)
        return cls(lookup, {m.spec.name: m.fit() for m in moments})

    @classmethod
    def supplied(
        cls,
        listings: DataFrame,
        coefficients_df: DataFrame,
        specs: Sequence[ModelSpec] = VALUATION_MODELS,
    ) -> Valuation:
        """Load the models from a coefficient table, and fit only the lookup on the listings."""
        models = {
            spec.name: model_from_table(coefficients_df, spec.name, spec.caps)
            for spec in specs
        }
        return cls(NeighborhoodLookup.fit(listings), models)

    def with_price(self, features_df: DataFrame) -> DataFrame:
        """Add ``predicted_price`` to rows that the lookup has transformed."""
        return self.models[PRICE_MODEL.name].predict(features_df, "predicted_price")

    def with_resale(self, features_df: DataFrame) -> DataFrame:
        """Add ``predicted_price``, and the ``predicted_days`` it takes to sell at that price."""
        price_override = {"value": col("predicted_price")}
        time_model = self.models[TIME_MODEL.name]
        return time_model.predict(
            self.with_price(features_df), "predicted_days", price_override
        )

    def contributions(
        self, listings: DataFrame, specs: Sequence[ModelSpec] = VALUATION_MODELS
    ) -> DataFrame:
        """Report each feature's mean, ``abs(coefficient * mean)`` and share of its model's total."""
        features_df = self.lookup.featured(listings)

        def compute_feature_means(spec: ModelSpec) -> DataFrame:
            feature_cols = list(self.models[spec.name].weights)
            require_columns(
                features_df, feature_cols, f"The input of the {spec.name} model"
            )
            df = features_df.filter(col("sold") == 1) if spec.sold_only else features_df
            means_df = apply_caps(df, spec.caps).agg(
                *(avg(name).alias(name) for name in feature_cols)
            )
            return means_df.unpivot([], feature_cols, "feature", "feature_mean")

        means_df = union_tables(
            "model_name", {spec.name: compute_feature_means(spec) for spec in specs}
        )
        coefficients_df = coefficient_table(listings.sparkSession, self.models)
        magnitude = F.abs(col("coefficient") * col("feature_mean"))
        share = try_divide(
            magnitude, F.sum(magnitude).over(Window.partitionBy("model_name"))
        )
        return means_df.join(coefficients_df, ["model_name", "feature"]).select(
            *means_df.columns, magnitude.alias("magnitude"), share.alias("share")
        )

    def save(self, version: Version) -> DataFrame:
        """Save the models, their caps and the lookup, and return the saved coefficients."""
        settings = {
            name: {"caps": dict(m.caps), "link": m.link}
            for name, m in self.models.items()
        }
        version.write_json("models", settings)
        spark = version.folder.spark
        write_coefficients = partial(
            version.write, "coefficients", coefficient_table(spark, self.models)
        )
        return run_concurrently(
            spark, write_coefficients, lambda: self.lookup.save(version)
        )[0]

    @classmethod
    def load(cls, version: Version) -> Valuation:
        """Load a valuation written by ``save``."""
        version.require("coefficients.parquet", "models.json")
        coefficients_df = version.read("coefficients")
        models = {
            name: model_from_table(coefficients_df, name, **settings)
            for name, settings in version.read_json("models").items()
        }
        return cls(NeighborhoodLookup.load(version), models)
