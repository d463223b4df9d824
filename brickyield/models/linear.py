"""A fitted linear model that scores rows using native column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from brickyield.functions.numbers import cap_column
from brickyield.session import create_small_df
from brickyield.settings import Caps, ModelSpec
from brickyield.sources.schemas import SCHEMAS
from brickyield.sources.tables import require_columns

INTERCEPT = "intercept"
# Each feature is a column, so a table with more rows than this is not a plausible model.
MAX_COEFFICIENTS = 1_000

_INVERSE_LINKS = {
    "identity": lambda score: score,
    "log": exp,
    "logit": lambda score: 1 / (1 + exp(-score)),
}


class Predictor(Protocol):
    """Interface for fitted models that add a prediction column to a DataFrame."""

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return ``df`` with the predictions in ``output_col``."""


@dataclass(frozen=True)
class LinearModel:
    """An intercept, one weight per feature, and the caps applied to features before scoring.

    ``link`` names the link function: ``identity``, ``log`` or ``logit``.
    """

    intercept: float | None
    weights: Mapping[str, float | None]
    caps: Caps = field(default_factory=dict)
    link: str = "identity"

    @classmethod
    def unfitted(cls, spec: ModelSpec) -> LinearModel:
        """Return the model for an empty training set, with null coefficients and predictions."""
        return cls(None, dict.fromkeys(spec.features), spec.caps)

    def predict(
        self,
        df: DataFrame,
        output_col: str,
        overrides: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add the prediction column, which is null if any feature is. Input columns stay uncapped.

        ``overrides`` maps feature names to replacement expressions, which are not capped.
        """
        overrides = overrides or {}
        input_cols = [name for name in self.weights if name not in overrides]
        require_columns(df, input_cols, f"The input of the model for {output_col}")
        features = {
            **{name: cap_column(name, self.caps) for name in input_cols},
            **overrides,
        }
        # Sum in a fixed order so that floating-point results are identical after save and load.
        terms = (
            features[name] * weight for name, weight in sorted(self.weights.items())
        )
        score = sum(terms, lit(self.intercept).cast("double"))
        return df.withColumn(output_col, _INVERSE_LINKS[self.link](score))


def coefficient_table(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Convert the models to a DataFrame of ``(model_name, feature, coefficient)`` rows."""
    rows = [
        (name, feature, coefficient)
        for name, model in models.items()
        for feature, coefficient in {
            INTERCEPT: model.intercept,
            **model.weights,
        }.items()
    ]
    return create_small_df(spark, rows, SCHEMAS["saved_models"])


def model_from_table(
    coefficients_df: DataFrame,
    name: str,
    caps: Caps | None = None,
    link: str = "identity",
) -> LinearModel:
    """Load the named model from a ``coefficient_table``. A missing intercept defaults to 0."""
    model_df = coefficients_df.filter(col("model_name") == name).select(
        "feature", "coefficient"
    )
    rows = model_df.limit(MAX_COEFFICIENTS + 1).collect()
    if not 0 < len(rows) <= MAX_COEFFICIENTS:
        raise ValueError(
            f"The saved model {name!r} must have 1 to {MAX_COEFFICIENTS} coefficients"
        )
    weights = dict(sorted(rows))
    return LinearModel(weights.pop(INTERCEPT, 0.0), weights, caps or {}, link)
