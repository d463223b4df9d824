"""Adapter from fitted Spark ML regression models to this library's model interface."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PredictionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, array_size, coalesce, lit, when

from brickyield.functions.numbers import cap_column
from brickyield.settings import Caps
from brickyield.sources.tables import require_columns


@dataclass(frozen=True)
class SparkMLPredictor:
    """A Spark ML model with its feature columns, in vector order, and their caps."""

    model: PredictionModel
    features: Sequence[str]
    caps: Caps = field(default_factory=dict)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction column, which is null if any feature is null."""
        require_columns(df, self.features, f"The input of the model for {output_col}")
        feature_cols = [cap_column(name, self.caps) for name in self.features]
        vector = array_to_vector(
            array(*(coalesce(col, lit(0.0)) for col in feature_cols))
        )
        scored = self.model.transform(
            df.withColumn(self.model.getFeaturesCol(), vector)
        )
        has_all_features = array_size(array_compact(array(*feature_cols))) == len(
            feature_cols
        )
        prediction = when(has_all_features, F.col(self.model.getPredictionCol()))
        return scored.select(*df.columns, prediction.alias(output_col))
