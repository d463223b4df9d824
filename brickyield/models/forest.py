"""A random forest that predicts a unit's price from its features and encoded neighborhood."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
)

from brickyield.settings import ROW_KEY
from brickyield.sources.outputs import Version

FEATURES = ("rooms", "garages", "useful_area", "interior_quality", "tier")
# Sentinel below every valid value, so a single split isolates the units with a missing feature.
MISSING = -1.0
# The forest samples per partition, so partitioning depends only on the data to keep fits reproducible.
ROWS_PER_PARTITION = 1_000_000
MIN_PARTITIONS = 8


@dataclass(frozen=True)
class PriceForest:
    """A fitted random forest and the price range of its training data."""

    model: RandomForestRegressionModel
    lowest: float
    highest: float

    @classmethod
    def fit(
        cls,
        encoded_df: DataFrame,
        label_col: str,
        n_trees: int = 20,
        max_depth: int = 8,
        seed: int = 0,
    ) -> PriceForest:
        """Fit the forest on rows that have the label, ``tier`` and ``indicators``."""
        n_rows, min_price, max_price = encoded_df.agg(
            count("*"), F.min(label_col), F.max(label_col)
        ).first()
        if n_rows == 0:
            raise ValueError("The forest has no labelled rows to learn from")
        n_partitions = max(math.ceil(n_rows / ROWS_PER_PARTITION), MIN_PARTITIONS)
        training_df = encoded_df.repartition(
            n_partitions, *ROW_KEY
        ).sortWithinPartitions(*ROW_KEY)
        forest = RandomForestRegressor(
            labelCol=label_col,
            numTrees=n_trees,
            maxDepth=max_depth,
            maxBins=64,
            minInstancesPerNode=3,
            featureSubsetStrategy="0.7",
            seed=seed,
        )
        return cls(
            forest.fit(training_df.select(label_col, _features().alias("features"))),
            min_price,
            max_price,
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a non-null prediction column to encoded rows."""
        scored = self.model.transform(df.withColumn("features", _features()))
        # Clip to the training range: averaging leaf values can exceed it through rounding error.
        price = least(greatest("prediction", lit(self.lowest)), lit(self.highest))
        return scored.select(*df.columns, price.alias(output_col))

    def save(self, version: Version) -> None:
        """Save the forest and its price range for later scoring."""
        self.model.save(version.path("forest"))
        version.write_json("price_range", [self.lowest, self.highest])

    @classmethod
    def load(cls, version: Version) -> PriceForest:
        """Load a forest written by ``save``."""
        model = RandomForestRegressionModel.load(version.path("forest"))
        return cls(model, *version.read_json("price_range"))


def _features() -> Column:
    numeric_features = array(*(coalesce(name, lit(MISSING)) for name in FEATURES))
    return array_to_vector(
        concat(numeric_features, col("indicators").cast("array<double>"))
    )
