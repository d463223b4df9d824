"""Survival and classification models of sales that account for censored (unsold) listings.

Both are fitted with Spark ML. The group means are nearly collinear, which stalls its optimiser, so
the features are whitened before fitting and the coefficients are transformed back afterwards.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vector
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from brickyield.models.linear import LinearModel
from brickyield.models.moments import Moments, compute_moments, training_rows
from brickyield.models.solvers import compute_whitening_matrix
from brickyield.settings import TIME_MODEL, ModelSpec
from brickyield.sources.scratch import materialize

SALE_HORIZON_DAYS = 90
_CONVERGENCE_PARAMS = {"maxIter": 500, "tol": 1e-9}


def fit_median_days(featured: DataFrame, spec: ModelSpec = TIME_MODEL) -> LinearModel:
    """Fit a Weibull survival model that predicts the median days to sell.

    Unsold listings are right-censored: their time to sale exceeds their time on market so far.
    """
    train_df, moments = _prepare_training_data(
        featured.filter(col(spec.label) > 0), spec
    )
    if train_df.filter(col("sold") == 1).isEmpty():
        return LinearModel.unfitted(spec)
    # Scale the label by its mean so that the optimiser starts close to the optimum.
    label_mean = float(moments.means[-1])
    labelled_df = _whiten(train_df, moments).withColumn(
        "label", col(spec.label) / label_mean
    )
    model = AFTSurvivalRegression(censorCol="sold", **_CONVERGENCE_PARAMS).fit(
        labelled_df
    )
    log_median = (
        model.intercept + math.log(label_mean) + model.scale * math.log(math.log(2))
    )
    return _unwhiten(log_median, model.coefficients, moments, "log")


def fit_sale_chance(
    featured: DataFrame,
    horizon_days: float = SALE_HORIZON_DAYS,
    spec: ModelSpec = TIME_MODEL,
) -> LinearModel:
    """Fit a logistic regression for the probability of selling within the horizon.

    Unsold listings that have not passed the horizon are excluded, as their outcome is unknown.
    """
    within_horizon = col(spec.label) <= horizon_days
    train_df, moments = _prepare_training_data(
        featured.filter((col("sold") == 1) | ~within_horizon), spec
    )
    if moments.rows == 0:
        return LinearModel.unfitted(spec)
    labelled_df = _whiten(train_df, moments).withColumn(
        "label", within_horizon.cast("double")
    )
    model = LogisticRegression(family="binomial", **_CONVERGENCE_PARAMS).fit(
        labelled_df
    )
    return _unwhiten(model.intercept, model.coefficients, moments, "logit")


def _prepare_training_data(
    featured: DataFrame, spec: ModelSpec
) -> tuple[DataFrame, Moments]:
    spec = replace(spec, sold_only=False)
    train_df = training_rows(featured.filter(col("sold").isin(0, 1)), spec)
    train_df = materialize(train_df.select("sold", *spec.variables), "training")
    return train_df, compute_moments(train_df, spec)


def _whitening_basis(moments: Moments) -> np.ndarray:
    """Return the whitening matrix, or a single zero column if all features are constant.

    Spark ML requires at least one feature.
    """
    basis = compute_whitening_matrix(moments.covariance[:-1, :-1])
    return basis if basis.size else np.zeros((len(basis), 1))


def _whiten(df: DataFrame, moments: Moments) -> DataFrame:
    features = moments.spec.features
    feature_means = zip(features, moments.means[:-1].tolist(), strict=True)
    centred_df = df.withColumns(
        {name: col(name) - mean for name, mean in feature_means}
    )
    component_exprs = [
        " + ".join(
            f"{name} * {factor!r}D"
            for name, factor in zip(features, column, strict=True)
        )
        for column in _whitening_basis(moments).T.tolist()
    ]
    return centred_df.withColumn(
        "features", array_to_vector(array(*map(expr, component_exprs)))
    )


def _unwhiten(
    intercept: float, coefficients: Vector, moments: Moments, link: str
) -> LinearModel:
    weights = _whitening_basis(moments) @ coefficients.toArray()
    weights_by_feature = dict(zip(moments.spec.features, weights.tolist(), strict=True))
    uncentred_intercept = float(intercept - weights @ moments.means[:-1])
    return LinearModel(uncentred_intercept, weights_by_feature, moments.spec.caps, link)
