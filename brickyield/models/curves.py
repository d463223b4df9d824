"""Descriptive price models: a piecewise linear fit on area, and per-group linear regressions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    least,
    lit,
    var_pop,
    when,
)

from brickyield.models.moments import compute_moments
from brickyield.session import create_small_df
from brickyield.settings import ModelSpec

AREA_KNOTS = tuple(range(0, 401, 50))
# Two features are treated as collinear if their squared correlation is this close to 1.
COLLINEARITY_TOLERANCE = 1e-12


def fit_piecewise_curve(
    listings: DataFrame, knots: Sequence[int] = AREA_KNOTS
) -> DataFrame:
    """Fit a continuous piecewise linear curve of price against area by least squares.

    Each segment's feature is the part of a listing's area that falls between its two knots, so its
    weight is the segment's slope. Area beyond the last knot is ignored.
    """
    area = col("useful_area")
    segments = {
        f"segment_{index}": bounds for index, bounds in enumerate(pairwise(knots))
    }
    segment_features = {
        name: greatest(least(area, lit(end)) - start, lit(0.0))
        for name, (start, end) in segments.items()
    }
    spec = ModelSpec("curve", "value", tuple(segments), alpha=0)
    model = compute_moments(
        listings.filter(area > 0).withColumns(segment_features), spec
    ).fit()

    points, fitted_value = [], model.intercept
    for name, (start, end) in segments.items():
        slope = model.weights[name]
        points.append((start, fitted_value, slope))
        fitted_value = None if slope is None else fitted_value + slope * (end - start)
    points.append((knots[-1], fitted_value, None))
    return create_small_df(
        listings.sparkSession, points, "knot int, fitted_value double, slope double"
    )


def fit_prices_by_group(listings: DataFrame, group_col: str) -> DataFrame:
    """Regress value on garages and area per group. Coefficients are null if the fit is not unique.

    The least-squares normal equations are solved with column expressions on aggregates, so this
    scales to any number and size of groups.
    """
    group_stats = (
        listings.dropna(subset=["value", "garages", "useful_area"])
        .groupBy(group_col)
        .agg(
            count("*").alias("listings"),
            *(avg(name).alias(name) for name in ("value", "garages", "useful_area")),
            _variance("garages").alias("garages_garages"),
            _variance("useful_area").alias("area_area"),
            covar_pop("garages", "useful_area").alias("garages_area"),
            covar_pop("garages", "value").alias("garages_value"),
            covar_pop("useful_area", "value").alias("area_value"),
        )
    )
    variance_product = expr("garages_garages * area_area")
    determinant = variance_product - expr("garages_area * garages_area")
    is_full_rank = (col("listings") >= 3) & (
        determinant > COLLINEARITY_TOLERANCE * variance_product
    )
    divisor = when(is_full_rank, determinant)
    garages_coef = (
        expr("area_area * garages_value - garages_area * area_value") / divisor
    )
    area_coef = (
        expr("garages_garages * area_value - garages_area * garages_value") / divisor
    )
    intercept = (
        col("value") - garages_coef * col("garages") - area_coef * col("useful_area")
    )
    return group_stats.select(
        group_col,
        "listings",
        intercept.alias("intercept"),
        garages_coef.alias("garages_coefficient"),
        area_coef.alias("area_coefficient"),
    )


def _variance(col_name: str) -> Column:
    """Return the population variance, forced to exactly 0 for a constant column.

    Merging partial aggregates does not otherwise guarantee an exact 0.
    """
    return when(F.min(col_name) < F.max(col_name), var_pop(col_name)).otherwise(0.0)
