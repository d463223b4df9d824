"""Least squares and Lasso from sufficient statistics (sums of products), aggregated in one pass.

The sums are additive, so one pass over the listings serves every model, fold and penalty, and a
stream can update them incrementally. Group means are constant within a neighborhood, so they are
applied only when the per-neighborhood sums are pooled and need not be joined to the listings.

Uncentred sums lose precision when a variable's spread is tiny relative to its magnitude. If such a
variable is detected, the rows are aggregated again with that variable centred.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import combinations_with_replacement
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from brickyield.functions.numbers import cap_column
from brickyield.models.linear import LinearModel
from brickyield.models.solvers import denoise_covariance, lasso, least_squares
from brickyield.operators.cleaning import apply_caps
from brickyield.settings import GROUP_MEANS, ModelSpec

# Expected relative rounding error in a sum of products.
SUM_PRECISION = 1e-14
# A variable is centred if its variance is below this fraction of its mean square.
LOW_VARIANCE_THRESHOLD = 1e-5
_ONE = "_one"

Found = TypeVar("Found")


def is_training_row(spec: ModelSpec, variables: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with an eligible sale status and no nulls in ``variables``."""
    required_cols = spec.variables if variables is None else variables
    status_filter = col("sold") == 1 if spec.sold_only else lit(True)
    not_null_checks = (
        cap_column(name, spec.caps).isNotNull() for name in required_cols
    )
    return reduce(operator.and_, not_null_checks, status_filter)


def training_rows(listings: DataFrame, spec: ModelSpec) -> DataFrame:
    """Filter to eligible rows with a non-null label and features, then apply the model's caps."""
    return apply_caps(listings.filter(is_training_row(spec)), spec.caps)


def sum_products(
    df: DataFrame,
    group_cols: Sequence[str],
    specs: Sequence[ModelSpec],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``extra_aggs`` and each model's product sums over its training rows, per group."""
    terms, sum_exprs = {}, []
    for spec in specs:
        row_vars = _row_level_variables(spec)
        values = [
            cap_column(name, spec.caps) - spec.origin.get(name, 0.0)
            for name in row_vars[1:]
        ]
        is_training = is_training_row(spec, row_vars[1:])
        for i, value in enumerate([lit(1.0), *values]):
            terms[f"_{spec.prefix}_{i}"] = when(is_training, value).otherwise(0.0)
        sum_exprs += [
            f"sum(_{spec.prefix}_{i} * _{spec.prefix}_{j}) AS {spec.prefix}_{i}_{j}"
            for i, j in combinations_with_replacement(range(len(row_vars)), 2)
        ]
    return (
        df.withColumns(terms)
        .groupBy(*group_cols)
        .agg(*extra_aggs, *map(expr, sum_exprs))
    )


def pool(sums: DataFrame, spec: ModelSpec) -> Moments:
    """Pool ``sum_products`` output into overall moments. ``sums`` must include the group means."""
    (triangle,) = _with_group_features(sums, spec).agg(_pool_product_sums(spec)).first()
    return Moments.from_triangle(spec, triangle)


def pool_by(sums: DataFrame, spec: ModelSpec, part: str, parts: int) -> list[Moments]:
    """Like ``pool``, but separately for each value 0 to ``parts - 1`` of the column ``part``."""
    triangles = dict(
        _with_group_features(sums, spec)
        .groupBy(part)
        .agg(_pool_product_sums(spec))
        .collect()
    )
    return [
        Moments.from_triangle(spec, triangles.get(part_id)) for part_id in range(parts)
    ]


def compute_moments(df: DataFrame, spec: ModelSpec) -> Moments:
    """Compute the moments of the training rows in any DataFrame that has the model's columns."""

    def aggregate(specs: Sequence[ModelSpec]) -> tuple[Moments, list[list[Moments]]]:
        moments = pool(sum_products(df, group_features(spec), specs), specs[0])
        return moments, [[moments]]

    return compute_stable_moments(aggregate, [spec])[0]


def compute_stable_moments(
    aggregate: Callable[[Sequence[ModelSpec]], tuple[Found, list[list[Moments]]]],
    specs: Sequence[ModelSpec],
) -> tuple[Found, list[list[Moments]]]:
    """Run ``aggregate``, then rerun it with low-variance variables centred if there are any.

    ``aggregate`` returns an auxiliary result and each model's moments per subset, such as a fold.
    """
    result, moments = aggregate(specs)
    centred_specs = list(map(_recenter_spec, moments))
    return (
        (result, moments) if centred_specs == list(specs) else aggregate(centred_specs)
    )


def group_features(spec: ModelSpec) -> list[str]:
    """Return the model's features that are constant within a neighborhood."""
    return [name for name in spec.variables if name in GROUP_MEANS]


def _recenter_spec(parts: Sequence[Moments]) -> ModelSpec:
    spec, origin = parts[0].spec, {}
    for part in (part for part in parts if part.rows):
        sum_squares = np.diag(part.sums)[1:]
        totals = part.sums[0, 1:]
        for i in np.flatnonzero(
            sum_squares - totals**2 / part.rows < LOW_VARIANCE_THRESHOLD * sum_squares
        ):
            origin[spec.variables[i]] = float(part.means[i])
    return replace(spec, origin={**spec.origin, **origin})


def _with_group_features(sums: DataFrame, spec: ModelSpec) -> DataFrame:
    return sums.dropna(subset=group_features(spec))


def _row_level_variables(spec: ModelSpec) -> list[str]:
    return [_ONE, *(name for name in spec.variables if name not in GROUP_MEANS)]


def _pool_product_sums(spec: ModelSpec) -> Column:
    """Build the aggregate expression for the upper triangle of the product-sum matrix.

    Products with a group mean are computed by scaling the corresponding constant-term sums.
    """
    row_vars = _row_level_variables(spec)
    sum_exprs = []
    for pair in combinations_with_replacement((_ONE, *spec.variables), 2):
        i, j = sorted(row_vars.index(name) if name in row_vars else 0 for name in pair)
        means = [
            f"({name} - {spec.origin.get(name, 0.0)!r}D)"
            for name in pair
            if name not in row_vars
        ]
        product = " * ".join([f"{spec.prefix}_{i}_{j}", *means])
        sum_exprs.append(f"coalesce(sum({product}), 0)")
    return expr(f"array({', '.join(sum_exprs)})")


@dataclass(frozen=True)
class Moments:
    """Sums of pairwise products of the constant 1, a model's features and its label.

    Each variable is shifted by its ``spec.origin`` value first.
    """

    spec: ModelSpec
    sums: np.ndarray

    @classmethod
    def from_triangle(cls, spec: ModelSpec, upper: Sequence[float] | None) -> Moments:
        """Build moments from a row-major upper triangle. ``None`` represents an empty dataset."""
        size = len(spec.variables) + 1
        sums = np.zeros((size, size))
        sums[np.triu_indices(size)] = upper or 0.0
        return cls(spec, sums + np.triu(sums, 1).T)

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.spec, self.sums + other.sums)

    @property
    def rows(self) -> int:
        """The number of training rows."""
        return int(self.sums[0, 0])

    @property
    def means(self) -> np.ndarray:
        """The feature means, followed by the label mean."""
        origin = [self.spec.origin.get(name, 0.0) for name in self.spec.variables]
        return origin + self.sums[0, 1:] / self.rows

    @cached_property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix, with exact zeros for constant variables."""
        mean_products = self.sums[1:, 1:] / self.rows
        offsets = self.sums[0, 1:] / self.rows
        # Group means are floating-point sums too, so equal means can differ by rounding error.
        mean_roundoff = (
            SUM_PRECISION * self.means * np.isin(self.spec.variables, list(GROUP_MEANS))
        )
        error_bounds = (
            SUM_PRECISION * np.diag(mean_products) + self.rows**0.5 * mean_roundoff**2
        )
        return denoise_covariance(
            mean_products - np.outer(offsets, offsets), error_bounds
        )

    def fit(self, alpha: float | None = None) -> LinearModel:
        """Fit a model by minimising half the MSE plus ``alpha`` times the weights' L1 norm."""
        if self.rows == 0:
            return LinearModel.unfitted(self.spec)
        alpha = self.spec.alpha if alpha is None else alpha
        gram = self.covariance[:-1, :-1]
        cross_cov = self.covariance[:-1, -1]
        weights = (
            lasso(gram, cross_cov, alpha)
            if alpha > 0
            else least_squares(gram, cross_cov)
        )
        intercept = float(self.means[-1] - weights @ self.means[:-1])
        weights_by_feature = dict(
            zip(self.spec.features, weights.tolist(), strict=True)
        )
        return LinearModel(intercept, weights_by_feature, self.spec.caps)

    def rmse(self, model: LinearModel) -> float | None:
        """Compute the model's root mean squared error on the rows these moments summarise."""
        if self.rows == 0 or model.intercept is None:
            return None
        residual_weights = np.array(
            [*(-model.weights[name] for name in self.spec.features), 1.0]
        )
        bias = residual_weights @ self.means - model.intercept
        return float(
            np.sqrt(
                max(residual_weights @ self.covariance @ residual_weights, 0.0)
                + bias**2
            )
        )
