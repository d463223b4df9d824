"""Cross-validation whose number of data passes is independent of the number of folds and models."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from brickyield.functions.errors import (
    censored_percentage_error,
    censored_residuals,
    floored_percentage_error,
    percentage_error,
)
from brickyield.functions.numbers import cap_column
from brickyield.models.folds import CONTIGUOUS_FOLDS, SHUFFLED_FOLDS, Folds, with_folds
from brickyield.models.linear import LinearModel, Predictor
from brickyield.models.moments import (
    Moments,
    group_features,
    is_training_row,
    compute_stable_moments,
    pool_by,
    sum_products,
)
from brickyield.models.valuation import VALUATION_MODELS, aggregate_training_stats
from brickyield.operators.cleaning import apply_caps
from brickyield.operators.joins import join_lookup
from brickyield.operators.neighborhoods import merge_aggregates, with_group_means
from brickyield.operators.ordering import find_keys_at_positions
from brickyield.session import run_concurrently, create_small_df
from brickyield.settings import (
    GROUP_MEANS,
    PRICE_CAPS,
    RARE_THRESHOLD,
    ROW_KEY,
    Caps,
    ModelSpec,
)
from brickyield.sources.scratch import materialize

SCORE_COLUMNS = ("actual", "predicted", "error")


def prediction_by_fold(models: Sequence[LinearModel], fold_col: str = "fold") -> Column:
    """Build an expression that scores each row with the model at its fold index."""

    def select_by_fold(coefficients: list[float | None]) -> Column:
        literals = [
            "double(NULL)" if value is None else f"{value!r}D" for value in coefficients
        ]
        return expr(f"get(array({', '.join(literals)}), {fold_col})")

    terms = (
        select_by_fold([model.weights[name] for model in models])
        * cap_column(name, models[0].caps)
        for name in models[0].weights
    )
    return sum(terms, select_by_fold([model.intercept for model in models]))


def relative_error(label_col: str, predicted: Column) -> Column:
    """Return the prediction's percentage error, which is one-sided for censored time on market."""
    if label_col == "time_on_market":
        return censored_percentage_error(col(label_col), predicted, col("sold"))
    return percentage_error(col(label_col), predicted)


def time_residuals(features_df: DataFrame, model: Predictor) -> DataFrame:
    """Compute a time-on-market model's censored residuals for sold and unsold listings."""
    scored_df = model.predict(
        features_df.filter(col("sold").isin(0, 1)), "predicted_days"
    )
    sold = col("sold")
    actual = col("time_on_market")
    predicted = col("predicted_days")
    return scored_df.select(*ROW_KEY, sold, actual, predicted).withColumns(
        censored_residuals(actual, predicted, sold)
    )


@dataclass(frozen=True)
class CrossValidation:
    """Cross-validation of one model over contiguous folds, using each fold's moments.

    ``rows`` may also contain rows outside this model's training set. The group means come from
    all listings; ``FeatureValidation`` recomputes them per fold.
    """

    spec: ModelSpec
    rows: DataFrame
    folds: Sequence[Moments]

    @classmethod
    def prepare(
        cls,
        features_df: DataFrame,
        specs: Sequence[ModelSpec],
        num_folds: int = CONTIGUOUS_FOLDS,
    ) -> list[CrossValidation]:
        """Split each model's training rows into folds and compute moments in shared passes."""
        required_cols = dict.fromkeys(
            [*ROW_KEY, "sold", *(n for spec in specs for n in spec.variables)]
        )
        train_df = features_df.filter(reduce(operator.or_, map(is_training_row, specs)))
        splits = [_training_folds(spec, num_folds) for spec in specs]
        df = with_folds(
            materialize(train_df.select(*required_cols), "training"), *splits
        )
        group_cols = [
            *(split.name for split in splits),
            *sorted({n for s in specs for n in group_features(s)}),
        ]

        def aggregate(
            specs: Sequence[ModelSpec],
        ) -> tuple[DataFrame, list[list[Moments]]]:
            sums_df = sum_products(df, group_cols, specs)
            sums_df = materialize(sums_df, "sums") if len(specs) > 1 else sums_df
            return sums_df, _pool_folds(sums_df, specs, splits)

        _, moments = compute_stable_moments(aggregate, specs)
        return [
            cls(spec, df, fold_moments)
            for spec, fold_moments in zip(specs, moments, strict=True)
        ]

    @property
    def moments(self) -> Moments:
        """The moments of all training rows."""
        return reduce(operator.add, self.folds)

    def held_out_error(self, alpha: float | None = None) -> Column:
        """Return the label minus its out-of-fold prediction, or null for rows with no fold."""
        models = [
            reduce(operator.add, [*self.folds[:fold], *self.folds[fold + 1 :]]).fit(
                alpha
            )
            for fold in range(len(self.folds))
        ]
        return self._actual - prediction_by_fold(models, _fold_column(self.spec))

    def trial(self, name: str | float, alpha: float | None = None) -> Column:
        """Build a struct of each row's out-of-fold errors, for ``mean_errors``."""
        error = self.held_out_error(alpha)
        pct_error = floored_percentage_error(self._actual, self._actual - error)
        return _trial_struct(name, _fold_column(self.spec), error, pct_error)

    def compare_penalties(self, alphas: Sequence[float]) -> DataFrame:
        """Report each penalty's mean fold errors and its active feature count on all rows."""

        def count_active_features(alpha: float) -> tuple[float, int]:
            return alpha, sum(map(bool, self.moments.fit(alpha).weights.values()))

        alphas = sorted(set(map(float, alphas)))
        errors_df = (
            mean_errors(self.rows, [self.trial(alpha, alpha) for alpha in alphas])
            .groupBy(col("model_name").alias("alpha"))
            .agg(avg("mae").alias("mae"), avg("mse").alias("mse"))
        )
        schema = "alpha double, kept_features int"
        counts_df = create_small_df(
            self.rows.sparkSession, map(count_active_features, alphas), schema
        )
        return counts_df.join(errors_df, "alpha", "left").select(
            "alpha", "mae", "mse", "kept_features"
        )

    def conformal_margin(self, coverage_pct: int = 90) -> float | None:
        """Compute the conformal prediction interval's half-width from out-of-fold errors."""

        def quantile_index(row_count: int) -> list[int]:
            return [
                min(math.ceil(Fraction(coverage_pct, 100) * (row_count + 1)), row_count)
                - 1
            ]

        quantiles = find_keys_at_positions(
            self.rows,
            struct(F.abs(self.held_out_error()).alias("error")),
            quantile_index,
        )
        return quantiles[0]["error"] if quantiles else None

    @property
    def _actual(self) -> Column:
        return cap_column(self.spec.label, self.spec.caps)


@dataclass(frozen=True)
class FeatureValidation:
    """Shuffled cross-validation with out-of-fold groups, group means and least-squares fits.

    This evaluates a feature set without target leakage from held-out labels into the group means.
    Both sold and unsold listings are included, and only the lookup's caps are applied.
    """

    rows: DataFrame
    models: dict[str, list[LinearModel]]

    @classmethod
    def prepare(
        cls,
        listings: DataFrame,
        specs: Sequence[ModelSpec],
        caps: Caps = PRICE_CAPS,
        *,
        threshold: int = RARE_THRESHOLD,
        num_folds: int = SHUFFLED_FOLDS,
        seed: int = 0,
    ) -> FeatureValidation:
        """Assign listings to folds, aggregate each fold once and derive out-of-fold statistics.

        The listings must already have neighborhoods assigned.
        """
        split = Folds.shuffled(ROW_KEY, num_folds, seed)
        df = with_folds(apply_caps(listings, caps), split)

        def aggregate(
            specs: Sequence[ModelSpec],
        ) -> tuple[DataFrame, list[list[Moments]]]:
            lookups_df = _compute_out_of_fold_stats(
                aggregate_training_stats(df, specs, caps, by=["fold"]),
                num_folds,
                threshold,
            )
            return lookups_df, _pool_folds(lookups_df, specs, [split] * len(specs))

        return cls.of(
            df,
            *compute_stable_moments(
                aggregate, [spec.on_all_listings() for spec in specs]
            ),
        )

    @classmethod
    def of(
        cls, df: DataFrame, lookups_df: DataFrame, moments: Sequence[Sequence[Moments]]
    ) -> FeatureValidation:
        """Join each row to its out-of-fold group means, and fit each fold's models."""
        join_keys = ["fold", "neighborhood"]
        means_df = lookups_df.select(*join_keys, "listings", *GROUP_MEANS)
        held_out_df = join_lookup(
            df.drop(*GROUP_MEANS), means_df, join_keys, "left", weight="listings"
        )
        return cls(
            held_out_df,
            {m[0].spec.name: [fold.fit(alpha=0) for fold in m] for m in moments},
        )

    def trial(self, spec: ModelSpec) -> Column:
        """Build a struct of each row's out-of-fold errors, for ``mean_errors``."""
        predicted = prediction_by_fold(self.models[spec.name])
        error = col(spec.label) - predicted
        return _trial_struct(
            spec.name, "fold", error, relative_error(spec.label, predicted)
        )

    def errors(self, spec: ModelSpec) -> DataFrame:
        """Add each row's prediction and error, both out-of-fold and from the first fold's model."""
        models = self.models[spec.name]
        scored_df = self.rows.withColumn("predicted", prediction_by_fold(models))
        scored_df = _with_errors(models[0].predict(scored_df, "first_fit"), spec.label)
        return scored_df.withColumn(
            "first_fit_error", relative_error(spec.label, col("first_fit"))
        )

    def errors_of(self, model: Predictor, label_col: str) -> DataFrame:
        """Add each row's prediction and error from a pretrained model, without refitting it."""
        return _with_errors(model.predict(self.rows, "predicted"), label_col)

    def errors_side_by_side(
        self, models: Mapping[str, tuple[Predictor, str]]
    ) -> DataFrame:
        """Apply ``errors_of`` to several (model, label) pairs in one pass.

        Each key of ``models`` is the prefix for that model's ``SCORE_COLUMNS``.
        """
        df = self.rows
        for prefix, (model, label_col) in models.items():
            scored_df = replace(self, rows=df).errors_of(model, label_col)
            df = scored_df.withColumnsRenamed(
                {name: prefix + name for name in SCORE_COLUMNS}
            )
        return df


def mean_errors(df: DataFrame, trials: Sequence[Column]) -> DataFrame:
    """Aggregate error metrics for all trials by ``model_name`` and ``fold`` in one pass."""
    held_out_df = df.select(inline(array(*trials))).dropna(subset="fold")
    return held_out_df.groupBy("model_name", "fold").agg(
        count("relative").alias("scored"),
        avg(F.abs("error")).alias("mae"),
        avg(col("error") * col("error")).alias("mse"),
        avg("relative").alias("mape"),
    )


def mean_error_by_fold(
    errors_df: DataFrame,
    group_cols: Sequence[str] = (),
    prefixes: Sequence[str] = ("",),
) -> DataFrame:
    """Compute the scored row count and mean error for each fold.

    ``prefixes`` identifies each model's error column; its metric columns get the same prefix.
    """
    metrics = [
        agg_func(f"{prefix}error").alias(prefix + name)
        for prefix in prefixes
        for name, agg_func in (("scored", count), ("mean_error", avg))
    ]
    return errors_df.groupBy(*group_cols, "fold").agg(*metrics)


def feature_set_errors(
    listings: DataFrame,
    specs: Sequence[ModelSpec] = VALUATION_MODELS,
    caps: Caps = PRICE_CAPS,
    seed: int = 0,
) -> DataFrame:
    """Compute each feature set's mean errors on the same shuffled folds, by ``model_name``."""
    validation = FeatureValidation.prepare(listings, specs, caps, seed=seed)
    return _build_feature_report(
        mean_errors(validation.rows, list(map(validation.trial, specs)))
    )


def cross_validation_scores(validations: Sequence[CrossValidation]) -> DataFrame:
    """Report each fold's size and mean errors. The validations must be prepared together."""
    trials = [cv.trial(cv.spec.name) for cv in validations]
    return _build_score_report(mean_errors(validations[0].rows, trials), validations)


def validate_features_and_models(
    features_df: DataFrame, specs: Sequence[ModelSpec], caps: Caps = PRICE_CAPS
) -> tuple[DataFrame, DataFrame]:
    """Compute ``feature_set_errors`` and ``cross_validation_scores`` together.

    This takes four passes over the input, which should already be materialized.
    """
    shuffled_split = Folds.shuffled(ROW_KEY)
    num_models = len(specs)
    splits = [_training_folds(spec, CONTIGUOUS_FOLDS) for spec in specs]
    df = with_folds(features_df, shuffled_split, *splits)
    cv_group_cols = [*(split.name for split in splits), *GROUP_MEANS]
    feature_sets = [
        replace(spec.on_all_listings(), name=f"features_{spec.name}") for spec in specs
    ]

    def aggregate(
        all_specs: Sequence[ModelSpec],
    ) -> tuple[DataFrame, list[list[Moments]]]:
        sums_df = materialize(
            aggregate_training_stats(df, all_specs, caps, by=["fold", *cv_group_cols]),
            "sums",
        )
        model_moments, lookups_df = run_concurrently(
            df.sparkSession,
            lambda: _pool_folds(sums_df, all_specs[:num_models], splits),
            lambda: _compute_out_of_fold_stats(
                sums_df.drop(*cv_group_cols), shuffled_split.count, RARE_THRESHOLD
            ),
        )
        return lookups_df, model_moments + _pool_folds(
            lookups_df, all_specs[num_models:], [shuffled_split] * num_models
        )

    lookups_df, moments = compute_stable_moments(aggregate, [*specs, *feature_sets])
    validations = [
        CrossValidation(spec, df, fold_moments)
        for spec, fold_moments in zip(specs, moments)
    ]
    trials = {f"trial_{cv.spec.prefix}": cv.trial(cv.spec.name) for cv in validations}
    feature_cv = FeatureValidation.of(
        df.withColumns(trials), lookups_df, moments[num_models:]
    )
    errors_df = mean_errors(
        feature_cv.rows, [*map(col, trials), *map(feature_cv.trial, feature_sets)]
    )
    errors_df = create_small_df(df.sparkSession, errors_df.collect(), errors_df.schema)

    name_map = {
        feature_set.name: spec.name
        for feature_set, spec in zip(feature_sets, specs, strict=True)
    }
    feature_errors_df = errors_df.filter(col("model_name").isin(*name_map)).replace(
        name_map, subset="model_name"
    )
    return _build_feature_report(feature_errors_df), _build_score_report(
        errors_df, validations
    )


def _fold_column(spec: ModelSpec) -> str:
    return f"fold_{spec.prefix}"


def _training_folds(spec: ModelSpec, num_folds: int) -> Folds:
    return Folds(
        _fold_column(spec), when(is_training_row(spec), struct(*ROW_KEY)), num_folds
    )


def _pool_folds(
    sums_df: DataFrame, specs: Sequence[ModelSpec], splits: Sequence[Folds]
) -> list[list[Moments]]:
    tasks = (
        partial(pool_by, sums_df, s, split.name, split.count)
        for s, split in zip(specs, splits)
    )
    return run_concurrently(sums_df.sparkSession, *tasks)


def _compute_out_of_fold_stats(
    fold_stats_df: DataFrame, num_folds: int, threshold: int
) -> DataFrame:
    """For each fold, compute the aggregates and group means of all other folds."""
    other_folds = array_remove(sequence(lit(0), lit(num_folds - 1)), col("fold"))
    stats_df = merge_aggregates(
        fold_stats_df.withColumn("fold", explode(other_folds)), by=["fold"]
    )
    return with_group_means(materialize(stats_df, "tallies"), threshold, by=["fold"])


def _trial_struct(
    name: str | float, fold_col: str, error: Column, pct_error: Column
) -> Column:
    fields = {
        "model_name": lit(name),
        "fold": col(fold_col),
        "error": error,
        "relative": pct_error,
    }
    return struct(*(column.alias(field) for field, column in fields.items()))


def _with_errors(scored_df: DataFrame, label_col: str) -> DataFrame:
    error = relative_error(label_col, col("predicted"))
    return scored_df.withColumns({"actual": col(label_col), "error": error})


def _build_feature_report(errors_df: DataFrame) -> DataFrame:
    return errors_df.selectExpr("model_name", "fold", "scored", "mape AS mean_error")


def _build_score_report(
    errors_df: DataFrame, validations: Sequence[CrossValidation]
) -> DataFrame:
    fold_sizes = [
        (cv.spec.name, i, fold.rows)
        for cv in validations
        for i, fold in enumerate(cv.folds)
    ]
    folds_df = create_small_df(
        errors_df.sparkSession,
        fold_sizes,
        "model_name string, fold int, test_rows bigint",
    )
    return folds_df.join(errors_df.drop("scored"), ["model_name", "fold"], "left")
