"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

Each document has a *rating*, a weighted sum of its text features. The probability that one document
is preferred to another is the sigmoid of their rating difference. Ratings are only defined up to an
additive constant, so documents are filtered by their rating quantile within the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, exp

from brickyield.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    sum_segments,
    sorted_distinct,
)
from brickyield.llm.documents import map_texts
from brickyield.llm.training import (
    minimize_adam,
    sample_labelled_documents,
    publish_model,
    load_model_fields,
    sigmoid,
)
from brickyield.llm.words import tokenize_on_whitespace

# Word categories whose frequencies are used as features. They suit any space-delimited language.
WORD_PATTERNS = {
    "plain": r"^\pL[\p{Ll}\p{Lo}\pM]*[.,]?$",
    "short": r"^\pL{1,3}$",
    "overlong": r".{25}",
    "capitalised": r"^\p{Lu}",
    "shouted": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "letterless": r"^\PL+$",
    "with_digit": r"\pN",
    "with_symbol": r"[\pS#%&*@\\_]",
    "with_punctuation_run": r"[\pP\pS]{2}",
    "ending_a_sentence": r"\pL[.?!]$",
}
FEATURE_NAMES = (*WORD_PATTERNS, "same_as_previous", "seen_before", "brevity")
# Added to the word count in each denominator, so very short texts avoid extreme frequencies.
SMOOTHING_WORDS = 3
# Ratings are quantized to this many steps over the range the weights allow, so exact quantiles
# can be computed for any corpus from a histogram of bounded size.
RATING_STEPS = 10_000
# The score of a document whose rating equals the threshold.
SCORE_AT_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, the rating threshold (``cut``) and the fraction of documents below it."""

    weights: np.ndarray
    cut: float
    rejected_share: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        column: str = "quality",
        population: DataFrame | None = None,
        reject_share: float | None = None,
        max_examples: int = 10_000,
        pairs: int = 40_000,
        seed: int = 0,
    ) -> QualityModel:
        """Fit on ``pairs`` preference pairs sampled from at most ``max_examples`` labelled texts.

        In each pair, the text with the higher value in ``column`` is preferred. The threshold is
        the ``reject_share`` quantile of the ratings of all of ``population`` (default: ``docs``);
        ties at that quantile are accepted. By default, use the quantile that best separates
        examples labelled 0 from the rest. With no pairs, every document is rated 0 and accepted.
        """
        features_col = map_texts(
            lambda: _extract_feature_lists, "traits array<double>"
        )["traits"]
        sample = sample_labelled_documents(docs, labels, column, max_examples)
        examples_df = sample.select(
            concat(array(col("label").cast("double"), "class_size"), features_col)
        )
        examples = np.array(sorted(row[0] for row in examples_df.collect())).reshape(
            -1, 2 + len(FEATURE_NAMES)
        )
        targets = examples[:, 0]
        class_sizes = examples[:, 1]
        features = examples[:, 2:]

        winners, losers = _sample_preference_pairs(
            targets, pairs, np.random.default_rng(seed)
        )
        weights = fit_bradley_terry(features[winners] - features[losers])
        ratings, cdf = _compute_rating_cdf(
            docs if population is None else population, weights
        )
        if reject_share is None:
            _, class_idx, sample_counts = np.unique(
                targets, return_inverse=True, return_counts=True
            )
            is_positive = (targets > 0) | (len(winners) == 0)
            threshold = _find_best_threshold(
                _compute_ratings(weights, features),
                is_positive,
                class_sizes / sample_counts[class_idx],
            )
            reject_share = cdf[np.searchsorted(ratings, threshold)]
        threshold_idx = np.searchsorted(cdf, reject_share, side="right") - 1
        bounds = np.concatenate([ratings[:1] - 1, ratings, ratings[-1:] + 1])[
            threshold_idx:
        ][:2]
        return cls(weights, float(bounds.mean()), float(cdf[threshold_idx]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``rating`` and a 0-1 ``score`` that equals ``SCORE_AT_THRESHOLD`` at the threshold.

        Empty texts are not special-cased: they have zero word frequencies and maximum brevity.
        """
        logit = (
            col("rating")
            - self.cut
            + math.log(SCORE_AT_THRESHOLD / (1 - SCORE_AT_THRESHOLD))
        )
        rated = docs.withColumn("rating", _rating_column(self.weights))
        return rated.withColumn("score", 1 / (1 + exp(-logit)))

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter out documents rated below the threshold."""
        return docs.filter(_rating_column(self.weights) >= self.cut)

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Publish the model with its threshold, so later runs filter new documents consistently."""
        weights = dict(zip(FEATURE_NAMES, self.weights.tolist(), strict=True))
        publish_model(
            spark, output_dir, "quality", **{**vars(self), "weights": weights}
        )

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> QualityModel:
        """Load the latest model that ``save`` published to ``output_dir``."""
        fields = load_model_fields(spark, output_dir, "quality")
        weights = np.array([fields["weights"][feature] for feature in FEATURE_NAMES])
        return cls(weights, fields["cut"], fields["rejected_share"])


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per feature, with values in [0, 1]."""
    words = tokenize_on_whitespace(texts)
    word_counts = np.diff(words.offsets)
    vocab_size = max(len(words.vocabulary), 1)
    counts = []
    for pattern in WORD_PATTERNS.values():
        matches = pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        counts.append(sum_segments(matches[words.codes], words.offsets))
    text_word_keys = offsets_to_row_indices(words.offsets) * vocab_size + words.codes
    counts.append(sum_segments(np.diff(text_word_keys, prepend=-1) == 0, words.offsets))
    distinct_word_rows = sorted_distinct(text_word_keys) // vocab_size
    counts.append(word_counts - np.bincount(distinct_word_rows, minlength=len(texts)))
    counts.append(np.full(len(texts), SMOOTHING_WORDS))
    return np.column_stack(counts) / (word_counts + SMOOTHING_WORDS)[:, None]


def fit_bradley_terry(feature_diffs: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    """Fit weights that minimize logistic loss on winner-minus-loser feature differences."""
    weights = np.zeros(feature_diffs.shape[1])

    def compute_gradients() -> list[np.ndarray]:
        error_probs = sigmoid(-feature_diffs @ weights)
        return [
            ridge * weights - error_probs @ feature_diffs / max(len(feature_diffs), 1)
        ]

    minimize_adam([weights], compute_gradients, steps=400, rate=0.5)
    return weights


def _extract_feature_lists(texts: pa.Array) -> dict:
    return {
        "traits": to_list_array(
            extract_text_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURE_NAMES),
        )
    }


def _sample_preference_pairs(
    labels: np.ndarray, num_pairs: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample winner indices, each with a lower-labelled loser. ``labels`` must be ascending."""
    num_lower = np.searchsorted(labels, labels)
    winners = rng.choice(np.flatnonzero(num_lower), num_pairs if num_lower.any() else 0)
    return winners, rng.integers(num_lower[winners])


def _compute_ratings(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    step = max(np.abs(weights).sum(), 1.0) / RATING_STEPS
    return np.round(features @ weights / step) * step


def _rating_column(weights: np.ndarray) -> Column:
    def rate_batch(texts: pa.Array) -> dict:
        return {"rating": _compute_ratings(weights, extract_text_features(texts))}

    return map_texts(lambda: rate_batch, "rating double")["rating"]


def _compute_rating_cdf(
    docs: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct ratings and the fraction of documents below each, plus a final 1."""
    histogram = (
        docs.select(_rating_column(weights).alias("rating"))
        .groupBy("rating")
        .count()
        .collect()
    )
    ratings, counts = np.array(sorted(histogram) or [(0.0, 1)]).T
    return ratings, np.append(0, np.cumsum(counts)) / counts.sum()


def _find_best_threshold(
    ratings: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
) -> float:
    """Return the midpoint between adjacent ratings that minimizes weighted classification error."""
    unique_ratings, inverse = np.unique(ratings, return_inverse=True)
    errors = np.append(
        0, np.cumsum(np.bincount(inverse, np.where(is_positive, weights, -weights)))
    )
    best_idx = errors.argmin()
    return unique_ratings[best_idx - 1 : best_idx + 1].mean() if best_idx else -math.inf
