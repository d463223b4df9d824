"""A toxicity classifier trained to be insensitive to identity terms.

The model is a logistic regression on hashed features (``cues``): unigrams, word stems and bigrams.
Its loss includes a counterfactual term (Garg et al., 2019): identity terms in the labelled texts are
swapped, and any change in the logit is penalised. This keeps an identity term from gaining weight
just because it co-occurs with abuse.

Repeats of a feature within a short passage also count, which distinguishes abuse from an incidental
match. Weights are non-negative, so adding benign words cannot offset an insult.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    sqrt,
    try_divide,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from brickyield.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_chunk_slices,
    sorted_distinct,
)
from brickyield.llm.documents import map_texts
from brickyield.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from brickyield.llm.training import (
    minimize_adam,
    sample_labelled_documents,
    publish_model,
    load_model_fields,
    sigmoid,
)
from brickyield.llm.words import (
    TokenizedTexts,
    hash_strings,
    ngram_hashes,
    tokenize_alphanumeric,
)
from brickyield.sources.scratch import materialize, scratch_scope

IdentityTerms = Sequence[Sequence[str]]

# Groups of interchangeable terms. The first term in each group is neutral.
IDENTITY_TERMS: IdentityTerms = (
    (
        "ordinary",
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "straight",
        "heterosexual",
    ),
    (
        "local",
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "other",
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "indian",
    ),
    ("typical", "deaf", "blind", "disabled", "autistic", "elderly", "female", "male"),
    ("person", "woman", "man", "girl", "boy", "jew", "immigrant", "refugee"),
    (
        "people",
        "women",
        "men",
        "muslims",
        "jews",
        "christians",
        "immigrants",
        "refugees",
    ),
)
STEM_CHARS = range(3, 9)
# A feature's value is its highest count in any window of PASSAGE_WORDS words, capped at MAX_REPEATS.
PASSAGE_WORDS, MAX_REPEATS = 200, 3
# A feature must be this many standard deviations more frequent in toxic than in non-toxic texts.
MIN_FEATURE_EVIDENCE = 3.5
# L1 penalty for a feature at the minimum z-score, in units of one example's loss. It decreases with
# the squared z-score, so among features that explain the same examples, the best supported is kept.
SPARSITY = 0.4
# Texts that share most of their bigrams share most of their features, so they count only once.
NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=2)
# Sample weights are rounded to multiples of 1 / _WEIGHT_STEPS so that sums are exact in any order.
_WEIGHT_STEPS = 2**30
_NO_FEATURE = 0
_CHUNK_BYTES = 1024**2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the feature hashes (``cues``), their weights, and the intercept."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        column: str = "toxic",
        counterfactual_weight: float = 1.0,
        identity_terms: IdentityTerms = IDENTITY_TERMS,
        max_examples: int = 10_000,
    ) -> ToxicityModel:
        """Train on the full text of at most ``max_examples`` documents labelled 0 or 1.

        Feature selection and extraction run in Spark. Near-duplicates with the same label count as
        a single example. If there are no toxic examples, no text scores above 0.5.
        """
        sample = sample_labelled_documents(docs, labels, column, max_examples)
        with scratch_scope():
            examples = _build_weighted_examples(sample)
            cues, z_scores = _select_toxic_features(examples)
            hits_col = map_texts(
                lambda: partial(_hits_with_counterfactuals, cues, identity_terms),
                "original array<int>, swapped array<int>, neutral array<int>",
            )
            sort_key = xxhash64("text").alias("order")
            training_df = examples.select(
                sort_key, "toxic", "weight", hits_col.alias("hits")
            )
            table = training_df.toArrow().sort_by(
                [("order", "ascending"), ("toxic", "ascending")]
            )
        hits = table["hits"].combine_chunks().flatten()
        is_toxic = table["toxic"].to_numpy()
        sample_weights = table["weight"].to_numpy()
        penalties = SPARSITY * (MIN_FEATURE_EVIDENCE / z_scores) ** 2
        return cls(
            cues,
            *_fit_weights(
                hits, is_toxic, sample_weights, penalties, counterfactual_weight
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1. Null or empty texts have no features and get the lowest score."""
        score_batch = partial(_score, self.cues, self.weights, self.bias)
        return docs.withColumn(
            "score", map_texts(lambda: score_batch, "score double")["score"]
        )

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Publish the model so that later runs can score new documents without the labels."""
        fields = {
            "cues": self.cues.tolist(),
            "weights": self.weights.tolist(),
            "bias": self.bias,
        }
        publish_model(spark, output_dir, "toxicity", **fields)

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> ToxicityModel:
        """Load the latest model that ``save`` published to ``output_dir``."""
        fields = load_model_fields(spark, output_dir, "toxicity")
        return cls(
            np.array(fields["cues"], np.int64),
            np.array(fields["weights"]),
            fields["bias"],
        )


def swap_identity_terms(
    texts: pa.Array, terms: IdentityTerms, neutral: bool = False
) -> pa.Array:
    """Lowercase the texts and replace each identity term with another from its group.

    The replacement is chosen by a hash of the text, or is the neutral term if ``neutral`` is set.
    """
    term_lookup = {
        term: (group, index)
        for group in terms
        for index, term in enumerate(group)
        if index
    }
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, term_lookup)) or '(?!)'})\b")

    def swap_terms(text: str) -> str:
        text_hash = xxh3_64_intdigest(text.encode())

        def get_replacement(match: re.Match) -> str:
            group, index = term_lookup[match[0]]
            return group[
                (
                    0
                    if neutral
                    else (index + 1 + text_hash % (len(group) - 1)) % len(group)
                )
            ]

        return pattern.sub(get_replacement, text)

    return pa.array(map(swap_terms, pc.utf8_lower(texts).to_pylist()), pa.string())


def _score(cues: np.ndarray, weights: np.ndarray, bias: float, texts: pa.Array) -> dict:
    rows, hits = _find_feature_hits(cues, tokenize_alphanumeric(texts))
    return {
        "score": sigmoid(
            bias + np.bincount(rows, weights[hits // MAX_REPEATS], len(texts))
        )
    }


def _iter_feature_hashes(
    words: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray | slice]]:
    """Yield each feature type's hashes, with an indexer for the feature that ends at each word."""
    for ngrams in ngram_hashes(words.hashes(), words.offsets, 2):
        yield ngrams.view(np.int64), slice(None)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    for stem_length in STEM_CHARS:
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, stem_length
        ).dictionary_encode()
        hashes = (~hash_strings(stems.dictionary)).view(np.int64)[
            stems.indices.to_numpy()
        ]
        yield np.where(lengths >= stem_length, hashes, _NO_FEATURE), words.codes


def _find_feature_hits(
    cues: np.ndarray, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, hit) pairs as two arrays.

    A *hit* encodes one counted occurrence of a feature: ``MAX_REPEATS`` times the feature index,
    plus 0 for the first occurrence, 1 for a second in the same passage, and so on.
    """
    n_words = max(len(words.codes), 1)
    n_features = max(len(cues), 1)
    matches = []
    for hashes, word_indexer in _iter_feature_hashes(words):
        feature_ids = (
            pc.index_in(hashes, pa.array(cues)).fill_null(-1).to_numpy()[word_indexer]
        )
        positions = np.flatnonzero(feature_ids >= 0)
        matches.append(feature_ids[positions].astype(np.int64) * n_words + positions)
    feature_ids, positions = np.divmod(
        sorted_distinct(np.concatenate(matches)), n_words
    )
    keys = offsets_to_row_indices(words.offsets)[positions] * n_features + feature_ids
    hits = []
    for repeat in range(MAX_REPEATS):
        first = slice(-repeat or None)
        last = slice(repeat, None)
        in_passage = (keys[first] == keys[last]) & (
            positions[last] - positions[first] < PASSAGE_WORDS
        )
        hits.append(keys[first][in_passage] * MAX_REPEATS + repeat)
    return np.divmod(sorted_distinct(np.concatenate(hits)), n_features * MAX_REPEATS)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield weighted feature counts per chunk: total, in toxic texts, and squared per text."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            chunk = batch[chunk_slice]
            words, is_toxic = tokenize_alphanumeric(chunk["text"]), chunk[
                "toxic"
            ].to_numpy(False)
            cues = sorted_distinct(
                np.concatenate([hashes for hashes, _ in _iter_feature_hashes(words)])
            )
            cues = cues[cues != _NO_FEATURE]
            rows, hits = _find_feature_hits(cues, words)
            feature_ids, repeats = np.divmod(hits, MAX_REPEATS)
            sample_weights = chunk["weight"].to_numpy()[rows]
            # The first n odd numbers sum to n squared.
            terms = {"hits": 1, "toxic": is_toxic[rows], "squares": 2 * repeats + 1}
            sums = {
                key: np.bincount(feature_ids, sample_weights * terms[key]).astype(float)
                for key in terms
            }
            yield pa.record_batch({"cue": cues, **sums})


def _build_weighted_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate on ``text`` and ``toxic``. Same-label near-duplicates share a ``weight`` of 1."""
    deduplicated = sample.select(
        "text", (col("label").cast("int") > 0).alias("toxic")
    ).distinct()
    examples = materialize(
        deduplicated.withColumn("doc_id", xxhash64("text", "toxic")), "examples"
    )
    groups = group_near_duplicates(examples, NEAR_DUPLICATE_CONFIG)
    group_size = count("*").over(Window.partitionBy("component_id", "toxic"))
    weight = F.round(_WEIGHT_STEPS / group_size) / _WEIGHT_STEPS
    weights = materialize(groups.select("doc_id", weight.alias("weight")), "weights")
    return examples.join(broadcast(weights), "doc_id")


def _select_toxic_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and z-scores of features significantly more frequent in toxic texts."""
    toxic_rate = (
        examples.selectExpr("sum(weight * int(toxic)) / sum(weight)").first()[0] or 0.0
    )
    counts = examples.mapInArrow(
        _count_features, "cue long, hits double, toxic double, squares double"
    )
    stddev = sqrt(F.sum("squares") * toxic_rate * (1 - toxic_rate))
    z_score = try_divide(F.sum("toxic") - F.sum("hits") * toxic_rate, stddev)
    feature_scores = counts.groupBy("cue").agg(z_score.alias("evidence"))
    ranked = feature_scores.filter(col("evidence") >= MIN_FEATURE_EVIDENCE).orderBy(
        desc("evidence"), "cue"
    )
    table = ranked.toArrow()
    return table["cue"].to_numpy(), table["evidence"].to_numpy()


def _hits_with_counterfactuals(
    cues: np.ndarray, terms: IdentityTerms, texts: pa.Array
) -> dict:
    """Return each text's ``original`` hits and the hits each counterfactual adds or removes."""
    stride = max(len(cues), 1) * MAX_REPEATS

    def find_hit_keys(variant_texts: pa.Array) -> np.ndarray:
        rows, hits = _find_feature_hits(cues, tokenize_alphanumeric(variant_texts))
        return rows * stride + hits

    def to_hit_lists(keys: np.ndarray) -> pa.ListArray:
        rows, hits = np.divmod(keys, stride)
        return to_list_array(
            hits.astype(np.int32),
            lengths_to_offsets(np.bincount(rows, None, len(texts))),
        )

    original = find_hit_keys(texts)
    columns = {"original": to_hit_lists(original)}
    for name, neutral in (("swapped", False), ("neutral", True)):
        counterfactual = find_hit_keys(swap_identity_terms(texts, terms, neutral))
        columns[name] = to_hit_lists(
            np.setxor1d(original, counterfactual, assume_unique=True)
        )
    return columns


@dataclass(frozen=True)
class _SparseMatrix:
    """An examples-by-features matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    cues: np.ndarray
    values: np.ndarray | float
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.cues], self.shape[0])

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.cues, self.values * errors[self.rows], self.shape[1])


def _fit_weights(
    hits: Sequence[pa.ListArray],
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    penalties: np.ndarray,
    counterfactual_weight: float,
) -> tuple[np.ndarray, float]:
    """Minimise logistic loss plus an L1 penalty and the squared counterfactual logit differences."""
    shape = (len(is_toxic), len(penalties))
    n_features = max(len(penalties), 1)
    original, *changes = (
        lists.value_parent_indices().to_numpy() * n_features * MAX_REPEATS
        + lists.flatten().to_numpy()
        for lists in hits
    )
    features = _SparseMatrix(
        *np.divmod(original // MAX_REPEATS, n_features), 1.0, shape
    )
    deltas = []
    for changed in changes:
        signs = np.where(np.isin(changed, original, assume_unique=True), 1.0, -1.0)
        deltas.append(
            _SparseMatrix(*np.divmod(changed // MAX_REPEATS, n_features), signs, shape)
        )
    # Give both classes the same total weight to correct for class imbalance.
    class_sizes = np.where(
        is_toxic, sample_weights[is_toxic].sum(), sample_weights[~is_toxic].sum()
    )
    balanced_weights = sample_weights * sample_weights.sum() / 2 / class_sizes
    weights = np.zeros(len(penalties))
    bias = np.zeros(1)

    def compute_gradients() -> list[np.ndarray]:
        errors = balanced_weights * (sigmoid(features.times(weights) + bias) - is_toxic)
        grad = features.transposed_times(errors) + penalties
        for delta in deltas:
            grad += counterfactual_weight * delta.transposed_times(
                sample_weights * delta.times(weights)
            )
        return [grad, errors.sum(keepdims=True)]

    minimize_adam(
        [weights, bias],
        compute_gradients,
        600,
        0.3,
        lambda: weights.clip(0, None, out=weights),
    )
    return weights, float(bias[0])
