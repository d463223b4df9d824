"""Language identification using a recurrent network that classifies every byte of each text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from brickyield.llm.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    offsets_to_row_indices,
    sum_segments,
    sorted_distinct,
)
from brickyield.llm.documents import map_texts
from brickyield.llm.gru import (
    Network,
    extract_windows,
    compute_gradients,
    predict_byte_probabilities,
    init_network,
)
from brickyield.llm.training import (
    minimize_adam,
    sample_labelled_documents,
    publish_model,
    load_model_fields,
)
from brickyield.llm.words import positions_in_text
from brickyield.operators.columns import with_fields

UNDETERMINED = "und"
# Texts are split into consecutive windows and batched, so model memory is independent of length.
WINDOW_BYTES, WINDOWS_AT_ONCE = 128, 512
TRAINING_WINDOW_BYTES, TRAINING_BATCH = 48, 64
_CHUNK_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, the language label of each class, and the bytes seen during training."""

    languages: tuple[str, ...]
    network: Network | None
    known_bytes: bytes

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        max_examples: int = 8_000,
        excerpt_chars: int = 1_000,
        hidden: int = 12,
        steps: int = 600,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on the ``text`` of up to ``max_examples`` documents with a non-null ``lang``.

        Each document contributes ``excerpt_chars`` characters, from an offset derived from its
        hash. Increase ``hidden`` and ``steps`` for more than a few languages. With no training
        examples, the model labels every text as undetermined.
        """
        labels = docs.select("doc_id", col("lang").cast("string"))
        max_offset = greatest(length("text") - excerpt_chars, lit(0))
        start = (pmod(xxhash64("text"), max_offset + 1) + 1).cast("int")
        examples = (
            sample_labelled_documents(docs, labels, "lang", max_examples)
            .select("label", substring("text", start, excerpt_chars).alias("text"))
            .filter(col("text").rlike(r"\p{L}"))
            .toArrow()
            .sort_by([("label", "ascending"), ("text", "ascending")])
        )
        if not len(examples):
            return cls((), None, b"")
        encoded_labels = examples["label"].combine_chunks().dictionary_encode()
        data, offsets = to_byte_buffer(pc.utf8_lower(examples["text"].combine_chunks()))
        network = _train(
            data,
            offsets,
            np.bincount(encoded_labels.indices.to_numpy()),
            hidden,
            steps,
            seed,
        )
        return cls(
            tuple(encoded_labels.dictionary.to_pylist()),
            network,
            sorted_distinct(data).tobytes(),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score``: the mean probability over all bytes of the text.

        Characters from scripts not seen in training count as 0. Texts that are null or contain no
        letters get ``und`` and a score of 0. Ties between languages are broken alphabetically.
        """
        return with_fields(docs, self._prediction())

    def keep_identified(self, docs: DataFrame, min_score: float = 0.3) -> DataFrame:
        """Drop documents whose language is undetermined or whose score is below ``min_score``.

        For a known script, the top language out of n scores at least 1 / n, and an unseen language
        can score as high as a trained one. The default threshold therefore rejects unseen scripts,
        but not unseen languages.
        """
        prediction = self._prediction()
        return docs.filter(
            (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Publish the model so that later runs can classify unlabelled documents."""
        network = self.network and [array.tolist() for array in self.network]
        fields = {"languages": self.languages, "known_bytes": list(self.known_bytes)}
        publish_model(spark, output_dir, "language", network=network, **fields)

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> LanguageModel:
        """Load the latest model published to ``output_dir`` by ``save``."""
        fields = load_model_fields(spark, output_dir, "language")
        arrays = [np.array(weights, np.float32) for weights in fields["network"] or ()]
        network = Network(*arrays) if arrays else None
        return cls(tuple(fields["languages"]), network, bytes(fields["known_bytes"]))

    def _prediction(self) -> Column:
        transform = partial(_predict, self.languages, self.network, self.known_bytes)
        return map_texts(
            lambda: transform, "lang_pred string, score double", _CHUNK_BYTES
        )


def _predict(
    languages: tuple[str, ...],
    network: Network | None,
    known_bytes: bytes,
    texts: pa.Array,
) -> dict:
    label_indices = np.zeros(len(texts), np.intp)
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if network is not None:
        data, offsets = to_byte_buffer(pc.utf8_lower(texts.filter(has_letter)))
        probabilities = _pooled_probabilities(network, data, offsets)
        label_indices[has_letter] = 1 + probabilities.argmax(axis=1)
        scores[has_letter] = probabilities.max(axis=1) * _known_byte_fraction(
            known_bytes, data, offsets
        )
    labels = pa.array([UNDETERMINED, *languages])
    return {"lang_pred": labels.take(label_indices), "score": scores.clip(0, 1)}


def _known_byte_fraction(
    known_bytes: bytes, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's bytes that are ASCII or in a script seen in training.

    The UTF-8 lead byte of a non-ASCII character gives its width and, approximately, its script.
    """
    unseen_char_widths = np.repeat(np.uint8([0, 2, 3, 4]), [0xC0, 0x20, 0x10, 0x10])
    unseen_char_widths[list(known_bytes)] = 0
    return 1 - sum_segments(unseen_char_widths[data], offsets, np.uint32) / np.diff(
        offsets
    )


def _pooled_probabilities(
    network: Network, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    window_offsets = lengths_to_offsets(-(-np.diff(offsets) // WINDOW_BYTES))
    text_indices = offsets_to_row_indices(window_offsets)
    starts = offsets[text_indices] + WINDOW_BYTES * positions_in_text(window_offsets)
    sums = np.zeros((len(offsets) - 1, len(network.head_bias)))
    for batch_start in range(0, len(text_indices), WINDOWS_AT_ONCE):
        batch = slice(batch_start, batch_start + WINDOWS_AT_ONCE)
        windows = extract_windows(
            data, starts[batch], offsets[text_indices[batch] + 1], WINDOW_BYTES
        )
        np.add.at(
            sums,
            text_indices[batch],
            predict_byte_probabilities(network, windows).sum(axis=0).T,
        )
    return sums / np.diff(offsets)[:, None]


def _train(
    data: np.ndarray,
    offsets: np.ndarray,
    class_sizes: np.ndarray,
    hidden_size: int,
    steps: int,
    seed: int,
) -> Network:
    """Train on random text windows, sampling classes uniformly. Texts must be sorted by class."""
    class_offsets = lengths_to_offsets(class_sizes)
    rng = np.random.default_rng(seed)
    network = init_network(hidden_size, len(class_sizes), rng)

    def compute_batch_gradients() -> Network:
        labels = rng.integers(len(class_sizes), size=TRAINING_BATCH)
        text_indices = class_offsets[labels] + rng.integers(class_sizes[labels])
        text_starts = offsets[text_indices]
        ends = offsets[text_indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(ends - TRAINING_WINDOW_BYTES, text_starts) + 1
        )
        # Truncate about a quarter of the windows to simulate short texts.
        ends = np.minimum(
            ends, starts + rng.integers(3, 4 * TRAINING_WINDOW_BYTES, len(ends))
        )
        windows = extract_windows(data, starts, ends, TRAINING_WINDOW_BYTES)
        return compute_gradients(network, windows, labels)

    minimize_adam(network, compute_batch_gradients, steps, rate=0.04)
    return network
