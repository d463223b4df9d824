"""Shared classifier utilities: bounded sampling of labelled texts, optimisation and model storage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, xxhash64

from brickyield.llm.documents import sanitized_text
from brickyield.session import create_small_df
from brickyield.sources.outputs import OutputFolder

MAX_CLASSES = 1_000


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``text``, ``label`` and the pre-sampling ``class_size``.

    Classes are balanced as far as their sizes allow. Rows are selected by a hash of ``doc_id``, so
    the sample does not depend on partitioning. Null ids, null labels and documents with conflicting
    labels are excluded. If an id has several texts, the first in sort order is used.
    """
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    class_sizes = valid_labels.groupBy("label").agg(count("*").alias("class_size"))
    classes = class_sizes.take(MAX_CLASSES + 1)
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"Column {label_col} has more than {MAX_CLASSES} classes")

    approx_rank_in_class = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("class_size")
    sampled_labels = (
        valid_labels.join(
            broadcast(create_small_df(docs.sparkSession, classes, class_sizes.schema)),
            "label",
        )
        .filter(approx_rank_in_class <= 2 * max_rows)
        .orderBy(approx_rank_in_class, "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = texts.groupBy("doc_id", "label", "class_size").agg(
        F.min(sanitized_text()).alias("text")
    )
    return deduplicated.drop("doc_id")


def publish_model(
    spark: SparkSession, output_dir: str, kind: str, **fields: Any
) -> None:
    """Write a model's fields as JSON to a new version of its dedicated output folder."""
    with OutputFolder(spark, output_dir).publish(kind) as version:
        version.write_json(kind, fields)


def load_model_fields(
    spark: SparkSession, output_dir: str, kind: str
) -> dict[str, Any]:
    """Read the fields of the latest published model, which must be of the given ``kind``."""
    version = OutputFolder(spark, output_dir).finished()
    version.require(f"{kind}.json")
    return version.read_json(kind)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize_adam(
    params: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
    after_step: Callable[[], object] = lambda: None,
) -> None:
    """Minimise a loss with Adam and linear learning rate decay, updating ``params`` in place."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            params, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-9)
        after_step()
