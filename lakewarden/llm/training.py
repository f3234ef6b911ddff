"""Shared training utilities for the classifiers: bounded stratified sampling and an optimizer."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    row_number,
)

from lakewarden.llm.arrays import to_string_array
from lakewarden.llm.tasks import quoted_col, select_id_and_text, uniform

MAX_SAMPLE_DOCUMENTS = 12_000
MAX_SAMPLE_BYTES = 16 << 20
MAX_LABELS = 1000


@dataclass(frozen=True)
class TrainingSample:
    """Shuffled, untruncated labelled texts, each weighted by the number of rows it represents."""

    texts: pa.LargeStringArray
    labels: np.ndarray
    weights: np.ndarray


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> TrainingSample:
    """Collect a stratified sample of at most ``max_documents`` texts and ``max_bytes`` in total.

    Both limits are split equally across labels, so that rare classes are represented. Documents
    are sampled by a hash of their id, so the result is deterministic regardless of partitioning.
    Rows with a null id or label are excluded, as are texts larger than a quarter of the per-label
    byte limit.
    """
    labels_df = labels.select(
        quoted_col(id_col).cast("long").alias("id"),
        quoted_col(label_col).alias("label"),
    )
    labels_df = labels_df.dropna().withColumn("draw", uniform("id"))
    counts = dict(labels_df.groupBy("label").count().take(MAX_LABELS + 1))
    if len(counts) > MAX_LABELS:
        raise ValueError(
            f"{label_col} has more than {MAX_LABELS} values, so it is no class label"
        )
    if not counts:
        return TrainingSample(to_string_array([]), np.empty(0), np.empty(0))

    rows_per_label = max_documents // len(counts)
    bytes_per_label = max_bytes // len(counts)
    fractions = chain.from_iterable(
        (label, rows_per_label / count) for label, count in counts.items()
    )
    sampling_window = Window.partitionBy("label").orderBy("draw", "id")
    sampled_ids_df = (
        labels_df.filter(col("draw") < create_map(*map(lit, fractions))[col("label")])
        .withColumn("place", row_number().over(sampling_window))
        .filter(col("place") <= rows_per_label)
    )
    limit_window = Window.partitionBy("label").orderBy("place", "text")
    cumulative_bytes = F.sum(octet_length("text")).over(limit_window)
    within_limits = (row_number().over(limit_window) <= rows_per_label) & (
        cumulative_bytes <= bytes_per_label
    )
    sample_table = (
        select_id_and_text(docs, id_col, text_col)
        .join(broadcast(sampled_ids_df), "id")
        .filter(octet_length("text") <= bytes_per_label // 4)
        .withColumn("fits", within_limits)
        .filter("fits")
        .select("draw", "label", "text")
        .toArrow()
        .sort_by([(name, "ascending") for name in ("draw", "label", "text")])
    )
    sample_labels = np.array(sample_table["label"].to_pylist())
    classes, class_idx, class_sizes = np.unique(
        sample_labels, return_inverse=True, return_counts=True
    )
    class_weights = (
        np.array([counts[label] for label in classes.tolist()]) / class_sizes
    )
    return TrainingSample(
        to_string_array(sample_table["text"]), sample_labels, class_weights[class_idx]
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameters in place."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

    def __init__(self, *parameters: np.ndarray):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        self._steps += 1
        learning_rate *= (1 - self.SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self._steps
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - self.MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - self.SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
