"""Shared training utilities for model-based operators: bounded sampling and an optimiser."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from snapwatch.session import (
    checkpoint_with_metrics,
    estimate_task_count,
    materialize_to_table,
)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string maps to `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def take_within_limits(
    candidates: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect rows in ascending `key` order, up to `max_rows` and a total `n_bytes` of `max_bytes`."""
    eligible = candidates.filter(col("n_bytes") <= max_bytes)
    first_rows = eligible.orderBy("key").limit(max_rows).toArrow()
    return first_rows.filter(
        np.cumsum(first_rows["n_bytes"].to_numpy(), dtype=np.int64) <= max_bytes
    )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int,
    max_bytes: int,
    **extra_columns: Column
) -> DataFrame:
    """Draw a stratified sample of distinct labelled texts, using up to half of each limit per class.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, and multiple labels
    for the same text are averaged. Returns `key`, `text`, the `extra_columns`, `label` and a
    `weight` that restores the original class proportions. Texts are sampled by hash, and only the
    sampled texts are shuffled.
    """
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    examples = docs.select(
        "doc_id", coalesce("text", lit("")).alias("text"), *aliased_columns
    )
    examples = examples.withColumn("key", xxhash64("text", *extra_columns))
    doc_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    is_positive = col("label") >= 0.5
    candidates, class_counts = checkpoint_with_metrics(
        examples.select("doc_id", "key", octet_length("text").alias("n_bytes"))
        .distinct()
        .join(doc_labels, "doc_id")
        .groupBy("key")
        .agg(F.max("n_bytes").alias("n_bytes"), avg("label").alias("label")),
        positive=count_if(is_positive),
        negative=count_if(~is_positive),
    )

    def sample_class(name: str, condition: Column) -> pa.Table:
        selected = take_within_limits(
            candidates.filter(condition), max_docs // 2, max_bytes // 2
        )
        weights = np.full(len(selected), class_counts[name] / max(len(selected), 1))
        return selected.select(["key", "label"]).append_column(
            "weight", pa.array(weights)
        )

    spark = docs.sparkSession
    class_samples = [
        sample_class("positive", is_positive),
        sample_class("negative", ~is_positive),
    ]
    sample = examples.drop("doc_id").join(
        broadcast(spark.createDataFrame(pa.concat_tables(class_samples))), "key"
    )
    return materialize_to_table(sample.distinct().coalesce(estimate_task_count(spark)))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log-probabilities along the last axis."""
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Update `parameters` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
