"""Shared training utilities for the text classifiers: sampling, batching and an optimiser."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, length, xxhash64

from tillhouse.llm.arrays import segment_sum, find_run_bounds
from tillhouse.llm.frames import text_bytes
from tillhouse.operators.dedup import first_per_key
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Per-class limits on the document count and total text bytes of a training sample."""

    documents: int = 4000
    text_bytes: int = 24 * 1024 * 1024


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit, *extra_columns: Column
) -> pa.RecordBatch:
    """Collect a deterministic sample within `limit`, with `label`, full `text` and `extra_columns`.

    `labels` has a `doc_id` and a `label` of 0 or 1; rows with other values are ignored. Documents
    are selected in order of their id's hash, and texts are deduplicated within each class. Only
    the selected ids are broadcast, so the corpus is scanned but not shuffled.
    """
    non_null_labels = (
        labels.select("doc_id", col("label").cast("int")).dropna().distinct()
    )
    sample_order = [xxhash64("doc_id"), "doc_id"]
    negative, positive = (
        non_null_labels.filter(col("label") == label)
        .orderBy(*sample_order)
        .limit(limit.documents)
        for label in (0, 1)
    )
    eligible = docs.select("doc_id", text_bytes(), *extra_columns).filter(
        length("text") <= limit.text_bytes
    )
    selected = eligible.join(broadcast(negative.union(positive)), "doc_id")
    hashed = selected.withColumn("digest", xxhash64("text"))
    deduplicated = materialize(first_per_key(hashed, ["label", "digest"], ["doc_id"]))

    def sample_class(label: int) -> DataFrame:
        class_docs = deduplicated.filter(col("label") == label)
        sizes = (
            class_docs.select("digest", length("text"))
            .orderBy("digest")
            .take(limit.documents)
        )
        count = np.searchsorted(
            np.cumsum([size for _, size in sizes]), limit.text_bytes, "right"
        )
        return (
            class_docs.filter(col("digest") <= sizes[count - 1].digest)
            if sizes
            else class_docs
        )

    sample = sample_class(0).union(sample_class(1))
    table = sample.toArrow().sort_by([("digest", "ascending"), ("label", "ascending")])
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def balanced_batches(
    labels: np.ndarray, batch_size: int, steps: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield class-balanced row indices for each step, or nothing if `labels` is empty."""
    rng = np.random.default_rng(seed)
    rows_by_class = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    for _ in range(steps if rows_by_class else 0):
        yield np.concatenate(
            [
                rng.choice(rows, batch_size // len(rows_by_class))
                for rows in rows_by_class
            ]
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def sum_gradients_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct embedding row indices and the summed gradient for each."""
    order = np.argsort(rows)
    bounds = find_run_bounds(rows[order])
    return rows[order[bounds[:-1]]], segment_sum(gradients.take(order, axis=0), bounds)


class Adam:
    """Adam optimiser that updates parameters in place; see Kingma and Ba, "Adam" (2015)."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self._parameters, self._steps = parameters, 0
        self._moments = {
            name: np.zeros((2, *value.shape)) for name, value in parameters.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.001 * (gradients[name] ** 2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            self._parameters[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / scale
            )
