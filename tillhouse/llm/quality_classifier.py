"""A factorisation machine that classifies documents as high or low quality.

Each feature has a linear weight and a latent vector, and each pairwise interaction is the dot
product of two latent vectors. The sum over all pairs equals 0.5 * (square of the sum - sum of the
squares), so scoring is linear in the number of features. See Rendle, "Factorization machines"
(2010). The features are a document's hashed words, text statistics and optional metadata.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, xxhash64

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    expand_ranges,
    mix64,
    bounds_to_segment_ids,
    segment_count_nonzero,
    segment_sum,
    mark_run_starts,
)
from tillhouse.llm.batches import Columns, split_text_chunks, with_text_results
from tillhouse.llm.training import (
    SampleLimit,
    balanced_batches,
    sample_labelled_docs,
    sigmoid,
    sum_gradients_by_row,
)
from tillhouse.llm.words import Words, split_words

# The first feature indices are reserved for text statistics; other features hash into the rest.
_NUM_FEATURES = 2**17
_NUM_RESERVED_FEATURES = 16

# Character classes whose frequencies describe a text's structure. All other bytes map to class 0.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "\n",
    string.punctuation,
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix in CSR layout: feature `ids`, `values` and row offsets (`bounds`)."""

    ids: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, metadata: pa.Array) -> "Features":
        """Extract features from texts. Each text must have the same number of metadata hashes."""
        words = split_words(texts, lower=False)
        word_hashes, counts = _deduplicate_hashes_per_text(words.hashes(), words.bounds)
        stats = _compute_text_statistics(words, counts)
        stat_ids = np.broadcast_to(np.arange(stats.shape[1]), stats.shape)
        bucket_hashes = mix64(
            np.floor(4 * stats).astype(np.int64) * _NUM_RESERVED_FEATURES + stat_ids
        )
        metadata_hashes = (
            metadata.flatten().to_numpy().view(np.uint64).reshape(len(texts), -1)
        )
        fixed_ids = np.hstack(
            [
                stat_ids,
                _to_feature_indices(bucket_hashes),
                _to_feature_indices(metadata_hashes),
            ]
        )
        fixed_values = np.ones(fixed_ids.shape)
        fixed_values[:, : stats.shape[1]] = stats

        insert_positions = np.repeat(sizes_to_bounds(counts)[:-1], fixed_ids.shape[1])
        word_values = np.repeat(np.maximum(counts, 1) ** -0.5, counts).astype(
            np.float32
        )
        return cls(
            np.insert(
                _to_feature_indices(word_hashes), insert_positions, fixed_ids.ravel()
            ),
            np.insert(word_values, insert_positions, fixed_values.ravel()),
            sizes_to_bounds(counts + fixed_ids.shape[1]),
        )

    @classmethod
    def stacked(cls, parts: Sequence["Features"]) -> "Features":
        columns = zip(
            *((part.ids, part.values, np.diff(part.bounds)) for part in parts)
        )
        ids, values, sizes = map(np.concatenate, columns)
        return cls(ids, values, sizes_to_bounds(sizes))

    def take(self, rows: np.ndarray) -> "Features":
        sizes = np.diff(self.bounds)[rows]
        indices = expand_ranges(self.bounds[rows], sizes)
        return Features(self.ids[indices], self.values[indices], sizes_to_bounds(sizes))


@dataclass(frozen=True)
class FactorisationMachine:
    """Row `i` of `table` holds feature `i`'s linear weight followed by its latent vector."""

    table: np.ndarray

    @classmethod
    def initial(cls, rank: int, seed: int) -> "FactorisationMachine":
        table = np.random.default_rng(seed).normal(0, 0.01, (_NUM_FEATURES, 1 + rank))
        table[:, 0] = 0
        return cls(table.astype(np.float32))

    def logits(self, features: Features) -> np.ndarray:
        terms = self._terms(features)
        sums = segment_sum(terms, features.bounds)
        sum_squares = segment_sum(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), features.bounds
        )
        return sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - sum_squares)

    def fit(
        self, features: Features, labels: np.ndarray, steps: int, seed: int
    ) -> None:
        """Minimise the logistic loss with AdaGrad on class-balanced batches."""
        sum_sq_gradients = np.full(self.table.shape, 0.01, np.float32)
        for rows in balanced_batches(labels, 32, steps, seed):
            batch = features.take(rows)
            errors = (sigmoid(self.logits(batch)) - labels[rows]) / len(rows)
            terms = self._terms(batch)
            row_ids = bounds_to_segment_ids(batch.bounds)
            partials = segment_sum(terms, batch.bounds).take(row_ids, axis=0) - terms
            partials[:, 0] = 1
            ids, gradient = sum_gradients_by_row(
                batch.ids, partials * (errors[row_ids] * batch.values)[:, None]
            )
            gradient += 1e-4 * self.table[ids]
            sum_sq_gradients[ids] += gradient**2
            self.table[ids] -= 0.2 * gradient / np.sqrt(sum_sq_gradients[ids])

    def _terms(self, features: Features) -> np.ndarray:
        return self.table.take(features.ids, axis=0) * features.values[:, None]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    sample_limit: SampleLimit = SampleLimit(),
    rank: int = 7,
    steps: int = 500,
    seed: int = 0,
) -> FactorisationMachine:
    """Train a quality model on a sample of labelled documents, capped by `sample_limit`.

    `labels` has the columns `doc_id` and `label`, where 1 means high quality. Each `metadata`
    column is categorical, with null as its own category. Null labels are ignored; with no labels,
    the model is untrained and scores close to 0.5.
    """
    sample = sample_labelled_docs(
        docs, labels, sample_limit, _hash_metadata(metadata).alias("metadata")
    )
    model = FactorisationMachine.initial(rank, seed)
    if len(sample):
        chunks = (
            sample[chunk_slice] for chunk_slice in split_text_chunks(sample["text"])
        )
        features = Features.stacked(
            [Features.of(chunk["text"], chunk["metadata"]) for chunk in chunks]
        )
        model.fit(features, sample["label"].to_numpy(), steps, seed)
    return model


def score_quality(
    docs: DataFrame, model: FactorisationMachine, metadata: Sequence[Column | str] = ()
) -> DataFrame:
    """Add a `quality_score` column in [0, 1]. `metadata` must match the columns used in training.

    Each row is scored independently on its full text. Null texts and texts with no words score 0.
    Empty input returns an empty DataFrame, and an existing `quality_score` column is overwritten.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(model.table)

    def score_batch(texts: pa.Array, metadata_hashes: pa.Array) -> Columns:
        features = Features.of(texts, metadata_hashes)
        scores = sigmoid(
            FactorisationMachine(broadcast_table.value)
            .logits(features)
            .astype(np.float64)
        )
        has_words = features.values[features.bounds[:-1]]
        return {"quality_score": scores * has_words}

    return with_text_results(
        docs, score_batch, "quality_score double", _hash_metadata(metadata)
    )


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = [xxhash64(lit(index), column) for index, column in enumerate(metadata)]
    return array(*hashes).cast("array<long>")


def _to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (
        hashes % (_NUM_FEATURES - _NUM_RESERVED_FEATURES) + _NUM_RESERVED_FEATURES
    ).astype(np.int64)


def _deduplicate_hashes_per_text(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashes, truncated to 32 bits, and the count per text."""
    keys = np.sort(bounds_to_segment_ids(bounds) << 32 | (hashes >> 32).view(np.int64))
    is_run_start = mark_run_starts(keys)
    return keys[is_run_start] & 0xFFFFFFFF, segment_count_nonzero(is_run_start, bounds)


def _compute_text_statistics(words: Words, distinct_counts: np.ndarray) -> np.ndarray:
    """Return one row of statistics per text, with values from 0 to about 3.

    The first column is 1 if the text has words, and serves as the bias term.
    """
    word_counts = np.maximum(words.counts, 1)
    byte_counts = np.maximum(np.diff(words.byte_bounds), 1)
    trigrams, trigram_bounds = words.shingles(3)
    repeated_trigrams = (
        np.diff(trigram_bounds)
        - _deduplicate_hashes_per_text(trigrams, trigram_bounds)[1]
    )
    lengths = words.ends - words.starts
    char_classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    ratios = [
        1 - distinct_counts / word_counts,
        repeated_trigrams / word_counts,
        segment_count_nonzero(lengths <= 3, words.bounds) / word_counts,
        *(
            segment_count_nonzero(char_classes == i + 1, words.byte_bounds)
            / byte_counts
            for i in range(len(_CHAR_CLASSES))
        ),
    ]
    mean_length = segment_sum(lengths, words.bounds) / word_counts
    log_features = [np.log10(word_counts) / 2, np.log1p(mean_length)]
    return np.column_stack(
        [words.counts > 0, *np.minimum(log_features, 3), *3 * np.sqrt(ratios)]
    )
