"""Toxicity scoring with a recurrent network over overlapping windows of each document.

Each word's embedding is concatenated with the mean embedding of its character n-grams, so the model
generalises to unseen spellings of a known insult. A document's score is the maximum over its
windows. Labels are per document, so training backpropagates only through the top-scoring window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    expand_ranges,
    find_first_indices,
    mix64,
    factorize,
    read_uint64_windows,
    bounds_to_segment_ids,
    segment_sum,
    mark_run_starts,
)
from tillhouse.llm.batches import Columns, split_text_chunks, with_text_results
from tillhouse.llm.recurrent import RecurrentNetwork, Weights, initial_weights
from tillhouse.llm.training import (
    Adam,
    SampleLimit,
    balanced_batches,
    sample_labelled_docs,
    sigmoid,
    sum_gradients_by_row,
)
from tillhouse.llm.words import ALPHANUMERIC, split_words

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_WORD_BUCKETS, _WORD_SIZE = 2**20, 4
_GRAM_BUCKETS = 2**16
_GRAM_SIZE = 4
_GRAM_BYTES = 4
_HIDDEN_UNITS = 8
_WINDOW_BATCH_SIZE = 1024

_NETWORK_RATE, _VECTOR_RATE = 0.02, 4.0
_CONFIDENCE_Z_SCORE = 1.5


class _WindowedTexts:
    """Texts as sliding windows of word ids, with the hashed features of each distinct word."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, ALPHANUMERIC)
        self._numbers, hashes = factorize(words.hashes())
        self.word_rows = (hashes.to_numpy() % _WORD_BUCKETS).view(np.int64)

        first_indices = find_first_indices(self._numbers)
        starts = words.starts[first_indices]
        lengths = (words.ends - words.starts)[first_indices]
        self.gram_counts = np.maximum(lengths - _GRAM_BYTES + 1, 1)
        unused_bits = (64 - 8 * np.minimum(lengths, _GRAM_BYTES)).view(np.uint64)
        ngrams = read_uint64_windows(words.data)[
            expand_ranges(starts, self.gram_counts)
        ]
        ngrams = ngrams >> np.repeat(unused_bits, self.gram_counts)
        self.gram_rows = (mix64(ngrams) % _GRAM_BUCKETS).view(np.int64)

        # Shift the last window back to align it with the end of the text.
        max_offsets = np.maximum(words.counts - WINDOW_WORDS, 0)
        window_counts = -(-max_offsets // WINDOW_STRIDE) + (words.counts > 0)
        self.window_bounds = sizes_to_bounds(window_counts)
        text_indices = bounds_to_segment_ids(self.window_bounds)
        offsets = np.minimum(
            WINDOW_STRIDE * expand_ranges(0, window_counts), max_offsets[text_indices]
        )
        self._starts = words.bounds[text_indices] + offsets
        self._ends = words.bounds[text_indices + 1]

    def tokens(self, windows: np.ndarray | slice) -> np.ndarray:
        """Return the windows' word ids, padding short texts with the largest word id plus one."""
        positions = self._starts[windows] + np.arange(WINDOW_WORDS)[:, None]
        word_ids = self._numbers.take(positions, mode="clip")
        return np.where(
            positions < self._ends[windows], word_ids, np.int64(len(self.word_rows))
        )


@dataclass(frozen=True)
class ToxicityModel:
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, steps: int, seed: int
    ) -> "ToxicityModel":
        rng = np.random.default_rng(seed)
        model = cls(
            np.zeros((_WORD_BUCKETS, _WORD_SIZE), np.float32),
            np.zeros((_GRAM_BUCKETS, _GRAM_SIZE), np.float32),
            initial_weights(_WORD_SIZE + _GRAM_SIZE, _HIDDEN_UNITS, rng),
        )
        model.word_vectors[:, 0] = _estimate_word_log_odds(texts, labels)
        optimiser = Adam(model.weights)
        for step, rows in enumerate(balanced_batches(labels, 32, steps, seed)):
            lr_scale = 1 - 0.9 * step / steps
            model._learn(
                _WindowedTexts(texts.take(rows)), labels[rows], optimiser, lr_scale
            )
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        batch = _WindowedTexts(texts)
        max_logits = np.full(len(texts), -np.inf)
        logits = _compute_window_logits(self._network(batch), batch)
        np.maximum.at(max_logits, bounds_to_segment_ids(batch.window_bounds), logits)
        return sigmoid(max_logits)

    def _network(self, batch: _WindowedTexts) -> RecurrentNetwork:
        ngram_embeddings = self.gram_vectors.take(batch.gram_rows, axis=0)
        pooled_ngrams = segment_sum(
            ngram_embeddings, sizes_to_bounds(batch.gram_counts)
        )
        pooled_ngrams /= batch.gram_counts[:, None]
        embeddings = np.hstack(
            [self.word_vectors.take(batch.word_rows, axis=0), pooled_ngrams]
        )
        return RecurrentNetwork(self.weights, np.pad(embeddings, [(0, 1), (0, 0)]))

    def _learn(
        self,
        batch: _WindowedTexts,
        labels: np.ndarray,
        optimiser: Adam,
        lr_scale: float,
    ) -> None:
        network = self._network(batch)
        text_indices = bounds_to_segment_ids(batch.window_bounds)
        if not len(text_indices):
            return
        top_windows = np.lexsort(
            (-_compute_window_logits(network, batch), text_indices)
        )[mark_run_starts(text_indices)]
        gradients, d_embeddings = network.gradients(
            batch.tokens(top_windows), labels[text_indices[top_windows]]
        )
        optimiser.step(gradients, _NETWORK_RATE * lr_scale)

        # Plain SGD updates an embedding in proportion to its gradients, so embeddings of rare
        # words, which would only overfit, stay near zero.
        d_words, d_pooled = np.split(
            _VECTOR_RATE * lr_scale * d_embeddings[:-1], [_WORD_SIZE], axis=1
        )
        d_ngrams = np.repeat(
            d_pooled / batch.gram_counts[:, None], batch.gram_counts, axis=0
        )
        for table, rows, updates in (
            (self.word_vectors, batch.word_rows, d_words),
            (self.gram_vectors, batch.gram_rows, d_ngrams),
        ):
            nonzero = np.flatnonzero(updates[:, 0])
            rows, sums = sum_gradients_by_row(rows[nonzero], updates[nonzero])
            table[rows] -= sums


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    steps: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the model on a sample capped by `limit`, using `labels` (`doc_id`, `label`: 1 is toxic).

    Null labels are ignored. With no labels, the model scores 0.5 for every text that has words.
    """
    sample = sample_labelled_docs(docs, labels, limit)
    return ToxicityModel.fit(sample["text"], sample["label"].to_numpy(), steps, seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity_score` from 0 to 1: the maximum window score, or 0 if there are no words.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A to Z lowercased; a null
    text has no words. Rows are scored independently and never truncated. Empty input gives empty
    output, and an existing `toxicity_score` column is overwritten.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> Columns:
        return {"toxicity_score": ToxicityModel(**model_bc.value).scores(texts)}

    return with_text_results(docs, score_batch, "toxicity_score double")


def _compute_window_logits(
    network: RecurrentNetwork, batch: _WindowedTexts
) -> np.ndarray:
    logits = np.zeros(batch.window_bounds[-1])
    for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
        windows = slice(start, start + _WINDOW_BATCH_SIZE)
        logits[windows] = network.logits(batch.tokens(windows))
    return logits


def _estimate_word_log_odds(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Estimate each word's association with toxic documents, to initialise the word embeddings.

    Returns a lower confidence bound on the log odds ratio, clipped to [0, 3]. Without this,
    training is slow to find the few predictive words in a long document.
    """
    doc_freq = np.zeros((2, _WORD_BUCKETS))
    for chunk in split_text_chunks(texts):
        words = split_words(texts[chunk], ALPHANUMERIC)
        keys = np.sort(
            bounds_to_segment_ids(words.bounds) << 32
            | (words.hashes() % _WORD_BUCKETS).view(np.int64)
        )
        text_indices, word_rows = np.divmod(keys[mark_run_starts(keys)], 1 << 32)
        np.add.at(doc_freq, (labels[chunk][text_indices], word_rows), 1)
    class_sizes = np.bincount(labels, minlength=2)[:, None] + 1
    prior = class_sizes / class_sizes.sum()
    rates = (doc_freq + prior) / (class_sizes + prior)
    std_error = np.sqrt((1 / (doc_freq + 1)).sum(axis=0))
    return np.clip(np.log(rates[1] / rates[0]) - _CONFIDENCE_Z_SCORE * std_error, 0, 3)
