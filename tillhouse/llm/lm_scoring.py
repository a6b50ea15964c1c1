"""Score documents with a unigram language model over subword pieces.

A text is modeled as space-prefixed words followed by an end-of-sequence (EOS) token. Its
probability is summed over all segmentations into vocabulary pieces. No piece crosses a space, so
that sum factorizes over words, and the forward algorithm runs once per distinct word in the corpus.

Scores for the most frequent words are broadcast, up to a size limit. The remaining words use a
shuffle join, which avoids skew because the hot keys have already been handled by the broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from tillhouse.llm.arrays import to_list_array, factorize, segment_sum, lookup_indices
from tillhouse.llm.batches import Columns, map_chunks
from tillhouse.llm.frames import eager_shuffle_cleanup, text_bytes
from tillhouse.llm.lattice import Lattice, Pieces
from tillhouse.llm.words import split_words
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize, materialize_with_metrics

# Per-word values that are summed for each document.
_SCORE_COLUMNS = ["n_known", "base_score", "score"]
_SCORE_SCHEMA = "n_known long, base_score double, score double"

_WORD_COUNT_CHUNK_BYTES = 4 * 1024 * 1024
_BYTES_PER_WORD = 32


@dataclass(frozen=True)
class _TrainingStats:
    """Document, word and distinct word counts for the training set."""

    documents: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        return self.words + self.documents

    def base_score(self, count: np.ndarray | int) -> np.ndarray:
        distinct_tokens = self.distinct_words + (self.documents > 0)
        return np.log10((count + 1) / (self.tokens + distinct_tokens + 1))


def score_documents(
    docs_df: DataFrame,
    pieces: Pieces,
    training: Column | None = None,
    passes: int = 2,
    broadcast_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Return each row's `doc_id`, token counts and log10 scores, dropping all other columns.

    Text is split on ASCII whitespace, A to Z are lowercased, and an EOS token is appended, so a
    null or empty text has one token. Texts and words are never truncated. Each input row produces
    one output row regardless of its id, and empty input produces empty output.

    - `n_tokens`, `n_known` (tokens seen in training) and `train_tokens`.
    - `base_score`: a baseline from a word-level unigram model with add-one smoothing.
    - `score`: the marginal log probability under the subword model.

    The model is fitted on rows where `training` is true (all rows by default), including
    duplicates. The set of pieces is fixed. Weights are initialized from the vocabulary's scores,
    which also serve as the prior for `passes` iterations of expectation maximization (EM). With
    `passes=0`, the scores are used as they are.
    """
    is_training = lit(True) if training is None else coalesce(training, lit(False))
    texts_df = docs_df.select(
        col("doc_id").cast("long"), text_bytes(), is_training.alias("trains")
    )
    vocab_df, stats = _count_words(texts_df)
    pieces, eos_probability = _fit_piece_weights(pieces, vocab_df, stats, passes)
    word_scores_df = materialize(_score_words(vocab_df, pieces, stats))
    frequent_table, rare_df = _split_by_frequency(word_scores_df, broadcast_bytes)

    partial_scores_df = _add_frequent_word_scores(
        texts_df.drop("trains"), frequent_table
    )
    indexed_df = materialize(
        partial_scores_df.withColumn("row", monotonically_increasing_id())
    )
    occurrences_df = indexed_df.select("row", explode("rare_words").alias("text")).join(
        rare_df, "text"
    )
    rare_sums_df = occurrences_df.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SCORE_COLUMNS)
    )
    eos_scores = {
        "n_known": int(stats.documents > 0),
        "base_score": float(stats.base_score(stats.documents)),
        "score": math.log10(eos_probability),
    }
    sums = {
        name: col(name) + zeroifnull(f"rare_{name}") + eos_scores[name]
        for name in _SCORE_COLUMNS
    }
    scored_df = indexed_df.join(rare_sums_df, "row", "left").withColumns(sums)
    train_tokens = lit(stats.tokens).cast("long").alias("train_tokens")
    return scored_df.select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _count_words(texts_df: DataFrame) -> tuple[DataFrame, _TrainingStats]:
    """Return per-word counts and the training set statistics.

    Each row holds a distinct word (`text`), its training `count` and its total `occurrences`.
    """

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"])
        codes, distinct_words = factorize(words.strings())
        is_training = np.repeat(
            chunk["trains"].to_numpy(zero_copy_only=False), words.counts
        )
        training_counts = np.bincount(codes[is_training], minlength=len(distinct_words))
        return {
            "text": distinct_words,
            "count": training_counts,
            "occurrences": np.bincount(codes),
        }

    counts_df = map_chunks(
        texts_df,
        count_chunk,
        "text binary, count long, occurrences long",
        _WORD_COUNT_CHUNK_BYTES,
    )
    sums = [F.sum(name).alias(name) for name in ("count", "occurrences")]
    with eager_shuffle_cleanup(texts_df.sparkSession):
        vocab_df, metrics = materialize_with_metrics(
            counts_df.groupBy("text").agg(*sums),
            words=zeroifnull(F.sum("count")),
            distinct_words=count_if(col("count") > 0),
        )
    # Words are small but expensive to process, so file-based partitions are too coarse.
    repartitioned_df = vocab_df.repartition(
        get_shuffle_partitions(texts_df.sparkSession), "text"
    )
    return repartitioned_df, _TrainingStats(
        texts_df.filter("trains").count(), **metrics
    )


def _fit_piece_weights(
    prior: Pieces, vocab_df: DataFrame, stats: _TrainingStats, passes: int
) -> tuple[Pieces, float]:
    """Fit piece weights with EM and return the updated pieces and the EOS probability.

    The piece and EOS probabilities sum to 1. The prior adds pseudocounts that total the number of
    pieces, distributed in proportion to their prior probabilities.
    """
    prior_counts = np.exp(prior.log_weights) * len(prior.log_weights)
    eos_count = stats.documents + 1
    counts = np.exp(prior.log_weights) * (stats.words + 1)
    pieces = replace(prior, log_weights=np.log(counts / (counts.sum() + eos_count)))
    for _ in range(passes):
        counts = prior_counts + _compute_expected_counts(
            vocab_df.filter(col("count") > 0), pieces
        )
        pieces = replace(prior, log_weights=np.log(counts / (counts.sum() + eos_count)))
    return pieces, eos_count / (counts.sum() + eos_count)


def _compute_expected_counts(words_df: DataFrame, pieces: Pieces) -> np.ndarray:
    pieces_broadcast = words_df.sparkSession.sparkContext.broadcast(vars(pieces))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Pieces(**pieces_broadcast.value)
        counts = np.zeros(len(model.log_weights))
        for batch in batches:
            counts += Lattice(batch["text"], model).expected_counts(
                batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts_df = words_df.select("text", "count").mapInArrow(
        count_partition, "piece long, uses double"
    )
    piece_ids, counts = partial_counts_df.groupBy("piece").sum("uses").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), counts.to_numpy(), len(pieces.log_weights))


def _score_words(
    vocab_df: DataFrame, pieces: Pieces, stats: _TrainingStats
) -> DataFrame:
    pieces_broadcast = vocab_df.sparkSession.sparkContext.broadcast(vars(pieces))

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        counts = chunk["count"].to_numpy()
        return {
            "text": chunk["text"],
            "occurrences": chunk["occurrences"],
            "n_known": np.sign(counts),
            "base_score": stats.base_score(counts),
            "score": Lattice(
                chunk["text"], Pieces(**pieces_broadcast.value)
            ).log_marginals()
            / math.log(10),
        }

    return map_chunks(
        vocab_df, score_chunk, f"text binary, occurrences long, {_SCORE_SCHEMA}"
    )


def _split_by_frequency(
    word_scores_df: DataFrame, budget_bytes: int
) -> tuple[pa.Table, DataFrame]:
    """Return an Arrow table of the most frequent words within `budget_bytes`, and the remainder."""
    frequency_bucket = floor(4 * log2("occurrences"))
    bucket_sizes = (
        word_scores_df.groupBy(frequency_bucket)
        .agg(F.sum(length("text") + _BYTES_PER_WORD))
        .collect()
    )
    max_rare_bucket = -1
    for bucket, size in sorted(bucket_sizes, reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            max_rare_bucket = bucket
            break
    is_rare = frequency_bucket <= max_rare_bucket
    return word_scores_df.filter(~is_rare).select(
        "text", *_SCORE_COLUMNS
    ).toArrow(), word_scores_df.filter(is_rare)


def _add_frequent_word_scores(
    texts_df: DataFrame, frequent_table: pa.Table
) -> DataFrame:
    """Sum the scores of each document's frequent words and list the others in `rare_words`."""
    # A lookup miss returns index -1, so append a zero to each score column.
    padded_scores = {
        name: np.append(frequent_table[name].to_numpy(), 0) for name in _SCORE_COLUMNS
    }
    lookup_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        (frequent_table["text"].combine_chunks(), padded_scores)
    )

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        frequent_words, scores = lookup_broadcast.value
        words = split_words(chunk["text"])
        codes, distinct_words = factorize(words.strings())
        indices = lookup_indices(
            frequent_words, distinct_words.cast(frequent_words.type)
        )[codes]
        rare_positions = np.flatnonzero(indices < 0)
        rare_words = to_list_array(
            distinct_words.take(codes[rare_positions]),
            np.searchsorted(rare_positions, words.bounds),
        )
        sums = {
            name: segment_sum(scores[name][indices], words.bounds) for name in scores
        }
        return dict(
            sums,
            doc_id=chunk["doc_id"],
            n_tokens=words.counts + 1,
            rare_words=rare_words,
        )

    schema = f"doc_id long, n_tokens long, {_SCORE_SCHEMA}, rare_words array<binary>"
    return map_chunks(texts_df, score_chunk, schema, _WORD_COUNT_CHUNK_BYTES)
