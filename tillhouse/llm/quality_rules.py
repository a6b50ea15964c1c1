"""Rule-based quality checks for documents and their source hosts.

If most of a host's documents fail the rules, those that pass are probably low quality too.
However, small samples such as two failures in three documents are unreliable, so each host's
failure rate is shrunk towards a beta prior fitted on all hosts (empirical Bayes, using the method
of moments).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_replace,
    sqrt,
    struct,
    try_parse_url,
    var_samp,
)

from tillhouse.llm.arrays import (
    to_binary_array,
    mix64,
    factorize,
    bounds_to_segment_ids,
    segment_count_nonzero,
    segment_sum,
    mark_run_starts,
)
from tillhouse.llm.batches import Columns, with_text_results
from tillhouse.llm.frames import get_unique_column_name, with_struct_fields
from tillhouse.llm.spans import Spans
from tillhouse.llm.words import NOT_NEWLINE, Words, split_words
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize_with_metrics

_STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_REPEAT_WINDOW = 5

# Characters that are typical of markup, tables and spam.
_SYMBOL_MASK = bytes(byte in b"#*$%&|<>" for byte in range(256))


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document and its host must satisfy."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 30
    max_dup_lines_per_100_words: int = 10
    max_mean_word_length: int = 20
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def failed(self) -> Column:
        n_words = col("n_words")
        return (
            self.base_failed()
            | (100 * col("n_symbols") > self.max_symbols_per_100_words * n_words)
            | (100 * col("n_dup_lines") > self.max_dup_lines_per_100_words * n_words)
            | (col("word_chars") > self.max_mean_word_length * n_words)
        )


def apply_quality_rules(
    docs: DataFrame,
    source: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text statistics and document-level and host-level quality flags.

    - `n_words`: number of words, split on ASCII whitespace; `word_chars`: their total code points.
    - `n_symbols`: number of characters in `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a 5-gram that occurs more than once in the text.
    - `base_failed`: the text is too short (including null or empty) or too repetitive.
    - `rules_failed`: the document fails at least one rule.
    - `host`: the domain from the `source` column, which holds URLs or plain names.
    - `host_failure_rate`: the smoothed fraction of the host's documents that fail a rule.
    - `host_failed`: that rate exceeds the threshold by more than two standard deviations.
    - `kept`: neither the document nor its host failed.

    Documents with no source skip the host check. Duplicate rows each count towards their host.
    Empty input returns an empty DataFrame, and existing columns with these names are overwritten.
    Texts are never truncated or materialized; they are scanned twice, once for the host
    aggregates and once for the output.
    """
    stats_df = with_text_results(docs, text_statistics, _STATISTICS_SCHEMA)
    flagged_df = stats_df.withColumns(
        {
            "base_failed": rules.base_failed(),
            "rules_failed": rules.failed(),
            "host": _extract_domain(col(source)),
        }
    )
    rate = col("host_failure_rate")
    exceeds_threshold = rate - 2 * col("deviation") > rules.max_host_failure_rate
    host_failed = coalesce(exceeds_threshold, lit(False))
    passed = ~(col("row.rules_failed") | host_failed)
    result = struct(rate, host_failed.alias("host_failed"), passed.alias("kept"))

    nested_df = flagged_df.select("host", struct("*").alias("row"))
    joined_df = lookup_join(
        nested_df, estimate_host_failure_rates(flagged_df), ["host"], "left"
    )
    temp_col = get_unique_column_name(flagged_df, "verdict")
    return with_struct_fields(
        joined_df.select("row.*", result.alias(temp_col)), col(temp_col)
    ).drop(temp_col)


def estimate_host_failure_rates(flagged_df: DataFrame) -> DataFrame:
    """Return the posterior mean and standard deviation of each host's failure rate."""
    n_docs = col("documents")
    n_failures = col("failures")
    by_host = flagged_df.filter(col("host").isNotNull()).groupBy("host")
    host_counts_df, moments = materialize_with_metrics(
        by_host.agg(
            count("*").alias("documents"), count_if("rules_failed").alias("failures")
        ),
        hosts=count("*"),
        mean=avg(n_failures / n_docs),
        variance=var_samp(n_failures / n_docs),
        inverse_size=avg(1 / n_docs),
    )
    alpha, beta = fit_beta_prior(**moments)
    rate = (n_failures + alpha) / (n_docs + alpha + beta)
    stddev = sqrt(rate * (1 - rate) / (n_docs + alpha + beta + 1))
    return host_counts_df.select(
        "host", rate.alias("host_failure_rate"), stddev.alias("deviation")
    )


def fit_beta_prior(
    hosts: int, mean: float | None, variance: float | None, inverse_size: float | None
) -> tuple[float, float]:
    """Fit a beta prior (alpha, beta) to the mean and variance of the observed host failure rates.

    Part of that variance is sampling noise, which is larger for smaller hosts. The prior strength
    is clamped to between 2 and 100 documents, so it always smooths tiny hosts and never dominates
    a large one. Falls back to a uniform prior if it cannot be estimated, e.g. from a single host.
    """
    if hosts < 2 or mean in (0, 1):
        return 1.0, 1.0
    overdispersion = variance / (mean * (1 - mean)) - inverse_size
    prior_strength = (
        (1 - inverse_size) / overdispersion - 1 if overdispersion > 0 else np.inf
    )
    prior_strength = min(max(prior_strength, 2.0), 100.0)
    return mean * prior_strength, (1 - mean) * prior_strength


def text_statistics(texts: pa.Array) -> Columns:
    words = split_words(texts, lower=False)
    continuation_bytes = segment_count_nonzero(
        words.data & 0xC0 == 0x80, words.byte_bounds
    )
    is_symbol = np.frombuffer(words.data.tobytes().translate(_SYMBOL_MASK), bool)
    return {
        "n_words": words.counts,
        "word_chars": segment_sum(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_symbols": segment_count_nonzero(is_symbol, words.byte_bounds),
        "n_dup_lines": _count_duplicate_lines(
            split_words(texts, NOT_NEWLINE, lower=False), words
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _extract_domain(source: Column) -> Column:
    host = lower(coalesce(try_parse_url(source, lit("HOST")), source))
    return nullif(regexp_replace(host, r"^www\.", ""), lit(""))


def _count_duplicate_lines(lines: Words, words: Words) -> np.ndarray:
    first_word, next_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    line_codes, _ = factorize(lines.strings())
    keys = np.sort(
        (bounds_to_segment_ids(lines.bounds) << 32 | line_codes)[first_word < next_word]
    )
    return np.bincount(keys[~mark_run_starts(keys)] >> 32, minlength=len(words.counts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated shingles in each text.

    Only the few shingles that share a hash within a text are compared word by word.
    """
    hashes, bounds = words.shingles(_REPEAT_WINDOW)
    text_ids = bounds_to_segment_ids(bounds)
    keys = np.sort(
        (hashes + mix64(text_ids)) >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    is_run_start = mark_run_starts(keys >> 32)
    candidates = (keys[~(is_run_start & np.roll(is_run_start, -1))] & 0xFFFFFFFF).view(
        np.int64
    )
    text_ids, starts = text_ids[candidates], candidates - bounds[text_ids[candidates]]

    word_indices = (words.bounds[text_ids] + starts)[:, None] + np.arange(
        _REPEAT_WINDOW
    )
    word_codes, _ = factorize(words.strings(word_indices.ravel()))
    fields = np.column_stack([text_ids, word_codes.reshape(word_indices.shape)])
    records = to_binary_array(fields, fields[:1].nbytes * np.arange(len(fields) + 1))
    shingle_codes, _ = factorize(records)
    repeated_spans = Spans(text_ids, starts, starts + _REPEAT_WINDOW)[
        np.bincount(shingle_codes)[shingle_codes] > 1
    ]
    return repeated_spans.merged().totals(len(words.counts))
