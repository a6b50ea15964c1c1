"""Detection of benchmark contamination in training documents.

Each task splits its documents into shards of a few megabytes, builds an FM-index over each shard's
words, runs a backward search for every benchmark window, locates the matches and merges them into
spans. The corpus is never shuffled, so data skew cannot overload a task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    expand_ranges,
    to_list_array,
    factorize,
    bounds_to_segment_ids,
    lookup_indices,
)
from tillhouse.llm.batches import Columns, with_text_results
from tillhouse.llm.fm_index import FMIndex
from tillhouse.llm.frames import text_bytes, get_unique_column_name
from tillhouse.llm.spans import SPANS_TYPE, Spans
from tillhouse.llm.words import ALPHANUMERIC, split_words
from tillhouse.sources.scratch import materialize

# Terminates each document in a shard's index. Word symbols are numbered above it.
_SEPARATOR = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = 2 * 1024 * 1024,
    block_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Add columns describing each document's overlap with `benchmark` items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    item's windows are its n-grams of `window_words` words; a shorter item is a single window, and
    an item without words has none. A word is a *hit* if it lies inside a matching window.

    - `n_words` and `n_hit`: the number of words and of hits.
    - `item_ids`: the sorted, distinct IDs of items with a matching window. An item with a null ID
      still produces hits but is not listed.
    - `hit_spans`: the merged byte spans of the hits, which can be passed to `remove_spans`.
    - `contaminated`: there are hits, and they make up at least `min_hit_percent` of the words.

    Null text has no words, and a text longer than a shard is indexed in full. Duplicate rows get the
    same result, empty input produces empty output, and input columns with these names are replaced.

    The benchmark is broadcast in blocks of about `block_bytes`, with one corpus scan per block.
    """
    item_ids_type = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    result_df = docs.withColumns(
        {"item_ids": array().cast(item_ids_type), "hit_spans": array().cast(SPANS_TYPE)}
    )
    for block_id, block in enumerate(_partition_benchmark(benchmark, block_bytes)):
        input_df = materialize(result_df) if block_id else result_df
        result_df = _search_block(
            input_df, _Windows.of(block, window_words), item_ids_type, shard_bytes
        )
    hit_count = col("n_hit")
    is_contaminated = (hit_count > 0) & (
        100 * hit_count >= min_hit_percent * col("n_words")
    )
    return result_df.withColumn("contaminated", is_contaminated)


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into blocks of about `block_bytes`."""
    items_df = benchmark.select("item_id", text_bytes()).distinct()
    total_bytes = items_df.agg(F.sum(length("text") + 16)).first()[0] or 1
    num_blocks = -(-total_bytes // block_bytes)
    for block_id in range(num_blocks):
        yield items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()


@dataclass(frozen=True)
class _Windows:
    """Benchmark n-grams. Window `i` is `words[starts[i]:][:lengths[i]]` of `item_ids[items[i]]`."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, width: int) -> "_Windows":
        words = split_words(block["text"].combine_chunks(), ALPHANUMERIC)
        word_codes, vocabulary = factorize(words.strings())
        window_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        items = bounds_to_segment_ids(sizes_to_bounds(window_counts))
        starts = expand_ranges(words.bounds[:-1], window_counts)
        lengths = np.minimum(words.counts, width)[items]
        return cls(
            vocabulary,
            word_codes,
            starts,
            lengths,
            items,
            block["item_id"].combine_chunks(),
        )


def _search_block(
    docs: DataFrame, windows: _Windows, item_ids_type: str, shard_bytes: int
) -> DataFrame:
    """Merge one benchmark block's hits into the documents' existing `hit_spans` and `item_ids`."""
    broadcast_windows = docs.sparkSession.sparkContext.broadcast(vars(windows))

    def find_hits(texts: pa.Array, previous_spans: pa.Array) -> Columns:
        return _search_shard(
            texts, _Windows(**broadcast_windows.value), Spans.from_lists(previous_spans)
        )

    schema = (
        f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids {item_ids_type}"
    )
    previous_ids_col = get_unique_column_name(docs, "earlier_ids")
    renamed_df = docs.withColumnRenamed("item_ids", previous_ids_col)
    result_df = with_text_results(
        renamed_df, find_hits, schema, col("hit_spans"), chunk_bytes=shard_bytes
    )
    item_ids = sort_array(array_compact(array_union(previous_ids_col, "item_ids")))
    return result_df.withColumn("item_ids", item_ids).drop(previous_ids_col)


def _search_shard(texts: pa.Array, windows: _Windows, previous_spans: Spans) -> Columns:
    words = split_words(texts, ALPHANUMERIC)
    word_codes, vocabulary = factorize(words.strings())
    index = FMIndex(
        np.insert(word_codes + _SEPARATOR + 1, words.bounds[1:], _SEPARATOR)
    )
    vocab_indices = lookup_indices(vocabulary, windows.vocabulary)
    symbols = np.where(vocab_indices < 0, -1, vocab_indices + _SEPARATOR + 1)[
        windows.words
    ]
    first_rows, counts = index.search(symbols, windows.starts, windows.lengths)

    # Identical windows match the same index rows, so deduplicate to locate each phrase only once.
    matched_windows = np.flatnonzero(counts)
    phrase_keys = first_rows[matched_windows] << 32 | windows.lengths[matched_windows]
    _, first_indices, window_phrase_ids = np.unique(
        phrase_keys, return_index=True, return_inverse=True
    )
    unique_windows = matched_windows[first_indices]
    positions = index.locate(
        expand_ranges(first_rows[unique_windows], counts[unique_windows])
    )
    hit_phrase_ids = bounds_to_segment_ids(sizes_to_bounds(counts[unique_windows]))

    text_starts = words.bounds + np.arange(len(words.bounds))
    hit_doc_indices = np.searchsorted(text_starts, positions, "right") - 1
    hit_starts = positions - text_starts[hit_doc_indices]
    hits = Spans(
        hit_doc_indices,
        hit_starts,
        hit_starts + windows.lengths[unique_windows][hit_phrase_ids],
    )
    merged = (hits + previous_spans.in_words(words)).merged()
    doc_indices, item_indices = _join_pairs(
        (hit_phrase_ids, hit_doc_indices),
        (window_phrase_ids, windows.items[matched_windows]),
    )
    item_bounds = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    return {
        "n_words": words.counts,
        "n_hit": merged.totals(len(texts)),
        "hit_spans": merged.in_bytes(words).to_lists(len(texts)),
        "item_ids": to_list_array(windows.item_ids.take(item_indices), item_bounds),
    }


def _join_pairs(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join two (keys, values) inputs on key and return the sorted, distinct value pairs."""
    left_keys, left_values = _deduplicate_pairs(*left)
    right_keys, right_values = _deduplicate_pairs(*right)
    starts, ends = np.searchsorted(right_keys, [left_keys, left_keys + 1])
    matched_values = right_values[expand_ranges(starts, ends - starts)]
    return _deduplicate_pairs(np.repeat(left_values, ends - starts), matched_values)


def _deduplicate_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 1 << 32)
