"""Exact substring deduplication across documents, using a depth-limited suffix sort.

Suffixes are sorted on their first `window` bytes only, with an MSD radix sort. Those still tied at
that depth are exactly the duplicate windows, so matches never depend on hash equality.

Shuffling every suffix would move `window` times the corpus size. Instead, suffixes are bucketed by
*anchor* (minimizer), the minimum hash of the short substrings in the window. Equal windows have the
same anchor, and adjacent suffixes usually share one, so each run is shuffled as a single *segment*.
This moves under four times the corpus size, in passes (`waves`) that each free their shuffle files.

Bucket skew is handled in two ways. Segments are deduplicated within each chunk before the shuffle.
Hot anchors are salted: each window is routed individually by its own hash plus a salt, and flagged
as `laned`. The first occurrences from the salted buckets are then compared in a second stage.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, isnull, struct

from tillhouse.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    expand_ranges,
    flatten_binary,
    mix64,
    factorize,
    read_uint64_windows,
    bounds_to_segment_ids,
    mark_run_starts,
)
from tillhouse.llm.batches import (
    Columns,
    compute_num_buckets,
    map_reduce_by_bucket,
    map_chunks,
)
from tillhouse.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    select_keyed_texts,
    settle,
    join_results,
)
from tillhouse.llm.spans import Spans, merge_spans, spans_or_empty, remove_spans
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize_with_metrics

_SEGMENTS_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, start int, suffixes byte, content binary, laned boolean"
)
_REPEATS_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start int, end int, unsettled binary"

_ANCHOR_BYTES = 16
_SUFFIXES_PER_SEGMENT = 40

# Small enough for a bucket's keys to stay in the CPU cache during the sort.
_SUFFIXES_PER_BUCKET = 2**17

# Hot anchors are detected by sampling one in `_VOTE_STEP` segments. An anchor sampled
# `_CROWDED_VOTES` times would fill about two buckets. Only the top `_MAX_HOT_ANCHORS` are
# broadcast; any other anchor accounts for at most 1 / `_MAX_HOT_ANCHORS` of the segments.
_VOTE_STEP = 512
_CROWDED_VOTES = 32
_MAX_HOT_ANCHORS = 2**19

# At this ratio, a window that occurs in every chunk produces a few thousand rows per salt.
_BUCKETS_PER_SALT = 1024


def remove_repeated_bytes(
    docs: DataFrame, window: int = 50, waves: int = 3
) -> DataFrame:
    """Add `removed_spans` and `kept_bytes`, the UTF-8 bytes of the text outside those spans.

    A byte is removed if it lies in a substring of `window` bytes that also occurs in a document
    with a smaller id. Substrings are matched against the original input and never cross document
    boundaries. The spans are the maximal removed ranges, in order. They may split a multi-byte
    character, so `kept_bytes` is binary; it is null for a null text.

    Rows with the same id are not deduplicated against each other. Rows with a null id are skipped
    and keep their text. More `waves` use less scratch disk but scan the corpus more often.
    Texts are never truncated, empty input gives empty output, and existing columns with the output
    names are overwritten.
    """
    if window < _ANCHOR_BYTES:
        raise ValueError(f"The window must have at least {_ANCHOR_BYTES} bytes")
    texts = select_keyed_texts(docs)
    num_suffixes, hot_anchors = _estimate_suffix_stats(texts, window)
    num_buckets = compute_num_buckets(
        docs.sparkSession, num_suffixes // waves, _SUFFIXES_PER_BUCKET
    )
    hot_anchors_bc = docs.sparkSession.sparkContext.broadcast(hot_anchors)
    pass_results = []
    for pass_index in range(waves):
        shuffle_pass = _ShufflePass(
            window, pass_index, waves, num_buckets, hot_anchors_bc
        )
        pass_results.append(
            settle(
                map_reduce_by_bucket(
                    texts,
                    shuffle_pass.route,
                    _SEGMENTS_SCHEMA,
                    shuffle_pass.repeats,
                    _REPEATS_SCHEMA,
                )
            )
        )

    grouped = _resolve_spans_across_salts(
        reduce(DataFrame.union, pass_results)
    ).groupBy(DOCUMENT_KEY)
    removed_spans = grouped.agg(
        merge_spans(collect_list(struct("start", "end"))).alias("spans")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = spans_or_empty(result["spans"])
        return {"removed_spans": spans, "kept_bytes": remove_spans(col("text"), spans)}

    return join_results(docs, removed_spans, build_output_columns)


def _resolve_spans_across_salts(spans: DataFrame) -> DataFrame:
    """Return resolved spans, plus `unsettled` windows that have a smaller id under another salt."""
    unresolved = spans.filter(col("unsettled").isNotNull())
    first_ids = unresolved.groupBy("unsettled").agg(F.min("doc_id").alias("first_id"))
    duplicates = lookup_join(unresolved, first_ids, ["unsettled"]).filter(
        col("doc_id") > col("first_id")
    )
    return spans.filter(isnull("unsettled")).unionByName(duplicates.drop("first_id"))


def find_tied_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` on their first `depth` bytes and return those that tie.

    Returns their indices into `starts` in sorted order, and a mask of the first in each group.
    Each pass sorts on a 64-bit key packing the current group id and as many further bytes as fit,
    then drops the suffixes that have become unique.
    """
    uint64_windows = read_uint64_windows(data)
    indices = np.arange(len(starts))
    is_group_start = np.arange(len(starts)) == 0
    offset = 0
    while offset < depth and len(indices):
        group_ids = np.cumsum(is_group_start, dtype=np.uint64) - 1
        width = min((64 - int(group_ids[-1]).bit_length()) // 8, depth - offset)
        keys = (
            group_ids << 8 * width
            | uint64_windows[starts[indices] + offset] >> 64 - 8 * width
        )
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, stable=offset > 0)
        is_group_start = mark_run_starts(keys[order])
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        indices = indices[order[tied]]
        is_group_start = is_group_start[tied]
        offset = offset + width
    return indices, is_group_start


@dataclass(frozen=True)
class _Segments:
    """Runs of consecutive suffixes that share an `anchor`.

    Each run has `suffixes` suffixes and begins at chunk offset `start`, in the text at `owner`.
    """

    owner: np.ndarray
    start: np.ndarray
    suffixes: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray, window: int) -> "_Segments":
        anchors = _compute_anchors(data, window)
        is_run_start = mark_run_starts(anchors)
        is_run_start[bounds[bounds < len(is_run_start)]] = True
        start = np.flatnonzero(is_run_start)
        text_indices = bounds_to_segment_ids(np.searchsorted(start, bounds))
        end = np.minimum(
            np.append(start[1:], len(is_run_start)),
            bounds[text_indices + 1] - window + 1,
        )
        segments_per_run = -(np.minimum(start - end, 0) // _SUFFIXES_PER_SEGMENT)
        run_ids = bounds_to_segment_ids(sizes_to_bounds(segments_per_run))
        start = start[run_ids] + _SUFFIXES_PER_SEGMENT * expand_ranges(
            0, segments_per_run
        )
        suffix_counts = np.minimum(end[run_ids] - start, _SUFFIXES_PER_SEGMENT)
        return cls(text_indices[run_ids], start, suffix_counts, mix64(anchors[start]))

    def __getitem__(self, index: np.ndarray) -> "_Segments":
        return _Segments(*(column[index] for column in vars(self).values()))

    def __add__(self, other: "_Segments") -> "_Segments":
        return _Segments(*map(np.append, vars(self).values(), vars(other).values()))

    def content(self, data: np.ndarray, window: int) -> pa.Array:
        max_length = _SUFFIXES_PER_SEGMENT + window - 1
        lengths = self.suffixes + window - 1
        rows = sliding_window_view(np.pad(data, (0, max_length)), max_length)[
            self.start
        ]
        masks = np.arange(max_length) < np.arange(window - 1, max_length + 1)[:, None]
        return to_binary_array(rows[masks[self.suffixes]], sizes_to_bounds(lengths))

    def one_by_one(self, data: np.ndarray, window: int) -> "_Segments":
        """Explode into one segment per suffix, using the hash of its full window as the anchor."""
        start = expand_ranges(self.start, self.suffixes)
        uint64_windows = read_uint64_windows(data)
        hashes = np.zeros(len(start), np.uint64)
        for offset in (*range(0, window - 8, 8), window - 8):
            hashes = mix64(hashes + uint64_windows[start + offset])
        return _Segments(
            np.repeat(self.owner, self.suffixes), start, np.ones_like(start), hashes
        )


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum hash of the 16-byte substrings in each window of `data`."""
    uint64_windows = read_uint64_windows(data).astype(np.uint64)
    min_hashes = (
        uint64_windows[:-15] * 0x9E3779B97F4A7C15 + uint64_windows[8:-7]
    ) * 0xBF58476D1CE4E5B9
    covered = _ANCHOR_BYTES
    while covered < window:
        step = min(covered - _ANCHOR_BYTES + 1, window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _estimate_suffix_stats(texts: DataFrame, window: int) -> tuple[int, np.ndarray]:
    """Estimate the suffix count and the hot anchors. Both affect only bucketing, not the result."""

    def sample_anchors(chunk: pa.RecordBatch) -> Columns:
        segments = _Segments.of(*flatten_binary(chunk["text"]), window)
        sampled = segments[np.arange(_VOTE_STEP // 2, len(segments.start), _VOTE_STEP)]
        return {
            "anchor": sampled.anchor.view(np.int64),
            "suffixes": sampled.suffixes * _VOTE_STEP,
        }

    sample, metrics = materialize_with_metrics(
        map_chunks(texts, sample_anchors, "anchor long, suffixes long"),
        suffixes=F.sum("suffixes"),
    )
    anchor_counts = (
        sample.groupBy("anchor").count().filter(col("count") >= _CROWDED_VOTES)
    )
    hot_anchors = (
        anchor_counts.orderBy(desc("count"), "anchor").limit(_MAX_HOT_ANCHORS).toArrow()
    )
    return metrics["suffixes"] or 0, np.sort(
        hot_anchors["anchor"].to_numpy().view(np.uint64)
    )


@dataclass(frozen=True)
class _ShufflePass:
    """The map and reduce steps of one shuffle pass over a subset of the anchors."""

    window: int
    number: int
    waves: int
    buckets: int
    crowded: Broadcast

    def route(self, chunk: pa.RecordBatch) -> Columns:
        """Assign a chunk's segments to buckets. Known duplicates are emitted with null content."""
        data, bounds = flatten_binary(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()
        segments = _Segments.of(data, bounds, self.window)
        segments = segments[np.flatnonzero(segments.anchor % self.waves == self.number)]
        segments, duplicates = self._sift(segments, data, doc_ids)
        left, right = np.searchsorted(
            self.crowded.value, [segments.anchor, segments.anchor + 1]
        )
        hot_windows = segments[left < right].one_by_one(data, self.window)
        hot_windows, hot_duplicates = self._sift(hot_windows, data, doc_ids)

        unsalted = segments[left >= right]
        duplicates = duplicates + hot_duplicates
        candidates = unsalted + hot_windows
        output = unsalted + hot_windows + duplicates
        salts = mix64(doc_ids[hot_windows.owner]) % (
            self.buckets // _BUCKETS_PER_SALT + 2
        )
        bucket_keys = [
            unsalted.anchor // self.waves,
            hot_windows.anchor + salts,
            mix64(doc_ids[duplicates.owner]),
        ]
        null_content = pa.nulls(len(duplicates.start), pa.large_binary())
        return {
            "bucket": np.concatenate(bucket_keys) % self.buckets,
            **{name: chunk[name].take(output.owner) for name in DOCUMENT_KEY},
            "start": output.start - bounds[output.owner],
            "suffixes": output.suffixes,
            "content": pa.concat_arrays(
                [candidates.content(data, self.window), null_content]
            ),
            "laned": np.repeat([False, True, False], list(map(len, bucket_keys))),
        }

    def repeats(self, segments: pa.RecordBatch) -> Columns:
        """Return the byte spans of a bucket's windows that also occur under a smaller document id.

        Salted windows with no such match in this bucket are also returned, with their bytes in
        `unsettled` for comparison across salts.
        """
        doc_ids = segments["doc_id"].to_numpy()
        suffix_counts = segments["suffixes"].to_numpy()
        is_known_duplicate = (
            segments["content"].is_null().to_numpy(zero_copy_only=False)
        )
        data, bounds = flatten_binary(segments["content"].fill_null(b""))
        candidate_counts = np.where(is_known_duplicate, 0, suffix_counts)
        starts = expand_ranges(bounds[:-1], candidate_counts)
        segment_ids = bounds_to_segment_ids(sizes_to_bounds(candidate_counts))

        indices, is_group_start = find_tied_suffixes(data, starts, self.window)
        indices = indices[
            _duplicate_mask(
                np.cumsum(is_group_start) - 1, doc_ids[segment_ids[indices]]
            )
        ]
        offset = starts[indices] - bounds[segment_ids[indices]]
        lengths = suffix_counts.astype(np.int64) + self.window - 1
        full_spans = Spans(
            np.arange(len(is_known_duplicate)), np.zeros_like(lengths), lengths
        )
        spans = (
            Spans(segment_ids[indices], offset, offset + self.window).merged()
            + full_spans[is_known_duplicate]
        )
        is_salted = segments["laned"].to_numpy(zero_copy_only=False)
        unresolved = full_spans[
            is_salted & (np.bincount(spans.owner, minlength=len(is_salted)) == 0)
        ]

        # Merge again across adjacent rows of a document, so a duplicate document yields few rows.
        is_group_start = mark_run_starts(doc_ids, segments["variant"].to_numpy())
        first_row = np.maximum.accumulate(
            np.arange(len(is_group_start)) * is_group_start
        )
        segment_starts = segments["start"].to_numpy()

        def to_document_offsets(local_spans: Spans) -> Spans:
            base = segment_starts[local_spans.owner]
            return Spans(
                first_row[local_spans.owner],
                base + local_spans.start,
                base + local_spans.end,
            )

        resolved = to_document_offsets(spans).merged()
        spans, null_content = resolved + to_document_offsets(unresolved), pa.nulls(
            len(resolved.owner), pa.binary()
        )
        return {
            **{name: segments[name].take(spans.owner) for name in DOCUMENT_KEY},
            "start": spans.start,
            "end": spans.end,
            "unsettled": pa.concat_arrays(
                [null_content, segments["content"].take(unresolved.owner)]
            ),
        }

    def _sift(
        self, segments: _Segments, data: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[_Segments, _Segments]:
        """Split segments into candidates and duplicates found under a smaller id in the chunk."""
        group_ids, _ = factorize(segments.content(data, self.window))
        is_duplicate = _duplicate_mask(group_ids, doc_ids[segments.owner])
        return segments[~is_duplicate], segments[is_duplicate]


def _duplicate_mask(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose document id is not the minimum of their group."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]
