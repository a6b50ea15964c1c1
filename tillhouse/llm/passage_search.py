"""Compare runs of passages with all earlier runs that have the same signature.

A *segment* is the `text` of one run, starting at word `first` and byte `offset` of its document.
Its *target words* (`wanted`), indexed from the segment start, are not yet known to be duplicates.
*Queries* (`seekers`) are segments with target words, and *candidates* (`holders`) are the segments
they are compared with. A pair of passages is skipped only if it cannot meet the similarity
threshold or cannot cover another target word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    expand_ranges,
    find_first_indices,
    flatten_lists,
    to_list_array,
    mix64,
    factorize,
    bounds_to_segment_ids,
)
from tillhouse.llm.batches import Columns, map_batches, map_chunks
from tillhouse.llm.compact_windows import rowwise_isin, sliding_distinct_count
from tillhouse.llm.frames import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA, settle
from tillhouse.llm.spans import Spans
from tillhouse.llm.words import split_words
from tillhouse.operators.joins import LookupTable, lookup_join
from tillhouse.session import get_shuffle_partitions

# Words [`first`, `beyond`), at bytes [`start`, `end`), duplicate a passage of the source.
MATCHES_TYPE = (
    "array<struct<first: int, beyond: int, start: int, end: int, source_id: long>>"
)
SEGMENTS_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, signature long, first int, offset int, text binary, wanted array<int>"
_SEGMENT_KEY = [*DOCUMENT_KEY, "signature", "first"]
_COMPARISON_KEY = ["signature", "lane", "tile"]
_COMPARISON_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, signature long, first int, matches {MATCHES_TYPE}, done boolean"

# Approximate sizes of the hash buckets for a signature's candidates (tiles) and queries (lanes).
_TILE = 1024
_LANE = 128
_ROUND_GROWTH_FACTOR = 8

# Queries with at most this many earlier candidates in a tile are prefiltered in batches of pairs.
_FEW_HOLDERS = 32
_PREFILTER_BATCH_SIZE = 256


@dataclass(frozen=True)
class PassageConfig:
    """Passage length, similarity threshold and MinHash LSH parameters for deduplication."""

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 4
    band_hashes: int = 2

    @property
    def shingles(self) -> int:
        return self.words - self.shingle_words + 1


def search_holders(segments: DataFrame, passages: PassageConfig) -> Iterator[DataFrame]:
    """Yield the materialized segments' `matches` by document key, one DataFrame per round of tiles.

    Rounds continue until every segment has no target words or no candidates left. A segment is
    compared with all tiles if earlier texts contain nearly all its shingles but some of its target
    words match no candidate.
    """
    queries = settle(_select_query_segments(segments, passages))
    candidate_segments = lookup_join(
        segments, queries.select("signature").distinct(), ["signature"], "left_semi"
    )
    candidates = settle(
        candidate_segments.groupBy("signature", "text").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    tile_counts = candidates.groupBy("signature").agg(
        ceil(F.count("*") / _TILE).alias("tiles")
    )
    queries = lookup_join(queries, tile_counts, ["signature"])
    min_tile, max_tile = 0, 0
    while not queries.isEmpty():
        pairs = _cogroup_queries_and_candidates(queries, candidates, min_tile, max_tile)
        results = settle(
            map_batches(
                pairs, partial(_compare_segments, passages=passages), _COMPARISON_SCHEMA
            )
        )
        yield results.filter(size("matches") > 0).select(*DOCUMENT_KEY, "matches")
        min_tile = max_tile + 1
        max_tile = (max_tile + 1) * _ROUND_GROWTH_FACTOR
        pending = queries.filter(col("tiles") > min_tile)
        queries = settle(
            pending.join(results.filter("done"), _SEGMENT_KEY, "left_anti")
        )


def _cogroup_queries_and_candidates(
    seekers: DataFrame, holders: DataFrame, min_tile: int, max_tile: int
) -> DataFrame:
    """Cogroup each lane's queries with the candidates of each tile in [`min_tile`, `max_tile`].

    Candidates are sorted by id. A single shuffle sends both sides to the task that compares them.
    """
    lanes = col("lanes")
    tiles = col("tiles")
    queries = seekers.drop("tiles")
    counts = seekers.groupBy("signature", tiles).agg(
        ceil(F.count("*") / _LANE).alias("lanes")
    )
    counts_lookup = LookupTable.of(counts)
    keyed_queries = (
        lookup_join(queries, counts_lookup, ["signature"])
        .withColumn("lane", pmod(xxhash64(*queries.columns), lanes))
        .withColumn(
            "tile", explode(sequence(lit(min_tile), least(lit(max_tile), tiles - 1)))
        )
        .select(*_COMPARISON_KEY, struct(*queries.columns).alias("seeker"))
    )
    keyed_candidates = (
        lookup_join(holders, counts_lookup, ["signature"])
        .withColumn("tile", pmod(xxhash64(*holders.columns), tiles))
        .filter(col("tile").between(min_tile, max_tile))
        .withColumn("lane", explode(sequence(lit(0), lanes - 1)))
        .select(*_COMPARISON_KEY, struct("doc_id", "text").alias("holder"))
    )
    combined = keyed_queries.unionByName(keyed_candidates, allowMissingColumns=True)
    partitioned = combined.repartition(
        get_shuffle_partitions(combined.sparkSession), *_COMPARISON_KEY
    )
    pairs = partitioned.groupBy(_COMPARISON_KEY).agg(
        collect_list("seeker").alias("seekers"),
        sort_array(collect_list("holder")).alias("holders"),
    )
    return pairs.filter((size("seekers") > 0) & (size("holders") > 0))


def _select_query_segments(segments: DataFrame, passages: PassageConfig) -> DataFrame:
    """Select segments with target words that could match an earlier segment, pruning other targets.

    This avoids pairwise comparison of otherwise unrelated texts that share a common line.
    """

    def find_first_occurrences(chunk: pa.RecordBatch) -> Columns:
        chunk = chunk.sort_by("doc_id")
        shingles, bounds = split_words(chunk["text"]).shingles(passages.shingle_words)
        shingle_ids, distinct = factorize(shingles.view(np.int64))
        first_rows = bounds_to_segment_ids(bounds)[find_first_indices(shingle_ids)]
        return {"shingle": distinct, "doc_id": chunk["doc_id"].take(first_rows)}

    shingles = map_chunks(
        segments.select("doc_id", "text"),
        find_first_occurrences,
        "shingle long, doc_id long",
    )
    first_occurrences = shingles.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"))
    new_shingles = first_occurrences.groupBy("doc_id").agg(
        collect_list("shingle").alias("new")
    )
    by_document = segments.filter(size("wanted") > 0).groupBy("doc_id")
    docs = by_document.agg(collect_list(struct(*segments.columns)).alias("stretches"))
    prune_targets = partial(_prune_target_words, passages=passages)
    return map_batches(
        docs.join(new_shingles, "doc_id", "left"), prune_targets, SEGMENTS_SCHEMA
    )


def _prune_target_words(docs: pa.RecordBatch, passages: PassageConfig) -> Columns:
    """Drop target words that lie only in passages with too many `new` shingles, or at their edges."""
    segments, segment_bounds = flatten_lists(docs["stretches"])
    new_shingles, new_bounds = flatten_lists(docs["new"])
    shingled = _ShingledSegments(segments, passages)
    salt = mix64(np.arange(len(docs))).view(np.int64)
    salted = shingled.shingles + salt[bounds_to_segment_ids(segment_bounds), None]
    is_new = pc.is_in(
        salted.ravel(),
        value_set=pa.array(
            new_shingles.to_numpy() + salt[bounds_to_segment_ids(new_bounds)]
        ),
    )
    is_seen = ~is_new.to_numpy(zero_copy_only=False).reshape(salted.shape)

    seen_counts = _sliding_distinct_masked(
        shingled.shingles, is_seen, passages.shingles
    )
    may_match = seen_counts / shingled.sizes >= passages.similarity
    first, last = _find_mask_bounds(may_match)
    columns = np.arange(is_seen.shape[1])
    is_seen &= (columns >= first[:, None]) & (
        columns < last[:, None] + passages.shingles
    )
    first, last = _find_mask_bounds(is_seen)

    targets, bounds = flatten_lists(segments.field("wanted"))
    word_idx = targets.to_numpy()
    row = bounds_to_segment_ids(bounds)
    keep_mask = (word_idx >= first[row]) & (
        word_idx < last[row] + passages.shingle_words
    )
    keep_mask &= may_match.any(axis=1)[row]
    rows, starts = np.unique(row[keep_mask], return_index=True)
    fields = {
        field.name: segments.field(field.name).take(rows) for field in segments.type
    }
    return fields | {
        "wanted": to_list_array(word_idx[keep_mask], np.append(starts, keep_mask.sum()))
    }


def _compare_segments(pairs: pa.RecordBatch, passages: PassageConfig) -> Columns:
    """Match each lane's queries against its tile's candidates, which must be sorted by id."""
    queries, lane_bounds = flatten_lists(pairs["seekers"])
    candidates, tile_bounds = flatten_lists(pairs["holders"])
    own = _ShingledSegments(queries, passages)
    other = _ShingledSegments(candidates, passages)
    targets, target_bounds = flatten_lists(queries.field("wanted"))
    missing = np.zeros((len(queries), 2 * passages.words), bool)
    missing[bounds_to_segment_ids(target_bounds), targets.to_numpy()] = True
    group_slices = list(
        zip(
            map(slice, lane_bounds, lane_bounds[1:]),
            map(slice, tile_bounds, tile_bounds[1:]),
        )
    )
    earlier_counts = np.concatenate(
        [other.ids[tile].searchsorted(own.ids[lane]) for lane, tile in group_slices]
    )
    may_match = _prefilter_queries(
        own,
        other,
        tile_bounds[bounds_to_segment_ids(lane_bounds)],
        earlier_counts,
        missing,
        passages,
    )
    matches = [[] for _ in range(len(queries))]
    for lane, tile in group_slices:
        if not len(rows := lane.start + np.flatnonzero(may_match[lane])):
            continue
        shingle_ids, membership = _build_shingle_membership(
            own.shingles[rows], other.shingles[tile]
        )
        for row, shingles in zip(rows.tolist(), shingle_ids):
            is_shared = membership[shingles[: own.counts[row]], : earlier_counts[row]]
            if len(
                candidate_idx := _within_reach(
                    own, row, other.smallest[tile], is_shared, passages
                )
            ):
                sources = tile.start + candidate_idx
                is_shared = is_shared[:, candidate_idx]
                matches[row] += _iter_matches(
                    own, row, other, sources, is_shared, missing[row], passages
                )
    done = ~missing.any(axis=1)
    return {name: queries.field(name) for name in _SEGMENT_KEY} | {
        "matches": matches,
        "done": done,
    }


class _ShingledSegments:
    """Segments as padded rows of `shingles`, with each passage's distinct shingle count in `sizes`.

    A passage that extends into the padding has infinite size, so it never matches.
    """

    def __init__(self, segments: pa.StructArray, passages: PassageConfig):
        self._stretches = segments
        width = passages.shingles
        self._words = split_words(segments.field("text"))
        shingles, bounds = self._words.shingles(passages.shingle_words)
        self.ids = segments.field("doc_id").to_numpy()
        self.counts = np.diff(bounds)
        # Every passage in a run contains the run's anchor, which bounds the run length.
        in_bounds = np.arange(2 * width - 1) < self.counts[:, None]
        self.shingles = np.zeros(in_bounds.shape, np.int64)
        self.shingles[in_bounds] = shingles.view(np.int64)
        sizes = sliding_distinct_count(self.shingles[..., None], width)
        self.sizes = np.where(in_bounds[:, width - 1 :], sizes, np.inf)
        self.smallest = self.sizes.min(axis=1)
        positions = np.arange(2 * width - 1)
        self._starts = np.arange(width)[:, None]
        self._inside = (positions >= self._starts) & (positions < self._starts + width)

    @cached_property
    def _previous(self) -> np.ndarray:
        """The index of each shingle's previous occurrence in its row, or -1 if there is none."""
        order = np.argsort(self.shingles, stable=True)
        sorted_shingles = np.take_along_axis(self.shingles, order, axis=1)
        predecessors = np.where(
            sorted_shingles[:, 1:] == sorted_shingles[:, :-1], order[:, :-1], -1
        )
        previous = np.full_like(order, -1)
        np.put_along_axis(previous, order[:, 1:], predecessors, axis=1)
        return previous

    def members(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of all shingles and of distinct shingles for each passage of a segment."""
        count = self.counts[row]
        in_passage = self._inside[: count - len(self._starts) + 1, :count]
        return in_passage, in_passage & (
            self._previous[row, :count] < self._starts[: len(in_passage)]
        )

    def in_document(self, row: int, first: int, beyond: int) -> dict[str, int]:
        """Convert a segment-relative word range to word and byte offsets in its document."""
        word_offset, byte_offset = (
            self._stretches.field(name)[row].as_py() for name in ("first", "offset")
        )
        base = self._words.bounds[row]
        shift = byte_offset - self._words.byte_bounds[row]
        return {
            "first": word_offset + first,
            "beyond": word_offset + beyond,
            "start": shift + self._words.starts[base + first],
            "end": shift + self._words.ends[base + beyond - 1],
        }


def _prefilter_queries(
    own: _ShingledSegments,
    other: _ShingledSegments,
    candidate_starts: np.ndarray,
    earlier_counts: np.ndarray,
    missing: np.ndarray,
    passages: PassageConfig,
) -> np.ndarray:
    """Return a mask of the queries for which an earlier candidate might cover a `missing` word.

    Most queries have few candidates and no matches, which is much faster to check in vectorized
    batches. Queries with many candidates always pass the filter.
    """
    may_match = earlier_counts > _FEW_HOLDERS
    width = passages.shingles
    counts = earlier_counts * ~may_match
    missing_cumsum = np.pad(missing, [(0, 0), (1, 0)]).cumsum(axis=1)
    pairs = np.stack(
        [
            bounds_to_segment_ids(sizes_to_bounds(counts)),
            expand_ranges(candidate_starts, counts),
        ]
    )
    for batch_start in range(0, counts.sum(), _PREFILTER_BATCH_SIZE):
        rows, sources = pairs[:, batch_start : batch_start + _PREFILTER_BATCH_SIZE]
        query_shingles = own.shingles[rows]
        sizes = own.sizes[rows]
        min_sizes = other.smallest[sources]
        is_shared = rowwise_isin(query_shingles, other.shingles[sources])
        intersection = _sliding_distinct_masked(query_shingles, is_shared, width)
        union = sizes + np.maximum(min_sizes[:, None] - intersection, 0)
        passes_bound = (intersection / union >= passages.similarity).any(axis=1)
        spans = _find_candidate_spans(
            is_shared[passes_bound].T,
            sizes[passes_bound],
            min_sizes[passes_bound],
            passages,
        )
        rows = rows[passes_bound][spans.owner]
        may_match[
            rows[missing_cumsum[rows, spans.end] > missing_cumsum[rows, spans.start]]
        ] = True
    return may_match


def _build_shingle_membership(
    query_shingles: np.ndarray, candidate_shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer ids for the query shingles and a mask of the candidates containing each id."""
    shingle_ids, distinct = factorize(query_shingles.ravel())
    matched_ids = (
        pc.index_in(candidate_shingles.ravel(), value_set=distinct)
        .fill_null(-1)
        .to_numpy()
    )
    membership = np.zeros((len(distinct) + 1, len(candidate_shingles)), bool)
    membership[
        matched_ids.reshape(candidate_shingles.shape).T,
        np.arange(len(candidate_shingles)),
    ] = True
    return shingle_ids.reshape(query_shingles.shape), membership


def _within_reach(
    own: _ShingledSegments,
    row: int,
    smallest: np.ndarray,
    shares: np.ndarray,
    passages: PassageConfig,
) -> np.ndarray:
    """Return indices of candidates whose Jaccard upper bound meets the threshold for some passage.

    Each shingle counts once; otherwise every candidate containing a heavily repeated phrase would
    pass the filter.
    """
    candidate_idx = np.flatnonzero(
        shares.sum(axis=0) / own.smallest[row] >= passages.similarity
    )
    if not len(candidate_idx):
        return candidate_idx
    intersection = _multiply_masks(own.members(row)[1], shares[:, candidate_idx])
    union = own.sizes[row, : len(intersection), None] + np.maximum(
        smallest[candidate_idx] - intersection, 0
    )
    return candidate_idx[(intersection / union >= passages.similarity).any(axis=0)]


def _iter_matches(
    own: _ShingledSegments,
    row: int,
    other: _ShingledSegments,
    holders: np.ndarray,
    shares: np.ndarray,
    missing: np.ndarray,
    passages: PassageConfig,
) -> Iterator[dict[str, int]]:
    """Yield matches that cover a query segment's `missing` words, clearing those words in place.

    `holders` are the candidates' row indices in `other`. `shares` marks which of them contain each
    of the query's shingles.
    """
    sizes = np.tile(
        own.sizes[row, : len(shares) - passages.shingles + 1], (len(holders), 1)
    )
    candidate_spans = _find_candidate_spans(
        shares, sizes, other.smallest[holders], passages
    )
    candidate_idx = candidate_spans.owner
    start = candidate_spans.start
    end = candidate_spans.end
    pending = np.arange(len(candidate_idx))
    while len(pending):
        missing_cumsum = sizes_to_bounds(missing)
        pending = pending[missing_cumsum[end[pending]] > missing_cumsum[start[pending]]]
        if not len(pending):
            return
        source = holders[candidate_idx[pending[0]]]
        pending = pending[candidate_idx[pending] != candidate_idx[pending[0]]]
        duplicate_spans = _repeated(own, row, other, source, passages)
        for span in zip(duplicate_spans.start.tolist(), duplicate_spans.end.tolist()):
            missing[slice(*span)] = False
            yield own.in_document(row, *span) | {"source_id": other.ids[source]}


def _find_candidate_spans(
    shares: np.ndarray, sizes: np.ndarray, smallest: np.ndarray, passages: PassageConfig
) -> Spans:
    """Return the passages that could match a candidate, trimmed to the first and last shared word.

    Each span's `owner` indexes a query-candidate pair: a column of `shares` and a row of `sizes`.
    """
    max_intersection = _sliding_sums(shares, passages.shingles)
    pair_idx, start = np.nonzero(max_intersection.T / sizes >= passages.similarity)
    intersection = max_intersection[start, pair_idx]
    union = np.maximum(sizes[pair_idx, start] + smallest[pair_idx] - intersection, 1)
    may_match = intersection / union >= passages.similarity
    pair_idx = pair_idx[may_match]
    start = start[may_match]
    windows = np.lib.stride_tricks.sliding_window_view(
        shares, passages.shingles, axis=0
    )
    first, last = _find_mask_bounds(windows[start, pair_idx])
    return Spans(pair_idx, start + first, start + last + passages.shingle_words)


def _repeated(
    own: _ShingledSegments,
    row: int,
    other: _ShingledSegments,
    source: int,
    passages: PassageConfig,
) -> Spans:
    """Return a query's word spans that duplicate a source segment, comparing all passage pairs."""
    query_shingles = own.shingles[row, : own.counts[row]]
    width = passages.shingles
    # Mask of the query shingles contained in each source passage.
    in_source = (
        _sliding_sums(
            other.shingles[source, : other.counts[source], None] == query_shingles,
            width,
        )
        > 0
    )
    in_passage, distinct_mask = own.members(row)
    sizes = own.sizes[row, : len(in_passage), None]
    intersection = _multiply_masks(distinct_mask, in_source.T)
    is_similar = (
        intersection / (sizes + other.sizes[source, : len(in_source)] - intersection)
        >= passages.similarity
    )
    is_duplicate = is_similar.any(axis=1)
    first, last = _find_mask_bounds(
        in_passage[is_duplicate] & (is_similar[is_duplicate] @ in_source)
    )
    return Spans(np.zeros_like(first), first, last + passages.shingle_words).merged()


def _multiply_masks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Matrix-multiply two masks as floats, which are exact for these counts and much faster."""
    return left.astype(np.float32) @ right.astype(np.float32)


def _sliding_distinct_masked(
    shingles: np.ndarray, mask: np.ndarray, width: int
) -> np.ndarray:
    """Count the distinct shingles selected by `mask` in each window of `width` columns, per row."""
    # Unselected shingles all become zero, which is then excluded from the count.
    counts_with_zero = sliding_distinct_count((shingles * mask)[..., None], width)
    return counts_with_zero - (_sliding_sums(~mask.T, width).T > 0)


def _sliding_sums(mask: np.ndarray, width: int) -> np.ndarray:
    """Count the true values in each sliding window of `width` rows, per column."""
    prefix_sums = np.zeros((len(mask) + 1, mask.shape[1]), np.int32)
    np.cumsum(mask, axis=0, dtype=np.int32, out=prefix_sums[1:])
    return prefix_sums[width:] - prefix_sums[:-width]


def _find_mask_bounds(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first and last true column; only meaningful for rows with a true value."""
    return mask.argmax(axis=1), mask.shape[1] - 1 - mask[:, ::-1].argmax(axis=1)
