"""Remove passages that are near-duplicates of a passage in an earlier document.

1. Compute one MinHash signature per LSH band for every passage, using compact windows.
2. Shuffle the runs of passages that share a signature, and align each with the first run that has
   that signature. A passage shared by a million documents thus yields a million candidates rather
   than all pairs.
3. Join excerpts of those sources to the later documents, and compute the exact similarity of all
   passages along each alignment.
4. The first run with a signature may itself be below the similarity threshold, so compare runs
   that still have unmatched words with all earlier runs of their signature; see `passage_search`.

Step 4 finds every duplicate that shares a band with its source, including all exact duplicates. A
near-duplicate of similarity `s` shares a band with probability `1 - (1 - s**band_hashes)**bands`.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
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
    to_struct_array,
)
from tillhouse.llm.batches import (
    Columns,
    compute_num_buckets,
    map_reduce_by_bucket,
    map_chunks,
)
from tillhouse.llm.compact_windows import (
    TokenSequences,
    sliding_distinct_count,
    sliding_jaccard,
)
from tillhouse.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    eager_shuffle_cleanup,
    keeping_only,
    select_keyed_texts,
    settle,
    materialize_and_clean_up,
    join_sparse_results,
)
from tillhouse.llm.passage_search import (
    MATCHES_TYPE,
    SEGMENTS_SCHEMA,
    PassageConfig,
    search_holders,
)
from tillhouse.llm.spans import SPANS_TYPE, Spans, spans_or_empty, remove_spans
from tillhouse.llm.words import Words, split_words
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.joins import LookupTable, bloom_join, lookup_join

_RUNS_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, signature long, first int, more short, lead short, role byte"
_SEEDS_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, first int, more short, signature long,"
    " source_id long, source_variant int, shift int"
)
_EXCERPT_KEY = ["source_id", "source_variant", "block"]
_EXCERPTS_SCHEMA = "source_id long, source_variant int, block int, excerpt binary"
_VERIFIED_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, matches {MATCHES_TYPE}, unsettled array<long>"
)

# A run's role in its chunk: the only run with its signature, the first of several, or a later one.
_ALONE, _FIRST, _LATER = 0, 1, 2

# Words per block. An excerpt contains the passages that start in one block of its source.
_BLOCK_SIZE = 128
_VERIFY_BATCH_SIZE = 256
_HASH_CHUNK_BYTES = 1024 * 1024
_BUCKET_TEXT_BYTES = 2 * 1024 * 1024


def remove_repeated_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Deduplicate passages, adding `removed_spans` (byte offsets), `source_ids` and `kept_text`.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A passage is a duplicate
    if the Jaccard similarity of its shingles with those of a passage in a document with a smaller
    id meets the threshold. It is trimmed to its first and last shared shingle, merged with adjacent
    matches, and removed if the result is still at least one passage long. The first occurrence is
    always kept, as are texts shorter than a passage; a null text stays null.

    Rows with the same id are never deduplicated against each other, and rows with a null id are
    excluded from matching. Texts are never truncated, empty input gives empty output, and existing
    columns with the output names are replaced.
    """
    duplicate_spans = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _find_duplicate_spans(select_keyed_texts(docs), passages),
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = spans_or_empty(result["spans"])
        return {
            "removed_spans": spans,
            "source_ids": coalesce(result["sources"], array().cast("array<long>")),
            "kept_text": remove_spans(col("text"), spans).cast("string"),
        }

    return join_sparse_results(docs, duplicate_spans, build_output_columns)


def _find_duplicate_spans(texts: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return the `spans` to remove and their `sources` for each document key."""
    with keeping_only(texts.sparkSession) as keep:
        seeds = _find_seeds(texts, passages)
        verified = keep(_verify_seeds(texts, seeds, passages))
        segments = keep(_find_unresolved_segments(texts, seeds, verified, passages))
    all_matches = union_by_name(
        [verified.drop("unsettled"), *search_holders(segments, passages)]
    )

    @arrow_udf(f"spans {SPANS_TYPE}, sources array<long>")
    def merge_matches(matches: pa.Array) -> pa.Array:
        return _merge_and_filter_matches(matches, passages)

    by_document = all_matches.filter(size("matches") > 0).groupBy(DOCUMENT_KEY)
    merged = by_document.agg(
        merge_matches(flatten(collect_list("matches"))).alias("long")
    )
    sources = sort_array(array_distinct("long.sources")).alias("sources")
    return merged.select(*DOCUMENT_KEY, "long.spans", sources)


def _find_seeds(texts: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return the runs that share a signature, each with the document of that signature's first run.

    A run consists of the passages that start at word `first` and the next `more` words. Adding
    `shift` gives the aligned start positions in the source.

    Each chunk sends only its first run per signature to that signature's bucket. Later runs go to
    arbitrary buckets and get their source afterwards from a skew-aware join. The same applies to
    runs evicted from a bucket when one of its signatures occurs in very many chunks.
    """
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = compute_num_buckets(texts.sparkSession, total_bytes, _BUCKET_TEXT_BYTES)
    compute_runs = partial(_compute_signature_runs, passages=passages, buckets=buckets)
    matched = settle(
        map_reduce_by_bucket(
            texts,
            compute_runs,
            _RUNS_SCHEMA,
            _match_runs_to_sources,
            _SEEDS_SCHEMA,
            _HASH_CHUNK_BYTES,
            _split_first_runs,
        )
    )
    has_source = col("source_id").isNotNull()
    is_run = col("doc_id").isNotNull()
    source_key = ["source_id", "source_variant"]
    source_lookup = matched.filter(~is_run).select(
        "signature", *source_key, col("shift").alias("anchor")
    )
    later_runs = lookup_join(
        matched.filter(~has_source).drop(*source_key), source_lookup, ["signature"]
    )
    aligned_runs = later_runs.withColumn("shift", col("anchor") + col("shift")).drop(
        "anchor"
    )
    return matched.filter(has_source & is_run).unionByName(aligned_runs)


def _compute_signature_runs(
    chunk: pa.RecordBatch, passages: PassageConfig, buckets: int
) -> Columns:
    """Compute the signature runs for a chunk of documents, which must be sorted by key."""
    shingles, bounds = split_words(chunk["text"]).shingles(passages.shingle_words)
    sequences = TokenSequences(shingles, bounds, passages.shingles)
    band_hashes = passages.band_hashes
    band_runs = [
        vars(
            sequences.signature_runs(
                range(band * band_hashes, (band + 1) * band_hashes)
            )
        ).values()
        for band in range(passages.bands)
    ]
    signature, first, last, anchor = map(np.concatenate, zip(*band_runs))
    doc_idx = np.searchsorted(bounds, first, "right") - 1

    groups, _ = factorize(signature)
    role = np.full(len(groups), _LATER)
    role[find_first_indices(groups)] = np.where(np.bincount(groups) > 1, _FIRST, _ALONE)
    bucket_key = np.where(
        role == _LATER, mix64(chunk["doc_id"].to_numpy())[doc_idx], signature
    )
    return {
        "bucket": bucket_key % buckets,
        **{name: chunk[name].take(doc_idx) for name in DOCUMENT_KEY},
        "signature": signature.view(np.int64),
        "first": first - bounds[doc_idx],
        "more": last - first,
        "lead": anchor - first,
        "role": role,
    }


def _split_first_runs(runs: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a bucket into the first run so far of each signature and the rest, marked `_LATER`."""
    doc_id, variant, signature, first, _, _, role = (c.to_numpy() for c in runs.columns)
    eligible_idx = np.flatnonzero(role != _LATER)
    eligible_idx = eligible_idx[
        np.lexsort((first[eligible_idx], variant[eligible_idx], doc_id[eligible_idx]))
    ]
    groups, _ = factorize(signature[eligible_idx])
    first_run_idx = eligible_idx[find_first_indices(groups)]
    new_role = np.full_like(role, _LATER)
    new_role[first_run_idx] = np.where(
        np.bincount(groups) > 1, _FIRST, role[first_run_idx]
    )
    updated = runs.drop_columns("role").append_column("role", pa.array(new_role))
    return updated.take(first_run_idx), updated.filter(new_role == _LATER)


def _match_runs_to_sources(runs: pa.RecordBatch) -> Columns:
    """Match a bucket's runs to their sources, emitting lookup rows for the later runs.

    Later runs are returned with a null source. A later run and its lookup row each hold one term
    of the shift.
    """
    doc_id, variant, signature, first, more, lead, role = (
        c.to_numpy() for c in runs.columns
    )
    anchor = first + lead
    eligible_idx = np.flatnonzero(role != _LATER)
    groups, _ = factorize(signature[eligible_idx])
    shared_idx = eligible_idx[
        (np.bincount(groups)[groups] > 1) | (role[eligible_idx] == _FIRST)
    ]
    shared_idx = shared_idx[
        np.lexsort((first[shared_idx], variant[shared_idx], doc_id[shared_idx]))
    ]
    groups, _ = factorize(signature[shared_idx])
    first_run_idx = shared_idx[find_first_indices(groups)][groups]

    later_idx = np.flatnonzero(role == _LATER)
    lookup_idx = np.unique(first_run_idx[role[shared_idx] == _FIRST])
    run_idx = np.concatenate([shared_idx, later_idx, np.full(len(lookup_idx), -1)])
    source_idx = np.concatenate(
        [first_run_idx, np.full(len(later_idx), -1), lookup_idx]
    )
    no_run, no_source = run_idx < 0, source_idx < 0
    return {
        "doc_id": pa.array(doc_id[run_idx], mask=no_run),
        "variant": pa.array(variant[run_idx], mask=no_run),
        "first": pa.array(first[run_idx], mask=no_run),
        "more": pa.array(more[run_idx], mask=no_run),
        "signature": signature[np.maximum(run_idx, source_idx)],
        "source_id": pa.array(doc_id[source_idx], mask=no_source),
        "source_variant": pa.array(variant[source_idx], mask=no_source),
        "shift": anchor[source_idx] * ~no_source - anchor[run_idx] * ~no_run,
    }


def _verify_seeds(
    texts: DataFrame, seeds: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Return each document's `matches` with seed sources and unresolved (`unsettled`) signatures."""
    source_start = col("first") + col("shift")
    margin = passages.words // 4
    endpoints = (
        greatest(source_start - margin, lit(0)),
        source_start + col("more") + margin,
    )
    blocks = explode(
        sequence(*(floor(pos / _BLOCK_SIZE).cast("int") for pos in endpoints))
    )
    cross_doc_seeds = seeds.filter(col("source_id") != col("doc_id"))
    seed_blocks = cross_doc_seeds.withColumn("block", blocks)
    start_in_doc = (col("block") * _BLOCK_SIZE - col("shift")).alias("start")
    aligned = seed_blocks.select(*DOCUMENT_KEY, *_EXCERPT_KEY, start_in_doc).distinct()
    by_excerpt = aligned.groupBy(*DOCUMENT_KEY, *_EXCERPT_KEY)
    alignments = settle(by_excerpt.agg(collect_list("start").alias("starts")))

    required_blocks = alignments.groupBy(_EXCERPT_KEY[:2]).agg(collect_set("block"))
    source_ids = alignments.select(col("source_id").alias("doc_id"))
    sources = _join_texts(
        required_blocks.toDF(*DOCUMENT_KEY, "blocks"), texts, source_ids
    )
    with eager_shuffle_cleanup(texts.sparkSession):
        excerpts = LookupTable.of(
            map_chunks(
                sources,
                lambda chunk: _extract_excerpts(chunk, passages),
                _EXCERPTS_SCHEMA,
            )
        )
    candidates = (
        lookup_join(alignments, excerpts, _EXCERPT_KEY)
        .groupBy(DOCUMENT_KEY)
        .agg(collect_list(struct("source_id", "starts", "excerpt")).alias("candidates"))
    )
    runs = _group_runs_by_document(cross_doc_seeds)
    docs_to_verify = _join_texts(
        runs.join(candidates, DOCUMENT_KEY, "left"), texts, alignments
    )
    return map_chunks(
        docs_to_verify,
        lambda chunk: _MatchVerifier(chunk, passages).results(),
        _VERIFIED_SCHEMA,
    )


def _join_texts(rows: DataFrame, texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Join `rows` to their texts, using a Bloom filter to avoid shuffling most other texts.

    `ids` must be materialized and contain the `doc_id`s of `rows`.
    """
    return bloom_join(texts, ids, "doc_id", "semi").join(rows, DOCUMENT_KEY)


def _group_runs_by_document(seeds: DataFrame) -> DataFrame:
    run = struct("signature", "first", "more")
    return seeds.groupBy(DOCUMENT_KEY).agg(collect_list(run).alias("runs"))


def _extract_excerpts(chunk: pa.RecordBatch, passages: PassageConfig) -> Columns:
    words = split_words(chunk["text"])
    blocks, bounds = flatten_lists(chunk["blocks"])
    doc_idx = bounds_to_segment_ids(bounds)
    start = blocks.to_numpy() * _BLOCK_SIZE
    end = np.minimum(start + _BLOCK_SIZE + passages.words - 1, words.counts[doc_idx])
    word_spans = Spans(doc_idx, start, end)[end - start >= passages.words]
    byte_spans = word_spans.in_bytes(words)
    data = words.data.tobytes()
    base = words.byte_bounds[byte_spans.owner]
    return {
        "source_id": chunk["doc_id"].take(byte_spans.owner),
        "source_variant": chunk["variant"].take(byte_spans.owner),
        "block": word_spans.start // _BLOCK_SIZE,
        "excerpt": [
            data[a:b] for a, b in zip(base + byte_spans.start, base + byte_spans.end)
        ],
    }


class _MatchVerifier:
    """Compares a chunk of documents with their aligned source excerpts."""

    def __init__(self, chunk: pa.RecordBatch, passages: PassageConfig):
        self._chunk, self._passages = chunk, passages
        self._candidates, candidate_bounds = flatten_lists(chunk["candidates"])
        starts, start_bounds = flatten_lists(self._candidates.field("starts"))
        # Alignment `i` maps the first word of `_excerpt[i]` to word `_start[i]` of `_owner[i]`.
        self._start = starts.to_numpy()
        self._excerpt = bounds_to_segment_ids(start_bounds)
        self._owner = bounds_to_segment_ids(candidate_bounds)[self._excerpt]
        # Append the excerpts after the documents as additional texts.
        texts = pa.concat_arrays([chunk["text"], self._candidates.field("excerpt")])
        self._words = split_words(texts)
        shingles, bounds = self._words.shingles(passages.shingle_words)
        # An alignment may extend past its texts, so pad both ends of the array.
        margin = _BLOCK_SIZE + passages.shingles - 1
        shingle_ids = np.pad(factorize(shingles)[0], margin)
        self._bounds = bounds + margin
        [sizes] = sliding_distinct_count(shingle_ids[None, :, None], passages.shingles)
        # Shingles and distinct shingle counts for the block of passages starting at each position.
        self._shingles = sliding_window_view(shingle_ids, margin)
        self._sizes = sliding_window_view(sizes, _BLOCK_SIZE)

    def results(self) -> Columns:
        num_docs = len(self._chunk)
        alignments = np.arange(len(self._owner))
        matches = Spans(alignments[:0], alignments[:0], alignments[:0])
        for batch_start in alignments[::_VERIFY_BATCH_SIZE]:
            matches += self._similar(
                alignments[batch_start : batch_start + _VERIFY_BATCH_SIZE]
            )
        word_spans = Spans(self._owner[matches.owner], matches.start, matches.end)
        byte_spans = word_spans.in_bytes(self._words)
        records = to_struct_array(
            first=word_spans.start,
            beyond=word_spans.end,
            start=byte_spans.start,
            end=byte_spans.end,
            source_id=self._candidates.field("source_id").take(
                self._excerpt[matches.owner]
            ),
        )
        signatures, runs = _get_run_spans(self._chunk, self._passages)
        uncovered_cumsum = sizes_to_bounds(
            _mark_uncovered_words(word_spans, self._words)
        )
        base = self._words.bounds[runs.owner]
        is_unresolved = (
            uncovered_cumsum[base + runs.end] > uncovered_cumsum[base + runs.start]
        )
        doc_idx = np.arange(num_docs + 1)
        return {
            **{name: self._chunk[name] for name in DOCUMENT_KEY},
            "matches": to_list_array(
                records, np.searchsorted(word_spans.owner, doc_idx)
            ),
            "unsettled": to_list_array(
                signatures.filter(is_unresolved),
                np.searchsorted(runs.owner[is_unresolved], doc_idx),
            ),
        }

    def _similar(self, alignments: np.ndarray) -> Spans:
        """Return the document's duplicate word spans per alignment; `owner` is the alignment index."""
        width = self._passages.shingles
        bounds = self._bounds
        doc_idx = self._owner[alignments]
        start = self._start[alignments]
        excerpt_idx = self._excerpt[alignments] + len(self._chunk)
        doc_pos = bounds[doc_idx] + start
        excerpt_pos = bounds[excerpt_idx]
        length = np.minimum(
            bounds[doc_idx + 1] - doc_pos, bounds[excerpt_idx + 1] - excerpt_pos
        )
        columns = np.arange(_BLOCK_SIZE + width - 1, dtype=np.int32)
        in_bounds = (columns >= -start[:, None]) & (
            columns < length.astype(np.int32)[:, None]
        )
        is_complete = in_bounds[:, :_BLOCK_SIZE] & in_bounds[:, -_BLOCK_SIZE:]
        doc_pos = doc_pos.clip(0, len(self._shingles) - 1)
        left = self._shingles[doc_pos] * in_bounds
        right = self._shingles[excerpt_pos] * in_bounds

        inexact_idx = np.flatnonzero(
            (left != right).any(axis=1) & is_complete.any(axis=1)
        )
        sizes = (
            self._sizes[doc_pos[inexact_idx]] + self._sizes[excerpt_pos[inexact_idx]]
        )
        jaccard = sliding_jaccard(left[inexact_idx], right[inexact_idx], width, sizes)
        is_similar = np.pad(is_complete, [(0, 0), (1, 1)])
        is_similar[inexact_idx, 1:-1] &= jaccard >= self._passages.similarity

        row, edges = np.divmod(np.flatnonzero(np.diff(is_similar)), _BLOCK_SIZE + 1)
        row = row[::2]
        first = edges[::2]
        stop = edges[1::2]
        left = left[row]
        right = right[row]
        steps = np.arange(width)
        first = _find_first_shared_token(left, right, first, steps)
        end = (
            _find_first_shared_token(left, right, stop + width - 2, -steps)
            + self._passages.shingle_words
        )
        return Spans(alignments[row], start[row] + first, start[row] + end)


def _find_first_shared_token(
    left: np.ndarray, right: np.ndarray, start: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Return each row's first column `start + step` whose token in `left` also occurs in `right`."""
    positions = start.copy()
    pending_rows = np.arange(len(start))
    for step in steps:
        positions[pending_rows] = columns = start[pending_rows] + step
        pending_rows = pending_rows[
            (right[pending_rows] != left[pending_rows, columns, None]).all(axis=1)
        ]
        if not len(pending_rows):
            break
    return positions


def _get_run_spans(
    chunk: pa.RecordBatch, passages: PassageConfig
) -> tuple[pa.Array, Spans]:
    """Return the signature and word span of each run in the `runs` column."""
    runs, bounds = flatten_lists(chunk["runs"])
    first = runs.field("first").to_numpy()
    more = runs.field("more").to_numpy()
    return runs.field("signature"), Spans(
        bounds_to_segment_ids(bounds), first, first + more + passages.words
    )


def _mark_uncovered_words(spans: Spans, words: Words) -> np.ndarray:
    """Return a boolean mask of the words not covered by any span."""
    spans = spans.merged()
    mask = np.ones(len(words.starts), bool)
    mask[
        expand_ranges(words.bounds[spans.owner] + spans.start, spans.end - spans.start)
    ] = False
    return mask


def _get_match_spans(match_lists: pa.Array) -> tuple[pa.Array, Spans]:
    matches, bounds = flatten_lists(match_lists)
    word_start = matches.field("first").to_numpy()
    word_end = matches.field("beyond").to_numpy()
    return matches, Spans(bounds_to_segment_ids(bounds), word_start, word_end)


def _find_unresolved_segments(
    texts: DataFrame, seeds: DataFrame, verified: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Return segments for runs with unmatched words and all earlier runs of the same signature."""
    unresolved = verified.select("doc_id", explode("unsettled").alias("signature"))
    last_ids = unresolved.groupBy("signature").agg(F.max("doc_id").alias("last_id"))
    eligible_seeds = lookup_join(seeds, last_ids, ["signature"]).filter(
        col("doc_id") <= col("last_id")
    )
    required_runs = settle(
        eligible_seeds.select(*DOCUMENT_KEY, "signature", "first", "more")
    )
    # Repartition by the join key first to avoid a second shuffle in the join.
    distinct_verified = verified.repartition(*DOCUMENT_KEY).distinct()
    runs = _group_runs_by_document(required_runs).join(
        distinct_verified, DOCUMENT_KEY, "left"
    )
    extract_segments = partial(_stretches, passages=passages)
    return map_chunks(
        _join_texts(runs, texts, required_runs), extract_segments, SEGMENTS_SCHEMA
    )


def _stretches(chunk: pa.RecordBatch, passages: PassageConfig) -> Columns:
    """Extract a chunk's segments, dropping exact duplicates that have no target words.

    The first occurrence matches every query that its duplicates could, so a group of copies adds
    few candidates.
    """
    chunk = chunk.sort_by("doc_id")
    words = split_words(chunk["text"])
    signatures, runs = _get_run_spans(chunk, passages)
    is_uncovered = _mark_uncovered_words(_get_match_spans(chunk["matches"])[1], words)
    unresolved, bounds = flatten_lists(chunk["unsettled"])
    salt = mix64(np.arange(len(chunk))).view(np.int64)
    unresolved_keys = unresolved.to_numpy() + salt[bounds_to_segment_ids(bounds)]
    sizes = (runs.end - runs.start) * np.isin(
        signatures.to_numpy() + salt[runs.owner], unresolved_keys
    )
    run_idx = bounds_to_segment_ids(sizes_to_bounds(sizes))
    word_idx = expand_ranges(0, sizes)
    is_target = is_uncovered[
        (words.bounds[runs.owner] + runs.start)[run_idx] + word_idx
    ]
    byte_spans = runs.in_bytes(words)
    data = words.data.tobytes()
    base = words.byte_bounds[byte_spans.owner]
    texts = pa.array(
        [data[a:b] for a, b in zip(base + byte_spans.start, base + byte_spans.end)],
        pa.binary(),
    )
    codes = [factorize(values)[0].astype(np.int64) for values in (signatures, texts)]
    first_idx = find_first_indices(factorize(codes[0] << 32 | codes[1])[0])
    target_counts = np.bincount(run_idx[is_target], minlength=len(sizes))
    selected_idx = np.union1d(first_idx, np.flatnonzero(target_counts))
    return {
        **{name: chunk[name].take(runs.owner[selected_idx]) for name in DOCUMENT_KEY},
        "signature": signatures.take(selected_idx),
        "first": runs.start[selected_idx],
        "offset": byte_spans.start[selected_idx],
        "text": texts.take(selected_idx),
        "wanted": to_list_array(
            word_idx[is_target], sizes_to_bounds(target_counts[selected_idx])
        ),
    }


def _merge_and_filter_matches(
    match_lists: pa.Array, passages: PassageConfig
) -> pa.Array:
    """Merge each document's matches and return their byte spans and source ids.

    Merged spans shorter than a passage are dropped.
    """
    matches, word_spans = _get_match_spans(match_lists)
    merged = word_spans.merged()
    meets_min_length = merged.end - merged.start >= passages.words
    merged_idx = np.searchsorted(
        merged.owner << 32 | merged.end, word_spans.owner << 32 | word_spans.end
    )
    start = np.full(len(meets_min_length), np.iinfo(np.int32).max)
    end = np.zeros(len(meets_min_length), np.int64)
    np.minimum.at(start, merged_idx, matches.field("start").to_numpy())
    np.maximum.at(end, merged_idx, matches.field("end").to_numpy())
    match_mask = meets_min_length[merged_idx]
    source_bounds = np.searchsorted(
        word_spans.owner[match_mask], np.arange(len(match_lists) + 1)
    )
    return to_struct_array(
        spans=Spans(merged.owner, start, end)[meets_min_length].to_lists(
            len(match_lists)
        ),
        sources=to_list_array(
            matches.field("source_id").filter(match_mask), source_bounds
        ),
    )
