"""Best-fit bin packing of tokenized documents into fixed-length training sequences.

Only documents longer than a sequence are split; see Ding et al., "Fewer truncations improve
language modeling" (2024). The pieces are packed in bulk-synchronous steps. Each step

1. opens new sequences based on a lower bound on how many the pending pieces need,
2. range-sorts pieces and gaps (the free space in each sequence) together by descending size,
3. scans that order to match each piece to the smallest free gap it fits in,
4. breaks ties between competing pieces, and between equal gaps, by rank, and
5. shrinks each gap by the size of its assigned pieces.

The scan behaves like a stack: each gap is pushed, and each piece pops one. A piece and its gap are
adjacent among the rows at the same stack height. Heights are prefix sums, so the scan runs on all
partitions in parallel. Equal-length pieces are spread over partitions and heights by rank, which
avoids skew.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    floor,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    expand_ranges,
    bounds_to_segment_ids,
)
from tillhouse.llm.batches import Columns, map_chunks
from tillhouse.llm.frames import text_bytes, get_unique_column_name, with_struct_fields
from tillhouse.llm.tokenizing import Encoder
from tillhouse.operators.columns import union_by_name
from tillhouse.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKENIZE_CHUNK_BYTES = 4 * 1024 * 1024

# Each row of the packing state is a gap, a pending piece or a placed piece.
_GAP, _WAITING, _PLACED = 0, 1, 2


def pack_documents(
    docs_df: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Split documents with `split_into_pieces` and assign them to sequences with `pack_pieces`.

    Extra input columns are ignored, and empty input produces empty output.
    """
    return pack_pieces(
        split_into_pieces(docs_df, tokenizer_path, end_id, capacity), capacity
    )


def split_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    The output has one row per piece, with only `doc_id`, `piece` (zero-based), `start`, `length`
    and `ids` (little-endian unsigned 32-bit integers).

    `end_id` is appended to each document, so a null or empty text produces a piece of length 1.
    When a document is split, only its first piece may be shorter than `capacity`. Duplicate rows
    and rows with null ids are kept.
    """
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_and_split(chunk: pa.RecordBatch) -> Columns:
        # Workers keep broadcast values between tasks, so the encoder and its word cache are reused.
        if "encoder" not in tokenizer_broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        ids, bounds = tokenizer_broadcast.value["encoder"].encode(chunk["text"])
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_index = bounds_to_segment_ids(sizes_to_bounds(piece_counts))
        piece_index = expand_ranges(0, piece_counts)
        end = doc_lengths[doc_index] - capacity * (
            piece_counts[doc_index] - 1 - piece_index
        )
        start = np.maximum(end - capacity, 0)
        ids_with_eos = np.insert(ids, bounds[1:], end_id).astype("<u4")
        return {
            "doc_id": chunk["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": start,
            "length": end - start,
            "ids": to_binary_array(ids_with_eos, 4 * sizes_to_bounds(end - start)),
        }

    texts_df = docs_df.select(col("doc_id").cast("long"), text_bytes())
    return map_chunks(
        texts_df, tokenize_and_split, _PIECES_SCHEMA, _TOKENIZE_CHUNK_BYTES
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    Pieces are contiguous from offset 0, and sequence ids are opaque. Duplicate rows are placed
    separately, and equal-length pieces are placed in input order. A `length` that is null or
    outside 1 to `capacity` raises an error; `split_into_pieces` always produces valid lengths.
    """
    length = col("length").cast("long")
    validated_length = when(length.between(1, capacity), length).otherwise(
        raise_error(f"Every piece must have a length from 1 to {capacity}")
    )
    indexed_df = materialize(
        pieces_df.select(
            (2 * monotonically_increasing_id()).alias("id"),
            validated_length.alias("size"),
            struct("*").alias("row"),
        )
    )
    # No two pieces over half the capacity fit together, so each opens a sequence with its own even id.
    is_large = col("size") > capacity // 2
    state_df = indexed_df.select(
        when(is_large, _GAP).otherwise(_WAITING).alias("kind"),
        "id",
        when(is_large, capacity - col("size")).otherwise(col("size")).alias("size"),
    )
    initial_placement = {"sequence_id": col("id"), "offset": lit(0).cast("long")}
    placed_df = indexed_df.filter(is_large).withColumns(initial_placement)
    if placements := list(_iter_placements(state_df, capacity)):
        placed_df = placed_df.unionByName(
            indexed_df.filter(~is_large).join(union_by_name(placements), "id")
        )

    placement_col = get_unique_column_name(pieces_df, "placement")
    packed_df = placed_df.select(
        "row.*", struct("sequence_id", "offset").alias(placement_col)
    )
    return with_struct_fields(packed_df, col(placement_col)).drop(placement_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _iter_placements(state_df: DataFrame, capacity: int) -> Iterator[DataFrame]:
    """Yield the `id`, `sequence_id` and `offset` of the pieces placed in each step."""
    num_opened = 0
    while (counts := _count_sizes(state_df, capacity))[_WAITING].any():
        min_length, max_length = np.flatnonzero(counts[_WAITING])[[0, -1]].tolist()
        num_needed = _estimate_min_sequences(counts[_GAP], counts[_WAITING])
        odd_ids_df = state_df.sparkSession.range(
            2 * num_opened + 1, 2 * (num_opened + num_needed), 2
        )
        num_opened += num_needed
        eligible_df = state_df.filter(
            (col("kind") != _PLACED) & (col("size") >= min_length)
        )
        active_df = eligible_df.select("kind", "id", "size").union(
            odd_ids_df.select(lit(_GAP), "id", lit(capacity))
        )
        state_df = materialize(
            _fill_gaps(
                _match_pieces_to_gaps(
                    active_df, _compute_slots_per_gap(counts, max_length)
                ),
                capacity,
            )
        )
        yield state_df.filter(col("kind") == _PLACED).select(
            "id", "sequence_id", "offset"
        )


def _count_sizes(state_df: DataFrame, capacity: int) -> np.ndarray:
    """Count gaps and pending pieces by size."""
    counts = np.zeros((2, capacity + 1), np.int64)
    unplaced_df = state_df.filter(col("kind") != _PLACED)
    for kind, size, count in unplaced_df.groupBy("kind", "size").count().collect():
        counts[kind, size] = count
    return counts


def _estimate_min_sequences(gap_counts: np.ndarray, pending_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed.

    For each length, the pieces at least that long need both enough total space and enough slots.
    """
    sizes = np.arange(len(gap_counts))
    capacity = len(gap_counts) - 1
    num_needed = 0
    for size in np.flatnonzero(pending_counts):
        space_deficit = (pending_counts - gap_counts)[size:] @ sizes[size:]
        slot_deficit = pending_counts[size:].sum() - gap_counts @ (sizes // size)
        num_needed = max(
            num_needed,
            -(-space_deficit // capacity),
            -(-slot_deficit // (capacity // size)),
        )
    return int(num_needed)


def _compute_slots_per_gap(counts: np.ndarray, max_length: int) -> Column:
    """Return the number of pieces each gap can accept in one step.

    This is the number guaranteed to fit, with a minimum of one, capped at the smallest limit that
    gives every pending piece a slot.
    """
    slots_by_size = np.arange(counts.shape[1]) // max_length
    max_slots, num_pending = 1, counts[_WAITING].sum()
    while (
        max_slots < slots_by_size[-1]
        and counts[_GAP] @ np.minimum(slots_by_size, max_slots) < num_pending
    ):
        max_slots += 1
    return greatest(lit(1), least(floor(col("size") / max_length), lit(max_slots)))


def _match_pieces_to_gaps(active_df: DataFrame, slots: Column) -> DataFrame:
    """Add `sequence_id`: a gap's own id, or the id of a piece's matched gap (null if unmatched)."""
    sort_keys = [desc("size"), "kind", "id"]
    is_gap = col("kind") == _GAP
    height_delta = col("rise")
    position = col("place")
    sorted_df = active_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    position_cols = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    ranked_df = materialize(sorted_df.withColumns(position_cols))
    ranked_df = ranked_df.withColumn("rise", when(is_gap, slots).otherwise(-1))

    # At most two runs per size plus one per partition, so the global window and broadcast stay small.
    run_keys = ["part", "size", "kind"]
    runs_df = ranked_df.groupBy(run_keys).agg(
        F.min(position).alias("first"), F.sum(height_delta).alias("rise")
    )
    base_height = F.sum(height_delta).over(Window.orderBy("first")) - height_delta
    joined_df = ranked_df.join(
        broadcast(runs_df.select(*run_keys, "first", base_height.alias("base"))),
        run_keys,
    )
    height_before = col("base") + (position - col("first")) * height_delta
    heights = when(is_gap, sequence(height_before + 1, height_before + height_delta))
    exploded_df = joined_df.select(
        "*", posexplode(heights.otherwise(array(height_before))).alias("slot", "height")
    )
    # Gaps and pieces alternate at each stack height, with at most one gap and one piece per size.
    previous_id = lag("id").over(Window.partitionBy("height").orderBy(position))
    matched_df = exploded_df.withColumn(
        "sequence_id", when(is_gap, col("id")).otherwise(previous_id)
    )
    return matched_df.filter(col("slot") == 0).select(
        "kind", "id", "size", "place", "sequence_id"
    )


def _fill_gaps(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Shrink each gap by the size of its matched pieces and assign their offsets in rank order."""
    is_gap = col("kind") == _GAP
    is_unmatched = col("sequence_id").isNull()
    size = col("size")
    sequence_window = Window.partitionBy(
        "sequence_id", when(is_unmatched, col("id"))
    ).orderBy("place")
    space_delta = when(is_gap, size).otherwise(-size)
    remaining_space = F.sum(space_delta).over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return matched_df.select(
        when(is_gap | is_unmatched, col("kind")).otherwise(_PLACED).alias("kind"),
        "id",
        when(is_gap, F.sum(space_delta).over(full_window))
        .otherwise(size)
        .alias("size"),
        "sequence_id",
        (capacity - remaining_space - size).alias("offset"),
    )
