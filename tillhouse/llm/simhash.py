"""Near-duplicate document detection using SimHash and an exact Hamming distance search.

Exact duplicates share a fingerprint, so only distinct fingerprints are compared. These are
partitioned into tiles by the popcounts of their segments. Flipping a bit changes one popcount by
one, so tile pairs whose popcounts differ by more than the radius in total cannot contain a match
and are pruned. The remaining pairs are compared exhaustively using XOR and popcount. More segments
prune more pairs but replicate each tile more often; the segment count is chosen from the input
size and never affects the result.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    sizes_to_bounds,
    expand_ranges,
    flatten_binary,
    bounds_to_segment_ids,
)
from tillhouse.llm.batches import Columns, with_text_results
from tillhouse.llm.frames import DOCUMENT_KEY, document_key, get_unique_column_name
from tillhouse.llm.hashing import xxh64
from tillhouse.llm.words import split_words
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import LookupTable, lookup_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize, materialize_with_metrics

_HASH_SEED = 42

# Approximate cost of shuffling one fingerprint, measured in comparisons.
_SHUFFLE_COST = 200


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 1024
) -> DataFrame:
    """Group near-duplicate documents into connected components by SimHash fingerprint.

    Texts are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in the XXH64 hashes of more than half the shingles, counting repeats. A text shorter than a
    shingle is treated as one shingle; null texts and texts with no words have fingerprint zero.
    Fingerprints within Hamming distance `radius` are connected by an edge.

    Returns only `doc_id`, `variant`, `fingerprint`, `root` and `component_id`. `root` is the
    component's smallest fingerprint, and `component_id` is its smallest id, or null if it has none.
    Texts are never truncated, duplicate rows are preserved, and empty input returns an empty
    DataFrame.
    """

    def fingerprint_batch(texts: pa.Array) -> Columns:
        return {"fingerprint": compute_fingerprints(texts, shingle_words)}

    hashed_df = with_text_results(
        docs.select("doc_id", "text"), fingerprint_batch, "fingerprint long"
    )
    fingerprints_df = materialize(hashed_df.select(*document_key(), "fingerprint"))
    distinct_df, metrics = materialize_with_metrics(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        count=count("*"),
    )
    edges_df = find_fingerprint_edges(
        distinct_df, Grid.fitting(metrics["count"], radius), tile_size
    )
    # A retried task may emit a different spanning forest, so materialize edges before any shuffle.
    roots_df = connected_components(materialize(edges_df)).toDF("fingerprint", "root")
    connected_df = materialize(distinct_df.join(roots_df, "fingerprint"))
    min_ids_df = connected_df.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    labelled_df = lookup_join(connected_df.drop("first_id"), min_ids_df, ["root"])
    components_df = distinct_df.join(labelled_df, "fingerprint", "left").select(
        "fingerprint",
        coalesce("root", "fingerprint").alias("root"),
        coalesce("linked_id", "first_id").alias("component_id"),
    )
    joined_df = lookup_join(fingerprints_df, components_df, ["fingerprint"])
    return joined_df.select(*DOCUMENT_KEY, "fingerprint", "root", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) in each group from `simhash_groups`.

    Exact duplicate rows are dropped first, which Spark partly does before the shuffle. The semi
    join on the selected keys reuses that shuffle, so texts are shuffled only once and duplicate
    rows cannot cause skew.
    """
    key_col = get_unique_column_name(docs, "key")
    row_number_col = get_unique_column_name(docs, "copy")
    sort_key = struct(isnull("doc_id"), *DOCUMENT_KEY)
    groups = simhash_groups(docs, shingle_words, radius).groupBy("root")
    selected_keys_df = groups.agg(
        min_by(concat_ws(" ", *DOCUMENT_KEY), sort_key).alias(key_col)
    )
    return (
        docs.withColumn(key_col, concat_ws(" ", *document_key()))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
        .join(selected_keys_df, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts)
    empty, space = pa.array([b"", b" "], pa.large_binary())
    data, offsets = flatten_binary(
        pc.binary_join_element_wise(words.strings(), empty, space)
    )
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    bounds = sizes_to_bounds(shingle_counts)
    starts = expand_ranges(words.bounds[:-1], shingle_counts)
    ends = np.minimum(
        starts + shingle_words, words.bounds[1:][bounds_to_segment_ids(bounds)]
    )

    hashes = xxh64(data, offsets[starts], offsets[ends] - 1, _HASH_SEED)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    bit_counts = np.array(
        [
            text_bits.sum(axis=0, dtype=np.int32)
            for text_bits in np.split(bits, bounds[1:-1])
        ]
    )
    return np.packbits(bit_counts > shingle_counts[:, None] // 2).view(np.int64)


@dataclass(frozen=True)
class Grid:
    """Buckets fingerprints into cells by the popcount of each of their bit `segments`."""

    segments: int
    radius: int

    @classmethod
    def fitting(cls, n_fingerprints: int, radius: int) -> "Grid":
        """Return the grid with the lowest estimated cost for `n_fingerprints`."""
        grid = cls(1, radius)
        while grid.segments < 16:
            finer_grid = cls(grid.segments + 1, radius)
            if finer_grid._cost(n_fingerprints) >= grid._cost(n_fingerprints):
                break
            grid = finer_grid
        return grid

    def cell(self, fingerprint: Column) -> Column:
        """Return the cell id, which encodes each segment's popcount as one digit."""
        cell_id, bit_offset = lit(0), 0
        for width, stride in zip(self._widths(), self._units()):
            segment = shiftrightunsigned(shiftleft(fingerprint, bit_offset), 64 - width)
            cell_id = cell_id + bit_count(segment).cast("long") * stride
            bit_offset = bit_offset + width
        return cell_id

    def steps(self) -> list[int]:
        """Return the non-negative id offsets from a cell to those within the radius, including 0."""
        deltas = [sign * stride for stride in self._units() for sign in (-1, 1)]
        offsets = {0}
        for _ in range(self.radius):
            offsets |= {offset + delta for offset in offsets for delta in deltas}
        return sorted(offset for offset in offsets if offset >= 0)

    def _widths(self) -> list[int]:
        return [(64 + segment) // self.segments for segment in range(self.segments)]

    def _units(self) -> list[int]:
        return [
            (max(self._widths()) + 1) ** segment for segment in range(self.segments)
        ]

    def _cost(self, n_fingerprints: int) -> float:
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in self._widths()
        )
        return len(self.steps()) * (n_fingerprints * collision_prob + _SHUFFLE_COST)


def find_fingerprint_edges(
    distinct_df: DataFrame, grid: Grid, tile_size: int
) -> DataFrame:
    """Return edges with the same connected components as all fingerprint pairs within the radius.

    Large cells are split into tiles of about `tile_size` fingerprints. Each tile pair emits a
    spanning forest instead of all its edges, so large near-duplicate groups produce few rows.
    """
    bucketed_df = distinct_df.select(
        "fingerprint", grid.cell(col("fingerprint")).alias("cell")
    )
    tile_count = ceil(count("*") / tile_size).alias("tiles")
    cell_lookup = LookupTable.of(bucketed_df.groupBy("cell").agg(tile_count))
    tile = pmod(xxhash64("fingerprint"), col("tiles")).alias("tile")
    members = collect_list("fingerprint").alias("members")
    tiles_df = (
        lookup_join(bucketed_df, cell_lookup, ["cell"])
        .groupBy("cell", tile)
        .agg(members)
    )

    exploded_df = tiles_df.select(
        "*", explode(lit(np.array(grid.steps()))).alias("step")
    )
    cell_probes_df = exploded_df.select(
        (col("cell") + col("step")).alias("cell"),
        when(col("step") == 0, col("tile")).otherwise(0).alias("first_tile"),
        col("members").alias("visitors"),
    )
    target_tile = explode(sequence("first_tile", col("tiles") - 1)).alias("tile")
    tile_probes_df = lookup_join(cell_probes_df, cell_lookup, ["cell"]).select(
        "cell", target_tile, "visitors"
    )
    repartitioned_df = tile_probes_df.repartition(
        get_shuffle_partitions(distinct_df.sparkSession), "cell", "tile"
    )
    pairs_df = repartitioned_df.join(tiles_df, ["cell", "tile"]).select(
        "members", "visitors"
    )
    return pairs_df.mapInArrow(
        lambda batches: (_compare_tile_pairs(batch, grid.radius) for batch in batches),
        "node long, root long",
    )


def _compare_tile_pairs(pairs: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    forests = [np.zeros((2, 0), np.uint64)]
    for tile_pair in zip(*pairs.columns):
        left, right = (tile.values.to_numpy().view(np.uint64) for tile in tile_pair)
        matches = np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
        if len(matches):
            forests.append(
                _build_spanning_forest(
                    np.stack([left[matches // len(right)], right[matches % len(right)]])
                )
            )
    return pa.record_batch(
        list(_build_spanning_forest(np.hstack(forests)).view(np.int64)),
        ["node", "root"],
    )


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce `edges` (one per column) to an edge from each non-root node to its component's root.

    The root is the smallest node in the component.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_child = parent != np.arange(len(nodes))
    return np.stack([nodes[is_child], nodes[parent[is_child]]])
