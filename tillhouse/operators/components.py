"""Connected components by iterative graph contraction.

In each iteration, every node points to the node with the smallest hash among itself and its
neighbours, then merges into the node two hops along those pointers. Reseeding the hash each time
removes a constant fraction of the nodes in expectation, so even a long chain converges in a
logarithmic number of iterations over a shrinking graph. See Bögeholz, Brand and Todor,
"In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from tillhouse.operators.columns import symmetrize_pairs
from tillhouse.operators.joins import LookupTable, lookup_join
from tillhouse.sources.scratch import materialize, materialize_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the `smallest` node in its component.

    Nodes with no edge to another node are omitted.
    """
    merge_maps = []
    edges, edge_count = _materialize_edges(edge_list.toDF("node", "neighbour"))
    while edge_count:
        merge_map = _choose_merge_targets(edges, seed=len(merge_maps))
        merge_maps.append(merge_map)
        edges, edge_count = _materialize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "node", merge_map), "neighbour", merge_map
            )
        )
    if not merge_maps:
        return edges.toDF("node", "smallest")

    roots = materialize(_compose_merges([merge_map.rows for merge_map in merge_maps]))
    component_labels = roots.groupBy("target").agg(F.min("node").alias("smallest"))
    return lookup_join(roots, component_labels, ["target"]).select("node", "smallest")


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct edges in both directions, excluding self-loops."""
    symmetric_edges = symmetrize_pairs(
        edges.filter(col("node") != col("neighbour"))
    ).distinct()
    materialized, metrics = materialize_with_metrics(symmetric_edges, size=count("*"))
    return materialized, metrics["size"]


def _choose_merge_targets(edges: DataFrame, seed: int) -> LookupTable:
    """Map each `node` to the `target` it merges into."""
    endpoints = [
        struct(xxhash64(lit(seed), col_name).alias("hash"), col(col_name).alias("name"))
        for col_name in ("node", "neighbour")
    ]
    min_hash_node = F.min(least(*endpoints))["name"].alias("target")
    pointers = LookupTable.of(edges.groupBy("node").agg(min_hash_node))
    return LookupTable.of(_relabel_nodes(pointers.rows, "target", pointers))


def _relabel_nodes(df: DataFrame, node_col: str, merge_map: LookupTable) -> DataFrame:
    """Replace each node in `node_col` with its merge target, if it has one."""
    joined = lookup_join(df, merge_map.named(node_col, "_moved"), [node_col], "left")
    return joined.withColumn(node_col, coalesce("_moved", node_col)).select(df.columns)


def _compose_merges(merge_maps: list[DataFrame]) -> DataFrame:
    """Resolve each node's final `target` by composing the merge maps of all iterations.

    Composing in reverse order keeps most joins small. Both sides of each join are plain shuffles,
    so adaptive query execution (AQE) can split the skewed partition of a high-degree node.
    """
    roots = merge_maps[-1]
    for merge_map in reversed(merge_maps[:-1]):
        joined = merge_map.join(roots.toDF("target", "later"), "target", "left")
        roots = joined.select("node", coalesce("later", "target").alias("target"))
    return roots
