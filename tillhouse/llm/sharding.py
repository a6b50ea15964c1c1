"""Split rows into contiguous shards of nearly equal size using global prefix sums.

Rows are range-partitioned and sorted. Only the per-partition totals are summed in a single task;
a row's global prefix sum is its partition's offset plus a running sum within the partition.
No Python code runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillhouse.llm.frames import text_bytes, get_unique_column_name, with_struct_fields
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize


def document_size() -> Column:
    """Return the UTF-8 byte length plus one for a separator, so empty texts have nonzero size."""
    return length(text_bytes()).cast("long") + 1


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column | None = None,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add each row's zero-based `shard` and `slot`, its consecutive position within the shard.

    Rows are sorted by `order_by`, and their cumulative size is split into `n_shards` equal ranges.
    Each row is assigned to the range containing its midpoint, so a shard deviates from the target
    size by at most the largest row, and can be empty if a single row spans it.

    `size` defaults to `document_size`; nulls and values below 1 count as 1. Null keys sort first.
    Ties, including duplicate rows, are ordered arbitrarily. Empty input returns an empty
    DataFrame, and existing `shard` or `slot` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    size = document_size() if size is None else size
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Materialize the partitions because Spark resamples range boundaries each time a plan runs.
    partitioned_df = materialize(
        sorted_df.select(
            struct("*").alias("row"),
            greatest(size.cast("long"), lit(1)).alias("size"),
            spark_partition_id().alias("part"),
            monotonically_increasing_id().alias("place"),
        )
    )
    twice_midpoint = (2 * col("before") + col("size")).cast("decimal(20, 0)")
    shard = call_function("div", twice_midpoint * n_shards, 2 * col("total")).cast(
        "int"
    )
    sharded_df = _with_prefix_sums(partitioned_df).withColumn("shard", shard)

    first_ranks_df = sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    temp_col = get_unique_column_name(df, "placement")
    assignment = struct("shard", (col("rank") - col("first_rank")).alias("slot"))
    assigned_df = sharded_df.join(broadcast(first_ranks_df), "shard").select(
        "row.*", assignment.alias(temp_col)
    )
    return with_struct_fields(assigned_df, col(temp_col)).drop(temp_col)


def write_shards(docs: DataFrame, n_shards: int, output_path: str) -> None:
    """Write a new directory with one Parquet file per shard, under `shard=N`, sorted by slot."""
    sharded_df = assign_shards(docs, n_shards).repartitionById(n_shards, "shard")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add each row's global `rank`, exclusive prefix sum of sizes (`before`) and `total` size."""
    totals_df = df.groupBy("part").agg(
        F.sum("size").alias("bytes"),
        count("*").alias("rows"),
        F.min("place").alias("first"),
    )
    offset_window = Window.orderBy("part")
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # There is only one row per partition, so the global windows and the broadcast stay small.
    offsets_df = totals_df.select(
        "part",
        (F.sum("bytes").over(offset_window) - col("bytes")).alias("byte_offset"),
        (F.sum("rows").over(offset_window) - col("rows") - col("first")).alias(
            "rank_offset"
        ),
        F.sum("bytes").over(total_window).alias("total"),
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned_df = df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "part"
    )
    return repartitioned_df.join(broadcast(offsets_df), "part").withColumns(
        {
            "before": col("byte_offset")
            + F.sum("size").over(running_window)
            - col("size"),
            "rank": col("rank_offset") + col("place"),
        }
    )
