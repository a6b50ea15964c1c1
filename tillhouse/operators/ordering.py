"""Row numbers and running aggregates that avoid processing a large group in a single task.

A plain window sorts each group in one task. These operators range-partition the rows into even
slices, process each slice independently, and carry only one subtotal per slice to later slices.
Slices or their boundaries are materialized first, because Spark resamples them on each execution.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize, materialize_with_metrics

# monotonically_increasing_id() starts at the partition ID times this value and increments by one.
_IDS_PER_PARTITION = 2**33


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend `output_col` with 1-based row numbers, ascending by `order` with nulls first.

    `order` must uniquely identify each row. A first pass over the sort keys finds each slice's
    lower bound and row offset. The full rows are then shuffled once and never materialized.
    `df` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    keyed_df = df.withColumn("_key", struct(*order))
    boundaries, num_slices = _compute_slice_boundaries(keyed_df.select("_key"))

    sliced_df = keyed_df.withColumn("_slice", lit(0))
    slice_id = col("_slice")
    # Binary search for the last slice that starts at or before the row's sort key.
    for bit in reversed(range((num_slices - 1).bit_length())):
        meets_lower_bound = get(boundaries, slice_id + 2**bit)["start"] <= col("_key")
        sliced_df = sliced_df.withColumn(
            "_slice", when(meets_lower_bound, slice_id + 2**bit).otherwise(slice_id)
        )

    sorted_df = (
        sliced_df.drop("_key")
        .repartitionById(num_slices, "_slice")
        .sortWithinPartitions(*order)
    )
    index_in_slice = monotonically_increasing_id() % _IDS_PER_PARTITION
    row_number = get(boundaries, slice_id)["before"] + index_in_slice + 1
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def _compute_slice_boundaries(keys_df: DataFrame) -> tuple[Column, int]:
    """Return an array of each slice's `start` key and row offset (`before`), and the slice count.

    The count is at least 1 and at most the number of shuffle partitions, which bounds the array.
    """
    by_slice = keys_df.repartitionByRange("_key").groupBy(
        spark_partition_id().alias("_slice")
    )
    sizes_df = by_slice.agg(F.min("_key").alias("start"), count("*").alias("size"))
    materialized_df, metrics = materialize_with_metrics(sizes_df, count=count("*"))
    row_offset = F.sum("size").over(Window.orderBy("_slice")) - col("size")
    boundaries_df = materialized_df.select(
        struct("start", row_offset.alias("before")).alias("entry")
    )
    return (
        boundaries_df.select(sort_array(collect_list("entry"))).scalar(),
        metrics["count"] or 1,
    )


def add_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    *,
    sum_before: Mapping[str, Column] | None = None,
    max_before: Mapping[str, Column] | None = None,
    sum_of_group: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the rows that precede each row in its group.

    `order` must be unique within a group, and group keys must not be null. Each mapping is keyed
    by output column name: `sum_before` is 0 and `max_before` is null on a group's first row, and
    `sum_of_group` covers the whole group. Row numbers, lags and as-of joins are special cases.
    """
    sum_before, max_before, sum_of_group = (
        sum_before or {},
        max_before or {},
        sum_of_group or {},
    )
    range_partitioned_df = df.repartitionByRange(*group, *order)
    sliced_df = materialize(
        range_partitioned_df.withColumn("_slice", spark_partition_id())
    )
    offsets_df = _compute_slice_offsets(
        sliced_df, group, sum_before, max_before, sum_of_group
    )

    slice_window = Window.partitionBy("_slice", *group).orderBy(*order)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Partition by slice ID rather than by hash so two slices of a large group never share a task.
    partitioned_df = sliced_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    return partitioned_df.join(
        broadcast(offsets_df), ["_slice", *group], "left"
    ).select(
        *df.columns,
        *(
            (zeroifnull(F.sum(value).over(preceding_window)) + zeroifnull(name)).alias(
                name
            )
            for name, value in sum_before.items()
        ),
        *(
            greatest(F.max(v).over(preceding_window), name).alias(name)
            for name, v in max_before.items()
        ),
        *(
            coalesce(name, F.sum(v).over(full_window)).alias(name)
            for name, v in sum_of_group.items()
        ),
    )


def _compute_slice_offsets(
    sliced_df: DataFrame,
    group: Sequence[str],
    sum_before: Mapping[str, Column],
    max_before: Mapping[str, Column],
    sum_of_group: Mapping[str, Column],
) -> DataFrame:
    """Compute cross-slice aggregates for each group that spans a slice boundary.

    Only a slice's first and last groups can span one, so there are at most two rows per slice.
    """
    subtotals_df = sliced_df.groupBy("_slice", *group).agg(
        *(
            F.sum(value).alias(name)
            for name, value in {**sum_before, **sum_of_group}.items()
        ),
        *(F.max(value).alias(name) for name, value in max_before.items()),
    )
    group_window = Window.partitionBy(*group).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = subtotals_df.select(
        "_slice",
        *group,
        count("*").over(full_window).alias("_slices"),
        *(F.sum(name).over(preceding_window).alias(name) for name in sum_before),
        *(F.max(name).over(preceding_window).alias(name) for name in max_before),
        *(F.sum(name).over(full_window).alias(name) for name in sum_of_group),
    )
    return offsets_df.filter(col("_slices") > 1).drop("_slices")
