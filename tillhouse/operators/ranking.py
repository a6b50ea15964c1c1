"""Top-k rankings. Each task keeps only its local top k rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, min_by, row_number, struct


def top_k(totals_df: DataFrame, label_col: str, measure_col: str, k: int) -> DataFrame:
    """Return `position`, label and measure for the k largest totals; ties sort by label."""
    order_by = (desc(measure_col), label_col)
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return (
        totals_df.orderBy(*order_by).limit(k).select(position, label_col, measure_col)
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first k rows of each group with their `position`.

    Spark plans the filter as a WindowGroupLimit before the shuffle, so each task sends at most
    k rows per group to the window, however large the group is.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def mode_per_group(
    df: DataFrame, group_by: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return each group's most frequent value, breaking ties by the smallest value.

    `aggregates` are evaluated over one row per distinct value in the group.
    """
    counts_df = df.groupBy(*group_by, value_col).count()
    mode = min_by(value_col, struct(-col("count"), value_col)).alias(value_col)
    return counts_df.groupBy(*group_by).agg(mode, *aggregates)
