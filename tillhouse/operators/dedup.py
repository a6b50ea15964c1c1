"""Deduplication by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, max_by, min_by, struct

from tillhouse.functions.lines import line_item_key
from tillhouse.schema import KEY_COLUMN, LINE_COLUMNS, LINEAGE_COLUMNS


def with_line_key(lines: DataFrame) -> DataFrame:
    return lines.select(
        line_item_key().alias(KEY_COLUMN),
        *(c for c in lines.columns if c != KEY_COLUMN)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, plus any `aggregates` over all the key's rows.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    """
    return _select_row_per_key(min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`."""
    return _select_row_per_key(max_by, df, keys, order_by, ())


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_row"), *aggregates
    )
    return aggregated.select(
        *("_row.*" if name == "_row" else name for name in aggregated.columns)
    )


def dedup_keep_first(staged: DataFrame) -> DataFrame:
    """Deduplicate staged rows by line key, keeping the first row and the row count for each key.

    Duplicates are dropped rather than summed, so that a resent line is not double-counted.
    """
    deduplicated = first_per_key(
        with_line_key(staged),
        [KEY_COLUMN],
        LINEAGE_COLUMNS,
        count("*").alias("staged_rows"),
    )
    return deduplicated.select(
        KEY_COLUMN, *LINE_COLUMNS, *LINEAGE_COLUMNS, "staged_rows"
    )
