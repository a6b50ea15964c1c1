"""Compact the core table's small appends into large files partitioned by month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, left, lit, nullif, regexp_extract

from tillhouse.functions.calendar import utc_day
from tillhouse.functions.lineage import file_path
from tillhouse.schema import KEY_COLUMN, CORE_WITH_LINEAGE_SCHEMA
from tillhouse.session import settings
from tillhouse.sources.table import REWRITTEN, SPLIT_PREFIX, Table, split_value

UNDATED = "undated"

# These sizes refer to shuffle data; the resulting Parquet files are much smaller.
_BYTES_PER_ROW = 120
_MIN_TASK_BYTES = 4 * 1024 * 1024
_MAX_TASK_BYTES = 128 * 1024 * 1024


def month_folder() -> Column:
    """Return the line's partition value: its UTC month as `yyyy-MM`, or `undated`."""
    return coalesce(left(utc_day().cast("string"), lit(len("yyyy-MM"))), lit(UNDATED))


def compact_by_month(core: Table) -> int:
    """Compact all appended parts into month partitions and return the number of rows rewritten.

    Months with no new rows are skipped. Partitions are replaced atomically, so an interrupted run
    changes nothing and loads can run concurrently. Files are sorted by key, which lets a load
    skip most of them.
    """
    parts = core.snapshot().parts
    appended_parts = [part for part in parts if split_value(part) is None]
    if not appended_parts:
        return 0
    affected_months = {
        row[0]
        for row in core.read(appended_parts).select(month_folder()).distinct().collect()
    }
    parts_to_rewrite = appended_parts + [
        part for part in parts if split_value(part) in affected_months
    ]

    # Unlike repartitioning, rebalancing splits a skewed month across multiple tasks.
    lines_df = core.read_as(CORE_WITH_LINEAGE_SCHEMA, parts_to_rewrite)
    rebalanced_df = lines_df.withColumn("month", month_folder()).hint(
        "rebalance", "month"
    )
    bytes_per_core = (
        lines_df.count() * _BYTES_PER_ROW // core.spark.sparkContext.defaultParallelism
    )
    task_bytes = min(max(bytes_per_core, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
    with settings(
        core.spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes}
    ):
        draft = core.draft(
            rebalanced_df.sortWithinPartitions("month", KEY_COLUMN), REWRITTEN, "month"
        )
    core.commit(draft.changing_nothing(), drop=parts_to_rewrite)
    return draft.row_count


def compact_table(table: Table) -> None:
    """Compact a small table, such as the audit table, into a single part."""
    parts = table.snapshot().parts
    if len(parts) > 1:
        draft = table.draft(table.read(parts).hint("rebalance"), REWRITTEN)
        table.commit(draft.changing_nothing(), drop=parts)


def read_with_month_partition(core: Table) -> DataFrame:
    """Read the table with each row's partition as `month_folder`, null if not yet compacted."""
    partition_value = regexp_extract(file_path(), rf"/{SPLIT_PREFIX}([^/]+)/[^/]+\z", 1)
    return core.read().withColumn("month_folder", nullif(partition_value, lit("")))
