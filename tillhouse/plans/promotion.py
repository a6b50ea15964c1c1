"""Insert-only promotion of staged rows to the core table, deduplicated by line key."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tillhouse.operators.dedup import first_per_key, with_line_key
from tillhouse.operators.joins import filter_by_keys, prefilter_by_keys
from tillhouse.schema import KEY_COLUMN, LINEAGE_COLUMNS
from tillhouse.sources.table import Snapshot, Table, TableChanged
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Inserted:
    """The number of rows inserted and the table parts that contain them."""

    row_count: int = 0
    parts: Sequence[str] = ()


def find_new_lines(
    lines_df: DataFrame, target_df: DataFrame, order_by: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Return the first line, sorted by `order_by`, for each line key not in `target_df`.

    Only the target's key column is read, and large tables are pruned to the incoming key ranges.
    Pruning by date is unsafe because a resent line may have a different date.
    """
    keyed_df = with_line_key(lines_df)
    existing_keys_df = prefilter_by_keys(
        target_df.select(KEY_COLUMN), keyed_df, KEY_COLUMN
    )
    return first_per_key(keyed_df, [KEY_COLUMN], order_by).join(
        existing_keys_df, KEY_COLUMN, "left_anti"
    )


def no_key_conflicts(
    table: Table, base_snapshot: Snapshot, keyed_df: DataFrame
) -> Callable[[Snapshot], bool]:
    """Build a commit precondition: no part newer than `base_snapshot` has a key in `keyed_df`.

    Each check reads only the parts added since the previous check, so frequent short loads do not
    starve a long-running job.
    """
    checked_parts = set(base_snapshot.parts)

    def is_conflict_free(latest_snapshot: Snapshot) -> bool:
        new_parts = latest_snapshot.without(checked_parts)
        checked_parts.update(new_parts)
        return (
            not new_parts
            or filter_by_keys(table.read(new_parts), keyed_df, KEY_COLUMN).isEmpty()
        )

    return is_conflict_free


def insert_if_absent(
    table: Table, lines_df: DataFrame, order_by: Sequence[str] = LINEAGE_COLUMNS
) -> Inserted:
    """Idempotently append the lines whose line key is not already in the table.

    The insert retries if a concurrent writer commits any of the same keys, so keys stay unique.
    Lineage columns are written alongside the table's own columns for auditing.
    """
    while True:
        base_snapshot = table.snapshot()
        new_lines_df = find_new_lines(
            lines_df, table.read(base_snapshot.parts), order_by
        )
        draft = table.draft(new_lines_df.sortWithinPartitions(KEY_COLUMN))
        if not draft.row_count:
            table.discard(draft)
            return Inserted()
        precondition = no_key_conflicts(table, base_snapshot, table.read_draft(draft))
        try:
            return Inserted(
                draft.row_count, table.commit(draft, only_if=precondition).own_parts
            )
        except TableChanged:
            logger.info(
                "Another writer stored some of the same keys; checking them again"
            )


def promote(warehouse: Warehouse) -> Inserted:
    """Insert new staged lines into core, then remove the promoted rows from staging.

    If the insert fails, staging is unchanged. Rows staged by a concurrent load are preserved.
    """
    staging = warehouse.staging
    while parts := staging.snapshot().parts:
        try:
            inserted = insert_if_absent(warehouse.core, staging.read(parts))
        except (PySparkException, Py4JJavaError):
            if set(parts).issubset(staging.snapshot().parts):
                raise
            logger.info(
                "Another load promoted and freed the staged rows; looking again"
            )
            continue
        logger.info("Inserted %d rows into core", inserted.row_count)
        staging.drop(parts)
        # Rows from another writer suggest a concurrent load, which may still be reading our files.
        if staging.wrote(parts) and not staging.snapshot().parts:
            staging.sweep()
        return inserted
    return Inserted()
