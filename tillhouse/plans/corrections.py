"""Upsert resent lines, which the insert-only load ignores, as corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tillhouse.functions.lineage import file_path
from tillhouse.operators.columns import conform_columns
from tillhouse.operators.dedup import last_per_key, with_line_key
from tillhouse.operators.joins import sparse_lookup_join, prefilter_by_keys
from tillhouse.plans.compaction import month_folder
from tillhouse.plans.promotion import no_key_conflicts
from tillhouse.schema import (
    KEY_COLUMN,
    LINE_COLUMNS,
    LINEAGE_COLUMNS,
    CORE_WITH_LINEAGE_SCHEMA,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import (
    REWRITTEN,
    Snapshot,
    Table,
    TableChanged,
    split_value,
)

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def upsert_corrections(core: Table, staged_df: DataFrame) -> DataFrame:
    """Apply `merge_corrections` and return the table with each row's `outcome`."""
    snapshot, outcomes_df = merge_corrections(core, staged_df)
    return sparse_lookup_join(
        core.read(snapshot.parts), outcomes_df, KEY_COLUMN, "left"
    ).fillna({"outcome": UNCHANGED})


def merge_corrections(core: Table, staged_df: DataFrame) -> tuple[Snapshot, DataFrame]:
    """Upsert the latest staged version of each line; return the new snapshot and the changed keys.

    The merge is atomic and idempotent.
    """
    while True:
        base_snapshot = core.snapshot()
        changes_df = materialize(
            _find_changed_rows(core.read(base_snapshot.parts), staged_df)
        )
        is_update = col("file").isNotNull()
        outcome = when(is_update, UPDATED).otherwise(INSERTED).alias("outcome")
        old_df = changes_df.filter(is_update).select(KEY_COLUMN, "stored.*", "file")
        try:
            return replace_rows(
                core, base_snapshot, old_df, changes_df
            ), changes_df.select(KEY_COLUMN, outcome)
        except TableChanged:
            continue


def replace_rows(
    core: Table, base_snapshot: Snapshot, old_df: DataFrame, new_df: DataFrame
) -> Snapshot:
    """Atomically delete each row of `old_df` from its `file` in core and insert `new_df`.

    Only files containing a deleted row are rewritten, and compacted rows stay partitioned by month.
    Raises `TableChanged` if another writer modified those files or new keys since `base_snapshot`.
    """
    affected_files = [row.file for row in old_df.select("file").distinct().collect()]
    if not affected_files and new_df.isEmpty():
        return base_snapshot
    affected_parts, files_to_rewrite, retained_files = core.parts_holding(
        affected_files, base_snapshot
    )
    unchanged_df = sparse_lookup_join(
        core.read_as(CORE_WITH_LINEAGE_SCHEMA, files_to_rewrite),
        old_df.select(KEY_COLUMN),
        KEY_COLUMN,
        "left_anti",
    )
    merged_df = unchanged_df.unionByName(
        conform_columns(new_df, CORE_WITH_LINEAGE_SCHEMA)
    )
    if any(map(split_value, affected_parts)):
        merged_df = merged_df.withColumn("month", month_folder()).hint(
            "rebalance", "month"
        )
        draft = core.draft(
            merged_df.sortWithinPartitions("month", KEY_COLUMN), REWRITTEN, "month"
        )
    else:
        draft = core.draft(merged_df, REWRITTEN)
    draft = core.with_changes(draft, removed=old_df, added=new_df)
    return core.commit(
        draft,
        affected_parts,
        spare=retained_files,
        only_if=no_key_conflicts(core, base_snapshot, new_df),
    )


def _find_changed_rows(target_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return each key's latest staged row if new or changed, with any `stored` row and `file`."""
    keyed_df = with_line_key(staged_df)
    existing_df = target_df.select(
        KEY_COLUMN, struct(*LINE_COLUMNS).alias("stored"), file_path().alias("file")
    )
    return (
        last_per_key(keyed_df, [KEY_COLUMN], LINEAGE_COLUMNS)
        .join(prefilter_by_keys(existing_df, keyed_df, KEY_COLUMN), KEY_COLUMN, "left")
        .filter(~struct(*LINE_COLUMNS).eqNullSafe(col("stored")))
        .select(KEY_COLUMN, *LINE_COLUMNS, *LINEAGE_COLUMNS, "stored", "file")
    )
