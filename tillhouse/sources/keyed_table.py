"""Merge-on-read tables for running totals, where an upsert writes only the changed rows."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.operators.columns import conform_columns
from tillhouse.operators.dedup import last_per_key
from tillhouse.sources.table import REWRITTEN, Snapshot, Table

# Tiered compaction: every 16th upsert merges the previous 15, every 256th the previous 255, etc.
# This keeps the part count low without repeatedly rewriting the whole table.
_COMPACTION_INTERVAL = 16

# Replaced parts are retained for this many upserts so that in-flight readers can finish.
_RETAINED_VERSIONS = 8


class KeyedTable:
    """A table with one current row per key: the one with the highest `revision`."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
    ):
        self._keys = keys
        versioned_schema = StructType([*schema, StructField("revision", LongType())])
        self.table = Table(spark, location, versioned_schema).create()

    def read(
        self,
        snapshot: Snapshot | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row per key; `revision` is the table version that last changed it.

        `key_filter` is applied before deduplication, so it should filter on key columns only.
        """
        parts = (snapshot or self.table.snapshot()).parts
        df = key_filter(self.table.read(parts))
        return self._current(df) if len(parts) > 1 else df

    def upsert(
        self,
        df: DataFrame,
        base_snapshot: Snapshot | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Insert or replace the rows in `df`, which must have unique keys.

        Raises `TableChanged` if the table has been modified since `base_snapshot`.
        """
        base_snapshot = base_snapshot or self.table.snapshot()
        revision = base_snapshot.version + 1
        df = conform_columns(
            df.withColumn("revision", lit(revision)), self.table.schema
        )
        if parts_to_compact := self._parts_to_fold(base_snapshot):
            df = self._current(df.union(self.table.read(parts_to_compact)))
        draft = self.table.draft(df.sortWithinPartitions(*self._keys), REWRITTEN)
        self.table.commit(
            draft,
            parts_to_compact,
            marks,
            only_if=lambda latest: latest == base_snapshot,
        )
        self.table.sweep(_RETAINED_VERSIONS)

    def _current(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self._keys, ["revision"]).select(df.columns)

    def _parts_to_fold(self, base_snapshot: Snapshot) -> Collection[str]:
        revision, span = base_snapshot.version + 1, 1
        while revision % (span * _COMPACTION_INTERVAL) == 0:
            span *= _COMPACTION_INTERVAL
        return base_snapshot.without(self.table.snapshot(revision - span).parts)
