"""Materialized daily aggregates, refreshed incrementally from a source table's changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull
from pyspark.sql.types import DateType, LongType, StringType, StructType

from tillhouse.functions.calendar import utc_day
from tillhouse.functions.lines import sum_money, revenue
from tillhouse.operators.columns import union_by_name
from tillhouse.schema import MONEY_TYPE
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.table import Table, signed

_MEASURES = ("lines", "revenue", "profit")
_SOURCE_VERSION = "source_version"


class DailyRollup:
    """Line count, revenue and profit by UTC day and a string `dimension`; nulls form a group."""

    def __init__(self, spark: SparkSession, location: str, dimension: str):
        schema = (
            StructType()
            .add("day", DateType())
            .add(dimension, StringType())
            .add("lines", LongType())
            .add("revenue", MONEY_TYPE)
            .add("profit", MONEY_TYPE)
            .add("lines_added", LongType())
            .add("revenue_added", MONEY_TYPE)
        )
        self._dimension = dimension
        self._totals = KeyedTable(spark, location, schema, ["day", dimension])

    def refresh(self, source: Table) -> None:
        """Upsert the totals that changed since the last refresh from this source.

        The source version is committed atomically with the totals, so no load is counted twice.
        Only rows inserted or updated since the last recorded version are read; compaction produces
        no changes.
        """
        rollup_snapshot = self._totals.table.snapshot()
        source_snapshot = source.snapshot()
        changes_df = source.read_changes(
            rollup_snapshot.marks.get(_SOURCE_VERSION, 0), source_snapshot
        )
        deltas_df = changes_df.groupBy(utc_day().alias("day"), self._dimension).agg(
            F.sum("sign").alias("lines_added"),
            sum_money(signed(revenue())).alias("revenue_added"),
            sum_money(signed(col("profit"))).alias("profit_added"),
        )
        updates_df = self._merge(self._totals.read(rollup_snapshot), deltas_df)
        self._totals.upsert(
            updates_df, rollup_snapshot, {_SOURCE_VERSION: source_snapshot.version}
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.read_with_changes().select("day", self._dimension, *_MEASURES)

    def read_with_changes(self) -> DataFrame:
        """Return the totals with the deltas from the last refresh.

        `revised` is true if that refresh increased the line count of an existing row.
        """
        snapshot = self._totals.table.snapshot()
        is_latest_revision = col("revision") == snapshot.version
        delta_columns = {
            name: when(is_latest_revision, col(name)).otherwise(0)
            for name in ("lines_added", "revenue_added")
        }
        totals_df = (
            self._totals.read(snapshot)
            .filter(col("lines") > 0)
            .withColumns(delta_columns)
        )
        is_revised = (col("lines_added") > 0) & (col("lines_added") < col("lines"))
        return totals_df.drop("revision").withColumn("revised", is_revised)

    def _merge(self, existing_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        """Apply the deltas to the existing totals and return only the changed rows."""
        combined_df = union_by_name(
            [existing_df.select("day", self._dimension, *_MEASURES), deltas_df]
        )
        delta_sums = {name: zeroifnull(F.sum(f"{name}_added")) for name in _MEASURES}
        merged_df = combined_df.groupBy("day", self._dimension).agg(
            *(
                (zeroifnull(F.sum(name)) + delta_sums[name]).alias(name)
                for name in _MEASURES
            ),
            *(delta_sums[name].alias(f"{name}_added") for name in _MEASURES),
        )
        return merged_df.filter(
            "lines_added != 0 OR revenue_added != 0 OR profit_added != 0"
        )
