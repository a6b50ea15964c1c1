"""Incremental dashboard updates driven by changes to the core table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructType

from tillhouse.functions.calendar import utc_day
from tillhouse.functions.lines import sum_money, revenue
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.gaps import fill_missing_days
from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.ranking import top_k
from tillhouse.plans.corrections import merge_corrections
from tillhouse.plans.publishing import publish_panels
from tillhouse.reports.dashboard import RANKING_SIZE, mean_margin, stack_panels
from tillhouse.schema import MONEY_TYPE, UNCLASSIFIED
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.sources.table import Snapshot, signed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import TRIGGER_SECONDS, start_stream, create_tick_stream

_GROUP_COLUMNS = ["dimension", "label"]
_MEASURES = ("revenue", "profit", "quantity", "margin", "lines")
_TOTALS_SCHEMA = (
    StructType()
    .add("dimension", StringType())
    .add("label", StringType())
    .add("revenue", MONEY_TYPE)
    .add("profit", MONEY_TYPE)
    .add("quantity", LongType())
    .add("margin", DecimalType(31, 4))
    .add("lines", LongType())
)

# Commit markers stored with the totals: the last processed core version and its invoice count.
_CORE_VERSION, _ORDERS = "core_version", "orders"


class LiveDashboard:
    """Dashboard backed by running totals per day, description, country, category and invoice.

    The totals are stored under `location` together with the last processed core version, so no
    change is counted twice.
    """

    def __init__(self, warehouse: Warehouse, location: str):
        self._warehouse = warehouse.create_tables()
        self._totals = KeyedTable(
            warehouse.spark, location, _TOTALS_SCHEMA, _GROUP_COLUMNS
        )
        self._published = None

    def catch_up(self) -> None:
        """Apply core changes since the last processed version and publish the panels.

        Replaced or recalled lines are subtracted from all aggregates; compaction has no effect.
        """
        core = self._warehouse.core
        totals_snapshot = self._totals.table.snapshot()
        core_snapshot = core.snapshot()
        processed_version = totals_snapshot.marks.get(_CORE_VERSION, 0)
        if core_snapshot.version != processed_version:
            self._add(
                core.read_changes(processed_version, core_snapshot),
                totals_snapshot,
                core_snapshot.version,
            )
        if core_snapshot.version != self._published:
            publish_panels(self._warehouse, self._panels())
            self._published = core_snapshot.version

    def _add(
        self, changes: DataFrame, base_snapshot: Snapshot, core_version: int
    ) -> None:
        # Cast to long because negating the minimum integer would overflow.
        quantity = col("quantity").cast("long")
        measure_exprs = {"revenue": revenue(), "quantity": quantity, "lines": lit(1)}
        signed_lines = changes.withColumns(
            {name: signed(measure_exprs.get(name, col(name))) for name in _MEASURES}
            | {"day": utc_day().cast("string"), "all": lit("")}
        )
        dimensions = ["all", "day", "description", "country", "category", "invoice"]
        unpivoted = signed_lines.unpivot(_MEASURES, dimensions, *_GROUP_COLUMNS).dropna(
            subset="label"
        )
        deltas = materialize(unpivoted.groupBy(_GROUP_COLUMNS).agg(*_sum_measures()))

        existing_totals = self._totals.read(
            base_snapshot, lambda df: filter_by_keys(df, deltas, "label")
        )
        combined = union_by_name(
            [deltas, existing_totals.withColumn("lines_before", col("lines"))]
        )
        had_lines = zeroifnull(F.max("lines_before")) > 0
        is_invoice = col("dimension") == "invoice"
        updated_totals, order_metrics = materialize_with_metrics(
            combined.groupBy(_GROUP_COLUMNS).agg(
                *_sum_measures(), had_lines.alias("had_lines")
            ),
            now=count_if(is_invoice & (col("lines") > 0)),
            before=count_if(is_invoice & col("had_lines")),
        )
        order_count = (
            base_snapshot.marks.get(_ORDERS, 0)
            + order_metrics["now"]
            - order_metrics["before"]
        )
        self._totals.upsert(
            updated_totals,
            base_snapshot,
            {_CORE_VERSION: core_version, _ORDERS: order_count},
        )

    def _panels(self) -> DataFrame:
        snapshot = self._totals.table.snapshot()
        panel_totals = self._totals.read(
            snapshot, lambda df: df.filter("dimension != 'invoice'")
        )
        totals = materialize(panel_totals.filter(col("lines") > 0))

        def get_totals(dimension: str) -> DataFrame:
            return totals.filter(col("dimension") == dimension)

        kpi = get_totals("all").agg(
            sum_money("revenue"),
            sum_money("profit"),
            lit(snapshot.marks.get(_ORDERS, 0)),
            mean_margin(F.sum("margin"), F.sum("lines")),
        )
        daily_totals = get_totals("day").select(
            col("label").cast("date").alias("day"), "revenue", "profit"
        )
        category_totals = get_totals("category").filter(col("label") != UNCLASSIFIED)
        return stack_panels(
            kpi,
            fill_missing_days(daily_totals, "day"),
            top_k(get_totals("description"), "label", "quantity", RANKING_SIZE),
            top_k(get_totals("country"), "label", "profit", RANKING_SIZE),
            top_k(category_totals, "label", "revenue", RANKING_SIZE),
        )


def start_dashboard_stream(
    warehouse: Warehouse,
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Start a stream that polls the core table for changes and republishes the panels.

    Each batch covers the table versions committed since the previous batch. They are looked up by
    version number, because a file stream would list the table's entire history on every trigger.
    """
    dashboard = LiveDashboard(warehouse, f"{checkpoint}/totals")
    return start_stream(
        create_tick_stream(warehouse.spark),
        lambda *_: dashboard.catch_up(),
        checkpoint,
        trigger_seconds,
    )


def start_corrections_stream(
    corrections: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Merge a stream of staged corrections into core and publish the panels after each batch.

    Later batches take precedence. Both steps are idempotent, so a batch interrupted between them
    is safe to replay.
    """
    dashboard = LiveDashboard(warehouse, f"{checkpoint}/totals")

    def apply_corrections(batch_df: DataFrame, _batch_id: int) -> None:
        merge_corrections(warehouse.core, batch_df)
        dashboard.catch_up()

    return start_stream(corrections, apply_corrections, checkpoint, trigger_seconds)


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]
