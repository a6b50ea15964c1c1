"""Streaming aggregations with persisted totals. Late lines update their daily or invoice totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from tillhouse.plans.promotion import insert_if_absent
from tillhouse.plans.rollups import DailyRollup
from tillhouse.reports.customers import invoice_measures
from tillhouse.schema import CORE_SCHEMA, KEY_COLUMN, LINEAGE_COLUMNS, MONEY_TYPE
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.table import Table
from tillhouse.streaming.runner import TRIGGER_SECONDS, start_stream

_AGGREGATION_INPUT_COLUMNS = ("invoicedate", "country", "quantity", "price", "profit")
_AGGREGATION_INPUT_SCHEMA = StructType(
    [CORE_SCHEMA[name] for name in (KEY_COLUMN, *_AGGREGATION_INPUT_COLUMNS)]
)

_INVOICE_SCHEMA = (
    StructType()
    .add("invoice", StringType())
    .add("lines", LongType())
    .add("units", LongType())
    .add("revenue", MONEY_TYPE)
    .add("profit", MONEY_TYPE)
    .add("first_at", TimestampType())
    .add("last_at", TimestampType())
)


class LiveCountryTotals:
    """Daily sales per country, stored under `location` and updated from a stream of staged rows."""

    def __init__(self, spark: SparkSession, location: str):
        self._counted = Table(
            spark, f"{location}/counted_lines", _AGGREGATION_INPUT_SCHEMA
        ).create()
        self._totals = DailyRollup(spark, f"{location}/totals", "country")

    def start(
        self,
        staged_df: DataFrame,
        checkpoint: str,
        trigger_seconds: float | None = TRIGGER_SECONDS,
    ) -> StreamingQuery:
        """Deduplicate by line key, keeping the first row, and upsert the affected totals.

        Spark's streaming deduplication would keep an arbitrary row within a batch, so the first
        row per key is stored in a table instead. Both steps are idempotent, so a batch interrupted
        between them is safe to replay.
        """

        def update_totals(batch_df: DataFrame, _batch_id: int) -> None:
            insert_if_absent(self._counted, batch_df)
            self._totals.refresh(self._counted)

        projected_df = staged_df.select(
            *LINEAGE_COLUMNS, "invoice", "stockcode", *_AGGREGATION_INPUT_COLUMNS
        )
        return start_stream(projected_df, update_totals, checkpoint, trigger_seconds)

    def read(self) -> DataFrame:
        return self._totals.read()


class LiveInvoiceTotals:
    """Totals per invoice, stored under `location` and updated from a stream of core lines."""

    def __init__(self, spark: SparkSession, location: str):
        self._totals = KeyedTable(spark, location, _INVOICE_SCHEMA, ["invoice"])

    def start(
        self,
        lines: DataFrame,
        checkpoint: str,
        trigger_seconds: float | None = TRIGGER_SECONDS,
    ) -> StreamingQuery:
        """Upsert totals for the invoices affected by each batch. Replays are idempotent."""
        by_invoice = lines.filter(col("invoice").isNotNull()).groupBy("invoice")
        totals = by_invoice.agg(
            *invoice_measures(),
            F.min("invoicedate").alias("first_at"),
            F.max("invoicedate").alias("last_at"),
        )

        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self._totals.upsert(batch_df)

        return start_stream(
            totals, upsert_batch, checkpoint, trigger_seconds, output_mode="update"
        )

    def read(self) -> DataFrame:
        return self._totals.read().drop("revision")
