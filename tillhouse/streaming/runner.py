"""Shared streaming utilities: triggers, state store settings and exactly-once appends."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import settings
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.table import Table

# Default trigger interval. Every job also accepts None to process available data and then stop.
TRIGGER_SECONDS = 60

# Keys must never be evicted, so keep state on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one row per trigger, for jobs that track progress in their tables."""
    return spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)


def start_stream(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    trigger_seconds: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch(batch_df, batch_id)` for each micro-batch, resuming from `checkpoint`."""

    def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming disables AQE; re-enable it, since foreachBatch runs ordinary batch queries.
        spark = batch_df.sparkSession
        with scratch_scope(spark), settings(
            spark, {"spark.sql.adaptive.enabled": "true"}
        ):
            process_batch(batch_df, batch_id)

    writer = rows.writeStream.outputMode(output_mode).foreachBatch(process_in_scope)
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(trigger_seconds * 1000)} milliseconds"
        )
    with settings(rows.sparkSession, _STATE_SETTINGS):
        return writer.start(checkpointLocation=checkpoint)


def get_pending_commit_marker(table: Table, batch_id: int) -> dict[str, int] | None:
    """Return the current batch's commit marker, or None if the batch is already committed."""
    query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None:
        raise RuntimeError("No stream is processing a batch in this thread")
    return (
        {query_id: batch_id}
        if table.snapshot().marks.get(query_id, -1) < batch_id
        else None
    )


def append_idempotently(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch's rows, skipping replays of already committed batches."""
    if commit_marker := get_pending_commit_marker(table, batch_id):
        table.append(rows, commit_marker)


def read_table_stream(table: Table, checkpoint: str) -> DataFrame:
    """Stream a table's initial snapshot, followed by each subsequent append.

    Compaction does not re-emit rows. Corrections are not propagated; to include them, restart
    with a new checkpoint.
    """
    fs = FileSystem(table.spark, checkpoint)
    start_version_path = f"{checkpoint}/start_version"
    if not fs.exists(f"{checkpoint}/offsets"):
        fs.write_text(start_version_path, str(table.snapshot().version))
    return table.read_stream(table.snapshot(int(fs.read_text(start_version_path))))
