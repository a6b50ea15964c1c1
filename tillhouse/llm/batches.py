"""Helpers for running NumPy code over texts in chunks of bounded size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import sizes_to_bounds, to_list_array, find_run_bounds
from tillhouse.llm.frames import DOCUMENT_KEY, text_bytes, with_struct_fields
from tillhouse.session import get_shuffle_partitions

Columns = Mapping[str, np.ndarray | pa.Array]

# Splits a bucket's records into those that must stay buffered and those that can be reduced now.
SpillFn = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, pa.RecordBatch]]

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 1024 * 1024
_SHUFFLE_BUFFER_BYTES = 16 * 1024 * 1024
_BUCKET_BUFFER_BYTES = 32 * 1024 * 1024


def split_text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of whole texts. A slice may exceed `chunk_bytes` by less than its last text."""
    start_offsets = sizes_to_bounds(pc.binary_length(texts).to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(find_run_bounds(start_offsets // chunk_bytes).tolist())
    ]


def with_text_results(
    docs: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *arguments: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that `compute(texts, *arguments)` returns, one value per document."""
    _limit_arrow_batch_size(docs.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_results(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(
                compute(*(column[chunk] for column in columns)), arrow_schema
            )
            for chunk in split_text_chunks(columns[0], chunk_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on its output.
    return with_struct_fields(
        docs, compute_results.asNondeterministic()(text_bytes(), *arguments)
    )


def map_chunks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flat-map `compute` over chunks of rows that have a binary `text` column."""
    _limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: _apply_to_chunks(batches, compute, arrow_schema, chunk_bytes),
        schema,
    )


def map_batches(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Flat-map `compute` over chunks of rows that have no `text` column."""
    _limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_chunk = max(1, len(batch) * CHUNK_BYTES // max(1, batch.nbytes))
            for start in range(0, len(batch), rows_per_chunk):
                yield pa.record_batch(
                    compute(batch[start : start + rows_per_chunk]), arrow_schema
                )

    return rows.mapInArrow(process_batches, schema)


def map_reduce_by_bucket(
    rows: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Columns],
    map_schema: str,
    reduce_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    shed: SpillFn | None = None,
) -> DataFrame:
    """Map keyed texts to small records with a `bucket`, shuffle them, and reduce each bucket.

    A task's records for one bucket are shuffled as a single row of arrays to avoid Spark's per-row
    overhead. Each bucket is held entirely in memory; see `compute_num_buckets`. If `shed` is given,
    a bucket skewed by a hot key is reduced incrementally as its records arrive.
    """
    _limit_arrow_batch_size(rows.sparkSession)
    map_arrow_schema = _ddl_to_arrow_schema(f"bucket int, {map_schema}")
    reduce_arrow_schema = _ddl_to_arrow_schema(schema)
    fields = StructType.fromDDL(map_schema)
    arrays_ddl = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>" for field in fields
    )

    def map_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _pack_by_bucket,
            _buffer_batches(
                _apply_to_chunks(batches, map_fn, map_arrow_schema, chunk_bytes)
            ),
        )

    def unpack_and_reduce(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        unpacked_batches = (
            _unpack_records(batch, map_arrow_schema.names[1:])
            for batch in packed_batches
        )
        for records in _buffer_and_spill(unpacked_batches, shed):
            yield pa.record_batch(reduce_fn(records), reduce_arrow_schema)

    # A record's bucket may depend on its chunk, so sort to get the same chunks on a task retry.
    packed_df = rows.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        map_and_pack, f"bucket int, {arrays_ddl}"
    )
    # Assign buckets round-robin rather than by hash to balance them across tasks.
    partitioned_df = packed_df.repartitionById(
        _get_num_reduce_tasks(rows.sparkSession), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(unpack_and_reduce, schema)


def compute_num_buckets(spark: SparkSession, amount: int, per_bucket: int) -> int:
    """Return a bucket count that limits each to about `per_bucket`, with at least one per task."""
    return max(-(-amount // per_bucket), _get_num_reduce_tasks(spark))


def _get_num_reduce_tasks(spark: SparkSession) -> int:
    """Double the shuffle partition count, which is sized for the texts, not the larger map output."""
    return 2 * get_shuffle_partitions(spark)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session sets its own limit."""
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, _ARROW_BATCH_BYTES)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _apply_to_chunks(
    batches: Iterator[pa.RecordBatch],
    compute: Callable[[pa.RecordBatch], Columns],
    arrow_schema: pa.Schema,
    chunk_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_text_chunks(batch["text"], chunk_bytes):
            yield pa.record_batch(compute(batch[chunk]), arrow_schema)


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _SHUFFLE_BUFFER_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_by_bucket(records: pa.RecordBatch) -> pa.RecordBatch:
    """Group records into one row per bucket, collecting each remaining column into an array."""
    bucket, *columns = records.take(pc.sort_indices(records["bucket"])).columns
    bounds = find_run_bounds(bucket.to_numpy())
    arrays = [to_list_array(column, bounds) for column in columns]
    return pa.record_batch([bucket.take(bounds[:-1]), *arrays], records.schema.names)


def _unpack_records(packed_batch: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    return pa.record_batch(
        [pc.list_flatten(packed_batch[name]) for name in names], names
    )


def _buffer_and_spill(
    batches: Iterator[pa.RecordBatch], shed: SpillFn | None
) -> Iterator[pa.RecordBatch]:
    """Yield the records that `shed` spills whenever the buffer fills, then all remaining records."""
    buffer, bytes_since_spill = [], 0
    for batch in batches:
        if shed and bytes_since_spill > _BUCKET_BUFFER_BYTES:
            retained, spilled = shed(pa.concat_batches(buffer))
            yield spilled
            buffer, bytes_since_spill = [retained], 0
        buffer.append(batch)
        bytes_since_spill += batch.nbytes
    yield pa.concat_batches(buffer)
