"""Streaming results must match batch results across micro-batch boundaries, restarts and replays."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from tests.comparing import assert_rows, collect_rows
from tests.samples import (
    parse_utc,
    create_core_df,
    drop,
    make_line_item,
    read_dataset,
    create_staging_df,
)
from tillhouse.plans.compaction import compact_by_month
from tillhouse.plans.corrections import upsert_corrections
from tillhouse.reports.dashboard import dashboard_panels
from tillhouse.schema import CORE_SCHEMA, KEY_COLUMN, STAGING_SCHEMA
from tillhouse.streaming import runner
from tillhouse.streaming.dashboard import start_dashboard_stream


def split_into_thirds(rows):
    size = len(rows) // 3 + 1
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def run_until_idle(start_query, replay=False):
    """Run a stream until idle. With `replay`, first fail it before the checkpoint commit."""

    @contextmanager
    def fail_after_batch(_spark):
        yield
        raise RuntimeError("stopped on purpose")

    if replay:
        with mock.patch.object(runner, "scratch_scope", fail_after_batch):
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_query().awaitTermination()
    start_query().awaitTermination()


def await_full_batch(query):
    def get_last_batch_id():
        return query.lastProgress["batchId"] if query.lastProgress else -1

    target_batch_id = get_last_batch_id() + 2
    while get_last_batch_id() < target_batch_id:
        query.awaitTermination(0.2)


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def staged(awkward_dataset):
    rows = read_dataset(awkward_dataset, "staging_lines")
    return sorted(rows, key=lambda row: (row["source_file"], row["source_row"]))


def group_rows(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups.items()


def sum_revenue_and_profit(rows):
    return sum(r["quantity"] * r["price"] for r in rows), sum(r["profit"] for r in rows)


def test_initial_stream_read_has_no_duplicates_after_upsert(
    spark, warehouse, checkpoint
):
    core, streamed_rows = warehouse.core, []
    core.append(
        create_core_df(
            spark, [make_line_item(stockcode=code) for code in "AB"]
        ).repartitionByRange(2, KEY_COLUMN)
    )
    upsert_corrections(core, create_staging_df(spark, [make_line_item(quantity=5)]))
    stream_df = runner.read_table_stream(core, checkpoint).select(
        "stockcode", "quantity"
    )

    def collect_batch(batch_df, _batch_id):
        streamed_rows.extend(batch_df.collect())

    run_until_idle(
        lambda: runner.start_stream(stream_df, collect_batch, checkpoint, None)
    )
    assert sorted(streamed_rows) == [("A", 5), ("B", 1)]


def test_dashboard_stream_matches_full_refresh_after_each_batch(
    spark, warehouse, checkpoint, awkward_dataset
):
    for batch_index, rows in enumerate(
        split_into_thirds(read_dataset(awkward_dataset, "core_lines"))
    ):
        warehouse.core.append(create_core_df(spark, rows))
        compact_by_month(warehouse.core)
        run_until_idle(
            lambda: start_dashboard_stream(warehouse, checkpoint, None),
            replay=batch_index == 1,
        )
        assert_rows(
            warehouse.dashboard.read(),
            collect_rows(dashboard_panels(warehouse.core.read())),
        )


def test_dashboard_stream_includes_external_files(
    spark, warehouse, checkpoint, tiny_dataset, tmp_path
):
    create_core_df(spark, [make_line_item()]).write.parquet(str(tmp_path / "adopted"))
    warehouse.core.adopt(f"{tiny_dataset}/core_lines.parquet").adopt(
        str(tmp_path / "adopted")
    )
    run_until_idle(lambda: start_dashboard_stream(warehouse, checkpoint, None))
    assert_rows(
        warehouse.dashboard.read(),
        collect_rows(dashboard_panels(warehouse.core.read())),
    )


def test_dashboard_stream_applies_upserts_without_reading_old_versions(
    spark, warehouse, checkpoint
):
    core = warehouse.core
    core.append(
        create_core_df(
            spark,
            [
                make_line_item(),
                make_line_item(invoice="1002", invoicedate=parse_utc("2024-02-27")),
            ],
        )
    )
    run_until_idle(lambda: start_dashboard_stream(warehouse, checkpoint, None))
    compact_by_month(core)
    upsert_corrections(
        core,
        create_staging_df(
            spark, [make_line_item(invoice="1002", quantity=9, country="Peru")]
        ),
    )
    with mock.patch.object(core, "read_as", wraps=core.read_as) as read_spy:
        run_until_idle(lambda: start_dashboard_stream(warehouse, checkpoint, None))
    parts_read = [part for call in read_spy.call_args_list for part in call.args[1]]
    assert parts_read == core.snapshot().changes
    assert_rows(warehouse.dashboard.read(), collect_rows(dashboard_panels(core.read())))
