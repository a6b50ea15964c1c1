"""Tests for table storage, scratch space and table maintenance jobs."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, nullif, raise_error, when
from pyspark.sql.types import StructType

from tests.comparing import assert_rows
from tests.samples import parse_utc, create_core_df, make_line_item, create_staging_df
from tests.shuffling import count_shuffled_rows
from tillhouse.operators.dedup import with_line_key
from tillhouse.operators.joins import BROADCAST_LIMIT_KEY, prefilter_by_keys
from tillhouse.plans.compaction import compact_by_month, read_with_month_partition
from tillhouse.plans.corrections import upsert_corrections
from tillhouse.plans.promotion import insert_if_absent
from tillhouse.plans.publishing import refresh_dashboard
from tillhouse.plans.rollups import DailyRollup
from tillhouse.schema import CORE_SCHEMA
from tillhouse.session import settings
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import create_scratch_folder, scratch_scope
from tillhouse.sources.warehouse import Warehouse


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def add(table, *lines):
    table.append(create_core_df(table.spark, list(lines)))


def test_failed_append_leaves_no_rows_or_drafts(spark, warehouse):
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("full")).alias("invoice")
    )
    with pytest.raises(PySparkException):
        warehouse.core.append(failing_df)
    assert warehouse.core.read().isEmpty()
    assert not list(to_local_path(warehouse.core.location).glob("drafts/*"))


def test_reads_use_snapshot_isolation(warehouse):
    add(warehouse.core, make_line_item())
    snapshot_df = warehouse.core.read()
    snapshot = warehouse.core.snapshot()
    add(warehouse.core, make_line_item(stockcode="B"))
    assert (snapshot_df.count(), warehouse.core.read().count()) == (1, 2)
    assert_rows(warehouse.core.read_added_since(snapshot).select("stockcode"), [["B"]])


def test_cleanup_deletes_only_parts_written_by_same_instance(
    spark, warehouse, tmp_path
):
    create_core_df(spark, [make_line_item()]).write.parquet(str(tmp_path / "adopted"))
    add(warehouse.core, make_line_item(stockcode="B"))
    (other_writer_part,) = warehouse.core.snapshot().parts
    core = Warehouse(spark, warehouse.location).core.adopt(str(tmp_path / "adopted"))
    add(core, make_line_item(stockcode="C"))
    paths = [to_local_path(core.path_of(part)) for part in core.snapshot().parts]

    core.drop(core.snapshot().parts)
    core.sweep()
    assert [path.exists() for path in paths] == [True, True, False]
    assert core.retired_paths() == [core.path_of(other_writer_part)]


def test_retired_paths_include_only_stale_drafts(spark, warehouse):
    warehouse.core.draft(create_core_df(spark, [make_line_item()]))
    stale_path = warehouse.core.path_of("drafts/20200101-abc")
    to_local_path(stale_path).mkdir()
    assert warehouse.core.retired_paths() == [stale_path]


def test_scratch_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    outer_dir = to_local_path(create_scratch_folder(spark))
    with scratch_scope(spark):
        scoped_dir = to_local_path(create_scratch_folder(spark))
        assert scoped_dir.is_dir()
    assert (outer_dir.exists(), scoped_dir.exists()) == (True, False)
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert outer_dir.parent == to_local_path(root)


def test_scratch_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)


def test_upserts_keep_latest_row_per_key_and_compact_parts(spark, tmp_path):
    schema = StructType().add("key", "long").add("value", "integer")
    totals = KeyedTable(spark, str(tmp_path), schema, ["key"])
    expected = {}
    for step in range(18):
        batch_df = spark.range(step // 2, step // 2 + 2, numPartitions=1)
        totals.upsert(
            batch_df.select(nullif("id", lit(1)).alias("key"), lit(step).alias("value"))
        )
        expected |= {
            None if key == 1 else key: step for key in (step // 2, step // 2 + 1)
        }
    assert_rows(totals.read().drop("revision"), expected.items())
    assert len(totals.table.snapshot().parts) == 3


@pytest.mark.parametrize("loaded, attempts", [("C", 1), ("B", 2)])
def test_upsert_retries_only_on_key_conflict_with_concurrent_load(
    spark, warehouse, loaded, attempts
):
    add(warehouse.core, make_line_item())
    other_writer = Warehouse(spark, warehouse.location).core
    original_draft = warehouse.core.draft

    def draft_with_concurrent_load(*args):
        insert_if_absent(
            other_writer, create_staging_df(spark, [make_line_item(stockcode=loaded)])
        )
        return original_draft(*args)

    corrections_df = create_staging_df(
        spark, [make_line_item(quantity=5), make_line_item(stockcode="B", quantity=5)]
    )
    with mock.patch.object(
        warehouse.core, "draft", side_effect=draft_with_concurrent_load
    ) as mock_draft:
        merged_df = upsert_corrections(warehouse.core, corrections_df)
    assert mock_draft.call_count == attempts
    assert_rows(
        merged_df.select("stockcode", "quantity"),
        ({loaded: 1} | {"A": 5, "B": 5}).items(),
    )


def test_rollup_tracks_appends_compaction_and_upserts(spark, warehouse, tmp_path):
    core, sale_date = warehouse.core, date(2024, 3, 1)

    def refresh_rollup():
        rollup = DailyRollup(spark, str(tmp_path / "rollup"), "category")
        rollup.refresh(core)
        return rollup.read_with_changes().select(
            "day", "category", "lines", "lines_added", "revised"
        )

    add(
        core,
        make_line_item(),
        make_line_item(stockcode="B", invoicedate=None, category=None),
    )
    assert_rows(
        refresh_rollup(),
        [(sale_date, "kitchen", 1, 1, False), (None, None, 1, 1, False)],
    )
    add(core, make_line_item(stockcode="C"))
    assert_rows(
        refresh_rollup(),
        [(sale_date, "kitchen", 2, 1, True), (None, None, 1, 0, False)],
    )

    unchanged_rows = [(sale_date, "kitchen", 2, 0, False), (None, None, 1, 0, False)]
    assert_rows(refresh_rollup(), unchanged_rows)
    compact_by_month(core)
    assert_rows(refresh_rollup(), unchanged_rows)
    upsert_corrections(core, create_staging_df(spark, [make_line_item(stockcode="B")]))
    assert_rows(refresh_rollup(), [(sale_date, "kitchen", 3, 1, True)])


def test_dashboard_refresh_is_atomic(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh_dashboard(spark, str(tmp_path / "nowhere"))
    assert_rows(
        refresh_dashboard(spark, warehouse.location),
        [("kpi", 1, None, 0, 0, None, 0, None)],
    )

    add(warehouse.core, make_line_item())
    refresh_dashboard(spark, warehouse.location)
    published_snapshot = warehouse.dashboard.snapshot()
    assert (len(published_snapshot.parts), warehouse.dashboard.read().count()) == (5, 5)

    warehouse.core.adopt(str(tmp_path / "lost"))
    with pytest.raises(PySparkException):
        refresh_dashboard(spark, warehouse.location)
    assert warehouse.dashboard.snapshot() == published_snapshot


def test_upsert_rewrites_one_file_and_preserves_month_partition(spark, warehouse):
    core = warehouse.core
    add(core, *(make_line_item(stockcode=code) for code in "ABC"))
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        compact_by_month(core)
    for code in "AB":
        files_before = set(core.read().inputFiles())
        upsert_corrections(
            core, create_staging_df(spark, [make_line_item(stockcode=code, quantity=5)])
        )
        assert len(files_before ^ set(core.read().inputFiles())) == 2
    assert sum(path.endswith(".parquet") for path in core.retired_paths()) == 2
    core.sweep()
    assert compact_by_month(core) == 0
    assert_rows(
        read_with_month_partition(core).select("stockcode", "quantity", "month_folder"),
        [("A", 5, "2024-03"), ("B", 5, "2024-03"), ("C", 1, "2024-03")],
    )


def test_compaction_adds_no_rows_to_change_feed(warehouse):
    core = warehouse.core
    add(core, make_line_item())
    start_version = core.snapshot().version
    add(core, make_line_item(stockcode="B"))
    compact_by_month(core)
    assert_rows(
        core.read_changes(start_version, core.snapshot()).select("stockcode", "sign"),
        [("B", 1)],
    )


def test_small_batch_prunes_scan_of_existing_keys(spark, warehouse, as_if_huge):
    keys_df = spark.range(100_000, 180_000, numPartitions=8).select(
        concat("id", lit("_A"))
    )
    warehouse.core.append(keys_df.toDF("line_item_id"))
    resent_line = make_line_item(invoice="179999", invoicedate=parse_utc("1999-01-01"))
    batch_df = create_staging_df(
        spark,
        [
            resent_line,
            make_line_item(invoice="100001"),
            make_line_item(invoice="180000"),
        ],
    )

    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        existing_df = prefilter_by_keys(
            warehouse.core.read(), with_line_key(batch_df), "line_item_id"
        )
        existing_df.collect()
    scan = existing_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 20_000
    assert insert_if_absent(warehouse.core, batch_df).row_count == 1


def test_overlapping_config_overrides_are_restored(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    first = settings(spark, {config_key: 1})
    second = settings(spark, {config_key: 2})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "2"
    assert spark.conf.get(config_key, None) is None


def test_large_upsert_avoids_full_table_shuffle(spark, warehouse):
    warehouse.core.append(
        create_core_df(spark, [make_line_item(invoice=str(n)) for n in range(5_000)])
    )
    staging_df = create_staging_df(
        spark, [make_line_item(invoice=str(n), quantity=2) for n in range(4_900, 5_100)]
    )
    outcomes = (
        [(1, "unchanged")] * 4_900 + [(2, "updated")] * 100 + [(2, "inserted")] * 100
    )
    with settings(
        spark, {BROADCAST_LIMIT_KEY: 4_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        merged_df = upsert_corrections(warehouse.core, staging_df).select(
            "invoice", "quantity", "outcome"
        )
        assert 0 < count_shuffled_rows(merged_df) < 1_000
        assert_rows(
            merged_df, [(str(n), *outcome) for n, outcome in enumerate(outcomes)]
        )
