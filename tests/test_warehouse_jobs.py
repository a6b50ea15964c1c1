"""Tests for file reprocessing and rollback, SQL table publishing and the star schema."""

import pytest

from tests.comparing import assert_records, assert_rows, collect_rows
from tests.samples import (
    parse_utc,
    create_core_df,
    drop,
    make_csv,
    make_line_item,
    read_dataset,
)
from tests.shuffling import count_shuffled_rows
from tillhouse.operators.joins import BROADCAST_LIMIT_KEY
from tillhouse.plans.compaction import compact_by_month
from tillhouse.plans.load import run_load, stage_files
from tillhouse.plans.publishing import load_and_publish
from tillhouse.plans.recall import recall_files
from tillhouse.plans.rescue import reprocess_rejected_files
from tillhouse.plans.star_schema import ReferentialIntegrityError, StarSchema
from tillhouse.schema import CORE_SCHEMA
from tillhouse.session import settings
from tillhouse.sources.warehouse import Warehouse


def test_sql_tables_stay_in_sync_with_warehouse(spark, warehouse, folder, tmp_path):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}/catalog'")
    assert len(warehouse.publish_sql_tables("shop")) == 8
    assert (
        spark.table("shop.core").schema == CORE_SCHEMA
        and spark.table("shop.kpi").isEmpty()
    )

    drop(folder, "a.csv", make_csv("1_A", "2_A"))
    stage_files(spark, str(folder), warehouse.location)
    assert spark.table("shop.staging").count() == 2
    load_and_publish(spark, str(folder), warehouse.location)
    compact_by_month(Warehouse(spark, warehouse.location).core)
    for name in ("core", "staging", "audit"):
        assert_rows(
            spark.table(f"shop.{name}"), collect_rows(getattr(warehouse, name).read())
        )
    assert_rows(
        spark.newSession().sql("SELECT revenue, orders FROM shop.kpi"), [(5, 2)]
    )
    with pytest.raises(ValueError, match="plain database name"):
        warehouse.publish_sql_tables("shop; --")


def test_incremental_star_schema_load_preserves_surrogate_keys(
    spark, tmp_path, awkward_dataset
):
    lines = read_dataset(awkward_dataset, "core_lines")
    star = StarSchema(spark, str(tmp_path))
    assert star.extend(create_core_df(spark, lines[:300])) == 300
    initial_rows = set(collect_rows(star.read()))
    assert [star.extend(create_core_df(spark, lines)) for _ in range(2)] == [
        len(lines) - 300,
        0,
    ]
    joined_df = star.read()
    assert initial_rows < set(collect_rows(joined_df))

    date_keys = [
        int(f"{row['invoicedate']:%Y%m%d}") if row["invoicedate"] else 0
        for row in lines
    ]
    expected = [row | {"date_key": date_key} for row, date_key in zip(lines, date_keys)]
    assert_records(joined_df.drop("product_key", "customer_key"), expected)
    for key in ("product_key", "customer_key"):
        members = collect_rows(star.dimensions[key].read())
        assert sorted(member[0] for member in members) == list(
            range(1, len(members) + 1)
        )
        assert len({member[1:] for member in members}) == len(members)

    star.validate()
    star.dimensions["date_key"].append(star.dimensions["date_key"].read().limit(1))
    with pytest.raises(ReferentialIntegrityError, match="date_key"):
        star.validate()


def test_fact_rows_with_hot_product_keys_are_not_shuffled(spark, tmp_path):
    lines = [
        make_line_item(invoice=str(n), stockcode=f"P{n if n < 200 else n % 5}")
        for n in range(3_000)
    ]
    star = StarSchema(spark, str(tmp_path))
    core_df = create_core_df(spark, lines)
    with settings(
        spark, {BROADCAST_LIMIT_KEY: 4_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        star.extend(core_df)
        joined_df = star.read()
        assert 0 < count_shuffled_rows(joined_df) < 500
        assert_rows(joined_df.select(core_df.columns), collect_rows(core_df))
