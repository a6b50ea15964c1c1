"""Tests for physical plan properties that affect performance on large tables but not results."""

import re

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows
from tillhouse.operators import spreading
from tillhouse.operators.cleaning import clean_lines
from tillhouse.operators.joins import (
    BROADCAST_LIMIT_KEY,
    filter_by_keys,
    prefilter_by_keys,
)
from tillhouse.operators.ordering import add_running_aggregates
from tillhouse.plans.promotion import find_new_lines
from tillhouse.queries import cleaning, customers, dashboard, estimates, warehouse
from tillhouse.session import settings
from tillhouse.sources.csv_records import parse_record_fields, split_into_records
from tillhouse.sources.datasets import core_lines, drop_files, staging_lines


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize(
    "query, columns",
    [
        (dashboard.total_revenue, {"quantity", "price"}),
        (dashboard.top_products, {"description", "quantity"}),
        (dashboard.top_categories, {"category", "quantity", "price"}),
        (
            dashboard.daily_revenue_profit,
            {"invoicedate", "quantity", "price", "profit"},
        ),
        (dashboard.kpi_summary, {"invoice", "quantity", "price", "margin", "profit"}),
    ],
)
def test_reports_use_single_scan_with_column_pruning(
    spark, tiny_dataset, explain, query, columns
):
    assert get_scanned_columns(explain(query(spark, tiny_dataset), "formatted")) == [
        columns
    ]


@pytest.mark.parametrize(
    "query, expected",
    [
        (cleaning.clean_raw_lines, 0),
        (estimates.sample_invoices, 0),
        (dashboard.top_products, 1),
        (warehouse.dedup_first_wins, 1),
        (customers.invoice_totals, 1),
    ],
)
def test_number_of_shuffles(spark, tiny_dataset, explain, query, expected):
    assert count_shuffles(explain(query(spark, tiny_dataset))) == expected


def test_cube_partially_aggregates_grouping_sets_before_shuffle(
    spark, tiny_dataset, explain
):
    stages = explain(dashboard.kpi_cube(spark, tiny_dataset)).split("Exchange ")
    (generate_stage,) = [
        stage for stage in stages if re.search(r"Generate .*invoice#", stage)
    ]
    assert "partial_count" in generate_stage


def test_filters_and_limits_are_pushed_down(spark, tiny_dataset, explain):
    categories_plan = explain(
        dashboard.top_categories(spark, tiny_dataset), "formatted"
    )
    assert "Not(EqualTo(category,unclassified))" in categories_plan
    assert "TakeOrderedAndProject" in categories_plan
    rankings_plan = explain(
        dashboard.top_products_by_country_month(spark, tiny_dataset)
    )
    assert re.search("WindowGroupLimit .* Partial", rankings_plan)


def test_parsing_avoids_shuffles_and_stays_under_jit_method_size_limit(
    spark, tiny_dataset, explain
):
    cleaned_df = clean_lines(
        parse_record_fields(split_into_records(drop_files(spark, tiny_dataset)))
    )
    assert count_shuffles(explain(cleaned_df)) == 0
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", explain(cleaned_df, "codegen")),
            )
        )
        < 8000
    )


def test_insert_scans_only_key_column_of_core_table(spark, tiny_dataset, explain):
    new_lines_df = find_new_lines(
        staging_lines(spark, tiny_dataset), core_lines(spark, tiny_dataset)
    )
    scans = get_scanned_columns(explain(new_lines_df, "formatted"))
    assert [scan for scan in scans if "line_item_id" in scan] == [{"line_item_id"}]


def test_running_aggregates_shuffle_materialized_rows_once(spark, explain):
    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    plan = explain(
        add_running_aggregates(df, ["key"], ["id"], sum_before={"before": col("id")})
    )
    assert count_shuffles(plan.partition("BroadcastExchange")[0]) == 1


def test_repartitions_only_inputs_too_small_to_split(
    spark, tiny_dataset, explain, monkeypatch
):
    lines_df = core_lines(spark, tiny_dataset)
    assert (
        spreading.spread(lines_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(spreading, "_SMALLEST_SPLIT_BYTES", 1)
    assert count_shuffles(explain(spreading.spread(lines_df))) == 0


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    existing_df = spark.range(200_000).selectExpr("string(id) AS key")
    batch_df = spark.range(0, 200_000, 40).selectExpr("string(id) AS key")
    with settings(spark, {BROADCAST_LIMIT_KEY: 32_000}):
        assert (
            5000
            < prefilter_by_keys(existing_df, batch_df, "key").count()
            < 5000 + 0.02 * 200_000
        )
        assert_rows(filter_by_keys(existing_df, batch_df, "key"), batch_df.collect())


def test_cube_partition_count_scales_with_row_count(
    spark, tiny_dataset, explain, monkeypatch
):
    monkeypatch.setattr("tillhouse.reports.dashboard._CUBE_LINES_PER_TASK", 1)
    num_partitions = core_lines(spark, tiny_dataset).count()
    plan = explain(dashboard.kpi_cube(spark, tiny_dataset))
    assert re.search(
        rf"hashpartitioning\(invoice#\d+, {num_partitions}\), REPARTITION_BY_NUM", plan
    )
