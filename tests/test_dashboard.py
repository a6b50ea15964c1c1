"""Tests for dashboard logic, using inputs small enough to verify by hand."""

import unicodedata
from collections import Counter, defaultdict

from tests.comparing import assert_rows, collect_rows
from tests.samples import parse_utc, create_core_df, make_line_item, read_dataset
from tillhouse.queries.reconciliation import spelling_variants
from tillhouse.reports import dashboard
from tillhouse.schema import KEY_COLUMN
from tillhouse.sources.datasets import core_lines


def create_line_items_df(spark, *row_overrides):
    return create_core_df(
        spark,
        [
            make_line_item(stockcode=str(n), **fields)
            for n, fields in enumerate(row_overrides)
        ],
    )


def test_top_products_breaks_ties_in_code_point_order(spark):
    names = ["A", "A ", "B", "Unknown", "Z", "a", "é", "z", "é", "～", "🎁", None]
    lines_df = create_line_items_df(
        spark, *({"description": name} for name in reversed(names))
    )
    expected = [(position, name, 1) for position, name in enumerate(names[:10], 1)]
    assert collect_rows(dashboard.top_products(lines_df)) == expected


def test_top_categories_excludes_null_and_exact_unclassified_label(spark):
    labels = ["unclassified", None, "Unclassified", "unclassified "]
    ranking_df = dashboard.top_categories(
        create_line_items_df(spark, *({"category": name} for name in labels))
    )
    assert [row.category for row in ranking_df.collect()] == labels[2:]


def test_latest_first_sorts_null_dates_first(spark):
    timestamps = [
        parse_utc("2024-01-01"),
        parse_utc("2024-02-01"),
        None,
        parse_utc("2024-02-01"),
    ]
    ranked_df = dashboard.latest_first(
        create_line_items_df(spark, *({"invoicedate": ts} for ts in timestamps))
    )
    assert_rows(ranked_df.select("position", "stockcode"), enumerate("2130", 1))


def test_format_measures_rounds_half_to_even_without_negative_zero(spark):
    lines_df = create_line_items_df(
        spark,
        {
            "country": "loss",
            "price": "-1234.50",
            "profit": "-1234.50",
            "margin": "12.3456",
        },
        {"country": "gain", "price": "1234567", "profit": "1235.50", "margin": "0.25"},
        {"country": "zero", "price": "0", "profit": "-0.50", "margin": "-0.0001"},
        {"country": "zero", "price": "0", "profit": "0", "margin": "0"},
    )
    assert_rows(
        dashboard.format_measures(lines_df),
        [
            ("loss", "$-1,234.50", "$-1,234.50", "$-1,234", "1", "1234.56%"),
            ("gain", "$1,234,567.00", "$1,235.50", "$1,236", "1", "25.00%"),
            ("zero", "$0.00", "$-0.50", "$0", "1", "0.00%"),
            (None, "$1,233,332.50", "$0.50", "$0", "1", "314.89%"),
        ],
    )


def test_panels_are_independent_of_partitioning_and_revenue_reconciles(
    spark, awkward_dataset
):
    lines_df = core_lines(spark, awkward_dataset)
    panels_df = dashboard.dashboard_panels(lines_df.repartition(16))
    assert_rows(
        panels_df, collect_rows(dashboard.dashboard_panels(lines_df.coalesce(1)))
    )

    revenue = dict(collect_rows(panels_df.groupBy("panel").sum("revenue")))
    undated_revenue = (
        dashboard.kpi_summary(lines_df.filter("invoicedate IS NULL"))
        .first()
        .total_revenue
    )
    assert undated_revenue and revenue["daily"] + undated_revenue == revenue["kpi"]


def test_pagination_returns_all_rows_in_order(spark):
    timestamps = [None, parse_utc("2024-01-01"), parse_utc("2024-02-01")] * 3
    lines_df = create_line_items_df(spark, *({"invoicedate": ts} for ts in timestamps))
    fetched = []
    while page := collect_rows(
        dashboard.explorer_page(lines_df, 2, fetched[-1] if fetched else None).select(
            "invoicedate", KEY_COLUMN
        )
    ):
        fetched += page
    expected_df = dashboard.latest_first(lines_df).orderBy("position")
    assert fetched == collect_rows(expected_df.select("invoicedate", KEY_COLUMN))


def test_spelling_variants_match_python_reference(spark, dataset):
    variant_counts = defaultdict(Counter)
    for row in read_dataset(dataset, "core_lines"):
        for column in (
            "description",
            "country",
            "category",
            "stockcode",
            "customer_id",
        ):
            if row[column] not in (None, "Unknown"):
                normalized = unicodedata.normalize(
                    "NFC", " ".join(row[column].lower().split())
                )
                normalized = (
                    normalized.removesuffix(".0")
                    if column == "customer_id"
                    else normalized
                )
                variant_counts[column, normalized][row[column]] += 1
    expected = []
    for (column, _), counts in variant_counts.items():
        canonical, *variants = sorted(counts, key=lambda value: (-counts[value], value))
        expected += [(column, value, counts[value], canonical) for value in variants]
    assert_rows(spelling_variants(spark, dataset), expected)
