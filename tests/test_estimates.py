"""Tests that compare sketch-based estimates and samples with exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_records, collect_rows, run_sql
from tests.samples import read_dataset
from tillhouse.queries import estimates as queries
from tillhouse.queries.sql_terms import MONTH
from tillhouse.reports import estimates
from tillhouse.sources.datasets import core_lines


def test_distinct_counts_are_within_five_percent(spark, dataset):
    exact = run_sql(
        dataset,
        f"""
        SELECT month, country, count(*), count(DISTINCT invoice),
               count(DISTINCT nullif(customer_id, 'Unknown'))
        FROM (SELECT *, {MONTH} AS month FROM core_lines)
        WHERE month IS NOT NULL AND country IS NOT NULL
        GROUP BY CUBE (month, country) HAVING count(*) > 0
        """,
    ).fetchall()
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_orders_and_customers(spark, dataset))
    }
    assert len(estimated) == len(exact)
    for month, country, line_count, *distinct_counts in exact:
        assert estimated[month, country][0] == line_count
        assert estimated[month, country][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_merged_sketches_do_not_double_count_orders(spark, tiny_dataset):
    sketches_df = estimates.build_distinct_sketches(core_lines(spark, tiny_dataset))
    single, merged = (
        estimates.distinct_estimates(df)
        .filter("month IS NULL AND country IS NULL")
        .first()
        for df in (sketches_df, sketches_df.union(sketches_df))
    )
    assert (merged.lines, merged.orders) == (2 * single.lines, single.orders)


def test_quantiles_are_observed_values_within_rank_error(spark, dataset):
    order_totals = Counter()
    for row in read_dataset(dataset, "core_lines"):
        has_valid_keys = row["country"] is not None and row["invoice"] not in (
            None,
            "Unknown",
        )
        if has_valid_keys and row["quantity"] > 0 and row["price"] > 0:
            order_totals[row["country"], row["invoice"]] += (
                row["quantity"] * row["price"]
            )
    values_by_country = defaultdict(list)
    for (country, _), value in sorted(order_totals.items(), key=lambda order: order[1]):
        values_by_country[country].append(value)
        values_by_country[None].append(value)

    actual = collect_rows(queries.approx_order_value_quantiles(spark, dataset))
    assert {row[0]: row[1] for row in actual} == {
        key: len(group) for key, group in values_by_country.items()
    }
    for country, n, *quantiles in actual:
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((fraction - 0.001) * n)
            max_rank = math.ceil((fraction + 0.001) * n)
            assert value in values_by_country[country][max(min_rank, 1) - 1 : max_rank]


def assert_best_sellers_within_tolerance(rows, exact_counts):
    n = exact_counts.total()
    estimated = {description: count for description, count, _ in rows}
    assert len(estimated) == len(rows) and all(total == n for *_, total in rows)
    assert {name for name, count in exact_counts.items() if count >= 0.001 * n} <= set(
        estimated
    )
    for name, count in estimated.items():
        assert (
            exact_counts[name] >= 0.0005 * n
            and abs(count - exact_counts[name]) <= 0.0005 * n
        )


def test_best_sellers_are_within_error_bounds(spark, dataset):
    descriptions = [
        row["description"]
        for row in read_dataset(dataset, "core_lines")
        if row["quantity"] > 0
    ]
    exact_counts = Counter(name for name in descriptions if name is not None)
    assert_best_sellers_within_tolerance(
        collect_rows(queries.approx_best_sellers(spark, dataset)), exact_counts
    )


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    description_expr = (
        "string(if(id % 4 = 0, -floor(sqrt(id % 40000)), id)) AS description"
    )
    lines_df = spark.range(600_000, numPartitions=3).selectExpr(
        description_expr, "1 AS quantity"
    )
    exact_counts = Counter(dict(collect_rows(lines_df.groupBy("description").count())))
    actual = collect_rows(estimates.best_sellers(lines_df))
    assert len(actual) > 100
    assert_best_sellers_within_tolerance(actual, exact_counts)


def test_sampling_keeps_complete_invoices_and_is_deterministic(spark, dataset):
    rows = read_dataset(dataset, "core_lines")
    sample_df = queries.sample_invoices(spark, dataset)
    sampled_ids = {row.invoice for row in sample_df.select("invoice").collect()}
    expected_size = 0.05 * len({row["invoice"] for row in rows} - {None})
    assert None not in sampled_ids and abs(
        len(sampled_ids) - expected_size
    ) <= 1 + 5 * math.sqrt(expected_size)
    assert_records(sample_df, [row for row in rows if row["invoice"] in sampled_ids])

    filtered_df = core_lines(spark, dataset).filter(col("quantity") > 1).repartition(5)
    expected_rows = [
        row for row in rows if row["invoice"] in sampled_ids and row["quantity"] > 1
    ]
    assert_records(estimates.sample_invoices(filtered_df), expected_rows)
