"""Tests that models cover the expected rows on any dataset and beat baselines on holdout data."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from tests.comparing import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.samples import parse_utc, create_core_df, make_line_item, read_dataset
from tillhouse.functions.calendar import utc_day
from tillhouse.models.forecast import forecast_category_revenue
from tillhouse.models.holdout import days_before_latest
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchase
from tillhouse.models.segments import customer_segments
from tillhouse.models.unusual_invoices import score_unusual_invoices
from tillhouse.queries import estimates as queries
from tillhouse.queries.sql_terms import DAY, PURCHASES, REVENUE
from tillhouse.sources.datasets import core_lines


def assert_all_finite(df, column):
    assert df.where(
        isnull(column) | col(column).cast("string").rlike("NaN|Infinity")
    ).isEmpty()


def test_classifier_predicts_a_training_label_for_every_description(spark, dataset):
    result_df = queries.classify_categories(spark, dataset)
    expected_sql = """
    SELECT description, first(spelled ORDER BY lines DESC, spelled)
               FILTER (spelled NOT IN ('unknown', 'unclassified')) AS label,
           CASE WHEN label IS NULL THEN 'unlabelled'
                WHEN length(description) % 5 = 0 THEN 'test' ELSE 'train' END AS role
    FROM (SELECT description, lower(trim(category, ' ')) AS spelled, count(*) AS lines
          FROM core_lines WHERE description <> 'Unknown' GROUP BY ALL)
    GROUP BY description
    """
    assert_matches_sql(result_df.drop("predicted"), dataset, expected_sql)
    rows = result_df.collect()
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if row.role == "train"
    }


def test_classifier_meets_holdout_accuracy_threshold(spark, small_dataset):
    holdout_rows = (
        queries.classify_categories(spark, small_dataset)
        .where("role = 'test'")
        .collect()
    )
    assert len(holdout_rows) >= 100
    assert np.mean([row.predicted == row.label for row in holdout_rows]) >= 0.85


def test_every_missing_or_recent_margin_is_estimated(spark, dataset):
    result_df = queries.impute_margins(spark, dataset)
    expected_sql = f"""
    SELECT line_item_id, if(margin = 0, 'missing', 'test') AS role, margin FROM core_lines
    WHERE margin = 0 OR {DAY} > (SELECT max({DAY}) FROM core_lines) - 28
    """
    assert_matches_sql(result_df.drop("estimated_margin"), dataset, expected_sql)
    assert_all_finite(result_df, "estimated_margin")


def test_margin_imputation_beats_median_baseline(spark, small_dataset):
    rows = queries.impute_margins(spark, small_dataset).collect()
    imputed_ids = {row.line_item_id for row in rows}
    core_rows = read_dataset(small_dataset, "core_lines")
    median = np.median(
        [float(r["margin"]) for r in core_rows if r["line_item_id"] not in imputed_ids]
    )
    actual, estimated = np.array(
        [row[2:] for row in rows if row.role == "test"], float
    ).T
    assert len(actual) >= 500
    assert np.abs(actual - estimated).mean() <= 0.3 * np.abs(actual - median).mean()


DAILY_REVENUE_SQL = f"""
SELECT category, {DAY} AS day, sum({REVENUE}) AS revenue FROM core_lines
WHERE category IS NOT NULL AND invoicedate IS NOT NULL GROUP BY ALL
"""


def test_every_category_is_forecast_for_eight_weeks(spark, dataset):
    result_df = queries.forecast_category_revenue(spark, dataset)
    expected_sql = f"""
    WITH days AS ({DAILY_REVENUE_SQL}), calendar AS (
        SELECT category, unnest(range(-27, 29)) AS ahead FROM days GROUP BY category
    )
    SELECT category, day, if(ahead > 0, 'future', 'backtest') AS role,
           if(ahead > 0, NULL, coalesce(revenue, 0)) AS actual
    FROM (SELECT *, (SELECT max(day) FROM days) + CAST(ahead AS INT) AS day FROM calendar)
    LEFT JOIN days USING (category, day)
    """
    assert_matches_sql(result_df.drop("forecast"), dataset, expected_sql)
    assert_all_finite(result_df, "forecast")


def test_backtest_beats_seasonal_naive_baseline(spark, small_dataset):
    revenue = {
        row[:2]: float(row[2])
        for row in run_sql(small_dataset, DAILY_REVENUE_SQL).fetchall()
    }
    result_df = queries.forecast_category_revenue(spark, small_dataset)
    rows = result_df.where("role = 'backtest'").collect()
    start = min(row.day for row in rows)

    def predict_baseline(row):
        return revenue.get(
            (row.category, start + timedelta((row.day - start).days % 7 - 7)), 0
        )

    error = sum(abs(float(row.actual) - row.forecast) for row in rows)
    assert error < 0.9 * sum(
        abs(float(row.actual) - predict_baseline(row)) for row in rows
    )


def test_forecast_ignores_outliers_and_holdout_period(spark):
    def make_sale(day, quantity):
        return make_line_item(
            invoice=f"{day}x{quantity}",
            invoicedate=parse_utc("2024-01-01") + timedelta(day),
            quantity=quantity,
        )

    rows = [make_sale(day, 1 + day % 7 if day < 84 else 50) for day in range(112)] + [
        make_sale(80, 70_000)
    ]
    backtest_df = forecast_category_revenue(create_core_df(spark, rows)).where(
        "role = 'backtest'"
    )
    assert all(
        row.forecast == pytest.approx(2.5 * row.day.isoweekday())
        for row in backtest_df.collect()
    )


def test_every_customer_is_assigned_a_segment(spark, dataset):
    result_df = queries.customer_segments(spark, dataset)
    expected_sql = f"""
    SELECT customer_id, max(max({DAY})) OVER () - max({DAY}) AS recency_days,
           count(DISTINCT {DAY}) AS active_days, sum({REVENUE}) AS spend
    FROM {PURCHASES} WHERE price > 0 GROUP BY customer_id
    """
    assert_matches_sql(
        result_df.where("segment BETWEEN 0 AND 4").drop("segment"),
        dataset,
        expected_sql,
    )


def test_segments_form_compact_clusters(spark, small_dataset):
    matrix = np.array(
        [
            row[1:]
            for row in collect_rows(queries.customer_segments(spark, small_dataset))
        ],
        float,
    )
    features, labels = np.log1p(matrix[:, :3]), matrix[:, 3].astype(int)
    features = (features - features.mean(0)) / features.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_fewer_customers_than_segments(spark):
    rows = [
        make_line_item(),
        make_line_item(invoice="2", customer_id="502", quantity=9),
    ]
    assert_rows(
        customer_segments(create_core_df(spark, rows)).select("customer_id", "segment"),
        [("501", 0), ("502", 1)],
    )


def split_purchase_history(dataset):
    """Split each customer's purchased products into training and holdout (last 90 days) sets."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    sql = f"""SELECT customer_id, stockcode, {DAY} > max({DAY}) OVER () - 90
              FROM {PURCHASES} WHERE stockcode <> 'Unknown'"""
    for customer, product, is_holdout in run_sql(dataset, sql).fetchall():
        (holdout if is_holdout else train)[customer].add(product)
    return train, holdout


def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, dataset):
    train, holdout = split_purchase_history(dataset)
    catalog = set().union(*train.values())
    recommendations = defaultdict(dict)
    for customer, position, product, hit in collect_rows(
        queries.recommend_products(spark, dataset)
    ):
        assert (
            hit == (product in holdout[customer])
            and position not in recommendations[customer]
        )
        recommendations[customer][position] = product
    assert set(recommendations) <= set(train)
    for customer, purchased in train.items():
        expected_count = min(10, len(catalog - purchased))
        assert sorted(recommendations[customer]) == list(range(1, expected_count + 1))
        assert (
            len(set(recommendations[customer].values()) & (catalog - purchased))
            == expected_count
        )


def test_recommendations_beat_popularity_baseline(spark, small_dataset):
    train, holdout = split_purchase_history(small_dataset)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in popular_products if p not in purchased][:10]
            )
        )
        for customer, purchased in train.items()
    )
    assert (
        queries.recommend_products(spark, small_dataset).where("hit").count()
        > 1.1 * baseline_hits
    )


def test_recommender_does_not_truncate_large_invoices(spark):
    large_invoice = [
        make_line_item(invoice="all", stockcode=f"P{n}", customer_id="shop")
        for n in range(9_000)
    ]
    lines_df = create_core_df(
        spark,
        [
            *large_invoice,
            make_line_item(stockcode="P1"),
            make_line_item(stockcode="new"),
        ],
    )
    recommendations = recommend_products(lines_df, holdout_days=0).collect()
    assert [row.stockcode for row in recommendations if row.customer_id == "shop"] == [
        "new"
    ]
    assert len({row.stockcode for row in recommendations} - {"P1", "new"}) == 10


def test_predicts_repeat_purchase_for_every_pre_holdout_customer(spark, dataset):
    result_df = queries.predict_repeat_purchase(spark, dataset).where(
        "probability BETWEEN 0 AND 1"
    )
    expected_sql = f"""
    SELECT customer_id, bool_or(recent) AS bought_again
    FROM (SELECT customer_id, {DAY} > max({DAY}) OVER () - 90 AS recent FROM {PURCHASES})
    GROUP BY customer_id HAVING NOT bool_and(recent)
    """
    assert_matches_sql(result_df.drop("probability"), dataset, expected_sql)


@pytest.mark.parametrize("days, least_area", [(10_000, 0.8), (300, 0.75), (170, 0.62)])
def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(
    spark, small_dataset, days, least_area
):
    lines_df = core_lines(spark, small_dataset)
    predictions = predict_repeat_purchase(
        lines_df.where(days_before_latest(lines_df) < days)
    ).toPandas()
    positive_scores, negative_scores = (
        predictions.probability[predictions.bought_again == label].to_numpy()
        for label in (True, False)
    )
    assert (
        np.sign(positive_scores[:, None] - negative_scores).mean() + 1
    ) / 2 >= least_area
    assert abs(predictions.probability.mean() - predictions.bought_again.mean()) <= 0.05


@pytest.mark.parametrize(
    "model, outcome",
    [(predict_repeat_purchase, "bought_again"), (recommend_products, "hit")],
)
def test_holdout_purchases_do_not_leak_into_training(
    spark, tiny_dataset, model, outcome
):
    lines_df = core_lines(spark, tiny_dataset)
    last_day = lines_df.select(F.max(utc_day())).first()[0]
    is_recent = utc_day() > last_day - timedelta(60)
    modified_df = lines_df.withColumn(
        "customer_id", when(is_recent, "newcomer").otherwise(col("customer_id"))
    )
    has_customer = col("line_item_id").isin(
        lines_df.where("customer_id != 'Unknown'").select("line_item_id")
    )
    assert_rows(
        model(modified_df.where(has_customer)).drop(outcome),
        collect_rows(model(lines_df).drop(outcome)),
    )


def test_every_invoice_is_ranked_once(spark, dataset):
    rows = queries.score_unusual_invoices(spark, dataset).orderBy("position").collect()
    invoices = {row["invoice"] for row in read_dataset(dataset, "core_lines")} - {
        None,
        "Unknown",
    }
    assert sorted(row.invoice for row in rows) == sorted(invoices)
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows), reverse=True
    )


def test_injected_anomalies_rank_in_top_one_percent(spark, small_dataset):
    normal_rows = [make_line_item(invoice=f"plain{n}") for n in range(9)]
    refund = make_line_item(
        invoice="refund", customer_id="x", quantity=-2, price="90", profit="-36"
    )
    anomalous_rows = [
        make_line_item(invoice="quantity", quantity=80_000, profit="40000"),
        make_line_item(invoice="price", price="2500", profit="500"),
        make_line_item(invoice="profit", profit="900000"),
        *(refund | {"stockcode": f"R{n}"} for n in range(30)),
    ]
    lines_df = core_lines(spark, small_dataset).union(
        create_core_df(spark, normal_rows + anomalous_rows)
    )
    scored = {row.invoice: row for row in score_unusual_invoices(lines_df).collect()}
    for name in ("quantity", "price", "profit", "refund"):
        assert scored[name].position <= 0.01 * len(scored) and scored[
            name
        ].reason.startswith(name)
    assert scored["plain0"].position > 0.5 * len(scored)
