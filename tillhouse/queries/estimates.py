"""Sketch, sampling and ML queries, tested against error bounds rather than reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    categories,
    forecast,
    margins,
    recommendations,
    repeat_purchase,
    segments,
    unusual_invoices,
)
from tillhouse.plans.publishing import publish_table
from tillhouse.reports import estimates
from tillhouse.sources.datasets import core_lines
from tillhouse.sources.scratch import create_scratch_folder


def approx_orders_and_customers(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate distinct orders and customers by month and country by merging stored sketches."""
    sketches_df = estimates.build_distinct_sketches(core_lines(spark, dataset))
    return estimates.distinct_estimates(
        publish_table(sketches_df, f"{create_scratch_folder(spark)}/sketches")
    )


def approx_order_value_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per country."""
    return estimates.order_value_quantiles(core_lines(spark, dataset))


def approx_best_sellers(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate which products appear on at least 0.1% of sales lines (heavy hitters)."""
    return estimates.best_sellers(core_lines(spark, dataset))


def sample_invoices(spark: SparkSession, dataset: str) -> DataFrame:
    """Return a deterministic 5% sample of complete invoices."""
    return estimates.sample_invoices(core_lines(spark, dataset))


def classify_categories(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict a category for every product name using a model trained on labeled products."""
    return categories.classify_categories(core_lines(spark, dataset))


def impute_margins(spark: SparkSession, dataset: str) -> DataFrame:
    """Impute margins that are stored as zero."""
    return margins.impute_margins(core_lines(spark, dataset))


def forecast_category_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Forecast each category's daily revenue four weeks ahead, with a backtest."""
    return forecast.forecast_category_revenue(core_lines(spark, dataset))


def customer_segments(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster customers into five segments by purchasing behavior."""
    return segments.customer_segments(core_lines(spark, dataset))


def recommend_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Recommend ten new products per customer, evaluated against the last 90 days."""
    return recommendations.recommend_products(core_lines(spark, dataset))


def predict_repeat_purchase(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within 90 days."""
    return repeat_purchase.predict_repeat_purchase(core_lines(spark, dataset))


def score_unusual_invoices(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank all invoices for review, most anomalous first."""
    return unusual_invoices.score_unusual_invoices(core_lines(spark, dataset))
