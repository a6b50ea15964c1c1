"""Time series queries for sales trends."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.dashboard import DAILY_REVENUE_PROFIT_SQL
from tillhouse.queries.sql_terms import DAY, MONTH, REVENUE
from tillhouse.reports import trends
from tillhouse.sources.datasets import core_lines

ROLLING_DAILY_KPIS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT customer_id, {DAY} AS visited FROM core_lines WHERE customer_id <> 'Unknown'
)
SELECT day, total_revenue AS revenue,
       sum(total_revenue) OVER (ORDER BY day ROWS 6 PRECEDING) AS revenue_7d,
       sum(total_revenue) OVER (ORDER BY day ROWS 27 PRECEDING) AS revenue_28d,
       sum(total_revenue) OVER (ORDER BY day) AS revenue_to_date,
       (SELECT count(DISTINCT customer_id) FROM visits WHERE visited BETWEEN day - 27 AND day)
           AS customers_28d
FROM ({DAILY_REVENUE_PROFIT_SQL})
"""


def rolling_daily_kpis(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute rolling revenue, cumulative revenue and 28-day active customers for each day."""
    return trends.rolling_daily_kpis(core_lines(spark, dataset))


MONTHLY_CATEGORY_GROWTH_SQL = f"""
WITH totals AS (
    SELECT category, {MONTH} AS month, sum({REVENUE}) AS revenue FROM core_lines
    WHERE invoicedate IS NOT NULL AND category <> 'unclassified' GROUP BY ALL
), calendar AS (
    SELECT category,
           CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM totals GROUP BY category
), dense AS (
    SELECT category, month, coalesce(revenue, 0) AS revenue
    FROM calendar LEFT JOIN totals USING (category, month)
)
SELECT d.*, (d.revenue - m.revenue) / CAST(m.revenue AS DOUBLE) AS month_growth,
       (d.revenue - y.revenue) / CAST(y.revenue AS DOUBLE) AS year_growth
FROM dense d
LEFT JOIN dense m
    ON m.category = d.category AND m.month = d.month - INTERVAL 1 MONTH AND m.revenue > 0
LEFT JOIN dense y
    ON y.category = d.category AND y.month = d.month - INTERVAL 12 MONTH AND y.revenue > 0
"""


def monthly_category_growth(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year growth."""
    return trends.monthly_category_growth(core_lines(spark, dataset))


WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT slot // 24 + 1 AS weekday, slot % 24 AS hour, count(line_item_id) AS lines,
       count(DISTINCT invoice) AS orders, coalesce(sum({REVENUE}), 0) AS revenue
FROM range(168) week (slot)
LEFT JOIN core_lines
    ON slot = (isodow({DAY}) - 1) * 24 + hour(make_timestamp(epoch_us(invoicedate)))
GROUP BY slot
"""


def weekday_hour_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate line count, order count and revenue by weekday and hour."""
    return trends.weekday_hour_profile(core_lines(spark, dataset))


DAILY_REVENUE_ANOMALIES_SQL = f"""
WITH totals AS (
    SELECT country, {DAY} AS day, sum({REVENUE}) AS revenue FROM core_lines
    WHERE invoicedate IS NOT NULL AND country IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT country, CAST(unnest(
        generate_series(min(day), (SELECT max(day) FROM totals), INTERVAL 1 DAY)
    ) AS DATE) AS day
    FROM totals GROUP BY country
), dense AS (
    SELECT country, day, coalesce(revenue, 0) AS revenue
    FROM calendar LEFT JOIN totals USING (country, day)
), compared AS (
    SELECT d.country, d.day, d.revenue, avg(e.revenue) AS baseline, stddev_samp(e.revenue) AS spread
    FROM dense d
    JOIN dense e ON e.country = d.country AND d.day - e.day IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL HAVING count(*) = 8 AND min(e.revenue) < max(e.revenue)
)
SELECT *, (revenue - baseline) / spread AS z_score FROM compared WHERE abs(z_score) > 3
"""


def daily_revenue_anomalies(spark: SparkSession, dataset: str) -> DataFrame:
    """Find days on which a country's revenue is an outlier relative to its recent baseline."""
    return trends.daily_revenue_anomalies(core_lines(spark, dataset))
