"""Order and customer analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.sql_terms import DAY, MONTH, PURCHASES, REVENUE
from tillhouse.reports import customers
from tillhouse.sources.datasets import core_lines

INVOICE_TOTALS_SQL = f"""
SELECT invoice, min(invoicedate) AS invoiced_at,
       if(count(DISTINCT buyer) = 1, min(buyer), NULL) AS customer_id,
       if(count(DISTINCT place) = 1, min(place), NULL) AS country,
       count(*) AS lines, sum(quantity) AS units, sum({REVENUE}) AS revenue, sum(profit) AS profit,
       count(DISTINCT buyer) > 1 OR count(DISTINCT place) > 1 AS conflicting
FROM (
    SELECT *, nullif(customer_id, 'Unknown') AS buyer, nullif(country, 'Unknown') AS place
    FROM core_lines WHERE invoice IS NOT NULL
)
GROUP BY invoice
"""


def invoice_totals(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate line items to one row per invoice."""
    return customers.invoice_totals(core_lines(spark, dataset))


CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH orders AS (
    SELECT customer_id, invoice, min(invoicedate) AS ordered_at, min({DAY}) AS day,
           sum({REVENUE}) AS revenue
    FROM core_lines
    WHERE invoicedate IS NOT NULL AND customer_id <> 'Unknown' AND invoice <> 'Unknown'
    GROUP BY ALL
)
SELECT customer_id, invoice, ordered_at, row_number() OVER history AS order_number,
       day - lag(day) OVER history AS days_since_previous, revenue,
       sum(revenue) OVER history AS revenue_to_date
FROM orders WINDOW history AS (PARTITION BY customer_id ORDER BY ordered_at, invoice)
"""


def customer_order_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each customer's orders, numbered chronologically."""
    return customers.customer_order_history(core_lines(spark, dataset))


MATCH_RETURNS_SQL = f"""
WITH lines AS (SELECT *, {DAY} AS day FROM core_lines)
SELECT r.line_item_id AS return_id, s.line_item_id AS sale_id, r.day - s.day AS days_since_sale,
       r.price - s.price AS price_difference
FROM lines r LEFT JOIN lines s
    ON s.customer_id = r.customer_id AND s.stockcode = r.stockcode
    AND s.customer_id <> 'Unknown' AND s.stockcode <> 'Unknown'
    AND s.quantity > 0 AND s.invoicedate <= r.invoicedate
WHERE r.quantity < 0
QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY s.invoicedate DESC, sale_id DESC) = 1
"""


def match_returns(spark: SparkSession, dataset: str) -> DataFrame:
    """Match each returned line item to its most likely original purchase."""
    return customers.match_returns(core_lines(spark, dataset))


CUSTOMER_RFM_SQL = f"""
WITH customers AS (
    SELECT customer_id, max(max({DAY})) OVER () - max({DAY}) AS recency_days,
           count(DISTINCT invoice) AS orders, sum({REVENUE}) AS spend
    FROM {PURCHASES} GROUP BY customer_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS m_score
FROM customers
"""


def customer_rfm(spark: SparkSession, dataset: str) -> DataFrame:
    """Score customers on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(core_lines(spark, dataset))


COHORT_RETENTION_SQL = f"""
WITH bought AS (
    SELECT customer_id, {MONTH} AS month, {REVENUE} AS revenue,
           min({MONTH}) OVER (PARTITION BY customer_id) AS cohort_month
    FROM {PURCHASES}
), calendar AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size, CAST(unnest(
        generate_series(cohort_month, (SELECT max(month) FROM bought), INTERVAL 1 MONTH)
    ) AS DATE) AS month
    FROM bought GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, coalesce(sum(revenue), 0) AS revenue,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM calendar LEFT JOIN bought USING (cohort_month, month) GROUP BY cohort_month, month, cohort_size
"""


def cohort_retention(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    return customers.cohort_retention(core_lines(spark, dataset))
