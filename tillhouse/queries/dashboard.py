"""Queries for dashboard metrics and their intermediate transformations."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.gaps import fill_missing_days
from tillhouse.plans.publishing import refresh_dashboard
from tillhouse.queries.sql_terms import DAY, MONTH, REVENUE
from tillhouse.reports import dashboard
from tillhouse.sources.datasets import core_lines, staging_lines, create_temp_warehouse

KPI_SUMMARY_SQL = f"""
SELECT coalesce(sum({REVENUE}), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit,
       count(DISTINCT invoice) AS total_orders, avg(margin) AS avg_margin
FROM core_lines
"""


def kpi_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Return total revenue, total profit, order count and average margin."""
    return dashboard.kpi_summary(core_lines(spark, dataset))


TOTAL_REVENUE_SQL = f"SELECT total_revenue FROM ({KPI_SUMMARY_SQL})"


def total_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Return total revenue; column pruning limits the scan to quantity and price."""
    return kpi_summary(spark, dataset).select("total_revenue")


TOTAL_PROFIT_SQL = f"SELECT total_profit FROM ({KPI_SUMMARY_SQL})"


def total_profit(spark: SparkSession, dataset: str) -> DataFrame:
    """Return total profit as reported by the point-of-sale systems."""
    return kpi_summary(spark, dataset).select("total_profit")


TOTAL_ORDERS_SQL = f"SELECT total_orders FROM ({KPI_SUMMARY_SQL})"


def total_orders(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the exact count of distinct invoices, including credit notes."""
    return kpi_summary(spark, dataset).select("total_orders")


AVG_MARGIN_SQL = f"SELECT avg_margin FROM ({KPI_SUMMARY_SQL})"


def avg_margin(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the unweighted mean of line item margins, not profit divided by revenue."""
    return kpi_summary(spark, dataset).select("avg_margin")


_DENSE_DAYS_TEMPLATE = f"""
WITH days AS (
    SELECT {DAY} AS day, sum({REVENUE}) AS revenue, sum(profit) AS profit FROM {{table}} GROUP BY 1
), calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM days
)
SELECT day, coalesce(revenue, 0) AS total_revenue, coalesce(profit, 0) AS total_profit
FROM calendar LEFT JOIN days USING (day)
"""

DAILY_REVENUE_PROFIT_SQL = _DENSE_DAYS_TEMPLATE.format(table="core_lines")


def daily_revenue_profit(spark: SparkSession, dataset: str) -> DataFrame:
    """Return revenue and profit for every calendar day."""
    return dashboard.daily_revenue_profit(core_lines(spark, dataset))


DAILY_GAP_FILL_SQL = _DENSE_DAYS_TEMPLATE.format(table="staging_lines")


def daily_gap_fill(spark: SparkSession, dataset: str) -> DataFrame:
    """Return gap-filled daily staging totals, showing which past days the next load may update."""
    return fill_missing_days(
        dashboard.daily_totals(staging_lines(spark, dataset)), "day"
    )


_TOP_TEN_TEMPLATE = """
SELECT row_number() OVER (ORDER BY sum({amount}) DESC, {label}) AS position,
       {label}, sum({amount}) AS {total}
FROM core_lines WHERE {label} {condition} GROUP BY {label} QUALIFY position <= 10
"""

TOP_PRODUCTS_SQL = _TOP_TEN_TEMPLATE.format(
    label="description",
    amount="quantity",
    total="total_quantity",
    condition="IS NOT NULL",
)


def top_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top ten products by quantity sold."""
    return dashboard.top_products(core_lines(spark, dataset))


TOP_COUNTRIES_SQL = _TOP_TEN_TEMPLATE.format(
    label="country", amount="profit", total="total_profit", condition="IS NOT NULL"
)


def top_countries(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top ten countries by profit."""
    return dashboard.top_countries(core_lines(spark, dataset))


TOP_CATEGORIES_SQL = _TOP_TEN_TEMPLATE.format(
    label="category",
    amount=REVENUE,
    total="total_revenue",
    condition="<> 'unclassified'",
)


def top_categories(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top ten categories by revenue, excluding `unclassified`."""
    return dashboard.top_categories(core_lines(spark, dataset))


DASHBOARD_REFRESH_SQL = f"""
SELECT panel, position, label, revenue, profit, quantity, orders, avg_margin FROM (
    SELECT 'kpi' AS panel, 1 AS position, *
    FROM ({KPI_SUMMARY_SQL}) kpi (revenue, profit, orders, avg_margin)
    UNION ALL BY NAME
    SELECT 'daily' AS panel, row_number() OVER (ORDER BY day) AS position,
           CAST(day AS VARCHAR) AS label, total_revenue AS revenue, total_profit AS profit
    FROM ({DAILY_REVENUE_PROFIT_SQL})
    UNION ALL BY NAME
    SELECT 'products' AS panel, * FROM ({TOP_PRODUCTS_SQL}) best (position, label, quantity)
    UNION ALL BY NAME
    SELECT 'countries' AS panel, * FROM ({TOP_COUNTRIES_SQL}) best (position, label, profit)
    UNION ALL BY NAME
    SELECT 'categories' AS panel, * FROM ({TOP_CATEGORIES_SQL}) best (position, label, revenue)
)
"""


def dashboard_refresh(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish all five panels to a temporary warehouse's report tables and read them back."""
    return refresh_dashboard(spark, create_temp_warehouse(spark, dataset).location)


LINE_REVENUE_SQL = f"SELECT *, {REVENUE} AS total_sale FROM core_lines"


def line_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Return every line item with its revenue."""
    return dashboard.line_revenue(core_lines(spark, dataset))


DROP_NULL_DESCRIPTION_SQL = "SELECT * FROM core_lines WHERE description IS NOT NULL"


def drop_null_description(spark: SparkSession, dataset: str) -> DataFrame:
    """Filter out line items with a null description for the product ranking."""
    return dashboard.drop_null_description(core_lines(spark, dataset))


EXCLUDE_UNCLASSIFIED_SQL = "SELECT * FROM core_lines WHERE category <> 'unclassified'"


def exclude_unclassified(spark: SparkSession, dataset: str) -> DataFrame:
    """Filter out line items with a null or `unclassified` category for the category ranking."""
    return dashboard.exclude_unclassified(core_lines(spark, dataset))


LATEST_FIRST_SQL = f"""
SELECT row_number() OVER (ORDER BY invoicedate DESC NULLS FIRST, line_item_id) AS position, *
FROM ({LINE_REVENUE_SQL})
"""


def latest_first(spark: SparkSession, dataset: str) -> DataFrame:
    """Return all line items, newest first, with row numbers for pagination."""
    return dashboard.latest_first(core_lines(spark, dataset))


EXPLORER_PAGE_SQL = (
    f"SELECT * EXCLUDE (position) FROM ({LATEST_FIRST_SQL}) WHERE position <= 1000"
)


def explorer_page(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the first page of line items without a global sort."""
    return dashboard.explorer_page(core_lines(spark, dataset))


def _divide_half_even_sql(dividend: str, divisor: str) -> str:
    quotient = f"abs({dividend}) // {divisor}"
    twice_remainder = f"2 * (abs({dividend}) % {divisor})"
    rounds_up = f"{twice_remainder} > {divisor} OR ({twice_remainder} = {divisor} AND {quotient} % 2 = 1)"
    return f"sign({dividend}) * ({quotient} + CAST({rounds_up} AS INT))"


FORMAT_MEASURES_SQL = f"""
WITH sums AS (
    SELECT country, CAST(sum({REVENUE}) * 100 AS HUGEINT) AS revenue,
           CAST(sum(profit) * 100 AS HUGEINT) AS profit, count(DISTINCT invoice) AS orders,
           CAST(sum(margin) * 10000 AS HUGEINT) AS margins, count(*) AS lines
    FROM core_lines GROUP BY ROLLUP (country)
    HAVING count(*) > 0 AND (country IS NOT NULL OR grouping(country) = 1)
), rounded AS (
    SELECT *, {_divide_half_even_sql("profit", "100")} AS units, {_divide_half_even_sql("margins", "lines")} AS margin
    FROM sums
)
SELECT country,
    printf('$%s%,d.%02d', if(revenue < 0, '-', ''), abs(revenue) // 100, abs(revenue) % 100)
        AS revenue_label,
    printf('$%s%,d.%02d', if(profit < 0, '-', ''), abs(profit) // 100, abs(profit) % 100)
        AS profit_label,
    printf('$%s%,d', if(units < 0, '-', ''), abs(units)) AS profit_short,
    printf('%,d', orders) AS orders_label,
    printf('%s%d.%02d%%', if(margin < 0, '-', ''), abs(margin) // 100, abs(margin) % 100)
        AS margin_label
FROM rounded
"""


def format_measures(spark: SparkSession, dataset: str) -> DataFrame:
    """Format the KPIs as display labels, overall and per country."""
    return dashboard.format_measures(core_lines(spark, dataset))


KPI_CUBE_SQL = f"""
SELECT grouping(month, country, category) AS rolled_up, month, country, category,
       sum({REVENUE}) AS total_revenue, sum(profit) AS total_profit,
       count(DISTINCT invoice) AS total_orders, avg(margin) AS avg_margin
FROM (SELECT *, {MONTH} AS month FROM core_lines)
GROUP BY CUBE (month, country, category) HAVING count(*) > 0
"""


def kpi_cube(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate the KPIs over a cube of month, country and category."""
    return dashboard.kpi_cube(core_lines(spark, dataset))


TOP_PRODUCTS_BY_COUNTRY_MONTH_SQL = f"""
SELECT country, month,
       row_number() OVER (PARTITION BY country, month ORDER BY sum(quantity) DESC, description)
           AS position,
       description, sum(quantity) AS total_quantity
FROM (SELECT *, {MONTH} AS month FROM core_lines)
WHERE month IS NOT NULL AND country IS NOT NULL AND description IS NOT NULL
GROUP BY country, month, description QUALIFY position <= 10
"""


def top_products_by_country_month(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top ten products by quantity sold for each country and month."""
    return dashboard.top_products_by_country_month(core_lines(spark, dataset))
