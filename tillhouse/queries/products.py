"""Queries for the product catalog, pricing, returns and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.publishing import publish_table
from tillhouse.queries.sql_terms import DAY, REVENUE
from tillhouse.reports import baskets, products
from tillhouse.sources.datasets import core_lines
from tillhouse.sources.scratch import create_scratch_folder

_COLUMN_MODE_TEMPLATE = """
SELECT stockcode, {column}, count(*) OVER (PARTITION BY stockcode) AS variants
FROM core_lines WHERE {column} <> 'Unknown' GROUP BY stockcode, {column}
QUALIFY row_number() OVER (PARTITION BY stockcode ORDER BY count(*) DESC, {column}) = 1
"""

PRODUCT_CATALOG_SQL = f"""
WITH facts AS (
    SELECT stockcode,
           first(price ORDER BY invoicedate DESC, line_item_id DESC)
               FILTER (invoicedate IS NOT NULL AND quantity > 0 AND price > 0) AS latest_price,
           min(invoicedate) AS first_seen, max(invoicedate) AS last_seen, sum(quantity) AS net_units
    FROM core_lines WHERE stockcode <> 'Unknown' GROUP BY stockcode
)
SELECT stockcode, description, category, coalesce(named.variants, 0) AS names,
       latest_price, first_seen, last_seen, net_units
FROM facts
LEFT JOIN ({_COLUMN_MODE_TEMPLATE.format(column="description")}) named USING (stockcode)
LEFT JOIN ({_COLUMN_MODE_TEMPLATE.format(column="category")}) categorised USING (stockcode)
"""


def product_catalog(spark: SparkSession, dataset: str) -> DataFrame:
    """Derive, publish and read back a product catalog, since the warehouse has no product table."""
    catalog_df = products.product_catalog(core_lines(spark, dataset))
    return publish_table(catalog_df, f"{create_scratch_folder(spark)}/products")


PRICE_HISTORY_SQL = f"""
WITH counts AS (
    SELECT stockcode, {DAY} AS day, price, count(*) AS lines FROM core_lines
    WHERE invoicedate IS NOT NULL AND quantity > 0 AND price > 0 AND stockcode <> 'Unknown'
    GROUP BY ALL
), days AS (
    SELECT * FROM counts
    QUALIFY row_number() OVER (PARTITION BY stockcode, day ORDER BY lines DESC, price DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY stockcode ORDER BY day)
              - row_number() OVER (PARTITION BY stockcode, price ORDER BY day) AS run
    FROM days
)
SELECT stockcode, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY stockcode ORDER BY min(day)) AS valid_to,
       price, count(*) AS sales_days
FROM runs GROUP BY stockcode, price, run
"""


def price_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each product's price history as validity intervals (SCD Type 2)."""
    return products.price_history(core_lines(spark, dataset))


PRODUCT_ABC_SQL = f"""
WITH earners AS (
    SELECT stockcode, sum({REVENUE}) AS revenue FROM core_lines WHERE stockcode <> 'Unknown'
    GROUP BY stockcode HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best AS position, sum(revenue) OVER best AS running,
           sum(revenue) OVER () AS total
    FROM earners WINDOW best AS (ORDER BY revenue DESC, stockcode)
)
SELECT stockcode, position, revenue, running / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (running - revenue) * 100 < total * 80 THEN 'A'
            WHEN (running - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""


def product_abc(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return products.product_abc(core_lines(spark, dataset))


RETURN_RATES_SQL = f"""
SELECT stockcode,
       coalesce(sum(quantity) FILTER (quantity > 0), 0) AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0) AS units_returned,
       coalesce(sum({REVENUE}) FILTER (quantity > 0), 0) AS gross_revenue,
       coalesce(-sum({REVENUE}) FILTER (quantity < 0), 0) AS refunded,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM core_lines WHERE price > 0 AND quantity <> 0 AND stockcode <> 'Unknown' GROUP BY stockcode
"""


def return_rates(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute gross sales, returns and return rate per product."""
    return products.return_rates(core_lines(spark, dataset))


PRICE_OUTLIERS_SQL = """
SELECT line_item_id, stockcode, price, median_price, price / CAST(median_price AS DOUBLE) AS ratio
FROM core_lines JOIN (
    SELECT stockcode, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM core_lines WHERE price > 0 AND stockcode <> 'Unknown' GROUP BY stockcode
) USING (stockcode)
WHERE price > 0 AND (price >= 5 * median_price OR 5 * price <= median_price)
"""


def price_outliers(spark: SparkSession, dataset: str) -> DataFrame:
    """Find line items whose price is an outlier relative to the product's median price."""
    return products.price_outliers(core_lines(spark, dataset))


SIMILAR_DESCRIPTIONS_SQL = """
WITH names AS (
    SELECT row_number() OVER (ORDER BY description) AS id, description, count(*) AS lines,
           list(DISTINCT stockcode) FILTER (stockcode <> 'Unknown') AS codes
    FROM core_lines WHERE description <> 'Unknown' GROUP BY description
), deletions AS (
    SELECT id, place, md5(left(description, place - 1) || substr(description, place + 1)) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(description))) AS place FROM names)
), pairs AS (
    SELECT x.id AS one, y.id AS other FROM deletions x JOIN deletions y USING (place, rest)
    WHERE x.id < y.id
    UNION
    SELECT least(x.id, y.id), greatest(x.id, y.id)
    FROM deletions x JOIN names y ON x.rest = md5(y.description)
)
SELECT a.description AS description_a, b.description AS description_b, a.lines AS lines_a,
       b.lines AS lines_b, coalesce(list_has_any(a.codes, b.codes), false) AS same_product
FROM pairs JOIN names a ON a.id = one JOIN names b ON b.id = other
"""


def similar_descriptions(spark: SparkSession, dataset: str) -> DataFrame:
    """Find pairs of product descriptions with an edit distance of one."""
    return products.similar_descriptions(core_lines(spark, dataset))


PRODUCT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE uses AS (
    SELECT stockcode, description, sum(quantity) AS quantity FROM core_lines
    WHERE price > 0 AND stockcode <> 'Unknown' AND description <> 'Unknown' GROUP BY ALL
), reach (stockcode, reached) AS (
    SELECT stockcode, stockcode FROM uses
    UNION
    SELECT reach.stockcode, b.stockcode
    FROM reach JOIN uses a ON a.stockcode = reached JOIN uses b USING (description)
), members AS (
    SELECT stockcode, min(reached) AS group_id FROM reach GROUP BY stockcode
)
SELECT stockcode, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       sum(sum(quantity)) OVER (PARTITION BY group_id) AS group_quantity
FROM members JOIN uses USING (stockcode) GROUP BY stockcode, group_id
"""


def product_identity_groups(spark: SparkSession, dataset: str) -> DataFrame:
    """Group stock codes into products using connected components over shared descriptions."""
    return products.product_identity_groups(core_lines(spark, dataset))


_BASKET_ITEMS_SQL = """
SELECT DISTINCT invoice, stockcode FROM core_lines
WHERE quantity > 0 AND invoice <> 'Unknown' AND stockcode <> 'Unknown'
"""

BASKET_PAIRS_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY stockcode) AS support FROM ({_BASKET_ITEMS_SQL})
)
SELECT a.stockcode AS stockcode_a, b.stockcode AS stockcode_b, count(*) AS baskets,
       count(*) / a.support AS confidence_a_to_b, count(*) / b.support AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT invoice) FROM members) / (a.support * b.support) AS lift
FROM members a JOIN members b ON a.invoice = b.invoice AND a.stockcode < b.stockcode
GROUP BY a.stockcode, b.stockcode, a.support, b.support HAVING count(*) >= 3
"""


def basket_pairs(spark: SparkSession, dataset: str) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift."""
    return baskets.basket_pairs(core_lines(spark, dataset))


FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE members AS ({_BASKET_ITEMS_SQL}),
total AS (SELECT count(DISTINCT invoice) AS n FROM members),
contained (invoice, stockcodes) AS (
    SELECT invoice, [stockcode] FROM members
    UNION ALL
    SELECT invoice, list_append(stockcodes, stockcode)
    FROM contained JOIN members USING (invoice) WHERE stockcode > stockcodes[-1]
    QUALIFY count(*) OVER (PARTITION BY stockcodes, stockcode)
        >= (SELECT greatest(5, n / 5000) FROM total)
)
SELECT stockcodes, len(stockcodes) AS set_size, count(*) AS baskets,
       count(*) / (SELECT n FROM total) AS support
FROM contained WHERE len(stockcodes) > 1 GROUP BY stockcodes
"""


def frequent_itemsets(spark: SparkSession, dataset: str) -> DataFrame:
    """Find sets of two or more products that are frequently bought together."""
    return baskets.frequent_itemsets(core_lines(spark, dataset))
