"""Sales dashboard reports: four KPIs, a daily time series, three rankings and a line item listing.

All metrics cover all lines, including returns. Monetary values are summed exactly as decimals, so
totals do not depend on how the rows are partitioned.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    lit,
    row_number,
    sequence,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from tillhouse.functions.calendar import utc_day, utc_month
from tillhouse.functions.labels import format_count, format_money, format_percent
from tillhouse.functions.lines import has_invoice_date, sum_money, revenue
from tillhouse.operators.columns import conform_columns, union_by_name
from tillhouse.operators.gaps import fill_missing_days
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.ranking import top_k, top_k_per_group
from tillhouse.schema import KEY_COLUMN, PANEL_SCHEMA, UNCLASSIFIED

RANKING_SIZE = 10
PAGE_SIZE = 1000

_CUBE_DIMENSIONS = {"month": 4, "country": 2, "category": 1}
_CUBE_LINES_PER_TASK = 200_000


def line_revenue(lines: DataFrame) -> DataFrame:
    """Add each line's revenue as `total_sale`."""
    return lines.withColumn("total_sale", revenue())


def drop_null_description(lines: DataFrame) -> DataFrame:
    return lines.filter(col("description").isNotNull())


def exclude_unclassified(lines: DataFrame, label: str = UNCLASSIFIED) -> DataFrame:
    """Filter out lines whose category is null or exactly `label`."""
    return lines.filter(col("category") != label)


def mean_margin(margin_sum: Column, line_count: Column) -> Column:
    """Compute the unweighted mean as a double; Spark's decimal average keeps only eight places."""
    return try_divide(margin_sum.cast("double"), line_count)


def kpi_summary(lines: DataFrame) -> DataFrame:
    """Return one row with revenue, profit, distinct invoice count and mean margin per line."""
    return lines.agg(
        sum_money(revenue()).alias("total_revenue"),
        sum_money("profit").alias("total_profit"),
        count_distinct("invoice").alias("total_orders"),
        mean_margin(F.sum("margin"), count("margin")).alias("avg_margin"),
    )


def daily_totals(lines: DataFrame) -> DataFrame:
    """Sum revenue and profit for each UTC day that has lines."""
    by_day = lines.filter(has_invoice_date()).groupBy(utc_day().alias("day"))
    return by_day.agg(
        sum_money(revenue()).alias("total_revenue"),
        sum_money("profit").alias("total_profit"),
    )


def daily_revenue_profit(lines: DataFrame) -> DataFrame:
    """Return daily revenue and profit from the first sale to the last, zero-filling missing days."""
    return fill_missing_days(daily_totals(lines), "day")


def top_products(lines: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the top `k` product descriptions by units sold, net of returns."""
    by_description = drop_null_description(lines).groupBy("description")
    totals = by_description.agg(F.sum("quantity").alias("total_quantity"))
    return top_k(totals, "description", "total_quantity", k)


def top_countries(lines: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the top `k` countries by profit."""
    by_country = lines.filter(col("country").isNotNull()).groupBy("country")
    totals = by_country.agg(sum_money("profit").alias("total_profit"))
    return top_k(totals, "country", "total_profit", k)


def top_categories(lines: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the top `k` categories by revenue, excluding unclassified lines."""
    by_category = exclude_unclassified(lines).groupBy("category")
    totals = by_category.agg(sum_money(revenue()).alias("total_revenue"))
    return top_k(totals, "category", "total_revenue", k)


def dashboard_panels(lines: DataFrame) -> DataFrame:
    """Return all five panels as one table. Each scans only the columns it needs, in parallel."""
    return stack_panels(
        kpi_summary(lines),
        daily_revenue_profit(lines),
        top_products(lines),
        top_countries(lines),
        top_categories(lines),
    )


def stack_panels(
    kpi: DataFrame,
    daily: DataFrame,
    products: DataFrame,
    countries: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Union the five reports into the shared panel schema, filling missing measures with null."""
    day_number = row_number().over(Window.orderBy("day"))
    numbered_days = daily.select(
        day_number, col("day").cast("string"), *daily.columns[1:]
    )
    panels = {
        "kpi": kpi.select(lit(1), "*").toDF(
            "position", "revenue", "profit", "orders", "avg_margin"
        ),
        "daily": numbered_days.toDF("position", "label", "revenue", "profit"),
        "products": products.toDF("position", "label", "quantity"),
        "countries": countries.toDF("position", "label", "profit"),
        "categories": categories.toDF("position", "label", "revenue"),
    }
    labeled_panels = (df.withColumn("panel", lit(name)) for name, df in panels.items())
    return conform_columns(union_by_name(labeled_panels), PANEL_SCHEMA)


def latest_first(lines: DataFrame) -> DataFrame:
    """Add revenue and row numbers for pagination, with null dates first, then newest first."""
    return line_revenue(add_row_numbers(lines, _latest_first_sort_keys(), "position"))


def explorer_page(
    lines: DataFrame,
    size: int = PAGE_SIZE,
    after: tuple[datetime | None, str] | None = None,
) -> DataFrame:
    """Return a page of `latest_first` by keyset pagination, without a full sort or row numbering.

    `after` is the cursor: the `invoicedate` and line key of the previous page's last row. Unlike
    an offset, it stays valid while new lines are loaded.
    """
    if after:
        cursor_ts, cursor_key = after
        invoice_date = col("invoicedate")
        is_older = (
            invoice_date.isNotNull() if cursor_ts is None else invoice_date < cursor_ts
        )
        lines = lines.filter(
            is_older
            | (invoice_date.eqNullSafe(cursor_ts) & (col(KEY_COLUMN) > cursor_key))
        )
    return line_revenue(lines.orderBy(*_latest_first_sort_keys()).limit(size))


def format_measures(lines: DataFrame) -> DataFrame:
    """Format the KPIs as display labels per country; the grand total row has a null country."""
    orders = _compute_subtotals(lines, "invoice", "country")
    totals = orders.rollup("country").agg(
        grouping("country").alias("is_total"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        count_distinct("invoice").alias("orders"),
        (F.sum("margin").cast("decimal(22,4)") / F.sum("lines")).alias("margin"),
    )
    return totals.filter(col("country").isNotNull() | (col("is_total") == 1)).select(
        "country",
        format_money("revenue").alias("revenue_label"),
        format_money("profit").alias("profit_label"),
        format_money("profit", places=0).alias("profit_short"),
        format_count("orders").alias("orders_label"),
        format_percent("margin").alias("margin_label"),
    )


def kpi_cube(lines: DataFrame) -> DataFrame:
    """Compute the KPIs for every grouping set of month, country and category.

    `rolled_up` is a bitmask of the dimensions not grouped by (month 4, country 2, category 1).
    Sums roll up from the finest grain. Order counts are non-additive, since an invoice may span
    cells, so rows are repartitioned by invoice first. Each task then counts its own invoices
    exactly, and the 8x expanded rows are never shuffled. The partition count is set explicitly
    because Spark would size the partitions from the rows before expansion.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(lines.count() / _CUBE_LINES_PER_TASK))
    dimensions = list(_CUBE_DIMENSIONS)
    lines_with_month = lines.withColumn("month", utc_month())
    sums = _expand_grouping_sets(_compute_subtotals(lines_with_month, *dimensions))
    invoices = (
        lines_with_month.dropna(subset="invoice")
        .select("invoice", *dimensions)
        .distinct()
    )
    orders = _expand_grouping_sets(
        invoices.repartition(num_partitions, "invoice")
    ).distinct()

    group_keys = ["rolled_up", *dimensions]
    by_cell = union_by_name([sums, orders.groupBy(group_keys).count()]).groupBy(
        group_keys
    )
    return by_cell.agg(
        sum_money("revenue").alias("total_revenue"),
        sum_money("profit").alias("total_profit"),
        zeroifnull(F.sum("count")).alias("total_orders"),
        mean_margin(F.sum("margin"), F.sum("lines")).alias("avg_margin"),
    )


def top_products_by_country_month(lines: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the top `k` products by net units sold for each country and month."""
    totals = (
        lines.dropna(subset=["invoicedate", "country", "description"])
        .groupBy("country", utc_month().alias("month"), "description")
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    sort_keys = [desc("total_quantity"), "description"]
    ranked_df = top_k_per_group(totals, ["country", "month"], sort_keys, k)
    return ranked_df.select(
        "country", "month", "position", "description", "total_quantity"
    )


def _latest_first_sort_keys() -> list[Column]:
    """Return ascending sort keys that order lines with null dates first, then newest first."""
    return [-unix_micros("invoicedate"), col(KEY_COLUMN)]


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    grouping_ids = explode(sequence(lit(0), lit(sum(_CUBE_DIMENSIONS.values()))))
    masked_dimensions = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in _CUBE_DIMENSIONS.items()
    }
    return df.withColumn("rolled_up", grouping_ids).withColumns(masked_dimensions)


def _compute_subtotals(lines: DataFrame, *group_keys: str) -> DataFrame:
    return lines.groupBy(*group_keys).agg(
        F.sum(revenue()).alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("margin").alias("margin"),
        count("margin").alias("lines"),
    )
