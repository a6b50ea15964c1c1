"""Time series reports on sales.

Lines are aggregated by day or month before any window function runs, so window size is bounded by
the date range rather than the number of lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    date_add,
    lag,
    lead,
    least,
    stddev_samp,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tillhouse.functions.calendar import utc_day, utc_hour, utc_month
from tillhouse.functions.lines import has_invoice_date, is_known, sum_money, revenue
from tillhouse.operators.gaps import fill_missing_days, fill_missing_months
from tillhouse.reports.dashboard import exclude_unclassified
from tillhouse.schema import MONEY_TYPE

_ACTIVE_WINDOW_DAYS = 28
_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7


def rolling_daily_kpis(lines: DataFrame) -> DataFrame:
    """Compute daily revenue, its rolling and cumulative sums, and 28-day active customers."""
    dated_lines = lines.filter(has_invoice_date())
    sales = dated_lines.groupBy(utc_day().alias("day")).agg(
        sum_money(revenue()).alias("revenue")
    )
    daily_totals = fill_missing_days(sales, "day").join(
        _compute_active_customer_deltas(dated_lines), "day", "left"
    )

    def rolling_sum(measure: str, start_offset: int) -> Column:
        window = Window.orderBy("day").rowsBetween(start_offset, Window.currentRow)
        return zeroifnull(F.sum(measure).over(window))

    return daily_totals.select(
        "day",
        "revenue",
        rolling_sum("revenue", -6).cast(MONEY_TYPE).alias("revenue_7d"),
        rolling_sum("revenue", -27).cast(MONEY_TYPE).alias("revenue_28d"),
        rolling_sum("revenue", Window.unboundedPreceding)
        .cast(MONEY_TYPE)
        .alias("revenue_to_date"),
        rolling_sum("change", Window.unboundedPreceding).alias("customers_28d"),
    )


def _compute_active_customer_deltas(dated_lines: DataFrame) -> DataFrame:
    """Compute the daily net change in the number of active customers.

    A visit keeps a customer active until their next visit, for at most 28 days. Counting interval
    starts and ends gives the exact rolling distinct count without exploding each visit to 28 rows.
    """
    customer_lines = dated_lines.filter(is_known("customer_id"))
    visits = customer_lines.select("customer_id", utc_day().alias("day")).distinct()
    next_visit = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    intervals = visits.withColumn(
        "end", least(next_visit, date_add("day", _ACTIVE_WINDOW_DAYS))
    )
    deltas = intervals.selectExpr("stack(2, day, 1, end, -1) AS (day, change)")
    return deltas.groupBy("day").agg(F.sum("change").alias("change"))


def monthly_category_growth(lines: DataFrame) -> DataFrame:
    """Compute monthly revenue, month-over-month and year-over-year growth per classified category.

    Growth is null when the comparison month does not exist or had no positive revenue.
    """
    totals = (
        exclude_unclassified(lines.filter(has_invoice_date()))
        .groupBy("category", utc_month().alias("month"))
        .agg(sum_money(revenue()).alias("revenue"))
    )

    def growth_rate(months: int) -> Column:
        previous = lag("revenue", months).over(
            Window.partitionBy("category").orderBy("month")
        )
        return when(previous > 0, (col("revenue") - previous).cast("double") / previous)

    monthly_totals = fill_missing_months(totals, "month", ["category"])
    return monthly_totals.withColumns(
        {"month_growth": growth_rate(1), "year_growth": growth_rate(12)}
    )


def weekday_hour_profile(lines: DataFrame) -> DataFrame:
    """Aggregate lines, orders and revenue for all 168 UTC hours of the week (Monday is 1)."""
    hour_of_week = weekday(utc_day()) * _HOURS_PER_DAY + utc_hour()
    by_hour = lines.filter(has_invoice_date()).groupBy(
        hour_of_week.cast("long").alias("id")
    )
    hourly_totals = by_hour.agg(
        count("*").alias("lines"),
        count_distinct("invoice").alias("orders"),
        sum_money(revenue()).alias("revenue"),
    )
    all_hours = lines.sparkSession.range(
        0, _DAYS_PER_WEEK * _HOURS_PER_DAY, numPartitions=1
    )
    # The totals have at most one row per hour of the week, so they are safe to broadcast.
    return all_hours.join(broadcast(hourly_totals), "id", "left").select(
        (col("id") / _HOURS_PER_DAY + 1).cast("int").alias("weekday"),
        (col("id") % _HOURS_PER_DAY).cast("int").alias("hour"),
        *(zeroifnull(name).alias(name) for name in ("lines", "orders", "revenue")),
    )


def daily_revenue_anomalies(
    lines: DataFrame, weeks: int = 8, threshold: float = 3.0
) -> DataFrame:
    """Find daily revenue outliers per country by z-score against the same weekday in recent weeks.

    Each country's series is extended to the latest date across all countries, so exports that
    stopped arriving appear as a drop to zero.
    """
    valid_lines = lines.dropna(subset=["invoicedate", "country"])
    totals = valid_lines.groupBy("country", utc_day().alias("day")).agg(
        sum_money(revenue()).alias("revenue")
    )
    last_day = valid_lines.select(utc_day(F.max("invoicedate"))).scalar()
    weekday_window = Window.partitionBy("country", weekday("day")).orderBy("day")
    baseline_window = weekday_window.rowsBetween(-weeks, -1)
    has_variance = F.min("revenue").over(baseline_window) < F.max("revenue").over(
        baseline_window
    )
    daily_stats = fill_missing_days(
        totals, "day", ["country"], through=last_day
    ).withColumns(
        {
            "comparable": (count("*").over(baseline_window) == weeks) & has_variance,
            "baseline": F.sum("revenue").over(baseline_window).cast("double") / weeks,
            "spread": stddev_samp("revenue").over(baseline_window),
        }
    )
    z_score = try_divide(col("revenue") - col("baseline"), "spread")
    scored = (
        daily_stats.filter("comparable")
        .drop("comparable")
        .withColumn("z_score", z_score)
    )
    return scored.filter(F.abs("z_score") > threshold)
