"""Forecast daily revenue per category.

A forecast is the total revenue expected on that weekday, times the category's share of it. Both are
medians, so they are robust to outlier lines and peak days, and small categories inherit the overall
weekly seasonality. The full history is used, with weights that decay exponentially with age.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    date_from_unix_date,
    explode,
    lit,
    percentile,
    sequence,
    stack,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from tillhouse.functions.calendar import utc_day
from tillhouse.functions.lines import sum_money, revenue
from tillhouse.sources.scratch import materialize_with_metrics

# The age in days at which an observation has half the weight of the latest one.
_SEASONALITY_HALF_LIFE = 182
_LEVEL_HALF_LIFE = 28


def forecast_category_revenue(lines: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast the next `horizon` days, and backtest with the last `horizon` days held out."""
    totals = (
        lines.dropna(subset=["invoicedate", "category"])
        .groupBy("category", unix_date(utc_day()).alias("day"))
        .agg(sum_money(revenue()).alias("actual"))
    )
    totals, day_range = materialize_with_metrics(
        totals, first=F.min("day"), last=F.max("day")
    )
    first_day = day_range["first"] or 0
    last_day = day_range["last"] or 0

    days = sequence(
        lit(min(first_day, last_day - horizon + 1)), lit(last_day + horizon)
    )
    date_spine = totals.select("category").distinct().withColumn("day", explode(days))
    series = date_spine.join(totals, ["category", "day"], "left").withColumns(
        {
            "actual": when(col("day") <= last_day, zeroifnull("actual")),
            "weekday": weekday(date_from_unix_date("day")),
        }
    )
    # Each day appears once per role, measured from that role's forecast origin (last training day).
    roles = stack(
        lit(2), lit("backtest"), lit(last_day - horizon), lit("future"), lit(last_day)
    )
    series = series.select("*", roles.alias("role", "origin"))
    days_ahead = col("day") - col("origin")

    history = series.filter((days_ahead <= 0) & (col("day") >= first_day)).withColumn(
        "age", -days_ahead
    )
    model = _fit_forecast(history)
    targets = series.filter(days_ahead.between(1, horizon))
    return targets.join(model, ["role", "category", "weekday"], "left").select(
        "category",
        date_from_unix_date("day").alias("day"),
        "role",
        "actual",
        zeroifnull("forecast").alias("forecast"),
    )


def _fit_forecast(history: DataFrame) -> DataFrame:
    """Compute the `forecast` per role, category and weekday."""
    daily_totals = history.groupBy("role", "weekday", "age").agg(
        F.sum("actual").alias("actual")
    )
    median_revenue = _recency_weighted_median(
        col("actual"), _SEASONALITY_HALF_LIFE
    ).alias("typical")
    # Small enough to broadcast: seven rows per role.
    seasonality = broadcast(daily_totals.groupBy("role", "weekday").agg(median_revenue))

    share = _recency_weighted_median(
        try_divide("actual", "typical"), _LEVEL_HALF_LIFE
    ).alias("share")
    shares = (
        history.join(seasonality, ["role", "weekday"])
        .groupBy("role", "category")
        .agg(share)
    )
    forecast = (col("share") * col("typical")).alias("forecast")
    return shares.join(seasonality, "role").select(
        "role", "category", "weekday", forecast
    )


def _recency_weighted_median(value: Column, half_life: int) -> Column:
    """Return the weighted median, with weights that decay with `age`.

    Weights must be integers, and rounding up keeps them positive.
    """
    return percentile(value, 0.5, ceil(1e9 * F.pow(0.5, col("age") / half_life)))
