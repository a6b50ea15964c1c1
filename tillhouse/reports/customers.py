"""Order-level and customer-level reports. Guests have no customer ID, so they have no history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    first,
    lit,
    struct,
    unix_date,
    when,
)

from tillhouse.functions.calendar import months_apart, utc_day, utc_month
from tillhouse.functions.lines import (
    has_invoice_date,
    is_known,
    is_sale,
    null_if_unknown,
    sum_money,
    revenue,
)
from tillhouse.operators.gaps import fill_missing_months
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import add_running_aggregates
from tillhouse.schema import KEY_COLUMN, MONEY_TYPE
from tillhouse.sources.scratch import materialize_with_metrics

_RFM_SCORE_BUCKETS = 5


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Keep sales that have an invoice date and a known customer."""
    return lines.filter(has_invoice_date() & is_sale() & is_known("customer_id"))


def invoice_measures() -> list[Column]:
    """Return the aggregate expressions that summarize an invoice's lines."""
    return [
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        sum_money(revenue()).alias("revenue"),
        sum_money("profit").alias("profit"),
    ]


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Aggregate by invoice, flagging those with multiple customers or countries as `conflicting`."""

    def has_conflict(name: str) -> Column:
        return ~F.min(null_if_unknown(name)).eqNullSafe(F.max(null_if_unknown(name)))

    def unique_or_null(name: str) -> Column:
        return when(~has_conflict(name), F.min(null_if_unknown(name))).alias(name)

    by_invoice = lines.filter(col("invoice").isNotNull()).groupBy("invoice")
    return by_invoice.agg(
        F.min("invoicedate").alias("invoiced_at"),
        unique_or_null("customer_id"),
        unique_or_null("country"),
        *invoice_measures(),
        (has_conflict("customer_id") | has_conflict("country")).alias("conflicting"),
    )


def customer_order_history(lines: DataFrame) -> DataFrame:
    """Number each customer's orders, adding days since the previous order and cumulative revenue."""
    orders = (
        lines.filter(has_invoice_date() & is_known("customer_id", "invoice"))
        .groupBy("customer_id", "invoice")
        .agg(
            F.min("invoicedate").alias("ordered_at"),
            sum_money(revenue()).alias("revenue"),
        )
    )
    history = add_running_aggregates(
        orders,
        group=["customer_id"],
        order=["ordered_at", "invoice"],
        sum_before={"earlier_orders": lit(1), "earlier_revenue": col("revenue")},
        max_before={"previous_at": col("ordered_at")},
    )
    return history.select(
        "customer_id",
        "invoice",
        "ordered_at",
        (col("earlier_orders") + 1).alias("order_number"),
        datediff(utc_day("ordered_at"), utc_day("previous_at")).alias(
            "days_since_previous"
        ),
        "revenue",
        (col("earlier_revenue") + col("revenue"))
        .cast(MONEY_TYPE)
        .alias("revenue_to_date"),
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return to the customer's latest prior purchase of that product, if any.

    This as-of join sorts sales and returns into one timeline per customer and product and
    forward-fills the last sale. A regular join would pair each return with every earlier sale.
    """
    join_keys = ["customer_id", "stockcode"]
    is_return = col("quantity") < 0
    is_matchable = has_invoice_date() & is_known(*join_keys)
    events = lines.filter(is_matchable & (col("quantity") != 0)).select(
        *join_keys, "invoicedate", is_return.alias("is_return"), KEY_COLUMN, "price"
    )
    # Most purchases are never returned, so drop keys with no returns before sorting.
    candidates = lookup_join(
        events,
        events.filter("is_return").select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    timeline = add_running_aggregates(
        candidates,
        group=join_keys,
        order=["invoicedate", "is_return", KEY_COLUMN],
        max_before={
            "sale": when(~col("is_return"), struct("invoicedate", KEY_COLUMN, "price"))
        },
    )
    matched_df = timeline.filter("is_return").select(
        col(KEY_COLUMN).alias("return_id"),
        col("sale")[KEY_COLUMN].alias("sale_id"),
        datediff(utc_day(), utc_day("sale.invoicedate")).alias("days_since_sale"),
        (col("price") - col("sale.price")).cast(MONEY_TYPE).alias("price_difference"),
    )
    unmatchable_df = lines.filter(is_return & ~is_matchable.eqNullSafe(True))
    unmatchable_ids = unmatchable_df.select(col(KEY_COLUMN).alias("return_id"))
    return matched_df.unionByName(unmatchable_ids, allowMissingColumns=True)


def customer_activity(purchases: DataFrame, *measures: Column) -> DataFrame:
    """Compute each customer's `recency_days`, the given measures and `spend`.

    Recency is relative to the latest purchase date across all customers.
    """
    totals = purchases.groupBy("customer_id").agg(
        utc_day(F.max("invoicedate")).alias("last_day"),
        *measures,
        sum_money(revenue()).alias("spend"),
    )
    customers, metrics = materialize_with_metrics(
        totals, last_day=F.max(unix_date("last_day"))
    )
    recency = (lit(metrics["last_day"]) - unix_date("last_day")).alias("recency_days")
    return customers.select("customer_id", recency, *customers.columns[2:])


def customer_rfm(lines: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and monetary value by quintile, from 1 (worst) to 5.

    Ties get the same score. Scores are assigned from each quintile's lower bound, which avoids
    ranking individual customers.
    """
    customers = customer_activity(
        filter_purchases(lines), count_distinct("invoice").alias("orders")
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("orders"),
        "m_score": col("spend"),
    }
    values = customers.select(
        [metric.cast(MONEY_TYPE).alias(name) for name, metric in metrics.items()]
    )
    histogram = add_running_aggregates(
        values.unpivot([], list(metrics), "name", "value")
        .groupBy("name", "value")
        .count(),
        group=["name"],
        order=["value"],
        sum_before={"worse": col("count")},
        sum_of_group={"customers": col("count")},
    )
    score = expr(f"1 + {_RFM_SCORE_BUCKETS} * worse DIV customers").alias("score")
    # Safe to collect: at most 15 rows (3 metrics x 5 quintiles).
    lower_bounds = (
        histogram.groupBy("name", score).agg(F.min("value").alias("floor")).collect()
    )

    def score_metric(name: str) -> Column:
        scores = [
            when(metrics[name] >= row.floor, row.score)
            for row in lower_bounds
            if row.name == name
        ]
        return array_max(array(lit(1), *scores)).cast("int")

    return customers.withColumns({name: score_metric(name) for name in metrics})


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, revenue and retention by first-purchase month cohort."""
    purchases = filter_purchases(lines)
    customer_months = purchases.groupBy("customer_id", utc_month().alias("month")).agg(
        F.sum(revenue()).alias("revenue")
    )
    # In both windows, each partition has at most one row per month.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("month")
    )

    cohorts = customer_months.withColumn("cohort_month", first_month).groupBy(
        "cohort_month", "month"
    )
    totals = cohorts.agg(
        count("*").alias("active_customers"), sum_money("revenue").alias("revenue")
    )
    last_month = purchases.select(utc_month(F.max("invoicedate"))).scalar()
    return fill_missing_months(
        totals, "month", ["cohort_month"], through=last_month
    ).select(
        "cohort_month",
        months_apart("month", "cohort_month").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
        (col("active_customers") / cohort_size).alias("retention"),
    )
