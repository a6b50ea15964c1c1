"""Approximate reports that use fixed-size sketches and sampling where exact results are costly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    when,
    xxhash64,
)

from tillhouse.functions.calendar import utc_month
from tillhouse.functions.lines import (
    is_known,
    has_positive_price,
    is_sale,
    sum_money,
    revenue,
)

# 2^14 registers give a standard error of 0.8%, using at most 16 kB per sketch.
_HLL_LOG_REGISTERS = 14

# A quantile's rank error is at most the number of orders divided by this value.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch that tracks m items has a count error below 3.5 / m of all lines.
# Setting m to this factor / share keeps the error under a fifth of the requested share.
_TRACKED_ITEMS_FACTOR = 20
_SHARE_THRESHOLD_FACTOR = 0.75


def build_distinct_sketches(lines: DataFrame) -> DataFrame:
    """Build line counts and HyperLogLog sketches of orders and customers per month and country.

    Sketches for new lines can be appended; `distinct_estimates` merges them.
    """

    def build_sketch(name: str, condition: Column) -> Column:
        # Hash the values first so empty strings are counted; the sketch would otherwise skip them.
        return hll_sketch_agg(when(condition, xxhash64(name)), _HLL_LOG_REGISTERS)

    valid_lines = lines.dropna(subset=["invoicedate", "country"])
    return valid_lines.groupBy(utc_month().alias("month"), "country").agg(
        count("*").alias("lines"),
        build_sketch("invoice", col("invoice").isNotNull()).alias("orders"),
        build_sketch("customer_id", is_known("customer_id")).alias("customers"),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per month and country; a null dimension means all."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("orders", "customers")
    ]
    return sketches.cube("month", "country").agg(
        F.sum("lines").alias("lines"), *estimates
    )


def order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order values per country and overall (null country).

    Each quantile is an actual order value, accurate to the sketch's 15 digits of precision.
    """
    orders = (
        lines.filter(
            is_sale()
            & has_positive_price()
            & is_known("invoice")
            & col("country").isNotNull()
        )
        .groupBy("invoice", "country")
        .agg(sum_money(revenue()).alias("value"))
    )
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return orders.rollup("country").agg(
        count("*").alias("orders"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def best_sellers(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Find all descriptions on at least `share` of sales lines, and none below `share / 2`.

    Each task emits one frequent-items sketch, whose size does not grow with the catalog.
    """
    max_items_tracked = round(_TRACKED_ITEMS_FACTOR / share)
    top_items = expr(
        f"approx_top_k(description, {round(2 / share)}, {max_items_tracked})"
    )
    sales = lines.filter(is_sale() & col("description").isNotNull())
    summary = sales.agg(top_items.alias("frequent"), count("*").alias("total_lines"))
    items = summary.select(
        inline("frequent").alias("description", "estimated_lines"), "total_lines"
    )
    return items.filter(
        col("estimated_lines") >= col("total_lines") * share * _SHARE_THRESHOLD_FACTOR
    )


def sample_invoices(lines: DataFrame, fraction: float = 0.05) -> DataFrame:
    """Sample a fraction of the invoices and return all their lines.

    Sampling is based on a hash of the invoice number, so it needs no shuffle, is deterministic
    across runs, and keeps each invoice's membership stable as the table grows.
    """
    normalized_hash = xxhash64("invoice") / 2.0**64 + 0.5
    return lines.filter(col("invoice").isNotNull() & (normalized_hash < fraction))
