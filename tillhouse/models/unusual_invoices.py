"""Anomaly scoring to rank invoices for review.

The model is the empirical distribution of each feature over all invoices. A value's surprisal is
the negative log of its upper-tail probability, plus the log of the factor by which it exceeds the
normal range. An invoice's score is the sum of its surprisals. The method is unsupervised and robust
to outliers. The first term is from Li et al.,
"ECOD: Unsupervised outlier detection using empirical cumulative distribution functions" (2022).
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    greatest,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.lines import (
    is_known,
    has_positive_price,
    null_if_unknown,
    sum_money,
    revenue,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.sources.scratch import materialize

# Values are binned on a log scale, which limits each feature to a few hundred bins.
_BINS_PER_LOG_UNIT = 4

# The normal range ends at the last bin whose upper-tail probability is at least this threshold.
_NORMAL_FREQUENCY_THRESHOLD = 0.01


def score_unusual_invoices(lines: DataFrame) -> DataFrame:
    """Return each known invoice with its anomaly `score` and `position`, most anomalous first.

    `reason` names the feature with the highest surprisal, and `reason_value` holds its value:

    * `quantity`: the largest number of units on one line, sold or returned;
    * `amount`: the largest amount on one line, charged or refunded;
    * `price`: the factor by which a price deviates from its product's median, minus one;
    * `negative_price`: the absolute value of a negative price;
    * `profit`: the absolute difference between a line's profit and quantity * price * margin;
    * `refund`: the amount refunded;
    * `refund_excess`: for a refund, the amount by which the customer's refunds exceed purchases.
    """
    invoices = _extract_invoice_features(lines)
    feature_cols = [
        name for name in invoices.columns if name not in ("invoice", "revenue")
    ]
    surprisals = _fit_surprisal_scores(invoices, feature_cols)
    top_feature = greatest(
        *(
            struct(
                surprisal.alias("surprise"),
                lit(name).alias("trait"),
                col(name).alias("value"),
            )
            for name, surprisal in surprisals.items()
        )
    )
    reason = when(top_feature["surprise"] > 0, top_feature)
    scored = invoices.select(
        "invoice",
        "revenue",
        F.round(sum(surprisals.values()), 6).alias("score"),
        reason["trait"].alias("reason"),
        reason["value"].alias("reason_value"),
    )
    return add_row_numbers(materialize(scored), [-col("score"), "invoice"], "position")


def _log_bin(col_name: str) -> Column:
    return floor(log1p(col_name) * _BINS_PER_LOG_UNIT).cast("int")


def _fit_surprisal_scores(
    invoices: DataFrame, feature_cols: list[str]
) -> dict[str, Column]:
    """Build a surprisal expression for each feature from a small collected histogram."""
    unpivoted = invoices.unpivot([], feature_cols, "trait", "value")
    histogram = (
        unpivoted.groupBy("trait", _log_bin("value").alias("bin")).count().collect()
    )
    surprisals = {}
    for feature in feature_cols:
        counts = {
            row.bin: row["count"] for row in histogram if row.trait == feature
        } or {0: 1}
        tail_counts = np.bincount(list(counts), list(counts.values()))[::-1].cumsum()[
            ::-1
        ]
        last_normal_bin = np.flatnonzero(
            tail_counts >= _NORMAL_FREQUENCY_THRESHOLD * tail_counts[0]
        )[-1]
        log_excess = (
            np.maximum(np.arange(len(tail_counts)) - last_normal_bin, 0)
            / _BINS_PER_LOG_UNIT
        )
        surprisal_by_bin = np.log(tail_counts[0] / tail_counts) + log_excess
        surprisals[feature] = get(lit(surprisal_by_bin), _log_bin(feature))
    return surprisals


def _extract_invoice_features(lines: DataFrame) -> DataFrame:
    """Compute each invoice's revenue and anomaly features (0 is normal, higher is more unusual)."""
    priced_lines = lines.filter(has_positive_price() & is_known("stockcode"))
    median_prices = priced_lines.groupBy("stockcode").agg(
        percentile_approx("price", 0.5).alias("usual")
    )
    lines_with_median = lookup_join(
        lines.filter(is_known("invoice")), median_prices, ["stockcode"], "left"
    )

    price_ratio = when(has_positive_price(), col("price").cast("double") / col("usual"))
    amount = col("quantity") * col("price").cast("double")
    features = {
        "quantity": F.max(F.abs(col("quantity").cast("long"))),
        "amount": F.max(F.abs(amount)),
        "price": F.max(greatest(price_ratio, 1 / price_ratio) - 1),
        "negative_price": F.max(-col("price")),
        "profit": F.max(F.abs(col("profit") - amount * col("margin"))),
        "refund": F.sum(when(col("quantity") < 0, -revenue())),
    }
    invoices = materialize(
        lines_with_median.groupBy("invoice").agg(
            F.min(null_if_unknown("customer_id")).alias("customer_id"),
            sum_money(revenue()).alias("revenue"),
            *(greatest(expr, lit(0.0)).alias(name) for name, expr in features.items()),
        )
    )
    balances = invoices.groupBy("customer_id").agg((-F.sum("revenue")).alias("excess"))
    refund_excess = when(col("refund") > 0, col("excess").cast("double"))
    joined = lookup_join(
        invoices, balances.filter(col("excess") > 0), ["customer_id"], "left"
    )
    return joined.withColumn("refund_excess", zeroifnull(refund_excess)).drop(
        "customer_id", "excess"
    )
