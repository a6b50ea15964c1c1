"""Repeat purchase prediction."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    sequence,
    when,
)

from tillhouse.models.holdout import days_before_latest
from tillhouse.reports.customers import filter_purchases
from tillhouse.sources.scratch import materialize_with_metrics


def predict_repeat_purchase(lines: DataFrame, horizon: int = 90) -> DataFrame:
    """Return each customer's purchase `probability` and actual outcome for the last `horizon` days.

    No data after the cutoff is used for prediction. A logistic regression is trained on all earlier
    periods, whose labels were known at the cutoff. The period length equals the horizon, capped at
    half the history. Predicted odds are scaled by sqrt(horizon / period length); the scaling is
    sublinear because some customers have churned permanently.
    """
    purchases = filter_purchases(lines)
    days_before_cutoff = (days_before_latest(purchases) - horizon).alias("days_ago")
    purchase_days, history_metrics = materialize_with_metrics(
        purchases.select("customer_id", days_before_cutoff).distinct(),
        days=F.max("days_ago") + 1,
    )
    period_length = max(1, min(horizon, (history_metrics["days"] or 0) // 2))
    is_training = col("period") > 0
    bought_again = col("bought_again")
    examples, label_counts = materialize_with_metrics(
        _build_examples(purchase_days, period_length, horizon),
        stayed=count_if(is_training & bought_again),
        left=count_if(is_training & ~bought_again),
    )
    if label_counts["stayed"] and label_counts["left"]:
        log_odds = _learn(examples.filter(is_training))
    else:
        # Without both classes in the training data, fall back to a smoothed intercept-only model.
        log_odds = lit(
            math.log((label_counts["stayed"] + 1) / (label_counts["left"] + 1))
        )
    probability = 1 / (1 + exp(-log_odds) * math.sqrt(period_length / horizon))
    holdout = examples.filter(~is_training)
    return holdout.select("customer_id", bought_again, probability.alias("probability"))


def _learn(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its log odds as a column expression over `features`."""
    training = examples.select(
        array_to_vector("features").alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(training)
    terms = (
        col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.tolist())
    )
    return sum(terms, lit(model.intercept))


def _build_examples(
    purchase_days: DataFrame, period_length: int, horizon: int
) -> DataFrame:
    """Build `features` and a `bought_again` label for each customer and period.

    Features are computed as of `period * period_length` days before the cutoff.
    """
    period = col("period")
    days_ago = col("days_ago")
    periods = sequence(lit(0), greatest(floor(days_ago / period_length) + 1, lit(0)))

    purchase_age = days_ago - period * period_length
    prior_age = when(purchase_age >= 0, purchase_age)
    recency = F.min(prior_age)
    tenure = F.max(prior_age)
    active_days = count(prior_age)
    overdue_ratio = recency * active_days / (tenure - recency + horizon)
    recent_counts = [count_if(prior_age < horizon), count_if(prior_age < 3 * horizon)]
    features = [recency, tenure, active_days, overdue_ratio, *recent_counts]
    return (
        purchase_days.withColumn("period", explode(periods))
        .groupBy("customer_id", "period")
        .agg(
            bool_or(purchase_age < 0).alias("bought_again"),
            when(active_days > 0, array(*map(log1p, features))).alias("features"),
        )
        .dropna(subset="features")
    )
