"""Impute the margins that were replaced with zero during cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, percentile_approx, when

from tillhouse.models.holdout import days_before_latest
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import KEY_COLUMN
from tillhouse.sources.scratch import materialize

_TEST_DAYS = 28

# Join keys for each fallback level, from most to least specific. A product's cost rarely changes,
# so its margin tracks its price.
_IMPUTATION_LEVELS = {
    "by_price": ["stockcode", "price"],
    "by_product": ["stockcode"],
    "by_category": ["category"],
}


def impute_margins(lines: DataFrame) -> DataFrame:
    """Estimate margins for zero-margin lines (`missing`) and the held-out last 28 days (`test`)."""
    is_recent = days_before_latest(lines) < _TEST_DAYS
    role = when(col("margin") == 0, "missing").when(is_recent, "test")
    tagged = lines.select(
        KEY_COLUMN, role.alias("role"), "margin", "stockcode", "price", "category"
    )
    targets = materialize(tagged.dropna(subset="role"))
    estimated = estimate_margins(targets, training=tagged.filter(isnull("role")))
    return estimated.select(KEY_COLUMN, "role", "margin", "estimated_margin")


def estimate_margins(lines: DataFrame, training: DataFrame) -> DataFrame:
    """Add `estimated_margin`: the median training margin at the most specific matching level."""
    median = percentile_approx("margin", 0.5)
    by_price_point = training.groupBy("stockcode", "price", "category")
    price_point_margins = materialize(by_price_point.agg(median.alias("margin")))
    estimated = lines
    for level, keys in _IMPUTATION_LEVELS.items():
        estimated = lookup_join(
            estimated,
            price_point_margins.groupBy(keys).agg(median.alias(level)),
            keys,
            "left",
        )
    estimate = coalesce(
        *_IMPUTATION_LEVELS, price_point_margins.select(median).scalar(), lit(0)
    ).cast("double")
    return estimated.select(*lines.columns, estimate.alias("estimated_margin"))
