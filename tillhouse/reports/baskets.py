"""Market basket analysis. A basket is the set of stock codes sold on one invoice."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, try_divide

from tillhouse.functions.lines import is_known, is_sale
from tillhouse.operators.cooccurrence import find_frequent_pairs, find_frequent_itemsets
from tillhouse.operators.joins import LookupTable, lookup_join
from tillhouse.sources.scratch import materialize


def basket_pairs(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs in at least `min_baskets` baskets, with confidence both ways and lift."""
    basket_items, basket_count = _build_baskets(lines)
    support_counts = LookupTable.of(_frequent_items(basket_items, min_baskets))
    frequent_df = lookup_join(basket_items, support_counts, ["item"], "left_semi")
    pairs = find_frequent_pairs(frequent_df, min_baskets)
    for side in ("a", "b"):
        pairs = lookup_join(pairs, support_counts.named(side, f"with_{side}"), [side])
    conf_a_to_b = col("baskets") / col("with_a")
    conf_b_to_a = col("baskets") / col("with_b")
    return pairs.select(
        col("a").alias("stockcode_a"),
        col("b").alias("stockcode_b"),
        "baskets",
        conf_a_to_b.alias("confidence_a_to_b"),
        conf_b_to_a.alias("confidence_b_to_a"),
        (conf_a_to_b * basket_count / col("with_b")).alias("lift"),
    )


def frequent_itemsets(
    lines: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 5000)
) -> DataFrame:
    """Find bundle candidates: all itemsets of two or more products that meet both thresholds."""
    basket_items, basket_count = _build_baskets(lines)
    threshold = max(min_baskets, math.ceil(basket_count * min_support))
    frequent_df = lookup_join(
        basket_items, _frequent_items(basket_items, threshold), ["item"], "left_semi"
    )
    return find_frequent_itemsets(frequent_df, threshold).select(
        col("items").alias("stockcodes"),
        size("items").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(basket_count)).alias("support"),
    )


def _build_baskets(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (`basket`, `item`) pairs and the number of baskets."""
    sales = lines.filter(is_sale() & is_known("invoice", "stockcode"))
    basket_items = materialize(
        sales.select("invoice", "stockcode").toDF("basket", "item").distinct()
    )
    return basket_items, basket_items.select("basket").distinct().count()


def _frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    return basket_items.groupBy("item").count().filter(col("count") >= min_baskets)
