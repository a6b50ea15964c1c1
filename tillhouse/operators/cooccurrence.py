"""Exact item co-occurrence counts for baskets of any size.

Most baskets are small, so their pairs are counted locally at a bounded cost per row. A wide basket,
such as a stock take booked as one invoice, would have quadratic cost. Prefix filtering avoids that:
a pair that occurs in m baskets is still found if each item ignores its m - 1 widest baskets. The
ignored baskets are then probed for the candidate pairs only. See Chaudhuri, Ganti and Kaushik,
"A primitive operator for similarity joins in data cleaning" (2006).
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    zeroifnull,
)

from tillhouse.operators.columns import union_by_name
from tillhouse.operators.joins import LookupTable, lookup_join
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.session import settings, get_shuffle_partitions
from tillhouse.sources.scratch import materialize, materialize_with_metrics

WIDE_BASKET_THRESHOLD = 256

# Capping the ignored baskets per item bounds the probes per pair and keeps the counts exact.
_MAX_IGNORED = 16

_PAIR_COLUMNS = ["a", "b"]
_PAIRS_PER_TASK = 1_000_000


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, wide: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return item pairs `a` < `b` that share at least `min_baskets`, with their `baskets` count.

    `basket_items` must hold distinct (`basket`, `item`) rows and is read several times. The size
    threshold `wide` only selects the algorithm for each basket and does not affect the counts. The
    result is materialized.
    """
    spark = basket_items.sparkSession
    size = col("size")
    pair_count = zeroifnull(F.sum(size * (least(size, lit(wide)) - 1) / 2))
    sizes, metrics = materialize_with_metrics(
        _basket_sizes(basket_items), pairs=pair_count
    )
    wide_baskets = _wide_baskets(sizes, wide)
    with settings(spark, _pair_shuffle_conf(spark, metrics["pairs"])):
        if wide_baskets.row_count:
            counts = _count_with_prefix_filter(
                basket_items, wide_baskets, min_baskets, wide
            )
        else:
            counts = _count(_generate_small_basket_pairs(basket_items))
        return materialize(counts.filter(col("baskets") >= min_baskets))


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, wide: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return sorted sets of two or more `items` with a `baskets` count of at least `min_baskets`.

    Itemsets grow by one item per pass. A basket only generates a candidate if it contains two
    frequent itemsets that differ in their last item, so each pass reads less than the previous one.
    A small basket is represented as an array of items. A wide basket has one row per frequent
    itemset and is extended through joins, which distributes its work across all tasks.
    """
    pairs = find_frequent_pairs(basket_items, min_baskets, wide)
    level = pairs.select(array("a").alias("prefix"), col("b").alias("item"), "baskets")
    wide_baskets = _wide_baskets(_basket_sizes(basket_items), wide)
    wide_itemsets = None
    if wide_baskets.row_count:
        wide_items = materialize(
            lookup_join(basket_items, wide_baskets, ["basket"], "left_semi")
        )
        candidate_pairs = lookup_join(
            wide_items.select("basket", array("item").alias("prefix")),
            level,
            ["prefix"],
        )
        wide_itemsets = candidate_pairs.join(
            wide_items, ["basket", "item"], "left_semi"
        ).drop("baskets")
        basket_items = lookup_join(basket_items, wide_baskets, ["basket"], "left_anti")
    occurrences = _collect_basket_items(basket_items).withColumn(
        "prefix", F.slice("rest", 1, 0)
    )
    levels = [level]
    while True:
        occurrences = materialize(
            _prune_infrequent_extensions(_extend_prefixes(occurrences), level)
        )
        candidates = _extend_prefixes(occurrences).select(
            "prefix", explode("rest").alias("item")
        )
        if wide_itemsets is not None:
            wide_itemsets = materialize(
                _extend_wide_basket_itemsets(wide_itemsets, level)
            )
            candidates = candidates.union(wide_itemsets.select("prefix", "item"))
        frequent = _count(candidates).filter(col("baskets") >= min_baskets)
        level, metrics = materialize_with_metrics(frequent, sets=count("*"))
        levels.append(level)
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if metrics["sets"] <= len(levels) + 1:
            items = array_append("prefix", col("item")).alias("items")
            return union_by_name(levels).select(items, "baskets")


def _pair_shuffle_conf(spark: SparkSession, pairs: float) -> dict[str, object]:
    """Return shuffle settings that limit the number of pairs per task.

    Spark would otherwise size partitions by the baskets, which are far smaller than their pairs.
    """
    if pairs <= _PAIRS_PER_TASK:
        return {}
    num_partitions = max(
        math.ceil(pairs / _PAIRS_PER_TASK), get_shuffle_partitions(spark)
    )
    return {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }


def _basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(count("*").alias("size"))


def _wide_baskets(sizes: DataFrame, wide: int) -> LookupTable:
    return LookupTable.of(sizes.filter(col("size") > wide))


def _extend_wide_basket_itemsets(sets: DataFrame, level: DataFrame) -> DataFrame:
    """Extend each frequent itemset in a basket with the frequent extensions of its suffix.

    The suffix is the itemset without its first item.
    """
    frequent = LookupTable.of(level.select("prefix", "item"))
    basket_itemsets = materialize(
        lookup_join(sets, frequent, ["prefix", "item"], "left_semi")
    )
    itemset = array_append("prefix", col("item"))
    suffix = F.slice(itemset, 2, F.size("prefix")).alias("tail")
    with_suffix = basket_itemsets.select(
        "basket", "prefix", itemset.alias("whole"), suffix
    )
    candidates = lookup_join(with_suffix, frequent.named("tail", "item"), ["tail"])
    matched = candidates.join(
        basket_itemsets, ["basket", "prefix", "item"], "left_semi"
    )
    return matched.select("basket", col("whole").alias("prefix"), "item")


def _prune_infrequent_extensions(occurrences: DataFrame, level: DataFrame) -> DataFrame:
    """Filter `rest` to the items that extend `prefix` to a frequent itemset.

    Rows with fewer than two such items cannot be extended further and are dropped.
    """
    extensions = level.groupBy("prefix").agg(collect_list("item").alias("frequent"))
    joined = lookup_join(
        occurrences, extensions.filter(F.size("frequent") > 1), ["prefix"]
    )
    frequent_items = sort_array(array_intersect("frequent", "rest"))
    return joined.select("prefix", frequent_items.alias("rest")).filter(
        F.size("rest") > 1
    )


def _count(rows: DataFrame) -> DataFrame:
    return rows.groupBy(rows.columns).agg(count("*").alias("baskets"))


def _collect_basket_items(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("rest")
    )


def _items_after(index_col: str) -> Column:
    return F.slice("rest", col(index_col) + 2, F.size("rest"))


def _extend_prefixes(occurrences: DataFrame) -> DataFrame:
    """Emit one row per item in `rest`, appending it to `prefix` and keeping the items after it."""
    exploded = occurrences.select("*", posexplode("rest").alias("index", "item"))
    return exploded.select(
        array_append("prefix", col("item")).alias("prefix"),
        _items_after("index").alias("rest"),
    )


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    exploded = _collect_basket_items(basket_items).select(
        "rest", posexplode("rest").alias("index", "a")
    )
    return exploded.select("a", explode(_items_after("index")).alias("b"))


def _generate_tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs from prefix-filtered wide baskets, in tiles distributed across all tasks."""
    num_chunks = ceil(col("size") / tile_size).cast("int")
    chunks = basket_items.groupBy(
        "basket",
        num_chunks.alias("chunks"),
        pmod(F.hash("item"), num_chunks).alias("own"),
    ).agg(collect_list("item").alias("items"))
    replicated = chunks.select(
        "basket", "own", explode(sequence(lit(0), col("chunks") - 1)), "items"
    )

    tile_keys = ["basket", "row", "column"]
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)
    left = replicated.toDF("basket", "row", "column", "a").repartition(
        num_partitions, *tile_keys
    )
    right = replicated.toDF("basket", "column", "row", "b").repartition(
        num_partitions, *tile_keys
    )
    pairs = (
        left.join(right, tile_keys)
        .withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
    )
    return pairs.filter(col("a") < col("b")).select(_PAIR_COLUMNS)


def _count_with_prefix_filter(
    basket_items: DataFrame, wide_baskets: LookupTable, min_baskets: int, tile_size: int
) -> DataFrame:
    """Return exact counts for all pairs that could reach `min_baskets`."""
    with_sizes = lookup_join(basket_items, wide_baskets, ["basket"], "left")
    wide_items = materialize(with_sizes.filter(col("size").isNotNull()))
    ignored_per_item = min(min_baskets - 1, _MAX_IGNORED)
    ignored = top_k_per_group(
        wide_items, ["item"], [desc("size"), "basket"], ignored_per_item
    )
    prefix_filtered = wide_items.join(ignored, ["basket", "item"], "left_anti")
    small_basket_items = with_sizes.filter(isnull("size"))
    pairs = _generate_small_basket_pairs(small_basket_items).union(
        _generate_tiled_pairs(prefix_filtered, tile_size)
    )
    max_missed = min(wide_baskets.row_count, 2 * ignored_per_item)
    partial_counts = materialize(
        _count(pairs).filter(col("baskets") + max_missed >= min_baskets)
    )

    wide_counts = LookupTable.of(wide_items.groupBy("item").count())
    for side in _PAIR_COLUMNS:
        partial_counts = lookup_join(
            partial_counts, wide_counts.named(side, f"wide_{side}"), [side], "left"
        )
    max_additional = least(zeroifnull("wide_a"), zeroifnull("wide_b"))
    candidates = materialize(
        partial_counts.filter(col("baskets") + max_additional >= min_baskets)
    )

    def probe_ignored_baskets(side: str, other_side: str) -> DataFrame:
        baskets = ignored.select(col("item").alias(side), "basket")
        probes = lookup_join(
            candidates.filter(max_additional > 0).select(_PAIR_COLUMNS), baskets, [side]
        )
        other_items = wide_items.select("basket", col("item").alias(other_side))
        return probes.join(other_items, ["basket", other_side], "left_semi")

    missed = (
        probe_ignored_baskets("a", "b")
        .unionByName(probe_ignored_baskets("b", "a"))
        .distinct()
    )
    counts = union_by_name([candidates, missed.withColumn("baskets", lit(1))])
    return counts.groupBy(_PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))
