"""Tests that compare the generic operators with brute-force implementations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, when

from tests.comparing import assert_rows, collect_rows
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import find_frequent_pairs, find_frequent_itemsets
from tillhouse.operators.joins import LookupTable, lookup_join
from tillhouse.operators.ordering import add_running_aggregates, add_row_numbers
from tillhouse.operators.typos import find_one_edit_pairs


def get_max_partition_share(df):
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.fixture
def skewed(spark):
    """Return 8,000 rows, of which half have key 0 and a few have a null key."""
    return spark.range(8000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 400, 1)) AS key"
    )


@pytest.mark.usefixtures("at_both_sizes")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, how):
    lookup_df = spark.range(300).selectExpr("id DIV 2 AS key", "id AS value")
    assert_rows(
        lookup_join(skewed, lookup_df, ["key"], how),
        collect_rows(skewed.join(broadcast(lookup_df), "key", how)),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_is_distributed_across_partitions(spark, skewed):
    lookup_df = spark.range(400).selectExpr("id AS key")
    assert get_max_partition_share(skewed.join(lookup_df, "key")) > 0.5
    assert get_max_partition_share(lookup_join(skewed, lookup_df, ["key"])) < 0.3
    assert (
        get_max_partition_share(
            lookup_join(skewed.select("key").repartition(64), lookup_df, ["key"])
        )
        < 0.3
    )
    running_df = add_running_aggregates(
        skewed.dropna(), ["key"], ["id"], sum_before={"before": lit(1)}
    )
    assert get_max_partition_share(running_df.filter("before >= 0")) < 0.3
    assert (
        get_max_partition_share(
            add_row_numbers(skewed, ["key", "id"], "n").filter("n > 0")
        )
        < 0.3
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_rows_are_numbered_without_gaps(skewed):
    sorted_rows = sorted(
        collect_rows(skewed.dropna()), key=lambda row: (row[1], -row[0])
    )
    numbered_df = add_row_numbers(skewed.dropna(), ["key", -col("id")], "position")
    assert_rows(
        numbered_df, [(position, *row) for position, row in enumerate(sorted_rows, 1)]
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_running_aggregates_span_partition_boundaries(skewed):
    rows = sorted(collect_rows(skewed.dropna()))
    group_sizes = Counter(key for _, key in rows)
    running_sums = Counter()
    running_maxes = {}
    expected = []
    for row_id, key in rows:
        expected.append(
            (row_id, key, running_sums[key], running_maxes.get(key), group_sizes[key])
        )
        running_sums[key] += row_id
        running_maxes |= {key: row_id} if row_id < 50 else {}
    running_df = add_running_aggregates(
        skewed.dropna(),
        ["key"],
        ["id"],
        sum_before={"sum": col("id")},
        max_before={"mark": when(col("id") < 50, col("id"))},
        sum_of_group={"rows": lit(1)},
    )
    assert_rows(running_df, expected)


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_finds_all_pairs_with_edit_distance_one(spark):
    rng, alphabet = random.Random(2), "aab é🎁"
    texts = {"".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(200)}
    for length in (63, 64, 65, 128, 129, 3000):
        base = "".join(rng.choices(alphabet, k=length))
        texts.add(base)
        for i in {0, 1, 62, 63, 64, 65, length - 1, length}:
            texts |= {
                base[:i] + inserted + base[i + num_deleted :]
                for inserted, num_deleted in [("", 1), ("X", 0), ("X", 1)]
            }
    pairs_df = find_one_edit_pairs(
        spark.createDataFrame([[text] for text in texts], "text string"), "text"
    )
    assert_rows(
        pairs_df,
        [p for p in itertools.combinations(sorted(texts), 2) if is_one_edit_apart(*p)],
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(400), 400)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(400, 600)),
        (1000, 1000),
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_rows(
        result_df,
        [
            (node, min(component))
            for node, component in components.items()
            if len(component) > 1
        ],
    )


def generate_baskets(spark, sizes, num_items):
    rng = random.Random(7)
    baskets = [
        sorted(f"p{item}" for item in rng.sample(range(num_items), size))
        for size in sizes
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return baskets, spark.createDataFrame(rows, "basket int, item string")


@pytest.mark.parametrize("min_baskets, wide", [(3, 100), (3, 5), (1, 5), (5, 1)])
def test_frequent_pairs_are_exact_for_any_basket_size(spark, min_baskets, wide):
    baskets, basket_items_df = generate_baskets(
        spark, [60, 45, 30, 30, 12, 8, 6, *[1, 2, 4, 5] * 20], 60
    )
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert_rows(find_frequent_pairs(basket_items_df, min_baskets, wide), expected)


def test_full_catalog_baskets_do_not_cause_pair_explosion(spark):
    full_catalog_df = spark.range(400_000).selectExpr(
        "-1 - id % 2 AS basket", "string(id DIV 2) AS item"
    )
    basket_items_df = full_catalog_df.union(
        spark.range(3).selectExpr("0", "string(id)")
    )
    assert_rows(
        find_frequent_pairs(basket_items_df, 3),
        [("0", "1", 3), ("0", "2", 3), ("1", "2", 3)],
    )


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets, basket_items_df = generate_baskets(spark, [13, 10, 10, *[2, 3, 5] * 8], 13)
    subsets = (
        s
        for b in baskets
        for size in range(2, 14)
        for s in itertools.combinations(b, size)
    )
    expected = [
        (items, count) for items, count in Counter(subsets).items() if count >= 3
    ]
    assert max(len(items) for items, _ in expected) >= 7
    assert_rows(find_frequent_itemsets(basket_items_df, 3, wide=6), expected)


def test_itemsets_are_exact_for_large_basket_of_frequent_items(spark):
    """Each group of three items forms two small baskets, and one large basket holds all items."""
    basket_items_df = spark.range(51_000).selectExpr(
        "explode(array(-1, 2 * (id DIV 3), 2 * (id DIV 3) + 1)) AS basket", "id AS item"
    )
    result_df = (
        find_frequent_itemsets(basket_items_df, 3)
        .groupBy(F.size("items"), "baskets")
        .count()
    )
    assert_rows(result_df, [(2, 3, 51_000), (3, 3, 17_000)])


def test_lookup_table_size_includes_binary_columns(spark):
    assert (
        LookupTable.of(spark.range(3).select(lit(b"x" * 1000).alias("data"))).size_bytes
        > 3000
    )


def test_deletion_variants_are_not_broadcast(spark, capsys):
    find_one_edit_pairs(
        spark.createDataFrame([["mug"], ["jug"]], "text string"), "text"
    ).explain()
    joins = [
        line for line in capsys.readouterr().out.splitlines() if "Join [hash#" in line
    ]
    assert joins and not any("Broadcast" in join for join in joins)
