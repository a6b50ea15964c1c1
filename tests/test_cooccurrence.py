"""Test partition sizing for co-occurrence pair counting."""

from itertools import combinations

from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_rows
from tillhouse.operators import cooccurrence


def test_partitions_are_sized_by_pair_count(spark, monkeypatch):
    def count_spy(df):
        sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_count(df)

    sizes, original_count = [], cooccurrence._count
    monkeypatch.setattr(cooccurrence, "_count", count_spy)
    monkeypatch.setattr(cooccurrence, "_PAIRS_PER_TASK", 5_000)
    basket_items_df = spark.range(10_000).selectExpr(
        "id div 20 AS basket", "id % 20 AS item"
    )
    pairs_df = cooccurrence.find_frequent_pairs(basket_items_df, 3)
    assert_rows(pairs_df, [(a, b, 500) for a, b in combinations(range(20), 2)])
    assert max(sizes) < 2 * 5_000
