"""Joins that broadcast only data of measured or bounded size, and salt hot keys otherwise."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    substring,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize, materialize_with_metrics

# Session config key for the maximum size, in bytes, that these joins will broadcast.
BROADCAST_LIMIT_KEY = "spark.tillhouse.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 16

# Approximate cap on key ranges per batch. Fewer ranges would be wider and prune less.
_MAX_KEY_RANGES = 64
_MAX_PREFIX_LENGTH = 12


def _estimate_hash_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of `df` as an in-memory hash table."""
    row_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_VALUE * len(df.columns))
    for field in df.schema:
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType) or not isinstance(
            data_type, AtomicType
        ):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return coalesce(F.sum(row_bytes), lit(0))


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT))
    )


def prefilter_by_keys(target_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter `target_df` to the keys in `batch_df` without shuffling it, allowing false positives.

    A batch is tiny compared with its target table, so the table should be filtered before the
    join. The batch's keys are packed into a Bloom filter with a fixed number of 64-bit words,
    which fits the broadcast limit for any batch. At the default limit, ten million keys give a
    false positive rate of about 1%; far more keys only make the filter less selective.

    If the target's files exceed the broadcast limit, range predicates on the batch's string keys
    are applied first, so Spark can skip row groups and pages using Parquet statistics.
    """
    if _estimate_file_bytes(target_df) > _get_broadcast_limit(batch_df):
        target_df = target_df.filter(
            _any_of([col(key).between(*r) for r in _compute_key_ranges(batch_df, key)])
        )
    return bloom_join(target_df, batch_df, key, "left_semi")


def bloom_join(
    target_df: DataFrame, batch_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Return target rows that pass (`semi`) or fail (`anti`) a Bloom filter of the batch's keys."""
    num_words = max(1, _get_broadcast_limit(batch_df) // _BYTES_PER_ROW)
    word_index = pmod(xxhash64(key), lit(num_words))
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, hash(`{key}`) >> {n} & 63)" for n in (0, 6, 12, 18))
    )
    bloom_df = batch_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return target_df.join(broadcast(bloom_df), might_contain, how)


def _estimate_file_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, or 0 for non-file sources, whose collation may differ."""
    if not len(df._jdf.inputFiles()):
        return 0
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _compute_key_ranges(batch_df: DataFrame, key: str) -> list[tuple[str, str]]:
    """Return the min and max key per prefix, using the longest prefix within `_MAX_KEY_RANGES`."""
    prefixes = [substring(key, 1, length) for length in range(_MAX_PREFIX_LENGTH + 1)]
    counts = batch_df.agg(*map(approx_count_distinct, prefixes)).first()
    longest_prefix = [
        prefix for prefix, count in zip(prefixes, counts) if count <= _MAX_KEY_RANGES
    ][-1]
    return [
        row[1:]
        for row in batch_df.groupBy(longest_prefix)
        .agg(F.min(key), F.max(key))
        .collect()
    ]


def _any_of(conditions: list[Column]) -> Column:
    """OR the conditions as a balanced tree to limit recursion depth in Spark and Parquet."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def filter_by_keys(target_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows of `target_df` whose key occurs in `batch_df`."""
    keys_df = batch_df.select(key).distinct()
    return prefilter_by_keys(target_df, batch_df, key).join(keys_df, key, "left_semi")


@dataclass(frozen=True)
class LookupTable:
    """A materialized DataFrame with size statistics, reusable across lookup joins."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "LookupTable":
        materialized_df, metrics = materialize_with_metrics(
            df, count=F.count("*"), size=_estimate_hash_table_bytes(df)
        )
        return cls(materialized_df, metrics["count"], metrics["size"])

    def named(self, *columns: str) -> "LookupTable":
        return replace(self, rows=self.rows.toDF(*columns))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | LookupTable,
    join_keys: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df`, whose keys may be heavily skewed, to a `lookup` table with few rows per key.

    `how` is inner, left, left_semi or left_anti. The lookup is eagerly materialized and measured.
    If it is too large to broadcast, each hot key is salted in proportion to its row count.
    Finding hot keys takes an extra scan of `df`, so materialize it first if it is expensive.
    """
    if isinstance(lookup, DataFrame):
        lookup = LookupTable.of(lookup)
    if lookup.size_bytes <= _get_broadcast_limit(df):
        return df.join(broadcast(lookup.rows), join_keys, how)
    return _salted_join(df, lookup.rows, join_keys, how)


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Left or left_anti join an unskewed `df` to a lookup table that matches few of its rows.

    If the lookup is too large to broadcast, only the rows that pass its Bloom filter are shuffled.
    """
    lookup = LookupTable.of(lookup_df)
    if lookup.size_bytes <= _get_broadcast_limit(df):
        return lookup_join(df, lookup, [join_key], how)
    candidates_df, unmatched_df = (
        bloom_join(df, lookup.rows, join_key, join_type)
        for join_type in ("semi", "anti")
    )
    joined_df = candidates_df.join(lookup.rows.hint("merge"), join_key, how)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    hot_keys_df = broadcast(_find_hot_keys(df, join_keys))
    num_salts = coalesce("_ways", lit(1))
    hashable_columns = [
        name for name, data_type in df.dtypes if "map<" not in data_type
    ]
    # The partition ID separates exact duplicates and, unlike a random salt, is stable on retry.
    salt = pmod(F.hash(*hashable_columns, spark_partition_id()), num_salts)
    salted_df = df.join(hot_keys_df, join_keys, "left").select(
        *df.columns, salt.alias("_salt")
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_df = lookup_df.join(hot_keys_df, join_keys, "left").select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Find keys that fill over a quarter of a shuffle partition (at most four per partition)."""
    counts_df, metrics = materialize_with_metrics(
        df.groupBy(join_keys).count(), rows=F.sum("count")
    )
    threshold = max(
        1.0, (metrics["rows"] or 0) / get_shuffle_partitions(df.sparkSession) / 4
    )
    num_salts = ceil(col("count") / threshold).cast("int")
    return materialize(
        counts_df.filter(col("count") > threshold).select(
            *join_keys, num_salts.alias("_ways")
        )
    )


def partial_broadcast_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    key_counts_df: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `df` to a lookup table when most rows match a small subset of it.

    If the lookup is too large to broadcast, the most frequent keys that fit are broadcast and only
    rows with rarer keys are shuffled. `key_counts_df` holds each key's `count` in `df`.
    """
    lookup = LookupTable.of(lookup_df)
    broadcast_limit = _get_broadcast_limit(df)
    if lookup.size_bytes <= broadcast_limit:
        return lookup_join(df, lookup, [join_key], how)
    # Leave 20% headroom in case the rows for frequent keys are larger than average.
    max_keys = 0.8 * lookup.row_count * broadcast_limit / lookup.size_bytes
    frequent_keys_df = _most_frequent_keys(materialize(key_counts_df), max_keys).select(
        join_key
    )
    frequent_lookup = LookupTable.of(
        lookup_join(lookup.rows, frequent_keys_df, [join_key], "left_semi")
    )
    infrequent_df = lookup_join(df, frequent_lookup, [join_key], "left_anti").join(
        lookup.rows.hint("merge"), join_key, how
    )
    return lookup_join(df, frequent_lookup, [join_key]).unionByName(infrequent_df)


def _most_frequent_keys(key_counts_df: DataFrame, capacity: float) -> DataFrame:
    """Return at most `capacity` keys with the highest counts.

    The collected histogram is small: n rows yield fewer than sqrt(2n) distinct counts.
    """
    for count, num_keys in sorted(
        key_counts_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        capacity -= num_keys
        if capacity < 0:
            return key_counts_df.filter(col("count") > count)
    return key_counts_df
