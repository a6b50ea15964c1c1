"""Find all string pairs at edit distance 1 without a cross join.

Two such strings become equal when one character is deleted from the longer, or from both at the
same position. Each string is therefore indexed by the hashes of its deletion variants and joined
on them. Matching hashes indicate a true pair, so cost scales with output, not shared prefixes.

Hashing every deletion variant of a long string would take quadratic time, so strings are split
into blocks: the text around a block is hashed once, and each deletion rehashes only the block.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)

from tillhouse.operators.columns import symmetrize_pairs
from tillhouse.sources.scratch import materialize

_BLOCK_SIZE = 64


def find_one_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return row pairs whose `text_col` differs by one inserted, deleted or substituted code point.

    Values must be distinct. Every column is returned twice, suffixed `_a` for the string that
    sorts first and `_b` for the other.
    """
    texts_df = materialize(df.withColumn("_id", xxhash64(text_col)))
    id_pairs_df = _find_matching_id_pairs(
        texts_df.select("_id", col(text_col).alias("text"))
    )
    candidates_df = symmetrize_pairs(id_pairs_df.toDF("_id_a", "_id_b")).distinct()
    a_df, b_df = (
        texts_df.toDF(*(f"{name}_{suffix}" for name in texts_df.columns))
        for suffix in "ab"
    )
    text_a = col(f"{text_col}_a")
    text_b = col(f"{text_col}_b")
    # Verify the edit distance to rule out hash collisions.
    is_match = (text_a < text_b) & (levenshtein(text_a, text_b, 1) == 1)
    return (
        candidates_df.join(a_df, "_id_a")
        .join(b_df, "_id_b")
        .filter(is_match)
        .drop("_id_a", "_id_b")
    )


def _find_matching_id_pairs(texts_df: DataFrame) -> DataFrame:
    block, position = col("block"), col("place")
    deletion_variant = concat(left(block, position - 1), substr(block, position + 1))
    variants_df = (
        _split_into_blocks(texts_df, missing=0)
        .withColumn("place", explode(sequence(lit(1), F.length(block))))
        .select(xxhash64("context", deletion_variant).alias("hash"), "place", "_id")
    )
    originals_df = _split_into_blocks(texts_df, missing=1).select(
        xxhash64("context", block).alias("hash"), "_id"
    )

    left_df = variants_df.toDF("hash", "place", "one")
    right_df = variants_df.toDF("hash", "place", "other")
    # Force sort-merge joins: Spark's size estimates ignore the explode, so it would broadcast these.
    substitutions_df = left_df.join(right_df.hint("merge"), ["hash", "place"]).filter(
        col("one") < col("other")
    )
    deletions_df = left_df.join(
        originals_df.toDF("hash", "other").hint("merge"), "hash"
    )
    return substitutions_df.select("one", "other").union(
        deletions_df.select("one", "other")
    )


def _split_into_blocks(texts_df: DataFrame, missing: int) -> DataFrame:
    """Return one row per `block` of each string, with a hash of its surrounding `context`.

    With `missing=1`, a string is split as if one character had been deleted from that block, so
    its context matches that of a string one character longer.
    """
    text = col("text")
    length = col("length")
    start = col("start")
    block_starts = explode(sequence(lit(0), length - 1, lit(_BLOCK_SIZE)))
    with_length_df = texts_df.withColumn("length", F.length(text) + missing).filter(
        length > 0
    )
    block_length = least(lit(_BLOCK_SIZE), length - start) - missing
    context_hash = xxhash64(
        length, start, left(text, start), substr(text, start + block_length + 1)
    )
    return with_length_df.withColumn("start", block_starts).select(
        "_id",
        context_hash.alias("context"),
        substr(text, start + 1, block_length).alias("block"),
    )
