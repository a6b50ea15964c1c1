"""Column reordering and schema alignment for DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, stack
from pyspark.sql.types import StructType


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match `schema`, dropping extras and adding missing ones as null."""
    existing_cols = set(df.columns)
    missing_cols = {
        field.name: lit(None) for field in schema if field.name not in existing_cols
    }
    casts = (
        f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return df.withColumns(missing_cols).selectExpr(*casts)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row twice: unchanged, and with the values of its first two columns swapped."""
    left, right, *other_cols = pairs.columns
    return pairs.select(
        stack(lit(2), left, right, right, left).alias(left, right), *other_cols
    )
