"""DataFrame helpers for keying documents and for joining and materializing their results."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tillhouse.operators.joins import bloom_join
from tillhouse.session import settings
from tillhouse.sources.filesystem import escape_glob
from tillhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope

# Composite document key. The variant separates results when one ID appears with different texts.
DOCUMENT_KEY = ["doc_id", "variant"]
DOCUMENT_KEY_SCHEMA = "doc_id long, variant int"


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def document_key() -> list[Column]:
    return [col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("variant")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key and text bytes of every document with a non-null ID."""
    return docs.filter(col("doc_id").isNotNull()).select(*document_key(), text_bytes())


def get_unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of that name."""
    temp_name = get_unique_column_name(df, "record")
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_results(
    docs: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join `results_df` and add columns built from each result struct (null if unmatched)."""
    temp_name = get_unique_column_name(docs, "finding")
    result_struct = col(temp_name)
    join_conditions = [
        key == result_struct[field] for key, field in zip(document_key(), DOCUMENT_KEY)
    ]
    joined_df = docs.join(
        results_df.select(struct("*").alias(temp_name)), join_conditions, "left"
    )
    return joined_df.withColumns(dict(build_columns(result_struct))).drop(temp_name)


def join_sparse_results(
    docs: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Like `join_results` for materialized results, but most unmatched documents skip the shuffle."""
    keyed_df = docs.select(*document_key(), struct("*").alias("row"))
    candidates_df, unmatched_df = (
        bloom_join(keyed_df, results_df, "doc_id", join_type).select("row.*")
        for join_type in ("semi", "anti")
    )
    defaults_df = unmatched_df.withColumns(
        dict(build_columns(lit(None).cast(results_df.schema)))
    )
    return join_results(candidates_df, results_df, build_columns).union(defaults_df)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files when each job ends, not at garbage collection."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder and delete the shuffle files used to compute it."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Like `settle`, but also delete the intermediate scratch tables that `compute` created."""
    with keeping_only(spark) as materialize_result:
        return materialize_result(compute())


@contextmanager
def keeping_only(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `settle`. Other scratch tables from this context are deleted on exit."""
    folder = create_scratch_folder(spark)
    counter = count()

    def materialize_result(df: DataFrame) -> DataFrame:
        path = f"{folder}/rows-{next(counter)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(escape_glob(path))

    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        yield materialize_result
