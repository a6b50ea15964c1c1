"""Repartitioning to increase parallelism for tables that are too small for Spark to split."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from tillhouse.sources.filesystem import FileSystem

# Spark's minimum file split size under the default configuration.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def spread(rows: DataFrame) -> DataFrame:
    """Repartition evenly if the input files would leave cores idle; return larger inputs as is."""
    spark = rows.sparkSession
    files = [unquote(uri) for uri in rows.inputFiles()]
    parallelism = spark.sparkContext.defaultParallelism
    if len(files) >= parallelism:
        return rows
    total_bytes = sum(FileSystem(spark, file).size(file) for file in files)
    return (
        rows.repartition(parallelism)
        if total_bytes < parallelism * _SMALLEST_SPLIT_BYTES
        else rows
    )
