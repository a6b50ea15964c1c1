"""Read datasets: folders with Parquet copies of the tables that the named queries run on."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import ARCHIVE_SCHEMA, CORE_SCHEMA, RAW_SCHEMA, STAGING_SCHEMA
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.warehouse import Warehouse

SCHEMAS = {
    "core_lines": CORE_SCHEMA,
    "staging_lines": STAGING_SCHEMA,
    "raw_lines": RAW_SCHEMA,
    "drop_files": ARCHIVE_SCHEMA,
    "drop_updates": ARCHIVE_SCHEMA,
    "regional_files": ARCHIVE_SCHEMA,
}


def get_table_path(dataset: str, name: str) -> str:
    return f"{dataset}/{name}.parquet"


def read_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(dataset, name))


def core_lines(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "core_lines")


def staging_lines(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "staging_lines")


def raw_lines(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "raw_lines")


def drop_files(spark: SparkSession, dataset: str) -> DataFrame:
    return read_table(spark, dataset, "drop_files")


def create_temp_warehouse(spark: SparkSession, dataset: str) -> Warehouse:
    """Create a temporary warehouse seeded with the dataset's core table.

    The dataset's files are neither copied nor modified.
    """
    warehouse = Warehouse(spark, create_scratch_folder(spark)).create_tables()
    warehouse.core.adopt(get_table_path(dataset, "core_lines"))
    return warehouse
