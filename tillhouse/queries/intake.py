"""Queries over the archive of files delivered to the drop folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import intake
from tillhouse.sources.datasets import drop_files


def normalize_headers(spark: SparkSession, dataset: str) -> DataFrame:
    """Map each header spelling to its canonical column name."""
    return intake.count_header_spellings(drop_files(spark, dataset))


def header_drift_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Report each header layout with the columns that are missing or would be dropped."""
    return intake.header_drift(drop_files(spark, dataset))


def union_files(spark: SparkSession, dataset: str) -> DataFrame:
    """Union all loadable files by column name, keeping duplicate rows."""
    return intake.extract_archived_lines(drop_files(spark, dataset))


DUPLICATE_FILES_SQL = r"""
SELECT file_name, first(file_name) OVER (same ORDER BY arrived_at, file_name) AS original_file,
       strlen(csv_text) AS size_bytes, count(*) OVER same AS copies
FROM drop_files WHERE regexp_full_match(file_name, '[^./][^/]*\.csv') AND csv_text <> ''
WINDOW same AS (PARTITION BY csv_text)
QUALIFY file_name <> original_file
"""


def duplicate_files(spark: SparkSession, dataset: str) -> DataFrame:
    """Find files that were redelivered with identical content under a different name."""
    return intake.duplicate_files(drop_files(spark, dataset))


def late_arrival_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Summarize the lag between a sale and its record's arrival in the drop folder."""
    return intake.late_arrivals(drop_files(spark, dataset))
