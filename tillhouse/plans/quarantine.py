"""Quarantine files that fail validation."""

from pyspark.sql import DataFrame

from tillhouse.operators.cleaning import (
    clean_lines,
    summarize_file_validation,
    reject_bad_files,
)
from tillhouse.plans.publishing import publish_table
from tillhouse.sources.scratch import materialize


def quarantine_bad_files(raw_df: DataFrame, output_path: str) -> DataFrame:
    """Write cleaned records to the `accepted` and `rejected` tables; return per-file results."""
    cleaned_df = materialize(clean_lines(raw_df))
    accepted_df, rejected_df = reject_bad_files(cleaned_df)
    publish_table(accepted_df, f"{output_path}/accepted")
    publish_table(rejected_df, f"{output_path}/rejected")
    return summarize_file_validation(cleaned_df)
