"""Reprocess files that were rejected only because of their date format."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.date_formats import exact_file_date_format
from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.screening import (
    FATAL_VALUE,
    CleaningOptions,
    screen_guessing_dates,
)
from tillhouse.plans.audit import LoadReport, record_load
from tillhouse.plans.load import stage_valid_files
from tillhouse.plans.promotion import promote
from tillhouse.schema import UNKNOWN
from tillhouse.sources.drop_folder import (
    iter_listing_files,
    list_files,
    materialize_listing,
    none_if_empty,
)
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.warehouse import Warehouse


def reprocess_rejected_files(
    spark: SparkSession, drop_folder: str, location: str, fill: str = UNKNOWN
) -> LoadReport:
    """Reload each file last rejected for a fatal value if a single format parses all its dates.

    The highest-priority matching format is applied to the whole file and recorded in the audit
    table. Files with any other error are rejected again, with the reason. As in any load, only new
    keys are inserted, so rerunning this inserts nothing.
    """
    warehouse = Warehouse(spark, location)
    listed_at = datetime.now(UTC)
    audit_df = warehouse.audit.read().select("source_file", "listed_at", "status")
    latest_df = last_per_key(audit_df, ["source_file"], ["listed_at"])
    rejected_df = latest_df.filter(col("status") == FATAL_VALUE)
    with scratch_scope(spark):
        listing_df = materialize_listing(spark, list_files(spark, drop_folder))
        files = none_if_empty(
            iter_listing_files(listing_df.join(rejected_df, "source_file", "left_semi"))
        )
        if not files:
            return LoadReport()
        validate_files = partial(
            screen_guessing_dates, guess=exact_file_date_format, fill=fill
        )
        statuses = stage_valid_files(warehouse, drop_folder, files, validate_files)
        options = CleaningOptions(fill, infer_dates=True)
        return record_load(warehouse, statuses, listed_at, options, promote(warehouse))
