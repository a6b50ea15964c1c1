"""Load a folder of CSV exports into the core table, auditing every file.

Each step is atomic and safe to retry, so an interrupted load can be completed by rerunning it,
and multiple loads can run concurrently against the same warehouse.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import clean_lines
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.screening import (
    CleaningOptions,
    ValidationResult,
    validate_structure,
    screen_values,
    exclude_recalled_files,
)
from tillhouse.plans.audit import (
    LoadReport,
    changed_files,
    file_statuses,
    log_rejections,
    record_load,
)
from tillhouse.plans.promotion import promote
from tillhouse.schema import LINE_COLUMNS
from tillhouse.sources.csv_records import parse_record_fields, is_record
from tillhouse.sources.drop_folder import (
    DroppedFile,
    batch_files,
    list_files,
    create_listing_df,
    read_records,
    materialize_listing,
    none_if_empty,
)
from tillhouse.sources.filesystem import escape_glob
from tillhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FileValidator = Callable[[DataFrame], ValidationResult]


def folder_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of every file in the folder, materializing one batch at a time."""
    return union_by_name(
        materialize(records_df) for _, records_df in _read_file_batches(spark, folder)
    )


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw fields and lineage from the folder's well-formed files, matching columns by name."""
    batch_dfs = (
        validate_structure(records_df).lines
        for _, records_df in _read_file_batches(spark, folder)
    )
    return union_by_name(batch_dfs).drop("arrived_at")


def read_folder(
    spark: SparkSession,
    folder: str,
    options: CleaningOptions = CleaningOptions(),
    recalled_df: DataFrame | None = None,
) -> DataFrame:
    """Read cleaned lines from the folder's valid files, for jobs other than the load.

    Every rejected file is logged. An unreadable file raises an error.
    """
    batch_dfs = []
    for files, records_df in _read_file_batches(spark, folder):
        validation = exclude_recalled_files(
            screen_values(records_df, options), recalled_df
        )
        log_rejections(
            file_statuses(create_listing_df(spark, files), validation.verdicts)
        )
        batch_dfs.append(validation.lines)
    return union_by_name(batch_dfs).drop("arrived_at")


def preview_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return every record in the folder, cleaned as in a load, without rejecting any files."""
    raw_df = parse_record_fields(folder_records(spark, folder))
    return clean_lines(raw_df.filter(is_record())).select(*LINE_COLUMNS)


def stage_files(
    spark: SparkSession,
    folder: str,
    warehouse_path: str,
    options: CleaningOptions = CleaningOptions(),
) -> LoadReport:
    """Clean, stage and audit the folder's files without promoting them to core."""
    warehouse = Warehouse(spark, warehouse_path).create_tables()
    listed_at = datetime.now(UTC)
    files = list_files(spark, folder)
    with scratch_scope(spark):
        statuses_df = stage_valid_files(
            warehouse, folder, files, partial(screen_values, options=options)
        )
        return record_load(warehouse, statuses_df, listed_at, options)


def run_load(
    spark: SparkSession,
    folder: str,
    warehouse_path: str,
    options: CleaningOptions = CleaningOptions(),
    only_changed: bool = False,
) -> LoadReport:
    """Stage and promote the folder's files, along with any rows an earlier run left in staging.

    A folder without CSV files leaves the warehouse untouched. `only_changed` skips files whose
    current version has already been validated according to the audit table; see `changed_files`.
    """
    warehouse = Warehouse(spark, warehouse_path).create_tables()
    listed_at = datetime.now(UTC)
    files = none_if_empty(list_files(spark, folder))
    if not files:
        logger.warning("There are no CSV files in %s", folder)
        return LoadReport()
    with scratch_scope(spark):
        if only_changed:
            listing_df = materialize_listing(spark, files)
            files = none_if_empty(changed_files(warehouse, folder, listing_df, options))
        if not files:
            return LoadReport(rows_inserted=promote(warehouse).row_count)
        statuses_df = stage_valid_files(
            warehouse, folder, files, partial(screen_values, options=options)
        )
        return record_load(
            warehouse, statuses_df, listed_at, options, promote(warehouse)
        )


def stage_valid_files(
    warehouse: Warehouse,
    folder: str,
    files: Iterable[DroppedFile],
    validator: FileValidator,
) -> DataFrame:
    """Append the files that pass `validator` to staging and return the status of every file."""
    spark = warehouse.spark
    statuses_path = f"{create_scratch_folder(spark)}/statuses"
    for batch in batch_files(files):
        with scratch_scope(spark):
            lines_df, statuses_df = validate_file_batch(
                warehouse, folder, batch, validator
            )
            warehouse.staging.append(lines_df)
            statuses_df.write.parquet(statuses_path, mode="append")
    return spark.read.schema(statuses_df.schema).parquet(escape_glob(statuses_path))


def validate_file_batch(
    warehouse: Warehouse,
    folder: str,
    files: list[DroppedFile],
    validator: FileValidator,
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of valid, non-recalled files and the status of every file."""
    records_df = read_records(warehouse.spark, folder, files, skip_unreadable=True)
    validation = exclude_recalled_files(validator(records_df), warehouse.recalled())
    return validation.lines, file_statuses(
        create_listing_df(warehouse.spark, files), validation.verdicts
    )


def _read_file_batches(
    spark: SparkSession, folder: str
) -> Iterator[tuple[list[DroppedFile], DataFrame]]:
    for files in batch_files(list_files(spark, folder)):
        yield files, read_records(spark, folder, files)
