"""File-level CSV validation. Each file is accepted or rejected as a whole."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from tillhouse.operators.cleaning import clean_lines
from tillhouse.operators.date_formats import infer_file_date_format, standardize_dates
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import LINE_COLUMNS, LINEAGE_COLUMNS, UNKNOWN
from tillhouse.session import settings
from tillhouse.sources.csv_records import parse_record_fields, is_record
from tillhouse.sources.scratch import materialize

LOADED = "loaded"
EMPTY = "empty"
MISSING_COLUMN = "missing_column"
MALFORMED = "malformed"
FATAL_VALUE = "fatal_value"
UNREADABLE = "unreadable"
RECALLED = "recalled"

# Spark's default 4 MB open cost would pack the largest of the small files into one task.
# In practice, opening a file costs about as much as cleaning this amount of text.
_SIZE_BALANCED_READ_CONF = {"spark.sql.files.openCostInBytes": "32k"}


@dataclass(frozen=True)
class CleaningOptions:
    """`fill` replaces missing text. `infer_dates` enables per-file date format inference."""

    fill: str = UNKNOWN
    infer_dates: bool = False


@dataclass(frozen=True)
class ValidationResult:
    """The `lines` of the valid files, and one validation result per file in `verdicts`.

    Each result has a `status`, the number of `records`, a `digest` and any inferred `date_format`.
    """

    lines: DataFrame
    verdicts: DataFrame


def validate_structure(records: DataFrame) -> ValidationResult:
    """Accept well-formed files that have all required columns, leaving their fields raw."""
    return _validate_files(parse_record_fields(records).withColumn("fatal", lit(False)))


def screen_values(
    records: DataFrame, options: CleaningOptions = CleaningOptions()
) -> ValidationResult:
    """Accept structurally valid files with no fatal values, and clean and cast their lines."""
    if options.infer_dates:
        return screen_guessing_dates(records, infer_file_date_format, options.fill)
    return _validate_files(clean_lines(parse_record_fields(records), options.fill))


def screen_guessing_dates(
    records: DataFrame, guess: Callable[[DataFrame], DataFrame], fill: str = UNKNOWN
) -> ValidationResult:
    """Validate like `screen_values`, using the `date_format` that `guess` infers for each file."""
    raw_df = _materialize_parsed_rows(parse_record_fields(records))
    formats_df = materialize(
        guess(raw_df.filter(is_record())).select("source_file", "date_format")
    )
    validation = _validate_files(
        clean_lines(materialize(standardize_dates(raw_df, formats_df)), fill)
    )
    file_results_df = validation.verdicts.drop("date_format").join(
        formats_df, "source_file", "left"
    )
    return ValidationResult(validation.lines, file_results_df)


def exclude_recalled_files(
    validation: ValidationResult, recalled_df: DataFrame | None
) -> ValidationResult:
    """Exclude recalled files whose `digest` has not changed since the recall."""
    if recalled_df is None:
        return validation
    join_keys = ["source_file", "digest"]
    overrides_df = recalled_df.select(
        *join_keys, lit(RECALLED).alias("override")
    ).distinct()
    file_results_df = validation.verdicts.join(overrides_df, join_keys, "left")
    excluded_df = file_results_df.filter(col("override").isNotNull()).select(
        "source_file"
    )
    return ValidationResult(
        lookup_join(validation.lines, excluded_df, ["source_file"], "left_anti"),
        file_results_df.withColumn("status", coalesce("override", "status")).drop(
            "override"
        ),
    )


def file_status() -> Column:
    """Aggregate a file's flagged rows, header included, to its first failed check or `LOADED`."""
    return (
        when(count("source_row") == 0, EMPTY)
        .when(bool_or("lacks_column"), MISSING_COLUMN)
        .when(bool_or("malformed"), MALFORMED)
        .when(bool_or(col("fatal") & is_record()), FATAL_VALUE)
        .otherwise(LOADED)
    )


def _materialize_parsed_rows(df: DataFrame) -> DataFrame:
    """Materialize parsed rows so validation and output use the same data even if a file changes."""
    with settings(df.sparkSession, _SIZE_BALANCED_READ_CONF):
        return materialize(df)


def _validate_files(flagged_df: DataFrame) -> ValidationResult:
    materialized_df = _materialize_parsed_rows(flagged_df)
    file_results_df = materialized_df.groupBy("source_file").agg(
        file_status().alias("status"),
        count_if(is_record()).alias("records"),
        bit_xor("record_hash").alias("digest"),
        lit(None).cast("string").alias("date_format"),
    )
    rejected_df = file_results_df.filter(col("status") != LOADED).select("source_file")
    lines_df = materialized_df.filter(is_record()).select(
        *LINEAGE_COLUMNS, *LINE_COLUMNS, "arrived_at"
    )
    return ValidationResult(
        lookup_join(lines_df, rejected_df, ["source_file"], "left_anti"),
        file_results_df,
    )
