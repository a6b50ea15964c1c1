"""Ingestion reports on CSV exports, based on an archive table with one row per received file."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    isnull,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
)

from tillhouse.functions import csv_text
from tillhouse.functions.calendar import utc_day
from tillhouse.operators.cleaning import clean_lines
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.screening import LOADED, file_status, screen_values
from tillhouse.schema import LINE_COLUMNS, REQUIRED_COLUMNS
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.csv_records import (
    parse_record_fields,
    is_record,
    hash_record,
    split_into_records,
)
from tillhouse.sources.drop_folder import filter_visible_csv_files
from tillhouse.sources.scratch import materialize

_LAG_THRESHOLD_DAYS = {"over_1_day": 1, "over_7_days": 7, "over_30_days": 30}
_RECORDS_PER_CHUNK = 1000


def _extract_headers(archive: DataFrame) -> DataFrame:
    header = csv_text.extract_header(col("csv_text")).alias("header")
    return (
        filter_visible_csv_files(archive)
        .select("file_name", header)
        .filter(col("header") != "")
    )


def count_header_spellings(archive: DataFrame) -> DataFrame:
    """Return each spelling of a header name with its normalized name and file count."""
    spelling = explode(csv_text.split_fields(col("header"))).alias("header_name")
    by_spelling = (
        _extract_headers(archive).select("file_name", spelling).groupBy("header_name")
    )
    normalized = csv_text.normalize_header(col("header_name"))
    return by_spelling.agg(count_distinct("file_name").alias("files")).withColumns(
        {"column_name": normalized, "is_line_column": normalized.isin(*LINE_COLUMNS)}
    )


def header_drift(archive: DataFrame) -> DataFrame:
    """List each header layout with its missing columns and the unknown columns a load would drop."""
    header_names = col("names")
    files = _extract_headers(archive).select(
        "file_name", csv_text.parse_header_names(col("header")).alias("names")
    )
    layouts = files.groupBy(array_join(header_names, ",").alias("header")).agg(
        count("*").alias("files"),
        F.min("file_name").alias("first_file"),
        min_by(header_names, "file_name").alias("names"),
    )

    def find_missing(columns: Iterable[str]) -> Column:
        return array_except(lit(list(columns)), header_names)

    drift_arrays = {
        "missing_required": find_missing(REQUIRED_COLUMNS),
        "missing_optional": find_missing(
            name for name in LINE_COLUMNS if name not in REQUIRED_COLUMNS
        ),
        "unknown_columns": F.filter(
            header_names, lambda name: ~name.isin(*LINE_COLUMNS)
        ),
    }
    drift_strings = {
        name: array_join(columns, ",") for name, columns in drift_arrays.items()
    }
    return layouts.withColumns(drift_strings).drop("names")


def convert_headers_to_archive(records: DataFrame) -> DataFrame:
    """Convert a folder's header records to the archive schema that the header reports expect."""
    headers = records.filter(col("source_row") == 0)
    return headers.select("source_file", "record").toDF("file_name", "csv_text")


def duplicate_files(archive: DataFrame) -> DataFrame:
    """Find byte-for-byte duplicates of earlier files. Only digests are shuffled, not contents."""
    return _find_duplicate_digests(
        filter_visible_csv_files(archive)
        .filter(col("csv_text") != "")
        .select(
            "file_name",
            "arrived_at",
            sha2("csv_text", 256).alias("digest"),
            octet_length("csv_text").cast("long").alias("size_bytes"),
        )
    )


def files_with_duplicate_records(records: DataFrame) -> DataFrame:
    """Like `duplicate_files`, but for files of any size; ignores line endings and empty lines."""
    by_file = records.dropna(subset="record").groupBy("source_file", "arrived_at")
    size_bytes = F.sum(octet_length("record"))
    digests = by_file.agg(struct(bit_xor(hash_record()), size_bytes), size_bytes)
    return _find_duplicate_digests(
        digests.toDF("file_name", "arrived_at", "digest", "size_bytes")
    )


def _find_duplicate_digests(files: DataFrame) -> DataFrame:
    files = materialize(files)
    digest_counts = files.groupBy("digest").agg(
        min_by("file_name", struct("arrived_at", "file_name")).alias("original_file"),
        count("*").alias("copies"),
    )
    return (
        lookup_join(files, digest_counts.filter(col("copies") > 1), ["digest"])
        .filter(col("file_name") != col("original_file"))
        .select("file_name", "original_file", "size_bytes", "copies")
    )


def extract_archived_lines(archive: DataFrame) -> DataFrame:
    """Return the cleaned lines from all loadable files, with their lineage and arrival time."""
    return screen_values(_extract_records(archive)).lines


def late_arrivals(archive: DataFrame) -> DataFrame:
    """Summarize the sale-to-arrival lag in days for records in loadable files, by arrival day."""
    return late_records(_extract_records(archive))


def late_records(records: DataFrame) -> DataFrame:
    """Compute the `late_arrivals` report from the records of a folder's files."""
    lag_days = datediff(utc_day("arrived_at"), utc_day())
    count_conditions = {
        "records": is_record(),
        "undated": is_record() & isnull("invoicedate"),
        **{name: lag_days > days for name, days in _LAG_THRESHOLD_DAYS.items()},
    }
    cleaned_df = clean_lines(parse_record_fields(records))
    file_stats = cleaned_df.groupBy(
        "source_file", utc_day("arrived_at").alias("arrival_day")
    ).agg(
        file_status().alias("status"),
        F.max(lag_days).alias("lag"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    loadable_files = file_stats.filter((col("status") == LOADED) & (col("records") > 0))
    return loadable_files.groupBy("arrival_day").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        F.max("lag").alias("max_lag_days"),
    )


def _extract_records(archive: DataFrame) -> DataFrame:
    """Split each file (one archive row) into records and repartition them for parallel cleaning."""
    records = split_into_records(filter_visible_csv_files(archive))
    chunk_id = floor(col("source_row") / _RECORDS_PER_CHUNK)
    return records.repartition(
        get_shuffle_partitions(archive.sparkSession), "source_file", chunk_id
    )
