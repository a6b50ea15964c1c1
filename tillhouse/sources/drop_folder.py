"""Read-only access to the drop folder that receives point-of-sale CSV exports."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis, unhex, unix_millis

from tillhouse.functions.lineage import file_name
from tillhouse.operators.columns import conform_columns, union_by_name
from tillhouse.schema import ARCHIVE_SCHEMA
from tillhouse.session import settings
from tillhouse.sources.csv_blocks import BYTE_ORDER_MARK_BYTES, records_of_lines
from tillhouse.sources.csv_records import split_into_records
from tillhouse.sources.filesystem import FileSystem, escape_glob, get_listing_settings
from tillhouse.sources.scratch import materialize

# The session setting that overrides the size, in bytes, above which a file is read in blocks.
WHOLE_FILE_LIMIT_KEY = "spark.tillhouse.wholeFileLimitBytes"
_MIN_WHOLE_FILE_LIMIT_BYTES = 4 * 1024 * 1024
_MAX_WHOLE_FILE_LIMIT_BYTES = 32 * 1024 * 1024

# Batch limits for reading a folder. They bound each query plan's size and scratch space.
MAX_FILES_PER_BATCH = 200_000
MAX_BYTES_PER_BATCH = 4 * 1024**4

_HIDDEN_PREFIX = "."
_CSV_SUFFIX = ".csv"

# Mount tables are single-use, so disable caching. Use the raw local file system because local
# checksum files cannot have a colon in their name.
_MOUNT_OPTIONS = {
    "fs.viewfs.impl.disable.cache": "true",
    "fs.file.impl.disable.cache": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}
_MOUNTS_PER_SCAN = 256


class DroppedFile(NamedTuple):
    name: str
    size_bytes: int
    modified_ms: int


def list_files(spark: SparkSession, folder: str) -> Iterator[DroppedFile]:
    """Yield the non-hidden `*.csv` files directly under `folder`, in no particular order."""
    for file in map(DroppedFile._make, FileSystem(spark, folder).files(folder)):
        if file.name.endswith(_CSV_SUFFIX) and not file.name.startswith(_HIDDEN_PREFIX):
            yield file


def filter_visible_csv_files(archive: DataFrame) -> DataFrame:
    """Filter an archive table by the same file name rules as `list_files`."""
    name = col("file_name")
    is_hidden = name.startswith(_HIDDEN_PREFIX)
    return archive.filter(name.endswith(_CSV_SUFFIX) & ~name.contains("/") & ~is_hidden)


def none_if_empty(files: Iterator[DroppedFile]) -> Iterator[DroppedFile] | None:
    """Return an iterator over the same files, or None if empty. Peeks at the first file only."""
    first = next(files, None)
    return None if first is None else chain([first], files)


def batch_files(files: Iterable[DroppedFile]) -> Iterator[list[DroppedFile]]:
    """Yield files in batches bounded by count and size. Empty input yields one empty batch."""
    batch, batch_bytes = [], 0
    for file in files:
        if len(batch) >= MAX_FILES_PER_BATCH or batch_bytes >= MAX_BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(file)
        batch_bytes += file.size_bytes
    yield batch


def create_listing_df(spark: SparkSession, files: Sequence[DroppedFile]) -> DataFrame:
    """Create a DataFrame of `source_file`, `size_bytes` and `modified_at` for a batch of files."""
    columns = {
        "source_file": pa.array([file.name for file in files], pa.string()),
        "size_bytes": pa.array([file.size_bytes for file in files], pa.int64()),
        "modified_at": pa.array([file.modified_ms for file in files], pa.int64()),
    }
    listing = spark.createDataFrame(pa.table(columns))
    return listing.withColumn("modified_at", timestamp_millis("modified_at"))


def materialize_listing(spark: SparkSession, files: Iterable[DroppedFile]) -> DataFrame:
    """Materialize a listing of any number of files, batch by batch (see `create_listing_df`)."""
    listings = (
        create_listing_df(spark, batch).coalesce(1) for batch in batch_files(files)
    )
    return union_by_name(map(materialize, listings))


def iter_listing_files(listing: DataFrame) -> Iterator[DroppedFile]:
    """Iterate over the files in a `create_listing_df` result, fetching one partition at a time."""
    rows = listing.select("source_file", "size_bytes", unix_millis("modified_at"))
    return map(DroppedFile._make, rows.hint("rebalance").toLocalIterator())


def read_records(
    spark: SparkSession,
    folder: str,
    files: Sequence[DroppedFile],
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read a batch of files into records with lineage columns (see `csv_records`).

    Small files are read whole, without a shuffle. Files large enough to cause straggler tasks or
    memory pressure are read in blocks. An unreadable file fails the job with an error naming it.
    With `skip_unreadable`, meant for callers that audit and retry such files, it yields no rows.
    """
    read_options = {
        "ignoreMissingFiles": skip_unreadable,
        "ignoreCorruptFiles": skip_unreadable,
    }
    try:
        return _read_records(spark, folder, files, **read_options)
    except AnalysisException:
        # Spark rejects the whole path list if any file has been removed since it was listed.
        requested_names = {file.name for file in files}
        existing_files = [
            file for file in list_files(spark, folder) if file.name in requested_names
        ]
        if not skip_unreadable or len(existing_files) == len(files):
            raise
        return read_records(spark, folder, existing_files, skip_unreadable)


def _read_records(
    spark: SparkSession, folder: str, files: Sequence[DroppedFile], **options: bool
) -> DataFrame:
    limit = _get_whole_file_limit(spark, files)
    small_files = [file for file in files if file.size_bytes <= limit]
    large_files = [file for file in files if file.size_bytes > limit]
    records = split_into_records(
        _read_whole_files(spark, folder, small_files, **options)
    )
    if large_files:
        lines = _scan_files(
            spark, folder, large_files, format="text", lineSep="\n", **options
        )
        records = records.unionByName(records_of_lines(lines))
    return records


def _get_whole_file_limit(spark: SparkSession, files: Sequence[DroppedFile]) -> int:
    bytes_per_core = (
        sum(file.size_bytes for file in files) // spark.sparkContext.defaultParallelism
    )
    default_limit = min(
        max(2 * bytes_per_core, _MIN_WHOLE_FILE_LIMIT_BYTES),
        _MAX_WHOLE_FILE_LIMIT_BYTES,
    )
    return max(
        int(spark.conf.get(WHOLE_FILE_LIMIT_KEY, str(default_limit))),
        BYTE_ORDER_MARK_BYTES,
    )


def _read_whole_files(
    spark: SparkSession, folder: str, files: Sequence[DroppedFile], **options: bool
) -> DataFrame:
    if not files:
        return conform_columns(spark.range(1).limit(0), ARCHIVE_SCHEMA)
    return _scan_files(spark, folder, files, format="binaryFile", **options).select(
        col("source_file").alias("file_name"),
        col("modificationTime").alias("arrived_at"),
        col("content").cast("string").alias("csv_text"),
    )


def _scan_files(
    spark: SparkSession,
    folder: str,
    files: Sequence[DroppedFile],
    **options: str | bool,
) -> DataFrame:
    """Load the files with Spark's reader, adding the `_metadata` and `source_file` columns.

    Spark skips file names that start with "_", and Hadoop parses a colon as a URI scheme
    separator. Such files are read in place through ViewFs mount tables with hex-encoded aliases.
    """

    def load(paths: list[str], source_file: Column, **extra_options: str) -> DataFrame:
        with settings(spark, get_listing_settings(spark)):
            df = spark.read.load(paths, **options, **extra_options)
        return df.select("*", "_metadata", source_file.alias("source_file"))

    names_to_mount = {
        file.name for file in files if file.name.startswith("_") or ":" in file.name
    }
    paths = [
        escape_glob(f"{folder}/{file.name}")
        for file in files
        if file.name not in names_to_mount
    ]
    scans = [load(paths, file_name())] if paths else []
    for names in batched(sorted(names_to_mount), _MOUNTS_PER_SCAN):
        aliases, links = _build_viewfs_mounts(spark, folder, names)
        scans.append(
            load(aliases, unhex(file_name()).cast("string"), **links, **_MOUNT_OPTIONS)
        )
    return union_by_name(scans)


def _build_viewfs_mounts(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> tuple[list[str], dict[str, str]]:
    """Return a ViewFs alias for each file and the options that link the aliases to the files.

    On every access, Hadoop iterates over all scan options and rebuilds the file's entire mount
    table. To limit that cost, each file gets its own table and tables per scan are capped.
    """
    fs = FileSystem(spark, folder)
    aliases = []
    links = {}
    for name in names:
        mount_table = uuid.uuid4().hex
        alias = name.encode().hex()
        aliases.append(f"viewfs://{mount_table}/{alias}")
        links[f"fs.viewfs.mounttable.{mount_table}.link./{alias}"] = fs.uri(
            f"{folder}/{name}"
        )
    return aliases, links
