"""Parse CSV text into raw lines, mapping columns by each file's own header.

A single query plan handles any number of header layouts: every record carries its file's `layout`,
which gives the position of each line column within the record.

A *records* DataFrame has `source_file`, `arrived_at`, `is_utf8`, `layout`, `source_row` and
`record`. The header is row 0. A file without a header yields one null row so it is not dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    is_valid_utf8,
    least,
    lit,
    posexplode_outer,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.functions import csv_text
from tillhouse.functions.binding import bind
from tillhouse.schema import LINE_COLUMNS, REQUIRED_COLUMNS

FILE_COLUMNS = ("source_file", "arrived_at")


def is_record() -> Column:
    """Return true for data rows, i.e. those after a file's header."""
    return col("source_row") > 0


def hash_record() -> Column:
    """Hash a record with its row number.

    The XOR of a file's record hashes is its *digest*, which changes when any record is edited.
    """
    return xxhash64("source_row", "record")


def parse_header_layout(header: Column) -> Column:
    """Return a header's `width` and the 1-based `positions` of the line columns (0 if absent).

    A trailing field with an unclosed quote is not matched to any column.
    """

    def find_positions(names: Column) -> Column:
        return array(*(array_position(names, name) for name in LINE_COLUMNS))

    def build_layout(names: Column) -> Column:
        valid_names = F.slice(
            names, 1, size(names) - csv_text.has_unclosed_quote(header).cast("int")
        )
        positions = bind(valid_names, find_positions)
        return struct(
            size(names).alias("width"), positions.cast("array<int>").alias("positions")
        )

    return bind(csv_text.parse_header_names(header), build_layout)


def split_into_records(files: DataFrame) -> DataFrame:
    """Split whole files, given as `file_name`, `arrived_at` and `csv_text`, into records."""
    split_files = files.select(
        col("file_name").alias("source_file"),
        "arrived_at",
        is_valid_utf8("csv_text").alias("is_utf8"),
        csv_text.split_records(col("csv_text")).alias("records"),
    )
    with_layout = split_files.withColumn(
        "layout", parse_header_layout(get("records", 0))
    )
    exploded = posexplode_outer("records").alias("source_row", "record")
    records = with_layout.select(*FILE_COLUMNS, "is_utf8", "layout", exploded)
    return records.withColumn("source_row", col("source_row").cast("long"))


def parse_record_fields(records: DataFrame) -> DataFrame:
    """Parse each record into raw line columns and flag structural errors in its file.

    Blank fields and fields missing from a short record become empty strings. Columns missing from
    the header are null, and unknown columns are dropped. `lacks_column` flags a header without a
    required column. `malformed` flags extra fields, an unclosed quote or invalid UTF-8.
    """
    record = col("record")
    fields = col("fields")
    positions = col("layout.positions")
    column_positions = {
        name: positions[index] for index, name in enumerate(LINE_COLUMNS)
    }
    has_extra_fields = size(fields) > col("layout.width")
    is_corrupt = csv_text.has_unclosed_quote(record) | ~col("is_utf8")
    return records.withColumn("fields", csv_text.split_fields(record)).select(
        *FILE_COLUMNS,
        "source_row",
        (least(*(column_positions[name] for name in REQUIRED_COLUMNS)) == 0).alias(
            "lacks_column"
        ),
        (has_extra_fields | is_corrupt).alias("malformed"),
        hash_record().alias("record_hash"),
        *(
            when(pos > 0, coalesce(try_element_at(fields, pos), lit(""))).alias(name)
            for name, pos in column_positions.items()
        ),
    )
