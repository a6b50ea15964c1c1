"""Column names, data types and limits for sales lines, and the table schemas built from them."""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY_COLUMN = "line_item_id"
UNKNOWN = "Unknown"
UNCLASSIFIED = "unclassified"
MONEY_TYPE = DecimalType(31, 2)

LINE_SCHEMA = StructType(
    [
        StructField("invoice", StringType()),
        StructField("stockcode", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoicedate", TimestampType()),
        StructField("price", DecimalType(10, 2)),
        StructField("customer_id", StringType()),
        StructField("country", StringType()),
        StructField("desc_low", StringType()),
        StructField("category", StringType()),
        StructField("margin", DecimalType(10, 4)),
        StructField("profit", DecimalType(10, 2)),
    ]
)
LINE_COLUMNS = tuple(LINE_SCHEMA.fieldNames())
TEXT_COLUMNS = tuple(
    field.name for field in LINE_SCHEMA if field.dataType == StringType()
)
NUMERIC_COLUMNS = ("quantity", "price", "margin", "profit")

# A file that lacks one of these columns is rejected.
REQUIRED_COLUMNS = ("quantity", "invoicedate", "price", "margin", "profit")

# Maximum stored string length in code points. `description` and `desc_low` are unlimited.
LENGTH_LIMITS = {
    "invoice": 50,
    "stockcode": 50,
    "customer_id": 50,
    "country": 100,
    "category": 100,
    KEY_COLUMN: 100,
}

# Null markers written by spreadsheets and export tools. Matched exactly, without trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A row's origin. Deduplication keeps the first row per key, ordered by these columns.
LINEAGE_COLUMNS = ("source_file", "source_row")
_LINEAGE_FIELDS = [
    StructField("source_file", StringType()),
    StructField("source_row", LongType()),
]

CORE_SCHEMA = StructType([StructField(KEY_COLUMN, StringType()), *LINE_SCHEMA])
STAGING_SCHEMA = StructType([*_LINEAGE_FIELDS, *LINE_SCHEMA])

# Core rows with their stored lineage columns, which are null for adopted rows.
CORE_WITH_LINEAGE_SCHEMA = StructType([*CORE_SCHEMA, *_LINEAGE_FIELDS])

# Fields before cleaning: blank fields are empty strings, columns missing from the file are null.
RAW_SCHEMA = StructType(
    [*_LINEAGE_FIELDS, *(StructField(name, StringType()) for name in LINE_COLUMNS)]
)

# CSV exports archived in a table, one row per file.
ARCHIVE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("arrived_at", TimestampType()),
        StructField("csv_text", StringType()),
    ]
)

AUDIT_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("status", StringType()),
        StructField("rows_staged", LongType()),
        StructField("rows_inserted", LongType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
        StructField("listed_at", TimestampType()),
        StructField("digest", LongType()),
        StructField("date_format", StringType()),
        StructField("fill", StringType()),
        StructField("infer_dates", BooleanType()),
    ]
)

RECALLED_FILES_SCHEMA = StructType(
    [AUDIT_SCHEMA["source_file"], AUDIT_SCHEMA["digest"]]
)

REJECTED_FILES_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("records", LongType()),
        StructField("fatal_records", LongType()),
        StructField("first_fatal_row", LongType()),
    ]
)

PANEL_SCHEMA = StructType(
    [
        StructField("panel", StringType()),
        StructField("position", IntegerType()),
        StructField("label", StringType()),
        StructField("revenue", MONEY_TYPE),
        StructField("profit", MONEY_TYPE),
        StructField("quantity", LongType()),
        StructField("orders", LongType()),
        StructField("avg_margin", DoubleType()),
    ]
)
