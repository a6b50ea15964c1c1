"""Queries for the full cleaning pipeline, individual cleaning rules and data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions import dates, fields
from tillhouse.operators import cleaning, columns, date_formats
from tillhouse.operators.dedup import with_line_key
from tillhouse.plans.publishing import publish_table
from tillhouse.plans.quarantine import quarantine_bad_files
from tillhouse.queries.sql_terms import LINE_COLUMNS, LINE_KEY, REVENUE
from tillhouse.reports import quality
from tillhouse.schema import (
    CORE_SCHEMA,
    LENGTH_LIMITS,
    LINE_SCHEMA,
    LINEAGE_COLUMNS,
    MISSING_TOKENS,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    TEXT_COLUMNS,
)
from tillhouse.sources.datasets import raw_lines, staging_lines
from tillhouse.sources.scratch import create_scratch_folder

_NUMBER_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
_INFINITY_PATTERN = r"'(?i) *[+-]?inf(inity)? *'"
_ISO_DATE_PATTERN = r"'\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?)?'"
_US_DATE_PATTERN = r"'\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?'"
_DATE_FORMATS = [
    "%Y-%m-%d",
    *(
        f"%Y-%m-%d %H:%M{seconds}{zone}"
        for seconds in ("", ":%S", ":%S.%f")
        for zone in ("", "%z")
    ),
    *(f"%m/%d/%Y{time}" for time in ("", " %H:%M", " %H:%M:%S")),
]


def _exact_decimal_sql(name: str) -> str:
    return f"try_cast(trim(raw_{name}) AS DECIMAL(38, 24))"


def _coerce_number_sql(name: str) -> str:
    value_sql = (
        f"trunc({_exact_decimal_sql(name)})"
        if name == "quantity"
        else _exact_decimal_sql(name)
    )
    return f"""
    CASE WHEN regexp_full_match(raw_{name}, {_NUMBER_PATTERN})
         THEN try_cast({value_sql} AS {LINE_SCHEMA[name].dataType.simpleString()})
         WHEN NOT regexp_full_match(raw_{name}, {_INFINITY_PATTERN}) THEN 0 END AS {name}"""


def _validation_error_sql(name: str) -> str:
    if name in LENGTH_LIMITS:
        raw_column = name
        reason_sql = f"if(length({name}) > {LENGTH_LIMITS[name]}, 'too_long', NULL)"
    else:
        raw_column = f"raw_{name}"
        numeric_error_sql = f"if(regexp_full_match({raw_column}, {_INFINITY_PATTERN}), 'infinite', 'overflow')"
        parse_error_sql = "'bad_date'" if name == "invoicedate" else numeric_error_sql
        reason_sql = f"""CASE WHEN {raw_column} IS NULL THEN 'absent'
                          WHEN {name} IS NULL AND {raw_column} NOT IN {MISSING_TOKENS} THEN {parse_error_sql} END"""
    return f"{{'column_name': '{name}', 'raw_value': {raw_column}, 'reason': {reason_sql}}}"


_FILLED_TEXT_SQL = ", ".join(
    f"if({c} IN {MISSING_TOKENS}, 'Unknown', {c}) AS {c}" for c in TEXT_COLUMNS
)
_DATE_PARSE_ATTEMPTS_SQL = ", ".join(
    f"epoch_us(try_strptime(translate(trim(raw_invoicedate), 'TZ', ' '), '{date_format}'))"
    for date_format in _DATE_FORMATS
)
_VALIDATED_LINES_SQL = f"""(
    WITH filled AS (
        SELECT source_file, source_row, {_FILLED_TEXT_SQL},
               {", ".join(f"{name} AS raw_{name}" for name in REQUIRED_COLUMNS)}
        FROM raw_lines
    ), typed AS (
        SELECT *, {LINE_KEY} AS line_item_id, {", ".join(map(_coerce_number_sql, NUMERIC_COLUMNS))},
               CASE WHEN regexp_full_match(trim(raw_invoicedate, ' '), {_ISO_DATE_PATTERN})
                      OR regexp_full_match(trim(raw_invoicedate, ' '), {_US_DATE_PATTERN})
               THEN make_timestamp(coalesce({_DATE_PARSE_ATTEMPTS_SQL})) END AS invoicedate
        FROM filled
    )
    SELECT *, [
        finding FOR finding IN [{", ".join(map(_validation_error_sql, [*REQUIRED_COLUMNS, *LENGTH_LIMITS]))}]
        IF finding.reason IS NOT NULL
    ] AS findings, len(findings) > 0 AS fatal
    FROM typed
)"""

CLEAN_RAW_LINES_SQL = (
    f"SELECT source_file, source_row, {LINE_COLUMNS}, fatal FROM {_VALIDATED_LINES_SQL}"
)


def clean_raw_lines(spark: SparkSession, dataset: str) -> DataFrame:
    """Cast raw records to the target schema and flag those that fail validation."""
    return cleaning.clean_lines(raw_lines(spark, dataset))


ENFORCE_TYPES_SQL = f"""
SELECT source_file, source_row, {LINE_COLUMNS},
       findings[1].column_name || ': ' || findings[1].reason AS reject_reason
FROM {_VALIDATED_LINES_SQL}
"""


def enforce_types(spark: SparkSession, dataset: str) -> DataFrame:
    """Cast raw records to the target schema and report each record's first validation error."""
    return cleaning.enforce_types(raw_lines(spark, dataset))


PARSE_TIMESTAMP_SQL = (
    f"SELECT source_file, source_row, invoicedate FROM {_VALIDATED_LINES_SQL}"
)


def parse_timestamp(spark: SparkSession, dataset: str) -> DataFrame:
    """Parse each record's invoice date as a timestamp."""
    timestamp = dates.parse_timestamp(col("invoicedate"))
    return raw_lines(spark, dataset).select(
        *LINEAGE_COLUMNS, timestamp.alias("invoicedate")
    )


COERCE_INT_SQL = f"SELECT source_file, source_row, quantity FROM {_VALIDATED_LINES_SQL}"


def coerce_int(spark: SparkSession, dataset: str) -> DataFrame:
    """Coerce each record's quantity to an integer."""
    quantity = fields.coerce_int(col("quantity"))
    return raw_lines(spark, dataset).select(
        *LINEAGE_COLUMNS, quantity.alias("quantity")
    )


COERCE_DECIMAL_SQL = (
    f"SELECT source_file, source_row, price, margin, profit FROM {_VALIDATED_LINES_SQL}"
)


def coerce_decimal(spark: SparkSession, dataset: str) -> DataFrame:
    """Coerce each record's price, margin and profit to decimals."""
    decimal_columns = [
        fields.coerce_decimal(col(name), LINE_SCHEMA[name].dataType).alias(name)
        for name in ("price", "margin", "profit")
    ]
    return raw_lines(spark, dataset).select(*LINEAGE_COLUMNS, *decimal_columns)


FILL_STRINGS_SQL = f"SELECT source_file, source_row, {_FILLED_TEXT_SQL} FROM raw_lines"


def fill_strings(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each record's string columns with missing values filled."""
    return cleaning.fill_strings(
        raw_lines(spark, dataset).select(*LINEAGE_COLUMNS, *TEXT_COLUMNS)
    )


CONFORM_COLUMNS_SQL = (
    f"SELECT {LINE_KEY} AS line_item_id, {LINE_COLUMNS} FROM staging_lines"
)


def conform_columns(spark: SparkSession, dataset: str) -> DataFrame:
    """Conform staged rows to the core table's schema and column order."""
    return columns.conform_columns(
        with_line_key(staging_lines(spark, dataset)), CORE_SCHEMA
    )


REJECT_BAD_FILES_SQL = f"""
SELECT source_file, count(*) AS records, count(*) FILTER (fatal) AS fatal_records,
       min(source_row) FILTER (fatal) AS first_fatal_row, NOT bool_or(fatal) AS accepted
FROM {_VALIDATED_LINES_SQL} GROUP BY source_file
"""


def reject_bad_files(spark: SparkSession, dataset: str) -> DataFrame:
    """Write each file's rows to the accepted or rejected output and return its validation status."""
    return quarantine_bad_files(raw_lines(spark, dataset), create_scratch_folder(spark))


REJECTED_REVENUE_SQL = f"""
SELECT source_file, count(*) FILTER (fatal) AS fatal_records,
       count(*) FILTER (NOT fatal) AS sound_records,
       sum(if(fatal, 0, {REVENUE})) AS revenue, sum(if(fatal, 0, profit)) AS profit
FROM {_VALIDATED_LINES_SQL} GROUP BY source_file HAVING bool_or(fatal)
"""


def rejected_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the revenue and profit excluded from the dashboard for each rejected file."""
    return quality.rejected_revenue(raw_lines(spark, dataset))


QUARANTINE_FATAL_VALUES_SQL = f"""
SELECT source_file, source_row, unnest(findings, recursive := true) FROM {_VALIDATED_LINES_SQL}
"""


def quarantine_fatal_values(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish and return a quarantine table of values that cause file rejection, with reasons."""
    errors_df = cleaning.fatal_values(raw_lines(spark, dataset))
    return publish_table(errors_df, f"{create_scratch_folder(spark)}/quarantine")


def _coercion_outcomes_sql(name: str) -> str:
    return f"""
    SELECT source_file, '{name}' AS column_name,
           CASE WHEN {name} IS NULL THEN 'fatal'
                WHEN raw_{name} IN {MISSING_TOKENS} THEN 'missing'
                WHEN NOT regexp_full_match(raw_{name}, {_NUMBER_PATTERN}) THEN 'junk'
                WHEN {name} <> {_exact_decimal_sql(name)} THEN 'altered' ELSE 'intact' END AS fate
    FROM checked
    """


COERCION_AUDIT_SQL = f"""
WITH checked AS {_VALIDATED_LINES_SQL}
SELECT source_file, column_name, count(*) FILTER (fate = 'fatal') AS fatal,
       count(*) FILTER (fate = 'missing') AS missing, count(*) FILTER (fate = 'junk') AS junk,
       count(*) FILTER (fate = 'altered') AS altered, count(*) FILTER (fate = 'intact') AS intact
FROM ({"UNION ALL".join(map(_coercion_outcomes_sql, NUMERIC_COLUMNS))}) GROUP BY source_file, column_name
"""


def coercion_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Count numeric values defaulted to zero, truncated or rounded, per file and column."""
    return quality.coercion_audit(raw_lines(spark, dataset))


def infer_file_date_format(spark: SparkSession, dataset: str) -> DataFrame:
    """Infer each file's date format from its values."""
    return date_formats.infer_file_date_format(raw_lines(spark, dataset))
