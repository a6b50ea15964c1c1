"""Type casting of raw text fields and file-level validation.

A value is *fatal* if it cannot be stored: a required column is absent, a date is present but
unparseable, a number is infinite or overflows, or a string or the line key is too long. One fatal
value rejects the whole file, so that the sender can fix and resend it as a unit.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillhouse.functions.dates import parse_timestamp
from tillhouse.functions.fields import (
    coerce_number,
    fill_missing_text,
    is_infinite,
    is_missing,
)
from tillhouse.functions.lines import line_item_key
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import (
    KEY_COLUMN,
    LENGTH_LIMITS,
    LINE_SCHEMA,
    LINEAGE_COLUMNS,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    TEXT_COLUMNS,
    UNKNOWN,
)


def fill_strings(raw: DataFrame, fill: str = UNKNOWN) -> DataFrame:
    """Replace missing values with `fill` in the text columns present in `raw`."""
    existing_cols = set(raw.columns)
    return raw.withColumns(
        {
            name: expr
            for name, expr in _fill_expressions(fill).items()
            if name in existing_cols
        }
    )


def clean_lines(raw: DataFrame, fill: str = UNKNOWN) -> DataFrame:
    """Cast line columns to their schema types and flag rows that fail validation as `fatal`."""
    return enforce_types(raw, fill).select(
        *raw.columns, col("reject_reason").isNotNull().alias("fatal")
    )


def enforce_types(raw: DataFrame, fill: str = UNKNOWN) -> DataFrame:
    """Cast lines and add a `reject_reason` for the first fatal value, e.g. "price: overflow"."""
    reasons = [
        concat(lit(f"{name}: "), reason)
        for name, (_, reason) in _validation_checks().items()
    ]
    return _fill_and_cast(raw, fill).select(
        *raw.columns, coalesce(*reasons).alias("reject_reason")
    )


def fatal_values(raw: DataFrame) -> DataFrame:
    """Return the location, raw text and reason of every fatal value, for the sender to fix."""
    check_results = [
        struct(
            lit(name).alias("column_name"),
            raw_value.alias("raw_value"),
            reason.alias("reason"),
        )
        for name, (raw_value, reason) in _validation_checks().items()
    ]
    failures = F.filter(
        array(*check_results), lambda result: result["reason"].isNotNull()
    )
    return _fill_and_cast(raw, UNKNOWN).select(*LINEAGE_COLUMNS, inline(failures))


def summarize_file_validation(cleaned: DataFrame) -> DataFrame:
    """Return each file's total and fatal record counts, first fatal row and acceptance status."""
    return cleaned.groupBy("source_file").agg(
        count("*").alias("records"),
        count_if("fatal").alias("fatal_records"),
        F.min(when(col("fatal"), col("source_row"))).alias("first_fatal_row"),
        (count_if("fatal") == 0).alias("accepted"),
    )


def reject_bad_files(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `clean_lines` into rows from accepted files and rows from rejected files.

    The input is read more than once, so materialize it first if it is expensive to compute.
    """
    bad_files = (
        cleaned.filter("fatal")
        .select("source_file", lit(True).alias("_bad"))
        .distinct()
    )
    flagged = lookup_join(cleaned, bad_files, ["source_file"], "left")
    accepted = flagged.filter(col("_bad").isNull()).drop("_bad", "fatal")
    return accepted, flagged.filter("_bad").drop("_bad")


def _raw_column_name(name: str) -> str:
    return f"_raw_{name}"


def _fill_and_cast(raw: DataFrame, fill: str) -> DataFrame:
    return fill_strings(raw, fill).withColumns(_cast_expressions())


# The expressions below are cached: they take thousands of JVM calls to build and every poll
# reuses them.
@cache
def _fill_expressions(fill: str) -> dict[str, Column]:
    return {name: fill_missing_text(col(name), fill) for name in TEXT_COLUMNS}


@cache
def _cast_expressions() -> dict[str, Column]:
    """Return expressions that cast the required columns and keep a copy of their raw text."""
    return {
        **{_raw_column_name(name): col(name) for name in REQUIRED_COLUMNS},
        **{
            name: coerce_number(col(name), LINE_SCHEMA[name].dataType)
            for name in NUMERIC_COLUMNS
        },
        "invoicedate": parse_timestamp(col("invoicedate")),
    }


@cache
def _validation_checks() -> dict[str, tuple[Column, Column]]:
    """Map each validated column to its raw text and reject reason (null if valid).

    The expressions apply to the output of `_fill_and_cast`.
    """
    checks = {}
    for name in REQUIRED_COLUMNS:
        raw_value = col(_raw_column_name(name))
        reason = when(raw_value.isNull(), "absent")
        if name in NUMERIC_COLUMNS:
            reason = reason.when(is_infinite(raw_value), "infinite").otherwise(
                "overflow"
            )
        else:
            reason = reason.when(~is_missing(raw_value), "bad_date")
        checks[name] = (raw_value, when(isnull(name), reason))
    for name, max_length in LENGTH_LIMITS.items():
        raw_value = line_item_key() if name == KEY_COLUMN else col(name)
        checks[name] = (raw_value, when(length(raw_value) > max_length, "too_long"))
    return checks
