"""Data quality reports on how cleaning affects raw fields and on the values in the core table."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    count_if,
    desc,
    first,
    inline,
    isnull,
    length,
    lit,
    regexp_replace,
    struct,
    trim,
    unix_micros,
    when,
)

from tillhouse.functions.fields import (
    coerce_number,
    exceeds_scale,
    is_missing,
    is_number,
)
from tillhouse.functions.lines import is_known, sum_money, revenue
from tillhouse.operators.cleaning import clean_lines
from tillhouse.operators.columns import conform_columns
from tillhouse.schema import (
    KEY_COLUMN,
    LINE_COLUMNS,
    LINE_SCHEMA,
    MONEY_TYPE,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    UNKNOWN,
)

_CLEANING_OUTCOMES = ("fatal", "missing", "junk", "altered", "intact")
_LABEL_COLUMNS = ("description", "country", "category", "stockcode", "customer_id")
_DECIMAL_PLACES = {"quantity": 0, "price": 2, "margin": 4, "profit": 2}


def coercion_audit(raw: DataFrame) -> DataFrame:
    """Count coercion outcomes per file and numeric column.

    A value is fatal, defaulted to 0 (missing or junk), truncated or rounded (altered), or intact.
    """

    def classify_coercion(name: str) -> Column:
        field = col(name)
        outcome = (
            when(coerce_number(field, LINE_SCHEMA[name].dataType).isNull(), "fatal")
            .when(is_missing(field), "missing")
            .when(~is_number(field), "junk")
            .when(exceeds_scale(field, _DECIMAL_PLACES[name]), "altered")
            .otherwise("intact")
        )
        return outcome.alias(name)

    outcomes = raw.select("source_file", *map(classify_coercion, NUMERIC_COLUMNS))
    return (
        outcomes.unpivot("source_file", NUMERIC_COLUMNS, "column_name", "fate")
        .groupBy("source_file", "column_name")
        .agg(
            *(count_if(col("fate") == name).alias(name) for name in _CLEANING_OUTCOMES)
        )
    )


def rejected_revenue(raw: DataFrame) -> DataFrame:
    """Summarize the valid records and sales in each rejected file, blocked until it is fixed."""
    is_valid = ~col("fatal")
    by_file = clean_lines(raw).groupBy("source_file")
    file_totals = by_file.agg(
        count_if("fatal").alias("fatal_records"),
        count_if(is_valid).alias("sound_records"),
        sum_money(when(is_valid, revenue())).alias("revenue"),
        sum_money(when(is_valid, col("profit"))).alias("profit"),
    )
    return file_totals.filter(col("fatal_records") > 0)


def column_profile(lines: DataFrame) -> DataFrame:
    """Profile each line column: nulls, cleaning placeholders, distinct values and maximum length.

    All twelve columns are unpivoted, so their exact distinct counts need only a single scan and
    one pre-aggregated shuffle.
    """

    def to_cell_struct(name: str) -> Column:
        text = lit(None).cast("string")
        number = lit(None).cast("long")
        if name in TEXT_COLUMNS:
            text = col(name)
        elif name in NUMERIC_COLUMNS:
            number = (col(name) * 10 ** _DECIMAL_PLACES[name]).cast("long")
        else:
            number = unix_micros(name)
        return struct(
            lit(name).alias("column_name"), text.alias("text"), number.alias("number")
        )

    # Add a zero-weight row so that all twelve columns are reported even for an empty table.
    dummy_row = conform_columns(
        lines.sparkSession.range(0, 1, numPartitions=1), LINE_SCHEMA
    )
    weighted = lines.select(*LINE_COLUMNS, lit(1).alias("rows")).union(
        dummy_row.select("*", lit(0))
    )
    cells = weighted.select(inline(array(*map(to_cell_struct, LINE_COLUMNS))), "rows")
    value_counts = cells.groupBy("column_name", "text", "number").agg(
        F.sum("rows").alias("rows")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    is_null = isnull("text") & isnull("number")
    is_zero = (col("number") == 0) & col("column_name").isin(*NUMERIC_COLUMNS)
    return value_counts.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        count_rows_where((col("text") == UNKNOWN) | is_zero).alias("placeholder_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(length("text")).alias("max_length"),
    )


def profit_mismatches(
    lines: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find lines whose profit differs from quantity * price * margin by more than `tolerance`.

    `has_zero_input` flags mismatches explained by a 0, which may replace an unparseable value.
    """
    expected = F.round(revenue() * col("margin"), 2).cast(MONEY_TYPE)
    has_zero = (col("quantity") == 0) | (col("price") == 0) | (col("margin") == 0)
    compared = lines.select(
        KEY_COLUMN,
        "profit",
        expected.alias("expected_profit"),
        (col("profit") - expected).cast(MONEY_TYPE).alias("difference"),
        has_zero.alias("has_zero_input"),
    )
    return compared.filter(F.abs("difference") > tolerance)


def spelling_variants(lines: DataFrame) -> DataFrame:
    """Find labels that differ only in case, whitespace or Unicode form and so split a ranking.

    Returns one row per variant `value`, with the most frequent spelling as `usual_value`. A
    customer ID that a spreadsheet converted from 501 to 501.0 also counts as a variant.
    """
    labels = lines.unpivot([], _LABEL_COLUMNS, "column_name", "value").filter(
        is_known("value")
    )
    trimmed = trim(regexp_replace("value", r"[\h\v]+", " "))
    is_id = col("column_name") == "customer_id"
    normalized = when(is_id, regexp_replace(trimmed, r"\.0\z", "")).otherwise(trimmed)
    counts = labels.groupBy("column_name", "value").agg(count("*").alias("lines"))

    # Each label has few spelling variants, so the window partitions stay small.
    variant_window = Window.partitionBy(
        "column_name", collate(normalized, "UNICODE_CI")
    )
    most_frequent = first("value").over(variant_window.orderBy(desc("lines"), "value"))
    return counts.withColumn("usual_value", most_frequent).filter(
        col("value") != col("usual_value")
    )
