"""Type coercion rules for raw text fields.

Blank and unparseable numbers become 0, because point-of-sale systems write arbitrary text to numeric
fields. A number that parses but is out of range becomes null, which causes its file to be rejected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    rpad,
    trim,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from tillhouse.functions.binding import bind
from tillhouse.schema import MISSING_TOKENS, UNKNOWN

# Spark's casts also accept "2d", "0x1p3" or a trailing tab, so numbers are validated by regex.
_SIMPLE_INT_PATTERN = r"\A-?\d{1,9}\z"
_SIMPLE_DECIMAL_PATTERN = r"\A-?\d++\.?\d*+\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_INFINITY_PATTERN = r"(?i)\A *[+-]?inf(?:inity)? *\z"

# Magnitudes outside these bounds underflow to 0 or overflow in every numeric column.
_UNDERFLOW_THRESHOLD = 1e-9
_OVERFLOW_THRESHOLD = 1e10


def is_missing(field: Column) -> Column:
    # Checking the length first avoids a hash lookup for most fields.
    return (octet_length(field) <= max(map(len, MISSING_TOKENS))) & field.isin(
        *MISSING_TOKENS
    )


def is_number(field: Column) -> Column:
    return field.rlike(_NUMBER_PATTERN)


def is_infinite(field: Column) -> Column:
    return field.rlike(_INFINITY_PATTERN)


def fill_missing_text(field: Column, fill: str = UNKNOWN) -> Column:
    """Replace missing-value tokens with `fill`. Null marks an absent column and is preserved."""
    return when(is_missing(field), fill).otherwise(field)


def coerce_decimal(field: Column, target_type: DecimalType) -> Column:
    """Cast to decimal, rounding half away from zero; 0 if missing or invalid, null on overflow."""
    fallback = bind(
        trim(field), lambda text: _coerce_decimal_fallback(text, target_type)
    )
    return when(
        field.rlike(_SIMPLE_DECIMAL_PATTERN), field.try_cast(target_type)
    ).otherwise(fallback)


def coerce_int(field: Column) -> Column:
    """Cast to int, truncating toward zero; 0 if missing or invalid, null on overflow."""
    fallback = bind(trim(field), _coerce_int_fallback)
    return when(field.rlike(_SIMPLE_INT_PATTERN), field.try_cast("int")).otherwise(
        fallback
    )


def _coerce_int_fallback(text: Column) -> Column:
    """Truncate the digits as a string, because any cast would first round up a long run of nines."""
    digits, point_position = _extract_digits_and_point(text)
    magnitude = F.abs(text.try_cast("double"))
    sign = when(text.startswith("-"), "-0").otherwise("0")
    truncated = concat(
        sign, rpad(digits, point_position.cast("int"), lit("0"))
    ).try_cast("int")
    number = when(magnitude < _UNDERFLOW_THRESHOLD, 0).when(
        magnitude < _OVERFLOW_THRESHOLD, truncated
    )
    return when(is_number(text), number).when(~is_infinite(text), 0)


def _coerce_decimal_fallback(text: Column, target_type: DecimalType) -> Column:
    # An exponent such as 1e-999999999 would make the exact cast expand all of its zeros.
    magnitude = F.abs(text.try_cast("double"))
    exact = text.try_cast(target_type)
    number = when(magnitude < _UNDERFLOW_THRESHOLD, 0).when(
        magnitude < _OVERFLOW_THRESHOLD, exact
    )
    return when(is_number(text), number).when(~is_infinite(text), 0).cast(target_type)


def coerce_number(field: Column, target_type: DataType) -> Column:
    if isinstance(target_type, DecimalType):
        return coerce_decimal(field, target_type)
    return coerce_int(field)


def exceeds_scale(number: Column, scale: int) -> Column:
    """Check whether a numeric string has a non-zero digit beyond `scale` decimal places."""
    digits, point_position = _extract_digits_and_point(number)
    significant_length = length(regexp_extract(digits, r"\A\d*[1-9]", 0))
    return (significant_length > 0) & (significant_length - point_position > scale)


def _extract_digits_and_point(number: Column) -> tuple[Column, Column]:
    """Return a number's digits and the position of its decimal point after applying the exponent."""
    integer_part = regexp_extract(number, r"\A *[+-]?(\d*)", 1)
    fractional_part = regexp_extract(number, r"\.(\d*)", 1)
    exponent = regexp_extract(number, r"[eE]([+-]?\d+)", 1).try_cast("double")
    return concat(integer_part, fractional_part), length(integer_part) + coalesce(
        exponent, lit(0)
    )
