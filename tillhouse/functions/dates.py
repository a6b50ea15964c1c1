"""Timestamp parsing. Values without an offset are UTC, regardless of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_replace,
    substring,
    transform,
    trim,
    upper,
    when,
)

from tillhouse.functions.binding import bind

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_PATTERN = (
    rf"\A{_YEAR_PATTERN}-\d\d-\d\d"
    r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
_TIME_PATTERN = r"(?<time>(?: \d\d?:\d\d(?::\d\d)?)?)"
_TWELVE_HOUR_TIME_PATTERN = r"(?i) (0?[1-9]|1[0-2])(:\d\d(?::\d\d)?) ([AP])M\z"
_DATE_PARTS = {
    "yyyy": rf"(?<year>{_YEAR_PATTERN})",
    "yy": r"(?<year>\d\d)",
    "MMM": r"(?<month>[A-Za-z]{3})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    ".": r"\.",
}
_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]

# Two-digit years at or above the pivot map to 19xx; those below it map to 20xx.
_TWO_DIGIT_YEAR_PIVOT = "69"

ISO_FORMAT = "yyyy-MM-dd"

# Date formats used by point-of-sale systems besides ISO 8601, in priority order. Each may be followed
# by a space and H:mm or H:mm:ss. The first is the default; the others apply only when inferred.
DATE_FORMATS = (
    "M/d/yyyy",
    "d/M/yyyy",
    "M/d/yy",
    "d/M/yy",
    "M.d.yyyy",
    "d.M.yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "yyyy/M/d",
    "d-MMM-yyyy",
    "yyyyMMdd",
)
DEFAULT_DATE_FORMAT = DATE_FORMATS[0]


def _normalize_to_ymd(text: Column, date_format: str) -> tuple[Column, Column]:
    """Return whether `text` matches the format and, if so, the text reordered as year-month-day."""
    if date_format not in DATE_FORMATS:
        raise ValueError(
            f"Unknown date format {date_format!r}; choose from {DATE_FORMATS}"
        )
    date_pattern = re.sub(
        r"y+|M+|d+|\.", lambda match: _DATE_PARTS[match[0]], date_format
    )
    pattern = rf"\A{date_pattern}{_TIME_PATTERN}\z"
    normalized = regexp_replace(text, pattern, "${year}-${month}-${day}${time}")
    if "yyyy" not in date_format:
        normalized = concat(
            when(normalized < _TWO_DIGIT_YEAR_PIVOT, "20").otherwise("19"), normalized
        )
    if "MMM" in date_format:
        month = array_position(lit(_MONTHS), lower(substring(normalized, 6, 3)))
        normalized = overlay(normalized, month.cast("string"), 6, 3)
    return text.rlike(pattern), normalized


def _to_utc_timestamp(ymd: Column) -> Column:
    """Pad year-month-day text to seconds and append "Z"; casts accept a zone only after seconds."""
    suffix = when(ymd.like("%:%:%"), "Z").when(ymd.contains(":"), ":00Z")
    return concat(ymd, suffix.otherwise(" 00:00:00Z"))


def parse_iso_timestamp(field: Column) -> Column:
    """Parse an ISO 8601 string such as `2024-03-01 09:30+01:00`, returning null if invalid."""
    text = trim(field)
    with_seconds = regexp_replace(text, r"\A(.{16})(?=[Z+-])", "$1:00")
    with_zone = when(text.rlike(r"\A.{16,}?[Z+-]"), with_seconds).otherwise(
        _to_utc_timestamp(text)
    )
    return when(text.rlike(_ISO_PATTERN), with_zone).try_cast("timestamp")


def parse_formatted_timestamp(field: Column, date_format: str) -> Column:
    """Parse a string in one of `DATE_FORMATS` with a 24-hour clock, returning null if invalid."""
    matches_format, normalized = _normalize_to_ymd(trim(field), date_format)
    return when(matches_format, _to_utc_timestamp(normalized)).try_cast("timestamp")


def parse_timestamp(field: Column, date_format: str = DEFAULT_DATE_FORMAT) -> Column:
    """Parse a string as ISO 8601 or `date_format`, returning null unless it is a valid date."""
    return coalesce(
        parse_iso_timestamp(field), parse_formatted_timestamp(field, date_format)
    )


def parse_with_all_formats(field: Column) -> Column:
    """Return an array with a timestamp or null for each of `DATE_FORMATS`. Supports AM/PM times."""

    def parse_each_format(text: Column) -> Column:
        normalized = array(
            *(when(*_normalize_to_ymd(text, fmt)) for fmt in DATE_FORMATS)
        )
        return transform(
            normalized, lambda ymd: _to_utc_timestamp(ymd).try_cast("timestamp")
        )

    text = trim(field)
    hour, min_sec, am_pm = (
        regexp_extract(text, _TWELVE_HOUR_TIME_PATTERN, group) for group in (1, 2, 3)
    )
    hour = hour.try_cast("int") % 12 + when(upper(am_pm) == "P", 12).otherwise(0)
    text_24h = concat(
        regexp_replace(text, _TWELVE_HOUR_TIME_PATTERN, " "),
        hour.cast("string"),
        min_sec,
    )
    return bind(
        when(text.rlike(_TWELVE_HOUR_TIME_PATTERN), text_24h).otherwise(text),
        parse_each_format,
    )
