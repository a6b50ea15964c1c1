"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    trunc,
    unix_seconds,
    year,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def utc_day(timestamp: Column | str = "invoicedate") -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str = "invoicedate") -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: Column | str = "invoicedate") -> Column:
    second_of_day = pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY))
    return floor(second_of_day / _SECONDS_PER_HOUR).cast("int")


def months_apart(later: Column | str, earlier: Column | str) -> Column:
    """Return the number of calendar months from `earlier` to `later`, ignoring the day."""
    return (year(later) - year(earlier)) * 12 + month(later) - month(earlier)
