"""Locale-independent display formatting. Exact values are rounded half to even."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, format_number, lit


def format_money(amount: Column | str, places: int = 2) -> Column:
    """Format an amount as `$1,234.50` or `$-1,235`, rounding first to avoid negative zero."""
    return concat(lit("$"), format_number(bround(amount, places), places))


def format_count(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. `1,234`."""
    return format_number(count, 0)


def format_percent(fraction: Column | str) -> Column:
    """Format a fraction as a percentage, e.g. 0.1234 as `12.34%`."""
    percent = (bround(fraction, 4) * 100).cast("decimal(20,2)")
    return concat(percent.cast("string"), lit("%"))
