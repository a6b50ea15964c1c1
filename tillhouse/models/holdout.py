"""Time-based train/test splits, so that models are evaluated on unseen days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_date

from tillhouse.functions.calendar import utc_day


def days_before_latest(lines: DataFrame) -> Column:
    """Return the UTC days from each line to the latest in `lines`, or null if its date is null."""
    last_day = lines.select(unix_date(utc_day(F.max("invoicedate")))).first()[0]
    return lit(last_day) - unix_date(utc_day())
