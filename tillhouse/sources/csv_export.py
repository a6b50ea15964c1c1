"""Export lines as CSV files that another warehouse can load."""

from pyspark.sql import DataFrame

from tillhouse.operators.spreading import spread
from tillhouse.schema import LINE_COLUMNS

# About 25 MB of typical lines, small enough for a load to read each file without splitting it.
ROWS_PER_FILE = 150_000

_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "compression": "none",
    "quoteAll": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_csv(
    lines: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the line columns to a new flat folder as CSV, with headers and nulls left blank."""
    writer = spread(lines.select(*LINE_COLUMNS)).write.mode("errorifexists")
    writer.options(**_FORMAT, maxRecordsPerFile=rows_per_file).csv(folder)
