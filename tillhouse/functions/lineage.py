"""Lineage columns that identify each row's source file."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, replace, url_decode


def _decode_metadata_field(metadata_field: str) -> Column:
    # Spark percent-encodes these fields but leaves "+" unescaped, which url_decode reads as a space.
    return url_decode(replace(col(f"_metadata.{metadata_field}"), lit("+"), lit("%2B")))


def file_name() -> Column:
    """Return the decoded name of the row's source file, without its directory."""
    return _decode_metadata_field("file_name")


def file_path() -> Column:
    """Return the decoded, fully qualified path of the row's source file."""
    return _decode_metadata_field("file_path")
