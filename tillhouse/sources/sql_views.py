"""Catalog views over a table's Parquet files, for SQL-only clients."""

from collections.abc import Sequence

from tillhouse.sources.filesystem import escape_glob
from tillhouse.sources.table import Table


def define_view(table: Table, view_name: str, parts: Sequence[str]) -> None:
    """Create or replace a view over `parts` with the table's schema."""
    column_types = {
        f"`{field.name}`": field.dataType.simpleString() for field in table.schema
    }
    typed_nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in column_types.items()
    )
    projection = ", ".join(
        f"CAST({column} AS {dtype})" for column, dtype in column_types.items()
    )

    # Parts under the table location share one glob and one scan. External parts each need a scan.
    patterns = [escape_glob(part) for part in parts if table.path_of(part) == part]
    if managed_parts := [part for part in parts if table.path_of(part) != part]:
        patterns.append(f"{escape_glob(table.location)}/{{{','.join(managed_parts)}}}")
    scans = [
        f"SELECT {projection} FROM parquet.`{path.replace('`', '``')}`"
        for path in patterns
    ]
    query = " UNION ALL ".join([f"SELECT {typed_nulls} WHERE false", *scans])
    table.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
