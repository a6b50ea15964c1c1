"""The warehouse: a folder of tables written by load jobs and read by reports."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schema
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.sql_views import define_view
from tillhouse.sources.table import Table, split_value

PANELS = ("kpi", "daily", "products", "countries", "categories")


class Warehouse:
    """The warehouse tables stored under `location`.

    * `staging`: cleaned rows awaiting promotion, including duplicates.
    * `core`: the fact table, one row per line key.
    * `audit`: one row per file inspected by each load.
    * `rejected_files`: files rejected by the raw record stream.
    * `dashboard`: the published panels, partitioned by panel.
    * `recalled_files`: files that loads skip; created on the first recall.
    """

    def __init__(self, spark: SparkSession, location: str):
        def build_table(name: str, table_schema: StructType) -> Table:
            return Table(
                spark, f"{location}/{name}", table_schema, on_change=self._update_views
            )

        self.spark = spark
        self.location = location
        self.staging = build_table("staging", schema.STAGING_SCHEMA)
        self.core = build_table("core", schema.CORE_SCHEMA)
        self.audit = build_table("audit", schema.AUDIT_SCHEMA)
        self.rejected_files = build_table("rejected", schema.REJECTED_FILES_SCHEMA)
        self.dashboard = build_table("dashboard", schema.PANEL_SCHEMA)
        self.recalled_files = build_table("recalled", schema.RECALLED_FILES_SCHEMA)
        self._files = FileSystem(spark, location)
        self._database_file = f"{location}/sql_database"

    @property
    def tables(self) -> tuple[Table, ...]:
        return self.staging, self.core, self.audit, self.rejected_files, self.dashboard

    def create_tables(self) -> "Warehouse":
        """Create any missing tables, preserving existing data."""
        for table in self.tables:
            table.create()
        return self

    def recalled(self) -> DataFrame | None:
        return self.recalled_files.read() if self.recalled_files.exists() else None

    def publish_sql_tables(self, database: str) -> list[str]:
        """Register `core`, `staging`, `audit` and each panel as SQL views in `database`.

        The views read the tables' current files. The database name is persisted, so any later job
        that modifies a table also refreshes its views. With a shared metastore, the views are
        visible to all sessions; otherwise, call this once per session.
        """
        if not re.fullmatch(r"\w+", database):
            raise ValueError(f"{database!r} is not a plain database name")
        self.create_tables()
        if self._database() != database:
            self._files.write_text(self._database_file, database)
        return [name for table in self.tables for name in self._update_views(table)]

    def _database(self) -> str | None:
        exists = self._files.exists(self._database_file)
        return self._files.read_text(self._database_file) if exists else None

    def _update_views(self, table: Table) -> list[str]:
        """Refresh the table's views, if any, to its latest snapshot and return their names."""
        if not (database := self._database()):
            return []
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        full_table_views = {
            self.core: ["core"],
            self.staging: ["staging"],
            self.audit: ["audit"],
        }
        view_names = (
            PANELS if table is self.dashboard else full_table_views.get(table, [])
        )
        published_snapshot = None
        # A slow writer could overwrite newer views, so recheck the snapshot after each refresh.
        while published_snapshot != (latest := table.snapshot()):
            for name in view_names:
                parts = [
                    p
                    for p in latest.parts
                    if table in full_table_views or split_value(p) == name
                ]
                define_view(table, f"{database}.{name}", parts)
            published_snapshot = latest
        return [f"{database}.{name}" for name in view_names]
