"""Publish dashboard panels as small tables that any front end can read."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.screening import CleaningOptions
from tillhouse.plans.load import run_load
from tillhouse.reports.dashboard import dashboard_panels
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

# Retain panels for this many refreshes so active readers can finish before the files are deleted.
_RETAINED_VERSIONS = 5


def publish_table(report_df: DataFrame, table_path: str) -> DataFrame:
    """Create or overwrite the table at `table_path` with a report and return the published rows."""
    table = Table(report_df.sparkSession, table_path, report_df.schema).create()
    return table.read(table.replace(report_df).parts)


def publish_panels(warehouse: Warehouse, panels_df: DataFrame) -> DataFrame:
    """Atomically replace all panel tables and return the published rows."""
    snapshot = warehouse.dashboard.replace(panels_df, split_by="panel")
    warehouse.dashboard.sweep(_RETAINED_VERSIONS)
    return warehouse.dashboard.read(snapshot.parts)


def refresh_dashboard(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Compute all panels from a single snapshot of the core table and publish them.

    Raises if core cannot be read, leaving the previous panels in place.
    """
    warehouse = Warehouse(spark, warehouse_path)
    panels_df = dashboard_panels(warehouse.core.read())
    warehouse.dashboard.create()
    return publish_panels(warehouse, panels_df)


def load_and_publish(
    spark: SparkSession,
    folder: str,
    warehouse_path: str,
    options: CleaningOptions = CleaningOptions(),
) -> DataFrame:
    """Load the folder's CSV files, then refresh the dashboard."""
    run_load(spark, folder, warehouse_path, options)
    return refresh_dashboard(spark, warehouse_path)
