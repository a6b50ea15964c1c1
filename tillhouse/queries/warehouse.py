"""Queries that run the warehouse jobs on a dataset, using a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.operators import dedup
from tillhouse.operators.columns import union_by_name
from tillhouse.plans import compaction, corrections, promotion
from tillhouse.plans.load import preview_folder
from tillhouse.plans.rollups import DailyRollup
from tillhouse.plans.star_schema import StarSchema
from tillhouse.queries.sql_terms import (
    DAY,
    KEYED_STAGING,
    LINE_COLUMNS,
    LINE_KEY,
    REVENUE,
    NEW_STAGED_LINES,
)
from tillhouse.schema import KEY_COLUMN, LINEAGE_COLUMNS, MISSING_TOKENS, TEXT_COLUMNS
from tillhouse.sources.csv_export import export_csv
from tillhouse.sources.datasets import (
    core_lines,
    staging_lines,
    get_table_path,
    create_temp_warehouse,
)
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.warehouse import Warehouse

CREATE_TABLES_SQL = """
SELECT 'staging' AS table_name, 0 AS row_count UNION ALL SELECT 'core', count(*) FROM core_lines
"""


def create_tables(spark: SparkSession, dataset: str) -> DataFrame:
    """Rerun table creation on an existing warehouse and return each table's row count."""
    warehouse = Warehouse(
        spark, create_temp_warehouse(spark, dataset).location
    ).create_tables()
    return union_by_name(
        table.read().agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in {
            "staging": warehouse.staging,
            "core": warehouse.core,
        }.items()
    )


CORE_SCAN_SQL = "SELECT * FROM core_lines"


def core_scan(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the stored core table the same way reports do."""
    return create_temp_warehouse(spark, dataset).core.read()


STAGING_APPEND_SQL = "SELECT * FROM staging_lines"


def staging_append(spark: SparkSession, dataset: str) -> DataFrame:
    """Append the cleaned rows, including duplicates, and return the staging table."""
    staging = create_temp_warehouse(spark, dataset).staging
    staging.append(staging_lines(spark, dataset))
    return staging.read()


STAGING_TRUNCATE_SQL = """
SELECT source_file, count(*) AS rows_before, 0 AS rows_after FROM staging_lines GROUP BY source_file
"""


def staging_truncate(spark: SparkSession, dataset: str) -> DataFrame:
    """Count each file's staged rows before and after promotion."""
    warehouse = _create_staged_warehouse(spark, dataset)
    before_df = warehouse.staging.read().select("source_file", lit(1).alias("before"))
    promotion.promote(warehouse)
    after_df = warehouse.staging.read().select("source_file", lit(1).alias("after"))
    by_file = union_by_name([before_df, after_df]).groupBy("source_file")
    return by_file.agg(
        count("before").alias("rows_before"), count("after").alias("rows_after")
    )


LINE_ITEM_KEY_SQL = (
    f"SELECT source_file, source_row, {LINE_KEY} AS line_item_id FROM staging_lines"
)


def line_item_key(spark: SparkSession, dataset: str) -> DataFrame:
    """Derive the line key for each staged row."""
    return dedup.with_line_key(staging_lines(spark, dataset)).select(
        *LINEAGE_COLUMNS, KEY_COLUMN
    )


DEDUP_FIRST_WINS_SQL = f"""
SELECT line_item_id, {LINE_COLUMNS}, source_file, source_row,
       count(*) OVER (PARTITION BY line_item_id) AS staged_rows
FROM {KEYED_STAGING}
QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY source_file, source_row) = 1
"""


def dedup_first_wins(spark: SparkSession, dataset: str) -> DataFrame:
    """Deduplicate the staged rows, keeping the first row for each line key."""
    return dedup.dedup_keep_first(staging_lines(spark, dataset))


INSERT_IF_ABSENT_SQL = (
    f"SELECT * FROM core_lines UNION ALL SELECT * FROM {NEW_STAGED_LINES}"
)


def insert_if_absent(spark: SparkSession, dataset: str) -> DataFrame:
    """Promote the staged rows, inserting only new keys, and return the core table."""
    warehouse = _create_staged_warehouse(spark, dataset)
    promotion.promote(warehouse)
    return warehouse.core.read()


UPSERT_CORRECTIONS_SQL = f"""
WITH changed AS (
    SELECT line_item_id, {LINE_COLUMNS} FROM {KEYED_STAGING}
    QUALIFY row_number() OVER (
        PARTITION BY line_item_id ORDER BY source_file DESC, source_row DESC
    ) = 1
    EXCEPT SELECT * FROM core_lines
)
SELECT *,
       if(line_item_id IN (SELECT line_item_id FROM core_lines), 'updated', 'inserted')
           AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM core_lines WHERE line_item_id NOT IN (SELECT line_item_id FROM changed)
"""


def upsert_corrections(spark: SparkSession, dataset: str) -> DataFrame:
    """Upsert the staged rows as corrections and return the core table."""
    core = create_temp_warehouse(spark, dataset).core
    return corrections.upsert_corrections(core, staging_lines(spark, dataset))


INCREMENTAL_DAILY_ROLLUP_SQL = f"""
SELECT {DAY} AS day, category, count(*) AS lines, sum({REVENUE}) AS revenue, sum(profit) AS profit,
       count(*) FILTER (added) AS lines_added,
       coalesce(sum({REVENUE}) FILTER (added), 0) AS revenue_added,
       bool_or(added) AND bool_or(NOT added) AS revised
FROM (SELECT *, false AS added FROM core_lines UNION ALL SELECT *, true FROM {NEW_STAGED_LINES})
GROUP BY 1, 2
"""


def incremental_daily_rollup(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the stored rollup by day and category after an incremental refresh for one load."""
    warehouse = _create_staged_warehouse(spark, dataset)
    rollup = DailyRollup(spark, f"{warehouse.location}/daily_category", "category")
    rollup.refresh(warehouse.core)
    promotion.promote(warehouse)
    rollup.refresh(warehouse.core)
    return rollup.read_with_changes()


COMPACT_CORE_BY_MONTH_SQL = f"""
SELECT *, coalesce(strftime({DAY}, '%Y-%m'), 'undated') AS month_folder FROM core_lines
"""


def compact_core_by_month(spark: SparkSession, dataset: str) -> DataFrame:
    """Compact the core table and return each row with its month partition."""
    core = create_temp_warehouse(spark, dataset).core
    compaction.compact_by_month(core)
    return compaction.read_with_month_partition(core)


_REFILLED_TEXT_SQL = ", ".join(
    f"if({name} NOT IN {MISSING_TOKENS}, {name}, 'Unknown') AS {name}"
    for name in TEXT_COLUMNS
)
EXPORT_CORE_CSV_SQL = (
    f"SELECT * EXCLUDE (line_item_id) REPLACE ({_REFILLED_TEXT_SQL}) FROM core_lines"
)


def export_core_csv(spark: SparkSession, dataset: str) -> DataFrame:
    """Export the core table to CSV and read it back as another warehouse would."""
    export_path = f"{create_scratch_folder(spark)}/export"
    export_csv(core_lines(spark, dataset), export_path)
    return preview_folder(spark, export_path)


def build_star_schema(spark: SparkSession, dataset: str) -> DataFrame:
    """Build a star schema from core, add one load's new lines and join facts to dimensions."""
    warehouse = _create_staged_warehouse(spark, dataset)
    star = StarSchema(spark, f"{warehouse.location}/star")
    snapshot = warehouse.core.snapshot()
    star.extend(warehouse.core.read())
    promotion.promote(warehouse)
    star.extend(warehouse.core.read_added_since(snapshot))
    return star.read()


def _create_staged_warehouse(spark: SparkSession, dataset: str) -> Warehouse:
    warehouse = create_temp_warehouse(spark, dataset)
    warehouse.staging.adopt(get_table_path(dataset, "staging_lines"))
    return warehouse
