"""Roll back files that were loaded into the warehouse by mistake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.lineage import file_path
from tillhouse.operators.dedup import first_per_key, with_line_key
from tillhouse.operators.joins import LookupTable, lookup_join, filter_by_keys
from tillhouse.operators.screening import LOADED, CleaningOptions
from tillhouse.plans.corrections import replace_rows
from tillhouse.plans.load import read_folder
from tillhouse.plans.promotion import promote
from tillhouse.schema import KEY_COLUMN, LINEAGE_COLUMNS, CORE_WITH_LINEAGE_SCHEMA
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import TableChanged
from tillhouse.sources.warehouse import Warehouse


def recall_files(
    spark: SparkSession,
    folder: str,
    warehouse_path: str,
    file_names_df: DataFrame,
    options: CleaningOptions = CleaningOptions(),
) -> DataFrame:
    """Delete the core rows loaded from the files listed in the single-column `file_names_df`.

    If other valid files in the folder contain a deleted key, their first record replaces it, so
    core ends up as if the recalled files had never arrived. Later loads skip a recalled file
    until its content changes. Recalling a file that was never loaded is a no-op.

    Returns one row per `source_file`, with `rows_removed` and how many were `rows_replaced`.
    The recall is recorded first and core is updated atomically, so a failed run is safe to retry.
    """
    warehouse = Warehouse(spark, warehouse_path)
    core = warehouse.core
    recalled_lookup = LookupTable.of(file_names_df.toDF("source_file").distinct())
    loaded_df = (
        warehouse.audit.read()
        .filter(col("status") == LOADED)
        .select("source_file", "digest")
    )
    recalled_versions_df = lookup_join(
        loaded_df, recalled_lookup, ["source_file"], "left_semi"
    )
    warehouse.recalled_files.create().append(
        recalled_versions_df.subtract(warehouse.recalled_files.read())
    )
    # Drain staging first, or the next load would reinsert rows left by an interrupted one.
    promote(warehouse)

    candidates_df = with_line_key(
        read_folder(spark, folder, options, warehouse.recalled())
    )
    candidates_df = lookup_join(
        candidates_df, recalled_lookup, ["source_file"], "left_anti"
    )
    while True:
        base_snapshot = core.snapshot()
        existing_df = core.read_as(
            CORE_WITH_LINEAGE_SCHEMA, base_snapshot.parts
        ).withColumn("file", file_path())
        removed_df = materialize(
            lookup_join(existing_df, recalled_lookup, ["source_file"], "left_semi")
        )
        replacements_df = materialize(
            first_per_key(
                filter_by_keys(candidates_df, removed_df, KEY_COLUMN),
                [KEY_COLUMN],
                LINEAGE_COLUMNS,
            )
        )
        try:
            replace_rows(core, base_snapshot, removed_df, replacements_df)
        except TableChanged:
            continue
        return _build_recall_report(recalled_lookup.rows, removed_df, replacements_df)


def _build_recall_report(
    file_names_df: DataFrame, removed_df: DataFrame, replacements_df: DataFrame
) -> DataFrame:
    replaced_keys_df = replacements_df.select(KEY_COLUMN, lit(True).alias("replaced"))
    by_file = (
        removed_df.select("source_file", KEY_COLUMN)
        .join(replaced_keys_df, KEY_COLUMN, "left")
        .groupBy("source_file")
    )
    counts_df = by_file.agg(
        count("*").alias("rows_removed"), count("replaced").alias("rows_replaced")
    )
    return file_names_df.join(counts_df, "source_file", "left").fillna(0)
