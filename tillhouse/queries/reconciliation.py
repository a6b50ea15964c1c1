"""Reconciliation and data quality checks on the staging and core tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.sql_terms import KEYED_STAGING, LINE_KEY, REVENUE
from tillhouse.reports import quality, reconciliation
from tillhouse.schema import LINE_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from tillhouse.sources.datasets import core_lines, staging_lines

LOAD_RECONCILIATION_SQL = f"""
WITH judged AS (
    SELECT source_file, {REVENUE} AS revenue,
           CASE WHEN line_item_id IN (SELECT line_item_id FROM core_lines) THEN 'stored'
                WHEN row_number() OVER in_turn = 1 THEN 'inserted' ELSE 'duplicate' END AS outcome
    FROM {KEYED_STAGING}
    WINDOW in_turn AS (PARTITION BY line_item_id ORDER BY source_file, source_row)
)
SELECT source_file, count(*) AS staged_rows,
       count(*) FILTER (outcome = 'inserted') AS inserted_rows,
       count(*) FILTER (outcome = 'stored') AS stored_rows,
       count(*) FILTER (outcome = 'duplicate') AS duplicate_rows,
       sum(revenue) AS staged_revenue,
       sum(if(outcome = 'inserted', revenue, 0)) AS inserted_revenue,
       sum(if(outcome = 'stored', revenue, 0)) AS stored_revenue,
       sum(if(outcome = 'duplicate', revenue, 0)) AS duplicate_revenue
FROM judged GROUP BY source_file
"""


def load_reconciliation(spark: SparkSession, dataset: str) -> DataFrame:
    """Break down each file's staged row count and revenue by load outcome."""
    return reconciliation.load_reconciliation(
        staging_lines(spark, dataset), core_lines(spark, dataset)
    )


_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(s.{c} IS DISTINCT FROM c.{c}, '{c}', NULL)" for c in LINE_COLUMNS
)
RESENT_LINE_CONFLICTS_SQL = f"""
SELECT DISTINCT source_file, source_row, line_item_id,
       concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS changed_columns,
       s.revenue - c.revenue AS revenue_change, s.profit - c.profit AS profit_change
FROM (SELECT *, {REVENUE} AS revenue FROM {KEYED_STAGING}) s
JOIN (SELECT *, {REVENUE} AS revenue FROM core_lines) c USING (line_item_id)
WHERE changed_columns <> ''
"""


def resent_line_conflicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Find resent lines that differ from the core row with the same key."""
    staging_df = staging_lines(spark, dataset)
    return reconciliation.resent_line_conflicts(staging_df, core_lines(spark, dataset))


REPEATED_LINE_LOSS_SQL = f"""
WITH repeated AS (
    SELECT * FROM (SELECT DISTINCT * FROM staging_lines)
    WHERE invoice <> 'Unknown' AND stockcode <> 'Unknown'
    QUALIFY row_number() OVER (PARTITION BY source_file, invoice, stockcode ORDER BY source_row) > 1
)
SELECT stockcode, count(*) AS repeats, count(DISTINCT invoice) AS invoices,
       sum(quantity) AS lost_units, sum({REVENUE}) AS lost_revenue, sum(profit) AS lost_profit
FROM repeated GROUP BY stockcode
"""


def repeated_line_loss(spark: SparkSession, dataset: str) -> DataFrame:
    """Summarize the sales lost by keeping only the first line per invoice and product."""
    return reconciliation.repeated_line_loss(staging_lines(spark, dataset))


KEY_COLLISIONS_SQL = f"""
SELECT {LINE_KEY} AS line_item_id, invoice, stockcode,
       count(*) FILTER (staged) AS staged_rows, count(*) FILTER (NOT staged) AS core_rows
FROM (
    SELECT invoice, stockcode, true AS staged FROM staging_lines
    UNION ALL SELECT invoice, stockcode, false FROM core_lines
)
GROUP BY invoice, stockcode QUALIFY count(*) OVER (PARTITION BY line_item_id) > 1
"""


def key_collisions(spark: SparkSession, dataset: str) -> DataFrame:
    """Find distinct invoice and stock code pairs that map to the same line key."""
    return reconciliation.key_collisions(
        staging_lines(spark, dataset), core_lines(spark, dataset)
    )


def _column_profile_sql(name: str) -> str:
    placeholders = dict.fromkeys(TEXT_COLUMNS, "'Unknown'") | dict.fromkeys(
        NUMERIC_COLUMNS, "0"
    )
    placeholder = placeholders.get(name, "NULL")
    max_length_sql = f"max(length({name}))" if name in TEXT_COLUMNS else "NULL"
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({name} = {placeholder}) AS placeholder_count,
           count(DISTINCT {name}) AS distinct_count, {max_length_sql} AS max_length
    FROM core_lines
    """


CORE_COLUMN_PROFILE_SQL = "UNION ALL".join(map(_column_profile_sql, LINE_COLUMNS))


def core_column_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Profile each core column: null, placeholder and distinct counts, and maximum length."""
    return quality.column_profile(core_lines(spark, dataset))


PROFIT_MISMATCHES_SQL = f"""
SELECT line_item_id, profit, round({REVENUE} * margin, 2) AS expected_profit,
       profit - expected_profit AS difference,
       quantity = 0 OR price = 0 OR margin = 0 AS has_zero_input
FROM core_lines WHERE abs(difference) > 0.01
"""


def profit_mismatches(spark: SparkSession, dataset: str) -> DataFrame:
    """Find lines whose profit does not match quantity * price * margin."""
    return quality.profit_mismatches(core_lines(spark, dataset))


def spelling_variants(spark: SparkSession, dataset: str) -> DataFrame:
    """Find labels that differ from a more frequent one only in case, whitespace or Unicode form."""
    return quality.spelling_variants(core_lines(spark, dataset))
