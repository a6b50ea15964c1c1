"""Reports on how staged rows would load and what keep-first deduplication would discard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.lines import is_known, line_item_key, sum_money, revenue
from tillhouse.operators.dedup import first_per_key, with_line_key
from tillhouse.operators.joins import lookup_join, filter_by_keys
from tillhouse.schema import KEY_COLUMN, LINE_COLUMNS, LINEAGE_COLUMNS, MONEY_TYPE

# A key with a single underscore between two non-empty parts maps to one (invoice, stockcode) pair.
_UNAMBIGUOUS_KEY_PATTERN = r"\A[^_]++_[^_]++\z"


def load_reconciliation(staged: DataFrame, core: DataFrame) -> DataFrame:
    """Split each file's staged rows and revenue into inserted, already stored and duplicate."""
    keyed = staged.select(
        line_item_key().alias(KEY_COLUMN), *LINEAGE_COLUMNS, revenue().alias("revenue")
    )
    stored_keys = filter_by_keys(core.select(KEY_COLUMN), keyed, KEY_COLUMN).withColumn(
        "stored", lit(True)
    )
    flagged = lookup_join(keyed, stored_keys, [KEY_COLUMN], "left")
    file_totals = flagged.groupBy("source_file").agg(
        F.count("*").alias("staged_rows"),
        F.count("stored").alias("stored_rows"),
        sum_money("revenue").alias("staged_revenue"),
        sum_money(when(col("stored"), col("revenue"))).alias("stored_revenue"),
    )
    new_rows = first_per_key(
        flagged.filter(isnull("stored")), [KEY_COLUMN], LINEAGE_COLUMNS
    )
    inserted_totals = new_rows.groupBy("source_file").agg(
        F.count("*").alias("inserted_rows"),
        sum_money("revenue").alias("inserted_revenue"),
    )

    def split_by_outcome(measure: str) -> dict[str, Column]:
        total = col(f"staged_{measure}")
        stored = col(f"stored_{measure}")
        inserted = zeroifnull(f"inserted_{measure}")
        duplicate = total - inserted - stored
        return {
            "staged": total,
            "inserted": inserted,
            "stored": stored,
            "duplicate": duplicate,
        }

    return file_totals.join(inserted_totals, "source_file", "left").select(
        "source_file",
        *(
            count.alias(f"{name}_rows")
            for name, count in split_by_outcome("rows").items()
        ),
        *(
            amount.cast(MONEY_TYPE).alias(f"{name}_revenue")
            for name, amount in split_by_outcome("revenue").items()
        ),
    )


def resent_line_conflicts(staged: DataFrame, core: DataFrame) -> DataFrame:
    """Find resent lines that differ from the stored row. A load silently ignores these updates."""
    keyed = with_line_key(staged)
    stored = filter_by_keys(core, keyed, KEY_COLUMN).select(
        KEY_COLUMN, struct(*LINE_COLUMNS).alias("stored")
    )
    changed_columns = [
        when(~col(name).eqNullSafe(col("stored")[name]), name) for name in LINE_COLUMNS
    ]
    stored_revenue = col("stored.quantity") * col("stored.price")
    compared = lookup_join(keyed, stored, [KEY_COLUMN]).select(
        *LINEAGE_COLUMNS,
        KEY_COLUMN,
        concat_ws(",", *changed_columns).alias("changed_columns"),
        (revenue() - stored_revenue).cast(MONEY_TYPE).alias("revenue_change"),
        (col("profit") - col("stored.profit")).cast(MONEY_TYPE).alias("profit_change"),
    )
    return compared.filter(col("changed_columns") != "").distinct()


def repeated_line_loss(staged: DataFrame) -> DataFrame:
    """Sum each product's sales lost to deduplication when it repeats within an invoice and file.

    The loss is each group's total minus its first row, which avoids a window function.
    """
    group_keys = ["source_file", "invoice", "stockcode"]
    amounts = {"units": col("quantity"), "revenue": revenue(), "profit": col("profit")}
    records = (
        staged.filter(is_known("invoice", "stockcode"))
        .select(
            *group_keys,
            "source_row",
            *(amount.alias(name) for name, amount in amounts.items()),
        )
        .distinct()
    )
    losses = records.groupBy(group_keys).agg(
        (F.count("*") - 1).alias("repeats"),
        *((F.sum(name) - min_by(name, "source_row")).alias(name) for name in amounts),
    )
    by_product = losses.filter(col("repeats") > 0).groupBy("stockcode")
    return by_product.agg(
        F.sum("repeats").alias("repeats"),
        count_distinct("invoice").alias("invoices"),
        F.sum("units").alias("lost_units"),
        sum_money("revenue").alias("lost_revenue"),
        sum_money("profit").alias("lost_profit"),
    )


def key_collisions(staged: DataFrame, core: DataFrame) -> DataFrame:
    """Find distinct (invoice, stockcode) pairs that share a line key, e.g. A_B + C and A + B_C."""

    def select_ambiguous_keys(lines: DataFrame, is_staged: bool) -> DataFrame:
        keyed = with_line_key(
            lines.select("invoice", "stockcode", lit(is_staged).alias("staged"))
        )
        return keyed.filter(~col(KEY_COLUMN).rlike(_UNAMBIGUOUS_KEY_PATTERN))

    by_pair = (
        select_ambiguous_keys(staged, True)
        .union(select_ambiguous_keys(core, False))
        .groupBy(KEY_COLUMN, "invoice", "stockcode")
    )
    row_counts = by_pair.agg(
        count_if("staged").alias("staged_rows"),
        count_if(~col("staged")).alias("core_rows"),
    )
    # Pairs per key are roughly bounded by its underscore count, so window partitions stay small.
    with_pair_count = row_counts.withColumn(
        "pairs", F.count("*").over(Window.partitionBy(KEY_COLUMN))
    )
    return with_pair_count.filter(col("pairs") > 1).drop("pairs")
