"""Reporting star schema built from the core table, with product, customer and date dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    month,
    quarter,
    struct,
    weekday,
    year,
)
from pyspark.sql.types import StructType

from tillhouse.functions.calendar import utc_day
from tillhouse.operators.columns import conform_columns, union_by_name
from tillhouse.operators.joins import partial_broadcast_join, prefilter_by_keys
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.schema import CORE_SCHEMA, KEY_COLUMN
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import Snapshot, Table

# Maps each dimension's sequential surrogate key to its natural key columns.
_DIMENSION_ATTRIBUTES = {
    "product_key": ("stockcode", "description", "desc_low", "category"),
    "customer_key": ("customer_id", "country"),
}
_DIMENSION_KEYS_SCHEMA = (
    StructType()
    .add("product_key", "long")
    .add("customer_key", "long")
    .add("date_key", "integer")
)
_FACT_COLUMNS = (
    KEY_COLUMN,
    "invoice",
    "quantity",
    "invoicedate",
    "price",
    "margin",
    "profit",
)
_DATE_DIMENSION_SCHEMA = (
    "date_key int, day date, year int, quarter int, month int, weekday int"
)
_UNKNOWN_DATE_KEY = 0


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact's foreign key does not match exactly one dimension row."""


class StarSchema:
    """A `facts` table and its `dimensions`, indexed by key column name, stored under `location`.

    Strings are compared using exact, null-safe equality. Product and customer surrogate keys start
    at 1, have no gaps and never change. The date key is the UTC day as yyyyMMdd, or 0 if unknown.
    """

    def __init__(self, spark: SparkSession, location: str):
        def create_table(name: str, schema: StructType) -> Table:
            return Table(
                spark, f"{location}/{name.removesuffix('_key')}", schema
            ).create()

        fact_fields = [CORE_SCHEMA[name] for name in _FACT_COLUMNS]
        self.facts = create_table(
            "facts", StructType([*fact_fields, *_DIMENSION_KEYS_SCHEMA])
        )
        self.dimensions = {
            key: create_table(
                key,
                StructType(
                    [
                        _DIMENSION_KEYS_SCHEMA[key],
                        *(CORE_SCHEMA[name] for name in columns),
                    ]
                ),
            )
            for key, columns in _DIMENSION_ATTRIBUTES.items()
        }
        self.dimensions["date_key"] = create_table(
            "date_key", StructType.fromDDL(_DATE_DIMENSION_SCHEMA)
        )

    def extend(self, lines_df: DataFrame) -> int:
        """Insert new facts and dimension members from core lines; return the number of new facts.

        Dimensions are written first and facts are validated before commit, so an interrupted run
        preserves referential integrity and is safe to retry. If two runs write concurrently, one
        raises `TableChanged`.
        """
        with scratch_scope(lines_df.sparkSession):
            snapshot = self.facts.snapshot()
            existing_keys_df = prefilter_by_keys(
                self.facts.read(snapshot.parts).select(KEY_COLUMN), lines_df, KEY_COLUMN
            )
            facts_df = materialize(
                lines_df.join(existing_keys_df, KEY_COLUMN, "left_anti")
            )
            self._add_days(facts_df)
            member_counts = {
                key: materialize(facts_df.groupBy(_natural_key(key)).count())
                for key in _DIMENSION_ATTRIBUTES
            }
            for key in reversed(_DIMENSION_ATTRIBUTES):
                self._add_members(key, member_counts[key].select("member"))
                lookup_df = self.dimensions[key].read().select(_natural_key(key), key)
                facts_df = facts_df.select("*", _natural_key(key))
                facts_df = partial_broadcast_join(
                    facts_df, lookup_df, "member", member_counts[key], "left"
                ).drop("member")
            keyed_facts_df = facts_df.withColumn("date_key", _date_key(utc_day()))
            draft = self.facts.draft(conform_columns(keyed_facts_df, self.facts.schema))
            self.validate(self.facts.read_draft(draft))
            self.facts.commit(draft, only_if=lambda latest: latest == snapshot)
            return draft.row_count

    def validate(self, facts_df: DataFrame | None = None) -> None:
        """Raise `ReferentialIntegrityError` unless each fact matches exactly one row per dimension.

        Checks the entire fact table if `facts_df` is omitted.
        """
        facts_df = self.facts.read() if facts_df is None else facts_df
        violations_df = union_by_name(
            facts_df.select(key)
            .distinct()
            .join(
                table.read().groupBy(key).count().filter("count = 1"), key, "left_anti"
            )
            .select(lit(key).alias("dimension"), col(key).alias("key"))
            for key, table in self.dimensions.items()
        )
        if examples := violations_df.take(5):
            raise ReferentialIntegrityError(
                f"These keys do not have exactly one row: {examples}"
            )

    def read(self) -> DataFrame:
        """Join facts to their dimensions and return the core columns followed by the three keys."""
        joined_df = facts_df = self.facts.read()
        # Join products last: they have the longest strings, so avoid shuffling them with the facts.
        for key, table in reversed(self.dimensions.items()):
            joined_df = partial_broadcast_join(
                joined_df, table.read(), key, facts_df.groupBy(key).count()
            )
        return joined_df.select(*CORE_SCHEMA.names, *_DIMENSION_KEYS_SCHEMA.names)

    def _add_members(self, key: str, members_df: DataFrame) -> None:
        table = self.dimensions[key]
        snapshot = table.snapshot()
        existing_df = table.read(snapshot.parts)
        new_df = materialize(
            members_df.join(
                existing_df.select(_natural_key(key)), "member", "left_anti"
            )
        )
        numbered_df = add_row_numbers(
            new_df.select("member.*"), _DIMENSION_ATTRIBUTES[key], key
        )
        _append_if_unchanged(
            table, snapshot, numbered_df.withColumn(key, col(key) + existing_df.count())
        )

    def _add_days(self, lines_df: DataFrame) -> None:
        table = self.dimensions["date_key"]
        day = col("day")
        snapshot = table.snapshot()
        date_parts = [year(day), quarter(day), month(day), weekday(day) + 1]
        days_df = (
            lines_df.select(utc_day().alias("day"))
            .distinct()
            .select(_date_key(day), day, *date_parts)
        )
        date_dim_df = days_df.toDF(*table.schema.names)
        _append_if_unchanged(
            table,
            snapshot,
            date_dim_df.join(table.read(snapshot.parts), "date_key", "left_anti"),
        )


def _natural_key(key: str) -> Column:
    """Build a dimension's natural key as a struct, which makes joins null-safe on every field."""
    return struct(*_DIMENSION_ATTRIBUTES[key]).alias("member")


def _date_key(day: Column) -> Column:
    return coalesce(
        year(day) * 10_000 + month(day) * 100 + F.day(day), lit(_UNKNOWN_DATE_KEY)
    )


def _append_if_unchanged(
    table: Table, expected_snapshot: Snapshot, df: DataFrame
) -> None:
    draft = table.draft(conform_columns(df, table.schema))
    table.commit(draft, only_if=lambda latest: latest == expected_snapshot)
