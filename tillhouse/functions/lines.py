"""Column expressions for the business rules of sales line items."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from tillhouse.schema import MONEY_TYPE, UNKNOWN


def line_item_key(
    invoice: Column | str = "invoice", stockcode: Column | str = "stockcode"
) -> Column:
    """Build the line item key: invoice and stock code joined by "_", with nulls treated as empty."""
    return concat(coalesce(invoice, lit("")), lit("_"), coalesce(stockcode, lit("")))


def revenue() -> Column:
    """Compute quantity times price without rounding. Returned items have negative revenue."""
    return col("quantity") * col("price")


def is_known(*column_names: str) -> Column:
    """Check that none of the given string columns is null or the `UNKNOWN` placeholder."""
    first, *rest = column_names
    condition = col(first) != UNKNOWN
    return condition & is_known(*rest) if rest else condition


def null_if_unknown(column_name: str) -> Column:
    """Replace the `UNKNOWN` placeholder with null so that aggregates skip it."""
    return when(is_known(column_name), col(column_name))


def has_invoice_date() -> Column:
    return col("invoicedate").isNotNull()


def is_sale() -> Column:
    return col("quantity") > 0


def has_positive_price() -> Column:
    return col("price") > 0


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of `amount`, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TYPE)
