"""Product reports, derived from sales lines because the warehouse has no product table."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.calendar import utc_day
from tillhouse.functions.lines import (
    has_invoice_date,
    is_known,
    has_positive_price,
    is_sale,
    sum_money,
    revenue,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import add_running_aggregates
from tillhouse.operators.ranking import mode_per_group
from tillhouse.operators.typos import find_one_edit_pairs
from tillhouse.schema import KEY_COLUMN, MONEY_TYPE
from tillhouse.sources.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue share of all
# higher-ranked products.
_ABC_CLASS_THRESHOLDS = {"A": Decimal("0.80"), "B": Decimal("0.95")}


def product_catalog(lines: DataFrame) -> DataFrame:
    """Summarize each stock code.

    Returns its most frequent description and category, latest selling price, first and last
    invoice dates, and net units.
    """
    products = lines.filter(is_known("stockcode"))
    dated_price = when(
        has_invoice_date() & is_sale() & has_positive_price(),
        struct("invoicedate", KEY_COLUMN, "price"),
    )
    product_stats = products.groupBy("stockcode").agg(
        F.max(dated_price)["price"].alias("latest_price"),
        F.min("invoicedate").alias("first_seen"),
        F.max("invoicedate").alias("last_seen"),
        F.sum("quantity").alias("net_units"),
    )
    with_description = products.filter(is_known("description"))
    descriptions = mode_per_group(
        with_description, ["stockcode"], "description", count("*").alias("names")
    )
    categories = mode_per_group(
        products.filter(is_known("category")), ["stockcode"], "category"
    )
    catalog = product_stats.join(descriptions, "stockcode", "left").join(
        categories, "stockcode", "left"
    )
    return catalog.select(
        "stockcode",
        "description",
        "category",
        zeroifnull("names").alias("names"),
        *product_stats.columns[1:],
    )


def price_history(lines: DataFrame) -> DataFrame:
    """Return each product's prices as contiguous validity periods (SCD Type 2).

    The current period has a null `valid_to`. The daily price is the most frequent sale price, with
    ties going to the higher one, so a single discount or typo does not start a new period.
    """
    sales = lines.filter(
        has_invoice_date() & is_sale() & has_positive_price() & is_known("stockcode")
    )
    price_counts = sales.groupBy("stockcode", utc_day().alias("day"), "price").count()
    daily_prices = price_counts.groupBy("stockcode", "day").agg(
        max_by("price", struct("count", "price")).alias("price")
    )
    # Each product now has at most one row per day, so best sellers cannot inflate the window.
    day_window = Window.partitionBy("stockcode").orderBy("day")
    price_changed = ~col("price").eqNullSafe(lag("price").over(day_window))
    days_left = count("*").over(Window.partitionBy("stockcode")) - row_number().over(
        day_window
    )
    flagged = daily_prices.withColumns(
        {"changed": price_changed, "days_left": days_left}
    )
    return flagged.filter("changed").select(
        "stockcode",
        col("day").alias("valid_from"),
        lead("day").over(day_window).alias("valid_to"),
        "price",
        (col("days_left") - lead("days_left", 1, -1).over(day_window)).alias(
            "sales_days"
        ),
    )


def product_abc(lines: DataFrame) -> DataFrame:
    """Rank products by revenue into classes A (first 80%), B (next 15%) and C (the rest)."""
    by_product = lines.filter(is_known("stockcode")).groupBy("stockcode")
    product_revenue = by_product.agg(sum_money(revenue()).alias("revenue")).filter(
        col("revenue") > 0
    )
    ranked = add_running_aggregates(
        product_revenue,
        group=[],
        order=[desc("revenue"), "stockcode"],
        sum_before={"better": lit(1), "earned": col("revenue")},
        sum_of_group={"total": col("revenue")},
    )
    preceding_revenue = col("earned").cast(MONEY_TYPE)
    total = col("total").cast(MONEY_TYPE)
    classes = [
        when(preceding_revenue < total * share, name)
        for name, share in _ABC_CLASS_THRESHOLDS.items()
    ]
    return ranked.select(
        "stockcode",
        (col("better") + 1).alias("position"),
        "revenue",
        ((preceding_revenue + col("revenue")).cast("double") / total).alias(
            "cumulative_share"
        ),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def return_rates(lines: DataFrame) -> DataFrame:
    """Compute gross sales and returns per product, excluding unpriced lines (write-offs)."""
    transactions = lines.filter(
        has_positive_price() & (col("quantity") != 0) & is_known("stockcode")
    )

    def sold_amount(amount: Column) -> Column:
        return when(is_sale(), amount).otherwise(0)

    def returned_amount(amount: Column) -> Column:
        return when(~is_sale(), -amount).otherwise(0)

    units = col("quantity").cast("long")
    totals = transactions.groupBy("stockcode").agg(
        F.sum(sold_amount(units)).alias("units_sold"),
        F.sum(returned_amount(units)).alias("units_returned"),
        sum_money(sold_amount(revenue())).alias("gross_revenue"),
        sum_money(returned_amount(revenue())).alias("refunded"),
    )
    return totals.withColumn("return_rate", try_divide("units_returned", "units_sold"))


def compute_median_prices(priced_lines: DataFrame) -> DataFrame:
    """Compute the exact lower median price per stock code from a price histogram."""
    histogram = add_running_aggregates(
        priced_lines.groupBy("stockcode", "price").count(),
        group=["stockcode"],
        order=["price"],
        sum_before={"cheaper": col("count")},
        sum_of_group={"lines": col("count")},
    )
    count_below = col("cheaper")
    total_count = col("lines")
    is_median = (2 * count_below < total_count) & (
        2 * (count_below + col("count")) >= total_count
    )
    return histogram.filter(is_median).select(
        "stockcode", col("price").alias("median_price")
    )


def price_outliers(lines: DataFrame, factor: int = 5) -> DataFrame:
    """Find likely price typos: prices at least `factor` times above or below the product median."""
    priced_lines = lines.filter(has_positive_price() & is_known("stockcode")).select(
        KEY_COLUMN, "stockcode", "price"
    )
    price = col("price")
    median = col("median_price")
    return (
        lookup_join(priced_lines, compute_median_prices(priced_lines), ["stockcode"])
        .filter((price >= median * factor) | (price * factor <= median))
        .select(
            *priced_lines.columns,
            median,
            (price.cast("double") / median).alias("ratio"),
        )
    )


def similar_descriptions(lines: DataFrame) -> DataFrame:
    """Find description pairs one edit apart, which split a product's sales when ranked by name."""
    line_counts = materialize(
        lines.filter(is_known("description"))
        .groupBy("description", "stockcode")
        .count()
    )
    descriptions = line_counts.groupBy("description").agg(F.sum("count").alias("lines"))
    pairs = materialize(find_one_edit_pairs(descriptions, "description"))

    pair_keys = ["description_a", "description_b"]
    codes = line_counts.filter(is_known("stockcode")).drop("count")
    same_product_pairs = (
        lookup_join(
            codes.toDF("description_a", "stockcode"),
            pairs.select(pair_keys),
            ["description_a"],
        )
        .join(
            codes.toDF("description_b", "stockcode"),
            ["description_b", "stockcode"],
            "left_semi",
        )
        .select(*pair_keys, lit(True).alias("same_product"))
        .distinct()
    )
    same_product = col("same_product").isNotNull().alias("same_product")
    return pairs.join(same_product_pairs, pair_keys, "left").select(
        *pair_keys, "lines_a", "lines_b", same_product
    )


def product_identity_groups(lines: DataFrame) -> DataFrame:
    """Group stock codes that share a description, directly or transitively through renames."""
    quantities = materialize(
        lines.filter(has_positive_price() & is_known("stockcode", "description"))
        .groupBy("stockcode", "description")
        .agg(F.sum("quantity").alias("quantity"))
    )
    # Link each code to the smallest code with the same description to avoid generating all pairs.
    hubs = quantities.groupBy("description").agg(
        F.min("stockcode").alias("hub"), count("*").alias("codes")
    )
    edges = lookup_join(quantities, hubs.filter(col("codes") > 1), ["description"])
    components = connected_components(edges.select("stockcode", "hub"))

    products = quantities.groupBy("stockcode").agg(F.sum("quantity").alias("quantity"))
    joined = products.join(
        components.toDF("stockcode", "group_id"), "stockcode", "left"
    )
    members = joined.withColumn("group_id", coalesce("group_id", "stockcode"))
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("quantity").alias("group_quantity")
    )
    return lookup_join(members, groups, ["group_id"]).select(
        "stockcode", *groups.columns
    )
