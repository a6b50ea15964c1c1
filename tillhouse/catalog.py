"""Registry of the reports and data quality checks available from the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.models.categories import classify_categories
from tillhouse.models.forecast import forecast_category_revenue
from tillhouse.models.margins import impute_margins
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchase
from tillhouse.models.segments import customer_segments
from tillhouse.models.unusual_invoices import score_unusual_invoices
from tillhouse.operators.cleaning import fatal_values
from tillhouse.operators.date_formats import infer_file_date_format
from tillhouse.plans.load import folder_records, scan_folder
from tillhouse.reports import (
    baskets,
    customers,
    dashboard,
    estimates,
    intake,
    products,
    quality,
    reconciliation,
    trends,
)


def _distinct_estimates(lines: DataFrame) -> DataFrame:
    return estimates.distinct_estimates(estimates.build_distinct_sketches(lines))


def _header_drift(records: DataFrame) -> DataFrame:
    return intake.header_drift(intake.convert_headers_to_archive(records))


_CORE_REPORTS = (
    dashboard.kpi_summary,
    dashboard.daily_revenue_profit,
    dashboard.top_products,
    dashboard.top_countries,
    dashboard.top_categories,
    dashboard.latest_first,
    dashboard.explorer_page,
    dashboard.format_measures,
    dashboard.kpi_cube,
    dashboard.top_products_by_country_month,
    trends.rolling_daily_kpis,
    trends.monthly_category_growth,
    trends.weekday_hour_profile,
    trends.daily_revenue_anomalies,
    products.product_catalog,
    products.price_history,
    products.product_abc,
    products.return_rates,
    products.price_outliers,
    products.similar_descriptions,
    products.product_identity_groups,
    baskets.basket_pairs,
    baskets.frequent_itemsets,
    customers.invoice_totals,
    customers.customer_order_history,
    customers.match_returns,
    customers.customer_rfm,
    customers.cohort_retention,
    quality.column_profile,
    quality.profit_mismatches,
    quality.spelling_variants,
    estimates.order_value_quantiles,
    estimates.best_sellers,
    estimates.sample_invoices,
    classify_categories,
    impute_margins,
    forecast_category_revenue,
    customer_segments,
    recommend_products,
    predict_repeat_purchase,
    score_unusual_invoices,
)
_STAGING_REPORTS = (
    reconciliation.load_reconciliation,
    reconciliation.resent_line_conflicts,
    reconciliation.key_collisions,
)

# Maps each report name to its function and input warehouse tables.
REPORTS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    **{report.__name__: (report, ["core"]) for report in _CORE_REPORTS},
    **{report.__name__: (report, ["staging", "core"]) for report in _STAGING_REPORTS},
    "distinct_estimates": (_distinct_estimates, ["core"]),
    "repeated_line_loss": (reconciliation.repeated_line_loss, ["staging"]),
    "audit": (
        lambda audit_df: audit_df.orderBy(audit_df.listed_at.desc(), "source_file"),
        ["audit"],
    ),
}

# Maps each check name to its function and the drop folder reader that supplies its input.
CHECKS = {
    "fatal_values": (fatal_values, scan_folder),
    "rejected_revenue": (quality.rejected_revenue, scan_folder),
    "coercions": (quality.coercion_audit, scan_folder),
    "date_formats": (infer_file_date_format, scan_folder),
    "header_drift": (_header_drift, folder_records),
    "duplicate_files": (intake.files_with_duplicate_records, folder_records),
    "late_arrivals": (intake.late_records, folder_records),
}
