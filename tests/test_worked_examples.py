"""Tests for report ties and boundaries, with expected values computed by hand instead of SQL."""

from datetime import date, timedelta

from tests.comparing import assert_rows
from tests.samples import parse_utc, create_core_df, make_line_item, create_staging_df
from tillhouse.reports import customers, dashboard, products, reconciliation, trends

START_DATE = date(2024, 1, 1)


def day(offset):
    return START_DATE + timedelta(offset)


def make_sale(day_offset, amount=1, **overrides):
    """Build a line item with revenue `amount`, dated `day_offset` days after `START_DATE`."""
    return make_line_item(
        **{
            "invoicedate": parse_utc(str(day(day_offset))),
            "quantity": amount,
            "price": "1",
        }
        | overrides
    )


def test_rolling_windows_span_exactly_7_and_28_days(spark):
    rows = [make_sale(0, 5), make_sale(28, 1, customer_id="Unknown")]
    result_df = trends.rolling_daily_kpis(create_core_df(spark, rows))
    assert_rows(
        result_df.filter(result_df.day.isin([day(n) for n in (6, 7, 27, 28)])),
        [
            (day(6), 0, 5, 5, 5, 1),
            (day(7), 0, 0, 5, 5, 1),
            (day(27), 0, 0, 5, 5, 1),
            (day(28), 1, 1, 1, 6, 0),
        ],
    )


def test_growth_requires_positive_baseline_month(spark):
    rows = [make_sale(0, 4), make_sale(60, -2), make_sale(91, 3), make_sale(366, 5)]
    result_df = trends.monthly_category_growth(create_core_df(spark, rows)).filter(
        "month(month) <= 4"
    )
    assert_rows(
        result_df.drop("category", "month"),
        [
            (4, None, None),
            (0, -1.0, None),
            (-2, None, None),
            (3, None, None),
            (5, None, 0.25),
        ],
    )


def test_anomaly_requires_eight_weeks_with_variance_and_abs_z_score_above_three(spark):
    baseline = [7, 13, 8, 12, 9, 11, 10, 10]
    series = {
        "far": [*baseline, 17],
        "near": [*baseline, 15],
        "flat": [10] * 8 + [99],
        "gone": baseline,
    }
    rows = [
        make_sale(7 * n, x, country=name)
        for name, xs in series.items()
        for n, x in enumerate(xs)
    ]
    assert_rows(
        trends.daily_revenue_anomalies(create_core_df(spark, rows)),
        [("far", day(56), 17, 10.0, 2.0, 3.5), ("gone", day(56), 0, 10.0, 2.0, -5.0)],
    )


def test_rfm_assigns_equal_scores_to_ties(spark):
    purchases = {"a": (0, 1), "b": (0, 2), "c": (5, 2), "d": (9, 2), "e": (9, 7)}
    rows = [
        make_sale(*purchase, customer_id=customer_id)
        for customer_id, purchase in purchases.items()
    ]
    result_df = customers.customer_rfm(create_core_df(spark, rows)).drop(
        "orders", "spend"
    )
    assert_rows(
        result_df,
        zip("abcde", [9, 9, 4, 0, 0], [1, 1, 3, 4, 4], [1] * 5, [1, 2, 2, 2, 5]),
    )


def test_return_matches_latest_sale_at_or_before_its_timestamp(spark):
    events = {
        "early": (0, -1),
        "S1": (1, 1),
        "S2": (1, 1),
        "R": (1, -1),
        "late": (9, -1),
    }
    rows = [make_sale(*event, invoice=invoice) for invoice, event in events.items()] + [
        make_sale(10)
    ]
    assert_rows(
        customers.match_returns(create_core_df(spark, rows)),
        [
            ("early_A", None, None, None),
            ("R_A", "S2_A", 0, 0),
            ("late_A", "S2_A", 8, 0),
        ],
    )


def test_order_history_breaks_ties_by_invoice_and_counts_gaps_in_calendar_days(spark):
    end_of_day = parse_utc("2024-01-01 23:59")
    rows = [
        make_sale(0, 2, invoice="a", invoicedate=end_of_day),
        make_sale(0, 3, invoice="B", invoicedate=end_of_day),
    ]
    result_df = customers.customer_order_history(
        create_core_df(spark, [*rows, make_sale(1, -1, invoice="A")])
    )
    assert_rows(
        result_df.drop("customer_id", "ordered_at"),
        [("B", 1, None, 3, 3), ("a", 2, 0, 2, 5), ("A", 3, 1, -1, 4)],
    )


def test_cohort_retention_includes_empty_months_and_ignores_returns(spark):
    rows = [
        make_sale(30),
        make_sale(0, customer_id="502"),
        make_sale(31, -1),
        make_sale(60, 4),
    ]
    assert_rows(
        customers.cohort_retention(create_core_df(spark, rows)),
        [
            (START_DATE, 0, 2, 2, 2, 1.0),
            (START_DATE, 1, 2, 0, 0, 0.0),
            (START_DATE, 2, 2, 1, 4, 0.5),
        ],
    )


def test_reconciliation_counts_each_staged_row_and_lost_record_once(spark):
    original = make_sale(0, 2, source_row=1)
    duplicate = make_sale(0, 3, source_row=2)
    existing = make_sale(0, 7, stockcode="B")
    cross_file_duplicate = make_sale(0, 9, source_file="b.csv")
    staging_df = create_staging_df(
        spark,
        [original, original, duplicate, duplicate, existing, cross_file_duplicate],
    )
    assert_rows(
        reconciliation.load_reconciliation(
            staging_df, create_core_df(spark, [existing])
        ),
        [("a.csv", 5, 1, 1, 3, 17, 2, 7, 8), ("b.csv", 1, 0, 0, 1, 9, 0, 0, 9)],
    )
    assert_rows(reconciliation.repeated_line_loss(staging_df), [("A", 1, 1, 3, 3, 0.5)])


def test_kpi_cube_counts_distinct_orders_and_preserves_null_dimensions(spark):
    result_df = dashboard.kpi_cube(
        create_core_df(spark, [make_sale(0, 2), make_sale(31, 3, country=None)])
    )
    assert_rows(
        result_df.filter("rolled_up IN (5, 7)").drop(
            "month", "category", "total_profit", "avg_margin"
        ),
        [(5, "France", 2, 1), (5, None, 3, 1), (7, None, 5, 1)],
    )


def test_price_history_breaks_ties_by_higher_price_and_starts_new_period_on_revert(
    spark,
):
    prices = [(0, "2"), (5, "2"), (6, "2"), (6, "3"), (9, "2")]
    assert_rows(
        products.price_history(
            create_core_df(spark, [make_sale(n, price=price) for n, price in prices])
        ),
        [
            ("A", day(0), day(6), 2, 2),
            ("A", day(6), day(9), 3, 1),
            ("A", day(9), None, 2, 1),
        ],
    )


def test_abc_class_ends_exactly_at_cumulative_share_threshold(spark):
    revenues = {"w": 80, "x": 15, "Z": 2, "y": 2, "z": 1, "refunded": 0}
    rows = [make_sale(0, amount, stockcode=code) for code, amount in revenues.items()]
    result_df = products.product_abc(create_core_df(spark, rows)).drop(
        "revenue", "cumulative_share"
    )
    assert_rows(result_df, zip("wxZyz", range(1, 6), "ABCCC"))
