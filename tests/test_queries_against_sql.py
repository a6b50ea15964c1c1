"""Tests that named queries match their reference SQL on typical, edge-case and empty tables."""

import pytest

from tests.comparing import assert_matches_sql
from tillhouse.queries import (
    cleaning,
    customers,
    dashboard,
    intake,
    products,
    reconciliation,
    trends,
    warehouse,
)

SQL_BY_QUERY = {
    query: vars(module)[f"{name.upper()}_SQL"]
    for module in (
        cleaning,
        customers,
        dashboard,
        intake,
        products,
        reconciliation,
        trends,
        warehouse,
    )
    for name, query in vars(module).items()
    if f"{name.upper()}_SQL" in vars(module)
}

# These use a different code path when the input is too large to broadcast or fit in one partition.
SIZE_DEPENDENT_QUERIES = [
    cleaning.reject_bad_files,
    customers.customer_order_history,
    customers.customer_rfm,
    customers.match_returns,
    dashboard.latest_first,
    intake.duplicate_files,
    products.basket_pairs,
    products.frequent_itemsets,
    products.price_outliers,
    products.product_abc,
    products.product_identity_groups,
    products.similar_descriptions,
    reconciliation.load_reconciliation,
    reconciliation.resent_line_conflicts,
    warehouse.export_core_csv,
    warehouse.insert_if_absent,
    warehouse.upsert_corrections,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, dataset, query):
    assert_matches_sql(query(spark, dataset), dataset, SQL_BY_QUERY[query])


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_input_code_path_matches_reference_sql(spark, awkward_dataset, query):
    assert_matches_sql(
        query(spark, awkward_dataset), awkward_dataset, SQL_BY_QUERY[query]
    )
