"""Property-based tests that reports on the sample dataset reconcile with each other for any scope."""

from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom import Scope, Store
from orderloom.operators.ranking import ALL
from orderloom.plans.common import create_working_store
from orderloom.reports.catalogue import REPORTS
from tests.support import get_data_dir

scope_test_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


@st.composite
def scopes(draw):
    start = draw(st.dates(date(2018, 2, 10), date(2019, 10, 1)))
    return Scope(
        start,
        start + timedelta(days=draw(st.integers(40, 400))),
        draw(st.sampled_from([(), ("invoiced", "delivered")])),
        draw(st.sampled_from(["1", None])),
        draw(
            st.sampled_from(
                ["America/Sao_Paulo", "Pacific/Kiritimati", "Pacific/Pago_Pago"]
            )
        ),
    )


@pytest.fixture(scope="module")
def report(spark):
    store = Store.open(spark, create_working_store(spark, get_data_dir("sf0.01")))
    return (
        lambda name, scope, **options: REPORTS[name]
        .run(store, scope, **options)
        .collect()
    )


@scope_test_settings
@given(scope=scopes())
def test_breakdown_totals_match_summary(report, scope):
    (summary,) = report("sales_summary", scope)
    last_window = report(
        "rolling_summary", scope.since(scope.end), days=(scope.end - scope.start).days
    )
    for rows in (
        report("order_series", scope, grain="week"),
        report("utm_performance", scope, limit=ALL),
        last_window,
    ):
        assert sum(row.orders for row in rows) == summary.orders
        assert sum(row.revenue for row in rows) == summary.total_revenue
    assert last_window[0].customers == summary.customers


@scope_test_settings
@given(scope=scopes())
def test_customer_counts_match_across_monthly_reports(report, scope):
    retention = report("monthly_retention", scope)
    cohort_totals = Counter()
    for cell in report("cohort_matrix", scope):
        cohort_totals[cell.order_month] += cell.customers
    for month, breakdown in zip(
        retention, report("new_vs_returning", scope), strict=True
    ):
        assert (
            month.customers
            == cohort_totals[month.period_start]
            == breakdown.new_customers + breakdown.returning_customers
        )
        assert month.retained_customers <= min(
            month.customers, month.previous_customers
        )
