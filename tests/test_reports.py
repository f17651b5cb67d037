"""Test dashboard reports against hand-calculated results for eleven synthetic orders."""

from dataclasses import replace
from datetime import date

import pytest

from orderloom import Scope, Store
from orderloom.operators.ranking import ALL
from orderloom.reports.catalogue import DASHBOARD, REPORTS
from orderloom.reports.dashboard import MONTH_SPINE_REPORT, publish_dashboard
from orderloom.sources.tables import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PROMOTIONS,
    SHIPMENTS,
    SKUS,
)
from tests.support import (
    create_store,
    parse_timestamp,
    listed,
    make_records,
    collect_sorted_rows,
)

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))
SCOPE = Scope(JAN, date(2024, 4, 30))

# In the shop's time zone, o3 falls on 31 January, o7 on 30 April and o8 on 31 December, so o2 to o7 are in scope.
SHOP_TABLES = {
    ORDERS: make_records(
        "order_id customer_id creation_date status sales_channel total_value utm_source",
        (
            "o1",
            "c1",
            parse_timestamp("2023-12-15 12:00"),
            "invoiced",
            "1",
            1000,
            "search",
        ),
        (
            "o2",
            "c1",
            parse_timestamp("2024-01-10 12:00"),
            "invoiced",
            "1",
            2000,
            "search",
        ),
        ("o3", "c2", parse_timestamp("2024-02-01 02:30"), "invoiced", "1", 3001, None),
        (
            "o4",
            "c2",
            parse_timestamp("2024-02-10 12:00"),
            "canceled",
            "1",
            4000,
            "(none)",
        ),
        ("o5", None, parse_timestamp("2024-02-11 12:00"), "invoiced", "1", 5000, ""),
        (
            "o6",
            "c3",
            parse_timestamp("2024-04-05 12:00"),
            "invoiced",
            "1",
            None,
            "search",
        ),
        (
            "o7",
            "c1",
            parse_timestamp("2024-05-01 02:59:59"),
            "invoiced",
            "1",
            504,
            None,
        ),
        (
            "o8",
            "c4",
            parse_timestamp("2024-01-01 02:00"),
            "invoiced",
            "1",
            7000,
            "search",
        ),
        (
            "o9",
            "c3",
            parse_timestamp("2024-01-20 12:00"),
            "invoiced",
            "2",
            8000,
            "search",
        ),
        ("o10", "c3", None, "invoiced", "1", 9000, "search"),
        (
            "o11",
            "c2",
            parse_timestamp("2024-03-03 12:00"),
            "invoiced",
            None,
            100,
            "search",
        ),
    ),
    CUSTOMERS: make_records(
        "customer_id is_corporate first_name",
        ("c1", False, "Ana"),
        ("c2", True, ""),
        ("c3", False, None),
        ("c4", False, None),
    ),
    ITEMS: make_records(
        "order_id sku_id product_id quantity price selling_price",
        ("o2", "s1", "p1", 2, 1100, 1000),
        ("o3", "s1", "p1", 1, 1100, None),
        ("o3", "s2", "p1", 5, 300, 0),
        ("o4", None, None, 1, None, None),
    ),
    SKUS: make_records("sku_id sku_name", ("s1", "Pan, small")),
    PRODUCTS: make_records("product_id product_name", ("p1", "Pan")),
    PROMOTIONS: make_records(
        "order_id promotion_name promotion_type discount_value coupon_code",
        ("o2", "P1", "regular", 100, "SAVE"),
        ("o2", "P2", "regular", 50, "SAVE"),
        ("o3", "P1", "regular", 30, None),
    ),
    SHIPMENTS: make_records(
        "order_id carrier delivery_channel shipping_sla shipping_value",
        ("o2", "A", "delivery", "standard", 10),
        ("o2", "A", "delivery", "standard", 20),
        ("o3", None, "pickup", None, None),
    ),
    PAYMENTS: make_records(
        "order_id payment_group payment_name payment_value",
        ("o2", "card", "X", 1500),
        ("o2", "voucher", "G", 500),
        ("o3", "card", "X", 3001),
        ("o9", "card", "X", 8000),
    ),
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    store = create_store(spark, tmp_path_factory.mktemp("shop"), SHOP_TABLES)
    return lambda name, scope=SCOPE, **options: listed(
        REPORTS[name].run(store, scope, **options)
    )


def test_sales_summary_counts_orders_with_null_total_and_rounds_half_up(report):
    assert report("sales_summary") == [(6, 3, 14505, 2418, 0, 0, 0, 0)]


def test_scope_applies_status_channel_and_time_zone(report):
    def get_revenue(**overrides):
        return report("sales_summary", replace(SCOPE, **overrides))[0][2]

    assert get_revenue(statuses=("invoiced",)) == 14505 - 4000
    assert get_revenue(channel=None) == 14505 + 8000 + 100
    assert get_revenue(zone="UTC") == 14505 + 7000 - 504
    assert get_revenue(start=date(1900, 1, 1), end=date.max) == 14505 + 1000 + 7000


def test_order_series_omits_empty_periods(report):
    assert report("order_series", grain="month") == [
        ("2024-01-01", 2, 5001),
        ("2024-02-01", 2, 9000),
        ("2024-04-01", 2, 504),
    ]


def test_order_series_weeks_end_on_sunday(report):
    assert report("order_series", grain="week", utm_source="Direto") == [
        ("2024-01-29", 1, 3001),
        ("2024-02-05", 2, 9000),
        ("2024-04-29", 1, 504),
    ]


def test_top_products_ranks_by_revenue_or_quantity(report):
    assert report("top_products") == [
        (1, "s1", "p1", "Pan, small", "Pan", 3, 3100),
        (2, "s2", "p1", None, "Pan", 5, 0),
        (3, None, None, None, None, 1, 0),
    ]
    assert report("top_products", sort_by="quantity", limit=1) == [
        (1, "s2", "p1", None, "Pan", 5, 0)
    ]


def test_prior_customer_counts_as_returning_without_orders_in_scope(report):
    assert report("customer_base") == [(2, 2)]


def test_top_customers_groups_null_customer_ids(report):
    assert report("top_customers") == [
        (1, "c2", None, "", 2, 7001),
        (2, None, None, "", 1, 5000),
        (3, "c1", None, "Ana", 2, 2504),
        (4, "c3", None, "", 1, 0),
    ]


def test_customer_types_truncates_average_order_value(report):
    assert report("customer_types") == [
        ("pf", 2, 3, 2504, 834),
        ("pj", 1, 2, 7001, 3500),
    ]


def test_retention_uses_only_orders_in_scope(report):
    assert report("monthly_retention") == [
        (JAN, 2, 0, 0),
        (FEB, 1, 2, 1),
        (MAR, 0, 1, 0),
        (APR, 2, 0, 0),
    ]


def test_cohorts_use_first_order_in_scope(report):
    assert report("cohort_matrix") == [
        (JAN, JAN, 2),
        (JAN, FEB, 1),
        (JAN, APR, 1),
        (APR, APR, 1),
    ]


def test_new_vs_returning_uses_full_order_history(report):
    assert report("new_vs_returning") == [
        (JAN, 1, 1),
        (FEB, 0, 1),
        (MAR, 0, 0),
        (APR, 1, 1),
    ]


def test_utm_performance_groups_null_and_literal_none_separately(report):
    assert [(row[0], *row[3:]) for row in report("utm_performance", limit=ALL)] == [
        ("", 1, 5000),
        ("(none)", 1, 4000),
        ("(none)", 2, 3505),
        ("search", 2, 2000),
    ]


def test_coupon_on_two_promotions_double_counts_revenue_unless_attributed(report):
    assert report("coupon_performance") == [
        (1, "(sem cupom)", True, 5, 12505),
        (2, "SAVE", False, 1, 4000),
    ]
    assert report("coupon_attribution") == [("SAVE", 1, 2000, 0, 150, 1)]


def test_promotion_performance_includes_orders_without_promotions(report):
    assert report("promotion_performance") == [
        (1, "(sem promocao)", None, 4, 9504, 0),
        (2, "P1", "regular", 2, 5001, 130),
        (3, "P2", "regular", 1, 2000, 50),
    ]


def test_shipping_breakdown_adds_order_total_once_per_shipment(report):
    assert report("shipping_breakdown") == [
        (1, "A", "delivery", "standard", 2, 4000, 30),
        (2, None, "pickup", None, 1, 3001, 0),
    ]


def test_payment_breakdown_excludes_other_channels(report):
    assert report("payment_breakdown") == [
        (1, "card", "X", 2, 4501),
        (2, "voucher", "G", 1, 500),
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_reversed_date_range_returns_empty_or_zero_results(report, name):
    zero_rows = {
        "sales_summary": [(0,) * 8],
        "customer_base": [(0, 0)],
        "customer_types": [("pf", 0, 0, 0, 0), ("pj", 0, 0, 0, 0)],
    }
    assert report(name, Scope(date(2020, 3, 1), date(2020, 1, 1))) == zero_rows.get(
        name, []
    )


def test_reversed_date_range_counts_customers_acquired_before_start(report):
    assert report("customer_base", Scope(MAR, JAN)) == [(0, 3)]


def test_dashboard_snapshot_ignores_later_store_versions(
    spark, report, store_with, store_path, tmp_path
):
    store = store_with(SHOP_TABLES)
    store.commit(delete={ORDERS: store.read(ORDERS)})
    snapshot = publish_dashboard(store, SCOPE, str(tmp_path / "dashboard"))

    assert Store.open(spark, store_path).read(ORDERS).isEmpty()
    assert snapshot.manifest["store_version"] == store.version
    assert collect_sorted_rows(snapshot.read(MONTH_SPINE_REPORT)) == [
        (JAN,),
        (FEB,),
        (MAR,),
        (APR,),
    ]
    assert len(DASHBOARD) == 14
    for name in DASHBOARD:
        assert listed(snapshot.read(name)) == report(name)
