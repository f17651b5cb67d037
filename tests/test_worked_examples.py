"""Test predefined queries against hand-calculated results on synthetic shop data with ties and nulls."""

from datetime import date, timedelta

import pytest

from orderloom.plans.audits import queries as audits
from orderloom.plans.ingest import queries as ingest
from orderloom.plans.reports import queries as reports
from orderloom.sources import tables
from tests.support import (
    parse_timestamp,
    make_document_rows,
    in_order,
    listed,
    order,
    make_page_rows,
    make_records,
    collect_sorted_rows,
    write_table,
)

OCT, NOV, DEC = (date(2019, month, 1) for month in (10, 11, 12))
OCT_31 = date(2019, 10, 31)
NOV_10 = date(2019, 11, 10)

ORDER_ROWS = make_records(
    "order_id customer_id sales_channel creation_date last_change status total_value utm_source",
    (
        "o1",
        "c1",
        "1",
        parse_timestamp("2019-10-01 12:00"),
        parse_timestamp("2019-10-02"),
        "delivered",
        1000,
        "mail",
    ),
    (
        "o2",
        "c1",
        "1",
        parse_timestamp("2019-10-01 12:00"),
        None,
        "canceled",
        None,
        None,
    ),
    (
        "o3",
        "c2",
        "1",
        parse_timestamp("2019-11-01 02:00"),
        parse_timestamp("2019-11-02"),
        "handling",
        400,
        "",
    ),
    ("o5", None, "1", parse_timestamp("2019-11-10 12:00"), None, "invoiced", 50, None),
    (
        "o4",
        "c2",
        "1",
        parse_timestamp("2019-11-10 12:00"),
        parse_timestamp("2019-11-11"),
        None,
        600,
        "ads",
    ),
    ("o6", "c1", None, parse_timestamp("2019-11-10 12:00"), None, None, 7, None),
    ("o7", "c1", "1", None, None, None, 0, None),
)
ORDER_ROWS[0] |= {"items_value": 800, "shipping_value": 200, "device": "app"}

HEADER_ROWS = make_records(
    "order_id status creation_date last_change",
    ("o1", "loses the tie", "2019-06-01T10:00:00Z", "2019-10-02"),
    ("o1", "delivered", "2019-06-02T09:59:59Z", "2019-10-02"),
    ("o2", "", None, "2019-10-01"),
    ("o3", "Handling", "n/a", "2019-11-02"),
    ("o4", None, "2019-06-01T09:59:59Z", None),
    ("new", None, "2019-06-02T10:00:00Z", None),
    ("", None, "2019-06-02T10:00:00Z", None),
)

SHIPPING_DATA = {
    "address": {"state": " sp ", "city": " Santos"},
    "logisticsInfo": [{"shippingPrice": 3}, {}],
}
UPDATED_ORDER_FIELDS = {
    "creationDate": "2019-11-15",
    "shippingData": SHIPPING_DATA,
    "items": [{"quantity": 2, "price": 5}, {"price": 9}],
}

SHOP_TABLES = {
    tables.ORDERS: ORDER_ROWS,
    tables.CUSTOMERS: make_records(
        "customer_id email first_name last_name", ("c1", "a@example.com", "", "Lima")
    ),
    tables.PRODUCTS: make_records("product_id brand", ("p1", "B")),
    tables.ITEMS: make_records(
        "order_id unique_item_id product_id quantity price selling_price",
        ("o1", "l1", "p1", 2, 400, 300),
        ("o3", "l2", "p2", 1, None, 600),
        ("o4", "l3", "p3", 3, None, None),
        ("o4", "l4", None, 1, 10, 0),
    ),
    tables.PAYMENTS: make_records(
        "order_id payment_group installments payment_status payment_value",
        *[("o1", "card", 1, "ok", 500)] * 2,
        ("o3", "card", None, None, 400),
        ("o4", None, 0, None, None),
    ),
    tables.SHIPMENTS: make_records(
        "order_id carrier shipping_estimate_date shipping_value",
        *[("o1", "A", parse_timestamp("2019-10-03 12:00"), 100)] * 2,
        ("o3", "A", parse_timestamp("2019-11-10 12:00"), None),
        ("o4", None, parse_timestamp("2019-11-01 12:00"), None),
    ),
    tables.BACKLOG: make_records(
        "order_id processing_status attempts last_error last_change created_at",
        (
            "o1",
            "failed",
            3,
            "HTTP 500 - x",
            parse_timestamp("2019-10-02"),
            parse_timestamp("2019-12-28"),
        ),
        ("o2", "failed", 4, "HTTP 500 - y - z", None, parse_timestamp("2019-12-29")),
        ("new", "pending", 0, None, None, parse_timestamp("2019-12-30")),
    ),
    tables.LIST_PAGES: make_page_rows([HEADER_ROWS, None]),
    tables.DOCUMENTS: make_document_rows(
        [
            order(
                "o1", "2019-10-02", salesChannel="1", value=1, creationDate="2019-10-15"
            ),
            order(
                "o1", "2019-10-02", salesChannel="1", value=900, **UPDATED_ORDER_FIELDS
            ),
            order("o3", None, salesChannel="1", value=1),
            order(
                "new",
                salesChannel="1",
                creationDate="2019-12-15",
                shippingData={"address": {"state": ""}},
            ),
        ]
    ),
    tables.EVENTS: make_records(
        "user_id ts event_type",
        (1, parse_timestamp("2019-11-01 02:50"), "view"),
        (1, parse_timestamp("2019-11-01 03:19:59.999999"), None),
        *[(1, parse_timestamp("2019-11-01 03:40"), "purchase")] * 2,
        (1, parse_timestamp("2019-11-01 04:10"), "view"),
        (1, parse_timestamp("2019-11-01 04:10"), "purchase"),
        (1, parse_timestamp("2019-11-01 12:00"), "View"),
        (2, parse_timestamp("2019-11-01 12:00"), "view"),
        (2, None, "purchase"),
        (None, parse_timestamp("2019-11-01 12:01"), "purchase"),
    ),
}

EXPECTED = {
    ingest.daily_listing_slices: [
        (
            n,
            parse_timestamp("2019-06-01 10:00") + timedelta(days=n),
            *{0: (2, 1, 0), 1: (1, 1, 1)}.get(n, (0, 0, 0)),
        )
        for n in range(215)
    ],
    audits.order_amount_reconciliation: [
        ("o4", 10, 0, 0, -10, 0, 600),
        ("o5", 0, 0, 0, 0, 0, 50),
        ("o6", 0, 0, 0, 0, 0, 7),
    ],
    audits.backlog_health: [
        ("failed", True, "HTTP 500", 2, 2, 1, parse_timestamp("2019-12-28"), 1),
        ("pending", False, None, 1, 0, 0, parse_timestamp("2019-12-30"), 0),
    ],
    audits.listing_store_drift: [
        ("new", "not_stored", None, None, None, None),
        ("o2", "store_behind", None, parse_timestamp("2019-10-01"), "canceled", None),
        (
            "o3",
            "status_differs",
            "Handling",
            parse_timestamp("2019-11-02"),
            "handling",
            parse_timestamp("2019-11-02"),
        ),
        ("o4", "store_ahead", None, None, None, parse_timestamp("2019-11-11")),
        ("o5", "not_listed", None, None, "invoiced", None),
        ("o6", "not_listed", None, None, None, None),
        ("o7", "not_listed", None, None, None, None),
    ],
    audits.revenue_restatement: [
        (OCT, 3, 1400, 2, 400),
        (NOV, 2, 650, 3, 1550),
        (DEC, 0, 0, 1, 0),
    ],
    reports.period_comparison: [
        *(
            (date(2018 + n // 12, n % 12 + 1, 1), 0, 0, 0, 0, None, None)
            for n in range(21)
        ),
        (OCT, 3, 1400, 0, 0, None, None),
        (NOV, 2, 650, 1400, 0, -750 / 1400, None),
        (DEC, 0, 0, 650, 0, -1.0, None),
    ],
    reports.channel_performance: [
        (0, None, None, None, 6, 2, 1, 2057),
        *((depth, "1", None, None, 5, 2, 1, 2050) for depth in (1, 2)),
        *((depth, None, None, None, 1, 1, 0, 7) for depth in (1, 2, 3)),
        (3, "1", None, "app", 1, 1, 0, 1000),
        (3, "1", None, None, 4, 2, 1, 1050),
    ],
    reports.order_status_funnel: [
        (OCT, 1, "placed", 3, 1400, None),
        (OCT, 2, "paid", 2, 1400, 2 / 3),
        (OCT, 3, "handling", 2, 1400, 1.0),
        (OCT, 4, "invoiced", 1, 1000, 0.5),
        (OCT, 5, "delivered", 1, 1000, 1.0),
        (NOV, 1, "placed", 2, 650, None),
        (NOV, 2, "paid", 1, 50, 0.5),
        (NOV, 3, "handling", 1, 50, 1.0),
        (NOV, 4, "invoiced", 1, 50, 1.0),
        (NOV, 5, "delivered", 0, 0, 0.0),
    ],
    reports.regional_sales: [("SP", "Santos", 1, 2, 10, 3), (None, None, 2, 0, 0, 0)],
    reports.product_discount_depth: [
        ("p1", "B", 2, 2, 800, 600, 0.25, 1.0),
        ("p2", None, 1, 0, 600, 600, 0.0, 1.0),
        ("p3", None, 3, 0, 0, 0, None, 1.0),
    ],
    reports.acquisition_source_value: [
        ("Direto", 1, 1, 1, 400, 1000),
        ("mail", 1, 1, 1, 1000, 1000),
    ],
    reports.delivery_lead_time: [
        ("A", None, 3, 3, 2, 10, 14 / 3, 100.0),
        (None, None, 1, 0, None, None, None, None),
    ],
    reports.installment_breakdown: [
        ("card", 1, "ok", 2, 1, 1000, 1000 / 1400),
        ("card", None, None, 1, 1, 400, 400 / 1400),
        (None, 0, None, 1, 1, 0, None),
    ],
    reports.customer_lifetime_value: [
        ("c1", OCT, OCT, 2, 1000, 1000, None, 91, 1),
        ("c2", OCT_31, NOV_10, 2, 1000, 0, 10, 51, 1),
    ],
    reports.customer_rfm_scores: [
        ("c1", 50, 2, 1000, 1, 1, 1),
        ("c2", 10, 2, 1000, 3, 1, 1),
    ],
    reports.cohort_value_curve: [
        (OCT, 0, 2, 2, 1400, 1400, 700.0),
        (OCT, 1, 2, 1, 600, 2000, 1000.0),
        (OCT, 2, 2, 0, 0, 2000, 1000.0),
    ],
    reports.order_drilldown: [
        ("o1", OCT, "delivered", "mail", "c1", "a@example.com", "Lima", 1000),
        ("o2", OCT, "canceled", None, "c1", "a@example.com", "Lima", None),
        ("o3", OCT_31, "handling", "", "c2", None, "", 400),
        ("o4", NOV_10, None, "ads", "c2", None, "", 600),
        ("o5", NOV_10, "invoiced", None, None, None, "", 50),
    ],
    reports.line_drilldown: [
        ("o1", "l1", OCT, None, "p1", 2, 600),
        ("o3", "l2", OCT_31, None, "p2", 1, 600),
        ("o4", "l3", NOV_10, None, "p3", 3, 0),
        ("o4", "l4", NOV_10, None, None, 1, 0),
    ],
    reports.visit_conversion: [
        (OCT_31, 1, 1, 1, 1, 1, 1.0),
        (NOV, 3, 2, 2, 1, 0, 1 / 3),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("shop"))
    for table, rows in SHOP_TABLES.items():
        write_table(table.path(data_dir), table, rows)
    return data_dir


@pytest.mark.parametrize("run", EXPECTED, ids=lambda run: run.__name__)
def test_query_returns_expected_rows(spark, shop, run):
    assert collect_sorted_rows(run(spark, shop)) == in_order(EXPECTED[run])


def test_refresh_fetch_list_sorts_by_creation_date_desc_nulls_first(spark, shop):
    order_ids = [
        order_id
        for (order_id,) in listed(ingest.refresh_fetch_list(spark, shop), "order_id")
    ]
    assert order_ids == ["o7", "o4", "o5", "o6", "o3", "o1", "o2"]
