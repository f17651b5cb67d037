"""Tests for validating and flattening order documents. All bodies, including malformed ones, are synthetic."""

import json

import pytest

from orderloom.audits.documents import publish_validation_results
from orderloom.ingest import normalize
from orderloom.ingest.documents import SECTIONS, get_latest_documents, parse_documents
from orderloom.ingest.listings import parse_order_headers
from orderloom.plans.definitions import expand_clauses
from orderloom.plans.ingest.queries import extract_raw_fragments
from tests.support import (
    parse_timestamp,
    get_data_dir,
    documents,
    listed,
    order,
    pages,
    collect_sorted_rows,
    run_sql,
)


def parse_bodies(spark, *bodies):
    return parse_documents(documents(spark, *bodies))


@pytest.mark.parametrize("sections", [SECTIONS, ()])
def test_validation_is_independent_of_selected_sections(spark, sections):
    bodies_by_verdict = {
        "valid": [
            order("a", changed="n/a", unknown={"x": 1}),
            order(
                "a",
                status=7,
                items=[
                    None,
                    {},
                    {"uniqueId": ""},
                    {"uniqueId": "1", "id": "2"},
                    {"id": "2"},
                ],
            ),
            {"orderId": 12},
        ],
        "malformed": [
            None,
            "<html>",
            '{"orderId":"a"',
            '{"orderId":"x"}],"junk":[1',
            '{"orderId":"x"}],"junk":[{}',
            '{"orderId":"y"}],"complete":true}<html>',
            '{"orderId":"y"}],"end":[]}}<html>',
            'null]},"entries":{"again":[{"orderId":"z"}',
            order("a", items={}),
            order("a", items=[{"quantity": 2**31}]),
            order("a", clientProfileData=[]),
            order("a", marketingData="none"),
            order("a", shippingData={"logisticsInfo": [{"slas": [1]}]}),
            order(
                "a",
                paymentData={
                    "transactions": [
                        {"payments": [{"billingAddress": {"geoCoordinates": ["1"]}}]}
                    ]
                },
            ),
            {"value": "12"},
        ],
        "missing_order_id": [
            {},
            order(""),
            order(None, items=[{"id": "1"}, {"id": "1"}]),
        ],
        "duplicate_item": [
            order("a", items=[{"uniqueId": "1"}, {"uniqueId": "", "id": "1"}])
        ],
    }
    expected = [
        verdict for verdict, bodies in bodies_by_verdict.items() for _ in bodies
    ]
    parsed_df = parse_documents(
        documents(
            spark, *(body for bodies in bodies_by_verdict.values() for body in bodies)
        ),
        sections,
    )
    assert collect_sorted_rows(parsed_df, "document_id", "verdict") == list(
        enumerate(expected, 1)
    )


def test_validation_publishes_rejected_bodies_unchanged(spark, tmp_path):
    published_df = publish_validation_results(
        documents(spark, ' {"orderId": "a", "value": 5}', ' {"cut', None), str(tmp_path)
    )
    assert collect_sorted_rows(
        published_df.filter("shelf = 'valid'"), "value", "body"
    ) == [(5, ' {"orderId": "a", "value": 5}')]
    assert collect_sorted_rows(
        published_df.filter("shelf = 'quarantine'"), "body", "verdict"
    ) == [
        (' {"cut', "malformed"),
        (None, "malformed"),
    ]


def test_selects_latest_valid_version_and_breaks_ties_by_highest_id(spark):
    versions_df = parse_bodies(
        spark,
        order("a", "2024-05-01T09:00:00.0009-03:00"),
        order("a", "2024-05-01T12:00:00.0001Z"),
        order("a", "2024-05-01T11:00:00Z"),
        order("a", None),
        order("a", "2024-05-09", items=[{"id": "1"}, {"id": "1"}]),
    )
    assert collect_sorted_rows(get_latest_documents(versions_df), "document_id") == [
        (2,)
    ]


def test_amounts_fall_back_to_totals_array_then_computed_total(spark):
    totals = [
        {"id": "Items", "value": 500},
        {"id": "Items", "value": 1000},
        {"id": "Items"},
        None,
    ]
    totals += [
        {"id": "Shipping", "value": 200},
        {"id": "Discounts", "value": -100},
        {"id": "tax", "value": 1},
    ]
    parsed_df = parse_bodies(
        spark,
        order("a", totalValue=0, value=900),
        order("b", totals=totals),
        order("c", shippingValue=0, totals=totals, roundingValue=-1),
        order("d"),
        order("e", itemsValue=2**63 - 1, taxValue=1),
    )
    assert collect_sorted_rows(
        parsed_df.select("order_id", *normalize.amount_columns())
    ) == [
        ("a", 0, None, None, None, None, None),
        ("b", 1300, 1000, 200, -100, None, None),
        ("c", 1100, 1000, 0, -100, None, -1),
        ("d", None, None, None, None, None, None),
        ("e", None, 2**63 - 1, None, None, 1, None),
    ]


def test_addresses_come_from_shipping_and_first_payment_only(spark):
    def make_payment_data(*payments):
        return {"transactions": [{"payments": list(payments)}]}

    parsed_df = parse_bodies(
        spark,
        order(
            "a",
            shippingData={
                "address": {
                    "city": "",
                    "addressType": "home",
                    "geoCoordinates": [-46.6, -23.5],
                }
            },
        ),
        order(
            "b",
            paymentData=make_payment_data(
                {"billingAddress": {"city": "X", "geoCoordinates": [1]}}
            ),
        ),
        order(
            "c",
            paymentData=make_payment_data({}, {"billingAddress": {}}),
            shippingData={"address": None},
        ),
        order("d", paymentData=make_payment_data(), shippingData={"address": {}}),
    )
    assert collect_sorted_rows(
        normalize.address_rows(parsed_df), "address_id", "city", "geo_lat", "geo_lng"
    ) == [
        ("a:shipping", None, -23.5, -46.6),
        ("b:billing", "X", None, None),
        ("d:shipping", None, None, None),
    ]


def test_line_items_have_keys_unit_prices_and_summed_price_tags(spark):
    items = [
        {
            "uniqueId": "u",
            "quantity": 3,
            "sellingPrice": 100,
            "priceTags": [{"value": -30}, {"value": 30}],
        },
        {
            "id": "i",
            "price": 0,
            "priceTags": [{"value": -5}, None, {}],
            "unitMultiplier": 0,
            "isGift": True,
        },
        None,
    ]
    items_df = normalize.item_rows(
        parse_bodies(spark, order("a", items=items))
    ).orderBy("item_row_id")
    columns = (
        "unique_item_id",
        "quantity",
        "total_price",
        "total_discount",
        "unit_multiplier",
        "is_gift",
    )
    assert listed(items_df, *columns) == [
        ("u", 3, 100, None, None, False),
        ("i", 0, 0, -5, None, True),
        ("a-2", 0, None, None, None, False),
    ]


def test_payments_preserve_ordering_across_transactions(spark):
    transactions = [
        {"transactionId": "t1", "payments": [{"value": 0, "lastDigits": "0012"}, None]},
        None,
        {"transactionId": "t2"},
        {"transactionId": "", "payments": [{"value": 7}]},
    ]
    payments_df = normalize.payment_rows(
        parse_bodies(spark, order("a", paymentData={"transactions": transactions}))
    )
    assert listed(
        payments_df.orderBy("payment_row_id"),
        "transaction_id",
        "payment_value",
        "card_last4",
    ) == [
        ("t1", 0, "0012"),
        ("t1", None, None),
        (None, 7, None),
    ]


def test_delivery_window_of_any_json_type_is_preserved(spark):
    present = [
        {"from": "a", "until": None, "fee": 1.5},
        {},
        [1],
        "morning",
        "false",
        "0",
        True,
        7,
    ]
    absent = [None, False, 0, 0.0, ""]
    entries = [
        *({"deliveryWindow": window} for window in (*present, *absent)),
        {},
        None,
    ]
    shipments_df = normalize.shipment_rows(
        parse_bodies(spark, order("a", shippingData={"logisticsInfo": entries}))
    )
    windows = [
        text
        for (text,) in listed(
            shipments_df.orderBy("shipment_row_id"), "delivery_window"
        )
    ]
    assert [json.loads(text) for text in windows[: len(present)]] == present
    assert windows[len(present) :] == [None] * (len(absent) + 2)


def test_benefit_uses_first_non_empty_coupon_code(spark):
    def make_promotion_order(order_id, benefit_code, *matched_codes):
        identifiers = [
            None,
            *(
                {"matchedParameters": {"couponCode@Marketing": code}}
                for code in matched_codes
            ),
        ]
        section = {
            "benefits": [{"couponCode": benefit_code}],
            "rateAndBenefitsIdentifiers": identifiers,
        }
        return order(
            order_id, ratesAndBenefitsData=section, marketingData={"coupon": "C"}
        )

    without_benefit = order("d", marketingData={"coupon": "C"})
    parsed_df = parse_bodies(
        spark,
        make_promotion_order("a", "A", "B"),
        make_promotion_order("b", "", "", "B", "X"),
        make_promotion_order("c", None),
        without_benefit,
    )
    assert collect_sorted_rows(
        normalize.promotion_rows(parsed_df), "order_id", "coupon_code"
    ) == [("a", "A"), ("b", "B"), ("c", "C")]


def test_fragments_preserve_position_and_count_duplicate_keys_once(spark):
    body = """{"orderId": "a", "ratesAndBenefitsData": {"benefits": [null, {"new": null, "id": "1"}]},
        "shippingData": {"logisticsInfo": [{}, {"deliveryWindow": {"k": 1, "k": 2}}]}}"""
    assert collect_sorted_rows(
        normalize.raw_fragments(parse_bodies(spark, body)), "kind", "pos", "field_count"
    ) == [
        ("benefit", 1, 2),
        ("delivery_window", 1, 1),
        ("order", 0, 3),
    ]


def test_sample_document_fragments_match_source_json(spark):
    data_dir, expected = get_data_dir("sf0.01"), {}
    _, latest_rows = run_sql(
        expand_clauses(
            "WITH ${judged_documents} SELECT order_id, doc FROM latest_documents"
        ),
        data_dir,
    )
    for order_id, text in latest_rows:
        body = json.loads(text)
        expected[order_id, "order", 0] = body
        for pos, benefit in enumerate(
            (body.get("ratesAndBenefitsData") or {}).get("benefits") or []
        ):
            expected[order_id, "benefit", pos] = benefit
        for pos, entry in enumerate(
            (body.get("shippingData") or {}).get("logisticsInfo") or []
        ):
            if entry.get("deliveryWindow"):
                expected[order_id, "delivery_window", pos] = entry["deliveryWindow"]

    fragments = listed(extract_raw_fragments(spark, data_dir))
    assert len(fragments) == len(expected)
    assert {row[:3]: (json.loads(row[3]), row[4]) for row in fragments} == {
        k: (v, len(v)) for k, v in expected.items()
    }


def test_header_positions_are_preserved_when_invalid_headers_are_dropped(spark):
    headers = [
        None,
        {"order_id": ""},
        {
            "order_id": "a",
            "status": "",
            "creation_date": "2024-01-01",
            "last_change": "?",
        },
    ]
    headers_df = parse_order_headers(pages(spark, None, [], headers))
    assert collect_sorted_rows(
        headers_df,
        "list_page_id",
        "header_pos",
        "status",
        "creation_date",
        "last_change",
    ) == [(3, 2, None, parse_timestamp("2024-01-01"), None)]


def test_parses_all_pages_of_long_listing(spark):
    assert (
        parse_order_headers(
            pages(spark, *([{"order_id": str(n)}] for n in range(31)))
        ).count()
        == 31
    )


def test_benefit_and_delivery_window_fragments_share_one_extra_parse(spark):
    benefits = {"benefits": [{"id": "b"}]}
    windows = {"logisticsInfo": [{"deliveryWindow": {"price": 1}}]}
    fragments_df = normalize.raw_fragments(
        parse_bodies(
            spark, order("a", ratesAndBenefitsData=benefits, shippingData=windows)
        )
    )
    assert collect_sorted_rows(fragments_df, "kind", "raw_json")[:2] == [
        ("benefit", '{"id":"b"}'),
        ("delivery_window", '{"price":1}'),
    ]
    assert (
        fragments_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count(",true), body#")
        == 1
    )
