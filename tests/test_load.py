"""Tests for loading documents into the store. All people, addresses and malformed bodies are synthetic."""

import json
from decimal import Decimal

import pytest

from orderloom import Store
from orderloom.audits.integrity import audit_store
from orderloom.ingest import buyers, normalize
from orderloom.ingest.documents import parse_documents
from orderloom.jobs.load import load_documents, refresh_orders
from orderloom.plans.common import read, create_working_store
from orderloom.sources.tables import (
    ADDRESSES,
    CONTESTED_EMAILS,
    CUSTOMERS,
    DOCUMENTS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    PROFILES,
    PROMOTIONS,
    QUARANTINE,
    SKUS,
    STORE_TABLES,
)
from orderloom.sources.versions import VersionedFolder
from tests.support import (
    NOW,
    create_store,
    parse_timestamp,
    collect_tables,
    documents,
    order,
    make_records,
    collect_sorted_rows,
    create_table_df,
)

EARLIER = parse_timestamp("2024-01-01")

EXISTING_TABLES = {
    ORDERS: make_records(
        "order_id last_change utm_source customer_id shipping_address_id created_at",
        (
            "emptied",
            parse_timestamp("2024-04-01"),
            "search",
            "c1",
            "emptied:shipping",
            EARLIER,
        ),
        ("ahead", parse_timestamp("2024-05-20"), "search", "c2", None, EARLIER),
    ),
    ITEMS: make_records("order_id unique_item_id", ("emptied", "1"), ("ahead", "2")),
    CUSTOMERS: make_records(
        "customer_id profile_id email first_name created_at",
        ("c1", "U1", "one@example.com", "One", EARLIER),
        ("c2", "U2", "two@example.com", "Two", EARLIER),
    ),
    PRODUCTS: make_records(
        "product_id product_name created_at", ("p1", "Old name", EARLIER)
    ),
    SKUS: make_records(
        "sku_id product_id sku_name created_at", ("s1", "p1", "Old name", EARLIER)
    ),
}

PROFILE_ROWS = make_records(
    "record_id user_id email",
    ("r2", "U2", "one@example.com"),
    ("r3", "U3", "three@example.com"),
    ("U4", None, "three@example.com"),
    ("r5", "U5", "guest@example.com"),
)


def make_order_with_buyer(order_id, last_change="2024-05-01", **buyer):
    return order(order_id, last_change, clientProfileData=buyer)


DOCUMENT_BODIES = [
    order(
        "emptied",
        "2024-04-15",
        clientProfileData={"userProfileId": "U9"},
        items=[{"id": "1", "productId": "p9"}],
    ),
    order("emptied"),
    order("ahead", items=[{"id": "9"}]),
    order(
        "full",
        shippingData={"address": {"city": "X"}},
        items=[
            {"id": "a", "skuId": "s1", "name": "New name"},
            {"id": "b", "skuId": "s2", "productId": "p1"},
        ],
        ratesAndBenefitsData={"benefits": [{"id": "b1", "unknown": [1]}]},
    ),
    make_order_with_buyer(
        "guest-with-account", email="one@example.com", firstName="Uno"
    ),
    make_order_with_buyer("takes-held-email", userProfileId="U2", firstName="Due"),
    make_order_with_buyer(
        "first-claim", "2024-05-01", userProfileId="U3", email="alias-1.mask.example"
    ),
    make_order_with_buyer("later-claim", "2024-05-02", userProfileId="U4"),
    make_order_with_buyer("takes-guest-email", "2024-04-01", userProfileId="U5"),
    make_order_with_buyer("guest", email="guest@example.com"),
    make_order_with_buyer("anonymous"),
    order("twice", items=[{"id": "1", "productId": "p8"}, {"id": "1"}]),
    '{"orderId": "cut',
]


def load(spark, path, **options):
    return load_documents(
        spark,
        path,
        documents(spark, *DOCUMENT_BODIES),
        create_table_df(spark, PROFILES, PROFILE_ROWS),
        NOW,
        **options
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    return load(
        spark,
        create_store(
            spark, tmp_path_factory.mktemp("load"), EXISTING_TABLES
        ).folder.path,
    )


def test_outcome_counts_cover_all_documents(run):
    assert run.counts == {
        "superseded": 1,
        "updated": 1,
        "stale": 1,
        "inserted": 8,
        "duplicate_item": 1,
        "malformed": 1,
    }
    assert run.share("inserted") == Decimal("61.54")
    assert "inserted 8 (61.54%)" in str(run)


def test_rejected_bodies_are_quarantined_unchanged(run):
    assert collect_sorted_rows(run.store.read(QUARANTINE), "verdict", "body") == [
        ("duplicate_item", json.dumps(DOCUMENT_BODIES[-2])),
        ("malformed", DOCUMENT_BODIES[-1]),
    ]


def test_update_overwrites_attributes_but_preserves_foreign_keys_and_created_at(run):
    updated_df = run.store.read(ORDERS).filter("order_id = 'emptied'")
    assert collect_sorted_rows(
        updated_df,
        "utm_source",
        "customer_id",
        "shipping_address_id",
        "created_at",
        "updated_at",
        "raw",
    ) == [
        (None, "c1", "emptied:shipping", EARLIER, NOW, json.dumps(DOCUMENT_BODIES[1]))
    ]


def test_child_rows_come_only_from_applied_version(run):
    assert collect_sorted_rows(run.store.read(ITEMS), "order_id", "unique_item_id") == [
        ("ahead", "2"),
        ("full", "a"),
        ("full", "b"),
    ]
    assert collect_sorted_rows(run.store.read(PROMOTIONS), "raw") == [
        ('{"id":"b1","unknown":[1]}',)
    ]
    assert collect_sorted_rows(run.store.read(ADDRESSES), "address_id", "city") == [
        ("full:shipping", "X")
    ]


def test_catalogue_upsert_overwrites_attributes_but_preserves_sku_product_id(run):
    assert collect_sorted_rows(
        run.store.read(PRODUCTS), "product_id", "product_name", "created_at"
    ) == [("p1", None, EARLIER)]
    assert collect_sorted_rows(
        run.store.read(SKUS), "sku_id", "product_id", "sku_name", "created_at"
    ) == [
        ("s1", "p1", "New name", EARLIER),
        ("s2", "p1", None, NOW),
    ]


def test_buyers_resolve_to_customers_with_unique_emails(run):
    assert collect_sorted_rows(
        run.store.read(CUSTOMERS), "customer_id", "profile_id", "email", "first_name"
    ) == [
        ("a:anonymous", None, None, None),
        ("c1", "U1", "one@example.com", "Uno"),
        ("c2", "U2", "two@example.com", "Due"),
        ("e:guest@example.com", None, "guest@example.com", None),
        ("p:U3", "U3", "three@example.com", None),
        ("p:U4", "U4", None, None),
        ("p:U5", "U5", None, None),
    ]
    assert collect_sorted_rows(run.store.read(CONTESTED_EMAILS)) == [
        ("later-claim", "p:U4", "three@example.com", "p:U3"),
        ("takes-guest-email", "p:U5", "guest@example.com", "e:guest@example.com"),
        ("takes-held-email", "c2", "one@example.com", "c1"),
    ]


def test_load_is_idempotent(spark, run):
    tables = (*STORE_TABLES, QUARANTINE, CONTESTED_EMAILS)
    assert collect_tables(
        load(spark, run.store.folder.path).store, tables
    ) == collect_tables(run.store, tables)


def test_load_writes_same_rows_with_broadcast_disabled(
    large_tables, run, store_with, store_path
):
    store_with(EXISTING_TABLES)
    assert collect_tables(
        load(large_tables, store_path).store, STORE_TABLES
    ) == collect_tables(run.store, STORE_TABLES)


def test_interrupted_load_commits_nothing_and_rerun_writes_same_rows(
    spark, run, store_with, store_path, monkeypatch
):
    def interrupt_publish(*_):
        raise InterruptedError

    initial_store = store_with(EXISTING_TABLES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "publish", interrupt_publish)
        load(spark, store_path)
    assert Store.open(spark, store_path) == initial_store
    assert collect_tables(
        load(spark, store_path).store, STORE_TABLES
    ) == collect_tables(run.store, STORE_TABLES)


def test_strict_load_rejects_entire_order_on_email_conflict(
    spark, run, store_with, store_path
):
    store_with(EXISTING_TABLES)
    strict_run = load(spark, store_path, refuse_email_conflicts=True)
    rejected_ids = collect_sorted_rows(
        strict_run.outcomes.filter("outcome = 'email_conflict'"), "order_id"
    )

    assert rejected_ids == [
        ("later-claim",),
        ("takes-guest-email",),
        ("takes-held-email",),
    ]
    assert collect_sorted_rows(
        strict_run.store.read(CONTESTED_EMAILS)
    ) == collect_sorted_rows(run.store.read(CONTESTED_EMAILS))
    loaded_ids = collect_sorted_rows(strict_run.store.read(ORDERS), "order_id")
    assert sorted(loaded_ids + rejected_ids) == collect_sorted_rows(
        run.store.read(ORDERS), "order_id"
    )
    with_profile_df = strict_run.store.read(CUSTOMERS).dropna(subset="profile_id")
    assert collect_sorted_rows(with_profile_df, "profile_id", "first_name") == [
        ("U1", "Uno"),
        ("U2", "Two"),
        ("U3", None),
    ]


def test_late_arriving_document_does_not_overwrite_newer_names(
    spark, store_path, no_profiles
):
    def make_order_with_name(order_id, last_change, name):
        buyer = {"userProfileId": "U1", "firstName": name}
        return order(
            order_id,
            last_change,
            clientProfileData=buyer,
            items=[{"productId": "p1", "name": name}],
        )

    load_documents(
        spark,
        store_path,
        documents(spark, make_order_with_name("new", "2024-05-01", "New")),
        no_profiles,
        NOW,
    )
    late_df = documents(
        spark, make_order_with_name("old", "2023-01-01", "Old"), first_id=2
    )
    store = load_documents(spark, store_path, late_df, no_profiles, NOW).store
    assert collect_sorted_rows(store.read(ORDERS), "order_id", "customer_id") == [
        ("new", "p:U1"),
        ("old", "p:U1"),
    ]
    assert (
        collect_sorted_rows(store.read(CUSTOMERS), "first_name")
        == collect_sorted_rows(store.read(PRODUCTS), "product_name")
        == [("New",)]
    )


def test_empty_initial_load_creates_all_tables(spark, store_path, no_profiles):
    run = load_documents(spark, store_path, documents(spark), no_profiles, NOW)
    assert run.counts == {} and run.share("inserted") is None
    for table in STORE_TABLES:
        assert (
            table.name in run.store.layout
            and run.store.read(table).dtypes == table.empty(spark).dtypes
        )


def test_refresh_does_not_insert_new_orders(spark, store_with, store_path, no_profiles):
    store_with(EXISTING_TABLES)
    incoming_df = documents(
        spark, order("emptied", marketingData={"coupon": "SAVE"}), order("unstored")
    )
    run = refresh_orders(spark, store_path, incoming_df, no_profiles, NOW)
    assert collect_sorted_rows(run.outcomes) == [
        ("ahead", "missing_document"),
        ("emptied", "updated"),
    ]
    assert collect_sorted_rows(run.store.read(ORDERS), "order_id", "coupon") == [
        ("ahead", None),
        ("emptied", "SAVE"),
    ]


def test_each_profile_lookup_uses_only_first_match(spark):
    profiles = make_records(
        "record_id user_id email",
        ("r1", "A", ""),
        ("r2", "A", "second@example.com"),
        ("A", None, None),
        ("A", None, "by-record@example.com"),
        (None, "B", "no-record@example.com"),
        ("r3", "B", "one@example.com"),
        ("r4", "", "known@example.com"),
    )
    bodies = [
        make_order_with_buyer("a", userProfileId="A"),
        make_order_with_buyer("b", userProfileId="B"),
        make_order_with_buyer("c", userProfileId="C", email="known@example.com"),
        make_order_with_buyer("d", userProfileId="", email="known@example.com"),
        make_order_with_buyer("e", email=""),
    ]
    email_sources_df = buyers.trace_email_sources(
        normalize.buyer_rows(parse_documents(documents(spark, *bodies))),
        create_table_df(spark, CUSTOMERS, EXISTING_TABLES[CUSTOMERS]),
        create_table_df(spark, PROFILES, profiles),
    )
    assert collect_sorted_rows(email_sources_df) == [
        ("a", "A", "by-record@example.com", "record_id", False),
        ("b", "B", "one@example.com", "user_id", True),
        ("c", "C", "known@example.com", "email", False),
        ("d", None, "known@example.com", "order", False),
        ("e", None, None, None, False),
    ]
