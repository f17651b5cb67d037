"""Test incremental loads into a previously loaded store. All documents, including extreme cases, are synthetic."""

import re
import shutil
from datetime import date
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderloom import Scope, Store
from orderloom.jobs.load import DocumentBatch, load_documents, refresh_orders
from orderloom.jobs.maintenance import compact, purge_channels
from orderloom.plans.common import read_orders_with_row_counts
from orderloom.reports.catalogue import REPORTS
from orderloom.reports.sales import regional_sales
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import month_of
from orderloom.sources.tables import (
    DOCUMENTS,
    ITEMS,
    ORDER_TABLES,
    ORDERS,
    PAYMENTS,
    PROFILES,
    QUARANTINE,
    SKUS,
)
from tests.support import (
    NOW,
    collect_tables,
    make_document_rows,
    documents,
    order,
    collect_sorted_rows,
    write_table,
)

JANUARY, MARCH, MAY, JULY = (date(2023, month, 1) for month in (1, 3, 5, 7))


def make_paid_order(order_id, changed, month, paid, channel="1", **item):
    creation_date = month and month.replace(day=15).isoformat()
    payments = {"transactions": [{"payments": [{"value": paid}]}]}
    return order(
        order_id,
        changed,
        creationDate=creation_date,
        salesChannel=channel,
        paymentData=payments,
        items=[item],
    )


FIRST_BATCH = [
    make_paid_order("moves", "2024-05-01", JANUARY, 1),
    make_paid_order("changes", "2024-05-01", MARCH, 2),
    make_paid_order("stays", "2024-05-09", MAY, 4, skuId="linked-later", name="Newer"),
    make_paid_order(
        "gets-a-date",
        "2024-05-01",
        None,
        8,
        skuId="linked-first",
        productId="p1",
        name="Older",
    ),
    "<html>",
]
SECOND_BATCH = [
    make_paid_order(
        "moves",
        "2024-05-02",
        MARCH,
        16,
        skuId="linked-later",
        productId="p2",
        name="Older",
    ),
    make_paid_order(
        "changes", "2024-05-02", MARCH, 32, skuId="linked-first", name="Newer"
    ),
    make_paid_order("gets-a-date", "2024-05-02", JULY, 64),
    make_paid_order("stray", "2024-05-02", JULY, 128, channel="2"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory with a store built by two loads, each reading the full archive available at the time."""
    folder = tmp_path_factory.mktemp("twice")
    for first_id, bodies in ((1, FIRST_BATCH), (101, SECOND_BATCH)):
        write_table(
            DOCUMENTS.path(str(folder)), DOCUMENTS, make_document_rows(bodies, first_id)
        )
        load_documents(
            spark,
            str(folder / "store"),
            DOCUMENTS.read(spark, str(folder)),
            PROFILES.empty(spark),
            NOW,
        )
    return folder


@pytest.fixture
def store(spark, folder, store_path):
    return Store.open(spark, shutil.copytree(folder / "store", store_path))


def get_rewritten_months(before, after):
    folder_diffs = (
        set(before.files_of(table).rows) ^ set(after.files_of(table).rows)
        for table in ORDER_TABLES
    )
    return {month_of(folder) for changed in folder_diffs for folder in changed}


def test_order_that_changes_partition_is_not_duplicated(store):
    expected = [
        ("changes", MARCH),
        ("gets-a-date", JULY),
        ("moves", MARCH),
        ("stays", MAY),
        ("stray", JULY),
    ]
    for table in (ORDERS, ITEMS, PAYMENTS):
        assert (
            collect_sorted_rows(store.read(table), "order_id", "creation_month")
            == expected
        )
    assert (
        REPORTS["payment_breakdown"]
        .run(store, Scope(JANUARY, date(2023, 1, 31)))
        .isEmpty()
    )


def test_report_prunes_order_child_and_superseding_key_partitions_without_compaction(
    store, capsys
):
    march_df = REPORTS["payment_breakdown"].run(
        store, Scope(date(2023, 3, 2), date(2023, 3, 30))
    )
    march_df.explain("formatted")
    plan = capsys.readouterr().out
    # Orders with a null creation date are in the default partition, which every report scans.
    scans = [
        scan
        for scan in plan.split("\n\n")
        if "ReadSchema" in scan and "DEFAULT_PARTITION" not in scan
    ]
    assert "LeftAnti" in plan and len(scans) == 4
    assert all(re.search("PartitionFilters: .*>= 2023-03-01", scan) for scan in scans)
    assert collect_sorted_rows(march_df, "revenue") == [(48,)]


def test_compaction_skips_unchanged_partitions(spark, store, store_path):
    compacted = compact(spark, store_path)
    assert get_rewritten_months(store, compacted) == {None, JANUARY, MARCH}
    assert collect_tables(compacted, ORDER_TABLES) == collect_tables(
        store, ORDER_TABLES
    )
    assert compact(spark, store_path).layout == compacted.layout


def test_purge_rewrites_only_partitions_with_other_channel_orders(
    spark, store, store_path
):
    purged = purge_channels(spark, store_path).store
    assert get_rewritten_months(store, purged) == {JULY}
    assert collect_sorted_rows(purged.read(PAYMENTS), "payment_value") == [
        (4,),
        (16,),
        (32,),
        (64,),
    ]


def test_sku_retains_product_id_from_either_batch(store):
    skus = collect_sorted_rows(store.read(SKUS), "sku_id", "product_id", "sku_name")
    assert skus == [("linked-first", "p1", "Newer"), ("linked-later", "p2", "Newer")]


def test_documents_are_not_validated_or_quarantined_twice(
    spark, folder, store, store_path, no_profiles
):
    is_superseded_or_invalid = F.col("document_id").isin(1, 2, 4, 5)
    body = F.when(is_superseded_or_invalid, F.raise_error("read again")).otherwise(
        F.col("body")
    )
    archive_df = DOCUMENTS.read(spark, str(folder)).withColumn("body", body)
    result = refresh_orders(spark, store_path, archive_df, no_profiles, NOW)
    assert result.counts == {"updated": 5} and collect_sorted_rows(
        result.store.read(QUARANTINE), "document_id"
    ) == [(5,)]


def test_small_job_pushes_down_document_id_filter_to_body_scan(
    spark, folder, store, no_profiles, capsys
):
    with ScratchSpace(spark) as scratch:
        batch = DocumentBatch.screen(
            store, DOCUMENTS.read(spark, str(folder)), no_profiles, scratch, False
        )
        decisions = batch.decide(
            store, only=spark.sql("select 'changes' as order_id"), refresh=True
        )
        batch.applied(decisions).explain("formatted")
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*body", capsys.readouterr().out
    )
    assert (
        "GreaterThanOrEqual(document_id,102), LessThanOrEqual(document_id,102)"
        in pushed_filters
    )


def test_int64_overflow_does_not_block_other_orders(spark, store_path, no_profiles):
    overflow_item = {
        "price": 2**62,
        "quantity": 4,
        "priceTags": [{"value": 2**63 - 1}, {"value": 1}],
    }
    valid_item = {"price": 5, "quantity": 2, "priceTags": [{"value": -1}]}
    documents_df = documents(
        spark,
        make_paid_order("absurd", None, MAY, 1, **overflow_item),
        make_paid_order("sound", None, MAY, 1, **valid_item),
    )
    store = load_documents(spark, store_path, documents_df, no_profiles, NOW).store
    assert collect_sorted_rows(store.read(ITEMS), "order_id", "total_discount") == [
        ("absurd", None),
        ("sound", -1),
    ]
    assert collect_sorted_rows(
        REPORTS["top_products"].run(store, Scope()), "quantity", "revenue"
    ) == [(6, 10)]
    assert collect_sorted_rows(
        regional_sales(documents_df), "orders", "units", "line_revenue"
    ) == [(2, 6, 10)]


def test_large_batch_filters_superseded_documents_before_shuffle(
    large_tables, store_path
):
    bodies = [order(f"o{i % 3}", f"2024-05-{i + 1:02}") for i in range(30)]
    store = Store.open(large_tables, store_path)
    documents_df = documents(large_tables, *bodies, "<html>")
    with ScratchSpace(large_tables) as scratch:
        batch = DocumentBatch.screen(
            store, documents_df, PROFILES.empty(large_tables), scratch, False
        )
        applied_df = batch.applied(batch.decide(store))
        plan = applied_df._jdf.queryExecution().executedPlan().toString()
        assert re.search(
            r"Exchange hashpartitioning\(document_id.*\n.*BroadcastHashJoin.*LeftSemi",
            plan,
        )
        assert collect_sorted_rows(applied_df, "order_id", "document_id") == [
            ("o0", 28),
            ("o1", 29),
            ("o2", 30),
        ]


def test_loads_do_not_broadcast_keys_that_are_small_only_on_disk(
    little_memory, written_plans, tmp_path, store_path
):
    keys = sorted(sha256(b"%d" % i).hexdigest() for i in range(1000))
    customers = {
        key: {"userProfileId": key, "email": f"{key}@shop.example"} for key in keys
    }
    write_table(
        PROFILES.path(str(tmp_path)),
        PROFILES,
        [{"user_id": key, "email": f"{key}@x.example"} for key in keys],
    )
    for day in (1, 2):
        line_items = {
            key: [{"skuId": f"{key}-{n}", "productId": key} for n in range(day)]
            for key in keys
        }
        bodies = [
            order(
                key,
                f"2024-05-0{day}",
                clientProfileData=customers[key],
                items=line_items[key],
            )
            for key in keys
        ]
        interleaved_rows = [
            row | {"document_id": 2 * row["document_id"] + day}
            for row in make_document_rows(bodies)
        ]
        write_table(DOCUMENTS.path(str(tmp_path)), DOCUMENTS, interleaved_rows)
        input_dfs = (
            table.read(little_memory, str(tmp_path)) for table in (DOCUMENTS, PROFILES)
        )
        store = load_documents(little_memory, store_path, *input_dfs, NOW).store
    read_orders_with_row_counts(store).write.parquet(str(tmp_path / "counted"))

    broadcast_joins = [
        join
        for plan in written_plans
        for join in re.findall(r"Broadcast\w+Join.*", plan)
    ]
    # Joins on Bloom filter words are exempt because the filter has its own size limit.
    assert [join for join in broadcast_joins if "_word" not in join] == []
    counts_df = little_memory.read.parquet(str(tmp_path / "counted"))
    assert collect_sorted_rows(counts_df, "order_id", "customer_id", "item_rows") == [
        (key, f"p:{key}", 2) for key in keys
    ]


def test_small_key_lookup_does_not_shuffle_table(spark, store):
    matched_df = store.read(ORDERS, only=spark.sql("select 'changes' as order_id"))
    assert (
        "hashpartitioning"
        not in matched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_rows(matched_df, "source_document_id") == [(102,)]
