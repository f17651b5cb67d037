"""Tests for purging, compacting and auditing the store."""

from datetime import date

import pytest

from orderloom import Scope
from orderloom.audits.integrity import audit_store
from orderloom.jobs.maintenance import compact, purge_channels
from orderloom.reports.catalogue import REPORTS
from orderloom.sources.published import Publication
from orderloom.sources.tables import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS, SKUS
from tests.support import (
    create_store,
    parse_timestamp,
    make_records,
    collect_sorted_rows,
    create_table_df,
)


@pytest.mark.parametrize("strays", [1, 500])
def test_purge_of_any_size_removes_rows_from_active_files(
    spark, store_with, store_path, strays
):
    retained_rows = [(f"kept-{n}", "1") for n in range(1000 - strays)]
    orders = make_records(
        "order_id sales_channel",
        *retained_rows,
        *((f"stray-{n}", ("01", None)[n % 2]) for n in range(strays)),
    )
    child_tables = dict.fromkeys(
        ORDERS.children,
        make_records("order_id", ("kept-0",), ("kept-0",), (f"stray-{strays - 1}",)),
    )
    store_with(
        {
            ORDERS: orders,
            CUSTOMERS: make_records("customer_id", ("c1",)),
            **child_tables,
        }
    )
    run = purge_channels(spark, store_path)

    def read_parquet_rows(table, *columns):
        return collect_sorted_rows(
            spark.read.parquet(*run.store.read(table).inputFiles()), *columns
        )

    assert run.counts == {"kept": len(retained_rows), "deleted": strays}
    assert read_parquet_rows(ORDERS, "order_id", "sales_channel") == sorted(
        retained_rows
    )
    assert all(
        read_parquet_rows(child, "order_id") == [("kept-0",), ("kept-0",)]
        for child in ORDERS.children
    )
    assert run.store.read(CUSTOMERS).count() == 1
    assert purge_channels(spark, store_path).store == run.store


def test_purge_deletes_imported_rows_with_creation_month_set(
    spark, store_with, store_path
):
    store_with(
        {
            ORDERS: make_records(
                "order_id sales_channel creation_month",
                ("stray", "2", date(2024, 1, 1)),
            )
        }
    )
    assert purge_channels(spark, store_path).store.read(ORDERS).isEmpty()


def test_compaction_preserves_data_and_enables_partition_pruning(
    spark, store_with, store_path, capsys
):
    columns = "order_id creation_date sales_channel"
    store = store_with(
        {
            ORDERS: make_records(
                columns,
                ("a", parse_timestamp("2024-02-01 01:00"), "1"),
                ("b", parse_timestamp("2023-07-01"), "1"),
                ("c", None, "1"),
            ),
            PAYMENTS: make_records(
                "order_id payment_value", ("a", 1), ("b", 20), ("c", 300)
            ),
        }
    )
    store.commit(
        upsert={
            ORDERS: create_table_df(
                spark,
                ORDERS,
                make_records(columns, ("b", parse_timestamp("2024-01-15"), "1")),
            ),
            PAYMENTS: create_table_df(
                spark, PAYMENTS, make_records("order_id payment_value", ("b", 4000))
            ),
        }
    )
    store = compact(spark, store_path)

    assert not store.files_of(PAYMENTS).fragmented_months()
    assert collect_sorted_rows(
        store.read(PAYMENTS), "payment_value", "creation_month"
    ) == [
        (1, date(2024, 2, 1)),
        (300, None),
        (4000, date(2024, 1, 1)),
    ]
    january_df = REPORTS["payment_breakdown"].run(
        store, Scope(date(2024, 1, 1), date(2024, 1, 31))
    )
    january_df.explain("formatted")
    partition_filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert len(partition_filters) >= 2 and all(
        "creation_month" in line for line in partition_filters
    )
    assert collect_sorted_rows(january_df, "revenue") == [(4001,)]


def test_compaction_does_not_broadcast_highly_compressed_orders(
    little_memory, written_plans, tmp_path
):
    orders = make_records(
        "order_id creation_date",
        *((f"o{n}", parse_timestamp(f"2024-0{n % 2 + 1}-15")) for n in range(10_000)),
    )
    child_tables = dict.fromkeys(
        ORDERS.children,
        make_records("order_id", ("o0",), ("o1",), ("o1",), ("orphan",)),
    )
    store = compact(
        little_memory,
        create_store(
            little_memory, tmp_path, {ORDERS: orders, **child_tables}
        ).folder.path,
    )

    assert len(written_plans) == 5 and not any(
        "Broadcast" in plan for plan in written_plans
    )
    expected = [
        ("o0", date(2024, 1, 1)),
        ("o1", date(2024, 2, 1)),
        ("o1", date(2024, 2, 1)),
        ("orphan", None),
    ]
    assert all(
        collect_sorted_rows(store.read(child), "order_id", "creation_month") == expected
        for child in ORDERS.children
    )


def test_audit_reports_violating_rows_for_each_check(spark, store_with, tmp_path):
    store = store_with(
        {
            ORDERS: make_records(
                "order_id customer_id", ("a", "c1"), ("b", "gone"), ("c", None)
            ),
            ITEMS: make_records(
                "item_row_id order_id sku_id product_id",
                (1, "a", "s1", "gone"),
                (2, "gone", "gone", None),
            ),
            CUSTOMERS: make_records(
                "customer_id email profile_id",
                ("c1", "x", "U"),
                ("c2", "x", "U"),
                ("c3", "X", None),
                ("c4", None, "x"),
            ),
            SKUS: make_records(
                "sku_id product_id", ("s1", "p1"), ("s2", "gone"), ("s3", None)
            ),
            PRODUCTS: make_records("product_id", ("p1",)),
        }
    )
    expected = {
        "items_without_order": ["2"],
        "orders_without_items": ["b", "c"],
        "orders_unknown_customer": ["b"],
        "items_unknown_sku": ["2"],
        "items_unknown_product": ["1"],
        "skus_unknown_product": ["s2"],
        "customers_repeated_key": ["c1", "c2"],
        "customers_without_orders": ["c2", "c3", "c4"],
    }
    for child in ("payments", "shipments", "promotions"):
        expected |= {
            f"{child}_without_order": [],
            f"orders_without_{child}": ["a", "b", "c"],
        }

    counts_df = audit_store(store, str(tmp_path / "audit"))
    findings_df = Publication.open(spark, str(tmp_path / "audit")).read("findings")
    assert dict(collect_sorted_rows(counts_df, "check_name", "findings")) == {
        name: len(keys) for name, keys in expected.items()
    }
    assert collect_sorted_rows(findings_df) == sorted(
        (name, key) for name, keys in expected.items() for key in keys
    )
