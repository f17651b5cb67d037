"""Test streaming queries with restarts, late-arriving data and replayed micro-batches."""

from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from orderloom import Store
from orderloom.jobs.load import load_documents
from orderloom.sources.tables import (
    BACKLOG,
    DOCUMENTS,
    LIST_PAGES,
    ORDER_TABLES,
    PROFILES,
    QUARANTINE,
    SKUS,
)
from orderloom.sources.versions import VersionedFolder
from orderloom.streaming import ingest, landing_health, revenue, stalled
from orderloom.streaming.replay import replay
from orderloom.streaming.runner import TriggerConfig
from tests.support import (
    NOW,
    collect_tables,
    make_document_rows,
    order,
    make_page_rows,
    collect_sorted_rows,
    create_table_df,
    write_table,
)


class StreamHarness:
    """Run streams with landing folders, a store and a checkpoint under one temporary directory."""

    def __init__(self, spark, base_dir, monkeypatch):
        self.spark, self.monkeypatch = spark, monkeypatch
        self.documents = str(base_dir / "documents")
        self.pages = str(base_dir / "pages")
        self.target = {
            "store_path": str(base_dir / "store"),
            "checkpoint": str(base_dir / "checkpoint"),
        }

    def land_documents(self, first_id, *bodies, hours=0):
        write_table(
            self.documents,
            DOCUMENTS,
            make_document_rows(bodies, first_id, NOW + timedelta(hours=hours)),
        )

    def land_page(self, page_id, *headers, hours=0):
        write_table(
            self.pages,
            LIST_PAGES,
            make_page_rows([headers], page_id, NOW + timedelta(hours=hours)),
        )

    def catch_up(self, start_stream):
        start_stream(**self.target).awaitTermination()
        return Store.open(self.spark, self.target["store_path"])

    def crash_after_commit(self, start_stream):
        """Fail between the store commit and Spark's checkpoint commit so the micro-batch is replayed on restart."""
        original_publish = VersionedFolder.publish

        def publish_and_crash(*args):
            original_publish(*args)
            raise InterruptedError

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(VersionedFolder, "publish", publish_and_crash)
            self.catch_up(start_stream)


@pytest.fixture
def rig(spark, tmp_path, monkeypatch):
    return StreamHarness(spark, tmp_path, monkeypatch)


def test_streamed_orders_match_batch_load_regardless_of_arrival_order(
    spark, rig, tmp_path, no_profiles
):
    write_table(tmp_path / "profiles", PROFILES, [])
    start_stream = partial(
        ingest.stream_orders,
        spark,
        rig.documents,
        str(tmp_path / "profiles"),
        clock=lambda: NOW,
    )

    rig.land_documents(
        10,
        order("tied", status="higher id"),
        order("changed", items=[{"id": "1"}]),
        "<html>",
    )
    rig.land_documents(20, order("newer", items=[{"skuId": "s"}]))
    rig.crash_after_commit(start_stream)
    rig.land_documents(
        1,
        order("tied", status="lower id"),
        order("changed", "2024-05-02", items=[{"id": "2"}]),
    )
    rig.land_documents(
        30, order("older", "2024-01-01", items=[{"skuId": "s", "productId": "p"}])
    )
    streamed_store = rig.catch_up(start_stream)

    batch_result = load_documents(
        spark,
        str(tmp_path / "batch"),
        DOCUMENTS.scan(spark, rig.documents),
        no_profiles,
        NOW,
    )
    tables = (*ORDER_TABLES, SKUS, QUARANTINE)
    assert streamed_store.version == 2
    assert collect_tables(streamed_store, tables) == collect_tables(
        batch_result.store, tables
    )


def test_dequeued_order_can_be_requeued(spark, rig):
    start_stream = partial(
        ingest.stream_backlog, spark, rig.pages, pace=TriggerConfig(merge_after=2)
    )
    rig.land_page(
        1, {"order_id": "a", "status": "first"}, {"order_id": "b", "status": "first"}
    )
    rig.crash_after_commit(start_stream)
    store = rig.catch_up(start_stream)
    store.commit(delete={BACKLOG: store.read(BACKLOG).filter("order_id = 'a'")})

    rig.land_page(
        2, {"order_id": "a", "status": "second"}, {"order_id": "b", "status": "second"}
    )
    store = rig.catch_up(start_stream)
    assert collect_sorted_rows(store.read(BACKLOG), "order_id", "status") == [
        ("a", "second"),
        ("b", "first"),
    ]
    assert len(store.files_of(BACKLOG).rows) == 1


def test_running_stream_processes_files_as_they_arrive(spark, rig):
    rig.land_page(1, {"order_id": "a"})
    query = ingest.stream_backlog(
        spark,
        rig.pages,
        **rig.target,
        pace=TriggerConfig("100 milliseconds", max_files_per_batch=1),
    )
    try:
        query.processAllAvailable()
        rig.land_page(2, {"order_id": "b"})
        rig.land_page(3, {"order_id": "c"})
        query.processAllAvailable()
    finally:
        query.stop()
    store = Store.open(spark, rig.target["store_path"])
    assert store.version == 3 and collect_sorted_rows(
        store.read(BACKLOG), "order_id"
    ) == [("a",), ("b",), ("c",)]


def test_micro_batch_is_retried_after_concurrent_write(spark, rig):
    def clock_with_concurrent_write():
        store = Store.open(spark, rig.target["store_path"])
        if not store.version:
            store.commit(
                append={
                    BACKLOG: create_table_df(
                        spark, BACKLOG, [{"order_id": "a", "status": "other job"}]
                    )
                }
            )
        return NOW

    rig.land_page(
        1, {"order_id": "a", "status": "stream"}, {"order_id": "b", "status": "stream"}
    )
    store = rig.catch_up(
        partial(
            ingest.stream_backlog, spark, rig.pages, clock=clock_with_concurrent_write
        )
    )
    assert collect_sorted_rows(store.read(BACKLOG), "order_id", "status") == [
        ("a", "other job"),
        ("b", "stream"),
    ]


def test_daily_revenue_retracts_superseded_order_versions(spark, rig):
    def make_sale(order_id, last_change, day, quantity, **fields):
        items = [{"quantity": quantity, "price": 100}]
        return order(
            order_id,
            last_change,
            salesChannel="1",
            creationDate=f"2024-04-{day}T12:00:00Z",
            items=items,
            **fields,
        )

    start_stream = partial(revenue.stream_daily_revenue, spark, rig.documents)
    rig.land_documents(
        1,
        make_sale("moved", "2024-05-01", 10, 1),
        make_sale("gone", "2024-05-01", 11, 2),
        make_sale("c", "2024-05-05", 12, 4),
    )
    rig.crash_after_commit(start_stream)
    assert rig.catch_up(start_stream).read(revenue.DAILY_REVENUE).count() == 3

    cancelled = make_sale("gone", "2024-05-02", 11, 2, status="canceled")
    rig.land_documents(
        4,
        make_sale("moved", "2024-05-02", 12, 8),
        cancelled,
        make_sale("c", "2024-05-01", 13, 16),
    )
    assert collect_sorted_rows(
        rig.catch_up(start_stream).read(revenue.DAILY_REVENUE)
    ) == [(date(2024, 4, 12), 2, 12, 1200, 0)]


def test_daily_revenue_counts_overflowing_order_without_failing(spark, rig):
    def make_sale(order_id, quantity):
        items = [{"quantity": quantity, "price": 2**62}]
        return order(
            order_id, salesChannel="1", creationDate="2024-04-12T12:00:00Z", items=items
        )

    rig.land_documents(1, make_sale("a", 4), make_sale("b", 1), make_sale("c", 1))
    store = rig.catch_up(partial(revenue.stream_daily_revenue, spark, rig.documents))
    assert collect_sorted_rows(store.read(revenue.DAILY_REVENUE)) == [
        (date(2024, 4, 12), 3, 6, 2**63, 1)
    ]


def test_order_is_flagged_as_stalled_until_newer_document_arrives(spark, rig, tmp_path):
    start_stream = partial(stalled.stream_stalled_orders, spark, rig.documents)

    def collect_stalled_orders():
        return collect_sorted_rows(
            rig.catch_up(start_stream).read(stalled.STALLED_ORDERS),
            "order_id",
            "stalled_hours",
        )

    rig.land_documents(
        1,
        order("a", "2024-05-29", status="handling"),
        order("b", "2024-05-02", status="invoiced"),
    )
    rig.crash_after_commit(start_stream)
    assert collect_stalled_orders() == []
    rig.land_documents(3, "<html>", hours=1.5)
    assert collect_stalled_orders() == [("a", 73)]
    rig.land_documents(4, order("b", "2024-05-01", status="handling"), hours=-50)
    assert collect_stalled_orders() == [("a", 73)]
    rig.land_documents(5, order("a", "2024-05-30", status="invoiced"))
    assert (
        collect_stalled_orders() == [] and not (tmp_path / "checkpoint/state").exists()
    )


def test_landing_quality_counts_replayed_batch_once_and_includes_late_rows(spark, rig):
    start_stream = partial(landing_health.stream_landing_quality, spark, rig.documents)
    rig.land_documents(1, order("a"), None)
    rig.crash_after_commit(start_stream)
    rig.land_documents(3, order("b"), hours=500)
    rig.catch_up(start_stream)
    rig.land_documents(4, {}, hours=0.5)
    assert collect_sorted_rows(
        rig.catch_up(start_stream).read(landing_health.LANDING_QUALITY)
    ) == [
        (NOW, 3, 1, 1, 0, 1, Decimal("33.33")),
        (NOW + timedelta(hours=500), 1, 0, 0, 0, 1, Decimal("100.00")),
    ]


def test_listings_match_documents_when_either_input_arrives_late(spark, rig):
    start_stream = partial(
        landing_health.stream_listing_lag, spark, rig.pages, rig.documents
    )

    def collect_lags():
        lag_df = rig.catch_up(start_stream).read(landing_health.LISTING_LAG)
        return collect_sorted_rows(
            lag_df, "list_page_id", "order_id", "documents", "lag_seconds"
        )

    header_a, header_b = (
        {"order_id": order_id, "creation_date": "2024-05-20"} for order_id in "ab"
    )
    rig.land_page(
        1, header_a, header_a, {"order_id": "old", "creation_date": "2024-01-01"}
    )
    rig.land_documents(1, order("b"), hours=2)
    rig.crash_after_commit(start_stream)
    assert collect_lags() == [(1, "a", 0, None)]

    rig.land_page(2, header_b, hours=1)
    for document_id, hours in enumerate((-1, 24, 24.1), 2):
        rig.land_documents(document_id, order("a"), hours=hours)
    assert collect_lags() == [(1, "a", 1, 86400), (2, "b", 1, 3600)]


@pytest.mark.parametrize("size", [0, 1, 30])
def test_replay_writes_each_row_exactly_once_in_order(spark, tmp_path, size):
    archive_df = spark.range(2**62, 2**62 + size)
    landed_rows = []
    for _ in replay(archive_df, "id", str(tmp_path / "landing")):
        landed_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "landing")))
        assert landed_rows == collect_sorted_rows(archive_df)[: len(landed_rows)]
    assert len(landed_rows) == size
