"""Tests for direct ingestion from order listings."""

import pytest

from orderloom import Store
from orderloom.jobs.backfill import backfill_history
from orderloom.jobs.direct import ingest_orders
from orderloom.sources.tables import ORDERS
from orderloom.sources.versions import VersionedFolder
from tests.support import (
    NOW,
    parse_timestamp,
    documents,
    order,
    pages,
    make_records,
    collect_sorted_rows,
)

CREATION_DATES = {
    "stored": "2024-05-10",
    "recent": "2024-05-20",
    "april": "2024-04-20",
    "march": "2024-03-25",
    "undocumented": "2024-04-20",
    "before-the-gap": "2024-01-01",
}


@pytest.fixture
def inputs(spark, store_with, store_path, no_profiles):
    store_with(
        {
            ORDERS: make_records(
                "order_id creation_date status",
                ("stored", parse_timestamp(CREATION_DATES["stored"]), "old"),
            )
        }
    )
    headers = [
        {"order_id": order_id, "creation_date": day}
        for order_id, day in CREATION_DATES.items()
    ]
    bodies = [
        order(order_id, creationDate=day, status="new")
        for order_id, day in CREATION_DATES.items()
        if order_id != "undocumented"
    ]
    return (
        spark,
        store_path,
        pages(spark, headers, headers),
        documents(spark, *bodies),
        no_profiles,
        NOW,
    )


def test_recent_ingest_upserts_orders(inputs):
    result = ingest_orders(*inputs)
    assert result.title == "recent ingest of [2024-05-02T00:00:00, 2024-06-02T00:00:00)"
    assert collect_sorted_rows(result.outcomes) == [
        ("recent", "inserted"),
        ("stored", "updated"),
    ]
    assert collect_sorted_rows(result.store.read(ORDERS), "order_id", "status") == [
        ("recent", "new"),
        ("stored", "new"),
    ]


def test_backfill_skips_existing_orders(inputs):
    result = ingest_orders(*inputs, mode="backfill")
    assert collect_sorted_rows(result.outcomes) == [
        ("april", "inserted"),
        ("stored", "skipped"),
        ("undocumented", "missing_document"),
    ]
    assert collect_sorted_rows(result.store.read(ORDERS), "order_id", "status") == [
        ("april", "new"),
        ("stored", "old"),
    ]


def test_interrupted_history_backfill_resumes_from_last_commit(
    spark, inputs, store_path, monkeypatch
):
    original_publish = VersionedFolder.publish

    def fail_on_second_commit(folder, version, manifest):
        if version == 3:
            raise InterruptedError
        original_publish(folder, version, manifest)

    def read_stored_order_ids():
        return collect_sorted_rows(
            Store.open(spark, store_path).read(ORDERS), "order_id"
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "publish", fail_on_second_commit)
        backfill_history(*inputs, passes_per_commit=1)
    assert read_stored_order_ids() == [("april",), ("stored",)]

    windows, result = backfill_history(*inputs)
    assert [window.end for window in windows] == [
        parse_timestamp("2024-04-21"),
        parse_timestamp("2024-03-26"),
    ]
    assert collect_sorted_rows(result.outcomes) == [
        (1, "april", "skipped"),
        (1, "march", "inserted"),
        (1, "undocumented", "missing_document"),
        (2, "march", "skipped"),
    ]
    assert read_stored_order_ids() == [("april",), ("march",), ("stored",)]
