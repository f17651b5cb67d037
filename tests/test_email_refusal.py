"""Check that every load job can reject an order with a customer email conflict. Customer data is synthetic."""

import pytest

from orderloom import Store
from orderloom.jobs.backfill import backfill_history
from orderloom.jobs.direct import ingest_orders
from orderloom.jobs.load import refresh_orders
from orderloom.jobs.queued import drain_backlog
from orderloom.sources.tables import (
    BACKLOG,
    CONTESTED_EMAILS,
    CUSTOMERS,
    DOCUMENTS,
    ORDERS,
    PROFILES,
)
from orderloom.streaming.ingest import stream_orders
from tests.support import (
    NOW,
    make_document_rows,
    order,
    pages,
    make_records,
    collect_sorted_rows,
    write_table,
)

EMAILS = {"refused": "held@example.com", "sound": "free@example.com"}
STRICT_OPTIONS = {"refuse_email_conflicts": True}


@pytest.mark.parametrize("job", ["drain", "ingest", "backfill", "refresh", "stream"])
def test_rejected_order_is_not_loaded_and_does_not_block_others(
    spark, store_with, store_path, tmp_path, no_profiles, job
):
    documents_path = str(tmp_path / "documents")
    profiles_path = str(tmp_path / "profiles")
    bodies = [
        order(
            order_id,
            status="new",
            creationDate="2024-05-20",
            clientProfileData={"userProfileId": order_id, "email": email},
        )
        for order_id, email in EMAILS.items()
    ]
    write_table(documents_path, DOCUMENTS, make_document_rows(bodies))
    write_table(profiles_path, PROFILES, [])
    store_with(
        {
            CUSTOMERS: make_records(
                "customer_id profile_id email", ("c1", "U1", EMAILS["refused"])
            ),
            BACKLOG: make_records(
                "order_id processing_status attempts",
                *((order_id, "pending", 0) for order_id in EMAILS)
            ),
            ORDERS: [{"order_id": order_id} for order_id in EMAILS if job == "refresh"],
        }
    )
    pages_df = pages(
        spark,
        [{"order_id": order_id, "creation_date": "2024-05-20"} for order_id in EMAILS],
    )
    inputs = (DOCUMENTS.scan(spark, documents_path), no_profiles, NOW)
    checkpoint_path = str(tmp_path / "checkpoint")
    jobs = {
        "drain": lambda: drain_backlog(spark, store_path, *inputs, **STRICT_OPTIONS),
        "ingest": lambda: ingest_orders(
            spark, store_path, pages_df, *inputs, **STRICT_OPTIONS
        ),
        "backfill": lambda: backfill_history(
            spark, store_path, pages_df, *inputs, **STRICT_OPTIONS
        ),
        "refresh": lambda: refresh_orders(spark, store_path, *inputs, **STRICT_OPTIONS),
        "stream": lambda: stream_orders(
            spark,
            documents_path,
            profiles_path,
            store_path,
            checkpoint_path,
            **STRICT_OPTIONS
        ).awaitTermination(),
    }
    jobs[job]()

    store = Store.open(spark, store_path)
    assert collect_sorted_rows(
        store.read(ORDERS).filter("status = 'new'"), "order_id"
    ) == [("sound",)]
    assert collect_sorted_rows(store.read(CUSTOMERS), "customer_id") == [
        ("c1",),
        ("p:sound",),
    ]
    assert collect_sorted_rows(
        store.read(CONTESTED_EMAILS), "order_id", "holder_id"
    ) == [("refused", "c1")]
    if job == "drain":
        assert collect_sorted_rows(
            store.read(BACKLOG), "order_id", "attempts", "last_error"
        ) == [("refused", 1, "email_conflict")]
