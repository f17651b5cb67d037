"""Tests for the backlog and the jobs that populate and drain it."""

import pytest
from pyspark.sql import functions as F

from orderloom import Store
from orderloom.ingest.backlog import apply_worker_results
from orderloom.jobs.outcomes import summarize_outcomes
from orderloom.jobs.queued import (
    drain_backlog,
    explain_failures,
    publish_fetch_list,
    queue_orders,
    resume_backlog,
)
from orderloom.sources.tables import BACKLOG, ORDERS, QUARANTINE
from tests.support import (
    NOW,
    parse_timestamp,
    documents,
    create_df,
    order,
    pages,
    make_records,
    collect_sorted_rows,
    create_table_df,
)

BACKLOG_ROWS = make_records(
    "order_id processing_status attempts last_error created_at",
    ("spent", "pending", 3, None, parse_timestamp("2024-05-01")),
    ("ready", "pending", 0, None, parse_timestamp("2024-05-02")),
    ("absent", "pending", 1, None, parse_timestamp("2024-05-03")),
    ("retried", "failed", 1, "timeout", parse_timestamp("2024-05-04")),
    ("crashed", "processing", 3, None, parse_timestamp("2024-05-05")),
    ("crashed-absent", "processing", 2, None, parse_timestamp("2024-05-06")),
)


@pytest.fixture
def inputs(spark, store_with, store_path, no_profiles):
    store_with({BACKLOG: BACKLOG_ROWS})
    return (
        spark,
        store_path,
        documents(spark, *map(order, ("spent", "ready", "retried", "crashed"))),
        no_profiles,
        NOW,
    )


def get_backlog_changes(run):
    """Return the backlog rows that differ from `BACKLOG_ROWS`, keyed by order ID. Deleted rows map to None."""
    columns = ("processing_status", "attempts", "last_error")
    after = {
        order_id: tuple(values)
        for order_id, *values in collect_sorted_rows(
            run.store.read(BACKLOG), "order_id", *columns
        )
    }
    before = {
        row["order_id"]: tuple(row[name] for name in columns) for row in BACKLOG_ROWS
    }
    return {
        order_id: after.get(order_id)
        for order_id in before | after
        if after.get(order_id) != before.get(order_id)
    }


def test_drain_processes_pending_rows_and_rerun_does_not_increment_attempts(inputs):
    run = drain_backlog(*inputs)
    assert run.counts == {"processed": 1, "failed": 1, "untouched": 4}
    assert get_backlog_changes(run) == {
        "ready": None,
        "absent": ("failed", 2, "missing_document"),
    }
    assert collect_sorted_rows(run.store.read(ORDERS), "order_id") == [("ready",)]
    assert get_backlog_changes(drain_backlog(*inputs)) == get_backlog_changes(run)


def test_retry_terminates_when_exhausted_rows_remain(inputs):
    run = drain_backlog(*inputs, include_failed=True)
    assert run.counts == {"processed": 2, "failed": 1, "exhausted": 1, "untouched": 2}
    assert get_backlog_changes(run) == {
        "ready": None,
        "retried": None,
        "absent": ("failed", 3, "missing_document"),
    }


def test_exhausted_rows_do_not_count_toward_limit(inputs):
    assert get_backlog_changes(drain_backlog(*inputs, limit=1)) == {"ready": None}


def test_resume_leaves_no_rows_in_processing_status(inputs):
    run = resume_backlog(*inputs)
    assert run.counts == {"processed": 1, "failed": 1}
    assert get_backlog_changes(run) == {
        "crashed": None,
        "crashed-absent": ("failed", 2, "missing_document"),
    }


def test_queue_orders_purges_first_and_enqueues_each_order_once(
    spark, store_with, store_path
):
    def make_header(order_id, channel="1", created="2024-05-20", **fields):
        return {
            "order_id": order_id,
            "sales_channel": channel,
            "creation_date": created,
            **fields,
        }

    store_with(
        {
            BACKLOG: BACKLOG_ROWS,
            ORDERS: make_records(
                "order_id sales_channel", ("stored", "1"), ("stray", "2")
            ),
        }
    )
    listing = pages(
        spark,
        [
            make_header("retried"),
            make_header("stored", ""),
            make_header("elsewhere", "2"),
            make_header("old", created="2024-01-01"),
        ],
        [
            make_header("new", "2", status="other channel"),
            make_header("new", None, status="first"),
            make_header("new", status="second"),
        ],
    )
    stages = queue_orders(spark, store_path, listing, NOW)
    assert stages["purge"].counts == {"kept": 1, "deleted": 1}
    assert stages["queue"].counts == {"queued": 2, "already_queued": 1}
    assert collect_sorted_rows(
        stages["queue"].store.read(BACKLOG).filter("order_id = 'new'"), "status"
    ) == [("first",)]

    rerun = queue_orders(spark, store_path, listing, NOW)["queue"]
    assert rerun.store.read(BACKLOG).count() == len(BACKLOG_ROWS) + 2
    assert get_backlog_changes(rerun) == {
        "new": ("pending", 0, None),
        "stored": ("pending", 0, None),
    }


def test_fetch_list_returns_eligible_rows_oldest_first_without_claiming_them(
    large_tables, store_with, store_path, tmp_path
):
    tied_ids = [f"tied-{n:03d}" for n in range(200)]
    newer_rows = [
        {**BACKLOG_ROWS[1], "order_id": order_id, "created_at": NOW}
        for order_id in reversed(tied_ids)
    ]
    initial_store = store_with({BACKLOG: newer_rows + BACKLOG_ROWS})
    for include_failed, oldest_ids in (
        (False, ["ready", "absent"]),
        (True, ["ready", "absent", "retried"]),
    ):
        fetch_list_df = publish_fetch_list(
            large_tables, store_path, str(tmp_path / "list"), include_failed
        )
        assert collect_sorted_rows(fetch_list_df, "place", "order_id") == list(
            enumerate(oldest_ids + tied_ids, 1)
        )
    assert Store.open(large_tables, store_path).version == initial_store.version


def test_explain_failures_reports_root_cause(spark, store_with, store_path):
    store_with(
        {
            BACKLOG: [
                *BACKLOG_ROWS,
                {**BACKLOG_ROWS[2], "order_id": "mistyped", "attempts": 2},
            ]
        }
    )
    # Intentionally invalid document bodies.
    duplicate_items = [{"id": "1"}, {"id": "1"}]
    truncated_json = '{"orderId": "absent", "sta'
    bodies = [
        order("ready", value="x"),
        order("ready", items=duplicate_items),
        order("mistyped", items=7),
        order("retried"),
        truncated_json,
    ]
    explain_failures(spark, store_path, documents(spark, *bodies[:2]))
    assert collect_sorted_rows(
        explain_failures(spark, store_path, documents(spark, *bodies))
    ) == [
        ("absent", False, 2, "missing_document", 0, None, True),
        ("mistyped", False, 3, "malformed", 1, 3, False),
        ("ready", False, 1, "duplicate_item", 2, 2, True),
        ("retried", True, 1, "loadable", 0, None, True),
    ]
    quarantined_rows = collect_sorted_rows(
        Store.open(spark, store_path).read(QUARANTINE), "document_id", "order_id"
    )
    assert quarantined_rows == [(1, "ready"), (2, "ready"), (3, "mistyped"), (5, None)]


def test_long_error_message_is_truncated(spark):
    results_df = create_df(
        spark, "order_id string, error string", [("ready", "x" * 5000)]
    )
    updated_df = apply_worker_results(
        create_table_df(spark, BACKLOG, BACKLOG_ROWS), results_df, F.lit(1), NOW
    )
    assert collect_sorted_rows(
        updated_df.filter("order_id = 'ready'"), "last_error", "updated_at"
    ) == [("x" * 2000, NOW)]


def test_outcome_percentages_are_null_for_empty_input(spark):
    assert collect_sorted_rows(
        summarize_outcomes(create_df(spark, "outcome string", []), ["a", "b"])
    ) == [("a", 0, None), ("b", 0, None)]
