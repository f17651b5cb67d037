"""Tests for masked email repair and export, and for identity resolution. All contact details are synthetic."""

import json

from orderloom.jobs.emails import export_masked_emails, repair_emails
from orderloom.reports.identity import publish_identity_clusters
from orderloom.sources.tables import CUSTOMERS, PROFILES
from tests.support import (
    NOW,
    parse_timestamp,
    make_records,
    collect_sorted_rows,
    create_table_df,
)

CUSTOMER_ROWS = make_records(
    "customer_id profile_id email updated_at",
    ("newer", "U1", "a-1.mask.example", parse_timestamp("2024-05-09")),
    ("older", "U2", "a-2.mask.example", parse_timestamp("2024-05-08")),
    ("held", "U3", "b-1.mask.example", parse_timestamp("2024-05-07")),
    ("same", "U4", "c-1.mask.example", parse_timestamp("2024-05-06")),
    ("unknown", "U5", "d@example.com-1.mask.example", parse_timestamp("2024-05-05")),
    ("by-record", "U6", "e-1.mask.example", parse_timestamp("2024-05-04")),
    ("blank", "", "f-1.mask.example", parse_timestamp("2024-05-03")),
    ("guest", None, "g-1.mask.example", parse_timestamp("2024-05-02")),
    ("holder", "U7", "b@example.com", parse_timestamp("2024-05-01")),
)
PROFILE_ROWS = make_records(
    "record_id user_id email",
    ("r1", "U1", "A@example.com"),
    ("r1", "U1", "A@example.com"),
    ("r2", "U2", "A@example.com"),
    ("r3", "U3", "b@example.com"),
    ("r4", "U4", "C-1.mask.example"),
    ("U6", "", "e@example.com"),
    ("r7", "U7", "other@example.com"),
)


def test_repair_keeps_emails_unique(spark, store_with, store_path):
    before_df = store_with({CUSTOMERS: CUSTOMER_ROWS}).read(CUSTOMERS)
    result = repair_emails(
        spark, store_path, create_table_df(spark, PROFILES, PROFILE_ROWS), NOW
    )
    assert dict(collect_sorted_rows(result.outcomes, "customer_id", "outcome")) == {
        "newer": "updated",
        "by-record": "updated",
        "older": "failed",
        "held": "failed",
        "same": "skipped",
        "unknown": "skipped",
        "blank": "skipped",
    }
    after_df = result.store.read(CUSTOMERS)
    assert after_df.count() == len(CUSTOMER_ROWS)
    assert collect_sorted_rows(
        after_df.subtract(before_df), "customer_id", "email", "updated_at"
    ) == [
        ("by-record", "e@example.com", NOW),
        ("newer", "A@example.com", NOW),
    ]


def test_repair_with_limit_selects_most_recently_updated_customers(
    spark, store_with, store_path
):
    store_with({CUSTOMERS: CUSTOMER_ROWS})
    result = repair_emails(
        spark, store_path, create_table_df(spark, PROFILES, PROFILE_ROWS), NOW, limit=2
    )
    assert collect_sorted_rows(result.outcomes, "customer_id") == [
        ("newer",),
        ("older",),
    ]


def test_export_writes_explicit_null_candidates_and_manifest(spark, tmp_path):
    export = export_masked_emails(
        create_table_df(spark, CUSTOMERS, CUSTOMER_ROWS), str(tmp_path), NOW
    )
    items = [
        json.loads(line)
        for (line,) in collect_sorted_rows(
            spark.read.text(export.read("items").inputFiles())
        )
    ]

    assert export.manifest["total"] == len(items) == 8
    assert export.manifest["generatedAt"] == "2024-06-01T00:00:00.000Z"
    assert {
        "id": "guest",
        "maskedEmail": "g-1.mask.example",
        "candidateEmail": None,
    } in items
    assert {
        "id": "unknown",
        "maskedEmail": "d@example.com-1.mask.example",
        "candidateEmail": "d@example.com",
    } in items


def test_identity_clusters_link_accounts_transitively_and_ignore_placeholders(
    spark, tmp_path
):
    accounts = make_records(
        "customer_id email phone tax_document",
        ("d", "Ana-Lima@example.com", None, None),
        ("c", "ana-lima@example.com-7x.mask.example", "(11) 555-01", None),
        ("b", None, "1155501", "123.456"),
        ("e", "", "n/a", "123456"),
        ("f", "", "123456", "000.000"),
        ("a", None, "n/a", "000000"),
    )
    assert collect_sorted_rows(
        publish_identity_clusters(
            create_table_df(spark, CUSTOMERS, accounts), str(tmp_path)
        )
    ) == [
        ("a", "a", 1),
        ("b", "b", 4),
        ("c", "b", 4),
        ("d", "b", 4),
        ("e", "b", 4),
        ("f", "f", 1),
    ]
