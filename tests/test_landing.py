"""Tests for loading saved API responses into the landing zone. All responses, including malformed ones, are synthetic."""

import json
import os

from orderloom.ingest.documents import get_latest_documents, parse_documents
from orderloom.sources import landing
from orderloom.sources.tables import DOCUMENTS, LIST_PAGES
from tests.support import order, collect_sorted_rows


def save(path, lines, modified=1_700_000_000):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(
            f"{json.dumps(line) if isinstance(line, dict) else line}\n"
            for line in lines
        )
    )
    os.utime(path, (modified, modified))


def test_version_tie_resolves_to_latest_file_regardless_of_size(spark, tmp_path):
    save(tmp_path / "in/z-earlier", [order("a", status="handling")])
    save(
        tmp_path / "in/a-later",
        [order("a", status="invoiced", padding="x" * 100_000)],
        modified=1_700_000_001,
    )
    landing.land_documents(spark, str(tmp_path / "in"), str(tmp_path))
    assert collect_sorted_rows(
        get_latest_documents(parse_documents(DOCUMENTS.read(spark, str(tmp_path)))),
        "status",
    ) == [("invoiced",)]


def test_document_ids_follow_line_order_across_files_and_splits(large_tables, tmp_path):
    large_tables.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = [f"line {n}" for n in range(900)]
    for file_name, file_lines in (("a b", lines[:700]), ("b", []), ("c", lines[700:])):
        save(tmp_path / "in" / file_name, file_lines)
    landing.land_documents(large_tables, str(tmp_path / "in"), str(tmp_path))
    assert collect_sorted_rows(
        DOCUMENTS.read(large_tables, str(tmp_path)), "document_id", "body"
    ) == list(enumerate(lines, 1))


def test_rerun_lands_only_new_files(spark, tmp_path):
    source_dir = str(tmp_path / "in")
    landing_dir = str(tmp_path)
    save(tmp_path / "in/first file", ['{"orderId":"a"}', '{"cut'])
    assert [
        landing.land_documents(spark, source_dir, landing_dir).landed for _ in range(2)
    ] == [2, 0]
    save(tmp_path / "in/delayed", ['{"orderId":"a"}'], modified=1_600_000_000)
    assert landing.land_documents(spark, source_dir, landing_dir).landed == 1
    landed_rows = collect_sorted_rows(
        DOCUMENTS.read(spark, landing_dir), "document_id", "body"
    )
    assert landed_rows == [(1, '{"orderId":"a"}'), (2, '{"cut'), (3, '{"orderId":"a"}')]


def test_counts_and_quarantines_malformed_pages_but_not_empty_pages(spark, tmp_path):
    page = {
        "list": [{"salesChannel": "1", "orderId": "a", "new": 1}],
        "paging": {"currentPage": 2, "pages": 3},
    }
    save(tmp_path / "pages", [page, '{"list": [{"orderId": "lost', {"list": []}])
    assert landing.land_pages(spark, str(tmp_path / "pages"), str(tmp_path)) == (3, 1)
    fields = (
        "list_page_id",
        "headers.order_id",
        "headers.sales_channel",
        "paging.current_page",
        "paging.page_count",
    )
    assert collect_sorted_rows(LIST_PAGES.read(spark, str(tmp_path)), *fields) == [
        (1, ["a"], ["1"], 2, 3),
        (2, None, None, None, None),
        (3, [], [], None, None),
    ]
    quarantined_df = landing.read_quarantined_pages(spark, str(tmp_path))
    assert collect_sorted_rows(quarantined_df, "list_page_id", "broken_line") == [
        (2, '{"list": [{"orderId": "lost')
    ]


def test_read_profiles_maps_upstream_fields_and_keeps_corrupt_records(spark, tmp_path):
    save(
        tmp_path / "profiles",
        [{"email": "made-up@example.com", "id": "r1", "userId": "u1"}, "<html>"],
    )
    assert collect_sorted_rows(
        landing.read_profiles(spark, str(tmp_path / "profiles"))
    ) == [
        ("r1", "u1", "made-up@example.com", None),
        (None, None, None, "<html>"),
    ]
