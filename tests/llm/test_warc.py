"""Tests for WARC reading, writing and recovery. All corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.warc import (
    build_payload_index,
    get_quarantined_entries,
    read_archives,
    write_archives,
)
from orderloom.llm.warc_records import Gap, Record, encode_record, recover_records
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    NOW,
    assert_matches_sql,
    get_data_dir,
    create_df,
    collect_sorted_rows,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes) -> bytes:
    return encode_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x:1>", "WARC-Date": "2024"},
        block,
    )


def recover_blocks_and_gaps(data: bytes, max_record_bytes: int = 10**6) -> list:
    """Return the recovered blocks and gaps, asserting that their spans cover every input byte."""
    entries = list(recover_records(io.BytesIO(data), max_record_bytes))
    spans = list(dict.fromkeys(entry[:2] for entry in entries))
    assert [*(offset for offset, _ in spans), len(data)] == [
        0,
        *accumulate(length for _, length in spans),
    ]
    return [entry.block if isinstance(entry, Record) else entry for entry in entries]


@settings(deadline=None, max_examples=400)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 300), st.binary(max_size=40))
def test_recovers_all_records_outside_corrupt_range(
    use_gzip, relative_offset, num_removed, inserted
):
    blocks = [b"block %d " % n * 20 for n in range(5)]
    chunks = [
        gzip.compress(record(block), mtime=0) if use_gzip else record(block)
        for block in blocks
    ]
    data = b"".join(chunks)
    end_offsets = list(accumulate(map(len, chunks)))
    start = int(relative_offset * len(data))
    recovered = [
        entry
        for entry in recover_blocks_and_gaps(
            data[:start] + inserted + data[start + num_removed :]
        )
        if isinstance(entry, bytes)
    ]
    spans = zip(blocks, [0, *end_offsets], end_offsets, strict=False)
    intact = [
        block
        for block, record_start, record_end in spans
        if record_end <= start or record_start >= start + num_removed
    ]
    assert set(intact) <= set(recovered) <= set(blocks) and recovered == sorted(
        set(recovered)
    )


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"x" * 20_000 + b"\x1f\x8b\x08WARC/1.0\r\n", "no_version_line"),
        (record(b"abc").replace(b"abc\r", b"abd\r"), "bad_digest"),
        (record(b"abc").replace(b"Length: 3", b"Length: 60"), "bad_length"),
        (record(b"abc").replace(b"Length: 3", b"Length: 99999999999"), "truncated"),
        (record(b"abc").replace(b"WARC-Date", b"Date"), "bad_header"),
        (record(b"abc")[:25], "bad_header"),
        (gzip.compress(record(b"abc"))[:-8] + bytes(8), "bad_gzip"),
        (gzip.compress(b"intact, but no record"), "no_version_line"),
        (gzip.compress(bytes(10**7)), "oversized"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_gap_with_byte_range_and_reason(damaged, reason):
    before = gzip.compress(record(b"before"))
    after = record(b"after")
    assert recover_blocks_and_gaps(before + damaged + after) == [
        b"before",
        Gap(len(before), len(damaged), reason),
        b"after",
    ]


def test_parses_format_variants_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"hi").digest())
    legacy_record = b"WARC/1.0\r\nwarc-type: x\r\nWARC-Record-ID: <a>\r\nWARC-Date: 1\r\nNote: folded\r\n\tline\r\n"
    legacy_record += (
        b"WARC-Block-Digest: sha1:"
        + digest
        + b"\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    assert recover_blocks_and_gaps(
        gzip.compress(legacy_record + record(legacy_record))
    ) == [b"hi", legacy_record]


def test_size_limit_applies_per_record_in_single_gzip_stream():
    blocks = [random.Random(n).randbytes(50_000) for n in range(400)]
    chunks = list(map(record, blocks))
    chunks.insert(100, record(bytes(4 * 10**6)))
    chunks.insert(200, record(b"abc").replace(b"Length: 3", b"Length: 2900000"))
    stream = gzip.compress(b"".join(chunks), 1)
    oversized, bad_length = (
        Gap(0, len(stream), reason) for reason in ("oversized", "bad_length")
    )
    expected = [
        *blocks[:100],
        oversized,
        *blocks[100:199],
        bad_length,
        *blocks[199:],
        b"after",
    ]
    assert recover_blocks_and_gaps(stream + record(b"after"), 3 * 10**6) == expected


def test_reads_large_stream_with_bounded_memory():
    stream = io.BytesIO(gzip.compress(record(b"block " * 10_000) * 2000, 1))
    tracemalloc.start()
    try:
        assert (
            sum(isinstance(entry, Record) for entry in recover_records(stream, 2**29))
            == 2000
        )
        assert tracemalloc.get_traced_memory()[1] < 40 * 10**6
    finally:
        tracemalloc.stop()


def test_archived_pages_query_matches_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), queries.ARCHIVED_PAGES_SQL, data_dir
    )


def test_round_trip_preserves_edge_case_rows(large_tables, tmp_path):
    shared_html = "é" * 50
    nested_record = record(b"\x1f inner").decode()
    pages = [
        (5, "http://a/ b\r\nWARC/1.1", shared_html),
        (3, None, shared_html),
        (3, "", shared_html),
        (None, "u", shared_html),
    ]
    pages += [
        (6, "u", None),
        (7, "u", ""),
        (8, "u", "x" * 99),
        (9, "u", "x" * 99),
        (10, "u" * 10**5, nested_record * 20_000),
    ]
    with_conflicting_columns(
        create_df(large_tables, PAGES_SCHEMA, pages)
    ).write.parquet(str(tmp_path / "pages.parquet"))
    result = queries.archived_pages(large_tables, str(tmp_path))
    assert_matches_sql(result, queries.ARCHIVED_PAGES_SQL, str(tmp_path))
    assert collect_sorted_rows(
        result.filter("record_type = 'revisit'"), "page_id", "refers_to"
    ) == [(5, 3), (None, 3)]


def test_recovers_records_after_corrupt_response(spark, tmp_path):
    archive_dir = str(tmp_path / "my archives")
    pages = create_df(
        spark, PAGES_SCHEMA, [(1, "u", "a" * 200), (2, "u", "a" * 200), (3, "u", "b")]
    ).coalesce(1)
    assert write_archives(pages, archive_dir, NOW) == 3
    first_length = read_archives(spark, archive_dir).first().length
    (file,) = Path(archive_dir).iterdir()
    file.write_bytes(file.read_bytes()[:40] + bytes(20) + file.read_bytes()[60:])
    entries = read_archives(spark, archive_dir)
    assert collect_sorted_rows(
        get_quarantined_entries(entries), "offset", "length"
    ) == [(0, first_length)]
    recovered = collect_sorted_rows(
        build_payload_index(entries), "page_id", "record_type", "payload_bytes"
    )
    assert recovered == [(2, "revisit", None), (3, "response", 1)]


@pytest.mark.parametrize("split_bytes", [700, 2500])
def test_split_read_matches_single_task_read(spark, tmp_path, split_bytes):
    plain = [record(b"block %d " % n * 9) for n in range(12)]
    gzipped = [gzip.compress(chunk, mtime=0) for chunk in plain]
    # Records nested in a payload must not be reported. The last one's Content-Length spans the next top-level record.
    overrunning_header = b"WARC/1.1\r\nWARC-Type: x\r\nWARC-Record-ID: <a>\r\nWARC-Date: 1\r\nContent-Length: %d\r\n\r\n"
    outer_record = record(
        b"".join(plain[:4] + gzipped[:3]) + overrunning_header % len(plain[6])
    )
    chunks = [
        *plain[:6],
        outer_record,
        *plain[6:],
        b"junk" * 700,
        *gzipped[:6],
        gzipped[6][:50],
        *gzipped[7:],
        plain[0][:99],
    ]
    (tmp_path / "huge.warc").write_bytes(b"".join(chunks))
    (tmp_path / "small.warc.gz").write_bytes(gzipped[0])

    def read_records_and_gap_offsets(**options) -> tuple[list, list]:
        entries = read_archives(spark, str(tmp_path), **options).collect()
        records = sorted(
            (row.file, row.offset, row.length, row.payload)
            for row in entries
            if not row.gap_reason
        )
        return records, sorted(
            row.offset + n
            for row in entries
            if row.gap_reason
            for n in range(row.length)
        )

    records, gap_offsets = read_records_and_gap_offsets()
    assert (len(records), len(gap_offsets)) == (25, 2800 + 50 + 99)
    assert read_records_and_gap_offsets(split_bytes=split_bytes) == (
        records,
        gap_offsets,
    )


def test_empty_input_creates_empty_directory_and_rejects_overwrite(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    assert write_archives(create_df(spark, PAGES_SCHEMA, []), archive_dir, NOW) == 0
    assert build_payload_index(read_archives(spark, archive_dir)).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, PAGES_SCHEMA, []), archive_dir, NOW)
