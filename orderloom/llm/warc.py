"""Write pages to WARC archives and read archives back, isolating corruption to the affected records.

Tasks stream files through Arrow file systems one record at a time, and large archives are split by byte range.
The archive directory must be accessible from every executor: a shared mount, HDFS, S3 or GCS.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.warc_records import (
    BLANK_LINE,
    Gap,
    Record,
    encode_record,
    recover_records,
    find_scan_range,
)
from orderloom.llm.words import encode_utf8
from orderloom.operators.skew import salted_join
from orderloom.sources import files
from orderloom.sources.scratch import ScratchSpace, save

RESPONSE, REVISIT = "response", "revisit"

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 2**22
_ROW_BYTES = 2**10

_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "gap_reason": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
) -> int:
    """Write `pages` (page_id, url, html) to a new `output_dir`, one gzipped record per row, and return the count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a response
    and the others as revisits that reference it. Rows that share that smallest id are all responses, and null ids
    sort last. Null html becomes an empty payload, and long html is never truncated. A null or empty url is written
    as about:blank; whitespace and control characters in a url are percent-encoded. Empty input produces an empty
    directory, and extra columns are ignored.

    Each task writes one hidden temporary file and then renames it, so retries do not duplicate records.
    """
    spark = pages.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, output_dir)
    file_system.mkdirs(hadoop_path)
    output_dir = files.qualify_path(spark, output_dir)
    warc_date = (
        captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    ).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_gzip_member(page, warc_date)
            for batch in batches
            for page in batch.to_pylist()
        )
        yield pa.record_batch({"records": [_write_file(output_dir, members)]})

    payloads = pages.select(
        "page_id",
        "url",
        encode_utf8("html").alias("payload"),
        F.sha2(encode_utf8("html"), 256).alias("digest"),
    )
    with ScratchSpace(spark) as scratch:
        duplicate_digests = scratch.save(
            payloads.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
            .drop("copies")
        )
        pages_to_write = salted_join(
            payloads, duplicate_digests, ["digest"], spread_by="page_id"
        )
        return (
            pages_to_write.mapInArrow(write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 2**29,
    split_bytes: int = 2**31,
) -> DataFrame:
    """Read all valid records, and the gaps between them, from the *.warc and *.warc.gz files under `path`.

    Every row has a `file`, an `offset` and a `length`. A record also has its header `fields` keyed by lowercase
    name, its `payload` and, for HTTP content, the `http_header`. A quarantined gap has only a `gap_reason`: the
    first check that failed there (see `recover_records`). An empty file or directory produces no rows. A record
    larger than `max_record_bytes`, such as a decompression bomb, is reported as an oversized gap. Gzip members have
    no size limit; all records in a member share its offset and length.

    A file larger than `split_bytes` is split across tasks, at the cost of a second pass over it. The records are
    the same as for an unsplit read, and so are the gaps, except that they are divided at split boundaries.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri, start, stop in (
            split.values() for batch in batches for split in batch.to_pylist()
        ):
            with _open_reader(uri) as file:
                for entry in recover_records(file, max_record_bytes, start, stop):
                    rows.append(
                        {
                            "file": uri,
                            "offset": entry.offset,
                            "length": entry.length,
                            **_extract_content(entry),
                        }
                    )
                    buffered_bytes += len(uri) + _estimate_row_bytes(entry)
                    if buffered_bytes >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    archive_files = spark.read.load(
        path,
        format="binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    needs_split = F.col("length") > split_bytes
    splits = archive_files.where(~needs_split).select(
        "path", F.lit(0).alias("start"), F.col("length").alias("stop")
    )
    if not archive_files.where(needs_split).isEmpty():
        splits = splits.unionByName(
            _compute_splits(
                archive_files.where(needs_split), split_bytes, max_record_bytes
            )
        )
    return splits.mapInArrow(read_partition, from_arrow_schema(_ENTRY_SCHEMA))


def get_quarantined_entries(entries: DataFrame) -> DataFrame:
    """Return the gaps (corrupt byte ranges) from the output of `read_archives`."""
    return entries.where(F.col("gap_reason").isNotNull()).select(
        "file", "offset", "length", "gap_reason"
    )


def build_payload_index(entries: DataFrame) -> DataFrame:
    """Map each response and revisit from `read_archives` to the size, digest and location of its full payload.

    Returns page_id, `url`, `record_type`, `refers_to` (for a revisit, the page_id of its response), `payload_bytes`
    and `payload_digest` (computed from the bytes read), and the `file`, `offset` and `length` of the record with the
    payload. If a revisit's response is missing, `refers_to` and all later columns are null. Payloads are not shuffled.
    """

    def get_field(name: str) -> Column:
        return F.try_element_at("fields", F.lit(name))

    record_type = get_field("warc-type")
    source_record_id = F.when(
        record_type == REVISIT, get_field("warc-refers-to")
    ).otherwise(get_field("warc-record-id"))
    page_id = get_field("page-id").try_cast("long").alias("page_id")
    size = F.length("payload").cast("long")
    digest = F.sha2("payload", 256)
    payload_metadata = F.struct(
        page_id,
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "file",
        "offset",
        "length",
    )
    records = save(
        entries.where(record_type.isin(RESPONSE, REVISIT)).select(
            page_id,
            get_field("warc-target-uri").alias("url"),
            record_type.alias("record_type"),
            F.xxhash64("file", "offset").alias("spread"),
            source_record_id.alias("source"),
            F.when(record_type == RESPONSE, payload_metadata).alias("held"),
        )
    )
    responses = records.where(F.col("record_type") == RESPONSE)
    payload_lookup = responses.groupBy("source").agg(F.min("held").alias("held"))
    revisits = records.where(F.col("record_type") == REVISIT).drop("held")
    resolved_revisits = salted_join(
        revisits, payload_lookup, ["source"], "spread"
    ).withColumn("refers_to", F.col("held.page_id"))
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        "url",
        "record_type",
        "refers_to",
        *(
            f"held.{name}"
            for name in ("payload_bytes", "payload_digest", "file", "offset", "length")
        ),
    )


def _compute_splits(
    archive_files: DataFrame, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Split files into byte ranges (path, start, stop), each starting where a sequential scan would resume.

    A scan from an arbitrary offset may mistake an archive nested in a payload for top-level records. All ranges are
    therefore scanned speculatively, and each is rescanned until its first record is consistent with the previous
    range's resume offset.
    """

    @F.udf("first long, resume long", useArrow=True)
    def scan_split(uri: str, start: int, stop: int) -> tuple[int, int]:
        with _open_reader(uri) as file:
            return find_scan_range(file, max_record_bytes, start, stop)

    starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ).alias("start")
    pending_splits = archive_files.select("path", starts).withColumn(
        "stop", F.col("start") + split_bytes
    )
    num_splits = num_pending = pending_splits.count()
    prev_resume_offset = F.lag("trial.resume", default=0).over(
        Window.partitionBy("path").orderBy("stop")
    )
    is_aligned = F.col("arrival").between(F.col("start"), F.col("trial.first"))
    corrected_cols = ["path", F.col("arrival").alias("start"), "stop"]
    with ScratchSpace(archive_files.sparkSession) as scratch:
        aligned_splits = []
        while num_pending:
            scanned_splits = pending_splits.repartition(num_pending).withColumn(
                "trial", scan_split("path", "start", "stop")
            )
            splits = scratch.save(
                reduce(DataFrame.unionByName, aligned_splits, scanned_splits)
            ).withColumn("arrival", prev_resume_offset)
            aligned_splits, pending_splits = [
                splits.where(is_aligned).drop("arrival")
            ], splits.where(~is_aligned).select(corrected_cols)
            num_pending = pending_splits.count()
        return save(splits.select(corrected_cols)).repartition(num_splits)


def _open_reader(uri: str) -> io.BufferedReader:
    file_system, path = _resolve_filesystem(uri)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest.removeprefix("//")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _write_file(output_dir: str, members: Iterator[bytes]) -> int:
    if (first_member := next(members, None)) is None:
        return 0
    file_system, path = _resolve_filesystem(output_dir)
    temp_path = f"{path}/_{uuid.uuid4().hex}.open"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for member in chain([first_member], members):
            file.write(member)
            record_count += 1
    file_system.move(
        temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    )
    return record_count


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _encode_gzip_member(page: dict, warc_date: str) -> bytes:
    page_id = page["page_id"]
    digest = page["digest"]
    payload = page["payload"]
    is_revisit = page["first_id"] not in (None, page_id)
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]|\s|(?<=WARC/1)\.",
            _percent_encode,
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["first_id"], digest),
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    record = encode_record(
        fields, http_header + BLANK_LINE + (b"" if is_revisit else payload)
    )
    return gzip.compress(record, compresslevel=6, mtime=0)


def _percent_encode(match: re.Match) -> str:
    return "".join(f"%{byte:02X}" for byte in match[0].encode())


def _estimate_row_bytes(entry: Record | Gap) -> int:
    """Estimate a row's in-memory size. `length` is unsuitable because it may cover an entire gzipped archive."""
    if isinstance(entry, Gap):
        return _ROW_BYTES
    return (
        _ROW_BYTES
        + len(entry.block)
        + sum(map(len, chain(entry.fields, entry.fields.values())))
    )


def _extract_content(entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        return {"gap_reason": entry.reason}
    if not entry.fields.get("content-type", "").lower().startswith("application/http"):
        return {"fields": entry.fields, "payload": entry.block}
    http_header, _, payload = entry.block.partition(BLANK_LINE)
    return {"fields": entry.fields, "http_header": http_header, "payload": payload}
