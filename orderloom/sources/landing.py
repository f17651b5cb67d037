"""Ingest upstream commerce API responses, saved as JSON Lines, into the landing tables that jobs read.

An external tool fetches the responses. Landing assigns each one a stable id, which lets jobs account for every
response and break ties between equal versions. Ids increase by file modification time, then file path, then line
position, so the later response wins a tie.

Landing is idempotent: each row records its source file, and an ingested file is skipped until its modification
time changes. Only one process may write to a landing table at a time.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.json_text import parse_object
from orderloom.functions.times import to_instant
from orderloom.operators.merge import anti_join, matching
from orderloom.operators.ranking import with_preceding_weight
from orderloom.sources import files
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.tables import DOCUMENTS, LIST_PAGES, PROFILES, Table

log = logging.getLogger(__name__)

# Schemas of the upstream API's order listing and customer search responses.
_PAGE_SCHEMA = """struct<
    list array<struct<orderId string, sequence string, status string, creationDate string, lastChange string,
        salesChannel string>>,
    paging struct<total long, pages int, currentPage int, perPage int>>"""
_PROFILE_SCHEMA = "struct<id string, userId string, email string>"

_FILE_METADATA_COLUMNS = ("landed_at", "source_file")
_FILE_MTIME_COLUMN = "_metadata.file_modification_time"


class LandingStats(NamedTuple):
    """Counts of `landed` lines and the malformed (`broken`) ones among them. Documents are only validated on load."""

    landed: int
    broken: int


def land_documents(
    spark: SparkSession, source_path: str, landing_dir: str
) -> LandingStats:
    """Append each raw line of the new files in `source_path` to the documents table in `landing_dir`."""
    return _land_files(
        spark, source_path, DOCUMENTS, landing_dir, [F.col("value").alias("body")]
    )


def land_pages(spark: SparkSession, source_path: str, landing_dir: str) -> LandingStats:
    """Parse each line of the new files in `source_path` and append it to the list pages table in `landing_dir`.

    A line that is not a single JSON object matching the schema is parsed on a best-effort basis. Its raw text is
    kept for `read_quarantined_pages`, because its listing should be fetched again.
    """
    page = F.from_json("value", _PAGE_SCHEMA)
    headers = page["list"].cast(LIST_PAGES.schema["headers"].dataType).alias("headers")
    paging = page["paging"].cast(LIST_PAGES.schema["paging"].dataType).alias("paging")
    return _land_files(
        spark,
        source_path,
        LIST_PAGES,
        landing_dir,
        [headers, paging, _corrupt_record_column(_PAGE_SCHEMA)],
    )


def read_quarantined_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the malformed lines in the list pages table, with their source files."""
    schema = "list_page_id long, landed_at timestamp_ntz, source_file string, broken_line string"
    return (
        spark.read.schema(schema)
        .parquet(LIST_PAGES.path(landing_dir))
        .dropna(subset="broken_line")
    )


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines snapshot of upstream customer records, keeping malformed lines in `broken_line`."""
    profile = (
        F.from_json("value", _PROFILE_SCHEMA).cast(PROFILES.schema).alias("profile")
    )
    return (
        spark.read.text(path)
        .select(profile, _corrupt_record_column(_PROFILE_SCHEMA))
        .select("profile.*", "broken_line")
    )


def _corrupt_record_column(json_schema: str) -> Column:
    is_corrupt = (F.trim("value") != "") & parse_object("value", json_schema).isNull()
    return F.when(is_corrupt, F.col("value")).alias("broken_line")


def _land_files(
    spark: SparkSession,
    source_path: str,
    table: Table,
    landing_dir: str,
    data_cols: Sequence[Column],
) -> LandingStats:
    table_path, (id_column,) = table.path(landing_dir), table.key
    file_cols = [
        to_instant(_FILE_MTIME_COLUMN).alias("landed_at"),
        F.col("_metadata.file_path").alias("source_file"),
    ]
    files_df = (
        spark.read.format("binaryFile")
        .load(source_path)
        .select(*file_cols, F.unix_micros(_FILE_MTIME_COLUMN).alias("micros"))
    )
    max_id = 0
    if files.exists(spark, table_path):
        existing_df = spark.read.schema(f"{table.ddl}, source_file string").parquet(
            table_path
        )
        max_id = existing_df.agg(F.max(id_column)).first()[0] or 0
        files_df = anti_join(
            files_df, existing_df.select(*_FILE_METADATA_COLUMNS).distinct()
        )

    with ScratchSpace(spark) as scratch:
        new_files_df = scratch.save(files_df)
        min_mtime = F.timestamp_micros(
            F.lit(new_files_df.agg(F.min("micros")).first()[0]).cast("long")
        )
        position_cols = [
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line"),
        ]
        recent_df = (
            spark.read.text(source_path)
            .filter(F.col(_FILE_MTIME_COLUMN) >= min_mtime)
            .select(*file_cols, *position_cols, *data_cols)
        )
        lines_df = scratch.save(
            matching(recent_df, new_files_df.select(*_FILE_METADATA_COLUMNS))
        )

        # Line numbers are already consecutive within a file split, so only the splits need to be sorted.
        split_key = [*_FILE_METADATA_COLUMNS, "split"]
        split_sizes_df = lines_df.groupBy(*split_key).agg(
            F.count("*").alias("lines"), F.min("line").alias("first_line")
        )
        row_id = (
            F.col("weight_before") + F.col("line") - F.col("first_line") + max_id + 1
        )
        with_offsets_df = lines_df.join(
            scratch.save(
                with_preceding_weight(
                    split_sizes_df, split_key, F.col("lines"), scratch
                )
            ),
            split_key,
        )
        landed_df = with_offsets_df.select(
            row_id.alias(id_column), *lines_df.drop("split", "line").columns
        )
        landed_df.write.mode("append").parquet(table_path)
        corrupt_count = (
            F.count("broken_line") if "broken_line" in lines_df.columns else F.lit(0)
        )
        stats = LandingStats(*lines_df.agg(F.count("*"), corrupt_count).first())
    log.log(
        logging.WARNING if stats.broken else logging.INFO,
        "%s: landed %d lines, %d broken",
        table.name,
        *stats,
    )
    return stats
