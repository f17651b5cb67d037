"""Streaming ingestion of landed documents and list pages into the store and its backlog."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.defaults import MAIN_CHANNEL
from orderloom.ingest.backlog import build_pending_rows
from orderloom.ingest.listings import parse_order_headers
from orderloom.jobs.load import load_into
from orderloom.operators.merge import anti_join
from orderloom.sources.store import Store
from orderloom.sources.tables import (
    BACKLOG,
    DOCUMENTS,
    GROWING_TABLES,
    LIST_PAGES,
    PROFILES,
)
from orderloom.streaming.runner import TriggerConfig, read_landing_stream, start_stream

Clock = Callable[[], datetime]
SYSTEM_CLOCK: Clock = partial(datetime.now, UTC)


def stream_orders(
    spark: SparkSession,
    landing_path: str,
    profiles_path: str,
    store_path: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
    clock: Clock = SYSTEM_CLOCK,
    *,
    refuse_email_conflicts: bool = False,
) -> StreamingQuery:
    """Stream order documents into the store, applying the batch load logic to each micro-batch.

    The store tracks each order's version, so the same version wins regardless of arrival order or batch boundaries.
    If an older version was loaded first, only its customer, products and links remain.
    Profiles are reloaded for every micro-batch.
    """

    def load_batch(store: Store, batch_df: DataFrame) -> Store:
        return load_into(
            store,
            batch_df,
            PROFILES.scan(spark, profiles_path),
            clock(),
            refuse_email_conflicts,
        ).store

    documents_df = read_landing_stream(spark, DOCUMENTS, landing_path, pace)
    return start_stream(
        documents_df, load_batch, store_path, checkpoint, pace, GROWING_TABLES
    )


def stream_backlog(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
    clock: Clock = SYSTEM_CLOCK,
    channel: str = MAIN_CHANNEL,
) -> StreamingQuery:
    """Stream orders from landed list pages into the backlog, skipping those already in it.

    Orders are deduplicated against the backlog table. `dropDuplicates` would keep each order in state indefinitely
    and drop it if it were listed again after being drained from the backlog.
    """

    def enqueue_batch(store: Store, batch_df: DataFrame) -> Store:
        pending_df = build_pending_rows(parse_order_headers(batch_df), channel, clock())
        return store.commit(
            append={
                BACKLOG: anti_join(pending_df, store.read(BACKLOG).select("order_id"))
            }
        )

    pages_df = read_landing_stream(spark, LIST_PAGES, landing_path, pace)
    return start_stream(
        pages_df, enqueue_batch, store_path, checkpoint, pace, [BACKLOG]
    )
