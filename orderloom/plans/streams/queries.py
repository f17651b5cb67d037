"""Queries that replay the archived input through each stream and return its final output table.

The input lands in several batches. After each batch, the stream starts from its checkpoint and runs until it has
processed all available input, just as a scheduled stream does.
"""

from collections.abc import Callable
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.ingest.listings import flag_stored
from orderloom.plans.common import (
    ROW_COUNT_COLUMNS,
    read_orders_with_row_counts,
    create_working_store,
)
from orderloom.plans.year_end import NOW
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.store import Store
from orderloom.sources.tables import BACKLOG, DOCUMENTS, LIST_PAGES, PROFILES
from orderloom.streaming import ingest, landing_health, revenue, stalled
from orderloom.streaming.replay import replay


def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all documents and return every stored order, flagging those loaded from a document as `reloaded`."""
    stream = partial(
        ingest.stream_orders, profiles_path=PROFILES.path(data_dir), clock=lambda: NOW
    )
    store = _replay_into_store(
        stream,
        [DOCUMENTS.read(spark, data_dir)],
        "document_id",
        create_working_store(spark, data_dir),
    )
    reloaded = F.col("source_document_id").isNotNull().alias("reloaded")
    return read_orders_with_row_counts(store).select(
        "order_id", reloaded, "status", "last_change", *ROW_COUNT_COLUMNS.values()
    )


def stream_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all list pages and return the backlog with new rows flagged."""
    stream = partial(ingest.stream_backlog, clock=lambda: NOW)
    store = _replay_into_store(
        stream,
        [LIST_PAGES.read(spark, data_dir)],
        "list_page_id",
        create_working_store(spark, data_dir),
    )
    backlog_df = store.read(BACKLOG).drop("last_error", "created_at", "updated_at")
    return flag_stored(backlog_df, BACKLOG.read(spark, data_dir)).select(
        *backlog_df.columns, (~F.col("is_stored")).alias("is_new")
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all documents and return the daily revenue series."""
    series = _replay_into_store(
        revenue.stream_daily_revenue, [DOCUMENTS.read(spark, data_dir)]
    ).read(revenue.DAILY_REVENUE)
    return series.select(
        "local_date", "orders", "units", F.col("line_revenue").try_cast("long")
    )


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all documents and return the orders flagged as stalled."""
    return _replay_into_store(
        stalled.stream_stalled_orders, [DOCUMENTS.read(spark, data_dir)]
    ).read(stalled.STALLED_ORDERS)


def stream_landing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all documents and return the hourly counts of valid and rejected documents."""
    store = _replay_into_store(
        landing_health.stream_landing_quality, [DOCUMENTS.read(spark, data_dir)]
    )
    return store.read(landing_health.LANDING_QUALITY)


def stream_listing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all list pages and documents and return the lag from each listing of a recent order to its document."""
    archives = [LIST_PAGES.read(spark, data_dir), DOCUMENTS.read(spark, data_dir)]
    return (
        _replay_into_store(landing_health.stream_listing_lag, archives)
        .read(landing_health.LISTING_LAG)
        .drop("landing_month")
    )


def _replay_into_store(
    stream: Callable[..., StreamingQuery],
    archives: list[DataFrame],
    order_by: str = "landed_at",
    store_path: str | None = None,
) -> Store:
    """Replay one archive per input of `stream`, and return the store that the stream has written."""
    spark = archives[0].sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    store_path = store_path or f"{replay_dir}/store"
    archives_by_path = {
        f"{replay_dir}/landing-{i}": archive for i, archive in enumerate(archives)
    }
    for _ in zip_longest(
        *(replay(archive, order_by, path) for path, archive in archives_by_path.items())
    ):
        stream(
            spark,
            *archives_by_path,
            store_path=store_path,
            checkpoint=f"{replay_dir}/checkpoint",
        ).awaitTermination()
    return Store.open(spark, store_path)
