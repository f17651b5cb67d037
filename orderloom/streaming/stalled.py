"""Streaming detection of open orders that have not been updated for days."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.money import integer_divide
from orderloom.functions.orders import OPEN_STATUSES
from orderloom.functions.times import instant_literal, seconds_between
from orderloom.ingest.documents import (
    VERSION_COLUMNS,
    filter_newer_versions,
    parse_documents,
)
from orderloom.operators.merge import replace_by_key
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import Store
from orderloom.sources.tables import DOCUMENTS, Table
from orderloom.streaming.runner import TriggerConfig, read_landing_stream, start_stream

WATCHED_VERSIONS = Table(
    "watched_versions",
    ("order_id",),
    "order_id string, last_change timestamp_ntz, document_id long",
)
OPEN_ORDERS = Table(
    "open_orders",
    ("order_id",),
    "order_id string, status string, last_change timestamp_ntz",
)
STALLED_ORDERS = Table(
    "stalled_orders", ("order_id",), f"{OPEN_ORDERS.ddl}, stalled_hours long"
)

STALL_THRESHOLD = timedelta(hours=72)

_WATERMARK_KEY = "latest landing seen by the stalled-order watch"


def stream_stalled_orders(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
    patience: timedelta = STALL_THRESHOLD,
) -> StreamingQuery:
    """Maintain `STALLED_ORDERS` as the open orders that have not changed for longer than `patience`.

    Age is measured against the latest landing time seen, so replaying history gives the same results. Each batch
    re-evaluates all open orders, because an order stalls when no document arrives for it. `WATCHED_VERSIONS` tracks
    each order's latest version, so a late-arriving stale version cannot reopen a closed order. Spark keeps no state.
    """
    parsed_docs = parse_documents(
        read_landing_stream(spark, DOCUMENTS, landing_path, pace), sections=()
    )
    statuses = parsed_docs.select(
        "verdict", "order_id", *VERSION_COLUMNS, "status", "landed_at"
    )
    commit_batch = partial(_update_flags, patience=patience)
    return start_stream(
        statuses, commit_batch, store_path, checkpoint, pace, [WATCHED_VERSIONS]
    )


def _update_flags(store: Store, batch: DataFrame, patience: timedelta) -> Store:
    with ScratchSpace(store.spark) as scratch:
        statuses = scratch.save(batch)
        watermark = statuses.agg(F.max("landed_at")).first()[0]
        if watermark is None:
            return store
        if _WATERMARK_KEY in store.progress:
            watermark = max(
                watermark, datetime.fromisoformat(store.progress[_WATERMARK_KEY])
            )

        updates = scratch.save(
            filter_newer_versions(statuses, partial(store.read, WATCHED_VERSIONS))
        )
        open_updates = updates.filter(F.col("status").isin(*OPEN_STATUSES)).dropna(
            subset="last_change"
        )
        open_orders = replace_by_key(
            store.read(OPEN_ORDERS), open_updates, updates.select("order_id")
        )
        stalled_hours = integer_divide(
            seconds_between("last_change", instant_literal(watermark)), F.lit(3600)
        )
        stalled_orders = open_orders.filter(
            F.col("last_change") < instant_literal(watermark - patience)
        )
        return store.noting(_WATERMARK_KEY, watermark.isoformat()).commit(
            upsert={WATCHED_VERSIONS: updates},
            rewrite={
                OPEN_ORDERS: open_orders,
                STALLED_ORDERS: stalled_orders.withColumn(
                    "stalled_hours", stalled_hours
                ),
            },
        )
