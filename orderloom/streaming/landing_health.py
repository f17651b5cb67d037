"""Streaming ingestion health checks: document validity and the lag between listings and their documents."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.money import percentage
from orderloom.functions.times import truncate_to_hour, instant_literal, seconds_between
from orderloom.ingest.documents import REJECTION_REASONS, VALID, parse_documents
from orderloom.ingest.listings import parse_order_headers
from orderloom.operators.timelines import count_following_events
from orderloom.reports.measures import sum_columns
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import Store
from orderloom.sources.tables import DOCUMENTS, LIST_PAGES, Table
from orderloom.streaming.runner import TriggerConfig, read_landing_stream, start_stream

LANDING_QUALITY = Table(
    "landing_quality",
    ("window_start",),
    """window_start timestamp_ntz, documents long, malformed long, missing_order_id long, duplicate_item long,
    valid long, valid_pct decimal(5,2)""",
)
LISTING_LAG = Table(
    "listing_lag",
    ("list_page_id", "order_id", "landing_month"),
    "list_page_id long, order_id string, listed_at timestamp_ntz, documents long, lag_seconds long, landing_month date",
    partition="landing_month",
)
ARRIVALS = Table(
    "document_arrivals",
    (),
    "order_id string, landed_at timestamp_ntz, landing_month date",
    partition="landing_month",
)

# A listed order is monitored if it is at most RECENT old, and its document is expected within FETCH_WITHIN.
RECENT = timedelta(days=30)
FETCH_WITHIN = timedelta(hours=24)


def stream_landing_quality(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain document counts per validation result and UTC landing hour in `LANDING_QUALITY`.

    The table itself holds the aggregation state, and each batch is added exactly once. With one row per hour
    it stays small, so windows never need to be closed.
    """
    parsed_docs = parse_documents(
        read_landing_stream(spark, DOCUMENTS, landing_path, pace), sections=()
    )
    validation_results = parsed_docs.select(
        truncate_to_hour("landed_at").alias("window_start"), "verdict"
    )
    return start_stream(
        validation_results, _update_hourly_quality, store_path, checkpoint, pace
    )


def stream_listing_lag(
    spark: SparkSession,
    pages_path: str,
    documents_path: str,
    store_path: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain the document count and first-document lag for each listing of a recent order in `LISTING_LAG`.

    A listing is written immediately with zero documents and updated as they land. A watermarked stream-stream
    join would delay it by a day, and would lose matches whenever one input falls behind the other.
    """
    listings = (
        parse_order_headers(read_landing_stream(spark, LIST_PAGES, pages_path, pace))
        .filter(F.col("creation_date") >= F.col("listed_at") - F.lit(RECENT))
        .select("list_page_id", "order_id", F.col("listed_at").alias("landed_at"))
    )
    arrivals = parse_documents(
        read_landing_stream(spark, DOCUMENTS, documents_path, pace), sections=()
    )
    events = listings.unionByName(
        arrivals.select("order_id", "landed_at").dropna(), allowMissingColumns=True
    )
    return start_stream(
        events,
        _update_listing_lag,
        store_path,
        checkpoint,
        pace,
        [LISTING_LAG, ARRIVALS],
    )


def _update_hourly_quality(store: Store, batch: DataFrame) -> Store:
    counts = {"documents": F.count("*")} | {
        name: F.count_if(F.col("verdict") == name)
        for name in (*REJECTION_REASONS, VALID)
    }
    hourly_counts = (
        batch.groupBy("window_start")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .unionByName(store.read(LANDING_QUALITY).drop("valid_pct"))
        .groupBy("window_start")
        .agg(*sum_columns(*counts))
    )
    return store.commit(
        rewrite={
            LANDING_QUALITY: hourly_counts.withColumn(
                "valid_pct", percentage(VALID, "documents")
            )
        }
    )


def _update_listing_lag(store: Store, batch: DataFrame) -> Store:
    """Upsert lag metrics for new listings and any stored listings that the batch's documents may affect."""
    with ScratchSpace(store.spark) as scratch:
        events = scratch.save(
            batch.withColumn(
                "landing_month", F.trunc(F.col("landed_at").cast("date"), "month")
            )
        )
        earliest, latest = events.agg(F.min("landed_at"), F.max("landed_at")).first()
        if earliest is None:
            return store
        range_start = earliest - FETCH_WITHIN
        range_end = latest + FETCH_WITHIN
        in_range = F.col("landed_at").between(
            instant_literal(range_start), instant_literal(range_end)
        )
        in_range &= F.col("landing_month").between(
            range_start.date().replace(day=1), range_end.date()
        )
        affected_keys = events.select("order_id").distinct()
        new_listings = events.filter(F.isnotnull("list_page_id"))
        new_arrivals = events.filter(F.isnull("list_page_id")).drop("list_page_id")
        stored_listings = store.read(LISTING_LAG, only=affected_keys).withColumnRenamed(
            "listed_at", "landed_at"
        )
        listings = new_listings.union(
            stored_listings.filter(in_range).select(*new_listings.columns)
        ).distinct()
        arrivals = new_arrivals.unionByName(
            store.read(ARRIVALS, only=affected_keys).filter(in_range)
        )
        lag_updates = count_following_events(
            listings, arrivals, "order_id", "landed_at", FETCH_WITHIN
        ).select(
            *LISTING_LAG.key,
            F.col("landed_at").alias("listed_at"),
            F.col("events").alias("documents"),
            seconds_between("landed_at", "first_event").alias("lag_seconds"),
        )
        return store.commit(
            upsert={LISTING_LAG: lag_updates}, append={ARRIVALS: new_arrivals}
        )
