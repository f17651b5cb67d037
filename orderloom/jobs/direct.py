"""Direct ingest: select the listed orders in a time range and load them immediately."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.defaults import LOOKBACK_DAYS
from orderloom.ingest.listings import IngestMode, parse_order_headers, select_orders
from orderloom.jobs.load import DocumentBatch, with_order_outcomes
from orderloom.jobs.outcomes import JobResult, finish_job
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import Store
from orderloom.sources.tables import ORDER_OUTCOMES, ORDERS

SKIPPED = "skipped"


def ingest_orders(
    spark: SparkSession,
    store_path: str,
    pages: DataFrame,
    documents: DataFrame,
    profiles: DataFrame,
    now: datetime,
    mode: IngestMode | str = IngestMode.RECENT,
    days: int = LOOKBACK_DAYS,
    *,
    refuse_email_conflicts: bool = False,
) -> JobResult:
    """Load the listed orders in one time range, across all sales channels. The result's title includes the range.

    'recent' covers the last `days` and reloads existing orders to pick up status changes. 'rescan' covers
    everything since the store's oldest order and 'backfill' the `days` before it; both only insert missing orders
    and report existing ones as 'skipped'. A listed order without a valid document is 'missing_document'.
    """
    mode = IngestMode(mode)
    store = Store.open(spark, store_path)
    listing_range, listed_orders = select_orders(
        parse_order_headers(pages), store.read(ORDERS), mode, days, now
    )
    with ScratchSpace(spark) as scratch:
        listed_orders = scratch.save(listed_orders)
        batch = DocumentBatch.screen(
            store, documents, profiles, scratch, refuse_email_conflicts
        )
        decisions = batch.decide(store, only=listed_orders.filter("is_wanted"))
        outcome = F.when(F.col("is_wanted"), F.col("outcome")).otherwise(SKIPPED)
        outcomes = with_order_outcomes(listed_orders, decisions).withColumn(
            "outcome", outcome
        )
        store = batch.commit(store, decisions, now, {ORDER_OUTCOMES: outcomes})
    return finish_job(
        f"{mode} ingest of {listing_range}", store, store.read(ORDER_OUTCOMES)
    )
