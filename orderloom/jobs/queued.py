"""Queued ingest: one job enqueues listed orders in the backlog, and another loads them from it.

The loaded orders and the remaining backlog are written in a single commit, so a row leaves the backlog exactly
when its order is stored, and an interrupted run does not count as an attempt.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.defaults import LOOKBACK_DAYS, MAIN_CHANNEL
from orderloom.ingest import backlog
from orderloom.ingest.documents import VALID
from orderloom.ingest.listings import ListingRange, flag_stored, parse_order_headers
from orderloom.jobs.load import (
    EMAIL_CONFLICT,
    DocumentBatch,
    ValidationResult,
    with_order_outcomes,
)
from orderloom.jobs.maintenance import purge_channels
from orderloom.jobs.outcomes import JobResult, finish_job
from orderloom.sources.published import publish_table
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import Store
from orderloom.sources.tables import BACKLOG, ORDER_OUTCOMES, QUARANTINE, VERDICTS

QUEUED = "queued"
ALREADY_QUEUED = "already_queued"

PROCESSED = "processed"
FAILED = "failed"
EXHAUSTED = "exhausted"
UNTOUCHED = "untouched"


def queue_orders(
    spark: SparkSession,
    store_path: str,
    pages: DataFrame,
    now: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
    days: int = LOOKBACK_DAYS,
    channel: str = MAIN_CHANNEL,
    *,
    purge: bool = True,
) -> dict[str, JobResult]:
    """Purge the other channels, then add the orders listed in `channel` from `start` to `end` to the backlog.

    `end` defaults to now and `start` to `days` before it. Rows that are in the backlog already stay as they
    are; an order that is stored is queued all the same, to pick up its changes. Returns the runs by stage.
    """
    listing_range = ListingRange.between(start, end, days, now)
    stage_results = (
        {"purge": purge_channels(spark, store_path, channel)} if purge else {}
    )
    store = Store.open(spark, store_path)
    with ScratchSpace(spark) as scratch:
        pending_df = backlog.build_pending_rows(
            parse_order_headers(pages).filter(listing_range.holds()), channel, now
        )
        pending_df = scratch.save(flag_stored(pending_df, store.read(BACKLOG)))
        outcome = F.when(F.col("is_stored"), ALREADY_QUEUED).otherwise(QUEUED)
        store = store.commit(
            append={BACKLOG: pending_df.filter(~F.col("is_stored"))},
            rewrite={ORDER_OUTCOMES: pending_df.withColumn("outcome", outcome)},
        )
    return stage_results | {
        "queue": finish_job(
            f"queueing of {listing_range}", store, store.read(ORDER_OUTCOMES)
        )
    }


def drain_backlog(
    spark: SparkSession,
    store_path: str,
    documents: DataFrame,
    profiles: DataFrame,
    now: datetime,
    *,
    include_failed: bool = False,
    limit: int | None = None,
    refuse_email_conflicts: bool = False,
) -> JobResult:
    """Load all pending orders in the backlog, or only the oldest `limit` orders.

    Every backlog row gets an outcome: 'processed', 'failed' (no usable document), or 'untouched'.
    With `refuse_email_conflicts`, an order also fails if its buyer's email belongs to another customer.

    With `include_failed`, failed rows are retried until they load or run out of attempts; rows already at the
    attempt limit are marked 'exhausted'. The documents cannot change during a run, so a single pass determines
    the result of all of a row's remaining attempts.
    """
    store = Store.open(spark, store_path)
    backlog_df = store.read(BACKLOG)
    selected_df = (
        backlog.filter_eligible_rows(backlog_df, include_failed)
        if limit is None
        else backlog.get_next_batch(backlog_df, limit, include_failed)
    )
    if include_failed:
        attempts = F.lit(backlog.MAX_ATTEMPTS)
        skipped_outcome = F.when(
            backlog.is_waiting(True) & backlog.is_exhausted(), EXHAUSTED
        ).otherwise(UNTOUCHED)
    else:
        attempts = F.col("attempts") + 1
        skipped_outcome = F.lit(UNTOUCHED)
    with ScratchSpace(spark) as scratch:
        batch = DocumentBatch.screen(
            store, documents, profiles, scratch, refuse_email_conflicts
        )
        store = _process_backlog_rows(
            store, batch, selected_df, attempts, skipped_outcome, now
        )
    return finish_job("drain", store, store.read(ORDER_OUTCOMES))


def resume_backlog(
    spark: SparkSession,
    store_path: str,
    documents: DataFrame,
    profiles: DataFrame,
    now: datetime,
    *,
    refuse_email_conflicts: bool = False,
) -> JobResult:
    """Process the rows that a crashed worker left in 'processing'. That worker already counted the attempt.

    The jobs in this module never persist that status, but an imported backlog may contain it.
    """
    store = Store.open(spark, store_path)
    stuck_df = store.read(BACKLOG).filter(
        F.col("processing_status") == backlog.PROCESSING
    )
    with ScratchSpace(spark) as scratch:
        batch = DocumentBatch.screen(
            store, documents, profiles, scratch, refuse_email_conflicts
        )
        store = _process_backlog_rows(
            store, batch, stuck_df, F.col("attempts"), F.lit(UNTOUCHED), now
        )
    return finish_job(
        "resume",
        store,
        store.read(ORDER_OUTCOMES).filter(F.col("outcome") != UNTOUCHED),
    )


def run_queued_ingest(
    spark: SparkSession,
    store_path: str,
    pages: DataFrame,
    documents: DataFrame,
    profiles: DataFrame,
    now: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
    days: int = LOOKBACK_DAYS,
    channel: str = MAIN_CHANNEL,
    *,
    refuse_email_conflicts: bool = False,
) -> dict[str, JobResult]:
    """Run the purge, queue and drain stages in order. Returns the job results keyed by stage."""
    stage_results = queue_orders(
        spark, store_path, pages, now, start, end, days, channel
    )
    drain_result = drain_backlog(
        spark,
        store_path,
        documents,
        profiles,
        now,
        refuse_email_conflicts=refuse_email_conflicts,
    )
    return stage_results | {"drain": drain_result}


def publish_fetch_list(
    spark: SparkSession,
    store_path: str,
    output_path: str,
    include_failed: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the orders that the next drain will process, oldest first, for the document fetcher.

    Does not modify the backlog. Returns the published list.
    """
    with ScratchSpace(spark) as scratch:
        fetch_list_df = backlog.fetch_list(
            Store.open(spark, store_path).read(BACKLOG), include_failed, scratch
        )
        return publish_table(
            fetch_list_df.orderBy("place"), output_path, "fetch_list", file_format
        )


def explain_failures(
    spark: SparkSession, store_path: str, documents: DataFrame
) -> DataFrame:
    """Validate new documents, quarantine invalid ones, then run `backlog.failure_causes`. Loads no orders."""
    store = Store.open(spark, store_path)
    with ScratchSpace(spark) as scratch:
        store = store.commit(
            append=ValidationResult.of(store, documents, scratch).findings
        )
    valid_df = store.read(VERDICTS).filter(F.col("verdict") == VALID)
    return backlog.failure_causes(store.read(BACKLOG), valid_df, store.read(QUARANTINE))


def _process_backlog_rows(
    store: Store,
    batch: DocumentBatch,
    selected_df: DataFrame,
    attempts: Column,
    skipped_outcome: Column,
    now: datetime,
) -> Store:
    """Load the orders in `selected_df`. Failed rows are updated with `attempts`; unselected rows get `skipped_outcome`."""
    backlog_df = store.read(BACKLOG)
    decisions = batch.decide(store, only=selected_df)
    is_failed = F.col("outcome").isin(backlog.MISSING_DOCUMENT, EMAIL_CONFLICT)
    results_df = with_order_outcomes(selected_df, decisions).select(
        "order_id",
        F.when(is_failed, F.col("outcome")).alias("error"),
        F.when(is_failed, FAILED).otherwise(PROCESSED).alias("outcome"),
    )
    outcomes_df = backlog_df.join(results_df, "order_id", "left").withColumn(
        "outcome", F.coalesce("outcome", skipped_outcome)
    )
    remaining_df = backlog.apply_worker_results(backlog_df, results_df, attempts, now)
    return batch.commit(
        store, decisions, now, {BACKLOG: remaining_df, ORDER_OUTCOMES: outcomes_df}
    )
