"""Backfill the store's history in successive passes, as far back as the listings go.

The orders a pass loads and the start of the next pass depend only on ids and timestamps. Passes therefore run
on one narrow table of candidates, and document bodies are read only at commit time.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.defaults import LOOKBACK_DAYS
from orderloom.functions.times import instant_literal, to_naive_utc
from orderloom.ingest.backlog import MISSING_DOCUMENT
from orderloom.ingest.documents import INSERTED
from orderloom.ingest.listings import (
    SLICE_DURATION,
    ListingRange,
    IngestMode,
    flag_stored,
    get_earliest_creation_time,
    parse_order_headers,
)
from orderloom.jobs.direct import SKIPPED
from orderloom.jobs.load import EMAIL_CONFLICT, DocumentBatch
from orderloom.jobs.outcomes import JobResult, finish_job
from orderloom.operators.merge import matching, union_with_label
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import Store
from orderloom.sources.tables import BACKFILL_OUTCOMES, ORDERS

log = logging.getLogger(__name__)

PASSES_PER_COMMIT = 12


class BackfillResult(NamedTuple):
    """The time range of each pass and the job result, whose outcomes carry a 1-based `pass_no`."""

    spans: list[ListingRange]
    run: JobResult


def backfill_history(
    spark: SparkSession,
    store_path: str,
    pages: DataFrame,
    documents: DataFrame,
    profiles: DataFrame,
    now: datetime,
    days: int = LOOKBACK_DAYS,
    passes_per_commit: int = PASSES_PER_COMMIT,
    *,
    refuse_email_conflicts: bool = False,
) -> BackfillResult:
    """Repeatedly backfill the `days` before the oldest loaded order until a pass inserts no older order.

    A gap longer than `days` in the order history ends the run. An interrupted run resumes from its last commit.
    """
    store = Store.open(spark, store_path)
    earliest = get_earliest_creation_time(store.read(ORDERS)) or to_naive_utc(now)
    headers = parse_order_headers(pages).filter(
        F.col("creation_date") < instant_literal(earliest + SLICE_DURATION)
    )
    listings = headers.select(
        "order_id", F.col("creation_date").alias("listed_as")
    ).distinct()
    is_inserted = F.col("outcome") == INSERTED
    with ScratchSpace(spark) as scratch:
        listings = scratch.save(flag_stored(listings, store.read(ORDERS)))
        batch = DocumentBatch.screen(
            store, documents, profiles, scratch, refuse_email_conflicts
        )
        decisions = batch.decide(
            store,
            only=listings.filter(~F.col("is_stored")).select("order_id").distinct(),
        )
        candidates = scratch.save(listings.join(decisions, "order_id", "left"))

        ranges, outcomes_by_pass, committed_passes, made_progress = [], {}, 0, True
        while made_progress:
            ranges.append(
                ListingRange.for_mode(IngestMode.BACKFILL, earliest, days, now)
            )
            outcomes_by_pass[len(ranges)] = scratch.save(
                _get_last_pass_outcomes(candidates, ranges)
            )
            pass_earliest = (
                get_earliest_creation_time(
                    outcomes_by_pass[len(ranges)].filter(is_inserted)
                )
                or earliest
            )
            made_progress, earliest = pass_earliest < earliest, min(
                pass_earliest, earliest
            )
            log.info("the backfill of %s reaches back to %s", ranges[-1], earliest)
            if not made_progress or len(ranges) - committed_passes >= passes_per_commit:
                all_outcomes = scratch.save(
                    union_with_label("pass_no", outcomes_by_pass)
                )
                is_pending = F.col("outcome").isin(INSERTED, EMAIL_CONFLICT) & (
                    F.col("pass_no") > committed_passes
                )
                pending_ids = all_outcomes.filter(is_pending).select("order_id")
                store = batch.commit(
                    store,
                    matching(decisions, pending_ids),
                    now,
                    {BACKFILL_OUTCOMES: all_outcomes},
                )
                committed_passes = len(ranges)
    return BackfillResult(
        ranges,
        finish_job(
            f"backfill to {earliest.isoformat()}", store, store.read(BACKFILL_OUTCOMES)
        ),
    )


def _get_last_pass_outcomes(
    candidates: DataFrame, ranges: Sequence[ListingRange]
) -> DataFrame:
    """Return `outcome` and `creation_date` per order listed in the last range, treating earlier ranges as loaded."""
    *earlier_conditions, in_last = (
        listing_range.holds("listed_as") for listing_range in ranges
    )
    in_earlier = F.array_contains(F.array(F.lit(False), *earlier_conditions), True)
    outcome = (
        F.when(F.col("is_stored"), SKIPPED)
        .when(F.isnull("document_id"), MISSING_DOCUMENT)
        .when(F.col("outcome") == EMAIL_CONFLICT, EMAIL_CONFLICT)
        .when(F.col("in_earlier"), SKIPPED)
        .otherwise(INSERTED)
    )
    return (
        candidates.filter(in_last | in_earlier)
        .groupBy("order_id", "is_stored", "document_id", "outcome", "creation_date")
        .agg(
            F.bool_or(in_last).alias("in_last"),
            F.bool_or(in_earlier).alias("in_earlier"),
        )
        .filter("in_last")
        .select("order_id", outcome.alias("outcome"), "creation_date")
    )
