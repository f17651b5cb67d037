"""Backlog queue of orders that have been listed but not yet loaded."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import instant_literal
from orderloom.operators.merge import get_first_per_key
from orderloom.operators.ranking import top_k, with_preceding_weight
from orderloom.sources.scratch import ScratchSpace

PENDING = "pending"
PROCESSING = "processing"
FAILED = "failed"

MAX_ATTEMPTS = 3
MAX_ERROR_LENGTH = 2000
DEFAULT_BATCH_SIZE = 50

MISSING_DOCUMENT = "missing_document"
LOADABLE = "loadable"

_FIFO_SORT_COLUMNS = ("created_at", "order_id")


def build_pending_rows(headers: DataFrame, channel: str, now: datetime) -> DataFrame:
    """Build one pending row per order listed in `channel`, using the order's first header.

    Headers with a null channel are included because the upstream API filters listings by channel but often
    omits the channel from the header.
    """
    channel_headers = headers.filter(
        F.col("sales_channel").isNull() | (F.col("sales_channel") == channel)
    )
    return get_first_per_key(
        channel_headers, ["order_id"], ["list_page_id", "header_pos"]
    ).select(
        "order_id",
        "order_sequence",
        "status",
        "creation_date",
        "last_change",
        F.lit(PENDING).alias("processing_status"),
        F.lit(0).alias("attempts"),
        F.lit(None).cast("string").alias("last_error"),
        instant_literal(now).alias("created_at"),
        instant_literal(now).alias("updated_at"),
    )


def is_waiting(include_failed: bool) -> Column:
    """Check whether a row is pending, also matching failed rows if `include_failed` is set."""
    return F.col("processing_status").isin(
        [PENDING, FAILED] if include_failed else [PENDING]
    )


def is_exhausted() -> Column:
    """Check whether a row has reached `MAX_ATTEMPTS`."""
    return F.col("attempts") >= MAX_ATTEMPTS


def filter_eligible_rows(backlog: DataFrame, include_failed: bool = False) -> DataFrame:
    """Return the rows that are awaiting processing and have attempts remaining."""
    return backlog.filter(is_waiting(include_failed) & ~is_exhausted())


def get_next_batch(
    backlog: DataFrame, limit: int = DEFAULT_BATCH_SIZE, include_failed: bool = False
) -> DataFrame:
    """Return the oldest eligible rows. Exhausted rows are excluded before the limit so they cannot block the queue."""
    return top_k(
        filter_eligible_rows(backlog, include_failed), _FIFO_SORT_COLUMNS, limit
    )


def fetch_list(
    backlog: DataFrame, include_failed: bool, scratch: ScratchSpace
) -> DataFrame:
    """Return all eligible rows with their 1-based FIFO queue position in `place`."""
    eligible = filter_eligible_rows(backlog, include_failed).select(
        "order_id", "processing_status", "attempts", "created_at"
    )
    numbered = with_preceding_weight(eligible, _FIFO_SORT_COLUMNS, F.lit(1), scratch)
    return numbered.select(
        "order_id", (F.col("weight_before") + 1).alias("place"), *eligible.columns[1:]
    )


def failure_causes(
    backlog: DataFrame, loadable_orders: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return the rows that have failed or would fail in the next backlog drain, with their root `cause`.

    The cause is `LOADABLE` if the order now has a valid document, otherwise the rejection reason of its latest
    rejected document, or `MISSING_DOCUMENT` if there is none. `attempts` is the projected count after that drain.
    """
    rejections = quarantine.groupBy("order_id").agg(
        F.count("*").alias("rejected"),
        F.max(F.struct("landed_at", "document_id", "verdict")).alias("latest"),
    )
    failed_before = F.col("processing_status") == FAILED
    attempts = F.col("attempts") + (~failed_before).cast("int")
    return (
        backlog.join(
            loadable_orders.select(
                "order_id", F.lit(LOADABLE).alias("cause")
            ).distinct(),
            "order_id",
            "left",
        )
        .filter(
            failed_before | (is_waiting(False) & ~is_exhausted() & F.isnull("cause"))
        )
        .join(rejections, "order_id", "left")
        .select(
            "order_id",
            failed_before.alias("failed_before"),
            attempts.alias("attempts"),
            F.coalesce("cause", "latest.verdict", F.lit(MISSING_DOCUMENT)).alias(
                "cause"
            ),
            F.coalesce("rejected", F.lit(0)).alias("rejected_documents"),
            F.col("latest.document_id").alias("last_rejected_id"),
            (attempts < MAX_ATTEMPTS).alias("can_retry"),
        )
    )


def apply_worker_results(
    backlog: DataFrame, results: DataFrame, attempts: Column, now: datetime
) -> DataFrame:
    """Return the backlog updated with a worker's `results` (`order_id`, `error`).

    Successful rows are removed. Rows with an error are marked as failed and get the new `attempts` value.
    Rows without a result are unchanged.
    """
    failure_updates = {
        "processing_status": F.lit(FAILED),
        "attempts": attempts,
        "last_error": F.left("result.error", F.lit(MAX_ERROR_LENGTH)),
        "updated_at": instant_literal(now),
    }
    has_error = F.col("result.error").isNotNull()
    return (
        backlog.join(
            results.select("order_id", F.struct("error").alias("result")),
            "order_id",
            "left",
        )
        .filter(F.col("result").isNull() | has_error)
        .withColumns(
            {
                name: F.when(has_error, value).otherwise(F.col(name))
                for name, value in failure_updates.items()
            }
        )
        .drop("result")
    )
