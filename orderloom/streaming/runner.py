"""Shared streaming helpers for reading a landing directory and committing each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.sources.store import Store
from orderloom.sources.tables import Table
from orderloom.sources.versions import ConcurrentWriteError

MAX_CONFLICT_RETRIES = 3


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and compaction settings for a stream.

    Without an `interval` (such as '1 minute'), the stream processes all available data and stops. A batch reads
    all new files, or the oldest `max_files_per_batch`. Small files are compacted every `merge_after` batches.
    """

    interval: str | None = None
    max_files_per_batch: int | None = None
    merge_after: int = 30


def read_landing_stream(
    spark: SparkSession, table: Table, path: str, pace: TriggerConfig
) -> DataFrame:
    """Read the Parquet files in `path` as a stream, using the table's declared schema."""
    options = (
        {"maxFilesPerTrigger": pace.max_files_per_batch}
        if pace.max_files_per_batch
        else {}
    )
    return spark.readStream.schema(table.schema).options(**options).parquet(path)


def start_stream(
    stream: DataFrame,
    commit_batch: Callable[[Store, DataFrame], Store],
    store_path: str,
    checkpoint: str,
    pace: TriggerConfig,
    tables_to_compact: Sequence[Table] = (),
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `commit_batch`, which must update the store in a single commit.

    Spark redelivers a batch if it stopped between the store commit and its checkpoint commit. To skip such
    batches, each commit records the batch ID under the query ID, which is stable for the checkpoint's lifetime.
    On a write conflict, the batch is retried against the version that the other job committed.
    """
    spark = stream.sparkSession

    def commit_once(batch: DataFrame, batch_id: int) -> None:
        store = Store.open(spark, store_path)
        progress_key = f"last batch of stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if batch_id <= store.progress.get(progress_key, -1):
            return
        store = commit_batch(store.noting(progress_key, batch_id), batch)
        due_for_compaction = [
            table
            for table in tables_to_compact
            if store.files_of(table).unmerged_versions() >= pace.merge_after
        ]
        if due_for_compaction:
            store.merge_increments(due_for_compaction)

    def commit_with_retries(batch: DataFrame, batch_id: int) -> None:
        for _ in range(MAX_CONFLICT_RETRIES):
            with suppress(ConcurrentWriteError):
                return commit_once(batch, batch_id)
        return commit_once(batch, batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(commit_with_retries).start()
