"""Queries that run each job against an isolated store and return its outcomes with the resulting store state."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import total
from orderloom.functions.times import instant_literal
from orderloom.ingest import backlog
from orderloom.ingest.documents import INSERTED, REJECTION_REASONS, STALE, UPDATED
from orderloom.ingest.listings import IngestMode
from orderloom.jobs import backfill, direct, emails, load, maintenance, queued
from orderloom.jobs.outcomes import JobResult, summarize_outcomes
from orderloom.operators.merge import union_with_label
from orderloom.plans.common import (
    ROW_COUNT_COLUMNS,
    read_orders_with_row_counts,
    read,
    create_working_store,
)
from orderloom.plans.year_end import LAST_QUARTER, NOW
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.tables import (
    BACKLOG,
    CONTESTED_EMAILS,
    CUSTOMERS,
    DOCUMENTS,
    LIST_PAGES,
    MONTH_COLUMN,
    ORDER_TABLES,
    ORDERS,
    PRODUCTS,
    PROFILES,
    PROMOTIONS,
    SKUS,
    STORE_TABLES,
    Table,
)

REPAIR_TRIAL_SIZE = 100
EARLIER_LOAD_TIME = datetime(2019, 12, 27)


def load_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents and return their outcomes, with the order's child row counts for each applied document."""
    run = load.load_documents(
        spark,
        create_working_store(spark, data_dir),
        *_read_landing_tables(spark, data_dir),
        NOW
    )
    return _with_stored_state(
        run, list(ROW_COUNT_COLUMNS.values()), F.col("outcome").isin(INSERTED, UPDATED)
    )


def load_refusing_email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load and return each document's outcome, with the email and its owner for email conflicts."""
    store_path = create_working_store(spark, data_dir)
    run = load.load_documents(
        spark,
        store_path,
        *_read_landing_tables(spark, data_dir),
        NOW,
        refuse_email_conflicts=True
    )
    is_conflict = F.col("outcome") == load.EMAIL_CONFLICT
    conflicts = run.outcomes.filter(is_conflict).join(
        run.store.read(CONTESTED_EMAILS), "order_id", "left"
    )
    return run.outcomes.filter(~is_conflict).unionByName(
        conflicts, allowMissingColumns=True
    )


def load_successive_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two batches split by landing time, and return each order's outcome and state after each batch."""
    store_path, (documents, profiles) = create_working_store(
        spark, data_dir
    ), _read_landing_tables(spark, data_dir)
    in_first_batch = F.col("landed_at") < instant_literal(EARLIER_LOAD_TIME)
    state_cols = [
        "status",
        "last_change",
        "item_rows",
        "shipping_address_id",
        "created_at",
        "updated_at",
    ]

    def load_batch(condition: Column, now: datetime) -> DataFrame:
        run = load.load_documents(
            spark, store_path, documents.filter(condition), profiles, now
        )
        order_outcomes = run.outcomes.filter(
            F.col("outcome").isin(STALE, UPDATED, INSERTED)
        ).drop("document_id")
        return _with_stored_state(replace(run, outcomes=order_outcomes), state_cols)

    return union_with_label(
        "batch_no",
        {
            1: load_batch(in_first_batch, EARLIER_LOAD_TIME),
            2: load_batch(~in_first_batch, NOW),
        },
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents and return a run summary for operators, with the count and share of each outcome."""
    run = load.load_documents(
        spark,
        create_working_store(spark, data_dir),
        *_read_landing_tables(spark, data_dir),
        NOW
    )
    return summarize_outcomes(
        run.outcomes, (*REJECTION_REASONS, load.SUPERSEDED, STALE, UPDATED, INSERTED)
    )


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents into an empty store and return the row count of each of its nine tables."""
    store = load.load_documents(
        spark,
        new_scratch_path(spark, "store"),
        *_read_landing_tables(spark, data_dir),
        NOW
    ).store
    row_count = F.count("*").alias("row_count")
    return union_with_label(
        "table_name",
        {table.name: store.read(table).agg(row_count) for table in STORE_TABLES},
    )


def refresh_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every stored order and return its outcome with its resulting status, coupon and promotion totals."""
    run = load.refresh_orders(
        spark,
        create_working_store(spark, data_dir),
        *_read_landing_tables(spark, data_dir),
        NOW
    )
    measures = [
        F.count("*").alias("promotion_rows"),
        total("discount_value").alias("promotion_discount"),
    ]
    promotions = run.store.read(PROMOTIONS).groupBy("order_id").agg(*measures)
    return (
        run.outcomes.join(
            run.store.read(ORDERS).select("order_id", "status", "coupon"), "order_id"
        )
        .join(promotions, "order_id", "left")
        .fillna(0, ["promotion_rows", "promotion_discount"])
    )


def ingest_recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the orders of the last 30 days and return each order's outcome and stored state."""
    return _with_stored_state(
        _ingest(spark, data_dir, IngestMode.RECENT),
        ["status", "last_change", "item_rows"],
    )


def ingest_rescan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load missing orders since the oldest stored one; return listed orders' outcomes and inserted orders' state."""
    return _with_inserted_order(_ingest(spark, data_dir, IngestMode.RESCAN))


def ingest_backfill_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 30 days before the oldest stored order; return the outcomes and inserted orders' state."""
    return _with_inserted_order(_ingest(spark, data_dir, IngestMode.BACKFILL))


def backfill_until_exhausted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill until the listings are exhausted and return the time range and outcome counts of each pass."""
    inputs = read(spark, data_dir, LIST_PAGES, DOCUMENTS, PROFILES)
    listing_ranges, run = backfill.backfill_history(
        spark, create_working_store(spark, data_dir), *inputs, NOW
    )
    range_structs = [
        F.struct(
            F.lit(pass_no),
            instant_literal(listing_range.start),
            instant_literal(listing_range.end),
        )
        for pass_no, listing_range in enumerate(listing_ranges, 1)
    ]
    outcome_by_col = {
        "skipped": direct.SKIPPED,
        "missing": load.MISSING_DOCUMENT,
        "inserted": INSERTED,
    }
    counts = run.outcomes.groupBy(F.col("pass_no").alias("round_no")).agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(name)
            for name, outcome in outcome_by_col.items()
        )
    )
    passes = spark.tvf.inline(F.array(*range_structs)).toDF(
        "round_no", "range_start", "range_end"
    )
    return passes.join(counts, "round_no", "left").fillna(0)


def queue_listed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge, enqueue the last quarter's orders, and return the backlog with new rows flagged."""
    pages = LIST_PAGES.read(spark, data_dir)
    run = queued.queue_orders(
        spark, create_working_store(spark, data_dir), pages, NOW, *LAST_QUARTER
    )["queue"]
    backlog_df = run.store.read(BACKLOG).drop("last_error", "updated_at")
    is_new = F.col("outcome").eqNullSafe(queued.QUEUED).alias("is_new")
    return backlog_df.join(run.outcomes, "order_id", "left").select(
        *backlog_df.columns, is_new
    )


def next_backlog_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next backlog batch a worker would process, with and without failed rows."""
    backlog_df = BACKLOG.read(spark, data_dir).select(
        "order_id", "processing_status", "attempts", "created_at"
    )
    return union_with_label(
        "include_failed",
        {
            flag: backlog.get_next_batch(backlog_df, include_failed=flag)
            for flag in (False, True)
        },
    )


def process_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the pending rows and return each backlog row's outcome, post-drain state and stored order."""
    return _with_post_drain_state(
        queued.drain_backlog(
            spark,
            create_working_store(spark, data_dir),
            *_read_landing_tables(spark, data_dir),
            NOW
        )
    )


def drain_refusing_email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict drain and return each backlog row's outcome, post-drain state, stored order and line count."""
    store_path = create_working_store(spark, data_dir)
    run = queued.drain_backlog(
        spark,
        store_path,
        *_read_landing_tables(spark, data_dir),
        NOW,
        refuse_email_conflicts=True
    )
    return _with_post_drain_state(run).join(
        _with_stored_state(run, ["item_rows"]).drop("outcome"), "order_id"
    )


def backlog_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the last quarter's orders, then publish all due rows for the fetcher, with and without failed rows."""
    store_path = create_working_store(spark, data_dir)
    queued.queue_orders(
        spark,
        store_path,
        LIST_PAGES.read(spark, data_dir),
        NOW,
        *LAST_QUARTER,
        purge=False
    )
    publish = partial(queued.publish_fetch_list, spark, store_path)
    return union_with_label(
        "include_failed",
        {
            flag: publish(new_scratch_path(spark, "fetch-list"), flag)
            for flag in (False, True)
        },
    )


def backlog_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog rows that a drain would leave in the failed state, with their root causes."""
    return queued.explain_failures(
        spark, create_working_store(spark, data_dir), DOCUMENTS.read(spark, data_dir)
    )


def retry_failed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the pending and failed rows and return each backlog row's outcome, post-drain state and stored order."""
    store_path = create_working_store(spark, data_dir)
    return _with_post_drain_state(
        queued.drain_backlog(
            spark,
            store_path,
            *_read_landing_tables(spark, data_dir),
            NOW,
            include_failed=True
        )
    )


def resume_stopped_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a crashed worker's rows; return each row's outcome, attempt count (if still queued) and stored order."""
    run = queued.resume_backlog(
        spark,
        create_working_store(spark, data_dir),
        *_read_landing_tables(spark, data_dir),
        NOW
    )
    attempts = run.store.read(BACKLOG).select("order_id", "attempts")
    state = _with_stored_state(run, ["status", "last_change", "item_rows"]).join(
        attempts, "order_id", "left"
    )
    return state.select(
        "order_id", "outcome", "attempts", *_stored_version_columns(), "item_rows"
    )


def queued_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge, enqueue the last quarter and drain, then return the count and share of each outcome per stage."""
    inputs = read(spark, data_dir, LIST_PAGES, DOCUMENTS, PROFILES)
    runs = queued.run_queued_ingest(
        spark, create_working_store(spark, data_dir), *inputs, NOW, *LAST_QUARTER
    )
    outcomes_by_stage = {
        "purge": (maintenance.KEPT, maintenance.DELETED),
        "queue": (queued.ALREADY_QUEUED, queued.QUEUED),
        "drain": (queued.PROCESSED, queued.FAILED, queued.UNTOUCHED),
    }
    return union_with_label(
        "stage",
        {
            stage: summarize_outcomes(run.outcomes, outcomes_by_stage[stage])
            for stage, run in runs.items()
        },
    )


def purge_off_channel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the orders outside the main channel and return each table's row counts before and after."""
    store = maintenance.purge_channels(
        spark, create_working_store(spark, data_dir)
    ).store

    def compare_row_counts(table: Table) -> DataFrame:
        is_after = F.col("is_after")
        order_count = (
            F.count_distinct(F.when(is_after, F.col("order_id")))
            if table in ORDER_TABLES
            else F.lit(None)
        )
        return union_with_label(
            "is_after", {False: table.read(spark, data_dir), True: store.read(table)}
        ).agg(
            F.count_if(~is_after).alias("rows_before"),
            (F.count_if(~is_after) - F.count_if(is_after)).alias("rows_deleted"),
            F.count_if(is_after).alias("rows_after"),
            order_count.cast("long").alias("orders_after"),
        )

    return union_with_label(
        "table_name",
        {
            table.name: compare_row_counts(table)
            for table in (*ORDER_TABLES, CUSTOMERS, PRODUCTS, SKUS)
        },
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the orders and their child tables by month and return the row count of each written partition."""
    store = maintenance.compact(
        spark, create_working_store(spark, data_dir), ORDER_TABLES
    )
    rows = union_with_label(
        "table_name",
        {table.name: store.read(table).select(MONTH_COLUMN) for table in ORDER_TABLES},
    )
    return rows.groupBy("table_name", MONTH_COLUMN).agg(F.count("*").alias("row_count"))


def newest_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with masked emails that a trial repair would select, with the total candidate count."""
    customers = CUSTOMERS.read(spark, data_dir)
    candidate_count = F.lit(emails.find_repair_candidates(customers).count()).cast(
        "long"
    )
    return emails.find_repair_candidates(customers, limit=REPAIR_TRIAL_SIZE).withColumn(
        "candidates", candidate_count
    )


def repair_masked_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair all masked emails and return each candidate's outcome, with their email before and after."""
    return emails.repair_emails(
        spark,
        create_working_store(spark, data_dir),
        PROFILES.read(spark, data_dir),
        NOW,
    ).outcomes


def export_masked_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the masked emails as JSON, and read them back with the manifest's total."""
    export = emails.export_masked_emails(
        CUSTOMERS.read(spark, data_dir), new_scratch_path(spark, "masked-emails"), NOW
    )
    items = export.read("items").toDF("customer_id", "masked_email", "candidate_email")
    return items.withColumn("total", F.lit(export.manifest["total"]).cast("long"))


def _read_landing_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read(spark, data_dir, DOCUMENTS, PROFILES)


def _ingest(spark: SparkSession, data_dir: str, mode: IngestMode) -> JobResult:
    inputs = read(spark, data_dir, LIST_PAGES, DOCUMENTS, PROFILES)
    return direct.ingest_orders(
        spark, create_working_store(spark, data_dir), *inputs, NOW, mode
    )


def _with_stored_state(
    run: JobResult, columns: list[str], condition: Column | None = None
) -> DataFrame:
    """Join the stored order's `columns` to each outcome. If `condition` is given, only matching rows are enriched."""
    enriched = run.outcomes if condition is None else run.outcomes.filter(condition)
    count_cols = {
        child: name for child, name in ROW_COUNT_COLUMNS.items() if name in columns
    }
    state = read_orders_with_row_counts(
        run.store, enriched.select("order_id"), tuple(count_cols)
    )
    enriched = enriched.join(
        state.select("order_id", *columns), "order_id", "left"
    ).fillna(0, [*count_cols.values()])
    if condition is None:
        return enriched
    return run.outcomes.filter(~condition).unionByName(
        enriched, allowMissingColumns=True
    )


def _with_inserted_order(run: JobResult) -> DataFrame:
    return _with_stored_state(
        run, ["status", "creation_date", "item_rows"], F.col("outcome") == INSERTED
    )


def _stored_version_columns() -> list[Column]:
    return [
        F.col("status").alias("stored_status"),
        F.col("last_change").alias("stored_last_change"),
    ]


def _with_post_drain_state(run: JobResult) -> DataFrame:
    remaining = run.store.read(BACKLOG).select(
        "order_id", "processing_status", "attempts", "last_error"
    )
    stored = run.store.read(ORDERS, only=run.outcomes.select("order_id")).select(
        "order_id", *_stored_version_columns()
    )
    return run.outcomes.join(remaining, "order_id", "left").join(
        stored, "order_id", "left"
    )
