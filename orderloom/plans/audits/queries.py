"""Audit queries for the store and the landed input as of year end."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.audits import documents, freshness, integrity
from orderloom.ingest.listings import parse_order_headers
from orderloom.plans.common import read, create_working_store
from orderloom.plans.year_end import NOW, WHOLE_HISTORY
from orderloom.sources.published import publish_table
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.store import Store
from orderloom.sources.tables import (
    BACKLOG,
    DOCUMENTS,
    ITEMS,
    LIST_PAGES,
    ORDERS,
    PAYMENTS,
    SHIPMENTS,
)


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows checked and affected for each key and referential integrity rule."""
    return integrity.audit_store(
        Store.open(spark, create_working_store(spark, data_dir)),
        new_scratch_path(spark, "audit"),
    )


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose amounts do not reconcile with their child rows."""
    return integrity.find_amount_mismatches(
        *read(spark, data_dir, ORDERS, ITEMS, SHIPMENTS, PAYMENTS)
    )


def backlog_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stuck backlog entries and their causes."""
    return freshness.summarize_backlog_health(
        *read(spark, data_dir, BACKLOG, ORDERS), NOW
    )


def listing_store_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are missing from the store, stale, or no longer listed."""
    pages, orders = read(spark, data_dir, LIST_PAGES, ORDERS)
    return freshness.find_listing_mismatches(parse_order_headers(pages), orders)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly figures before and after applying the landed documents."""
    return freshness.preview_revenue_restatement(
        *read(spark, data_dir, DOCUMENTS, ORDERS), WHOLE_HISTORY
    )


def document_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the top-level fields of the landed documents by JSON type."""
    return documents.summarize_schema_drift(DOCUMENTS.read(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the status history of every order with documents and return the published table."""
    history = documents.build_status_history(DOCUMENTS.read(spark, data_dir))
    return publish_table(
        history, new_scratch_path(spark, "status-history"), "status_history"
    )
