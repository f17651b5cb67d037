"""Store maintenance: purge orders from other sales channels and compact tables for faster reads."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.defaults import MAIN_CHANNEL
from orderloom.functions.orders import is_off_channel
from orderloom.ingest.normalize import creation_month
from orderloom.jobs.outcomes import JobResult, finish_job
from orderloom.operators.merge import anti_join
from orderloom.operators.skew import disable_broadcast_if_large
from orderloom.sources.store import PendingVersion, Store
from orderloom.sources.tables import (
    GROWING_TABLES,
    MONTH_COLUMN,
    ORDER_TABLES,
    ORDERS,
    Table,
)

log = logging.getLogger(__name__)

KEPT = "kept"
DELETED = "deleted"


def purge_channels(
    spark: SparkSession, store_path: str, channel: str = MAIN_CHANNEL
) -> JobResult:
    """Delete the orders of any other channel or of none, with their lines, payments, shipments and promotions.

    The five tables are written anew for every month that holds such an order, so no current file keeps a purged
    row. Customers, addresses and the catalogue stay.
    """
    store = Store.open(spark, store_path)
    orders = store.read(ORDERS)
    should_purge = is_off_channel("sales_channel", channel)
    outcomes = orders.select(
        "order_id", F.when(should_purge, DELETED).otherwise(KEPT).alias("outcome")
    )
    if months := {
        month
        for (month,) in orders.filter(should_purge)
        .select(MONTH_COLUMN)
        .distinct()
        .collect()
    }:
        partition_orders = store.read(ORDERS, months=months)
        purged_ids = partition_orders.filter(should_purge).select("order_id")
        child_rows = {
            child: anti_join(store.read(child, months=months), purged_ids)
            for child in ORDERS.children
        }
        store = store.commit(
            rewrite={ORDERS: partition_orders.filter(~should_purge), **child_rows},
            months=months,
        )
    return finish_job(f"purge of orders outside channel {channel!r}", store, outcomes)


def compact(
    spark: SparkSession, store_path: str, tables: Sequence[Table] = GROWING_TABLES
) -> Store:
    """Compact the fragmented data in `tables` so that reads need no join. Table contents are unchanged.

    Orders are compacted together with their child rows, and only in month partitions written more than once.
    Adopted orders are moved into their month partitions, which enables partition pruning in reports.
    """
    store = Store.open(spark, store_path)
    pending_version = PendingVersion(store)
    if set(tables) & set(ORDER_TABLES):
        if months := set().union(
            *(store.files_of(table).fragmented_months() for table in ORDER_TABLES)
        ):
            pending_version.write(
                rewrite={
                    table: _rebalance_by_month(store, table, months)
                    for table in ORDER_TABLES
                },
                months=months,
            )
    other_tables = [
        table
        for table in tables
        if table not in ORDER_TABLES and store.files_of(table).fragmented_months()
    ]
    pending_version.write(
        rewrite={table: store.read(table).hint("rebalance") for table in other_tables}
    )
    store = pending_version.publish()
    log.info("compacted the store; version %d", store.version)
    return store


def _rebalance_by_month(
    store: Store, table: Table, months: set[date | None]
) -> DataFrame:
    """Rebalance `months` for evenly sized output files. Unlike a repartition, a rebalance splits skewed months."""
    if table == ORDERS:
        orders = store.read(ORDERS, months=months).withColumn(
            MONTH_COLUMN, creation_month()
        )
        return orders.hint("rebalance", MONTH_COLUMN).sortWithinPartitions(
            MONTH_COLUMN, "creation_date"
        )
    order_months = disable_broadcast_if_large(
        store.read(ORDERS, months=[None]).select("order_id", creation_month())
    )
    unpartitioned_rows = (
        store.read(table, months=months & {None})
        .drop(MONTH_COLUMN)
        .join(order_months, "order_id", "left")
    )
    return (
        store.read(table, months=months - {None})
        .unionByName(unpartitioned_rows)
        .hint("rebalance", MONTH_COLUMN)
    )
