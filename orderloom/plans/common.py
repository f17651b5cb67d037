"""Helpers shared by the preconfigured runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.merge import union_with_label
from orderloom.operators.skew import disable_broadcast_if_large
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.store import Store
from orderloom.sources.tables import (
    ITEMS,
    ORDERS,
    PAYMENTS,
    PROMOTIONS,
    SHIPMENTS,
    Table,
)

ROW_COUNT_COLUMNS = {
    ITEMS: "item_rows",
    PAYMENTS: "payment_rows",
    SHIPMENTS: "shipment_rows",
    PROMOTIONS: "promotion_rows",
}


def read(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from `data_dir`."""
    return [table.read(spark, data_dir) for table in tables]


def create_working_store(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch store initialized from the tables in `data_dir` and return its path."""
    return Store.adopt(spark, new_scratch_path(spark, "store"), data_dir).folder.path


def read_orders_with_row_counts(
    store: Store,
    keys: DataFrame | None = None,
    child_tables: tuple[Table, ...] = ORDERS.children,
) -> DataFrame:
    """Read the stored orders, optionally filtered by `keys`, with their row counts in each of `child_tables`."""
    count_cols = {ROW_COUNT_COLUMNS[table]: table for table in child_tables}
    child_df = union_with_label(
        "counted_in",
        {
            name: store.read(table, keys).select("order_id")
            for name, table in count_cols.items()
        },
    )
    counts = child_df.groupBy("order_id").agg(
        *(F.count_if(F.col("counted_in") == name).alias(name) for name in count_cols)
    )
    return (
        store.read(ORDERS, keys)
        .join(disable_broadcast_if_large(counts), "order_id", "left")
        .fillna(0, list(count_cols))
    )
