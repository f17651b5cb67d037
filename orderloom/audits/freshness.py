"""Freshness checks that measure the store's lag behind the upstream and the impact of pending updates."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import total
from orderloom.functions.times import instant_literal, period_start, is_older_version
from orderloom.ingest.backlog import is_exhausted
from orderloom.ingest.documents import get_documents_to_apply
from orderloom.ingest.normalize import amount_columns
from orderloom.operators.merge import get_latest_per_key, matching
from orderloom.operators.scope import Scope
from orderloom.sources.scratch import save

OVERDUE_THRESHOLD = timedelta(days=3)


def summarize_backlog_health(
    backlog: DataFrame, orders: DataFrame, now: datetime
) -> DataFrame:
    """Count backlog rows by status and error type, including their age and how many are already stored."""
    stored_orders = matching(orders, backlog.select("order_id")).select(
        "order_id", F.struct("last_change").alias("stored")
    )
    return (
        backlog.join(stored_orders, "order_id", "left")
        .groupBy(
            "processing_status",
            is_exhausted().alias("is_exhausted"),
            F.substring_index("last_error", " - ", 1).alias("error_kind"),
        )
        .agg(
            F.count("*").alias("backlog_rows"),
            F.count("stored").alias("already_stored"),
            F.count_if(F.col("stored.last_change") >= F.col("last_change")).alias(
                "already_current"
            ),
            F.min("created_at").alias("oldest_created_at"),
            F.count_if(
                F.col("created_at") < instant_literal(now - OVERDUE_THRESHOLD)
            ).alias("older_than_3_days"),
        )
    )


def find_listing_mismatches(headers: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile stored orders with their latest listing and return the mismatches, labelled by `finding`."""
    latest_headers = get_latest_per_key(
        headers, ["order_id"], ["last_change", "list_page_id", "header_pos"]
    )
    fields = ("status", "last_change")
    state = F.struct(*fields)
    listed = F.col("listed")
    stored = F.col("stored")
    finding = (
        F.when(stored.isNull(), "not_stored")
        .when(listed.isNull(), "not_listed")
        .when(
            is_older_version([stored["last_change"]], [listed["last_change"]]),
            "store_behind",
        )
        .when(
            is_older_version([listed["last_change"]], [stored["last_change"]]),
            "store_ahead",
        )
        .when(~listed["status"].eqNullSafe(stored["status"]), "status_differs")
    )
    comparison_cols = [
        F.col(side)[field].alias(f"{side}_{field}")
        for side in ("listed", "stored")
        for field in fields
    ]
    return (
        latest_headers.select("order_id", state.alias("listed"))
        .join(orders.select("order_id", state.alias("stored")), "order_id", "full")
        .select("order_id", finding.alias("finding"), *comparison_cols)
        .dropna(subset="finding")
    )


def preview_revenue_restatement(
    documents: DataFrame, orders: DataFrame, scope: Scope
) -> DataFrame:
    """Compare monthly order counts and revenue before and after a simulated load of `documents`.

    Nothing is written to the store. The "after" totals are the current totals, minus the versions that would be
    replaced, plus the incoming versions.
    """
    columns = ["order_id", "creation_date", "sales_channel", "status", "total_value"]
    docs_to_apply = get_documents_to_apply(documents, orders, sections=()).select(
        "*", *amount_columns()
    )
    incoming = save(
        docs_to_apply.withColumnRenamed("salesChannel", "sales_channel").select(
            *columns
        )
    )

    def add_weights(df: DataFrame, before_weight: int, after_weight: int) -> DataFrame:
        return df.select(
            *columns,
            F.lit(before_weight).alias("before"),
            F.lit(after_weight).alias("after"),
        )

    replaced = matching(orders, incoming.select("order_id"))
    weighted_orders = (
        add_weights(orders, 1, 1)
        .union(add_weights(replaced, 0, -1))
        .union(add_weights(incoming, 0, 1))
    )
    measures = [
        measure
        for side in ("before", "after")
        for measure in (
            total(side).alias(f"orders_{side}"),
            total(F.col(side) * F.col("total_value")).alias(f"revenue_{side}"),
        )
    ]
    return (
        scope.orders(weighted_orders)
        .groupBy(period_start("local_date", "month").alias("order_month"))
        .agg(*measures)
    )
