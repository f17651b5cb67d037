"""Shipping volume, lead time and cost reports by carrier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import total
from orderloom.functions.times import local_date
from orderloom.operators.ranking import SHORT_LIST, Limit, build_ranking_order, top_k
from orderloom.operators.scope import Scope
from orderloom.reports.measures import sum_columns


def shipping_breakdown(
    orders: DataFrame, shipments: DataFrame, scope: Scope, limit: Limit = None
) -> DataFrame:
    """Return the top carriers, delivery channels and SLAs by shipments. Order totals count once per shipment."""
    group_cols = ["carrier", "delivery_channel", "shipping_sla"]
    service_totals = (
        scope.children(orders, shipments, "total_value")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("shipments"),
            total("total_value").alias("revenue"),
            *sum_columns("shipping_value"),
        )
    )
    return top_k(
        service_totals,
        build_ranking_order(["shipments"], group_cols),
        SHORT_LIST.resolve(limit),
    )


def delivery_lead_time(
    orders: DataFrame, shipments: DataFrame, scope: Scope
) -> DataFrame:
    """Return estimated delivery lead times in days and average freight per carrier and SLA.

    Lead times exclude shipments whose estimate is null or before the order date. Percentiles are exact and
    computed from a histogram, so even the largest carrier needs only one row per distinct lead time.
    """
    group_cols = ["carrier", "shipping_sla"]
    lead_days = F.datediff(
        local_date("shipping_estimate_date", scope.zone), "local_date"
    )
    histogram = (
        scope.children(orders, shipments, "local_date")
        .withColumn("days", F.when(lead_days >= 0, lead_days))
        .groupBy(*group_cols, "days")
        .agg(
            F.count("*").alias("shipments"),
            F.count("days").alias("timed_shipments"),
            F.count("shipping_value").alias("priced"),
            F.sum("shipping_value").alias("freight"),
        )
    )
    service_window = Window.partitionBy(*group_cols)
    timed_count = F.sum("timed_shipments")

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("up_to_here") * 100 >= F.col("overall") * percent, F.col("days")
            )
        )

    return (
        histogram.withColumns(
            {
                "up_to_here": timed_count.over(service_window.orderBy("days")),
                "overall": timed_count.over(service_window),
            }
        )
        .groupBy(*group_cols)
        .agg(
            *sum_columns("shipments", "timed_shipments"),
            compute_percentile(50).alias("median_days"),
            compute_percentile(90).alias("p90_days"),
            F.try_divide(
                F.sum(F.col("days") * F.col("timed_shipments")), timed_count
            ).alias("avg_days"),
            F.try_divide(F.sum("freight"), F.sum("priced")).alias("avg_freight"),
        )
    )
