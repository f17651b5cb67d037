"""Approximate metrics computed from bounded-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.times import period_start
from orderloom.operators.scope import Scope
from orderloom.reports.measures import sum_columns

# A HyperLogLog (HLL) sketch with 2**14 registers uses at most 16 KB and has a relative error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
PERCENTILES = (25, 50, 75, 90, 99)

# SKUs are hashed into shards. Each tracks up to MAX_TRACKED_SKUS, with a count error under 0.05% of its lines.
SKU_SHARDS = 16
MAX_TRACKED_SKUS = 6_000


def build_daily_buyer_sketches(orders: DataFrame, scope: Scope) -> DataFrame:
    """Return the exact daily count of orders with a customer and a mergeable HLL sketch of those customers."""
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias(
        "buyers"
    )
    return (
        scope.customer_orders(orders)
        .groupBy("local_date")
        .agg(F.count("*").alias("orders"), buyer_sketch)
    )


def estimate_distinct_buyers(sketches: DataFrame, grain: str) -> DataFrame:
    """Merge daily sketches into order counts and estimated distinct `customers` per day, week, month or year."""
    by_period = sketches.groupBy(
        period_start("local_date", grain).alias("period_start")
    )
    return by_period.agg(
        *sum_columns("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
    )


def order_value_quantiles(
    orders: DataFrame, scope: Scope, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Return approximate order value percentiles, one row per month and percentile."""
    quantiles = F.percentile_approx(
        "total_value", [percentile / 100 for percentile in percentiles], RANK_ACCURACY
    )
    return (
        scope.orders(orders)
        .filter(F.col("total_value").isNotNull())
        .groupBy(period_start("local_date", "month").alias("order_month"))
        .agg(
            F.count("*").alias("orders"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("values"),
        )
        .select(
            "order_month",
            "orders",
            F.explode("values").alias("percentile_no", "order_value"),
        )
        .select("order_month", "percentile_no", "orders", "order_value")
    )


def estimate_frequent_skus(items: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all SKUs on at least `min_share` of order lines, possibly including some just below the threshold.

    Counts come from frequent-items sketches, so no task holds a count for every SKU. The unpartitioned window
    that computes the total reads only one row per shard.
    """
    share_threshold = 0.9 * min_share
    top_skus = F.call_function(
        "approx_top_k",
        "sku_id",
        F.lit(int(1 / share_threshold) + 1),
        F.lit(MAX_TRACKED_SKUS),
    )
    shards = (
        items.filter(F.col("sku_id").isNotNull())
        .groupBy(F.pmod(F.xxhash64("sku_id"), F.lit(SKU_SHARDS)))
        .agg(top_skus.alias("leaders"), F.count("*").alias("lines"))
    )
    return (
        shards.withColumn("total_lines", F.sum("lines").over(Window.partitionBy()))
        .select(F.inline("leaders").alias("sku_id", "estimated_lines"), "total_lines")
        .filter(F.col("estimated_lines") >= F.col("total_lines") * share_threshold)
    )
