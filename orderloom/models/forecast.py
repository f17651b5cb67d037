"""Forecast daily orders per sales channel as the channel's recent level times its day-of-week seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.calendar import zero_fill_spine
from orderloom.operators.scope import Scope
from orderloom.sources.published import Publication, publish
from orderloom.sources.scratch import ScratchSpace

HORIZON_DAYS = 28

# The level is the daily average over this trailing window. It also serves as the flat baseline forecast.
LEVEL_DAYS = 28

# Seasonality is estimated from the full history with exponentially decaying weights. Adding a pseudocount to each
# day of the week shrinks the seasonality of low-volume channels toward uniform.
HALF_LIFE_WEEKS = 26
PRIOR_ORDERS = 5


def forecast_daily_orders(
    orders: DataFrame,
    scope: Scope,
    cutoff_date: date,
    output_path: str,
    horizon_days: int = HORIZON_DAYS,
) -> Publication:
    """Publish the daily `forecast` starting at `cutoff_date`, and the `errors` per channel.

    All channels with an order before the cutoff are forecast in a single query. `errors` holds the mean absolute
    error (MAE) of the forecast and of the baseline against the stored orders for those days.
    """
    is_before_cutoff = F.col("days_ahead") < 0

    def sum_history(value: Column, *partition_cols: str) -> Column:
        return F.sum(F.when(is_before_cutoff, value).otherwise(0)).over(
            Window.partitionBy("sales_channel", *partition_cols)
        )

    weighted_orders = F.col("orders") * F.pow(
        2.0, F.floor(F.col("days_ahead") / 7) / HALF_LIFE_WEEKS
    )
    level = (
        sum_history(F.col("orders") * (F.col("days_ahead") >= -LEVEL_DAYS).cast("int"))
        / LEVEL_DAYS
    )
    seasonality = (sum_history(weighted_orders, "weekday") + PRIOR_ORDERS) / (
        sum_history(weighted_orders) / 7 + PRIOR_ORDERS
    )
    predictions = (
        _build_daily_series(orders, scope, cutoff_date, horizon_days)
        .withColumn("weekday", F.pmod("days_ahead", F.lit(7)))
        .withColumns({"baseline_orders": level, "forecast_orders": level * seasonality})
        .filter(~is_before_cutoff)
        .select(
            "sales_channel",
            F.date_add(F.lit(cutoff_date), "days_ahead").alias("forecast_date"),
            F.col("orders").alias("actual_orders"),
            "forecast_orders",
            "baseline_orders",
        )
    )
    with ScratchSpace(orders.sparkSession) as scratch:
        forecast = scratch.save(predictions)
        errors = forecast.groupBy("sales_channel").agg(
            F.avg(F.abs(F.col("forecast_orders") - F.col("actual_orders"))).alias(
                "forecast_error"
            ),
            F.avg(F.abs(F.col("baseline_orders") - F.col("actual_orders"))).alias(
                "baseline_error"
            ),
        )
        return publish(
            orders.sparkSession, output_path, {"forecast": forecast, "errors": errors}
        )


def _build_daily_series(
    orders: DataFrame, scope: Scope, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Count `orders` per channel and `days_ahead`. Past days without orders are omitted; the horizon is zero-filled."""
    days_ahead = F.datediff("local_date", F.lit(cutoff_date)).alias("days_ahead")
    channel_orders = scope.orders(orders).filter(F.col("sales_channel").isNotNull())
    daily_counts = channel_orders.groupBy("sales_channel", days_ahead).agg(
        F.count("*").alias("orders")
    )
    past_orders = F.sum(F.when(F.col("days_ahead") < 0, F.col("orders")))
    channel_totals = daily_counts.groupBy("sales_channel").agg(
        past_orders.alias("past")
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))).alias(
        "days_ahead"
    )
    horizon_counts = zero_fill_spine(
        channel_totals.filter(F.col("past") > 0).select("sales_channel", day_offsets),
        daily_counts,
    )
    return daily_counts.filter(F.col("days_ahead") < 0).unionByName(horizon_counts)
