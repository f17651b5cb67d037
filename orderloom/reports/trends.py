"""Period-over-period and rolling sales reports. Unpartitioned windows run over a spine with one row per period."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.defaults import LOOKBACK_DAYS
from orderloom.functions.money import rounded_average
from orderloom.functions.times import period_start
from orderloom.operators.calendar import (
    build_date_spine,
    zero_fill_spine,
    build_month_spine,
)
from orderloom.operators.scope import Scope
from orderloom.reports.measures import orders_and_revenue, sum_columns


def period_comparison(orders: DataFrame, scope: Scope) -> DataFrame:
    """Return monthly sales with MoM and YoY revenue growth, extending the scope to the start of its first month."""
    start, end = scope.first_date(), scope.last_date()
    lookback_start = date(start.year - 1, start.month, 1)
    by_month = (
        scope.since(lookback_start)
        .orders(orders)
        .groupBy(period_start("local_date", "month").alias("period_start"))
    )
    series = zero_fill_spine(
        build_month_spine(orders.sparkSession, lookback_start, end),
        by_month.agg(*orders_and_revenue()),
    )

    def lag_revenue(months_back: int) -> Column:
        return F.lag("revenue", months_back).over(Window.orderBy("period_start"))

    def compute_growth(months_back: int) -> Column:
        return F.try_divide(
            F.col("revenue") - lag_revenue(months_back), lag_revenue(months_back)
        )

    return series.select(
        "*",
        lag_revenue(1).alias("previous_month_revenue"),
        lag_revenue(12).alias("previous_year_revenue"),
        compute_growth(1).alias("mom_growth"),
        compute_growth(12).alias("yoy_growth"),
    ).filter(F.col("period_start") >= F.lit(start.replace(day=1)))


def rolling_summary(
    orders: DataFrame, scope: Scope, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return rolling sales metrics for each date in scope, covering that date and the preceding `days` days.

    To avoid replicating orders across windows, each customer's daily totals emit a positive delta on entering
    the window and a negative delta on expiry. A running sum of the deltas gives each window's totals. A customer
    is counted again only once their previous order date has expired, which keeps the distinct count exact.
    """
    start, end = scope.first_date(), scope.last_date()
    lookback_start = start - timedelta(days=days)
    measures = ("orders", "customers", "revenue")
    daily_totals = (
        scope.since(lookback_start)
        .orders(orders)
        .groupBy("customer_id", "local_date")
        .agg(*orders_and_revenue())
    )
    expiry_date = F.date_add("local_date", days + 1)
    previous_expiry_date = F.lag(expiry_date).over(
        Window.partitionBy("customer_id").orderBy("local_date")
    )
    customer_delta = F.col("customer_id").isNotNull().cast("long")
    zero = F.lit(0).cast("long")

    def build_delta(as_of: Column, *amounts: Column) -> Column:
        return F.struct(
            as_of.alias("as_of"),
            *(amount.alias(name) for name, amount in zip(measures, amounts))
        )

    deltas = F.array(
        build_delta(F.col("local_date"), F.col("orders"), zero, F.col("revenue")),
        build_delta(F.col("enters"), zero, customer_delta, zero),
        build_delta(expiry_date, -F.col("orders"), -customer_delta, -F.col("revenue")),
    )
    daily_deltas = (
        daily_totals.withColumn(
            "enters", F.greatest("local_date", previous_expiry_date)
        )
        .select(F.inline(deltas))
        .groupBy("as_of")
        .agg(*sum_columns(*measures))
    )
    return (
        zero_fill_spine(
            build_date_spine(orders.sparkSession, lookback_start, end, "as_of"),
            daily_deltas,
        )
        .select(
            "as_of",
            *(
                F.sum(name).over(Window.orderBy("as_of")).alias(name)
                for name in measures
            )
        )
        .filter(F.col("as_of") >= F.lit(start))
        .withColumn("avg_order_value", rounded_average("revenue", "orders"))
    )
