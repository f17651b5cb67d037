"""Event sessionization and visit conversion reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.defaults import SHOP_TIMEZONE
from orderloom.functions.money import integer_divide
from orderloom.functions.times import EPOCH, instant_literal, local_date

VISIT_GAP = timedelta(minutes=30)


def sessionize_events(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Group a user's events less than `gap` apart into visits, each with its start, first view and last purchase.

    Events in the same time bucket of length `gap` always share a visit, so they are aggregated before the shuffle.
    The sort then handles at most one row per user and bucket, even for a crawler that generates most of the events.
    """
    gap_micros = gap // timedelta(microseconds=1)
    ts_micros = F.timestamp_diff("MICROSECOND", instant_literal(EPOCH), "ts")
    time_buckets = (
        events.dropna(subset=["user_id", "ts"])
        .groupBy(
            "user_id",
            integer_divide(
                ts_micros - F.pmod(ts_micros, F.lit(gap_micros)), F.lit(gap_micros)
            ).alias("slot"),
        )
        .agg(
            F.min("ts").alias("started_at"),
            F.min(ts_micros).alias("first"),
            F.max(ts_micros).alias("last"),
            F.min(F.when(F.col("event_type") == "view", F.col("ts"))).alias(
                "first_view"
            ),
            F.max(F.when(F.col("event_type") == "purchase", F.col("ts"))).alias(
                "last_purchase"
            ),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    return (
        time_buckets.withColumn(
            "after_gap", F.col("first") - F.lag("last").over(user_window) >= gap_micros
        )
        .withColumn("visit_no", F.count_if("after_gap").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.min("first_view").alias("first_view"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )


def visit_conversion(
    events: DataFrame, zone: str = SHOP_TIMEZONE, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Return visits, visitors and conversion rate by visit start date, with counts of visits that include a view,
    a purchase, or a view followed by a purchase."""
    return (
        sessionize_events(events, gap)
        .groupBy(local_date("started_at", zone).alias("local_date"))
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("user_id").alias("visitors"),
            F.count("first_view").alias("viewing_visits"),
            F.count("last_purchase").alias("purchasing_visits"),
            F.count_if(F.col("last_purchase") > F.col("first_view")).alias(
                "view_to_purchase_visits"
            ),
        )
        .withColumn("conversion_rate", F.col("purchasing_visits") / F.col("visits"))
    )
