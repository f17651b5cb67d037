"""Operations on time-ordered event sequences per key.

A window partitioned only by key would send all events of a hot key to one task. These functions split each
key's timeline into time buckets, process the buckets in parallel, and combine the results.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import total
from orderloom.functions.times import EPOCH, truncate_to_hour, instant_literal


def find_value_runs(
    events: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Find maximal runs of consecutive equal values per key. Event times must be non-null and unique per key.

    Returns the key, a 1-based `run_no`, the value, the start time (`starts`), the next run's start time (`ends`,
    null for the last run) and the event count (`events`). The input is read twice.
    """
    hour_window = Window.partitionBy(key_col, "_hour").orderBy(time_col)
    changed = F.lag(time_col).over(hour_window).isNull() | ~F.lag(value_col).over(
        hour_window
    ).eqNullSafe(F.col(value_col))
    partial_runs = (
        events.withColumn("_hour", truncate_to_hour(time_col))
        .withColumn("_changed", changed)
        .withColumn("_piece", F.count_if("_changed").over(hour_window))
        .groupBy(key_col, "_hour", "_piece", value_col)
        .agg(F.min(time_col).alias("starts"), F.count("*").alias("events"))
    )

    # An hour's first partial run continues the previous run if the preceding hour bucket ended on the same value.
    hourly_summary = partial_runs.groupBy(key_col, "_hour").agg(
        F.max("_piece").alias("pieces"),
        F.min_by(value_col, "_piece").alias("first"),
        F.max_by(value_col, "_piece").alias("last"),
    )
    key_window = Window.partitionBy(key_col).orderBy("_hour")
    continues_run = F.lag("_hour").over(key_window).isNotNull() & F.lag("last").over(
        key_window
    ).eqNullSafe(F.col("first"))
    offsets = hourly_summary.withColumn(
        "new_runs", F.col("pieces") - continues_run.cast("int")
    ).select(
        key_col,
        "_hour",
        (F.sum("new_runs").over(key_window) - F.col("pieces")).alias("_offset"),
    )

    # Emit each partial run twice: once for its own run, and once to supply the previous run's end time.
    is_own_run = F.col("_back") == 0
    return (
        partial_runs.join(offsets, [key_col, "_hour"])
        .withColumn("_back", F.explode(F.lit([0, 1])))
        .withColumn(
            "run_no", (F.col("_offset") + F.col("_piece") - F.col("_back")).cast("int")
        )
        .filter(F.col("run_no") > 0)
        .groupBy(key_col, "run_no")
        .agg(
            F.max(F.when(is_own_run, F.col(value_col))).alias(value_col),
            F.min(F.when(is_own_run, F.col("starts"))).alias("starts"),
            F.min(F.when(~is_own_run, F.col("starts"))).alias("ends"),
            F.sum(F.when(is_own_run, F.col("events"))).alias("events"),
        )
    )


def count_following_events(
    probes: DataFrame, events: DataFrame, key_col: str, time_col: str, span: timedelta
) -> DataFrame:
    """For each distinct probe, add the count of same-key `events` within `span` after it (bounds inclusive) and
    the earliest such event's time as `first_event`.

    A range join would pair every probe with every event. Instead, time is split into buckets of length `span`, so
    a probe's range covers the end of its own bucket and the start of the next, both computed as running totals.
    """
    event_counts = (
        events.groupBy(key_col, time_col)
        .agg(F.count("*").alias("events"))
        .withColumn("first_event", F.col(time_col))
    )
    markers = _marks(
        probes, F.col(time_col), F.col(time_col) + F.lit(span), span
    ).unionByName(
        _marks(event_counts, F.col(time_col), F.col(time_col), span),
        allowMissingColumns=True,
    )
    window = Window.partitionBy(key_col, "_stretch", "_direction").orderBy("_position")
    return (
        markers.withColumns(
            {
                "_seen": F.sum("events").over(window),
                "_first": F.min("first_event").over(window),
            }
        )
        .filter(F.col("events").isNull())
        .groupBy(*probes.columns)
        .agg(total("_seen").alias("events"), F.min("_first").alias("first_event"))
    )


def _marks(
    df: DataFrame, start_time: Column, end_time: Column, span: timedelta
) -> DataFrame:
    """Emit each row twice: for a backward scan of `start_time`'s bucket and a forward scan of `end_time`'s bucket."""

    def build_marker(timestamp: Column, direction: int) -> Column:
        epoch_seconds = (timestamp - instant_literal(EPOCH)).cast("decimal(18,6)")
        return F.struct(
            F.floor(epoch_seconds / int(span.total_seconds())).alias("_stretch"),
            F.lit(direction).alias("_direction"),
            (epoch_seconds if direction > 0 else -epoch_seconds).alias("_position"),
        )

    return df.select(
        "*", F.inline(F.array(build_marker(start_time, -1), build_marker(end_time, 1)))
    )
