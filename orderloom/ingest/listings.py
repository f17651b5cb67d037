"""Order discovery from upstream listings, and the time ranges to ingest."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import StrEnum
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import integer_divide
from orderloom.functions.text import blank_to_null
from orderloom.functions.times import (
    instant_literal,
    to_naive_utc,
    parse_instant,
    seconds_between,
)
from orderloom.operators.calendar import zero_fill_spine, build_index_range

SLICE_DURATION = timedelta(days=1)


class IngestMode(StrEnum):
    """Order selection mode for a direct ingest."""

    RECENT = "recent"
    RESCAN = "rescan"
    BACKFILL = "backfill"

    @classmethod
    def from_switches(cls, rescan: bool, backfill: bool) -> Self:
        """Resolve the mode from command-line flags. `rescan` takes precedence if both are set."""
        return cls.RESCAN if rescan else cls.BACKFILL if backfill else cls.RECENT


@dataclass(frozen=True)
class ListingRange:
    """Half-open UTC range [`start`, `end`) of order creation times, spanning a whole number of 24-hour slices."""

    start: datetime
    end: datetime

    @classmethod
    def covering(cls, first: datetime, last: datetime) -> Self:
        """Build a range from `first` through the day starting at `last`, rounded up to whole slices."""
        first = to_naive_utc(first)
        last = to_naive_utc(last)
        num_slices = -((first - last - SLICE_DURATION) // SLICE_DURATION)
        return cls(first, first + max(num_slices, 0) * SLICE_DURATION)

    @classmethod
    def for_mode(
        cls,
        mode: IngestMode,
        earliest_creation_time: datetime | None,
        days: int,
        now: datetime,
    ) -> Self:
        """Build the range for an ingest mode.

        `RECENT` covers the last `days`, `RESCAN` everything since the oldest stored order, and `BACKFILL` the
        `days` before that order. If the store is empty, every mode covers the last `days`.
        """
        if earliest_creation_time and mode is IngestMode.RESCAN:
            return cls.covering(earliest_creation_time, now)
        return cls.between(
            None,
            earliest_creation_time if mode is IngestMode.BACKFILL else None,
            days,
            now,
        )

    @classmethod
    def between(
        cls, first: datetime | None, last: datetime | None, days: int, now: datetime
    ) -> Self:
        """Build a range from optional bounds: `last` defaults to `now` and `first` to `days` before `last`."""
        if days <= 0:
            raise ValueError(f"days must be positive, not {days}")
        last = last or now
        return cls.covering(first or last - timedelta(days=days), last)

    @property
    def slices(self) -> int:
        return (self.end - self.start) // SLICE_DURATION

    def holds(self, timestamp_column: str = "creation_date") -> Column:
        """Check whether `timestamp_column` falls within the range."""
        return (F.col(timestamp_column) >= instant_literal(self.start)) & (
            F.col(timestamp_column) < instant_literal(self.end)
        )

    def __str__(self) -> str:
        return f"[{self.start.isoformat()}, {self.end.isoformat()})"


class OrderSelection(NamedTuple):
    """A time range and one row per order `listed` in it, with `is_wanted` flagging the orders to fetch."""

    span: ListingRange
    listed: DataFrame


def parse_order_headers(pages: DataFrame) -> DataFrame:
    """Explode listing pages into one typed row per header with an order id. Orders are not deduplicated."""
    headers = pages.select(
        "list_page_id",
        "landed_at",
        "paging",
        F.posexplode("headers").alias("header_pos", "header"),
    )
    string_fields = ("order_id", "order_sequence", "status", "sales_channel")
    return headers.filter(F.col("header.order_id") != "").select(
        "list_page_id",
        "header_pos",
        "paging.current_page",
        *(blank_to_null(f"header.{name}").alias(name) for name in string_fields),
        *(
            parse_instant(f"header.{name}").alias(name)
            for name in ("creation_date", "last_change")
        ),
        F.col("landed_at").alias("listed_at"),
    )


def select_orders(
    headers: DataFrame, orders: DataFrame, mode: IngestMode, days: int, now: datetime
) -> OrderSelection:
    """Compute the range for `mode` from the stored `orders` and select the orders listed in it across all channels."""
    listing_range = ListingRange.for_mode(
        mode,
        None if mode is IngestMode.RECENT else get_earliest_creation_time(orders),
        days,
        now,
    )
    listed_orders = headers.filter(listing_range.holds()).select("order_id").distinct()
    if mode is IngestMode.RECENT:
        return OrderSelection(
            listing_range, listed_orders.withColumn("is_wanted", F.lit(True))
        )
    return OrderSelection(
        listing_range,
        flag_stored(listed_orders, orders).select(
            "order_id", (~F.col("is_stored")).alias("is_wanted")
        ),
    )


def sort_for_refresh(orders: DataFrame) -> DataFrame:
    """Sort all stored orders into fetch order for a refresh: `creation_date` descending, nulls first."""
    return orders.select("order_id", "creation_date").orderBy(
        F.desc_nulls_first("creation_date"), "order_id"
    )


def flag_stored(listed_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Add an `is_stored` flag to `listed_orders`, which must be unique by `order_id`."""
    stored = orders.select("order_id", F.lit(True).alias("is_stored"))
    return listed_orders.join(stored, "order_id", "left").fillna({"is_stored": False})


def get_earliest_creation_time(orders: DataFrame) -> datetime | None:
    """Return the earliest creation time across all channels, or None if no order has one."""
    return orders.agg(F.min("creation_date")).first()[0]


def summarize_daily_slices(
    headers: DataFrame, orders: DataFrame, listing_range: ListingRange
) -> DataFrame:
    """Count headers, distinct orders and unstored orders per slice of `listing_range`, including empty slices."""
    start = instant_literal(listing_range.start)
    slice_no = integer_divide(
        seconds_between(start, "creation_date"),
        F.lit(int(SLICE_DURATION.total_seconds())),
    )
    header_counts = (
        headers.filter(listing_range.holds())
        .groupBy(slice_no.cast("int").alias("slice_no"), "order_id")
        .count()
    )
    slice_counts = (
        flag_stored(header_counts, orders)
        .groupBy("slice_no")
        .agg(
            F.sum("count").alias("headers"),
            F.count("*").alias("orders"),
            F.count_if(~F.col("is_stored")).alias("unstored_orders"),
        )
    )
    return zero_fill_spine(
        build_index_range(headers.sparkSession, listing_range.slices, "slice_no"),
        slice_counts,
    ).select(
        "slice_no",
        F.timestamp_add("DAY", "slice_no", start).alias("slice_start"),
        "headers",
        "orders",
        "unstored_orders",
    )
