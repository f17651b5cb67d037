"""Timestamp and calendar date utilities.

An instant is a `timestamp_ntz` value in UTC. Every expression here uses an explicit time zone, so results
do not depend on the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
_SECONDS_PER_DAY = 24 * 60 * 60

# Components of the ISO 8601 timestamp formats used by the upstream API.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"T\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d{1,7})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def instant_literal(dt: datetime) -> Column:
    """Return `dt` as a UTC `timestamp_ntz` literal. `F.lit` would interpret it in the system time zone."""
    return F.expr(f"timestamp_ntz '{to_naive_utc(dt).isoformat()}'")


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware Spark timestamp to an instant, truncated to milliseconds."""
    return F.timestamp_add(
        "MILLISECOND", F.unix_millis(timestamp), instant_literal(EPOCH)
    )


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset into an instant, truncated to milliseconds.

    Date-only strings parse as midnight UTC; any other format returns null. The format is validated first
    because Spark's cast would also accept a bare year or a timestamp without an offset, and interpret it in
    the session time zone.
    """
    text = as_column(text)
    normalized = (
        F.when(
            text.rlike(
                rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(
            text.rlike(
                rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}\z"
            ),
            F.regexp_replace(text, _HOUR_MINUTE_PATTERN, "$0:00"),
        )
    )
    return to_instant(normalized.try_cast("timestamp"))


def local_date(instant: ColumnOrName, time_zone: str) -> Column:
    """Return the calendar date of an instant in `time_zone`.

    `convert_timezone` would be simpler, but it looks up both time zones for every row, which takes several
    times as long as the rest of a report's scan.
    """
    local_timestamp = F.from_utc_timestamp(
        F.timestamp_seconds(seconds_between(instant_literal(EPOCH), instant)), time_zone
    )
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local_timestamp) / _SECONDS_PER_DAY)
    )


def period_start(day: ColumnOrName, grain: str) -> Column:
    """Truncate `day` to the start of its week (Monday), month or year. Any other grain leaves it unchanged."""
    return F.trunc(day, grain) if grain in ("week", "month", "year") else as_column(day)


def period_label(day: ColumnOrName, grain: str) -> Column:
    """Format the period's start date as 'YYYY-MM-DD'."""
    return period_start(day, grain).cast("string")


def truncate_to_hour(instant: ColumnOrName) -> Column:
    """Truncate an instant to the start of its UTC hour."""
    midnight = as_column(instant).cast("date").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(instant), midnight)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("long")


def is_older_version(left: list[ColumnOrName], right: list[ColumnOrName]) -> Column:
    """Check whether version `left` precedes `right`, comparing field by field with nulls first. Never null."""

    def to_version_struct(parts: list[ColumnOrName]) -> Column:
        return F.struct(
            *(as_column(part).alias(f"part_{n}") for n, part in enumerate(parts))
        )

    return to_version_struct(left) < to_version_struct(right)
