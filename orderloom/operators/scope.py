"""Which orders a report covers."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import MAXYEAR, MINYEAR, UTC, date, datetime, time, timedelta
from typing import Self
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.defaults import LOOKBACK_DAYS, MAIN_CHANNEL, SHOP_TIMEZONE
from orderloom.functions.times import instant_literal, local_date, to_naive_utc
from orderloom.sources.tables import MONTH_COLUMN

# No zone is this far from UTC.
_MAX_UTC_OFFSET = timedelta(days=1)


@dataclass(frozen=True)
class Scope:
    """Orders created on the dates `start` to `end` of `zone`, both inclusive, in one sales channel.

    A bound of None is open and a channel of None means all channels. Without `statuses` every status
    counts, cancelled orders included. Orders without a creation time are in no scope.
    """

    start: date | None = None
    end: date | None = None
    statuses: tuple[str, ...] = ()
    channel: str | None = MAIN_CHANNEL
    zone: str = SHOP_TIMEZONE

    @classmethod
    def from_request(
        cls,
        start: str | date | None = None,
        end: str | date | None = None,
        statuses: str | Iterable[str] | None = None,
        channel: str | None = MAIN_CHANNEL,
        zone: str = SHOP_TIMEZONE,
        now: datetime | None = None,
    ) -> Self:
        """The scope that a dashboard's loosely typed parameters ask for.

        A bound is a date, or an ISO time that stands for its date in `zone`. If it is missing or unreadable,
        the start is 30 days before today and the end is today, each regardless of the other. `statuses` may
        be one comma-separated text.
        """
        today = _to_local_date(now or datetime.now(UTC), zone)
        listed = statuses.split(",") if isinstance(statuses, str) else statuses or ()
        return cls(
            start=_normalize_bound(start, zone)
            or today - timedelta(days=LOOKBACK_DAYS),
            end=_normalize_bound(end, zone) or today,
            statuses=tuple(status.strip() for status in listed if status.strip()),
            channel=channel,
            zone=zone,
        )

    def first_date(self) -> date:
        """The start, for a report that cannot do without one."""
        if self.start is None:
            raise ValueError("this report needs a scope with a start")
        return self.start

    def last_date(self) -> date:
        """The end, for a report that cannot do without one."""
        if self.end is None:
            raise ValueError("this report needs a scope with an end")
        return self.end

    def since(self, start: date | None) -> Self:
        """The same scope from another start; None reaches back over the whole history."""
        return replace(self, start=start)

    def orders(self, orders: DataFrame) -> DataFrame:
        """The orders in scope, with their `local_date`.

        The dates are first turned into bounds on the stored UTC time that are wide enough for any zone, which
        Parquet can skip rows on. Only the orders within a day of either end need their local date to decide.
        """
        created = F.col("creation_date")
        day = F.col("local_date")
        opens, closes = self._midnights()
        wanted = (
            F.lit(False)
            if opens and closes and opens >= closes
            else created.isNotNull()
        )
        if opens:
            wanted &= created >= instant_literal(opens - _MAX_UTC_OFFSET)
            wanted &= (created >= instant_literal(opens + _MAX_UTC_OFFSET)) | (
                day >= F.lit(self.start)
            )
        if closes:
            wanted &= created < instant_literal(closes + _MAX_UTC_OFFSET)
            wanted &= (created < instant_literal(closes - _MAX_UTC_OFFSET)) | (
                day <= F.lit(self.end)
            )
        if self.statuses:
            wanted &= F.col("status").isin(*self.statuses)
        if self.channel is not None:
            wanted &= F.col("sales_channel") == self.channel
        return (
            self.prune(orders)
            .withColumn("local_date", local_date(created, self.zone))
            .filter(wanted)
        )

    def customer_orders(self, orders: DataFrame) -> DataFrame:
        """The orders in scope that name a customer."""
        return self.orders(orders).filter(F.col("customer_id").isNotNull())

    def children(
        self, orders: DataFrame, rows: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """The lines, payments, shipments or promotions of the orders in scope, with `columns` of the order.

        With `how="left"` an order without such rows stays, as one row of nulls. Both sides are plain scans, so
        adaptive execution splits an order with very many rows over several tasks.
        """
        return (
            self.orders(orders)
            .select("order_id", *columns)
            .join(self.prune(rows), "order_id", how)
        )

    def prune(self, rows: DataFrame) -> DataFrame:
        """Skip the month partitions of a store table that lie outside the scope."""
        opens, closes = self._midnights()
        if MONTH_COLUMN not in rows.columns or not (opens or closes):
            return rows
        month = F.col(MONTH_COLUMN)
        near = F.lit(True)
        if opens:
            near &= month >= F.lit((opens - _MAX_UTC_OFFSET).date().replace(day=1))
        if closes:
            near &= month <= F.lit(closes.date())
        return rows.filter(month.isNull() | near)

    def _midnights(self) -> tuple[datetime | None, datetime | None]:
        """When the scope opens and closes on the wall clock. A placeholder such as 9999-12-31 is no bound."""
        has_start = self.start and self.start.year > MINYEAR
        has_end = self.end and self.end.year < MAXYEAR
        return (
            datetime.combine(self.start, time.min) if has_start else None,
            (
                datetime.combine(self.end + timedelta(days=1), time.min)
                if has_end
                else None
            ),
        )


def _to_local_date(moment: datetime, zone: str) -> date:
    return to_naive_utc(moment).replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).date()


def _normalize_bound(bound: str | date | None, zone: str) -> date | None:
    if isinstance(bound, str):
        try:
            bound = (
                datetime.fromisoformat(bound)
                if ":" in bound
                else date.fromisoformat(bound)
            )
        except ValueError:
            return None
    return _to_local_date(bound, zone) if isinstance(bound, datetime) else bound
