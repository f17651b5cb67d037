"""Test report request parsing and the time range of each ingest mode."""

from datetime import date

import pytest

from orderloom import Scope
from orderloom.ingest.listings import ListingRange, IngestMode
from orderloom.operators.ranking import ALL, LONG_LIST, SHORT_LIST
from tests.support import parse_timestamp

NOW = parse_timestamp("2020-01-01")


def test_scope_defaults_to_last_31_local_dates():
    assert Scope.from_request(now=NOW) == Scope(date(2019, 12, 1), date(2019, 12, 31))


@pytest.mark.parametrize("unreadable", [None, "", "soon", "2019-02-30"])
def test_invalid_bounds_fall_back_to_defaults_independently(unreadable):
    assert Scope.from_request(unreadable, "2019-03-01", now=NOW) == Scope(
        date(2019, 12, 1), date(2019, 3, 1)
    )
    assert Scope.from_request("2019-03-01", unreadable, now=NOW) == Scope(
        date(2019, 3, 1), date(2019, 12, 31)
    )


def test_timestamp_is_converted_to_local_date():
    assert Scope.from_request("2019-06-01T01:00:00Z").start == date(2019, 5, 31)
    assert Scope.from_request("2019-06-01T01:00:00Z", zone="Asia/Tokyo").start == date(
        2019, 6, 1
    )


def test_statuses_are_split_and_trimmed():
    assert Scope.from_request(statuses=" invoiced, Delivered,,").statuses == (
        "invoiced",
        "Delivered",
    )
    assert Scope.from_request(statuses=" , ").statuses == ()


def test_limits_apply_default_and_maximum():
    assert [SHORT_LIST.resolve(limit) for limit in (None, 0, 7, 1000)] == [
        20,
        0,
        7,
        100,
    ]
    assert [LONG_LIST.resolve(limit) for limit in (None, 1000, ALL)] == [200, 500, None]


@pytest.mark.parametrize("limit", [-1, "many", 2.5, ALL])
def test_invalid_limit_is_rejected(limit):
    with pytest.raises(ValueError):
        SHORT_LIST.resolve(limit)


@pytest.mark.parametrize(
    ("mode", "oldest", "start", "end"),
    [
        (
            IngestMode.RECENT,
            parse_timestamp("2019-06-01 10:00"),
            "2019-12-02",
            "2020-01-02",
        ),
        (
            IngestMode.RESCAN,
            parse_timestamp("2019-06-01 10:00"),
            "2019-06-01 10:00",
            "2020-01-02 10:00",
        ),
        (
            IngestMode.BACKFILL,
            parse_timestamp("2019-06-01 10:00"),
            "2019-05-02 10:00",
            "2019-06-02 10:00",
        ),
        (IngestMode.RESCAN, None, "2019-12-02", "2020-01-02"),
        (IngestMode.BACKFILL, None, "2019-12-02", "2020-01-02"),
    ],
)
def test_listing_range_for_each_ingest_mode(mode, oldest, start, end):
    assert ListingRange.for_mode(mode, oldest, 30, NOW) == ListingRange(
        parse_timestamp(start), parse_timestamp(end)
    )


def test_rescan_takes_precedence_over_backfill():
    assert IngestMode.from_switches(rescan=True, backfill=True) is IngestMode.RESCAN


def test_open_ended_range_uses_provided_bound():
    assert ListingRange.between(
        parse_timestamp("2019-12-30"), None, 5, NOW
    ) == ListingRange(parse_timestamp("2019-12-30"), parse_timestamp("2020-01-02"))
    assert ListingRange.between(
        None, parse_timestamp("2019-03-02"), 5, NOW
    ) == ListingRange(parse_timestamp("2019-02-25"), parse_timestamp("2019-03-03"))
    assert ListingRange.between(parse_timestamp("2020-02-01"), None, 5, NOW).slices == 0
