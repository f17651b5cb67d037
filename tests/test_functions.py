"""Tests for column expressions. All email addresses and malformed JSON are synthetic."""

import math
from datetime import UTC, timedelta
from decimal import Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from orderloom.functions import emails, json_text, money, orders, text, times
from tests.support import parse_timestamp, create_df, listed

MASKED_EMAIL_SUFFIX = ".mask.example"


def check(spark, ddl, expression, cases):
    """Assert that the expression returns the expected result for each (*inputs, expected) case."""
    results = listed(
        create_df(spark, ddl, [case[:-1] for case in cases]).select(expression)
    )
    assert [(*case[:-1], result) for case, (result,) in zip(cases, results)] == cases


def test_parse_instant_applies_offset_and_truncates_to_milliseconds(spark):
    cases = [
        (
            "2024-01-10T12:00:00.1239567-03:00",
            parse_timestamp("2024-01-10 15:00:00.123"),
        ),
        ("2024-01-10T12:00:00Z", parse_timestamp("2024-01-10 12:00")),
        ("2024-01-10T12:00+0530", parse_timestamp("2024-01-10 06:30")),
        ("2024-01-10", parse_timestamp("2024-01-10")),
        ("1969-12-31T23:59:59.9999Z", parse_timestamp("1969-12-31 23:59:59.999")),
        ("2024-09-29T03:00:00Z", parse_timestamp("2024-09-29 03:00")),
    ]
    check(spark, "text string", times.parse_instant("text"), cases)


def test_parse_instant_returns_null_for_invalid_input(spark):
    invalid_values = [
        None,
        "",
        "n/a",
        "2024",
        "now",
        "2024-02-30",
        "2024-01-10T12:00:00",
        "2024-01-10\n",
        " 2024-01-10",
    ]
    check(
        spark,
        "text string",
        times.parse_instant("text"),
        [(value, None) for value in invalid_values],
    )


def test_local_dates_follow_daylight_saving(spark):
    cases = [
        (parse_timestamp("2018-07-01 02:30"), "2018-06-30"),
        (parse_timestamp("2018-12-01 02:30"), "2018-12-01"),
        (parse_timestamp("2019-02-17 02:30"), "2019-02-16"),
        (parse_timestamp("2019-12-01 02:30"), "2019-11-30"),
        (None, None),
    ]
    check(
        spark,
        "moment timestamp_ntz",
        times.local_date("moment", "America/Sao_Paulo").cast("string"),
        cases,
    )


@pytest.mark.parametrize(
    "zone", ["America/Sao_Paulo", "America/St_Johns", "Pacific/Apia"]
)
def test_local_dates_match_zoneinfo_across_repeated_and_skipped_dates(spark, zone):
    timestamps = [
        parse_timestamp("2010-10-01") + n * timedelta(minutes=50) for n in range(14_000)
    ]
    cases = [
        (ts, ts.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).date())
        for ts in timestamps
    ]
    check(spark, "moment timestamp_ntz", times.local_date("moment", zone), cases)


def test_weeks_start_on_monday_and_unknown_grain_defaults_to_day(spark):
    labels = F.array(
        *(
            times.period_label("day", grain)
            for grain in ("week", "month", "year", "fortnight")
        )
    )
    check(
        spark,
        "day date",
        labels,
        [
            (
                parse_timestamp("2024-02-11").date(),
                ["2024-02-05", "2024-02-01", "2024-01-01", "2024-02-11"],
            )
        ],
    )


def test_hour_truncation_and_durations_ignore_session_time_zone_dst(spark):
    hour_and_duration = F.struct(
        times.truncate_to_hour("later"), times.seconds_between("earlier", "later")
    )
    case = (
        parse_timestamp("2024-09-29 02:00"),
        parse_timestamp("2024-09-29 03:10:00.900"),
        (parse_timestamp("2024-09-29 03:00"), 4200),
    )
    check(
        spark, "earlier timestamp_ntz, later timestamp_ntz", hour_and_duration, [case]
    )


def test_null_is_the_lowest_version(spark):
    cases = [
        (None, 1, True),
        (1, None, False),
        (None, None, False),
        (1, 1, False),
        (1, 2, True),
    ]
    check(spark, "a int, b int", times.is_older_version(["a"], ["b"]), cases)


def test_averages_are_exact_for_any_sign_and_magnitude(spark):
    pairs = [
        (amount, count)
        for amount in (*range(-9, 10), 2**62 + 1)
        for count in (1, 2, 3, 4)
    ]
    cases = [
        (
            amount,
            count,
            [
                math.floor(Fraction(amount, count) + Fraction(1, 2)),
                math.trunc(Fraction(amount, count)),
            ],
        )
        for amount, count in pairs
    ]
    averages = F.array(
        money.rounded_average("amount", "n"), money.truncated_average("amount", "n")
    )
    check(spark, "amount long, n long", averages, [*cases, (0, 0, [0, 0])])


def test_percentages_round_half_up(spark):
    cases = [
        (1, 32, Decimal("3.13")),
        (2, 3, Decimal("66.67")),
        (5, 5, Decimal("100.00")),
        (0, 0, None),
    ]
    check(spark, "part long, whole long", money.percentage("part", "whole"), cases)


def test_line_revenue_preserves_zero_price_and_avoids_int32_overflow(spark):
    cases = [
        (0, 300, 5, 0),
        (None, 300, 2, 600),
        (None, None, 2, 0),
        (2_000_000_000, None, 2, 4_000_000_000),
    ]
    check(
        spark,
        "paid int, price int, quantity int",
        money.line_revenue("paid", "price", "quantity"),
        cases,
    )


def test_display_name_omits_missing_parts(spark):
    cases = [
        ("Ana", "Lima", "Ana Lima"),
        ("", "Lima", "Lima"),
        (" Ana", None, " Ana"),
        (None, "", ""),
    ]
    check(spark, "first string, last string", text.display_name("first", "last"), cases)


def test_missing_source_counts_as_direct_traffic(spark):
    cases = [
        (None, True),
        ("", True),
        ("(none)", True),
        ("Direto", False),
        ("search", False),
    ]
    check(
        spark,
        "source string",
        orders.is_from_source("source", orders.DIRECT_TRAFFIC),
        cases,
    )


def test_extracts_candidate_email_from_unambiguous_prefix(spark):
    cases = [
        ("Ana@example.com-12b.mask.example", "Ana@example.com"),
        ("ana@example.com-1-2.mask.example", "ana@example.com"),
        ("a-b@example.com-1.mask.example", None),
        ("ana@example.com-.mask.example", None),
        ("a na@example.com-1.mask.example", None),
        ("ana@-1.mask.example", None),
        ("ana@example.com-1.MASK.example", None),
        ("a@b", None),
        (None, None),
    ]
    check(
        spark,
        "email string",
        emails.extract_candidate_email("email", MASKED_EMAIL_SUFFIX),
        cases,
    )


def test_masked_and_unmasked_emails_share_match_key(spark):
    cases = [
        ("A-B@example.com-1.MASK.example", "a-b@example.com"),
        ("A-B@example.com", "a-b@example.com"),
    ]
    check(
        spark,
        "email string",
        emails.email_match_key("email", MASKED_EMAIL_SUFFIX),
        cases,
    )


def test_parse_object_requires_single_complete_object_matching_schema(spark):
    valid_bodies = ['{"a":1}', ' {"a": 1, "other": [null]}\n', '{"corrupt":"x","a":1}']
    invalid_bodies = [
        '{"a":1} x',
        '{"a":1}{"a":1}',
        '{"a":1},{"a":1}',
        '{"a":1}]}',
        '[{"a":1}]',
        '{"a":1',
        "null",
        "",
        None,
    ]
    invalid_bodies += [
        "{'a':1}",
        '{"a":1,}',
        '{"a":"1"}',
        '{"a":1.5}',
        '{"a":1,"other":NaN}',
    ]
    cases = [(body, (1,)) for body in valid_bodies] + [
        (body, None) for body in invalid_bodies
    ]
    check(spark, "body string", json_text.parse_object("body", "struct<a long>"), cases)


def test_infer_field_types_treats_quoted_values_as_strings(spark):
    cases = [
        (
            '{"a":"1","b":1,"c":"true","d":false}',
            [("a", "string"), ("b", "number"), ("c", "string"), ("d", "boolean")],
        ),
        (
            '{"a":"{}","b":{"x":1,"x":2},"c":[],"d":null}',
            [("a", "string"), ("b", "object"), ("c", "array"), ("d", "null")],
        ),
        (r'{"a":"", " q\"uote\\" : -1e3}', [("a", "string"), (' q"uote\\', "number")]),
        ('{"a":1,"a":"x"}', [("a", "string")]),
        ("{}", []),
        ("[1]", None),
    ]
    check(spark, "body string", json_text.infer_field_types("body"), cases)
