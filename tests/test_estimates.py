"""Compare sketch-based estimates with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from orderloom import Scope
from orderloom.reports import estimates
from orderloom.sources.published import publish_table
from orderloom.sources.tables import ITEMS, ORDERS
from tests.support import (
    parse_timestamp,
    create_df,
    make_records,
    collect_sorted_rows,
    create_table_df,
)

UTC_SCOPE = Scope(zone="UTC")


@pytest.fixture(scope="module")
def sales():
    """Generate skewed (customer, timestamp, total) rows: a third share a customer, some have a null customer or total."""
    rng = random.Random(5)
    return [
        (
            rng.choice(
                [
                    "counter",
                    "counter",
                    None,
                    *(f"c{rng.randrange(20_000)}" for _ in range(3)),
                ]
            ),
            parse_timestamp("2023-12-01")
            + timedelta(minutes=rng.randrange(90 * 24 * 60)),
            rng.choice(
                [None, 0, -500, *(int(rng.lognormvariate(9, 1)) for _ in range(7))]
            ),
        )
        for _ in range(60_000)
    ]


@pytest.fixture(scope="module")
def orders(spark, sales):
    rows = make_records(
        "customer_id creation_date total_value sales_channel",
        *((*sale, "1") for sale in sales),
    )
    return create_table_df(spark, ORDERS, rows)


def test_daily_sketches_estimate_distinct_buyers_at_every_grain(
    orders, sales, tmp_path
):
    sketches_df = publish_table(
        estimates.build_daily_buyer_sketches(orders, UTC_SCOPE),
        str(tmp_path),
        "sketches",
    )
    period_start_fns = {
        "day": lambda day: day,
        "week": lambda day: day - timedelta(days=day.weekday()),
        "month": lambda day: day.replace(day=1),
        "year": lambda day: day.replace(month=1, day=1),
    }
    for grain, get_period_start in period_start_fns.items():
        buyers_by_period = defaultdict(list)
        for customer_id, created_at, _ in sales:
            if customer_id:
                buyers_by_period[get_period_start(created_at.date())].append(
                    customer_id
                )
        assert collect_sorted_rows(
            estimates.estimate_distinct_buyers(sketches_df, grain)
        ) == [
            (start, len(ids), pytest.approx(len(set(ids)), rel=0.03))
            for start, ids in sorted(buyers_by_period.items())
        ]


def test_quantiles_are_observed_values_within_rank_tolerance(orders, sales):
    totals_by_month = defaultdict(list)
    for _, created_at, amount in sales:
        if amount is not None:
            totals_by_month[created_at.date().replace(day=1)].append(amount)
    quantiles = collect_sorted_rows(estimates.order_value_quantiles(orders, UTC_SCOPE))

    assert [row[:2] for row in quantiles] == [
        (month, p) for month in sorted(totals_by_month) for p in estimates.PERCENTILES
    ]
    for month, percentile, count, value in quantiles:
        sorted_totals = sorted(totals_by_month[month])
        tolerance = 0.001 * count + 1
        assert count == len(sorted_totals) and value in sorted_totals
        assert (
            bisect_left(sorted_totals, value) - tolerance
            <= count * percentile / 100
            <= bisect_right(sorted_totals, value) + tolerance
        )


def test_finds_frequent_skus_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({"gift wrap": 130_000, "just enough": 2_000, "too rare": 1_590})
    counts.update(f"sku {n}" for n in range(400_000 - counts.total()))
    assert len(counts) > estimates.SKU_SHARDS * estimates.MAX_TRACKED_SKUS
    line_items = [(sku,) for sku in counts.elements()] + [(None,)] * 5_000
    random.Random(5).shuffle(line_items)

    assert collect_sorted_rows(
        estimates.estimate_frequent_skus(create_df(spark, "sku_id string", line_items))
    ) == [
        (sku, pytest.approx(counts[sku], abs=200), 400_000)
        for sku in ("gift wrap", "just enough")
    ]


def test_empty_input_has_no_frequent_skus(spark):
    assert estimates.estimate_frequent_skus(ITEMS.empty(spark)).isEmpty()
