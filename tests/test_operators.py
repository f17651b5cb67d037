"""Tests comparing the distributed operators with plain Python on random data with hot keys, ties and nulls."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from orderloom.operators.bloom import apply_bloom_filter
from orderloom.operators.components import find_connected_components
from orderloom.operators.cooccurrence import find_frequent_pairs
from orderloom.operators.merge import (
    get_latest_per_key,
    replace_by_key,
    compute_upsert_rows,
)
from orderloom.operators.ranking import (
    build_ranking_order,
    top_k,
    compute_value_distribution,
)
from orderloom.operators.skew import salted_join
from orderloom.operators.timelines import count_following_events, find_value_runs
from orderloom.sources.scratch import ScratchSpace
from tests.support import NOW, create_df, in_order, listed, collect_sorted_rows


@pytest.fixture
def rng():
    return random.Random(11)


def test_latest_per_key_selects_highest_version_with_nulls_lowest(spark):
    df = create_df(
        spark,
        "k string, v int, id int",
        [("a", None, 9), ("a", 1, 1), ("a", 1, 2), ("b", None, 3)],
    )
    assert collect_sorted_rows(get_latest_per_key(df, ["k"], ["v", "id"])) == [
        ("a", 1, 2),
        ("b", None, 3),
    ]


def test_upsert_overwrites_all_but_fixed_and_sticky_columns(spark):
    schema = "k string, v int, plain string, fixed string, sticky string"
    existing_df = create_df(
        spark, schema, [("a", 1, "old", None, "old"), ("b", 5, "old", "old", "old")]
    )
    incoming_df = create_df(
        spark,
        schema,
        [
            ("a", 1, None, "new", None),
            ("b", 4, "x", "x", "x"),
            ("c", None, "x", "new", None),
        ],
    )
    assert collect_sorted_rows(
        compute_upsert_rows(
            existing_df,
            incoming_df,
            ["k"],
            version=["v"],
            fixed=["fixed"],
            sticky=["sticky"],
        )
    ) == [
        ("a", 1, None, None, "old", "updated"),
        ("c", None, "x", "new", None, "inserted"),
    ]


def test_replace_by_key_deletes_keys_without_replacement_rows(spark):
    existing_df = create_df(
        spark, "k string, v int", [("a", 1), ("a", 1), ("b", 2), ("c", 3), ("c", 3)]
    )
    replaced_df = replace_by_key(
        existing_df,
        create_df(spark, "k string, v int", [("a", 9)]),
        create_df(spark, "k string", [("a",), ("b",)]),
    )
    assert collect_sorted_rows(replaced_df) == [("a", 9), ("c", 3), ("c", 3)]


def test_top_k_breaks_ties_by_ascending_key_with_nulls_last(spark):
    df = create_df(spark, "k string, v int", [("b", 1), (None, 1), ("a", 1)])
    assert listed(top_k(df, build_ranking_order(["v"], ["k"]), 2), "place", "k") == [
        (1, "a"),
        (2, "b"),
    ]


@pytest.mark.parametrize("session_name", ["spark", "large_tables"])
def test_salted_join_matches_left_join_with_and_without_broadcast(
    request, session_name, rng
):
    session = request.getfixturevalue(session_name)
    facts = [(rng.choice([0, 0, 0, None, rng.randrange(40)]), n) for n in range(500)]
    names = {key: f"name {key}" for key in range(0, 60, 2)}
    dimension_df = create_df(
        session, "k int, name string", [*names.items(), (None, "nobody")]
    )
    joined_df = salted_join(
        create_df(session, "k int, id int", facts), dimension_df, ["k"], spread_by="id"
    )
    assert collect_sorted_rows(joined_df) == in_order(
        [(key, n, names.get(key)) for key, n in facts]
    )


def test_value_distribution_supports_full_int64_range(spark, rng):
    values = [
        rng.choice([0, 0, rng.randrange(-5, 5), rng.randrange(10**6, 10**6 + 2000)])
        for _ in range(400)
    ]
    values += [-(2**63), 2**63 - 1, 2**63 - 2]
    expected = [
        (v, values.count(v), sum(other < v for other in values), len(values))
        for v in sorted(set(values))
    ]
    assert (
        collect_sorted_rows(
            compute_value_distribution(
                create_df(spark, "v long", [(v,) for v in values]), "v", F.lit(1)
            )
        )
        == expected
    )


def test_finds_connected_components_in_chain_star_and_random_graphs(spark, rng):
    shuffled_chain = rng.sample(range(60), 60)
    sorted_chain = range(100, 140)
    edges = [
        *pairwise(shuffled_chain),
        *pairwise(sorted_chain),
        *((299, leaf) for leaf in range(200, 260)),
    ]
    edges += [rng.sample(range(300, 400), 2) for _ in range(70)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    with ScratchSpace(spark) as scratch:
        components_df = find_connected_components(
            create_df(spark, "node int, target int", [(max(e), min(e)) for e in edges]),
            scratch,
        )
        assert collect_sorted_rows(components_df) == sorted(
            (node, min(component))
            for node, component in component_by_node.items()
            if node != min(component)
        )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_frequent_pairs_are_exact_for_any_basket_size(spark, rng, min_shared):
    baskets = [
        rng.sample(range(60), size)
        for size in (60, 55, 30, 30, 12, 9, 5, 5, *rng.choices(range(1, 5), k=80))
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    basket_items_df = create_df(
        spark,
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    expected = sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    )
    assert (
        collect_sorted_rows(
            find_frequent_pairs(basket_items_df, min_shared, block_size=4)
        )
        == expected
    )


def test_value_runs_span_hour_boundaries(spark, rng):
    events, expected = [], []
    for key, size in (("busy", 300), ("quiet", 8), ("single", 1)):
        timestamps = [
            NOW + timedelta(minutes=minute)
            for minute in sorted(rng.sample(range(3000), size))
        ]
        key_events = [
            (key, timestamp, rng.choice(["a", "a", "a", None, None, "b"]))
            for timestamp in timestamps
        ]
        runs = [list(run) for _, run in groupby(key_events, lambda event: event[2])]
        for run_number, (run, next_run) in enumerate(pairwise([*runs, None]), 1):
            expected.append(
                (
                    key,
                    run_number,
                    run[0][2],
                    run[0][1],
                    next_run and next_run[0][1],
                    len(run),
                )
            )
        events += key_events
    rng.shuffle(events)
    assert (
        collect_sorted_rows(
            find_value_runs(
                create_df(spark, "k string, t timestamp_ntz, v string", events),
                "k",
                "t",
                "v",
            )
        )
        == expected
    )


def test_count_following_events_uses_inclusive_window_bounds(spark, rng):
    window_duration = timedelta(hours=24)

    def make_random_timestamp():
        return NOW + timedelta(
            hours=6 * rng.randrange(30), milliseconds=rng.choice([0, 0, 1])
        )

    probes = [(n, rng.choice("aabc"), make_random_timestamp()) for n in range(120)]
    events = [(rng.choice("aaaaabd"), make_random_timestamp()) for _ in range(90)]
    expected = []
    for n, key, start in probes:
        matches = [
            event_time
            for event_key, event_time in events
            if event_key == key and start <= event_time <= start + window_duration
        ]
        expected.append((n, key, start, len(matches), min(matches, default=None)))
    probes_df = create_df(spark, "id int, k string, t timestamp_ntz", probes)
    events_df = create_df(spark, "k string, t timestamp_ntz", events)
    assert (
        collect_sorted_rows(
            count_following_events(probes_df, events_df, "k", "t", window_duration)
        )
        == expected
    )


@pytest.mark.parametrize("max_words, most_strays", [(2**21, 500), (1, 50_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, rng, max_words, most_strays
):
    df = spark.range(-25_000, 25_000)
    keys = set(rng.sample(range(-25_000, 25_000), 2000))
    keys_df = create_df(spark, "id int", [(key,) for key in [*keys, None]])
    matched_keys = {
        key for (key,) in listed(apply_bloom_filter(df, keys_df, "id", max_words))
    }
    assert keys <= matched_keys and len(matched_keys - keys) < most_strays
    assert apply_bloom_filter(df, keys_df.limit(0), "id", max_words).isEmpty()
