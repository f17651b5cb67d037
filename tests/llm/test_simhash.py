import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderloom.llm import queries
from orderloom.llm.simhash import (
    SimHashConfig,
    generate_candidate_pairs,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
    build_spanning_edges,
)
from orderloom.sources.scratch import ScratchSpace
from tests.llm.corpus import (
    create_docs_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, collect_sorted_rows


def compute_reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1 if words else 0))
    ]
    hashes = [f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def find_pairs_within_distance(
    values: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def test_near_duplicate_groups_query_matches_brute_force(spark):
    fingerprints = {
        doc_id: compute_reference_simhash(text)
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    values = set(fingerprints.values())
    components = find_connected_components(
        values, find_pairs_within_distance(values, 4)
    )
    assert max(map(len, components.values())) > 1
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, get_data_dir("sf0.01"))
    ) == [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[value]
            ),
        )
        for doc_id, value in sorted(fingerprints.items())
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs = create_docs_df(spark, [(1, " Two\x0b\tWÖRDS\u00a0x\n")])
    assert docs.select(
        fingerprint("text") == F.xxhash64(F.lit("two wÖrds\u00a0x"))
    ).first()[0]


@pytest.mark.parametrize(
    ("distance", "tile_rows"),
    [(0, 1024), (1, 1024), (3, 16), (4, 1024), (4, 8), (7, 16)],
)
def test_spanning_edge_components_match_brute_force(large_tables, distance, tile_rows):
    rng, values = random.Random(distance), set()
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(15):
            values.add(
                value := value
                ^ sum(
                    2**bit
                    for bit in rng.sample(range(64), distance + rng.randint(0, 1))
                )
            )
    values |= {
        value ^ sum(2**bit for bit in rng.sample(range(30), 3)) for _ in range(300)
    }
    values = {value - 2**63 for value in values}
    fingerprints = create_df(
        large_tables, "fingerprint long", [(value,) for value in values]
    )
    with ScratchSpace(large_tables) as scratch:
        edges = collect_sorted_rows(
            build_spanning_edges(
                fingerprints,
                SimHashConfig(max_distance=distance, tile_rows=tile_rows),
                scratch,
            )
        )
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_distance(values, distance)
    )


def test_dense_cluster_produces_sparse_spanning_edges(spark):
    fingerprints = spark.range(2**13).select(F.col("id").alias("fingerprint"))
    with ScratchSpace(spark) as scratch:
        edges = build_spanning_edges(fingerprints, SimHashConfig(), scratch)
        edge_count, node_count = edges.agg(
            F.count("*"), F.count_distinct("node")
        ).first()
    assert node_count == 2**13 - 1 and edge_count < 20 * 2**13


@pytest.mark.parametrize("distance", [1, 4, 7])
def test_full_tile_prunes_candidates_without_missing_close_pairs(distance):
    rng = random.Random(distance)
    rows = []
    close_pairs = set()
    # Three tiles: unrelated fingerprints that collide on a segment, a dense cluster of near-duplicates, and a small tile.
    for tile, (size, free_bits) in enumerate([(800, 43), (100, 8), (3, 43)]):
        left = [value - 2**62 for value in rng.sample(range(2**free_bits), size)]
        right = [
            value ^ sum(2**bit for bit in rng.sample(range(free_bits), distance))
            for value in left
        ]
        rows += [
            (tile, side, value)
            for side, values in ((False, left), (True, right))
            for value in values
        ]
        close_pairs |= {
            (a, b) for a in left for b in right if (a ^ b).bit_count() <= distance
        }
    batches = generate_candidate_pairs(
        *map(np.array, zip(*rows, strict=True)), distance
    )
    candidates = [
        pair
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist(), strict=True)
    ]
    assert close_pairs <= set(candidates) and len(candidates) < 800**2 / 4


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    text = generate_text(2, 300)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (5, f"{long_text} end"),
        (6, text),
        (6, text),
        (None, text.upper()),
    ]
    rows += [
        (6, generate_text(3, 300)),
        (None, generate_text(4, 300)),
        (None, generate_text(4, 300)),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    assert collect_sorted_rows(
        group_near_duplicates(docs), "doc_id", "component_id"
    ) == [
        *[(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)],
        *[(6, 6), (6, 6), (6, 6), (None, 6), (None, None), (None, None)],
    ]
    expected = [
        (1, None),
        (4, long_text),
        (6, text),
        (6, generate_text(3, 300)),
        (None, generate_text(4, 300)),
    ]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        with_conflicting_columns(create_docs_df(spark, expected))
    )


def test_empty_input_returns_empty_result(spark):
    assert (
        drop_near_duplicates(create_docs_df(spark, [])).isEmpty()
        and group_near_duplicates(create_docs_df(spark, [])).isEmpty()
    )
