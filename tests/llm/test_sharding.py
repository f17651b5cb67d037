from collections import Counter, defaultdict
from dataclasses import replace
from zlib import crc32

import pytest

from orderloom.llm import queries
from orderloom.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    compute_placement,
    write_shards,
)
from tests.llm.corpus import (
    create_docs_df,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_dir, listed, collect_sorted_rows

NUM_KEYS = 20_000
TREE = build_uniform_tree(12, shards_per_rack=2, racks_per_region=2)


def collect_placements(spark, tree: list[Shard]) -> list:
    return [
        placement
        for (placement,) in listed(
            spark.range(NUM_KEYS).select(compute_placement("id", tree))
        )
    ]


def moves(spark, tree: list[Shard]) -> list[tuple]:
    return [
        (old, new)
        for old, new in zip(
            collect_placements(spark, TREE),
            collect_placements(spark, tree),
            strict=True,
        )
        if old != new
    ]


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_placement_is_proportional_to_weight_and_independent_of_shard_order(spark):
    tree = [
        Shard("eu", "a", 0, 1),
        Shard("eu", "a", 7, 2),
        Shard("eu", "b", 2, 3),
        Shard("us", "a", 3, 4),
    ]
    counts = Counter(collect_placements(spark, tree))
    assert [
        counts[s.region, s.rack, s.shard] / NUM_KEYS for s in tree
    ] == pytest.approx([0.1, 0.2, 0.3, 0.4], abs=0.012)
    assert collect_placements(spark, tree[::-1]) == collect_placements(spark, tree)


def test_shifting_weight_within_rack_rebalances_only_that_rack(spark):
    moved = moves(
        spark, [replace(TREE[0], weight=0.5), replace(TREE[1], weight=1.5), *TREE[2:]]
    )
    assert {(old.shard, new.shard) for old, new in moved} == {(0, 1)}


def test_increasing_shard_weight_moves_rows_only_into_its_branch(spark):
    moved = moves(spark, [replace(TREE[0], weight=3.0), *TREE[1:]])
    first_changed_nodes = {
        next(
            new_node
            for old_node, new_node in zip(old, new, strict=True)
            if old_node != new_node
        )
        for old, new in moved
    }
    assert first_changed_nodes == {"region-0", "rack-0", 0}


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    moved = moves(spark, build_uniform_tree(13, shards_per_rack=2, racks_per_region=2))
    assert {new.shard for _, new in moved} == {12} and len(moved) == pytest.approx(
        NUM_KEYS / 13, rel=0.1
    )


def test_document_shards_query_assigns_every_document_without_python_udf(spark):
    result = queries.document_shards(spark, get_data_dir("sf0.01"))
    rows = result.collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text.encode()) + 16, crc32(text.encode()))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    )
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(40)) and not uses_python_udf(result)
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}


def test_handles_edge_case_rows(spark):
    rows = [(None, "a"), (None, None), (1, ""), (2, "x" * 10**6)] + [(3, "a")] * 5
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    result = assign_shards(
        docs.withColumns({"shard": docs.text, "slot": docs.text}), "doc_id", TREE
    )
    assert collect_sorted_rows(
        result.drop("region", "rack", "shard", "slot")
    ) == collect_sorted_rows(docs)
    assert len(set(listed(result, "doc_id", "shard"))) == 4
    assert_contiguous_slots(result.collect())
    assert assign_shards(create_docs_df(spark, []), "doc_id", TREE).isEmpty()


def test_write_shards_round_trip(spark, tmp_path):
    docs = create_docs_df(spark, [(n, str(n)) for n in range(200)])
    write_shards(docs, "doc_id", TREE, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/region=*/rack=*/shard=*"))) == len(TREE)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
    ) == collect_sorted_rows(docs)


@pytest.mark.parametrize("tree", [[], [TREE[0], TREE[0]], [replace(TREE[0], weight=0)]])
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError, match="a tree needs"):
        compute_placement("id", tree)
