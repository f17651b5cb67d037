import math

import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.neighbours import LSHForest, SearchConfig, find_nearest_neighbours
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import get_data_dir, create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def assert_good_recall(rows: list[tuple], vectors: np.ndarray) -> None:
    """Assert recall@10 >= 0.9, given the neighbours of every 100th vector in `rows`. IDs index into `vectors`."""
    num_found = num_expected = 0
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(
            *(row for row in rows if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        num_found = num_found + len(
            set(ids) & set(np.argsort(distances, kind="stable")[:10])
        )
        num_expected = num_expected + 10
    assert num_found / num_expected >= 0.9


def test_nearest_embeddings_meets_recall_target(spark):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_sample_rows("embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert_good_recall(
        collect_sorted_rows(queries.nearest_embeddings(spark, get_data_dir("sf0.01"))),
        vectors,
    )


@pytest.mark.parametrize(
    "shape", ["sphere", "far from the origin", "mixed lengths", "a third copies"]
)
def test_meets_recall_target_across_multiple_blocks(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24))
    vectors = {
        "sphere": vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        "far from the origin": vectors + 1000,
        "mixed lengths": vectors * rng.lognormal(0, 1.5, (3000, 1)),
        "a third copies": np.where(
            np.arange(3000)[:, None] % 3 == 0, vectors[0], vectors
        ),
    }[shape]
    vectors_df = create_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    result = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 100 = 0"),
        search=SearchConfig(block_rows=1000),
    )
    assert_good_recall(collect_sorted_rows(result), vectors)


def test_search_examines_few_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.standard_normal((200, 32)), 25, axis=0) + rng.normal(
        0, 0.1, (5000, 32)
    )
    forest = LSHForest(np.arange(5000), vectors, SearchConfig())
    ids, _, num_examined = forest.nearest(
        vectors[0], forest.hashes(vectors[:1])[0], 10, own_id=0
    )
    assert max(ids) < 25 and num_examined < 100


def test_search_stops_early_when_block_has_no_vectors_within_distance_bound():
    vectors = np.random.default_rng(3).standard_normal((5001, 32))
    forest = LSHForest(np.arange(1, 5001), vectors[1:], SearchConfig())
    ids, _, num_examined = forest.nearest(
        vectors[0], forest.hashes(vectors[:1])[0], 10, own_id=0, within=2.0
    )
    assert not len(ids) and num_examined < 100


def test_handles_edge_case_rows(spark):
    invalid_rows = [(10, None), (11, []), (12, [0.0, 0.0]), (13, [1.0, None])]
    invalid_rows += [(14, [math.nan, 1.0]), (15, [-math.inf, 1.0])]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (4, [9.0, 0.0]),
        (4, [2.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            VECTORS_SCHEMA,
            [*invalid_rows, *valid_rows, (None, [1.0, 0.0]), (16, [1.0])],
        )
    )
    queries_df = vectors_df.filter("vec_id = 1 or vec_id >= 10")
    for config in (SearchConfig(), SearchConfig(block_rows=1)):
        assert collect_sorted_rows(
            find_nearest_neighbours(vectors_df, queries_df, 10, config)
        ) == [(1, 1, 4, 1.0), (1, 2, 2, 2.0), (1, 3, 3, 2.0)]
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    assert (
        find_nearest_neighbours(empty_df, queries_df).isEmpty()
        and find_nearest_neighbours(vectors_df, empty_df).isEmpty()
    )
