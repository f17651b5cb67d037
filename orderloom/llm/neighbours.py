"""Approximate nearest neighbour search by Euclidean distance, using an LSH Forest.

The index is the LSH Forest of Bawa et al. (2005): each tree is a sorted array of long hash strings, one bit per
random hyperplane. A query descends each tree to its longest matching prefix, and then all trees ascend together,
one bit at a time, collecting more candidates. The search stops once any closer neighbour would have been found
with the target probability (Aumüller et al., "PUFFINN", 2019). Recall therefore holds on any data, and the fraction
of rows scanned is small when neighbours are close and large when the data has no structure.

Rows are hash-partitioned into blocks, so dense regions cause no skew. Each block has its own forest and is searched
by all queries, one query block at a time. Index blocks are processed in batches of increasing size, and a query's
k-th distance so far is its upper bound in the next batch. Most block searches thus stop early and return no rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import concat_ranges
from orderloom.sources.scratch import ScratchSpace, save

_HASH_BITS = 48
_BATCH_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. Each true neighbour is found with a probability of about `recall` or more. More `trees` reach
    that recall with fewer candidates. A task holds about `block_rows` indexed vectors and as many queries.
    """

    recall: float = 0.95
    trees: int = 64
    block_rows: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.recall <= 1
            or not 1 <= self.trees < 2 ** (63 - _HASH_BITS)
            or self.block_rows < 1
        ):
            raise ValueError(f"not a usable search: {self}")


class LSHForest:
    """LSH index over one block of vectors, stored as one sorted array with the tree index in each hash's high bits."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, search: SearchConfig):
        self._ids = ids
        self._vectors = vectors
        self._search = search
        self._centre = vectors.mean(axis=0)
        radii = np.linalg.norm(vectors - self._centre, axis=1)
        self._radii = radii.min(), radii.max()
        self._planes = np.random.default_rng(search.seed).standard_normal(
            (search.trees, vectors.shape[1], _HASH_BITS)
        )
        hashes = self.hashes(vectors).ravel()
        order = np.argsort(hashes)
        self._sorted_hashes = hashes[order]
        self._rows = order // search.trees

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash of each vector in each tree."""
        centred = vectors - self._centre
        bit_values = 2.0 ** np.arange(_HASH_BITS)
        signatures = np.stack(
            [(centred @ planes > 0) @ bit_values for planes in self._planes], axis=1
        )
        return signatures.astype(np.int64) | np.arange(self._search.trees) << _HASH_BITS

    def nearest(
        self,
        query: np.ndarray,
        query_hashes: np.ndarray,
        k: int,
        own_id: int,
        within: float = math.inf,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Find up to `k` approximate nearest neighbours at a distance of at most `within`, excluding `own_id`.
        Return their ids, their distances and the number of rows scanned."""
        dropped_bits = np.arange(_HASH_BITS + 1)[:, None]
        prefixes = query_hashes >> dropped_bits
        starts, ends = (
            np.searchsorted(self._sorted_hashes, (prefixes + step) << dropped_bits)
            for step in (0, 1)
        )
        unvisited = self._ids != own_id
        ids = self._ids[:0]
        distances = np.zeros(0)
        num_scanned = 0
        for level in np.flatnonzero((ends > starts).any(axis=1)):
            rows = self._rows[concat_ranges(starts[level], ends[level] - starts[level])]
            rows = np.flatnonzero(np.bincount(rows[unvisited[rows]]))
            if len(rows):
                unvisited[rows] = False
                num_scanned += len(rows)
                diffs = self._vectors[rows] - query
                new_distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
                in_range = new_distances <= within
                ids, distances = _select_top_k(
                    np.append(ids, self._ids[rows[in_range]]),
                    np.append(distances, new_distances[in_range]),
                    k,
                )
                within = distances[-1] if len(ids) == k else within
            if (
                within < math.inf
                and self._miss_chance(query, within, _HASH_BITS - level)
                < 1 - self._search.recall
            ):
                break
        return ids, distances, num_scanned

    def _miss_chance(self, query: np.ndarray, distance: float, depth: int) -> float:
        """Return the probability that a row within `distance` matches the query's `depth`-bit prefix in no tree."""
        radius = np.linalg.norm(query - self._centre)
        # Worst case: this radius maximises the angle between the row and the query, measured at the centre.
        row_radius = np.clip(math.sqrt(max(radius**2 - distance**2, 0.0)), *self._radii)
        cosine = (
            (radius**2 + row_radius**2 - distance**2) / (2 * radius * row_radius)
            if radius * row_radius
            else -1.0
        )
        bit_collision_prob = 1 - math.acos(np.clip(cosine, -1, 1)) / math.pi
        return (1 - bit_collision_prob**depth) ** self._search.trees


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the approximate `k` nearest `vectors` for each query. Both inputs need `vec_id` and `embedding` columns.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact double-precision `distance`, breaking ties by the
    smaller id. A query never matches its own id, and matches all other ids if there are fewer than `k`.

    Rows are skipped if their id is null, or their vector is null, empty, all zero, or has a null or non-finite
    component. Only vectors of the same dimension are compared. Duplicate ids count once, at their smallest distance.
    Empty inputs produce no rows, and other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    with ScratchSpace(vectors.sparkSession) as scratch:
        index_df, num_index_blocks = _assign_blocks(
            vectors, "index_block", search, scratch
        )
        query_df, num_query_blocks = _assign_blocks(
            queries, "query_block", search, scratch
        )
        index_df = index_df.withColumn(
            "query_block", _explode_block_ids(range(num_query_blocks))
        )

        def search_blocks(block_ids: range, bounded_queries: DataFrame) -> DataFrame:
            tile_keys = ["dimensions", "index_block", "query_block"]
            index_groups = index_df.filter(
                F.col("index_block").between(block_ids[0], block_ids[-1])
            ).groupBy(*tile_keys)
            tiles = index_groups.cogroup(
                bounded_queries.withColumn(
                    "index_block", _explode_block_ids(block_ids)
                ).groupBy(*tile_keys)
            )
            schema = "query_id long, vec_id long, distance double"
            return tiles.applyInArrow(
                lambda index_block, query_block: _search_tile(
                    index_block, query_block, k, search
                ),
                schema,
            )

        block_ids = range(1)
        top_k = _rank_neighbours(
            search_blocks(block_ids, query_df.withColumn("within", F.lit(math.inf))), k
        )
        while block_ids.stop < num_index_blocks:
            block_ids = range(
                block_ids.stop,
                min(block_ids.stop * _BATCH_GROWTH_FACTOR, num_index_blocks),
            )
            previous_top_k = scratch.save(top_k)
            bounds = (
                previous_top_k.filter(F.col("rank") == k)
                .select("query_id", "distance")
                .toDF("vec_id", "within")
            )
            candidates = search_blocks(
                block_ids,
                query_df.join(bounds, "vec_id", "left").fillna({"within": math.inf}),
            )
            top_k = _rank_neighbours(
                candidates.unionByName(previous_top_k.drop("rank")), k
            )
        return save(top_k)


def _assign_blocks(
    df: DataFrame, block_col: str, search: SearchConfig, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return the deduplicated valid rows with their block id in `block_col`, and the number of blocks."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )
    distinct_df = (
        df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding").distinct()
    )
    hashed_df = scratch.save(
        distinct_df.withColumns(
            {"dimensions": F.size("embedding"), block_col: F.xxhash64("*")}
        )
    )
    num_blocks = max(1, math.ceil(hashed_df.count() / search.block_rows))
    return (
        hashed_df.withColumn(
            block_col, F.pmod(block_col, F.lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def _explode_block_ids(block_ids: range) -> Column:
    return F.explode(F.sequence(F.lit(block_ids[0]), F.lit(block_ids[-1])))


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    deduped_df = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("distance").alias("distance"))
    )
    return deduped_df.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(F.col("rank") <= k)


def _select_top_k(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` nearest distinct ids and their distances, nearest first."""
    top_k: dict[int, float] = {}
    for row in np.lexsort((ids, distances)):
        top_k.setdefault(ids[row], distances[row])
        if len(top_k) == k:
            break
    return np.array(list(top_k), np.int64), np.array(list(top_k.values()))


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.astype(np.float64).reshape(
        len(table), -1
    )


def _search_tile(
    index_block: pa.Table, query_block: pa.Table, k: int, search: SearchConfig
) -> pa.Table:
    results = {
        "query_id": [np.zeros(0, np.int64)],
        "vec_id": [np.zeros(0, np.int64)],
        "distance": [np.zeros(0)],
    }
    if len(index_block) and len(query_block):
        forest = LSHForest(
            *_extract_ids_and_vectors(index_block.sort_by("vec_id")), search
        )
        query_ids, queries = _extract_ids_and_vectors(query_block)
        bounds = query_block["within"].to_numpy()
        for query_id, query, hashes, within in zip(
            query_ids, queries, forest.hashes(queries), bounds, strict=True
        ):
            ids, distances, _ = forest.nearest(query, hashes, k, query_id, within)
            results["query_id"].append(np.full(len(ids), query_id))
            results["vec_id"].append(ids)
            results["distance"].append(distances)
    return pa.table({name: np.concatenate(chunks) for name, chunks in results.items()})
