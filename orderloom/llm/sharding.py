"""Assign rows to shards by weighted rendezvous hashing over a tree of regions and racks, in pure Spark SQL.

At each level every child scores log(u) / weight, where u is a hash of the key and the child's name, and the highest
score is selected (as in the buckets of CRUSH, Weil et al., 2006). A child is selected in proportion to its weight,
and its score is independent of its siblings. So when weights change, a row moves only if the weight of its current
branch decreased or the weight of its new branch increased.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.ordering import assign_group_row_numbers, deterministic_uniform

LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree. The weight of a rack or region is the sum of its shards' weights."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 5, racks_per_region: int = 4
) -> list[Shard]:
    """Build a tree of equally weighted shards numbered from 0, filling racks and regions in order.

    When shards are added in new regions, rows move only to the new shards. Adding a shard to an existing region
    increases that region's weight, and the rows that move there are spread over all its shards.
    """
    racks = [shard // shards_per_rack for shard in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard)
        for shard, rack in enumerate(racks)
    ]


def compute_placement(key: Column | str, tree: Sequence[Shard]) -> Column:
    """Return the (region, rack, shard) struct for a key. Null is treated like any other key.

    A row scores only the children along its own path, so the cost scales with the fan-out, not the shard count.
    """
    if not tree or len(
        {leaf.shard for leaf in tree if 0 < leaf.weight < math.inf}
    ) < len(tree):
        raise ValueError(
            "a tree needs at least one shard, distinct shard numbers and positive weights"
        )
    key_hash = F.xxhash64(key)

    def select_child(children: Column) -> Column:
        scores = F.transform(
            children,
            lambda child, index: F.struct(
                (
                    F.log(deterministic_uniform(child["path"], key_hash))
                    / child["weight"]
                ).alias("draw"),
                index.alias("index"),
            ),
        )
        return F.array_max(scores)["index"]

    node_index = F.lit(0)
    for child_groups in _group_children_by_level(tree):
        schema = "array<struct<first: int, children: array<struct<path: string, weight: double>>>>"
        child_group = F.slice(_nested_literal(child_groups, schema), node_index + 1, 1)
        node_index = F.transform(
            child_group, lambda group: group["first"] + select_child(group["children"])
        )[0]
    leaves = [
        dict(zip(LEVELS, path, strict=True)) for path in sorted(map(_shard_path, tree))
    ]
    return _nested_literal(
        leaves, "array<struct<region: string, rack: string, shard: int>>"
    )[node_index]


def assign_shards(
    df: DataFrame, key: str, tree: Sequence[Shard], num_salt_buckets: int = 64
) -> DataFrame:
    """Add region, rack and shard columns to `df`, plus a consecutive 0-based `slot` within each shard.

    The shard depends only on the key and the tree, so equal keys, including nulls, are co-located. Slots are ordered
    by a hash of the whole row and numbered in `num_salt_buckets` buckets per shard, which also spreads out hot keys.
    Duplicate rows each get a slot. Nulls and long values in other columns pass through, existing columns named like
    the four new ones are overwritten, and an empty input stays empty. `df` is scanned twice.
    """
    placed_df = df.select(
        F.struct("*").alias("row"), compute_placement(key, tree).alias("place")
    )
    row = F.col("row")
    for level in LEVELS:
        row = row.withField(level, F.col("place")[level])
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    return assign_group_row_numbers(
        placed_df.select(row.alias("row")).select("row.*"),
        F.col("shard"),
        [row_hash],
        "slot",
        num_salt_buckets,
    )


def write_shards(df: DataFrame, key: str, tree: Sequence[Shard], path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet table partitioned by region, rack and shard."""
    assign_shards(df, key, tree).write.partitionBy(*LEVELS).parquet(path)


def _shard_path(leaf: Shard) -> tuple:
    return leaf.region, leaf.rack, leaf.shard


def _group_children_by_level(tree: Sequence[Shard]) -> list[list[dict]]:
    """Group each level's nodes by parent, in path order, as `children` and the `first` child's index in the level."""
    levels = []
    for depth in range(1, len(LEVELS) + 1):
        weights = defaultdict(list)
        for leaf in tree:
            weights[_shard_path(leaf)[:depth]].append(leaf.weight)
        groups_by_parent: dict[tuple, dict] = {}
        for index, path in enumerate(sorted(weights)):
            group = groups_by_parent.setdefault(
                path[:-1], {"first": index, "children": []}
            )
            group["children"].append(
                {"path": json.dumps(path), "weight": math.fsum(weights[path])}
            )
        levels.append(list(groups_by_parent.values()))
    return levels


def _nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal column from JSON. Spark parses it once, during query planning."""
    return F.from_json(F.lit(json.dumps(value)), schema)
