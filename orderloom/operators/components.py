"""Connected components using alternating large-star and small-star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the length of the longest chain, the edge count never grows, and no step collects all
neighbours of a node in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import salted_join
from orderloom.sources.scratch import ScratchSpace


def find_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each node to the minimum node in its component, given edges from a `node` to a smaller `target`.

    The minimum nodes themselves have no output row. Each step is checkpointed to `scratch` to truncate the
    lineage and tolerate executor loss.
    """
    edges = scratch.save(edges.select("node", "target").distinct())
    while True:
        shortcuts = scratch.save(_shortcut_edges(edges))
        edges = scratch.save(_link_targets_to_min(shortcuts))
        if shortcuts.union(edges).filter("moved").isEmpty():
            return edges.drop("moved")


def _get_min_targets(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("target").alias("smallest"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum target, if there is one."""
    next_hops = _get_min_targets(edges).withColumnRenamed("node", "target")
    return (
        salted_join(edges, next_hops, ["target"], spread_by="node")
        .groupBy("node", F.coalesce("smallest", "target").alias("target"))
        .agg(F.bool_or(F.col("smallest").isNotNull()).alias("moved"))
    )


def _link_targets_to_min(edges: DataFrame) -> DataFrame:
    """Keep only each node's edge to its minimum target, and link its other targets to that minimum."""
    is_moved = F.col("target") != F.col("smallest")
    return salted_join(
        edges, _get_min_targets(edges), ["node"], spread_by="target", how="inner"
    ).select(
        F.when(is_moved, F.col("target")).otherwise(F.col("node")).alias("node"),
        F.col("smallest").alias("target"),
        is_moved.alias("moved"),
    )
