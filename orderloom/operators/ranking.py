"""Top-k queries and exact ranks without sorting a whole table in a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName
from orderloom.functions.money import or_zero
from orderloom.sources.scratch import ScratchSpace

ALL = "all"
Limit = int | Literal["all"] | None

# With this many bands per factor of e, all 64-bit integers fall into fewer than 90,000 bands.
_BANDS_PER_LOG = 1024


@dataclass(frozen=True)
class LimitRule:
    """A report's default and maximum row limits, and whether it allows unlimited results."""

    default: int
    cap: int
    allows_all: bool = False

    def resolve(self, requested: Limit) -> int | None:
        """Return the effective row limit, or None for no limit."""
        if requested is None:
            return self.default
        if requested == ALL and self.allows_all:
            return None
        if not isinstance(requested, int) or requested < 0:
            raise ValueError(f"not a usable limit for this report: {requested!r}")
        return min(requested, self.cap)


SHORT_LIST = LimitRule(default=20, cap=100)
LONG_LIST = LimitRule(default=200, cap=500, allows_all=True)


def build_ranking_order(
    measures: Sequence[str], tiebreakers: Sequence[str]
) -> list[Column]:
    """Build a total ordering: `measures` descending, then `tiebreakers` ascending with nulls last."""
    return [*map(F.desc, measures), *map(F.asc_nulls_last, tiebreakers)]


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int | None
) -> DataFrame:
    """Return the first `limit` rows sorted by `order_by`, ranked from 1 in a leading `place` column.

    Each task keeps only its local top rows, and only the final `limit` rows are ranked. Without a limit, all
    rows are returned sorted but unranked, which keeps the sort distributed.
    """
    if limit is None:
        return df.orderBy(*order_by)
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("place"), "*")


def compute_value_distribution(
    df: DataFrame, value_col: str, weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct integer value's summed `weight`, the cumulative weight `below` it and the `overall` weight.

    Ranks, quantiles and cumulative shares can be derived from these, separately for each non-null group of `by`.

    Equal values are aggregated first, so ties add no cost. Running sums are then computed in parallel within
    narrow value bands, and only the bounded set of band totals is summed in a single task.
    """
    band = F.floor(
        F.signum(value_col)
        * F.log1p(F.abs(F.col(value_col).cast("double")))
        * _BANDS_PER_LOG
    )
    values = (
        df.groupBy(*by, value_col)
        .agg(F.sum(weight).alias("weight"))
        .withColumn("_band", band)
    )

    def sum_preceding(partition_cols: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return or_zero(F.sum("weight").over(window))

    bands = (
        values.groupBy(*by, "_band")
        .agg(F.sum("weight").alias("weight"))
        .select(
            *by,
            "_band",
            sum_preceding(by, "_band").alias("_below_band"),
            F.sum("weight").over(Window.partitionBy(*by)).alias("overall"),
        )
    )
    weight_below = F.col("_below_band") + sum_preceding([*by, "_band"], value_col)
    return values.join(bands, [*by, "_band"]).select(
        *by, value_col, "weight", weight_below.alias("below"), "overall"
    )


def with_preceding_weight(
    df: DataFrame, order_by: Sequence[str], weight: Column, scratch: ScratchSpace
) -> DataFrame:
    """Add `weight_before`, the sum of `weight` over all preceding rows. `order_by` must have no ties.

    Rows are range-partitioned and summed in parallel; only the per-partition totals are summed in a single task.
    """

    def sum_preceding(window: WindowSpec) -> Column:
        return or_zero(
            F.sum("_weight").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    helper_cols = {"_range": F.spark_partition_id(), "_weight": weight}
    partitioned = scratch.save(
        df.repartitionByRange(*order_by).withColumns(helper_cols)
    )
    totals = partitioned.groupBy("_range").agg(F.sum("_weight").alias("_weight"))
    offsets = totals.select(
        "_range", sum_preceding(Window.orderBy("_range")).alias("_offset")
    )
    weight_before = F.col("_offset") + sum_preceding(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return partitioned.join(offsets, "_range").select(
        *df.columns, weight_before.alias("weight_before")
    )


def enrich_top_k(top_df: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Left-join a `top_k` result to a large `dimension` without shuffling the dimension.

    A left join cannot broadcast its left side, so the matches are found by an inner join and merged back.
    """
    attributes = [
        F.max(name).alias(name) for name in dimension.columns if name != join_key
    ]
    matches = dimension.join(F.broadcast(top_df), join_key)
    return (
        top_df.unionByName(matches, allowMissingColumns=True)
        .groupBy(*top_df.columns)
        .agg(*attributes)
    )
