"""Deterministic random numbers, exact k-th values and row numbering, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.sources.scratch import save

_HISTOGRAM_BINS = 4096


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a uniform value strictly between 0 and 1, so that task retries produce the same value."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(2**52)


def find_kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact `k`-th largest value in a column of finite values, for `k` from 1 to the number of values.

    Each pass builds an equal-width histogram and narrows the search to the bin that contains the result.
    """
    value = F.col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low < high:
        bins = df.filter(value.between(low, high)).groupBy(
            F.floor((value - low) / (high - low) * _HISTOGRAM_BINS)
        )
        for _, count, low, high in sorted(
            bins.agg(F.count("*"), F.min(value), F.max(value)).collect(), reverse=True
        ):
            if k <= count:
                break
            k -= count
    return low


def assign_group_row_numbers(
    df: DataFrame,
    group: Column,
    identity: Sequence[Column | str],
    name: str,
    lanes: int,
) -> DataFrame:
    """Add the column `name` with consecutive 0-based row numbers within each non-null `group`.

    The order is pseudorandom and depends only on `identity` and `lanes`. Each group is salted into `lanes` buckets by
    a hash of `identity`. Each bucket is numbered separately and offset by the sizes of the preceding ones, so a group
    of any size is spread over the cluster. Rows with equal `identity` get adjacent numbers. `df` is scanned twice.
    """
    salted_df = df.select(
        F.struct("*").alias("row"),
        group.alias("group"),
        F.pmod(F.xxhash64(*identity), F.lit(lanes)).alias("lane"),
        F.struct(*identity).alias("identity"),
    )
    running_count = F.sum("count").over(Window.partitionBy("group").orderBy("lane"))
    offsets_df = (
        salted_df.groupBy("group", "lane")
        .count()
        .withColumn("shift", running_count - F.col("count"))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("group", "lane").orderBy("identity")
    )
    numbered_df = salted_df.withColumn("in_lane", local_row_number).join(
        offsets_df, ["group", "lane"]
    )
    row_number = F.col("shift") + F.col("in_lane") - 1
    return numbered_df.select(
        F.col("row").withField(name, row_number).alias("row")
    ).select("row.*")


def assign_sorted_chunks(
    df: DataFrame, group: str, name: str, chunk_size: int
) -> DataFrame:
    """Split each non-null `group`, sorted by all other columns, into chunks of `chunk_size` rows and add the 0-based
    chunk index as the column `name`.

    Duplicate rows are aggregated into counts and the distinct rows are range-partitioned, so no task sorts a whole
    group. The partition boundaries are sampled, but the chunks do not depend on them.
    """
    counts_df = df.groupBy(
        F.col(group).alias("group"), F.struct(*df.drop(group).columns).alias("row")
    ).count()
    partitioned_df = save(
        counts_df.repartitionByRange("group", "row").withColumn(
            "lane", F.spark_partition_id()
        )
    )
    partition_counts = partitioned_df.groupBy("group", "lane").agg(
        F.sum("count").alias("count")
    )
    offset = F.sum("count").over(Window.partitionBy("group").orderBy("lane")) - F.col(
        "count"
    )
    running_count = F.sum("count").over(
        Window.partitionBy("group", "lane").orderBy("row")
    )
    spans_df = (
        partitioned_df.withColumn("in_lane", running_count)
        .join(
            partition_counts.select("group", "lane", offset.alias("shift")),
            ["group", "lane"],
        )
        .selectExpr(
            "group",
            "row",
            "shift + in_lane - count AS first",
            "shift + in_lane AS beyond",
        )
        .withColumn(
            "piece",
            F.explode(
                F.expr(
                    f"sequence(first div {chunk_size}, (beyond - 1) div {chunk_size})"
                )
            ),
        )
    )
    num_copies = F.least("beyond", (F.col("piece") + 1) * chunk_size) - F.greatest(
        "first", F.col("piece") * chunk_size
    )
    return spans_df.repartition("group", "piece").select(
        F.col("group").alias(group),
        F.inline(F.array_repeat("row", num_copies.cast("int"))),
        F.col("piece").alias(name),
    )
