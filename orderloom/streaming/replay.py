"""Replay an archived table through a stream to backfill the stream's tables."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each chunk comes from only a few input splits. Small row groups let the stream read it with many tasks.
_ROW_GROUP_BYTES = 4 * 2**20


def replay(
    archive: DataFrame, order_by: str, landing_path: str, num_chunks: int = 3
) -> Iterator[int]:
    """Copy all rows of `archive` unchanged to a landing directory in chunks, yielding each written chunk's index.

    Chunks are of similar size and ordered by `order_by`, which must not be null. The caller should let its
    stream catch up after each yield.
    """
    order_col = F.col(order_by)
    quantiles = F.percentile_approx(
        order_col,
        [chunk_index / num_chunks for chunk_index in range(1, num_chunks)],
        100,
    )
    bounds = (
        archive.agg(F.array_distinct(quantiles).cast("array<string>")).first()[0]
        if num_chunks > 1
        else None
    )
    bounds = [
        F.lit(bound).cast(archive.schema[order_by].dataType) for bound in bounds or []
    ]
    for chunk_index, (lower_bound, upper_bound) in enumerate(
        pairwise([None, *bounds, None])
    ):
        chunk = (
            archive if lower_bound is None else archive.filter(order_col > lower_bound)
        )
        chunk = chunk if upper_bound is None else chunk.filter(order_col <= upper_bound)
        chunk.write.mode("append").option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(landing_path)
        yield chunk_index
