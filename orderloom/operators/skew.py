"""Data skew handling for when one file or one key, such as the shop counter's customer id, holds most rows."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's minimum file split size, and the amount of compressed JSON that justifies a separate parse task.
_MIN_SPLIT_BYTES = 4 * 2**20
_BYTES_PER_PARSE_TASK = 2**19
# Spark estimates join input sizes from compressed file sizes. In-memory hash tables are tens of times larger.
_MEMORY_EXPANSION_FACTOR = 32


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `facts` to a `dimension` with one row per key, using salting to distribute hot keys across tasks.

    A dimension within the session's broadcast threshold is joined directly, without shuffling the facts.
    Otherwise, each key is salted across all shuffle partitions. The salt is a hash of `spread_by`, a column that
    varies within a key, so partitioning is deterministic across task retries. A dimension row is replicated only
    for the salts that occur with its key: once for a rare key, once per partition for a hot key. Null keys never
    match and are salted like any other key.

    `facts` may be read twice, so it should be a scan or a materialized table.
    """
    if fits_broadcast(dimension):
        return facts.join(dimension, list(join_keys), how)
    salted_facts, salted_dimension = _salt_join_sides(
        facts, dimension, join_keys, spread_by
    )
    return salted_facts.join(salted_dimension, [*join_keys, "_salt"], how).drop("_salt")


def join_growing_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Like `salted_join`, for a `dimension` that grows with the facts: broadcast only if `fits_broadcast_in_memory`."""
    if fits_broadcast_in_memory(dimension):
        return facts.join(dimension, list(join_keys), how)
    salted_facts, salted_dimension = _salt_join_sides(
        facts, dimension.hint("merge"), join_keys, spread_by
    )
    return salted_facts.join(
        salted_dimension.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast threshold, so that joining it needs no shuffle."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def fits_broadcast_in_memory(df: DataFrame) -> bool:
    """Return whether the estimated hash table size of `df` is within the session's broadcast threshold."""
    return _estimate_size_bytes(
        df
    ) * _MEMORY_EXPANSION_FACTOR <= _get_broadcast_threshold(df)


def disable_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which broadcasts neither side, unless `df` passes `fits_broadcast_in_memory`.

    Without the hint, Spark underestimates narrow projections of millions of rows and collects them on the driver.
    """
    return df if fits_broadcast_in_memory(df) else df.hint("merge")


def repartition_for_parsing(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition an input that is expensive to parse but too small on disk to be split across all cores.

    An input that already has enough splits is returned unchanged, so the shuffle is always small.
    """
    if df.isStreaming:
        return df
    size_bytes = _estimate_size_bytes(df)
    num_tasks = min(
        size_bytes // _BYTES_PER_PARSE_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_tasks, partition_col)
        if num_tasks > max(size_bytes // _MIN_SPLIT_BYTES, 1)
        else df
    )


def _salt_join_sides(
    facts: DataFrame, dimension: DataFrame, join_keys: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts))
    )
    return salted_facts, salted_facts.select(*join_keys, "_salt").distinct().join(
        dimension, list(join_keys)
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins. It is based on file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return _parse_size(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def _parse_size(setting: str) -> int:
    """Parse a size setting such as '10485760b', '64MB' or '-1' into bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
