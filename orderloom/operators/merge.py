"""Set-based operations for deduplicating, upserting and combining tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName
from orderloom.functions.times import is_older_version
from orderloom.operators.skew import disable_broadcast_if_large

# Returns the stored rows of a table that match the given keys, like `matching` and `Store.read`.
RowLookup = Callable[[DataFrame], DataFrame]


def get_first_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order_by`.

    Spark plans a filter on `row_number` as a group limit on both sides of the shuffle. Each task emits one
    row per key, so a skewed key is reduced map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def get_latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Nulls rank lowest."""
    return get_first_per_key(
        rows, key_cols, [F.desc_nulls_last(name) for name in version]
    )


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match one of the distinct rows of `keys`.

    An outer join from a small batch to a large table shuffles the table. A semi-join can avoid this:
    Spark broadcasts the batch's keys if it estimates them to be small enough, and shuffles otherwise.
    """
    return rows.join(keys, keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`, i.e. those an insert that skips duplicates would add."""
    return rows.join(keys, keys.columns, "left_anti")


def build_range_filter(rows: DataFrame, column: str, num_ranges: int = 32) -> Column:
    """Build a range predicate covering every value of an integer `column` in `rows`.

    It is selective when the values are clustered. Unlike a join, it enables Parquet file and row group skipping.
    """
    value = F.col(column)
    min_value, max_value = rows.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return F.lit(False)
    bucket = F.floor(value / ((max_value - min_value) / num_ranges + 1))
    bounds = sorted(
        rows.filter(value.isNotNull())
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    )
    return F.expr(
        " or ".join(
            f"(`{column}` >= {lower}L and `{column}` <= {upper}L)"
            for _, lower, upper in bounds
        )
    )


def compute_upsert_rows(
    stored: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    *,
    version: Sequence[str] = (),
    fixed: Sequence[str] = (),
    sticky: Sequence[str] = (),
) -> DataFrame:
    """Return the rows to write when upserting `incoming` (one row per key), each with its `action`.

    An incoming row overwrites the stored one, nulls included, unless its `version` is older. `fixed` columns
    are set on insert only; `sticky` columns keep their stored value when the incoming value is null.
    """
    stored_row = F.col("_stored")
    exists = stored_row.isNotNull()

    def merge_column(name: str) -> Column:
        if name in fixed:
            return F.when(exists, stored_row[name]).otherwise(F.col(name))
        return F.coalesce(name, stored_row[name])

    stored_struct = F.struct(
        *dict.fromkeys([*key_cols, *version, *fixed, *sticky])
    ).alias("_stored")
    joined = incoming.join(
        disable_broadcast_if_large(stored.select(*key_cols, stored_struct)),
        list(key_cols),
        "left",
    )
    if version:
        joined = joined.filter(
            ~is_older_version(list(version), [stored_row[name] for name in version])
        )
    action = F.when(exists, "updated").otherwise("inserted")
    return joined.withColumns(
        {name: merge_column(name) for name in (*fixed, *sticky)} | {"action": action}
    ).drop("_stored")


def replace_by_key(
    stored: DataFrame, incoming: DataFrame, replaced_keys: DataFrame
) -> DataFrame:
    """Return `stored` with the rows matching `replaced_keys` removed and `incoming` appended.

    The keys are passed separately because a key may have no replacement rows, e.g. when all lines of an order
    are removed. Columns missing from either side are filled with nulls.
    """
    unchanged = anti_join(stored, replaced_keys)
    return unchanged.unionByName(incoming, allowMissingColumns=True)


def union_with_label(
    label_col: str, results: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames with the same schema, adding a leading `label_col` that identifies each row's source."""
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(label).alias(label_col), "*")
            for label, df in results.items()
        ),
    )
