"""Exact item co-occurrence counts without a full self-join of each basket.

Three optimizations reduce the work without losing any qualifying pair:

* Items in fewer than `min_support` baskets cannot be part of a frequent pair and are pruned first.
* A frequent pair shares at least `min_support` baskets, so one of them lies outside the `min_support - 1` widest
  baskets of either item. Those wide baskets are *deferred*: they generate no pairs among the items that defer
  them, and are only checked for candidate pairs found elsewhere. The cost of a bulk order of the whole catalogue
  is therefore linear in its line count.
* The remaining items of a wide basket are split into blocks, and the block pairs are distributed across all tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import or_zero
from orderloom.operators.skew import salted_join
from orderloom.sources.scratch import save

BLOCK_SIZE = 64


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find item pairs in at least `min_support` baskets, given materialized, distinct (`basket`, `item`) rows.

    Returns `item_a` < `item_b`, their `shared` basket count, and the per-item counts `baskets_a` and `baskets_b`.
    """
    wide_baskets = save(
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("width"))
        .filter(F.col("width") > block_size)
    )
    with_width = salted_join(basket_items, wide_baskets, ["basket"], spread_by="item")
    items = save(
        _find_frequent_items(
            basket_items, with_width.dropna(subset="width"), min_support
        )
    )

    is_deferred = F.coalesce(
        F.array_contains("deferred", F.col("basket")), F.lit(False)
    )
    filtered = salted_join(
        with_width, items, ["item"], spread_by="basket", how="inner"
    ).withColumn("defers", is_deferred)
    pairs = _count_pairs_in_blocks(filtered, block_size)
    for side in "ab":
        pairs = pairs.join(
            items.toDF(*(f"{name}_{side}" for name in items.columns)), f"item_{side}"
        )
    support = F.col("count") + or_zero(
        F.array_size(F.array_intersect("deferred_a", "deferred_b"))
    )
    pair_counts = pairs.select(
        "item_a", "item_b", support.alias("shared"), "baskets_a", "baskets_b"
    )
    return pair_counts.filter(F.col("shared") >= min_support)


def _find_frequent_items(
    basket_items: DataFrame, wide_basket_items: DataFrame, min_support: int
) -> DataFrame:
    """Return each frequent item with its basket count and up to `min_support - 1` deferred baskets."""
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("width"), "basket")
    )
    widest_baskets = wide_basket_items.withColumn("place", rank).filter(
        F.col("place") < min_support
    )
    deferred = widest_baskets.groupBy("item").agg(
        F.collect_list("basket").alias("deferred")
    )
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    return item_counts.filter(F.col("baskets") >= min_support).join(
        deferred, "item", "left"
    )


def _count_pairs_in_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count the shared baskets of each item pair, excluding baskets deferred by both items."""
    block_count = F.coalesce(F.ceil(F.col("width") / block_size), F.lit(1))
    blocks = basket_items.groupBy(
        "basket",
        (block_count - 1).alias("last_block"),
        F.pmod(F.xxhash64("item"), block_count).alias("block"),
    ).agg(F.collect_list(F.struct("item", "defers")).alias("members"))

    low_blocks = blocks.select(
        "basket",
        F.col("block").alias("low"),
        F.explode(F.sequence("block", "last_block")).alias("high"),
        "members",
    )
    high_blocks = blocks.select(
        "basket",
        F.explode(F.sequence(F.lit(0), "block")).alias("low"),
        F.col("block").alias("high"),
        F.col("members.item").alias("all_partners"),
        F.filter("members", lambda member: ~member["defers"])["item"].alias(
            "active_partners"
        ),
    )
    partners = F.when(F.col("defers"), F.col("active_partners")).otherwise(
        F.col("all_partners")
    )
    # Force a sort-merge join: a broadcast would leave all block pairs of a basket in the few tasks holding its blocks.
    return (
        low_blocks.hint("merge")
        .join(high_blocks, ["basket", "low", "high"])
        .select("low", "high", "all_partners", "active_partners", F.inline("members"))
        .select("low", "high", "item", F.explode(partners).alias("partner"))
        .filter((F.col("low") < F.col("high")) | (F.col("item") < F.col("partner")))
        .groupBy(
            F.least("item", "partner").alias("item_a"),
            F.greatest("item", "partner").alias("item_b"),
        )
        .count()
    )
