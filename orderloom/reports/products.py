"""Product sales, discount and market basket reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import line_revenue, paid_price, total
from orderloom.operators.cooccurrence import find_frequent_pairs
from orderloom.operators.ranking import (
    SHORT_LIST,
    Limit,
    build_ranking_order,
    top_k,
    compute_value_distribution,
)
from orderloom.operators.scope import Scope
from orderloom.operators.skew import salted_join
from orderloom.sources.scratch import save


def top_products(
    orders: DataFrame,
    items: DataFrame,
    skus: DataFrame,
    products: DataFrame,
    scope: Scope,
    sort_by: str = "revenue",
    limit: Limit = None,
) -> DataFrame:
    """Return the top SKUs by 'revenue' or 'quantity', grouped by the SKU and product IDs on the order lines.

    Revenue is line revenue, excluding freight. Names are joined only after the top rows are selected.
    """
    sku_sales = (
        scope.children(orders, items)
        .groupBy("sku_id", "product_id")
        .agg(
            total("quantity").alias("quantity"),
            total(line_revenue("selling_price", "price", "quantity")).alias("revenue"),
        )
    )
    sort_cols = (
        ["quantity", "revenue"] if sort_by == "quantity" else ["revenue", "quantity"]
    )
    return (
        top_k(
            sku_sales,
            build_ranking_order(sort_cols, ["sku_id", "product_id"]),
            SHORT_LIST.resolve(limit),
        )
        .join(skus.select("sku_id", "sku_name"), "sku_id", "left")
        .join(products.select("product_id", "product_name"), "product_id", "left")
        .select(
            "place",
            "sku_id",
            "product_id",
            "sku_name",
            "product_name",
            "quantity",
            "revenue",
        )
        .orderBy("place")
    )


def discount_depth(
    orders: DataFrame, items: DataFrame, products: DataFrame, scope: Scope
) -> DataFrame:
    """Return each product's discount as a share of its full-price revenue.

    `cumulative_share` is the share of total revenue from products with equal or higher revenue.
    """
    quantity = F.col("quantity")
    unit_price = paid_price("selling_price", "price")
    full_price = F.coalesce("price", unit_price)
    product_sales = save(
        scope.children(orders, items.dropna(subset="product_id"))
        .groupBy("product_id")
        .agg(
            total(quantity).alias("units"),
            total(F.when(unit_price < full_price, quantity)).alias("discounted_units"),
            total(full_price * quantity).alias("full_revenue"),
            total(unit_price * quantity).alias("revenue"),
        )
    )
    distribution = compute_value_distribution(
        product_sales, "revenue", weight=F.col("revenue")
    )
    return (
        salted_join(product_sales, distribution, ["revenue"], spread_by="product_id")
        .join(products.select("product_id", "brand"), "product_id", "left")
        .select(
            "product_id",
            "brand",
            "units",
            "discounted_units",
            "full_revenue",
            "revenue",
            F.try_divide(
                F.col("full_revenue") - F.col("revenue"), "full_revenue"
            ).alias("discount_rate"),
            F.try_divide(F.col("overall") - F.col("below"), "overall").alias(
                "cumulative_share"
            ),
        )
    )


def sku_affinity(
    orders: DataFrame, items: DataFrame, scope: Scope, min_orders: int = 3
) -> DataFrame:
    """Return SKU pairs that co-occur in at least `min_orders` orders. `lift` above 1 means more often than chance."""
    lines = scope.children(orders, items.dropna(subset="sku_id"))
    basket_items = save(
        lines.select(
            F.col("order_id").alias("basket"), F.col("sku_id").alias("item")
        ).distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    support_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return find_frequent_pairs(basket_items, min_orders).select(
        F.col("item_a").alias("sku_a"),
        F.col("item_b").alias("sku_b"),
        F.col("shared").alias("pair_orders"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (F.col("shared") * float(basket_count) / support_product).alias("lift"),
    )
