"""Campaign, coupon and promotion performance and attribution reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import total
from orderloom.functions.orders import DIRECT_TRAFFIC, NO_TAG, is_direct_traffic
from orderloom.functions.text import fill_null_text
from orderloom.operators.ranking import LONG_LIST, Limit, build_ranking_order, top_k
from orderloom.operators.scope import Scope
from orderloom.reports.measures import orders_and_revenue, sum_columns

# Dashboard labels for orders with no coupon or no promotion.
NO_COUPON = "(sem cupom)"
NO_PROMOTION = "(sem promocao)"

QUICK_REPEAT_WINDOW = timedelta(days=90)


def utm_performance(orders: DataFrame, scope: Scope, limit: Limit = None) -> DataFrame:
    """Return orders and revenue per UTM source, medium and campaign.

    Null tags are labelled after grouping, so they are not merged with the literal tag '(none)'.
    """
    utm_cols = ["utm_source", "utm_medium", "utm_campaign"]
    campaign_totals = scope.orders(orders).groupBy(*utm_cols).agg(*orders_and_revenue())
    top_campaigns = top_k(
        campaign_totals,
        build_ranking_order(["revenue"], utm_cols),
        LONG_LIST.resolve(limit),
    )
    return top_campaigns.withColumns(
        {name: fill_null_text(name, NO_TAG) for name in utm_cols}
    )


def coupon_performance(
    orders: DataFrame, promotions: DataFrame, scope: Scope, limit: Limit = None
) -> DataFrame:
    """Return orders and revenue per coupon code on applied promotions. `is_missing` flags the null code.

    An order's total is counted once per promotion row, so revenue does not reconcile with the shop total. See
    `coupon_attribution` for results that count each order once per coupon.
    """
    coupon_totals = (
        _with_promotions(orders, promotions, scope)
        .groupBy("coupon_code")
        .agg(*_promotion_measures())
    )
    flagged_coupons = coupon_totals.select(
        "coupon_code", F.isnull("coupon_code").alias("is_missing"), "orders", "revenue"
    )
    top_coupons = top_k(
        flagged_coupons,
        build_ranking_order(["revenue"], ["coupon_code"]),
        LONG_LIST.resolve(limit),
    )
    return top_coupons.withColumn(
        "coupon_code", fill_null_text("coupon_code", NO_COUPON)
    )


def promotion_performance(
    orders: DataFrame, promotions: DataFrame, scope: Scope, limit: Limit = None
) -> DataFrame:
    """Return orders, revenue and discount per promotion name and type. Order totals count once per promotion row."""
    promotion_totals = (
        _with_promotions(orders, promotions, scope)
        .groupBy(
            fill_null_text("promotion_name", NO_PROMOTION).alias("promotion_name"),
            "promotion_type",
        )
        .agg(*_promotion_measures(), total("discount_value").alias("discount"))
    )
    return top_k(
        promotion_totals,
        build_ranking_order(["revenue"], ["promotion_name", "promotion_type"]),
        LONG_LIST.resolve(limit),
    )


def coupon_attribution(
    orders: DataFrame, promotions: DataFrame, scope: Scope
) -> DataFrame:
    """Return metrics per coupon, deduplicating codes across each order's header and promotion rows."""

    def build_coupon_struct(code_col: str, on_promotion: bool) -> Column:
        return F.struct(
            F.col(code_col).alias("code"), F.lit(on_promotion).alias("on_promotion")
        )

    order_coupons = (
        scope.children(
            orders, promotions, "customer_id", "total_value", "coupon", how="left"
        )
        .select(
            "*",
            F.inline(
                F.array(
                    build_coupon_struct("coupon", False),
                    build_coupon_struct("coupon_code", True),
                )
            ),
        )
        .filter(F.col("code") != "")
        .groupBy("order_id", "customer_id", "total_value", "code")
        .agg(
            F.bool_or("on_promotion").alias("on_promotion"),
            F.sum(F.when(F.col("on_promotion"), F.col("discount_value"))).alias(
                "discount"
            ),
        )
    )
    return order_coupons.groupBy(F.col("code").alias("coupon_code")).agg(
        *orders_and_revenue(),
        F.count_if(~F.col("on_promotion")).alias("header_only_orders"),
        *sum_columns("discount"),
        F.count_distinct("customer_id").alias("customers"),
    )


def acquisition_source_value(orders: DataFrame, scope: Scope) -> DataFrame:
    """Attribute all of a customer's revenue and repeat purchases to the source of their first order.

    Spark pushes the row number filter below the shuffle, so each task sends at most two orders per customer
    to the window.
    """
    customer_orders = scope.customer_orders(orders)
    order_rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("creation_date", "order_id")
    )
    source = F.when(is_direct_traffic("utm_source"), DIRECT_TRAFFIC).otherwise(
        F.col("utm_source")
    )
    acquisitions = (
        customer_orders.withColumn("nth", order_rank)
        .filter(F.col("nth") <= 2)
        .groupBy("customer_id")
        .agg(
            F.min_by(source, "nth").alias("acquisition_source"),
            F.min_by("total_value", "nth").alias("first_order_revenue"),
            (F.max("creation_date") - F.min("creation_date")).alias("wait"),
        )
    )
    is_repeat = F.col("orders") > 1
    return (
        acquisitions.join(
            customer_orders.groupBy("customer_id").agg(*orders_and_revenue()),
            "customer_id",
        )
        .groupBy("acquisition_source")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(is_repeat).alias("repeat_customers"),
            F.count_if(is_repeat & (F.col("wait") <= F.lit(QUICK_REPEAT_WINDOW))).alias(
                "repeat_within_90_days"
            ),
            *sum_columns("first_order_revenue"),
            total("revenue").alias("lifetime_revenue"),
        )
    )


def _with_promotions(
    orders: DataFrame, promotions: DataFrame, scope: Scope
) -> DataFrame:
    return scope.children(orders, promotions, "total_value", how="left")


def _promotion_measures() -> list[Column]:
    return [
        F.count_distinct("order_id").alias("orders"),
        total("total_value").alias("revenue"),
    ]
