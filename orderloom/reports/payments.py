"""Payment reports. Amounts are payment values, while the scope's status filter applies to the order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import total
from orderloom.operators.ranking import SHORT_LIST, Limit, build_ranking_order, top_k
from orderloom.operators.scope import Scope


def payment_breakdown(
    orders: DataFrame, payments: DataFrame, scope: Scope, limit: Limit = None
) -> DataFrame:
    """Return the top payment groups and methods by revenue."""
    group_cols = ["payment_group", "payment_name"]
    payment_totals = (
        scope.children(orders, payments)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("payments"), total("payment_value").alias("revenue"))
    )
    return top_k(
        payment_totals,
        build_ranking_order(["revenue"], group_cols),
        SHORT_LIST.resolve(limit),
    )


def installment_breakdown(
    orders: DataFrame, payments: DataFrame, scope: Scope
) -> DataFrame:
    """Aggregate payments by group, installment count and status, with each row's share of the group's amount."""
    installment_totals = (
        scope.children(orders, payments)
        .groupBy("payment_group", "installments", "payment_status")
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            total("payment_value").alias("amount"),
        )
    )
    group_total = F.sum("amount").over(Window.partitionBy("payment_group"))
    return installment_totals.withColumn(
        "amount_share", F.try_divide("amount", group_total)
    )
