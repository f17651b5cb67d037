"""Order-level and line-level detail for report drill-downs and exports."""

from pyspark.sql import DataFrame

from orderloom.functions.money import line_revenue
from orderloom.functions.text import display_name
from orderloom.operators.scope import Scope
from orderloom.operators.skew import salted_join


def order_details(orders: DataFrame, customers: DataFrame, scope: Scope) -> DataFrame:
    """Return the orders in scope with customer details. Totals reconcile with the sales summary revenue."""
    customer_details = customers.select(
        "customer_id", "email", "first_name", "last_name"
    )
    return salted_join(
        scope.orders(orders), customer_details, ["customer_id"], spread_by="order_id"
    ).select(
        "order_id",
        "local_date",
        "status",
        "utm_source",
        "customer_id",
        "email",
        display_name("first_name", "last_name").alias("customer_name"),
        "total_value",
    )


def line_details(orders: DataFrame, items: DataFrame, scope: Scope) -> DataFrame:
    """Return the line items of the orders in scope. Revenue reconciles with the product reports."""
    revenue = line_revenue("selling_price", "price", "quantity").alias("revenue")
    lines = scope.children(orders, items, "local_date")
    return lines.select(
        "order_id",
        "unique_item_id",
        "local_date",
        "sku_id",
        "product_id",
        "quantity",
        revenue,
    )
