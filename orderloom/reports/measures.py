"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.money import total


def orders_and_revenue() -> list[Column]:
    """Return the `orders` count and `revenue` sum expressions. Assumes one input row per order."""
    return [F.count("*").alias("orders"), total("total_value").alias("revenue")]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in names]
