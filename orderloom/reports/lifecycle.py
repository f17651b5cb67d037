"""Customer acquisition, retention and cohort reports.

Each report collects a customer's active months in a single aggregation to avoid self-joins. The size of that
set is bounded by the number of months, regardless of order volume. Window partitions likewise hold at most
one row per month.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import total
from orderloom.functions.times import period_start
from orderloom.operators.calendar import zero_fill_spine, build_month_spine
from orderloom.operators.scope import Scope
from orderloom.reports.measures import sum_columns


class CohortMatrix(NamedTuple):
    """A sparse cohort matrix: its non-empty `cells` and all the `months` on its axes."""

    cells: DataFrame
    months: DataFrame


def customer_months(orders: DataFrame, scope: Scope) -> DataFrame:
    """Return one row per customer and active month in scope, with the cohort month and a prior-month activity flag."""
    active_months = (
        scope.customer_orders(orders)
        .groupBy("customer_id")
        .agg(F.collect_set(_order_month()).alias("months"))
    )
    return active_months.withColumn("order_month", F.explode("months")).select(
        "customer_id",
        "order_month",
        F.array_min("months").alias("cohort_month"),
        F.array_contains("months", F.add_months("order_month", -1)).alias(
            "is_retained"
        ),
    )


def months_in_scope(orders: DataFrame, scope: Scope) -> DataFrame:
    """Return the spine for monthly reports: the `period_start` of every month that overlaps the scope."""
    return build_month_spine(orders.sparkSession, scope.first_date(), scope.last_date())


def customer_base(orders: DataFrame, scope: Scope) -> DataFrame:
    """Count customers whose first-ever order falls within the scope (new) or before it (returning).

    Customers count as returning even if they have no orders within the scope.
    """
    start = scope.first_date()
    end = scope.last_date()
    first_order_date = F.col("first")
    order_history = replace(scope, start=None, end=max(start, end)).customer_orders(
        orders
    )
    first_orders = order_history.groupBy("customer_id").agg(
        F.min("local_date").alias("first")
    )
    return first_orders.agg(
        F.count_if(first_order_date.between(start, end)).alias("new_customers"),
        F.count_if(first_order_date < F.lit(start)).alias("returning_customers"),
    )


def monthly_retention(orders: DataFrame, scope: Scope) -> DataFrame:
    """Count the customers active in each month, in the previous month, and in both.

    Only orders in scope count, so the first month has no previous customers and boundary months may be partial.
    """
    monthly_counts = (
        customer_months(orders, scope)
        .groupBy(F.col("order_month").alias("period_start"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if("is_retained").alias("retained_customers"),
        )
    )
    previous_customers = (
        F.lag("customers", 1, 0)
        .over(Window.orderBy("period_start"))
        .alias("previous_customers")
    )
    series = zero_fill_spine(months_in_scope(orders, scope), monthly_counts)
    return series.select(
        "period_start", "customers", previous_customers, "retained_customers"
    ).orderBy("period_start")


def build_cohort_matrix(orders: DataFrame, scope: Scope) -> CohortMatrix:
    """Count customers by cohort month (first order in scope) and activity month. Earlier history is ignored."""
    group_cols = ["cohort_month", "order_month"]
    cells = (
        customer_months(orders, scope)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("customers"))
    )
    return CohortMatrix(cells.orderBy(*group_cols), months_in_scope(orders, scope))


def new_vs_returning(orders: DataFrame, scope: Scope) -> DataFrame:
    """Count new and returning customers per month. A customer is new in the month of their first-ever order."""
    start = scope.first_date()
    month_in_scope = F.when(F.col("local_date") >= F.lit(start), _order_month())
    is_new = F.col("period_start") == F.col("first_month")
    monthly_counts = (
        scope.since(None)
        .customer_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.min(_order_month()).alias("first_month"),
            F.collect_set(month_in_scope).alias("months"),
        )
        .withColumn("period_start", F.explode("months"))
        .groupBy("period_start")
        .agg(
            F.count_if(is_new).alias("new_customers"),
            F.count_if(~is_new).alias("returning_customers"),
        )
    )
    return zero_fill_spine(months_in_scope(orders, scope), monthly_counts).orderBy(
        "period_start"
    )


def cohort_value_curve(orders: DataFrame, scope: Scope) -> DataFrame:
    """Return each cohort's cumulative revenue per acquired customer for every month through the scope's end."""
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohort_activity = (
        scope.customer_orders(orders)
        .groupBy("customer_id", _order_month().alias("order_month"))
        .agg(total("total_value").alias("revenue"))
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month", _cohort_age_months(F.col("order_month")).alias("active_age")
        )
        .agg(F.count("*").alias("active_customers"), *sum_columns("revenue"))
    )

    # Fill gaps by expanding each active month over the inactive months before the cohort's next activity.
    cohort_window = Window.partitionBy("cohort_month").orderBy("active_age")
    max_age = _cohort_age_months(F.lit(scope.last_date().replace(day=1)))
    age_ranges = cohort_activity.withColumns(
        {
            "cohort_size": F.first("active_customers").over(cohort_window),
            "cumulative_revenue": F.sum("revenue").over(cohort_window),
            "quiet_until": F.coalesce(
                F.lead("active_age").over(cohort_window) - 1, max_age
            ),
        }
    )
    is_active = F.col("age_months") == F.col("active_age")
    return age_ranges.withColumn(
        "age_months", F.explode(F.sequence("active_age", "quiet_until"))
    ).select(
        "cohort_month",
        "age_months",
        "cohort_size",
        *(
            F.when(is_active, F.col(name)).otherwise(0).alias(name)
            for name in ("active_customers", "revenue")
        ),
        "cumulative_revenue",
        (F.col("cumulative_revenue") / F.col("cohort_size")).alias(
            "value_per_customer"
        ),
    )


def _order_month() -> Column:
    return period_start("local_date", "month")


def _cohort_age_months(month: Column) -> Column:
    return (
        (F.year(month) - F.year("cohort_month")) * 12
        + F.month(month)
        - F.month("cohort_month")
    )
