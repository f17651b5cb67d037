"""Customer segmentation and lifetime value reports.

Every report aggregates orders to one row per customer first, so high-volume customers do not skew the
downstream joins and rankings.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import integer_divide, total, truncated_average
from orderloom.functions.orders import is_completed
from orderloom.functions.text import display_name
from orderloom.operators.ranking import (
    SHORT_LIST,
    Limit,
    build_ranking_order,
    enrich_top_k,
    top_k,
    compute_value_distribution,
)
from orderloom.operators.scope import Scope
from orderloom.operators.skew import salted_join
from orderloom.reports.measures import orders_and_revenue, sum_columns
from orderloom.sources.scratch import save

# Maps the Brazilian abbreviations for an individual (pf) and a company (pj) to `is_corporate`.
IS_CORPORATE_BY_CUSTOMER_TYPE = {"pf": False, "pj": True}

MAX_RFM_SCORE = 5


def top_customers(
    orders: DataFrame, customers: DataFrame, scope: Scope, limit: Limit = None
) -> DataFrame:
    """Return the top customers by revenue. Orders without a customer are ranked as one row with a null ID."""
    customer_totals = (
        scope.orders(orders).groupBy("customer_id").agg(*orders_and_revenue())
    )
    ranked_customers = top_k(
        customer_totals,
        build_ranking_order(["revenue"], ["customer_id"]),
        SHORT_LIST.resolve(limit),
    )
    customer_name = display_name("first_name", "last_name").alias("customer_name")
    return (
        enrich_top_k(
            ranked_customers,
            customers.select("customer_id", "email", "first_name", "last_name"),
            "customer_id",
        )
        .select("place", "customer_id", "email", customer_name, "orders", "revenue")
        .orderBy("place")
    )


def customer_types(orders: DataFrame, customers: DataFrame, scope: Scope) -> DataFrame:
    """Summarize individual and corporate customers, always returning both rows. The average is truncated."""
    customer_totals = (
        scope.customer_orders(orders).groupBy("customer_id").agg(*orders_and_revenue())
    )

    def build_type_metrics(label: str, is_corporate: bool) -> Column:
        matches_type = F.col("is_corporate") == is_corporate
        return F.struct(
            F.lit(label).alias("customer_type"),
            F.count_if(matches_type).alias("total_customers"),
            total(F.when(matches_type, F.col("orders"))).alias("total_orders"),
            total(F.when(matches_type, F.col("revenue"))).alias("total_revenue"),
        )

    return (
        customer_totals.join(customers, "customer_id")
        .agg(
            F.array(
                *(
                    build_type_metrics(*entry)
                    for entry in IS_CORPORATE_BY_CUSTOMER_TYPE.items()
                )
            ).alias("types")
        )
        .select(F.inline("types"))
        .withColumn(
            "avg_order_value", truncated_average("total_revenue", "total_orders")
        )
    )


def lifetime_value(
    orders: DataFrame, scope: Scope, as_of: date | None = None
) -> DataFrame:
    """Return each customer's spend, longest order gap, revenue rank, and recency at `as_of` or the scope's end."""
    completed_revenue = total(
        F.when(is_completed("status"), F.col("total_value"))
    ).alias("completed_revenue")
    daily_totals = (
        scope.customer_orders(orders)
        .groupBy("customer_id", "local_date")
        .agg(*orders_and_revenue(), completed_revenue)
    )
    previous_order_date = F.lag("local_date").over(
        Window.partitionBy("customer_id").orderBy("local_date")
    )
    customer_metrics = save(
        daily_totals.withColumn("gap", F.datediff("local_date", previous_order_date))
        .groupBy("customer_id")
        .agg(
            F.min("local_date").alias("first_date"),
            F.max("local_date").alias("last_date"),
            *sum_columns("orders", "revenue", "completed_revenue"),
            F.max("gap").alias("longest_gap_days"),
            F.datediff(F.lit(as_of or scope.last_date()), F.max("local_date")).alias(
                "days_since_last"
            ),
        )
    )
    ranks = compute_value_distribution(
        customer_metrics, "revenue", weight=F.lit(1)
    ).select(
        "revenue",
        (F.col("overall") - F.col("below") - F.col("weight") + 1).alias("revenue_rank"),
    )
    return salted_join(
        customer_metrics, ranks, ["revenue"], spread_by="customer_id"
    ).select(*customer_metrics.columns, "revenue_rank")


def compute_rfm(orders: DataFrame, scope: Scope) -> DataFrame:
    """Return each customer's `recency_days` as of the end of the scope, `orders` and `revenue`."""
    end = scope.last_date()
    recency = F.datediff(F.lit(end), F.max("local_date")).alias("recency_days")
    return (
        scope.customer_orders(orders)
        .groupBy("customer_id")
        .agg(recency, *orders_and_revenue())
    )


def rfm_scores(orders: DataFrame, scope: Scope) -> DataFrame:
    """Assign each customer quintile scores from 1 to 5 for recency, frequency and monetary value.

    Ties get the same score. Each score is defined by its minimum value, so at most fifteen thresholds give
    exact results without ranking all customers three times.
    """
    rfm = save(compute_rfm(orders, scope))
    metrics = {
        "recency_score": -F.col("recency_days").cast("long"),
        "frequency_score": F.col("orders"),
        "monetary_score": F.col("revenue"),
    }
    unpivoted_metrics = rfm.withColumns(metrics).unpivot(
        [], list(metrics), "name", "merit"
    )
    thresholds = (
        compute_value_distribution(
            unpivoted_metrics, "merit", weight=F.lit(1), by=["name"]
        )
        .groupBy(
            "name",
            (integer_divide(F.col("below") * MAX_RFM_SCORE, "overall") + 1).alias(
                "score"
            ),
        )
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidate_scores = [
            F.when(metrics[name] >= row.lowest, row.score)
            for row in thresholds
            if row.name == name
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return rfm.withColumns({name: compute_score(name) for name in metrics})
