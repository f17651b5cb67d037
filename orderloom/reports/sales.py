"""Sales reports by period, channel, status and region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.defaults import MAIN_CHANNEL
from orderloom.functions.money import array_sum, rounded_average, total, widen_amount
from orderloom.functions.orders import NO_TAG, is_canceled, is_from_source
from orderloom.functions.text import blank_to_null, fill_null_text
from orderloom.functions.times import period_label, period_start
from orderloom.ingest.documents import get_latest_documents, parse_documents
from orderloom.ingest.normalize import line_total_columns
from orderloom.operators.scope import Scope
from orderloom.reports.measures import orders_and_revenue, sum_columns
from orderloom.sources.published import publish_table

# The funnel stages after 'placed', each mapped to the statuses of orders currently at that stage.
FUNNEL_STAGES = {
    "paid": ("payment-approved", "ready-for-handling"),
    "handling": ("handling",),
    "invoiced": ("invoiced",),
    "delivered": ("delivered",),
}


def sales_summary(orders: DataFrame, scope: Scope) -> DataFrame:
    """Return one row of sales KPIs. Orders with a null total still count toward the average."""
    return scope.orders(orders).agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        total("total_value").alias("total_revenue"),
        rounded_average(total("total_value"), F.count("*")).alias("avg_order_value"),
        *sum_columns("items_value", "shipping_value", "discounts_value", "tax_value"),
    )


def order_series(
    orders: DataFrame, scope: Scope, grain: str = "day", utm_source: str | None = None
) -> DataFrame:
    """Return orders and revenue per non-empty day, week, month or year in time order, optionally for one source.

    Every grain is rolled up from daily totals, so multiple series in one query share a single scan.
    """
    scoped_orders = scope.orders(orders)
    if utm_source:
        scoped_orders = scoped_orders.filter(is_from_source("utm_source", utm_source))
    daily_totals = scoped_orders.groupBy("local_date").agg(*orders_and_revenue())
    by_period = daily_totals.groupBy(period_label("local_date", grain).alias("period"))
    return by_period.agg(*sum_columns("orders", "revenue")).orderBy("period")


def channel_performance(orders: DataFrame, scope: Scope) -> DataFrame:
    """Roll up sales metrics by sales channel, affiliate and device, with subtotals.

    `depth` is the number of dimensions a row is grouped by, which distinguishes subtotals from null values.
    """
    dimensions = ("sales_channel", "affiliate_id", "device")
    customer_totals = (
        scope.orders(orders)
        .groupBy(*dimensions, "customer_id")
        .agg(
            *orders_and_revenue(),
            F.count_if(is_canceled("status")).alias("canceled_orders"),
        )
    )
    return (
        customer_totals.rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count_distinct("customer_id").alias("customers"),
            *sum_columns("orders", "canceled_orders", "revenue"),
        )
        .select(
            "depth", *dimensions, "orders", "customers", "canceled_orders", "revenue"
        )
    )


def status_funnel(orders: DataFrame, scope: Scope) -> DataFrame:
    """Count orders that reached each funnel stage per month, with the conversion rate from the previous stage.

    The store holds only an order's latest status, so canceled orders count only toward 'placed'.
    """
    stage_names = ["placed", *FUNNEL_STAGES]
    current_stage = F.coalesce(
        *(
            F.when(F.col("status").isin(*statuses), stage_no)
            for stage_no, statuses in enumerate(FUNNEL_STAGES.values(), 2)
        ),
        F.lit(1),
    )

    def build_stage_metrics(stage_no: int, name: str) -> Column:
        reached_stage = F.col("level") >= stage_no
        previous_stage_count = (
            F.count_if(F.col("level") >= stage_no - 1) if stage_no > 1 else F.lit(0)
        )
        return F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(name).alias("stage"),
            F.count_if(reached_stage).alias("orders"),
            total(F.when(reached_stage, F.col("total_value"))).alias("revenue"),
            F.try_divide(F.count_if(reached_stage), previous_stage_count).alias(
                "step_rate"
            ),
        )

    return (
        scope.orders(orders)
        .withColumn("level", current_stage)
        .groupBy(period_start("local_date", "month").alias("order_month"))
        .agg(
            F.array(
                *(
                    build_stage_metrics(stage_no, name)
                    for stage_no, name in enumerate(stage_names, 1)
                )
            ).alias("stages")
        )
        .select("order_month", F.inline("stages"))
    )


def sales_cube(orders: DataFrame, scope: Scope) -> DataFrame:
    """Return daily totals per channel, status and source. Measures are additive, so dashboards can filter freely."""
    dimensions = ("sales_channel", "status", "utm_source")
    dimension_exprs = [
        fill_null_text(blank_to_null(name), NO_TAG).alias(name) for name in dimensions
    ]
    grouped_orders = scope.orders(orders).groupBy("local_date", *dimension_exprs)
    return grouped_orders.agg(
        *orders_and_revenue(), *sum_columns("shipping_value", "discounts_value")
    )


def export_sales_cube(orders: DataFrame, scope: Scope, output_path: str) -> DataFrame:
    """Publish the sales cube as CSV, replacing any previous export, and return the published data."""
    return publish_table(sales_cube(orders, scope), output_path, "sales_cube", "csv")


def regional_sales(documents: DataFrame, channel: str = MAIN_CHANNEL) -> DataFrame:
    """Aggregate orders, units, line revenue and freight by delivery state and city, directly from raw documents.

    Each document's totals are computed before deduplication, so line items are not shuffled. Order totals that
    overflow 64 bits are excluded, and city totals that overflow are null.
    """
    document_totals = parse_documents(documents, ["items", "shippingData"]).select(
        "*",
        blank_to_null(F.upper(F.trim("shippingData.address.state"))).alias("state"),
        blank_to_null(F.trim("shippingData.address.city")).alias("city"),
        *line_total_columns(),
        array_sum("shippingData.logisticsInfo.shippingPrice").alias("freight"),
    )
    sum_exprs = [
        total(widen_amount(name)).try_cast("long").alias(name)
        for name in ("units", "line_revenue", "freight")
    ]
    return (
        get_latest_documents(document_totals)
        .filter(F.col("salesChannel") == channel)
        .groupBy("state", "city")
        .agg(F.count("*").alias("orders"), *sum_exprs)
    )
