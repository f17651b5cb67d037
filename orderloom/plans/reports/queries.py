"""Queries that run each report with the year-end parameters."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.orders import COMPLETED_STATUSES, DIRECT_TRAFFIC
from orderloom.operators.merge import union_with_label
from orderloom.operators.ranking import ALL
from orderloom.operators.scope import Scope
from orderloom.plans.common import read, create_working_store
from orderloom.plans.year_end import (
    LAST_TWO_YEARS,
    NOW,
    REPORT_PERIOD,
    TODAY,
    WHOLE_HISTORY,
)
from orderloom.reports import (
    customers,
    dashboard,
    details,
    estimates,
    identity,
    lifecycle,
    marketing,
    payments,
    products,
    sales,
    shipping,
    trends,
    visits,
)
from orderloom.reports.catalogue import DASHBOARD
from orderloom.sources.published import publish_table
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.store import Store
from orderloom.sources.tables import (
    CUSTOMERS,
    DOCUMENTS,
    EVENTS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PROMOTIONS,
    SHIPMENTS,
    SKUS,
)


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales KPIs for four dashboard-style requests, one with a reversed date range."""
    start = REPORT_PERIOD.start
    end = REPORT_PERIOD.end
    requests = {
        "range": Scope.from_request(start, end),
        "completed": Scope.from_request(start, end, " invoiced, delivered,"),
        "default": Scope.from_request(now=NOW),
        "reversed": Scope.from_request(end, start),
    }
    orders = ORDERS.read(spark, data_dir)
    return union_with_label(
        "request",
        {name: sales.sales_summary(orders, scope) for name, scope in requests.items()},
    )


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by day, week and month."""
    orders = ORDERS.read(spark, data_dir)
    series = {
        grain: sales.order_series(orders, REPORT_PERIOD, grain)
        for grain in ("day", "week", "month")
    }
    return union_with_label("grain", series)


def source_order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed orders by week for search traffic and for direct traffic."""
    orders = ORDERS.read(spark, data_dir)
    completed_scope = replace(REPORT_PERIOD, statuses=COMPLETED_STATUSES)
    series = {
        source: sales.order_series(orders, completed_scope, "week", source)
        for source in ("buscador", DIRECT_TRAFFIC)
    }
    return union_with_label("requested_source", series)


def order_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order-level detail for the sales metrics, including each order's buyer."""
    return details.order_details(
        *read(spark, data_dir, ORDERS, CUSTOMERS), REPORT_PERIOD
    )


def line_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line-level detail for the product metrics."""
    return details.line_details(*read(spark, data_dir, ORDERS, ITEMS), REPORT_PERIOD)


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year comparisons for each month of the last two years."""
    return trends.period_comparison(ORDERS.read(spark, data_dir), LAST_TWO_YEARS)


def rolling_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 30-day sales summary for each day of the last two years."""
    return trends.rolling_summary(ORDERS.read(spark, data_dir), LAST_TWO_YEARS)


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for all sales channels by affiliate and device, with subtotals."""
    return sales.channel_performance(
        ORDERS.read(spark, data_dir), replace(REPORT_PERIOD, channel=None)
    )


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order status funnel for each month."""
    return sales.status_funnel(ORDERS.read(spark, data_dir), REPORT_PERIOD)


def regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales from the landed documents by delivery state and city."""
    return sales.regional_sales(DOCUMENTS.read(spark, data_dir))


def visit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily visit count and purchase conversion rate."""
    return visits.visit_conversion(EVENTS.read(spark, data_dir))


def export_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily sales of all channels as CSV and read them back."""
    return sales.export_sales_cube(
        ORDERS.read(spark, data_dir),
        Scope(channel=None),
        new_scratch_path(spark, "sales-cube"),
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling SKUs, ranked separately by revenue and by units."""
    tables = read(spark, data_dir, ORDERS, ITEMS, SKUS, PRODUCTS)
    return union_with_label(
        "sort_by",
        {
            metric: products.top_products(*tables, REPORT_PERIOD, metric)
            for metric in ("revenue", "quantity")
        },
    )


def product_discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's discounts as a share of its full-price revenue."""
    return products.discount_depth(
        *read(spark, data_dir, ORDERS, ITEMS, PRODUCTS), REPORT_PERIOD
    )


def sku_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU pairs that were bought together at least three times."""
    return products.sku_affinity(*read(spark, data_dir, ORDERS, ITEMS), REPORT_PERIOD)


def utm_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top campaigns by revenue."""
    return marketing.utm_performance(ORDERS.read(spark, data_dir), REPORT_PERIOD)


def coupon_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for every coupon code on an applied promotion."""
    return marketing.coupon_performance(
        *read(spark, data_dir, ORDERS, PROMOTIONS), REPORT_PERIOD, ALL
    )


def promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top promotions by revenue."""
    return marketing.promotion_performance(
        *read(spark, data_dir, ORDERS, PROMOTIONS), REPORT_PERIOD
    )


def coupon_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for every coupon used, counting each order once per coupon."""
    return marketing.coupon_attribution(
        *read(spark, data_dir, ORDERS, PROMOTIONS), REPORT_PERIOD
    )


def acquisition_source_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer value to date by acquisition traffic source."""
    return marketing.acquisition_source_value(
        ORDERS.read(spark, data_dir), WHOLE_HISTORY
    )


def shipping_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top delivery services by volume."""
    return shipping.shipping_breakdown(
        *read(spark, data_dir, ORDERS, SHIPMENTS), REPORT_PERIOD
    )


def delivery_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promised delivery time and shipping cost by carrier and service level."""
    return shipping.delivery_lead_time(
        *read(spark, data_dir, ORDERS, SHIPMENTS), REPORT_PERIOD
    )


def payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top payment methods by revenue."""
    return payments.payment_breakdown(
        *read(spark, data_dir, ORDERS, PAYMENTS), REPORT_PERIOD
    )


def installment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by number of installments and status."""
    return payments.installment_breakdown(
        *read(spark, data_dir, ORDERS, PAYMENTS), REPORT_PERIOD
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top customers by revenue."""
    return customers.top_customers(
        *read(spark, data_dir, ORDERS, CUSTOMERS), REPORT_PERIOD
    )


def customer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare individual and corporate buyers."""
    return customers.customer_types(
        *read(spark, data_dir, ORDERS, CUSTOMERS), REPORT_PERIOD
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer lifetime value table as of `TODAY` and read it back."""
    lifetime_values = customers.lifetime_value(
        ORDERS.read(spark, data_dir), WHOLE_HISTORY, TODAY
    )
    return publish_table(
        lifetime_values, new_scratch_path(spark, "customer-value"), "customer_value"
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) scores."""
    return customers.rfm_scores(ORDERS.read(spark, data_dir), REPORT_PERIOD)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts that belong to the same person."""
    return identity.publish_identity_clusters(
        CUSTOMERS.read(spark, data_dir), new_scratch_path(spark, "identities")
    )


def customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase months, the input to the retention report and the cohort matrix."""
    return lifecycle.customer_months(ORDERS.read(spark, data_dir), REPORT_PERIOD)


def customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the customers acquired since mid-January 2019 with those acquired earlier."""
    return lifecycle.customer_base(
        ORDERS.read(spark, data_dir), REPORT_PERIOD.since(date(2019, 1, 15))
    )


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's buyers who also purchased in the previous month."""
    return lifecycle.monthly_retention(ORDERS.read(spark, data_dir), REPORT_PERIOD)


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers by cohort month and activity month."""
    return lifecycle.build_cohort_matrix(
        ORDERS.read(spark, data_dir), REPORT_PERIOD
    ).cells


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time and repeat buyers per month."""
    return lifecycle.new_vs_returning(ORDERS.read(spark, data_dir), REPORT_PERIOD)


def cohort_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's revenue per customer by month, up to `TODAY`."""
    return lifecycle.cohort_value_curve(ORDERS.read(spark, data_dir), Scope(end=TODAY))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day, week, month and year from one published table of daily sketches."""
    daily_sketches = estimates.build_daily_buyer_sketches(
        ORDERS.read(spark, data_dir), WHOLE_HISTORY
    )
    sketches = publish_table(
        daily_sketches, new_scratch_path(spark, "buyer-sketches"), "daily_buyers"
    )
    series = {
        grain: estimates.estimate_distinct_buyers(sketches, grain)
        for grain in ("day", "week", "month", "year")
    }
    return union_with_label("grain", series)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per month."""
    return estimates.order_value_quantiles(ORDERS.read(spark, data_dir), REPORT_PERIOD)


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which SKUs appear on at least 0.5% of order lines."""
    return estimates.estimate_frequent_skus(ITEMS.read(spark, data_dir))


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard reports as one snapshot and read them back with each row serialized as JSON."""
    store = Store.open(spark, create_working_store(spark, data_dir))
    snapshot = dashboard.publish_dashboard(
        store, REPORT_PERIOD, new_scratch_path(spark, "dashboard")
    )
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_json")
    rows = union_with_label(
        "report", {name: snapshot.read(name).select(row_json) for name in DASHBOARD}
    )
    return rows.withColumn("store_version", F.lit(snapshot.manifest["store_version"]))
