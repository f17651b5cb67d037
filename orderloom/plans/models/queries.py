"""Queries that train each model up to a cutoff date in 2019, holding out the rest of the year for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.models.cancellation import predict_cancellations
from orderloom.models.forecast import forecast_daily_orders
from orderloom.models.recommendations import recommend_products
from orderloom.models.repeat_purchase import predict_repeat_purchases
from orderloom.models.segments import segment_customers
from orderloom.operators.scope import Scope
from orderloom.plans.common import read
from orderloom.plans.year_end import REPORT_PERIOD, WHOLE_HISTORY
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.tables import ITEMS, ORDERS, PAYMENTS

JULY = date(2019, 7, 1)
SEPTEMBER = date(2019, 9, 1)
OCTOBER = date(2019, 10, 1)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering within 90 days of 1 September, with the actual outcome."""
    output_path = new_scratch_path(spark, "repeat-purchases")
    return predict_repeat_purchases(
        ORDERS.read(spark, data_dir), WHOLE_HISTORY, SEPTEMBER, output_path
    ).rows


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation risk of each order from July onwards, with the actual outcome."""
    tables = read(spark, data_dir, ORDERS, PAYMENTS)
    output_path = new_scratch_path(spark, "cancellations")
    return predict_cancellations(
        *tables, REPORT_PERIOD.since(None), JULY, output_path
    ).rows


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers into five segments."""
    return segment_customers(
        ORDERS.read(spark, data_dir), REPORT_PERIOD, new_scratch_path(spark, "segments")
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, using a model trained on purchases before September."""
    tables = read(spark, data_dir, ORDERS, ITEMS)
    output_path = new_scratch_path(spark, "suggestions")
    return recommend_products(*tables, WHOLE_HISTORY, SEPTEMBER, output_path).rows


def daily_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual orders per channel for the first four weeks of October."""
    output_path = new_scratch_path(spark, "forecast")
    published = forecast_daily_orders(
        ORDERS.read(spark, data_dir), Scope(channel=None), OCTOBER, output_path
    )
    return published.read("forecast").drop("baseline_orders")
