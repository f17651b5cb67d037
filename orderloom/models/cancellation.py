"""Predict order cancellations from features available at checkout."""

import logging
import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import or_zero
from orderloom.functions.orders import is_canceled
from orderloom.functions.text import fill_null_text
from orderloom.models.training import (
    ScoringResult,
    compute_roc_auc,
    compute_calibration,
    repartition_deterministically,
    predict_probability,
)
from orderloom.operators.merge import get_first_per_key
from orderloom.operators.scope import Scope
from orderloom.operators.skew import salted_join
from orderloom.sources.published import publish_table
from orderloom.sources.scratch import ScratchSpace

log = logging.getLogger(__name__)

FEATURES = (
    "payment_group",
    "installments",
    "device",
    "utm_source",
    "order_source",
    "has_total",
    "log_total",
)

_UNKNOWN = "(unknown)"

# Clip order totals to this range (in cents) so that a few outliers cannot skew the model.
_TYPICAL_TOTAL_RANGE = (1_000, 500_000)


def build_checkout_features(
    orders: DataFrame, payments: DataFrame, scope: Scope
) -> DataFrame:
    """Build each order's `FEATURES` and `canceled` label. None of the features can change after checkout."""
    first_payments = get_first_per_key(
        scope.prune(payments), ["order_id"], ["payment_row_id"]
    )
    order_cols = (
        "local_date",
        "status",
        "total_value",
        "device",
        "utm_source",
        "order_source",
    )
    categorical_features = {
        "payment_group": F.col("payment_group"),
        "installments": F.col("installments").cast("string"),
        **{
            name: F.lower(F.trim(name))
            for name in ("device", "utm_source", "order_source")
        },
    }
    has_total = or_zero("total_value") > 0
    min_total, max_total = _TYPICAL_TOTAL_RANGE
    clipped_total = F.least(
        F.greatest("total_value", F.lit(min_total)), F.lit(max_total)
    )
    return scope.children(orders, first_payments, *order_cols, how="left").select(
        "order_id",
        "local_date",
        is_canceled("status").alias("canceled"),
        *(
            fill_null_text(value, _UNKNOWN).alias(name)
            for name, value in categorical_features.items()
        ),
        has_total.alias("has_total"),
        F.when(
            has_total, F.log(clipped_total / math.sqrt(min_total * max_total))
        ).alias("log_total"),
    )


def predict_cancellations(
    orders: DataFrame,
    payments: DataFrame,
    scope: Scope,
    cutoff_date: date,
    output_path: str,
) -> ScoringResult:
    """Train on in-scope orders before `cutoff_date` and publish the `risk` of each order on or after it.

    The model is evaluated on those holdout orders, with the cancellation rate per payment group as the baseline.
    """
    is_before_cutoff = F.col("local_date") < F.lit(cutoff_date)
    with ScratchSpace(orders.sparkSession) as scratch:
        features_df = scratch.save(build_checkout_features(orders, payments, scope))
        train_df = features_df.filter(is_before_cutoff).withColumn(
            "label", F.col("canceled")
        )
        holdout_df = features_df.filter(~is_before_cutoff)
        predictions = predict_probability(
            repartition_deterministically(train_df, "order_id"),
            holdout_df,
            FEATURES,
            f"{output_path}/model",
        )
        scores = predictions.select(
            "order_id", "canceled", F.col("probability").alias("risk")
        )
        published_df = publish_table(
            scores, f"{output_path}/scores", "cancellation_risks"
        )

        cancellation_rates = train_df.groupBy("payment_group").agg(
            F.avg(F.col("label").cast("double")).alias("share")
        )
        baseline = salted_join(
            holdout_df, cancellation_rates, ["payment_group"], spread_by="order_id"
        )
        metrics = {
            "auc": compute_roc_auc(published_df, F.col("risk"), "canceled"),
            "baseline_auc": compute_roc_auc(baseline, or_zero("share"), "canceled"),
            **compute_calibration(published_df, "risk", "canceled"),
        }
    log.info("cancellations from %s on: %s", cutoff_date, metrics)
    return ScoringResult(published_df, metrics)
