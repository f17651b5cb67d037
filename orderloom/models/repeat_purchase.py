"""Predict each customer's probability of a repeat purchase."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.models.training import (
    ScoringResult,
    compute_roc_auc,
    compute_calibration,
    repartition_deterministically,
    predict_probability,
)
from orderloom.operators.scope import Scope
from orderloom.sources.published import publish_table
from orderloom.sources.scratch import ScratchSpace

log = logging.getLogger(__name__)

HORIZON_DAYS = 90


def build_customer_histories(
    orders: DataFrame, scope: Scope, cutoff_dates: list[date], horizon_days: int
) -> DataFrame:
    """Aggregate each customer's history as of each cutoff, and label whether they ordered within the horizon.

    Customers with no order before a cutoff are excluded for that cutoff.
    """
    daily_counts = (
        scope.customer_orders(orders).groupBy("customer_id", "local_date").count()
    )
    age_days = F.datediff("cut_off", "local_date")
    past_age_days = F.when(age_days > 0, age_days)
    return (
        daily_counts.withColumn("cut_off", F.explode(F.lit(cutoff_dates)))
        .groupBy("customer_id", "cut_off")
        .agg(
            F.sum(F.when(age_days > 0, F.col("count"))).alias("past_orders"),
            F.min(past_age_days).alias("days_since_last"),
            F.max(past_age_days).alias("days_since_first"),
            F.count_if(past_age_days <= horizon_days).alias("recent_visits"),
            F.bool_or(age_days.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .dropna(subset="past_orders")
    )


def predict_repeat_purchases(
    orders: DataFrame,
    scope: Scope,
    cutoff_date: date,
    output_path: str,
    horizon_days: int = HORIZON_DAYS,
    num_training_cutoffs: int = 3,
) -> ScoringResult:
    """Publish each customer's `probability` of ordering in the `horizon_days` starting at `cutoff_date`.

    Labels come from `num_training_cutoffs` earlier dates, one horizon apart, which caps the training rows per
    customer at that number; features cover the full history. The published `bought_again` is the actual outcome,
    used only to evaluate the model against a recency baseline.
    """
    training_cutoffs = [
        cutoff_date - timedelta(days=n * horizon_days)
        for n in range(1, num_training_cutoffs + 1)
    ]
    scaled_recency = F.col("days_since_last") / horizon_days
    features = {
        "freshness": F.exp(-scaled_recency),
        "silence": F.log1p(scaled_recency),
        "tenure": F.log1p(F.col("days_since_first") / horizon_days),
        "loyalty": 1 - 1 / F.col("past_orders"),
        "activity": F.log1p("recent_visits"),
    }
    is_scoring_cutoff = F.col("cut_off") == F.lit(cutoff_date)
    with ScratchSpace(orders.sparkSession) as scratch:
        histories = scratch.save(
            build_customer_histories(
                orders, scope, [cutoff_date, *training_cutoffs], horizon_days
            )
        )
        histories = histories.withColumns(features)
        labelled_df = histories.filter(~is_scoring_cutoff).withColumn(
            "label", F.col("bought_again")
        )
        train_df = repartition_deterministically(labelled_df, "customer_id", "cut_off")
        predictions = predict_probability(
            train_df,
            histories.filter(is_scoring_cutoff),
            list(features),
            f"{output_path}/model",
        )
        scores = predictions.select(
            "customer_id",
            "past_orders",
            "days_since_last",
            "bought_again",
            "probability",
        )
        published_df = publish_table(
            scores, f"{output_path}/scores", "repeat_purchases"
        )
    metrics = {
        "auc": compute_roc_auc(published_df, F.col("probability"), "bought_again"),
        "baseline_auc": compute_roc_auc(
            published_df, -F.col("days_since_last"), "bought_again"
        ),
        **compute_calibration(published_df, "probability", "bought_again"),
    }
    log.info("repeat purchases from %s on: %s", cutoff_date, metrics)
    return ScoringResult(published_df, metrics)
