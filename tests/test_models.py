"""Tests that evaluate the models on held-out orders, with metrics computed independently in pandas."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom import Scope
from orderloom.models.cancellation import predict_cancellations
from orderloom.models.forecast import forecast_daily_orders
from orderloom.models.recommendations import recommend_products
from orderloom.models.repeat_purchase import predict_repeat_purchases
from orderloom.models.segments import RFM_FEATURES, SegmentationModel, segment_customers
from orderloom.models.training import compute_roc_auc
from orderloom.plans.common import read
from orderloom.plans.definitions import expand_clauses
from orderloom.plans.models.queries import JULY, OCTOBER, SEPTEMBER
from orderloom.plans.year_end import REPORT_PERIOD, WHOLE_HISTORY
from orderloom.sources.tables import ITEMS, ORDERS, PAYMENTS
from tests.support import (
    parse_timestamp,
    get_data_dir,
    create_df,
    make_records,
    collect_sorted_rows,
    run_sql,
    create_table_df,
)

CUTOFF_DATE = date(2024, 6, 1)


@pytest.fixture
def sample(spark):
    return lambda *tables: read(spark, get_data_dir("sf0.1"), *tables)


def run_reference_query(select_sql):
    columns, rows = run_sql(
        expand_clauses("WITH ${dated_orders} " + select_sql), get_data_dir("sf0.1")
    )
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def to_pandas(df):
    return pd.DataFrame(collect_sorted_rows(df), columns=df.columns)


def compute_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def create_orders_df(spark, *rows):
    """Create a DataFrame of main-channel orders from (order_id, customer_id, date, status) tuples."""
    order_rows = (
        (order_id, customer_id, parse_timestamp(f"{day} 12:00"), status, "1")
        for order_id, customer_id, day, status in rows
    )
    return create_table_df(
        spark,
        ORDERS,
        make_records(
            "order_id customer_id creation_date status sales_channel", *order_rows
        ),
    )


def test_roc_auc_gives_ties_half_credit(spark):
    df = create_df(
        spark,
        "score double, label boolean",
        [(0.1, False), (0.5, False), (0.5, True), (0.9, True)],
    )
    assert compute_roc_auc(df, F.col("score"), "label") == 0.875
    assert compute_roc_auc(df.where("label"), F.col("score"), "label") is None


def test_repeat_purchase_model_matches_recency_baseline_and_is_calibrated(
    sample, tmp_path
):
    result = predict_repeat_purchases(
        *sample(ORDERS), WHOLE_HISTORY, SEPTEMBER, str(tmp_path)
    )
    predictions = to_pandas(result.rows)
    expected = run_reference_query(
        """SELECT customer_id, count(*) FILTER (local_date < '2019-09-01') AS past_orders,
                  DATE '2019-09-01' - max(local_date) FILTER (local_date < '2019-09-01') AS days_since_last,
                  bool_or(local_date BETWEEN '2019-09-01' AND '2019-11-29') AS bought_again
           FROM main_orders WHERE customer_id IS NOT NULL GROUP BY 1 HAVING past_orders > 0 ORDER BY 1"""
    )
    pd.testing.assert_frame_equal(predictions.drop(columns="probability"), expected)
    assert predictions.probability.between(0, 1).all()
    assert (
        compute_auc(predictions.probability, predictions.bought_again)
        > compute_auc(-predictions.days_since_last, predictions.bought_again) - 0.03
    )
    assert predictions.probability.mean() == pytest.approx(
        predictions.bought_again.mean(), abs=0.05
    )
    assert result.quality["auc"] == pytest.approx(
        compute_auc(predictions.probability, predictions.bought_again), abs=1e-4
    )


def test_future_orders_do_not_leak_into_repeat_purchase_probability(spark, tmp_path):
    past_orders = [
        (f"o{n}", f"c{n % 7}", CUTOFF_DATE - timedelta(days=1 + n * n % 400), None)
        for n in range(20)
    ]
    future_orders = [
        ("x", "c1", CUTOFF_DATE, None),
        ("y", "newcomer", CUTOFF_DATE, None),
        ("z", None, "2024-01-01", None),
    ]
    without_future, with_future = (
        to_pandas(
            predict_repeat_purchases(
                create_orders_df(spark, *rows),
                WHOLE_HISTORY,
                CUTOFF_DATE,
                str(tmp_path),
            ).rows
        )
        for rows in (past_orders, past_orders + future_orders)
    )
    assert list(with_future.customer_id[with_future.bought_again]) == ["c1"]
    assert list(with_future.probability) == pytest.approx(
        list(without_future.probability), abs=1e-6
    )


def test_cancellation_model_beats_payment_group_baseline_and_is_calibrated(
    sample, tmp_path
):
    result = predict_cancellations(
        *sample(ORDERS, PAYMENTS), REPORT_PERIOD.since(None), JULY, str(tmp_path)
    )
    predictions = to_pandas(result.rows)
    expected = run_reference_query(
        """SELECT order_id, status IS NOT DISTINCT FROM 'canceled' AS canceled,
                  coalesce(avg(canceled::INT) FILTER (local_date < '2019-07-01') OVER (PARTITION BY means), 0) AS share
           FROM main_orders
           LEFT JOIN (SELECT order_id, first(payment_group ORDER BY payment_row_id) AS means
                      FROM order_payments GROUP BY 1) USING (order_id)
           QUALIFY local_date BETWEEN '2019-07-01' AND '2019-11-20' ORDER BY 1"""
    )
    pd.testing.assert_frame_equal(
        predictions.drop(columns="risk"), expected.drop(columns="share")
    )
    assert compute_auc(predictions.risk, predictions.canceled) > compute_auc(
        expected.share, predictions.canceled
    )
    assert predictions.risk.mean() == pytest.approx(
        predictions.canceled.mean(), abs=0.03
    )
    assert result.quality["baseline_auc"] == pytest.approx(
        compute_auc(expected.share, predictions.canceled), abs=1e-4
    )


def test_order_without_payment_or_total_is_scored_without_label_leakage(
    spark, tmp_path
):
    past_orders = [
        (f"o{n}", None, "2024-05-01", "canceled" if n < 2 else None) for n in range(10)
    ]
    orders_df = create_orders_df(
        spark,
        *past_orders,
        ("x", None, CUTOFF_DATE, "canceled"),
        ("y", None, CUTOFF_DATE, "invoiced"),
    )
    result = predict_cancellations(
        orders_df, PAYMENTS.empty(spark), WHOLE_HISTORY, CUTOFF_DATE, str(tmp_path)
    )
    assert collect_sorted_rows(result.rows) == [
        ("x", True, pytest.approx(0.2, abs=0.01)),
        ("y", False, pytest.approx(0.2, abs=0.01)),
    ]


def test_segments_are_compact_and_model_is_saved(spark, sample, tmp_path):
    assignments = to_pandas(
        segment_customers(*sample(ORDERS), REPORT_PERIOD, str(tmp_path))
    )
    features = np.log1p(assignments[list(RFM_FEATURES)].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(assignments.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == assignments.segment).mean() >= 0.97
    assert (
        squared_distances[assignments.index, assignments.segment].sum()
        <= (features**2).to_numpy().sum() / 2
    )
    assert np.allclose(
        SegmentationModel.load(spark, str(tmp_path)).centres, centroids, atol=0.05
    )


def test_customers_with_identical_features_get_same_segment(spark, tmp_path):
    orders_df = create_orders_df(
        spark, ("a", "c1", "2024-05-01", None), ("b", "c2", "2024-05-01", None)
    )
    assert collect_sorted_rows(
        segment_customers(orders_df, Scope(end=CUTOFF_DATE), str(tmp_path)), "segment"
    ) == [(0,), (0,)]


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    sample, tmp_path
):
    result = recommend_products(
        *sample(ORDERS, ITEMS), WHOLE_HISTORY, SEPTEMBER, str(tmp_path)
    )
    recommendations = to_pandas(result.rows)
    purchases = run_reference_query(
        """SELECT customer_id, product_id, min(local_date) < '2019-09-01' AS past
           FROM main_orders JOIN order_items USING (order_id)
           WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""
    )
    past_purchases = purchases[purchases.past]
    purchased = past_purchases.groupby("customer_id").product_id.agg(set)
    holdout = purchases[~purchases.past & purchases.customer_id.isin(purchased.index)]
    holdout = holdout.groupby("customer_id").product_id.agg(set)
    recommended = recommendations.groupby("customer_id").product_id.agg(set)
    best_sellers = (
        past_purchases.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    def compute_hit_rate(recommend):
        return np.mean(
            [
                not products.isdisjoint(recommend(customer))
                for customer, products in holdout.items()
            ]
        )

    assert list(recommended.index) == list(purchased.index) and list(
        recommendations.place
    ) == list(range(1, 11)) * len(purchased)
    assert all(
        len(products - purchased[customer]) == 10
        for customer, products in recommended.items()
    )
    assert set(recommendations.product_id) <= set(best_sellers)
    baseline = compute_hit_rate(
        lambda customer: [
            product for product in best_sellers if product not in purchased[customer]
        ][:10]
    )
    assert result.quality == pytest.approx(
        {"hit_rate": compute_hit_rate(recommended.get), "baseline_hit_rate": baseline}
    )
    assert result.quality["hit_rate"] > baseline


def test_recommendations_are_independent_of_future_orders_and_row_order(
    spark, tmp_path
):
    orders_df, items_df = read(spark, get_data_dir("sf0.01"), ORDERS, ITEMS)
    past_orders_df = (
        Scope(end=SEPTEMBER - timedelta(days=1)).orders(orders_df).drop("local_date")
    )
    first, second = (
        collect_sorted_rows(
            recommend_products(*tables, WHOLE_HISTORY, SEPTEMBER, str(tmp_path)).rows
        )
        for tables in (
            (orders_df, items_df),
            (past_orders_df.repartition(3), items_df.repartition(5)),
        )
    )
    assert first == second


def test_recommends_all_available_products_when_catalogue_is_small(spark, tmp_path):
    orders_df = create_orders_df(
        spark,
        ("a", "all", "2024-05-01", None),
        ("b", "one", "2024-05-01", None),
        ("c", "one", CUTOFF_DATE, None),
    )
    line_items = make_records(
        "order_id product_id",
        ("a", "p1"),
        ("a", "p2"),
        ("a", None),
        ("b", "p1"),
        ("b", "p1"),
        ("c", "p3"),
    )
    result = recommend_products(
        orders_df,
        create_table_df(spark, ITEMS, line_items),
        WHOLE_HISTORY,
        CUTOFF_DATE,
        str(tmp_path),
    )
    assert collect_sorted_rows(result.rows) == [("one", 1, "p2")]


def test_main_channel_forecast_beats_trailing_mean_baseline(sample, tmp_path):
    publication = forecast_daily_orders(
        *sample(ORDERS), Scope(channel=None), OCTOBER, str(tmp_path)
    )
    forecast = to_pandas(publication.read("forecast").where("sales_channel = '1'"))
    daily_orders = run_reference_query(
        """SELECT count(*) AS orders FROM main_orders
           WHERE local_date BETWEEN '2019-09-03' AND '2019-10-28' GROUP BY local_date ORDER BY local_date"""
    ).orders.to_numpy()
    mae = np.abs(forecast.forecast_orders - daily_orders[28:]).mean()
    baseline_mae = np.abs(daily_orders[:28].mean() - daily_orders[28:]).mean()

    assert list(forecast.actual_orders) == list(daily_orders[28:])
    assert mae < baseline_mae
    assert (
        "1",
        pytest.approx(mae),
        pytest.approx(baseline_mae),
    ) in collect_sorted_rows(publication.read("errors"))


def test_forecast_skips_channels_without_history_and_ignores_future_orders(
    spark, tmp_path
):
    sales = [
        ("closed", parse_timestamp("2020-01-01")),
        ("closed", parse_timestamp("2024-06-02 12:00")),
        ("new", parse_timestamp("2024-06-02")),
        (None, parse_timestamp("2024-05-01")),
    ]
    orders_df = create_table_df(
        spark, ORDERS, make_records("sales_channel creation_date", *sales)
    )
    publication = forecast_daily_orders(
        orders_df, Scope(channel=None), CUTOFF_DATE, str(tmp_path), horizon_days=2
    )
    assert collect_sorted_rows(
        publication.read("forecast"),
        "sales_channel",
        "actual_orders",
        "forecast_orders",
    ) == [
        ("closed", 0, 0.0),
        ("closed", 1, 0.0),
    ]
