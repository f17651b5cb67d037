"""Recommend products that similar customers bought and the customer has not.

Customers are clustered by purchase history, and the full catalogue is ranked per cluster. There is no pairwise
customer comparison or customer-by-product scoring, so the cost scales only with the number of purchases.
A customer's distinct products and a cluster's ranking are stored as arrays, both bounded by the catalogue size.
"""

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import or_zero
from orderloom.models.training import SEED, ScoringResult, repartition_deterministically
from orderloom.operators.scope import Scope
from orderloom.operators.skew import salted_join
from orderloom.sources.published import publish_table
from orderloom.sources.scratch import ScratchSpace

log = logging.getLogger(__name__)

NUM_RECOMMENDATIONS = 10
NUM_PREFERENCE_CLUSTERS = 32

# Sentinel cluster with no members, so its ranking falls back to global popularity.
_NO_CLUSTER = -1


def recommend_products(
    orders: DataFrame,
    items: DataFrame,
    scope: Scope,
    cutoff_date: date,
    output_path: str,
    top_k: int = NUM_RECOMMENDATIONS,
    num_clusters: int = NUM_PREFERENCE_CLUSTERS,
) -> ScoringResult:
    """Publish `top_k` ranked recommendations for each customer with a purchase before `cutoff_date`.

    Recommendations are evaluated on later purchases against a global popularity baseline.
    """
    with ScratchSpace(orders.sparkSession) as scratch:
        histories = scratch.save(
            build_purchase_histories(orders, items, scope, cutoff_date)
        )
        clustered_customers = scratch.save(
            _assign_preference_clusters(histories, num_clusters)
        )
        rankings = scratch.save(_rank_products(clustered_customers, num_clusters))
        exploded_df = _add_recommendations(clustered_customers, rankings, top_k).select(
            "customer_id", F.posexplode("suggested")
        )
        recommendations = exploded_df.select(
            "customer_id",
            (F.col("pos") + 1).alias("place"),
            F.col("col").alias("product_id"),
        )
        published_df = publish_table(recommendations, output_path, "suggestions")
        metrics = _compute_hit_rates(clustered_customers, rankings, top_k)
    log.info("suggestions from %s on: %s", cutoff_date, metrics)
    return ScoringResult(published_df, metrics)


def build_purchase_histories(
    orders: DataFrame, items: DataFrame, scope: Scope, cutoff_date: date
) -> DataFrame:
    """Collect the distinct products bought by each customer with a purchase before `cutoff_date`.

    `owned` holds products bought before the cutoff, and `later` holds those first bought on or after it.
    """
    is_before_cutoff = F.col("local_date") < F.lit(cutoff_date)
    product_id = F.col("product_id")
    return (
        scope.children(
            orders.dropna(subset="customer_id"), items, "customer_id", "local_date"
        )
        .groupBy("customer_id")
        .agg(
            F.collect_set(F.when(is_before_cutoff, product_id)).alias("owned"),
            F.collect_set(F.when(~is_before_cutoff, product_id)).alias("later"),
        )
        .filter(F.array_size("owned") > 0)
        .withColumn("later", F.array_except("later", "owned"))
    )


def _assign_preference_clusters(histories: DataFrame, num_clusters: int) -> DataFrame:
    """Add each customer's cluster id as `taste`. IDF downweights widely bought products, such as gift wrap."""
    hashing_tf = HashingTF(
        inputCol="owned", outputCol="bought", numFeatures=8192, binary=True
    )
    hashed_baskets = hashing_tf.transform(histories)
    # Spark's k-means fails when all points are identical.
    if not hashed_baskets.agg(
        F.max(F.xxhash64("bought")) > F.min(F.xxhash64("bought"))
    ).first()[0]:
        return histories.withColumn("taste", F.lit(0))

    # Add one empty basket so that a product bought by every customer still has a positive IDF weight.
    idf_corpus = histories.select("owned").union(
        histories.sparkSession.range(1, numPartitions=1).select(F.array())
    )
    features_df = (
        IDF(inputCol="bought", outputCol="features")
        .fit(hashing_tf.transform(idf_corpus))
        .transform(hashed_baskets)
    )
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="taste",
        distanceMeasure="cosine",
        maxIter=10,
        seed=SEED,
    )
    model = kmeans.fit(repartition_deterministically(features_df, "customer_id"))
    return model.transform(features_df).select(*histories.columns, "taste")


def _rank_products(clustered_customers: DataFrame, num_clusters: int) -> DataFrame:
    """Build a `ranked` array of all products per `taste` cluster, ordered by in-cluster, then overall, buyer count."""
    buyer_counts = (
        clustered_customers.select("taste", F.explode("owned").alias("product_id"))
        .groupBy("taste", "product_id")
        .count()
    )
    counts_by_cluster = F.map_from_entries(
        F.collect_list(F.struct("taste", "count"))
    ).alias("by_taste")
    popularity = buyer_counts.groupBy("product_id").agg(
        F.sum("count").alias("overall"), counts_by_cluster
    )
    sort_key = F.struct(
        -or_zero(F.try_element_at("by_taste", "taste")), -F.col("overall"), "product_id"
    )
    return (
        popularity.withColumn(
            "taste", F.explode(F.sequence(F.lit(_NO_CLUSTER), F.lit(num_clusters - 1)))
        )
        .groupBy("taste")
        .agg(F.sort_array(F.collect_list(sort_key))["product_id"].alias("ranked"))
    )


def _add_recommendations(
    clustered_customers: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Add `suggested`: the `top_k` products in each customer's cluster ranking that they have not already bought.

    For a customer who owns n products, these are within the first n + `top_k`, so only that prefix is scanned.
    """
    candidates = F.slice("ranked", 1, F.array_size("owned") + top_k)
    joined_df = salted_join(
        clustered_customers, rankings, ["taste"], spread_by="customer_id"
    )
    return joined_df.withColumn(
        "suggested", F.slice(F.array_except(candidates, "owned"), 1, top_k)
    )


def _compute_hit_rates(
    clustered_customers: DataFrame, rankings: DataFrame, top_k: int
) -> dict[str, float | None]:
    """Compute model and baseline hit rates at `top_k` among customers who later bought a product new to them."""
    evaluation_clusters = F.explode(F.array("taste", F.lit(_NO_CLUSTER)))
    evaluation_df = _add_recommendations(
        clustered_customers.filter(F.array_size("later") > 0).withColumn(
            "taste", evaluation_clusters
        ),
        rankings,
        top_k,
    )
    hit = F.arrays_overlap("suggested", "later").cast("double")
    is_baseline = F.col("taste") == _NO_CLUSTER
    rates = {
        "hit_rate": F.avg(F.when(~is_baseline, hit)),
        "baseline_hit_rate": F.avg(F.when(is_baseline, hit)),
    }
    return dict(zip(rates, evaluation_df.agg(*rates.values()).first(), strict=True))
