"""Segment customers by recency, frequency and monetary value (RFM).

Features are log-transformed and standardised before k-means so that a few high spenders do not dominate the
clustering.
"""

from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import or_zero
from orderloom.models.training import SEED, repartition_deterministically
from orderloom.operators.scope import Scope
from orderloom.reports.customers import compute_rfm
from orderloom.sources.published import Publication, publish
from orderloom.sources.scratch import ScratchSpace

RFM_FEATURES = ("recency_days", "orders", "revenue")


@dataclass(frozen=True)
class SegmentationModel:
    """Segment centroids, and the means and standard deviations used to scale the log-transformed `RFM_FEATURES`."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]] = field(
        default_factory=lambda: [[0.0] * len(RFM_FEATURES)]
    )

    @classmethod
    def fit(cls, customers: DataFrame, num_segments: int) -> Self:
        """Fit the model on one row per customer. If all features are constant, there is a single segment."""
        means = F.array(
            *(or_zero(F.avg(feature)) for feature in _log_transform_features())
        )
        stddevs = F.array(
            *(or_zero(F.stddev_pop(feature)) for feature in _log_transform_features())
        )
        scaler = cls(*customers.agg(means, stddevs).first())
        if not any(scaler.deviations):
            return scaler
        feature_vector = array_to_vector(F.array(*scaler._coordinates())).alias(
            "features"
        )
        train_df = repartition_deterministically(customers, "customer_id").select(
            feature_vector
        )
        model = KMeans(k=num_segments, seed=SEED, maxIter=60, tol=0.005).fit(train_df)
        return replace(
            scaler,
            centres=sorted(centroid.tolist() for centroid in model.clusterCenters()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model published to `path`, for assigning segments to new customers."""
        return cls(**Publication.open(spark, path).manifest["segmentation"])

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the `segment` with the nearest centroid. Segments are numbered from most to least recently active."""
        scaled_features = self._coordinates()
        distances = F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
                for centroid in self.centres
            )
        )
        return customers.withColumn(
            "segment",
            F.array_position(distances, F.array_min(distances)).cast("int") - 1,
        )

    def _coordinates(self) -> list[Column]:
        feature_stats = zip(
            _log_transform_features(), self.means, self.deviations, strict=True
        )
        return [
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in feature_stats
        ]


def segment_customers(
    orders: DataFrame, scope: Scope, output_path: str, num_segments: int = 5
) -> DataFrame:
    """Publish and return each customer's `segment`. The manifest stores the scaling parameters and centroids."""
    with ScratchSpace(orders.sparkSession) as scratch:
        customers = scratch.save(compute_rfm(orders, scope))
        model = SegmentationModel.fit(customers, num_segments)
        tables = {"segments": model.assign(customers)}
        metadata = {"segmentation": asdict(model)}
        return publish(orders.sparkSession, output_path, tables, notes=metadata).read(
            "segments"
        )


def _log_transform_features() -> list[Column]:
    return [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_FEATURES]
