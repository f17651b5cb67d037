"""Shared model utilities: model persistence, and training and evaluation of binary classifiers."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.ranking import compute_value_distribution
from orderloom.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

M = TypeVar("M", bound=MLWritable)

SEED = 7

_ROWS_PER_PARTITION = 50_000
_MAX_PARTITIONS = 10_000

# L2 penalty that limits overfitting on rare categories. Its effect decreases as the training set grows.
_REGULARIZATION_STRENGTH = 3.0


@dataclass(frozen=True)
class ScoringResult:
    """A model's published `rows` and its `quality` metrics. A metric that cannot be computed is None."""

    rows: DataFrame
    quality: Mapping[str, float | None]


def publish_model(spark: SparkSession, model: M, path: str) -> M:
    """Publish `model` as the latest version at `path` and return the reloaded model."""
    folder = VersionedFolder(spark, path)
    version = folder.latest_version() + 1
    model_path = folder.new_data_folder(version)
    model.save(folder.resolve(model_path))
    folder.publish(version, {"model": model_path})
    return load_model(spark, type(model), path)


def load_model(spark: SparkSession, model_class: type[M], path: str) -> M:
    """Load the latest model published to `path`."""
    folder = VersionedFolder(spark, path)
    return model_class.load(
        folder.resolve(folder.manifest(folder.latest_version())["model"])
    )


def repartition_deterministically(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition and sort by `key_cols` so that the row layout depends only on the data.

    Sampling and summation in Spark ML depend on physical row order. Without this, a model would change with
    the cluster size, or with orders outside its training data.
    """
    num_partitions = min(df.count() // _ROWS_PER_PARTITION + 1, _MAX_PARTITIONS)
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def predict_probability(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str], model_path: str
) -> DataFrame:
    """Fit a logistic regression on the boolean `label`, publish it, and add a `probability` column to `scoring_df`.

    String and boolean features are categorical. Feature hashing avoids building a vocabulary and needs no
    special handling for values unseen during training. Null features are ignored.
    """
    num_examples = train_df.count()
    if not num_examples:
        log.warning(
            "there is no history to learn from, so every probability is one half"
        )
        return scoring_df.withColumn("probability", F.lit(0.5))
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=4096
    )
    estimator = LogisticRegression(
        family="binomial",
        regParam=_REGULARIZATION_STRENGTH / num_examples,
        standardization=False,
        maxIter=40,
        tol=1e-5,
    )
    model = estimator.fit(
        hasher.transform(train_df).select(F.col("label").cast("double"), "features")
    )
    predictions = publish_model(train_df.sparkSession, model, model_path).transform(
        hasher.transform(scoring_df)
    )
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def compute_roc_auc(df: DataFrame, score: Column, label_col: str) -> float | None:
    """Compute ROC AUC: the probability that a positive row outscores a negative one, counting ties as half.

    Scores are rounded to six decimal places. Returns None unless both classes are present.
    """
    score_counts = df.groupBy(F.round(score * 1e6).cast("long").alias("level")).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    concordant_pairs = (F.col("below") + F.col("weight") / 2) * F.col("positives")
    negatives = compute_value_distribution(
        score_counts, "level", weight=F.col("negatives")
    )
    total_pairs = F.sum(F.col("overall").cast("double") * F.col("positives"))
    return (
        score_counts.join(negatives, "level")
        .agg(F.try_divide(F.sum(concordant_pairs), total_pairs))
        .first()[0]
    )


def compute_calibration(
    df: DataFrame, probability_col: str, label_col: str
) -> dict[str, float | None]:
    """Return the mean predicted probability and the observed positive rate."""
    observed_share = F.avg(F.col(label_col).cast("double")).alias("observed_share")
    return (
        df.agg(F.avg(probability_col).alias("predicted_share"), observed_share)
        .first()
        .asDict()
    )
