"""Sample labeled examples for the classifiers without shuffling any text."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.merge import get_first_per_key
from orderloom.sources.scratch import ScratchSpace


@dataclass(frozen=True)
class LabeledSample:
    """A bounded sample of `rows` (text, label), with the total document counts for labels 0 and 1 before sampling."""

    rows: DataFrame
    labelled: tuple[int, int]


def sample_labeled_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_per_class: int,
    scratch: ScratchSpace,
) -> LabeledSample:
    """Sample up to `max_per_class` texts for each class (0 and 1) in the `label_col` column of `labels_df`.

    Selects the ids with the smallest hashes, so the sample does not depend on partitioning or row order. Other
    label values, null ids and labels for documents missing from `docs_df` are ignored. A document with both labels
    gets label 1. Rows that share an id are deduplicated to the text with the smallest hash (nulls last), so the
    limit holds regardless of duplicates. The sample is readable only for the lifetime of `scratch`.
    """
    labeled_ids_df = scratch.save(
        labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs_df.groupBy("doc_id").count(), "doc_id")
    )
    class_count_exprs = (F.count_if(F.col("label") == label) for label in (0, 1))
    *class_counts, n_duplicate_ids = labeled_ids_df.agg(
        *class_count_exprs, F.count_if(F.col("count") > 1)
    ).first()

    def sample_class(label: int) -> DataFrame:
        hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(class_counts[label], 1)))
        candidates_df = labeled_ids_df.drop("count").filter(
            (F.col("label") == label) & (hash_bucket < 2 * max_per_class)
        )
        return candidates_df.orderBy(hash_bucket, "doc_id").limit(max_per_class)

    sampled_ids_df = reduce(DataFrame.union, map(sample_class, (0, 1)))
    sample_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_ids_df), "doc_id"
    )
    if n_duplicate_ids:
        sample_df = get_first_per_key(
            sample_df, ["doc_id"], [F.isnull("text"), F.xxhash64("text")]
        )
    return LabeledSample(sample_df.drop("doc_id"), tuple(class_counts))
