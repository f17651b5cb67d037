"""Build training batches from raw documents: filter by quality and toxicity, deduplicate, decontaminate and pack.

`sf_dir` is a directory containing the Parquet tables `documents`, `labels` and `benchmark`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import decontamination, packing, quality, simhash, toxicity
from orderloom.llm.queries import (
    CONTAMINATION_THRESHOLDS,
    NEAR_DEDUP_CONFIG,
    read_table,
    train_toxicity_model,
)
from orderloom.llm.tokens import Vocabulary
from orderloom.sources.scratch import ScratchSpace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents to favor those resembling the examples labelled high quality."""
    return quality.resample_by_quality(docs, read_table(spark, sf_dir, "labels")).kept


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that are predicted to be toxic."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return simhash.drop_near_duplicates(docs, NEAR_DEDUP_CONFIG)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, drop documents that are mostly benchmark text, and recompute `n_chars`."""
    clean_docs = decontamination.remove_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), CONTAMINATION_THRESHOLDS
    )
    return clean_docs.withColumn("n_chars", F.length("text").cast("long"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and batch their sequences by length."""
    return packing.pack_documents(docs, Vocabulary.load())


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, passing intermediate results through a shared scratch directory.

    See each stage's operator for how it handles nulls, duplicate rows, empty tables and extra columns.
    Intermediate results are deleted once the final stage has saved its tokens.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, packing_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return packing_stage(spark, docs, sf_dir)
