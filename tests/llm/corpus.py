"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir, create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row place key label score finding digest leader content fingerprint count group lane _salt a.b".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 400) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    ranks = range(1, vocab_size + 1)
    return " ".join(
        f"w{rank}"
        for rank in random.Random(seed).choices(
            ranks, [rank**-0.7 for rank in ranks], k=num_words
        )
    )


def create_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        F.expr("map(1, 2)").alias("map"),
    )


def read_sample_rows(table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    rows = pq.read_table(
        f"{get_data_dir('sf0.01')}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InArrow|InPandas", get_physical_plan(df)))
