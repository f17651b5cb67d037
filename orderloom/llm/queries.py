"""Predefined queries that run each corpus operator on a directory of Parquet tables, with production settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    decontamination,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
    url_filters,
    warc,
)
from orderloom.llm.tokens import Vocabulary
from orderloom.llm.url_filters import ALLOW, BLOCK, Rule
from orderloom.llm.words import encode_utf8
from orderloom.sources.scratch import new_scratch_path, save

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
NEAR_DEDUP_CONFIG = simhash.SimHashConfig(shingle_words=4, max_distance=4)
CONTAMINATION_THRESHOLDS = decontamination.ContaminationThresholds(match_words=10)
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# DuckDB reference queries for the expected output of `url_verdicts` and `archived_pages`.
URL_VERDICTS_SQL = """
    WITH rules(verdict, host, path) AS (
        VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
               ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
    ), parsed AS (
        SELECT row_number() OVER () AS page, page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
    FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(r.host || r.path) DESC) = 1
"""
ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
               CASE WHEN strlen(html) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS first
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest, if(first IS NULL, 'response', 'revisit') AS record_type,
           first AS refers_to
    FROM payloads
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`.

    Also sets a small Arrow batch size on the session, unless one is already configured. The operators process less
    than that at a time, so Spark's default would only increase worker memory and buffer sizes.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "2m")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a doc_id is in the 25% holdout set for toxicity evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs`, excluding the held-out labels."""
    return toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours_df = neighbours.find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def length_bucketed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and assign each sequence a batch and a slot within it."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"), Vocabulary.load()
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard after scaling out by one shard.

    The forty shards fill two regions, so the new shard starts a third region and rows move only to that shard.
    """
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
    )
    rebalanced_shard = sharding.compute_placement(
        "doc_id", sharding.build_uniform_tree(NUM_SHARDS + 1)
    )["shard"]
    return sharding.assign_shards(
        save(manifest), "doc_id", sharding.build_uniform_tree(NUM_SHARDS)
    ).select(
        *manifest.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark: its extent, the matched items and the matching spans."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        docs, benchmark, CONTAMINATION_THRESHOLDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        "spans",
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled high quality, and whether it is sampled."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return quality.resample_by_quality(docs, labels).scores


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch directory, read them back and return the payload index."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    payload_index = warc.build_payload_index(warc.read_archives(spark, archive_dir))
    return payload_index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic passages."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id among its near duplicates."""
    groups = simhash.group_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DEDUP_CONFIG
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    return url_filters.classify_urls(
        read_table(spark, data_dir, "pages"),
        url_filters.create_rules_df(spark, URL_RULES),
    )
