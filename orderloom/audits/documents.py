"""Audits of landed documents, covering details lost when the store keeps only one version per order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.json_text import infer_field_types
from orderloom.functions.text import blank_to_null
from orderloom.ingest.documents import DOCUMENT_FIELDS, VALID, parse_documents
from orderloom.operators.merge import get_latest_per_key
from orderloom.operators.skew import repartition_for_parsing
from orderloom.operators.timelines import find_value_runs
from orderloom.sources.published import publish
from orderloom.sources.scratch import save


def publish_validation_results(documents: DataFrame, output_path: str) -> DataFrame:
    """Validate landed documents without loading them, publish the results and return the published rows.

    The `shelf=valid` partition holds valid documents with typed columns, and `shelf=quarantine` holds rejected
    ones. Every row retains its verdict and raw body.
    """
    partition_col = F.when(F.col("verdict") == VALID, "valid").otherwise("quarantine")
    tables = {
        "documents": parse_documents(documents).withColumn("shelf", partition_col)
    }
    return publish(
        documents.sparkSession, output_path, tables, partition_by=["shelf"]
    ).read("documents")


def summarize_schema_drift(documents: DataFrame) -> DataFrame:
    """Return document counts and first and last landing times per top-level field and JSON type.

    An undeclared field indicates an upstream addition. A declared field with a second type explains rejections.
    """
    declared_fields = StructType.fromDDL(DOCUMENT_FIELDS).names
    return (
        repartition_for_parsing(documents, "document_id")
        .select("landed_at", F.inline(infer_field_types("body")))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("documents"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("is_declared", F.col("field_name").isin(declared_fields))
    )


def build_status_history(documents: DataFrame) -> DataFrame:
    """Build each order's status history from its valid, timestamped versions, regardless of arrival order."""
    timestamped_docs = (
        parse_documents(documents, sections=())
        .filter(F.col("verdict") == VALID)
        .dropna(subset="last_change")
    )
    versions = get_latest_per_key(
        timestamped_docs, ["order_id", "last_change"], ["document_id"]
    )
    versions = save(
        versions.select(
            "order_id", "last_change", blank_to_null("status").alias("status")
        )
    )
    status_runs = find_value_runs(versions, "order_id", "last_change", "status")
    return status_runs.toDF(
        "order_id", "step_no", "status", "valid_from", "valid_to", "versions"
    )
