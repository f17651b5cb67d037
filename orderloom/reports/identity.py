"""Identity resolution for duplicate customer accounts created by masked emails and guest checkouts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.defaults import MASK_SUFFIX
from orderloom.functions.emails import email_match_key
from orderloom.functions.text import extract_digits
from orderloom.operators.components import find_connected_components
from orderloom.operators.skew import salted_join
from orderloom.sources.published import publish_table
from orderloom.sources.scratch import ScratchSpace


def normalize_contact_keys(
    customers: DataFrame, suffix: str = MASK_SUFFIX
) -> DataFrame:
    """Normalize each customer's email, phone and tax document into match keys, dropping all-zero placeholders."""
    match_keys = {
        "email": email_match_key("email", suffix),
        "phone": extract_digits("phone"),
        "tax_document": extract_digits("tax_document"),
    }
    contacts = customers.withColumns(match_keys).unpivot(
        "customer_id", list(match_keys), "kind", "contact"
    )
    return contacts.filter(F.col("contact").rlike("[^0]"))


def publish_identity_clusters(
    customers: DataFrame, output_path: str, suffix: str = MASK_SUFFIX
) -> DataFrame:
    """Publish and return each customer's cluster of accounts linked transitively by shared contact details.

    The cluster ID is its smallest `customer_id`. Accounts that share a contact are linked to the smallest ID
    among them rather than pairwise, so a widely shared phone number adds only one edge per account.
    """
    with ScratchSpace(customers.sparkSession) as scratch:
        contacts = scratch.save(normalize_contact_keys(customers, suffix))
        shared_contacts = scratch.save(
            contacts.groupBy("kind", "contact")
            .agg(F.min("customer_id").alias("target"), F.count("*").alias("accounts"))
            .filter(F.col("accounts") > 1)
        )
        matches = salted_join(
            contacts,
            shared_contacts,
            ["kind", "contact"],
            spread_by="customer_id",
            how="inner",
        )
        edges = matches.withColumnRenamed("customer_id", "node").filter(
            F.col("node") != F.col("target")
        )

        non_root_members = find_connected_components(edges, scratch).toDF(
            "customer_id", "cluster_id"
        )
        cluster_sizes = non_root_members.groupBy("cluster_id").agg(
            (F.count("*") + 1).alias("cluster_size")
        )
        members = salted_join(
            non_root_members, cluster_sizes, ["cluster_id"], spread_by="customer_id"
        ).unionByName(cluster_sizes.withColumn("customer_id", F.col("cluster_id")))
        clusters = customers.join(members, "customer_id", "left").select(
            "customer_id",
            F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
        return publish_table(clusters, output_path, "identity_clusters")
