"""Replace masked email aliases with real addresses, and export those that remain masked."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.defaults import MASK_SUFFIX
from orderloom.functions.emails import extract_candidate_email, email_changed, is_masked
from orderloom.functions.times import instant_literal, to_naive_utc
from orderloom.ingest.buyers import lookup_profile_emails, profile_key
from orderloom.jobs.outcomes import JobResult, finish_job
from orderloom.operators.merge import anti_join, get_first_per_key
from orderloom.operators.ranking import build_ranking_order, top_k
from orderloom.sources.published import Publication, publish
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import Store
from orderloom.sources.tables import CUSTOMERS, REPAIR_OUTCOMES

UPDATED = "updated"
SKIPPED = "skipped"
FAILED = "failed"


def find_repair_candidates(
    customers: DataFrame, suffix: str = MASK_SUFFIX, limit: int | None = None
) -> DataFrame:
    """Return customers with a masked email and a profile id: all, or the `limit` most recently updated, ranked."""
    masked_customers = customers.filter(
        is_masked("email", suffix) & F.col("profile_id").isNotNull()
    )
    candidates = masked_customers.select(
        "customer_id", "profile_id", "email", "updated_at"
    )
    return (
        candidates
        if limit is None
        else top_k(
            candidates, build_ranking_order(["updated_at"], ["customer_id"]), limit
        )
    )


def compute_repair_outcomes(
    candidates: DataFrame, customers: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each candidate's `outcome`, `old_email` and resulting `email`.

    The outcome is 'skipped' if the profile has no new email, and 'failed' if that email belongs to another
    customer or is assigned to a more recently updated candidate.
    """
    keyed_candidates = candidates.withColumn("buyer_key", profile_key("profile_id"))
    matched_candidates = keyed_candidates.join(
        lookup_profile_emails(profiles, keyed_candidates), "buyer_key"
    )
    proposed_updates = matched_candidates.filter(
        email_changed("email", "profile_email")
    ).select("customer_id", "updated_at", F.col("profile_email").alias("email"))
    deduplicated_updates = get_first_per_key(
        proposed_updates,
        ["email"],
        build_ranking_order(["updated_at"], ["customer_id"]),
    )
    accepted_updates = anti_join(
        deduplicated_updates, customers.dropna(subset="email").select("email")
    )
    outcome = (
        F.when(F.col("email").isNotNull(), UPDATED)
        .when(F.col("offered"), FAILED)
        .otherwise(SKIPPED)
    )
    return (
        candidates.select("customer_id", F.col("email").alias("old_email"))
        .join(
            proposed_updates.select("customer_id", F.lit(True).alias("offered")),
            "customer_id",
            "left",
        )
        .join(accepted_updates.select("customer_id", "email"), "customer_id", "left")
        .select(
            "customer_id",
            outcome.alias("outcome"),
            "old_email",
            F.coalesce("email", "old_email").alias("email"),
        )
    )


def repair_emails(
    spark: SparkSession,
    store_path: str,
    profiles: DataFrame,
    now: datetime,
    suffix: str = MASK_SUFFIX,
    limit: int | None = None,
) -> JobResult:
    """Replace masked customer emails with their profile emails, unless that would create a duplicate."""
    store = Store.open(spark, store_path)
    customers = store.read(CUSTOMERS)
    with ScratchSpace(spark) as scratch:
        outcomes = scratch.save(
            compute_repair_outcomes(
                find_repair_candidates(customers, suffix, limit), customers, profiles
            )
        )
        repairs = outcomes.filter(F.col("outcome") == UPDATED).select(
            "customer_id", F.col("email").alias("repaired")
        )
        updated_customers = customers.join(repairs, "customer_id", "left").withColumns(
            {
                "email": F.coalesce("repaired", "email"),
                "updated_at": F.nvl2("repaired", instant_literal(now), "updated_at"),
            }
        )
        store = store.commit(
            rewrite={CUSTOMERS: updated_customers, REPAIR_OUTCOMES: outcomes}
        )
    return finish_job("email repair", store, store.read(REPAIR_OUTCOMES))


def export_masked_emails(
    customers: DataFrame, output_path: str, now: datetime, suffix: str = MASK_SUFFIX
) -> Publication:
    """Publish each customer with a masked email as a JSON record in `items`, with the email inferred from the alias.

    The manifest includes the `total` record count and the `generatedAt` timestamp.
    """
    items = customers.filter(is_masked("email", suffix)).select(
        F.col("customer_id").alias("id"),
        F.col("email").alias("maskedEmail"),
        extract_candidate_email("email", suffix).alias("candidateEmail"),
    )
    metadata = {
        "total": items.count(),
        "generatedAt": f"{to_naive_utc(now).isoformat(timespec='milliseconds')}Z",
    }
    return publish(
        customers.sparkSession, output_path, {"items": items}, "json", metadata
    )
