"""Buyer identity and email resolution.

A buyer is identified by profile id, falling back to email and then to order id. The identifier is encoded in
the `buyer_key` column (`p:<profile id>`, `e:<email>` or `a:<order id>`), which serves as both the single join
key for existing customers and the id for new ones.
"""

from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName
from orderloom.functions.text import blank_to_null
from orderloom.ingest.documents import VERSION_COLUMNS
from orderloom.operators.merge import (
    RowLookup,
    get_first_per_key,
    get_latest_per_key,
    matching,
)
from orderloom.operators.skew import (
    join_growing_dimension,
    salted_join,
    disable_broadcast_if_large,
)

_PROFILE_LOOKUP_COLUMNS = ("user_id", "record_id")


def profile_key(profile_id: ColumnOrName) -> Column:
    """Build the buyer key for a buyer with a profile."""
    return F.concat(F.lit("p:"), profile_id)


def email_key(email: ColumnOrName) -> Column:
    """Build the buyer key for a guest identified by email."""
    return F.concat(F.lit("e:"), email)


def buyer_key() -> Column:
    """Derive the `buyer_key` of a parsed document, or null if it has no buyer."""
    key = F.coalesce(
        profile_key(blank_to_null("clientProfileData.userProfileId")),
        email_key(blank_to_null("clientProfileData.email")),
        F.concat(F.lit("a:"), "order_id"),
    )
    return F.when(F.isnotnull("clientProfileData"), key).alias("buyer_key")


def lookup_profile_emails(profiles: DataFrame, buyers: DataFrame) -> DataFrame:
    """Return `buyer_key`, `profile_email` and `found_by` for each buyer `profile_id` that resolves to an email.

    Profile ids are matched on `user_id`, falling back to `record_id`. Each lookup considers only its first
    matching record and returns nothing if that record has no email.
    """
    lookup_ids = F.array(*map(blank_to_null, _PROFILE_LOOKUP_COLUMNS))
    records = profiles.select(
        "record_id", "email", F.posexplode(lookup_ids).alias("search", "profile_id")
    )
    nulls_last_key = F.struct(
        F.isnull("record_id"), "record_id", F.isnull("email"), "email"
    )

    def get_first_match(lookup_index: int, column: str) -> Column:
        email = F.min(F.when(F.col("search") == lookup_index, nulls_last_key))["email"]
        return F.when(
            email != "",
            F.struct(email.alias("profile_email"), F.lit(column).alias("found_by")),
        )

    return (
        matching(
            records, disable_broadcast_if_large(buyers.select("profile_id").distinct())
        )
        .groupBy("profile_id")
        .agg(
            F.coalesce(
                *starmap(get_first_match, enumerate(_PROFILE_LOOKUP_COLUMNS))
            ).alias("hit")
        )
        .filter(F.isnotnull("hit"))
        .select(profile_key("profile_id").alias("buyer_key"), "hit.*")
    )


def resolve_buyer_accounts(
    buyers: DataFrame, find_customers: RowLookup, profiles: DataFrame
) -> DataFrame:
    """Return the latest row per `buyer_key`, with its `customer_id`, resolved `email` and `stored_email`.

    Buyers are deduplicated by key before joining, so a buyer with many orders does not skew the joins. A profile
    key and an email key can resolve to the same customer; `describes_customer` flags the more recent row.
    """
    profile_matches = find_customers(buyers.select("profile_id").distinct())
    email_matches = find_customers(
        buyers.filter(F.isnull("profile_id")).select("email").distinct()
    )
    existing_customers = (
        profile_matches.select(profile_key("profile_id"), "customer_id", "email")
        .union(email_matches.select(email_key("email"), "customer_id", "email"))
        .toDF("buyer_key", "customer_id", "stored_email")
    )
    latest_first_window = Window.partitionBy("customer_id").orderBy(
        *map(F.desc_nulls_last, VERSION_COLUMNS)
    )
    return (
        get_latest_per_key(buyers, ["buyer_key"], VERSION_COLUMNS)
        .join(disable_broadcast_if_large(existing_customers), "buyer_key", "left")
        .join(
            disable_broadcast_if_large(lookup_profile_emails(profiles, buyers)),
            "buyer_key",
            "left",
        )
        .withColumns(
            {
                "customer_id": F.coalesce("customer_id", "buyer_key"),
                "email": _resolved_email(),
            }
        )
        .withColumn("describes_customer", F.row_number().over(latest_first_window) == 1)
    )


def build_email_claims(buyers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `customer_id` and the resolved `email` to every buyer row, not just the latest per key."""
    account_lookup = accounts.select("buyer_key", "customer_id", "profile_email")
    return join_growing_dimension(
        buyers, account_lookup, ["buyer_key"], spread_by="order_id"
    ).withColumn("email", _resolved_email())


def find_email_conflicts(claims: DataFrame, find_customers: RowLookup) -> DataFrame:
    """Return the claims whose email is owned by another customer, identified by `holder_id`.

    An existing customer keeps their email. An unassigned email goes to the guest identified only by that
    email, or to the oldest claim if there is no such guest.
    """
    claims = claims.dropna(subset="email")
    existing_owners = find_customers(claims.select("email").distinct())
    candidates = existing_owners.select(
        "email", "customer_id", F.lit(0).alias("standing")
    ).unionByName(
        claims.select(
            "email",
            "customer_id",
            F.nvl2("profile_id", F.lit(2), F.lit(1)).alias("standing"),
            *VERSION_COLUMNS
        ),
        allowMissingColumns=True,
    )
    owners = get_first_per_key(candidates, ["email"], ["standing", *VERSION_COLUMNS])
    owners = owners.select("email", F.col("customer_id").alias("holder_id"))
    return (
        join_growing_dimension(
            claims, owners, ["email"], spread_by="order_id", how="inner"
        )
        .filter(F.col("holder_id") != F.col("customer_id"))
        .select("order_id", "customer_id", "email", "holder_id")
    )


def trace_email_sources(
    buyers: DataFrame, customers: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each order's resolved buyer `email`, its source (`found_by`) and whether another customer owns it.

    Profiles are only checked for buyers with a profile id. If that lookup finds nothing, the order's own email
    is used, with `found_by` set to 'email' if it appears in any profile and 'order' otherwise.
    """
    profile_emails = lookup_profile_emails(profiles, buyers)
    resolved = salted_join(
        buyers, profile_emails, ["buyer_key"], spread_by="order_id"
    ).withColumn("email", _resolved_email())
    email_lookup = (
        profiles.select("email", F.lit(True).alias("in_profiles"))
        .unionByName(
            customers.select("email", F.struct("profile_id").alias("holder")),
            allowMissingColumns=True,
        )
        .groupBy("email")
        .agg(F.max("in_profiles").alias("in_profiles"), F.max("holder").alias("holder"))
    )
    has_profile = F.col("profile_id").isNotNull()
    owner = F.col("holder")
    fallback_source = F.when(has_profile & F.col("in_profiles"), "email").when(
        F.col("email").isNotNull(), "order"
    )
    has_conflict = (
        has_profile
        & owner.isNotNull()
        & ~owner["profile_id"].eqNullSafe(F.col("profile_id"))
    )
    return salted_join(resolved, email_lookup, ["email"], spread_by="order_id").select(
        "order_id",
        "profile_id",
        "email",
        F.coalesce("found_by", fallback_source).alias("found_by"),
        has_conflict.alias("email_conflict"),
    )


def _resolved_email() -> Column:
    return F.coalesce("profile_email", "email")
