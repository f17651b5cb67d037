"""Build upsert rows for the keyed tables from a batch of applied documents and the current table state.

Each function returns complete rows for its table and, except for addresses, an `action`: 'inserted' or 'updated'.
Customers, products and SKUs track their source document version, so a late-arriving document for an old order
cannot overwrite newer attributes.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import instant_literal, is_older_version
from orderloom.ingest import normalize
from orderloom.ingest.buyers import buyer_key
from orderloom.ingest.documents import (
    INSERTED,
    ORDER_FOREIGN_KEYS,
    UPDATED,
    VERSION_COLUMNS,
)
from orderloom.operators.merge import RowLookup, get_latest_per_key, compute_upsert_rows
from orderloom.operators.skew import join_growing_dimension, disable_broadcast_if_large

_SOURCE_VERSION = dict(
    zip(VERSION_COLUMNS, ("source_changed_at", "source_document_id"), strict=True)
)
_LINK_VERSION = dict(
    zip(VERSION_COLUMNS, ("link_changed_at", "link_document_id"), strict=True)
)
_LINE_VERSION = (*VERSION_COLUMNS, "pos")


def build_order_upserts(
    applied: DataFrame, accounts: DataFrame, now: datetime
) -> DataFrame:
    """Build order upserts. Updates preserve `created_at` and any foreign key that is null in the new version."""
    orders = applied.select(
        *normalize.order_columns(),
        buyer_key(),
        "stored",
        F.col("outcome").alias("action"),
    )
    joined = join_growing_dimension(
        orders,
        accounts.select("buyer_key", "customer_id"),
        ["buyer_key"],
        spread_by="order_id",
    )
    audit_columns = {
        "created_at": F.coalesce("stored.created_at", instant_literal(now)),
        "updated_at": instant_literal(now),
    }
    return joined.withColumns(
        {key: F.coalesce(key, f"stored.{key}") for key in ORDER_FOREIGN_KEYS}
        | audit_columns
    )


def build_customer_upserts(
    accounts: DataFrame,
    email_conflicts: DataFrame,
    find_customers: RowLookup,
    now: datetime,
) -> DataFrame:
    """Build customer upserts. On an email conflict the customer keeps their stored email, so emails stay unique."""
    email = F.when(F.col("holder_id").isNull(), F.col("email")).otherwise(
        F.col("stored_email")
    )
    incoming = accounts.join(
        disable_broadcast_if_large(email_conflicts.select("customer_id", "holder_id")),
        "customer_id",
        "left",
    )
    stored = find_customers(accounts.select("customer_id"))
    return _build_dimension_upserts(
        stored,
        incoming.withColumn("email", email),
        "customer_id",
        now,
        fixed=["profile_id"],
    )


def product_changes(
    applied: DataFrame, products: DataFrame, now: datetime
) -> DataFrame:
    """Build product upserts from each product's last line item in the latest document that contains it."""
    line_items = normalize.catalogue_rows(applied).dropna(subset="product_id")
    product_versions = line_items.select(
        "product_id", "product_name", "brand", *_LINE_VERSION
    )
    latest_products = get_latest_per_key(
        product_versions, ["product_id"], _LINE_VERSION
    )
    return _build_dimension_upserts(products, latest_products, "product_id", now)


def sku_changes(applied: DataFrame, skus: DataFrame, now: datetime) -> DataFrame:
    """Build SKU upserts. `product_id` comes from the latest line item that has one and is never reset to null.

    The product link is versioned separately, so an older document can supply it regardless of arrival order.
    """
    stored = F.col("stored")
    line_version = F.struct(*_LINE_VERSION)
    field_groups = {
        "text": (("sku_name", "ref_id", "ean"), _SOURCE_VERSION),
        "link": (("product_id",), _LINK_VERSION),
    }
    sort_keys = {
        "text": line_version,
        "link": F.when(F.col("product_id").isNotNull(), line_version),
    }
    agg_exprs = []
    merged_columns = []
    should_upsert = F.lit(False)
    for name, (fields, version_map) in field_groups.items():
        agg_exprs.append(
            F.max_by(F.struct(*fields, *VERSION_COLUMNS), sort_keys[name]).alias(name)
        )
        group = F.col(name)
        use_incoming = group.isNotNull() & ~is_older_version(
            [group[source] for source in version_map],
            [stored[target] for target in version_map.values()],
        )
        column_map = {field: field for field in fields} | version_map
        merged_columns += [
            F.when(use_incoming, group[source]).otherwise(stored[target]).alias(target)
            for source, target in column_map.items()
        ]
        should_upsert |= use_incoming
    incoming = (
        normalize.catalogue_rows(applied)
        .dropna(subset="sku_id")
        .groupBy("sku_id")
        .agg(*agg_exprs)
    )
    joined = incoming.join(
        disable_broadcast_if_large(
            skus.select("sku_id", F.struct("*").alias("stored"))
        ),
        "sku_id",
        "left",
    )
    return joined.filter(should_upsert).select(
        "sku_id",
        *merged_columns,
        F.nvl2(stored, stored["created_at"], instant_literal(now)).alias("created_at"),
        instant_literal(now).alias("updated_at"),
        F.when(stored.isNotNull(), UPDATED).otherwise(INSERTED).alias("action"),
    )


def build_address_upserts(applied: DataFrame, now: datetime) -> DataFrame:
    """Build address upserts. Each address is a per-order snapshot, so it overwrites the previous row."""
    return normalize.address_rows(applied).withColumn(
        "created_at", instant_literal(now)
    )


def _build_dimension_upserts(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    now: datetime,
    fixed: Sequence[str] = (),
) -> DataFrame:
    audit_columns = dict.fromkeys(("created_at", "updated_at"), instant_literal(now))
    return compute_upsert_rows(
        stored,
        incoming.withColumnsRenamed(_SOURCE_VERSION).withColumns(audit_columns),
        [key],
        version=list(_SOURCE_VERSION.values()),
        fixed=["created_at", *fixed],
    )
