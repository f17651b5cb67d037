"""Queries that run each load step in isolation, to preview the effect of a batch on a single table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.audits.documents import publish_validation_results
from orderloom.defaults import LOOKBACK_DAYS
from orderloom.ingest import buyers, changes, listings, normalize
from orderloom.ingest.documents import get_latest_documents, parse_documents
from orderloom.jobs.table_merge import TableMerge
from orderloom.operators.merge import union_with_label
from orderloom.plans.common import read
from orderloom.plans.year_end import NOW
from orderloom.sources.published import publish_table
from orderloom.sources.scratch import new_scratch_path, save
from orderloom.sources.tables import (
    ADDRESSES,
    CUSTOMERS,
    DOCUMENTS,
    ITEMS,
    LIST_PAGES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PROFILES,
    PROMOTIONS,
    SHIPMENTS,
    SKUS,
)


def validate_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid and quarantined documents, and read back each document's validation result."""
    results = publish_validation_results(
        DOCUMENTS.read(spark, data_dir), new_scratch_path(spark, "validation")
    )
    return results.select(
        "document_id",
        "verdict",
        "order_id",
        "creation_date",
        "last_change",
        "item_count",
    )


def flatten_order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all list pages into typed order headers."""
    return listings.parse_order_headers(LIST_PAGES.read(spark, data_dir)).drop(
        "listed_at"
    )


def daily_listing_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the listed orders per day for an ingest from June to the end of the year."""
    pages, orders = read(spark, data_dir, LIST_PAGES, ORDERS)
    listing_range = listings.ListingRange.covering(
        datetime(2019, 6, 1, 10), datetime(2019, 12, 31, 12)
    )
    return listings.summarize_daily_slices(
        listings.parse_order_headers(pages), orders, listing_range
    )


def select_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the three ingest modes and return the orders whose documents each mode needs fetched."""
    pages, orders = read(spark, data_dir, LIST_PAGES, ORDERS)

    def select_orders_to_fetch(mode: listings.IngestMode) -> DataFrame:
        selection = listings.select_orders(
            listings.parse_order_headers(pages), orders, mode, LOOKBACK_DAYS, NOW
        )
        return selection.listed.filter("is_wanted").select("order_id")

    return union_with_label(
        "mode",
        {mode.value: select_orders_to_fetch(mode) for mode in listings.IngestMode},
    )


def refresh_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose documents must be fetched for a refresh, newest first."""
    return listings.sort_for_refresh(ORDERS.read(spark, data_dir))


def normalize_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the header and campaign fields from each order's latest document."""
    return _read_latest_documents(spark, data_dir, "marketingData").select(
        "order_id", *normalize.header_columns()
    )


def resolve_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the amounts from each order's latest document."""
    return _read_latest_documents(spark, data_dir).select(
        "order_id", *normalize.amount_columns()
    )


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the addresses from each order's latest document and read them back."""
    addresses = changes.build_address_upserts(
        _read_latest_documents(spark, data_dir, "shippingData", "paymentData"), NOW
    )
    return publish_table(
        addresses, new_scratch_path(spark, "addresses"), ADDRESSES.name
    ).drop("address_id", "created_at")


def resolve_buyer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each buyer's unmasked email and flag conflicts with other customers."""
    buyer_rows = normalize.buyer_rows(
        _read_latest_documents(spark, data_dir, "clientProfileData")
    )
    contacts = save(buyer_rows.select("order_id", "buyer_key", "profile_id", "email"))
    return buyers.trace_email_sources(
        contacts, *read(spark, data_dir, CUSTOMERS, PROFILES)
    )


def extract_raw_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw JSON of each order, benefit and delivery window."""
    return normalize.raw_fragments(
        _read_latest_documents(spark, data_dir, "shippingData", "ratesAndBenefitsData")
    )


def merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders table after merging the documents, with the merge action for each row."""
    merged = _create_table_merge(spark, data_dir).merge_orders(
        CUSTOMERS.read(spark, data_dir)
    )
    foreign_keys = ("customer_id", "shipping_address_id", "billing_address_id")
    audit_cols = ("created_at", "updated_at")
    return merged.select(
        "order_id",
        "action",
        "status",
        "last_change",
        "utm_source",
        *foreign_keys,
        *audit_cols
    )


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers table after merging the documents."""
    merged = _create_table_merge(spark, data_dir).merge_customers(
        *read(spark, data_dir, CUSTOMERS, PROFILES)
    )
    attribute_cols = (
        "first_name",
        "last_name",
        "phone",
        "tax_document",
        "birth_date",
        "is_corporate",
    )
    return merged.select("customer_id", "action", "profile_id", *attribute_cols)


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products table after merging the documents."""
    merged = _create_table_merge(spark, data_dir).merge_products(
        PRODUCTS.read(spark, data_dir)
    )
    return merged.select("product_id", "action", "product_name", "brand", "created_at")


def merge_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU table after merging the documents."""
    merged = _create_table_merge(spark, data_dir).merge_skus(SKUS.read(spark, data_dir))
    return merged.select("sku_id", "action", "product_id", "sku_name", "ref_id", "ean")


def replace_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines after applying the documents."""
    lines = _create_table_merge(spark, data_dir).replace_children(
        ITEMS, ITEMS.read(spark, data_dir)
    )
    amount_cols = (
        "quantity",
        "price",
        "selling_price",
        "total_price",
        "total_discount",
        "unit_multiplier",
    )
    return lines.select(
        "order_id",
        "unique_item_id",
        "reloaded",
        "product_id",
        "sku_id",
        *amount_cols,
        "is_gift"
    )


def replace_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments after applying the documents."""
    payments = _create_table_merge(spark, data_dir).replace_children(
        PAYMENTS, PAYMENTS.read(spark, data_dir)
    )
    payment_cols = (
        "payment_id",
        "payment_group",
        "payment_name",
        "installments",
        "payment_value",
        "payment_status",
    )
    return payments.select(
        "order_id",
        "reloaded",
        "transaction_id",
        *payment_cols,
        "gateway",
        "card_bin",
        "card_last4"
    )


def replace_order_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipments after applying the documents."""
    shipments = _create_table_merge(spark, data_dir).replace_children(
        SHIPMENTS, SHIPMENTS.read(spark, data_dir)
    )
    service_cols = (
        "delivery_channel",
        "shipping_sla",
        "carrier",
        "shipping_estimate",
        "shipping_estimate_date",
    )
    delivery_cols = ("shipping_value", "pickup_point_id", "is_delivered")
    return shipments.select(
        "order_id", "reloaded", "address_id", *service_cols, *delivery_cols
    )


def replace_order_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotions after applying the documents."""
    promotions = _create_table_merge(spark, data_dir).replace_children(
        PROMOTIONS, PROMOTIONS.read(spark, data_dir)
    )
    promotion_cols = ("promotion_id", "promotion_name", "promotion_type")
    return promotions.select(
        "order_id",
        "reloaded",
        *promotion_cols,
        "discount_value",
        "is_cumulative",
        "coupon_code"
    )


def _read_latest_documents(
    spark: SparkSession, data_dir: str, *sections: str
) -> DataFrame:
    return get_latest_documents(
        parse_documents(DOCUMENTS.read(spark, data_dir), sections)
    )


def _create_table_merge(spark: SparkSession, data_dir: str) -> TableMerge:
    return TableMerge(
        *read(spark, data_dir, DOCUMENTS, ORDERS),
        NOW,
        new_scratch_path(spark, "merged")
    )
