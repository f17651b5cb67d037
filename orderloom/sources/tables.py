"""Schema definitions for all tables. Monetary amounts are integer cents; timestamps are in UTC.

Files are always read with these explicit schemas rather than schema inference, so a newly added column reads as
null from older files and no data has to be rewritten.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Partition column for orders and their child tables: the UTC month in which the order was created.
# Null when unknown, as in adopted files; every report scans the null partition.
MONTH_COLUMN = "creation_month"


@dataclass(frozen=True)
class Table:
    """A table definition: its name, schema and the `key` used for upserts and deletes.

    Upserting or deleting a row also deletes the rows with its key from the `children` tables. Child rows must be
    in the same partition as their parent. `partition` names the month column the table is partitioned by.
    """

    name: str
    key: tuple[str, ...]
    ddl: str
    children: tuple["Table", ...] = ()
    partition: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def located_key(self) -> tuple[str, ...]:
        """The key columns plus the partition column, if any."""
        return (
            self.key
            if self.partition in (None, *self.key)
            else (*self.key, self.partition)
        )

    def path(self, folder: str) -> str:
        """Return this table's path within a folder of plain Parquet tables."""
        return f"{folder}/{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read this table from a folder of plain Parquet tables."""
        return self.scan(spark, self.path(folder))

    def scan(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read Parquet files or folders using this table's schema."""
        return spark.read.schema(self.schema).parquet(*paths)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so that Spark can optimize away joins against it."""
        null_exprs = (
            f"cast(null as {field.dataType.simpleString()}) as `{field.name}`"
            for field in self.schema
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` in schema order, cast to their declared types."""
        cast_exprs = (
            f"cast(`{field.name}` as {field.dataType.simpleString()})"
            for field in self.schema
        )
        return df.selectExpr(*cast_exprs)


DOCUMENTS = Table(
    "order_documents",
    ("document_id",),
    "document_id long, landed_at timestamp_ntz, body string",
)

LIST_PAGES = Table(
    "order_list_pages",
    ("list_page_id",),
    """list_page_id long, landed_at timestamp_ntz,
    headers array<struct<order_id string, order_sequence string, status string, creation_date string,
        last_change string, sales_channel string>>,
    paging struct<total long, page_count int, current_page int, per_page int>""",
)

PROFILES = Table(
    "customer_profiles", (), "record_id string, user_id string, email string"
)

ITEMS = Table(
    "order_items",
    ("order_id",),
    """item_row_id long, order_id string, unique_item_id string, product_id string, sku_id string,
    seller string, quantity int, price long, list_price long, selling_price long, manual_price long,
    total_price long, total_discount long, tax long, measurement_unit string, unit_multiplier double,
    is_gift boolean, ref_id string, creation_month date""",
    partition=MONTH_COLUMN,
)

PAYMENTS = Table(
    "order_payments",
    ("order_id",),
    """payment_row_id long, order_id string, transaction_id string, payment_id string, payment_system string,
    payment_group string, payment_name string, installments int, payment_value long, payment_status string,
    authorization_id string, tid string, nsu string, gateway string, card_bin string, card_last4 string,
    card_holder string, creation_month date""",
    partition=MONTH_COLUMN,
)

SHIPMENTS = Table(
    "order_shipments",
    ("order_id",),
    """shipment_row_id long, order_id string, address_id string, delivery_channel string, shipping_sla string,
    carrier string, shipping_estimate string, shipping_estimate_date timestamp_ntz, shipping_value long,
    delivery_window string, pickup_point_id string, pickup_friendly_name string, is_delivered boolean,
    creation_month date""",
    partition=MONTH_COLUMN,
)

PROMOTIONS = Table(
    "order_promotions",
    ("order_id",),
    """promotion_row_id long, order_id string, promotion_id string, promotion_name string, description string,
    discount_value long, is_cumulative boolean, promotion_type string, coupon_code string, raw string,
    creation_month date""",
    partition=MONTH_COLUMN,
)

ORDERS = Table(
    "shop_orders",
    ("order_id",),
    """order_id string, order_sequence string, marketplace_order_id string, status string,
    status_description string, is_completed boolean, creation_date timestamp_ntz, last_change timestamp_ntz,
    total_value long, items_value long, shipping_value long, discounts_value long, tax_value long,
    rounding_value long, sales_channel string, seller string, affiliate_id string, affiliate_name string,
    origin string, order_source string, device string, user_agent string, utm_source string,
    utm_medium string, utm_campaign string, utm_term string, utm_content string, utmi_cp string,
    utmi_part string, coupon string, currency string, customer_id string, billing_address_id string,
    shipping_address_id string, created_at timestamp_ntz, updated_at timestamp_ntz, raw string,
    source_document_id long, creation_month date""",
    partition=MONTH_COLUMN,
    children=(ITEMS, PAYMENTS, SHIPMENTS, PROMOTIONS),
)

CUSTOMERS = Table(
    "shop_customers",
    ("customer_id",),
    """customer_id string, profile_id string, email string, first_name string, last_name string, phone string,
    tax_document string, document_type string, is_corporate boolean, corporate_name string, trade_name string,
    state_inscr string, birth_date timestamp_ntz, gender string, created_at timestamp_ntz,
    updated_at timestamp_ntz, source_changed_at timestamp_ntz, source_document_id long""",
)

ADDRESSES = Table(
    "addresses",
    ("address_id",),
    """address_id string, order_id string, address_type string, street string, street_number string,
    complement string, neighborhood string, city string, state string, postal_code string, country string,
    geo_lat double, geo_lng double, created_at timestamp_ntz""",
)

PRODUCTS = Table(
    "products",
    ("product_id",),
    """product_id string, product_name string, brand string, created_at timestamp_ntz,
    updated_at timestamp_ntz, source_changed_at timestamp_ntz, source_document_id long""",
)

SKUS = Table(
    "skus",
    ("sku_id",),
    """sku_id string, product_id string, sku_name string, ref_id string, ean string, created_at timestamp_ntz,
    updated_at timestamp_ntz, source_changed_at timestamp_ntz, source_document_id long,
    link_changed_at timestamp_ntz, link_document_id long""",
)

BACKLOG = Table(
    "order_backlog",
    ("order_id",),
    """order_id string, order_sequence string, status string, creation_date timestamp_ntz,
    last_change timestamp_ntz, processing_status string, attempts int, last_error string,
    created_at timestamp_ntz, updated_at timestamp_ntz""",
)

EVENTS = Table("events", (), "user_id long, ts timestamp_ntz, event_type string")

# Validation results for every processed document, so that no document is validated twice.
VERDICTS = Table(
    "document_verdicts",
    DOCUMENTS.key,
    "document_id long, verdict string, order_id string, creation_date timestamp_ntz, last_change timestamp_ntz",
)

# Records that loads flag for manual review. A rejected document includes its order id, if its body has one.
QUARANTINE = Table(
    "quarantine", DOCUMENTS.key, f"{DOCUMENTS.ddl}, verdict string, order_id string"
)
CONTESTED_EMAILS = Table(
    "contested_emails",
    ("order_id",),
    "order_id string, customer_id string, email string, holder_id string",
)

# Per-record outcomes from the latest run of each job type. Earlier runs are available in earlier store versions.
DOCUMENT_OUTCOMES = Table(
    "document_outcomes",
    DOCUMENTS.key,
    "document_id long, order_id string, outcome string",
)
ORDER_OUTCOMES = Table("order_outcomes", ORDERS.key, "order_id string, outcome string")
BACKFILL_OUTCOMES = Table(
    "backfill_outcomes", ("pass_no", "order_id"), f"pass_no int, {ORDER_OUTCOMES.ddl}"
)
REPAIR_OUTCOMES = Table(
    "repair_outcomes",
    CUSTOMERS.key,
    "customer_id string, outcome string, old_email string, email string",
)

ORDER_TABLES = (ORDERS, *ORDERS.children)
STORE_TABLES = (*ORDER_TABLES, CUSTOMERS, PRODUCTS, SKUS, ADDRESSES)
GROWING_TABLES = (*STORE_TABLES, BACKLOG, VERDICTS, QUARANTINE, CONTESTED_EMAILS)
