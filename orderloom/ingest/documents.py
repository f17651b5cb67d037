"""Order document schema, parsing, validation and version resolution."""

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from orderloom.functions.json_text import parse_object
from orderloom.functions.money import or_zero
from orderloom.functions.text import blank_to_null, first_non_empty
from orderloom.functions.times import parse_instant, is_older_version
from orderloom.operators.merge import RowLookup, get_latest_per_key
from orderloom.operators.skew import disable_broadcast_if_large, repartition_for_parsing

# Fields ingested from the upstream order detail response.
_ADDRESS_SCHEMA = """struct<addressType string, street string, number string, complement string, neighborhood string,
    city string, state string, postalCode string, country string, geoCoordinates array<double>>"""

DOCUMENT_FIELDS = f"""
    orderId string, sequence string, marketplaceOrderId string, status string, statusDescription string,
    creationDate string, lastChange string, totalValue long, value long, itemsValue long, shippingValue long,
    discountsValue long, taxValue long, roundingValue long, salesChannel string, seller string,
    affiliateId string, affiliateName string, origin string, source string, device string, userAgent string,
    currencyCode string,
    totals array<struct<id string, name string, value long>>,
    marketingData struct<utmSource string, utmMedium string, utmCampaign string, utmTerm string,
        utmContent string, utmiCp string, utmiPart string, coupon string>,
    clientProfileData struct<userProfileId string, email string, firstName string, lastName string,
        phone string, document string, documentType string, isCorporate boolean, corporateName string,
        tradeName string, stateInscription string, gender string, birthDate string>,
    items array<struct<uniqueId string, id string, productId string, skuId string, name string,
        skuName string, brandName string, refId string, ean string, seller string, quantity int, price long,
        listPrice long, sellingPrice long, manualPrice long, tax long,
        priceTags array<struct<name string, value long>>, measurementUnit string, unitMultiplier double,
        isGift boolean>>,
    shippingData struct<
        address {_ADDRESS_SCHEMA},
        logisticsInfo array<struct<deliveryChannel string, carrier string, shippingEstimate string,
            shippingEstimateDate string, shippingPrice long, deliveryWindow string, pickupPointId string,
            pickupFriendlyName string, slas array<struct<name string>>>>>,
    paymentData struct<transactions array<struct<
        transactionId string,
        payments array<struct<id string, paymentSystem string, paymentSystemName string, `group` string,
            installments int, value long, status string, authorizationId string, tid string, nsu string,
            acquirer string, firstDigits string, lastDigits string, cardHolder string,
            billingAddress {_ADDRESS_SCHEMA}>>>>>,
    ratesAndBenefitsData struct<
        benefits array<struct<id string, name string, description string, discount long, couponCode string,
            isCumulative boolean, type string>>,
        rateAndBenefitsIdentifiers array<struct<id string, name string,
            matchedParameters map<string, string>>>>"""

SECTIONS = (
    "marketingData",
    "clientProfileData",
    "items",
    "shippingData",
    "paymentData",
    "ratesAndBenefitsData",
)

VALID = "valid"
MALFORMED = "malformed"
MISSING_ORDER_ID = "missing_order_id"
DUPLICATE_ITEM = "duplicate_item"
REJECTION_REASONS = (MALFORMED, MISSING_ORDER_ID, DUPLICATE_ITEM)

STALE = "stale"
UPDATED = "updated"
INSERTED = "inserted"

# The document with the latest `last_change` takes precedence; ties are broken by the highest `document_id`.
VERSION_COLUMNS = ("last_change", "document_id")

# These keep their stored values when a newer version of the order has no buyer or address.
ORDER_FOREIGN_KEYS = ("customer_id", "billing_address_id", "shipping_address_id")

_LINE_ID_FIELDS = ("uniqueId", "id")


def line_key(item: Column) -> Column:
    """Return the key that identifies a line item within its order, or null if the item has no ids."""
    return first_non_empty(*(item[field] for field in _LINE_ID_FIELDS))


def parse_documents(
    documents: DataFrame, sections: Collection[str] = SECTIONS
) -> DataFrame:
    """Parse landed documents into typed columns and add a `verdict`: `VALID` or one of `REJECTION_REASONS`.

    The body's top-level fields become columns under their upstream names, alongside `order_id`,
    `creation_date`, `last_change` and `item_count`. All of them are null for a malformed body. Unknown fields
    and unparseable timestamps do not cause a rejection.

    Nested `SECTIONS` not listed in `sections` are validated but not returned, which is faster.
    """
    unwanted = frozenset(SECTIONS) - frozenset(sections)
    # Wrap in explode() so Spark does not inline the expression into every filter and re-parse the body each time.
    parsed_body = F.explode(
        F.array(parse_object("body", _build_body_schema(unwanted)))
    ).alias("_fields")
    fields = F.col("_fields")
    order_id = blank_to_null(fields["orderId"])
    line_keys = F.array_compact(F.transform(fields["items"], line_key))
    verdict = (
        F.when(fields.isNull(), MALFORMED)
        .when(order_id.isNull(), MISSING_ORDER_ID)
        .when(
            F.array_size(F.array_distinct(line_keys)) < F.array_size(line_keys),
            DUPLICATE_ITEM,
        )
        .otherwise(VALID)
    )
    parsed = repartition_for_parsing(documents, "document_id").select("*", parsed_body)
    return parsed.select(
        *documents.columns,
        verdict.alias("verdict"),
        order_id.alias("order_id"),
        parse_instant(fields["creationDate"]).alias("creation_date"),
        parse_instant(fields["lastChange"]).alias("last_change"),
        F.when(fields.isNotNull(), or_zero(F.array_size(fields["items"]))).alias(
            "item_count"
        ),
        "_fields.*",
    ).drop(*unwanted)


def extract_order_id(body: Column) -> Column:
    """Extract the order id from a well-formed JSON object, even if its other fields have the wrong types."""
    return blank_to_null(parse_object(body, "struct<orderId: string>")["orderId"])


def get_latest_documents(parsed: DataFrame) -> DataFrame:
    """Return the latest valid document for each order, discarding all other versions."""
    return get_latest_per_key(
        parsed.filter(F.col("verdict") == VALID), ["order_id"], VERSION_COLUMNS
    )


def filter_newer_versions(parsed: DataFrame, find_existing: RowLookup) -> DataFrame:
    """Return each order's latest valid document if it is newer than the existing row, attached as `earlier`."""
    existing = find_existing(parsed.select("order_id").distinct()).select(
        "order_id", F.struct("*").alias("earlier")
    )
    joined = get_latest_documents(parsed).join(existing, "order_id", "left")
    return joined.filter(
        is_older_version(
            [F.col("earlier")[column] for column in VERSION_COLUMNS],
            list(VERSION_COLUMNS),
        )
    )


def compare_with_store(latest_documents: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each document's load `outcome`: `STALE`, `UPDATED` or `INSERTED`.

    The existing fields needed for an update are attached as the `stored` struct, so `orders` is read only once.
    """
    stored = F.col("stored")
    stored_fields = F.struct(
        "last_change", "source_document_id", "created_at", *ORDER_FOREIGN_KEYS
    ).alias("stored")
    outcome = (
        F.when(stored.isNull(), INSERTED)
        .when(
            is_older_version(
                list(VERSION_COLUMNS),
                [stored["last_change"], stored["source_document_id"]],
            ),
            STALE,
        )
        .otherwise(UPDATED)
    )
    existing = disable_broadcast_if_large(orders.select("order_id", stored_fields))
    return latest_documents.join(existing, "order_id", "left").withColumn(
        "outcome", outcome
    )


def get_documents_to_apply(
    documents: DataFrame, orders: DataFrame, sections: Collection[str] = SECTIONS
) -> DataFrame:
    """Parse documents and return the latest valid one per order, unless the stored version is newer."""
    latest_documents = get_latest_documents(parse_documents(documents, sections))
    return compare_with_store(latest_documents, orders).filter(
        F.col("outcome") != STALE
    )


@cache
def _build_body_schema(unwanted: frozenset[str]) -> str:
    full_schema = StructType.fromDDL(DOCUMENT_FIELDS)
    fields = [
        (
            StructField(field.name, _prune_type_for_validation(field.dataType))
            if field.name in unwanted
            else field
        )
        for field in full_schema
    ]
    return StructType(fields).simpleString()


def _prune_type_for_validation(data_type: DataType) -> DataType:
    """Keep only the fields that affect validation. Strings accept any value, so all but line item ids are dropped."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_type_for_validation(data_type.elementType))
    if isinstance(data_type, StructType):
        validation_fields = [
            field
            for field in data_type
            if field.dataType != StringType() or field.name in _LINE_ID_FIELDS
        ]
        return StructType(
            [
                StructField(field.name, _prune_type_for_validation(field.dataType))
                for field in validation_fields
            ]
        )
    return data_type
