"""Flatten parsed order documents into table rows, without reading the store or shuffling.

Empty strings become null. Numeric zeros are preserved, except in a line item's discount and unit multiplier.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.json_text import field_count, extract_field_json
from orderloom.functions.money import (
    array_sum,
    or_zero,
    paid_price,
    widen_amount,
    zero_to_null,
)
from orderloom.functions.orders import is_completed, is_delivered
from orderloom.functions.text import blank_to_null, first_non_empty
from orderloom.functions.times import parse_instant
from orderloom.ingest.buyers import buyer_key
from orderloom.ingest.documents import VERSION_COLUMNS, line_key
from orderloom.sources.tables import MONTH_COLUMN

_RAW_LISTS_SCHEMA = "ratesAndBenefitsData struct<benefits array<string>>, shippingData struct<logisticsInfo array<string>>"

# Mappings from the store's string columns to their upstream fields.
_ORDER_TEXT_FIELDS = {
    "order_sequence": "sequence",
    "marketplace_order_id": "marketplaceOrderId",
    "status": "status",
    "status_description": "statusDescription",
}
_ORIGIN_TEXT_FIELDS = {
    "sales_channel": "salesChannel",
    "seller": "seller",
    "affiliate_id": "affiliateId",
    "affiliate_name": "affiliateName",
    "origin": "origin",
    "order_source": "source",
    "device": "device",
    "user_agent": "userAgent",
}
_MARKETING_TEXT_FIELDS = {
    "utm_source": "utmSource",
    "utm_medium": "utmMedium",
    "utm_campaign": "utmCampaign",
    "utm_term": "utmTerm",
    "utm_content": "utmContent",
    "utmi_cp": "utmiCp",
    "utmi_part": "utmiPart",
    "coupon": "coupon",
}
_BUYER_TEXT_FIELDS = {
    "profile_id": "userProfileId",
    "email": "email",
    "first_name": "firstName",
    "last_name": "lastName",
    "phone": "phone",
    "tax_document": "document",
    "document_type": "documentType",
    "corporate_name": "corporateName",
    "trade_name": "tradeName",
    "state_inscr": "stateInscription",
    "gender": "gender",
}
_ADDRESS_TEXT_FIELDS = {
    "street": "street",
    "street_number": "number",
    "complement": "complement",
    "neighborhood": "neighborhood",
    "city": "city",
    "state": "state",
    "postal_code": "postalCode",
    "country": "country",
}
_ITEM_TEXT_FIELDS = {
    "product_id": "productId",
    "sku_id": "skuId",
    "seller": "seller",
    "measurement_unit": "measurementUnit",
    "ref_id": "refId",
}
_CATALOGUE_TEXT_FIELDS = {
    "product_id": "productId",
    "sku_id": "skuId",
    "product_name": "name",
    "brand": "brandName",
    "ref_id": "refId",
    "ean": "ean",
}
_PAYMENT_TEXT_FIELDS = {
    "payment_id": "id",
    "payment_system": "paymentSystem",
    "payment_group": "group",
    "payment_name": "paymentSystemName",
    "payment_status": "status",
    "authorization_id": "authorizationId",
    "tid": "tid",
    "nsu": "nsu",
    "gateway": "acquirer",
    "card_bin": "firstDigits",
    "card_last4": "lastDigits",
    "card_holder": "cardHolder",
}
_SHIPMENT_TEXT_FIELDS = {
    "delivery_channel": "deliveryChannel",
    "carrier": "carrier",
    "shipping_estimate": "shippingEstimate",
    "pickup_point_id": "pickupPointId",
    "pickup_friendly_name": "pickupFriendlyName",
}

# Maps each component of the order total to its top-level field and its id in the `totals` array.
_AMOUNT_COMPONENTS = {
    "items_value": ("itemsValue", "Items"),
    "shipping_value": ("shippingValue", "Shipping"),
    "discounts_value": ("discountsValue", "Discounts"),
    "tax_value": ("taxValue", "Tax"),
}

# The upstream promotion parameter that holds the coupon code entered by the buyer.
_COUPON_PARAMETER = "couponCode@Marketing"

# Upstream JSON values that mean there is no delivery window.
_EMPTY_DELIVERY_WINDOW_VALUES = ("null", "false", "0", "0.0", "-0.0", '""')


def header_columns() -> list[Column]:
    """Return the order's status, timestamp, origin and marketing columns."""
    return [
        *_text_columns(_ORDER_TEXT_FIELDS),
        is_completed("status").alias("is_completed"),
        F.col("creation_date"),
        F.col("last_change"),
        *_text_columns(_ORIGIN_TEXT_FIELDS),
        *_text_columns(_MARKETING_TEXT_FIELDS, "marketingData"),
        blank_to_null("currencyCode").alias("currency"),
    ]


def amount_columns() -> list[Column]:
    """Return the order total and its components, read from top-level fields or `totals` when present.

    A missing total is computed using the source signs, so a negative discount increases it. A total that
    overflows 64 bits becomes null, so that a single bad document cannot fail the load.
    """
    components = {
        name: F.coalesce(field, _lookup_total(entry_id))
        for name, (field, entry_id) in _AMOUNT_COMPONENTS.items()
    }
    items, shipping, discounts, tax = map(or_zero, components.values())
    computed_total = F.try_add(
        F.try_subtract(F.try_add(items, shipping), discounts), tax
    )
    total = F.coalesce(
        "totalValue",
        "value",
        F.when(F.coalesce(*components.values()).isNotNull(), computed_total),
    )
    amounts = {
        "total_value": total,
        **components,
        "rounding_value": F.col("roundingValue"),
    }
    return [amount.alias(name) for name, amount in amounts.items()]


def line_total_columns() -> list[Column]:
    """Return the order's `units` and `line_revenue`, summed over the items array to avoid a shuffle.

    Revenue that overflows 64 bits becomes null.
    """
    revenues = F.transform(
        "items",
        lambda item: widen_amount(paid_price(item.sellingPrice, item.price))
        * item.quantity,
    )
    return [
        array_sum("items.quantity").alias("units"),
        array_sum(revenues).alias("line_revenue"),
    ]


def order_columns() -> list[Column]:
    """Return the order columns derived from the document. The customer key and audit timestamps need the store."""
    return [
        F.col("order_id"),
        *header_columns(),
        *amount_columns(),
        *(
            F.when(address.isNotNull(), _address_id(F.lit(role))).alias(
                f"{role}_address_id"
            )
            for role, address in _addresses_by_role().items()
        ),
        F.col("body").alias("raw"),
        F.col("document_id").alias("source_document_id"),
        creation_month(),
    ]


def buyer_rows(documents: DataFrame) -> DataFrame:
    """Return one row per document with a non-null buyer, even if all the buyer's fields are empty."""
    buyer = F.col("clientProfileData")
    return documents.filter(buyer.isNotNull()).select(
        "order_id",
        *VERSION_COLUMNS,
        buyer_key(),
        *_text_columns(_BUYER_TEXT_FIELDS, "clientProfileData"),
        _null_to_false(buyer["isCorporate"]).alias("is_corporate"),
        parse_instant(buyer["birthDate"]).alias("birth_date"),
    )


def address_rows(documents: DataFrame) -> DataFrame:
    """Return each order's shipping address and the billing address of its first payment, when present."""
    role_structs = [
        F.struct(F.lit(role).alias("role"), address.alias("address"))
        for role, address in _addresses_by_role().items()
    ]
    addresses = documents.select("order_id", F.inline(F.array(*role_structs))).filter(
        F.col("address").isNotNull()
    )
    coordinates = F.when(
        F.array_size("address.geoCoordinates") == 2, F.col("address.geoCoordinates")
    )
    return addresses.select(
        _address_id(F.col("role")).alias("address_id"),
        "order_id",
        F.col("role").alias("address_type"),
        *_text_columns(_ADDRESS_TEXT_FIELDS, "address"),
        F.get(coordinates, 1).alias("geo_lat"),
        F.get(coordinates, 0).alias("geo_lng"),
    )


def catalogue_rows(documents: DataFrame) -> DataFrame:
    """Return each line item's product and SKU attributes, with its `pos` and document version."""
    return documents.select(
        *VERSION_COLUMNS, F.posexplode("items").alias("pos", "item")
    ).select(
        *VERSION_COLUMNS,
        "pos",
        *_text_columns(_CATALOGUE_TEXT_FIELDS, "item"),
        first_non_empty("item.skuName", "item.name").alias("sku_name"),
    )


def item_rows(documents: DataFrame) -> DataFrame:
    """Return one row per line item. `total_price` is per unit; `total_discount` is the signed sum of all price tags."""
    item = F.col("item")
    return _explode_child_rows(documents, F.col("items"), "item").select(
        _row_id().alias("item_row_id"),
        "order_id",
        F.coalesce(line_key(item), F.concat_ws("-", "order_id", "pos")).alias(
            "unique_item_id"
        ),
        *_text_columns(_ITEM_TEXT_FIELDS, "item"),
        or_zero(item["quantity"]).alias("quantity"),
        item["price"].alias("price"),
        item["listPrice"].alias("list_price"),
        item["sellingPrice"].alias("selling_price"),
        item["manualPrice"].alias("manual_price"),
        F.coalesce(item["sellingPrice"], item["price"]).alias("total_price"),
        zero_to_null(array_sum(item["priceTags"]["value"])).alias("total_discount"),
        item["tax"].alias("tax"),
        zero_to_null(item["unitMultiplier"]).alias("unit_multiplier"),
        _null_to_false(item["isGift"]).alias("is_gift"),
        MONTH_COLUMN,
    )


def payment_rows(documents: DataFrame) -> DataFrame:
    """Return one row per payment across all of an order's transactions."""

    def attach_transaction_id(transaction: Column) -> Column:
        transaction_id = transaction["transactionId"].alias("transactionId")
        return F.transform(
            transaction["payments"],
            lambda payment: F.struct(transaction_id, payment.alias("payment")),
        )

    payments = F.flatten(
        F.array_compact(F.transform("paymentData.transactions", attach_transaction_id))
    )
    return _explode_child_rows(documents, payments, "entry").select(
        _row_id().alias("payment_row_id"),
        "order_id",
        blank_to_null("entry.transactionId").alias("transaction_id"),
        *_text_columns(_PAYMENT_TEXT_FIELDS, "entry.payment"),
        F.col("entry.payment.installments").alias("installments"),
        F.col("entry.payment.value").alias("payment_value"),
        MONTH_COLUMN,
    )


def shipment_rows(documents: DataFrame) -> DataFrame:
    """Return one row per logistics entry, with its first SLA and its delivery window as JSON."""
    entries = _zip_with_raw_json(
        F.col("shippingData.logisticsInfo"), _raw_delivery_windows()
    )
    address_id = F.when(
        F.isnotnull("shippingData.address"), _address_id(F.lit("shipping"))
    )
    parent_columns = [
        address_id.alias("address_id"),
        is_delivered("status").alias("is_delivered"),
    ]
    return _explode_child_rows(
        with_raw_lists(documents), entries, "entry", *parent_columns
    ).select(
        _row_id().alias("shipment_row_id"),
        "order_id",
        "address_id",
        *_text_columns(_SHIPMENT_TEXT_FIELDS, "entry.fields"),
        blank_to_null(F.get("entry.fields.slas", 0)["name"]).alias("shipping_sla"),
        parse_instant("entry.fields.shippingEstimateDate").alias(
            "shipping_estimate_date"
        ),
        F.col("entry.fields.shippingPrice").alias("shipping_value"),
        F.col("entry.raw").alias("delivery_window"),
        "is_delivered",
        MONTH_COLUMN,
    )


def promotion_rows(documents: DataFrame) -> DataFrame:
    """Return one row per benefit, falling back to the order's coupon code when the benefit has none."""
    entries = _zip_with_raw_json(
        F.col("ratesAndBenefitsData.benefits"), _raw_benefits()
    )
    benefit = F.col("entry.fields")
    return _explode_child_rows(
        with_raw_lists(documents),
        entries,
        "entry",
        _order_coupon().alias("order_coupon"),
    ).select(
        _row_id().alias("promotion_row_id"),
        "order_id",
        blank_to_null(benefit["id"]).alias("promotion_id"),
        blank_to_null(benefit["name"]).alias("promotion_name"),
        blank_to_null(benefit["description"]).alias("description"),
        benefit["discount"].alias("discount_value"),
        benefit["isCumulative"].alias("is_cumulative"),
        blank_to_null(benefit["type"]).alias("promotion_type"),
        first_non_empty(benefit["couponCode"], "order_coupon").alias("coupon_code"),
        F.col("entry.raw").alias("raw"),
        MONTH_COLUMN,
    )


def raw_fragments(documents: DataFrame) -> DataFrame:
    """Return the raw JSON of each order, benefit and delivery window, including unknown fields, for later analysis."""
    json_by_kind = {
        "order": F.array("body"),
        "benefit": _raw_benefits(),
        "delivery_window": _raw_delivery_windows(),
    }
    kind_structs = [
        F.struct(F.lit(kind).alias("kind"), json_strings.alias("texts"))
        for kind, json_strings in json_by_kind.items()
    ]
    return (
        with_raw_lists(documents)
        .select("order_id", F.inline(F.array(*kind_structs)))
        .select("order_id", "kind", F.posexplode("texts").alias("pos", "raw_json"))
        .filter(F.col("raw_json").isNotNull())
        .withColumn("field_count", field_count("raw_json"))
    )


def with_raw_lists(documents: DataFrame) -> DataFrame:
    """Add `raw_lists`, the raw JSON of each benefit and logistics entry, unless the column already exists.

    A single parse extracts both arrays, and only bodies with a benefit or delivery window are reparsed.
    """
    if "raw_lists" in documents.columns:
        return documents
    conditions = {
        "ratesAndBenefitsData": F.array_size("ratesAndBenefitsData.benefits") > 0,
        "shippingData": _has_delivery_windows(),
    }
    needs_parsing = reduce(
        or_,
        (
            condition
            for section, condition in conditions.items()
            if section in documents.columns
        ),
    )
    return documents.withColumn(
        "raw_lists", F.when(needs_parsing, F.from_json("body", _RAW_LISTS_SCHEMA))
    )


def creation_month() -> Column:
    """Return the month partition column for an order and its child rows."""
    return F.trunc(F.col("creation_date").cast("date"), "month").alias(MONTH_COLUMN)


def _text_columns(
    fields: Mapping[str, str], struct_path: str | None = None
) -> list[Column]:
    """Apply the SQL equivalent of `blank_to_null` to each field, which takes one JVM call per column, not dozens."""
    prefix = f"{struct_path}." if struct_path else ""
    return [
        F.expr(f"nullif({prefix}`{field}`, '') as {name}")
        for name, field in fields.items()
    ]


def _null_to_false(value: Column) -> Column:
    return F.coalesce(value, F.lit(False))


def _explode_child_rows(
    documents: DataFrame, elements: Column, alias: str, *parent_columns: Column
) -> DataFrame:
    return documents.select(
        "order_id",
        creation_month(),
        *parent_columns,
        F.posexplode(elements).alias("pos", alias),
    )


def _row_id() -> Column:
    """Return a deterministic surrogate key that increases with the row's position within its order.

    Keys are negative to avoid collisions with ids in adopted tables. They are hash-based, so uniqueness is only
    guaranteed in combination with `order_id`.
    """
    return (
        F.shiftrightunsigned(F.xxhash64("order_id"), 2) + F.lit(-(2**63)) + F.col("pos")
    )


def _lookup_total(entry_id: str) -> Column:
    matches = F.filter(
        "totals", lambda entry: (entry["id"] == entry_id) & entry["value"].isNotNull()
    )
    return F.try_element_at(matches, F.lit(-1))["value"]


def _addresses_by_role() -> dict[str, Column]:
    first_payment = F.get(F.get("paymentData.transactions", 0)["payments"], 0)
    return {
        "shipping": F.col("shippingData.address"),
        "billing": first_payment["billingAddress"],
    }


def _address_id(role: Column) -> Column:
    return F.concat_ws(":", "order_id", role)


def _order_coupon() -> Column:
    def extract_coupon_code(identifier: Column) -> Column:
        return blank_to_null(
            F.try_element_at(identifier["matchedParameters"], F.lit(_COUPON_PARAMETER))
        )

    codes = F.array_compact(
        F.transform(
            "ratesAndBenefitsData.rateAndBenefitsIdentifiers", extract_coupon_code
        )
    )
    return F.coalesce(F.get(codes, 0), "marketingData.coupon")


def _zip_with_raw_json(elements: Column, raw_json: Column) -> Column:
    json_strings = F.coalesce(raw_json, F.array())
    return F.zip_with(
        elements,
        json_strings,
        lambda fields, raw: F.struct(fields.alias("fields"), raw.alias("raw")),
    )


def _has_delivery_windows() -> Column:
    return F.exists(
        "shippingData.logisticsInfo.deliveryWindow", lambda window: window.isNotNull()
    )


def _raw_benefits() -> Column:
    return F.col("raw_lists.ratesAndBenefitsData.benefits")


def _raw_delivery_windows() -> Column:
    """Return the raw JSON of each logistics entry's delivery window."""
    windows = F.transform(
        "raw_lists.shippingData.logisticsInfo",
        lambda entry: extract_field_json(entry, "deliveryWindow"),
    )
    return F.when(
        _has_delivery_windows(),
        F.transform(
            windows,
            lambda window: F.when(~window.isin(*_EMPTY_DELIVERY_WINDOW_VALUES), window),
        ),
    )
