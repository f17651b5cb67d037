"""Checks for constraints that Parquet does not enforce: uniqueness, referential integrity and consistent totals."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import or_zero
from orderloom.operators.merge import union_with_label
from orderloom.operators.skew import salted_join
from orderloom.reports.measures import sum_columns
from orderloom.sources.published import publish
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import Store
from orderloom.sources.tables import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PROMOTIONS,
    SHIPMENTS,
    SKUS,
    Table,
)

# The key column that identifies each table's rows in the findings.
ROW_KEYS = {
    ORDERS: "order_id",
    ITEMS: "item_row_id",
    PAYMENTS: "payment_row_id",
    SHIPMENTS: "shipment_row_id",
    PROMOTIONS: "promotion_row_id",
    CUSTOMERS: "customer_id",
    SKUS: "sku_id",
}


class ReferentialCheck(NamedTuple):
    """A constraint that every non-null value of `column` in `table` also exists in `other`."""

    table: Table
    column: str
    other: Table


# The first eight checks detect errors. The rest flag possible partial loads and leftover rows.
REFERENTIAL_CHECKS = {
    "items_without_order": ReferentialCheck(ITEMS, "order_id", ORDERS),
    "payments_without_order": ReferentialCheck(PAYMENTS, "order_id", ORDERS),
    "shipments_without_order": ReferentialCheck(SHIPMENTS, "order_id", ORDERS),
    "promotions_without_order": ReferentialCheck(PROMOTIONS, "order_id", ORDERS),
    "orders_unknown_customer": ReferentialCheck(ORDERS, "customer_id", CUSTOMERS),
    "items_unknown_sku": ReferentialCheck(ITEMS, "sku_id", SKUS),
    "items_unknown_product": ReferentialCheck(ITEMS, "product_id", PRODUCTS),
    "skus_unknown_product": ReferentialCheck(SKUS, "product_id", PRODUCTS),
    "orders_without_items": ReferentialCheck(ORDERS, "order_id", ITEMS),
    "orders_without_payments": ReferentialCheck(ORDERS, "order_id", PAYMENTS),
    "orders_without_shipments": ReferentialCheck(ORDERS, "order_id", SHIPMENTS),
    "orders_without_promotions": ReferentialCheck(ORDERS, "order_id", PROMOTIONS),
    "customers_without_orders": ReferentialCheck(CUSTOMERS, "customer_id", ORDERS),
}
DUPLICATE_KEY_CHECK = "customers_repeated_key"


def audit_store(store: Store, output_path: str) -> DataFrame:
    """Publish the key of every row that fails a check as `findings`, and return each check's counts."""
    table_dfs = {table: store.read(table) for table in (*ROW_KEYS, PRODUCTS)}
    with ScratchSpace(store.spark) as scratch:
        violations = scratch.save(_find_referential_violations(table_dfs))
        affected = {
            name: _find_affected_rows(
                table_dfs[check.table], check, violations.filter(name)
            )
            for name, check in REFERENTIAL_CHECKS.items()
        }
        findings = union_with_label(
            "check_name",
            affected
            | {
                DUPLICATE_KEY_CHECK: _find_customers_with_duplicate_keys(
                    table_dfs[CUSTOMERS]
                )
            },
        )
        publication = publish(
            store.spark,
            output_path,
            {"findings": findings},
            notes={"store_version": store.version},
        )

    checked_tables = {
        name: check.table for name, check in REFERENTIAL_CHECKS.items()
    } | {DUPLICATE_KEY_CHECK: CUSTOMERS}

    def count_checked_rows(table: Table) -> DataFrame:
        check_names = F.explode(
            F.lit(
                [
                    name
                    for name, checked_table in checked_tables.items()
                    if checked_table == table
                ]
            )
        )
        return (
            table_dfs[table]
            .groupBy()
            .count()
            .select(
                check_names.alias("check_name"), F.col("count").alias("checked_rows")
            )
        )

    finding_counts = (
        publication.read("findings")
        .groupBy("check_name")
        .agg(F.count("*").alias("findings"))
    )
    return (
        reduce(DataFrame.union, map(count_checked_rows, ROW_KEYS))
        .join(finding_counts, "check_name", "left")
        .fillna({"findings": 0})
    )


def _find_referential_violations(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each key `value` that fails any of the `REFERENTIAL_CHECKS`, with a boolean column per check.

    A single aggregation builds a bitmask of the tables containing each key, which avoids one join per check.
    """
    table_bits = {table: 1 << position for position, table in enumerate(table_dfs)}
    key_columns = dict.fromkeys(
        (table, check.column)
        for check in REFERENTIAL_CHECKS.values()
        for table in (check.table, check.other)
    )
    key_dfs = (
        table_dfs[table].select(F.lit(column), column, F.lit(table_bits[table]))
        for table, column in key_columns
    )

    def is_violated(check: ReferentialCheck) -> Column:
        presence_mask = F.col("holders").bitwiseAND(
            table_bits[check.table] | table_bits[check.other]
        )
        return (F.col("column") == check.column) & (
            presence_mask == table_bits[check.table]
        )

    return (
        reduce(DataFrame.union, key_dfs)
        .toDF("column", "value", "holder")
        .dropna()
        .groupBy("column", "value")
        .agg(F.bit_or("holder").alias("holders"))
        .select(
            "value",
            *(
                is_violated(check).alias(name)
                for name, check in REFERENTIAL_CHECKS.items()
            ),
        )
        .filter(F.greatest(*REFERENTIAL_CHECKS))
    )


def _find_affected_rows(
    df: DataFrame, check: ReferentialCheck, violations: DataFrame
) -> DataFrame:
    """Return the `row_key` of each row that fails `check`. With no violations, Spark skips the join and its scan."""
    row_key = ROW_KEYS[check.table]
    affected = violations.select(F.col("value").alias(check.column))
    if row_key != check.column:
        affected = df.join(affected, check.column, "left_semi")
    return affected.select(F.col(row_key).cast("string").alias("row_key"))


def find_amount_mismatches(
    orders: DataFrame, items: DataFrame, shipments: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders whose header amounts differ from the sums of their line items, shipments or payments.

    The three child tables are unioned and summed in a single aggregation to avoid join fan-out.
    """
    comparisons = {
        "items_gap": ("items_value", "lines_value"),
        "shipping_gap": ("shipping_value", "freight_value"),
        "payment_gap": ("total_value", "paid_value"),
    }
    amount_dfs = [
        items.select(
            "order_id", (F.col("price") * F.col("quantity")).alias("lines_value")
        ),
        shipments.select("order_id", F.col("shipping_value").alias("freight_value")),
        payments.select("order_id", F.col("payment_value").alias("paid_value")),
    ]
    child_amounts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        amount_dfs,
    )
    child_totals = child_amounts.groupBy("order_id").agg(
        *sum_columns(*(sum_col for _, sum_col in comparisons.values()))
    )
    differences = orders.join(child_totals, "order_id", "left").select(
        "order_id",
        *(or_zero(sum_col).alias(sum_col) for _, sum_col in comparisons.values()),
        *(
            (or_zero(header_col) - or_zero(sum_col)).alias(diff_col)
            for diff_col, (header_col, sum_col) in comparisons.items()
        ),
    )
    return differences.filter(
        F.greatest(*(F.col(diff_col) != 0 for diff_col in comparisons))
    )


def summarize_coupon_coverage(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Count orders and promotions with a coupon, grouped by the UTC month of the order's `updated_at`.

    Files written before the coupon columns were added appear as months with no coupons and need a refresh.
    """
    promotion_counts = promotions.groupBy("order_id").agg(
        F.count("*").alias("promotions"),
        F.count("coupon_code").alias("promotions_with_code"),
    )
    return (
        orders.join(promotion_counts, "order_id", "left")
        .groupBy(
            F.trunc(F.col("updated_at").cast("date"), "month").alias("updated_month")
        )
        .agg(
            F.count("*").alias("orders"),
            F.count("coupon").alias("orders_with_coupon"),
            *sum_columns("promotions", "promotions_with_code"),
        )
    )


def _find_customers_with_duplicate_keys(customers: DataFrame) -> DataFrame:
    keys = customers.unpivot(
        "customer_id", ["email", "profile_id"], "kind", "key"
    ).dropna()
    duplicate_keys = keys.groupBy("kind", "key").count().filter(F.col("count") > 1)
    return (
        salted_join(keys, duplicate_keys, ["kind", "key"], "customer_id", "inner")
        .select("customer_id")
        .distinct()
    )
