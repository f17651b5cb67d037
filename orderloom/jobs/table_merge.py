"""Merge a batch of documents into a single table, for consumers that store only that table as plain files.

The merge rules are the same as for a full load. The whole table is published to its own directory, with a
column that distinguishes the batch's rows from the rest. Pass it back as `stored_df` to merge the next batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.ingest import buyers, changes, normalize
from orderloom.ingest.documents import get_documents_to_apply
from orderloom.operators.merge import matching, replace_by_key
from orderloom.sources import tables
from orderloom.sources.published import publish
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.tables import Table

# Maps each child table to its row builder and the document fields that the builder requires.
_CHILD_ROW_BUILDERS = {
    tables.ITEMS: (normalize.item_rows, ["items"]),
    tables.PAYMENTS: (normalize.payment_rows, ["paymentData"]),
    tables.SHIPMENTS: (normalize.shipment_rows, ["shippingData", "status", "body"]),
    tables.PROMOTIONS: (
        normalize.promotion_rows,
        ["ratesAndBenefitsData", "marketingData", "body"],
    ),
}


@dataclass(frozen=True)
class TableMerge:
    """Merges a batch of `documents` and publishes to `output_path`, using the stored `orders` to skip stale documents."""

    documents: DataFrame
    orders: DataFrame
    now: datetime
    output_path: str

    def merge_orders(self, customers_df: DataFrame) -> DataFrame:
        """Upsert orders and return the table with an `action` per row: 'kept', 'updated' or 'inserted'."""
        spark = self.orders.sparkSession
        with ScratchSpace(spark) as scratch:
            documents_df = scratch.save(
                self._applied(
                    [
                        "marketingData",
                        "clientProfileData",
                        "shippingData",
                        "paymentData",
                    ]
                )
            )
            # Profiles determine a buyer's email but not their identity, so they are not needed to link orders to customers.
            buyers_df = normalize.buyer_rows(documents_df)
            empty_profiles_df = tables.PROFILES.empty(spark)
            accounts_df = buyers.resolve_buyer_accounts(
                buyers_df, partial(matching, customers_df), empty_profiles_df
            )
            upserts_df = changes.build_order_upserts(
                documents_df, accounts_df, self.now
            )
            return self._publish(
                tables.ORDERS,
                _merge_changes(
                    tables.ORDERS, self.orders, upserts_df, keys=documents_df
                ),
            )

    def merge_customers(
        self, stored_df: DataFrame, profiles_df: DataFrame
    ) -> DataFrame:
        """Upsert customers and return the table with an `action` per row. Also publishes the `contested_emails` table."""
        find_customers = partial(matching, stored_df)
        with ScratchSpace(stored_df.sparkSession) as scratch:
            buyers_df = scratch.save(
                normalize.buyer_rows(self._applied(["clientProfileData"]))
            )
            accounts_df = buyers.resolve_buyer_accounts(
                buyers_df, find_customers, profiles_df
            )
            customer_details_df = scratch.save(accounts_df.filter("describes_customer"))
            conflicts_df = buyers.find_email_conflicts(
                customer_details_df, find_customers
            )
            upserts_df = scratch.save(
                changes.build_customer_upserts(
                    customer_details_df, conflicts_df, find_customers, self.now
                )
            )
            merged_df = _merge_changes(
                tables.CUSTOMERS, stored_df, upserts_df, keys=upserts_df
            )
            return self._publish(
                tables.CUSTOMERS, merged_df, contested_emails=conflicts_df
            )

    def merge_products(self, stored_df: DataFrame) -> DataFrame:
        """Upsert products and return the table with an `action` per row."""
        return self._merge_catalogue(
            tables.PRODUCTS, stored_df, changes.product_changes
        )

    def merge_skus(self, stored_df: DataFrame) -> DataFrame:
        """Upsert SKUs and return the table with an `action` per row."""
        return self._merge_catalogue(tables.SKUS, stored_df, changes.sku_changes)

    def replace_children(self, child_table: Table, stored_df: DataFrame) -> DataFrame:
        """Replace the applied orders' line items, payments, shipments or promotions, flagging the new rows as `reloaded`."""
        build_rows, fields = _CHILD_ROW_BUILDERS[child_table]
        with ScratchSpace(stored_df.sparkSession) as scratch:
            documents_df = scratch.save(
                self._applied(fields).select("order_id", "creation_date", *fields)
            )
            existing_df = stored_df.withColumn("reloaded", F.lit(False))
            reloaded_df = build_rows(documents_df).withColumn("reloaded", F.lit(True))
            return self._publish(
                child_table,
                replace_by_key(
                    existing_df, reloaded_df, documents_df.select("order_id")
                ),
            )

    def _merge_catalogue(
        self,
        table: Table,
        stored_df: DataFrame,
        build_upserts: Callable[..., DataFrame],
    ) -> DataFrame:
        with ScratchSpace(stored_df.sparkSession) as scratch:
            upserts_df = scratch.save(
                build_upserts(self._applied(["items"]), stored_df, self.now)
            )
            return self._publish(
                table, _merge_changes(table, stored_df, upserts_df, keys=upserts_df)
            )

    def _applied(self, fields: Sequence[str]) -> DataFrame:
        return get_documents_to_apply(self.documents, self.orders, fields)

    def _publish(
        self, table: Table, df: DataFrame, **extra_tables: DataFrame
    ) -> DataFrame:
        return publish(
            df.sparkSession, self.output_path, {table.name: df, **extra_tables}
        ).read(table.name)


def _merge_changes(
    table: Table, stored_df: DataFrame, upserts_df: DataFrame, keys: DataFrame
) -> DataFrame:
    existing_df = stored_df.withColumn("action", F.lit("kept"))
    return replace_by_key(
        existing_df,
        upserts_df.select(*table.schema.names, "action"),
        keys.select(*table.key),
    )
