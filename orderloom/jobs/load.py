"""Load order documents into the nine store tables. Shared by all ingest jobs and the ingest stream.

Each document is validated once, by the first job that sees it, and a small validation record is stored under its
stable id. These records are used to rank versions and compare them with existing orders. Only the selected documents
are then reread and materialized with typed columns, so that each table is built from just the fields it needs.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.ingest import buyers, changes, normalize
from orderloom.ingest.backlog import MISSING_DOCUMENT
from orderloom.ingest.documents import (
    INSERTED,
    SECTIONS,
    STALE,
    UPDATED,
    VALID,
    compare_with_store,
    get_latest_documents,
    extract_order_id,
    parse_documents,
)
from orderloom.jobs.outcomes import JobResult, finish_job
from orderloom.operators.bloom import apply_bloom_filter
from orderloom.operators.merge import anti_join, matching, build_range_filter
from orderloom.operators.skew import (
    disable_broadcast_if_large,
    fits_broadcast_in_memory,
    repartition_for_parsing,
)
from orderloom.session import run_concurrently
from orderloom.sources import tables
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import PendingVersion, Store, TableRows

log = logging.getLogger(__name__)

SUPERSEDED = "superseded"
EMAIL_CONFLICT = "email_conflict"


@dataclass(frozen=True)
class ValidationResult:
    """A batch's validation `verdicts`, plus the verdict and quarantine rows (`findings`) not stored as of `version`."""

    verdicts: DataFrame
    findings: TableRows
    version: int

    @classmethod
    def of(cls, store: Store, documents: DataFrame, scratch: ScratchSpace) -> Self:
        """Fully validate the documents that have no stored verdict. Other documents are not parsed."""
        stored_verdicts = store.read(tables.VERDICTS)
        new_documents = documents
        if tables.VERDICTS.name in store.layout:
            ids = scratch.save(documents.select("document_id"))
            stored_verdicts = scratch.save(
                matching(
                    stored_verdicts.filter(build_range_filter(ids, "document_id")),
                    disable_broadcast_if_large(ids),
                )
            )
            in_new_id_range = build_range_filter(
                anti_join(
                    ids,
                    disable_broadcast_if_large(stored_verdicts.select("document_id")),
                ),
                "document_id",
            )
            stored_ids_in_range = scratch.save(
                stored_verdicts.filter(in_new_id_range).select("document_id")
            )
            new_documents = anti_join(
                documents.filter(in_new_id_range),
                disable_broadcast_if_large(stored_ids_in_range),
            )
        is_rejected = F.col("verdict") != VALID
        output_columns = [
            *stored_verdicts.columns,
            "landed_at",
            F.when(is_rejected, F.col("body")).alias("body"),
        ]
        new_verdicts = scratch.save(
            parse_documents(new_documents, sections=()).select(*output_columns)
        )
        rejected_documents = new_verdicts.filter(is_rejected).withColumn(
            "order_id", extract_order_id(F.col("body"))
        )
        validation_rows = {
            tables.VERDICTS: new_verdicts,
            tables.QUARANTINE: rejected_documents,
        }
        return cls(
            stored_verdicts.unionByName(new_verdicts.select(*stored_verdicts.columns)),
            validation_rows,
            store.version,
        )


@dataclass(frozen=True)
class DocumentBatch:
    """A batch of landed documents and their validation results, from which any subset of orders can be loaded."""

    documents: DataFrame
    screening: ValidationResult
    profiles: DataFrame
    scratch: ScratchSpace
    refuse_email_conflicts: bool

    @classmethod
    def screen(
        cls,
        store: Store,
        documents: DataFrame,
        profiles: DataFrame,
        scratch: ScratchSpace,
        refuse_email_conflicts: bool,
    ) -> Self:
        """Create a batch and validate its new documents, without writing to the store."""
        return cls(
            documents,
            ValidationResult.of(store, documents, scratch),
            profiles,
            scratch,
            refuse_email_conflicts,
        )

    def decide(
        self, store: Store, only: DataFrame | None = None, refresh: bool = False
    ) -> DataFrame:
        """Return the `document_id` and load `outcome` per `order_id` with a document, restricted to `only` if given.

        An order already loaded from the same document is up to date, so `applies` is true for it only in a
        `refresh`, which excludes new orders. Orders rejected for an email conflict include the conflicting email.
        """
        verdicts = self.screening.verdicts
        outcome = F.col("outcome")
        order_ids = (
            verdicts.select("order_id").distinct()
            if only is None
            else only.select("order_id")
        )
        latest_documents = get_latest_documents(
            verdicts
            if only is None
            else matching(verdicts, disable_broadcast_if_large(order_ids))
        )
        comparison = compare_with_store(
            latest_documents, store.read(tables.ORDERS, only=order_ids)
        )
        should_apply = outcome != STALE
        if refresh:
            comparison = comparison.filter(outcome != INSERTED)
        else:
            should_apply &= ~F.col("document_id").eqNullSafe(
                F.col("stored.source_document_id")
            )
        output_columns = [
            "order_id",
            "document_id",
            "creation_date",
            "outcome",
            "stored",
            should_apply.alias("applies"),
        ]
        decisions = self.scratch.save(comparison.select(*output_columns))
        if not self.refuse_email_conflicts:
            return decisions
        has_conflict = F.isnotnull("holder_id")
        outcome = F.when(has_conflict, EMAIL_CONFLICT).otherwise(outcome)
        updated_columns = {
            "outcome": outcome,
            "applies": ~has_conflict & F.col("applies"),
        }
        conflicts = disable_broadcast_if_large(self._email_conflicts(store, decisions))
        return self.scratch.save(
            decisions.join(conflicts, "order_id", "left").withColumns(updated_columns)
        )

    def applied(
        self, decisions: DataFrame, sections: Collection[str] = SECTIONS
    ) -> DataFrame:
        """Parse the documents that `decisions` selects for loading, pruning the archive scan by id range.

        If the selection is too large to broadcast, a Bloom filter drops nearly all other bodies before the shuffle.
        """
        selected = decisions.filter("applies").select(
            "document_id", "outcome", "stored"
        )
        candidates = self.documents.filter(build_range_filter(selected, "document_id"))
        if not fits_broadcast_in_memory(selected):
            candidates = apply_bloom_filter(candidates, selected, "document_id")
        bodies = repartition_for_parsing(candidates, "document_id")
        return parse_documents(
            bodies.join(disable_broadcast_if_large(selected), "document_id"), sections
        )

    def commit(
        self, store: Store, decisions: DataFrame, now: datetime, rewrite: TableRows
    ) -> Store:
        """Apply `decisions` and overwrite the job's own tables in a single new store version.

        A job's first commit also records the new verdicts and quarantines the newly rejected bodies.
        """
        parsed_documents = self.scratch.save(
            normalize.with_raw_lists(self.applied(decisions))
        )
        validation_rows = (
            self.screening.findings if store.version == self.screening.version else {}
        )
        pending_version = PendingVersion(store)
        run_concurrently(
            store.spark,
            [
                lambda: pending_version.write(
                    upsert=self._buyer_tables(store, parsed_documents, decisions, now)
                ),
                lambda: pending_version.write(
                    upsert=_build_dimension_tables(store, parsed_documents, now)
                ),
                lambda: pending_version.write(
                    append=_build_child_tables(parsed_documents)
                ),
                lambda: pending_version.write(append=validation_rows, rewrite=rewrite),
            ],
        )
        return pending_version.publish()

    def _email_conflicts(self, store: Store, decisions: DataFrame) -> DataFrame:
        """Return the orders in `decisions` whose buyer's unmasked email belongs to another customer."""
        read_customers = partial(store.read, tables.CUSTOMERS)
        buyer_rows = self.scratch.save(
            normalize.buyer_rows(self.applied(decisions, ["clientProfileData"]))
        )
        accounts = buyers.resolve_buyer_accounts(
            buyer_rows, read_customers, self.profiles
        )
        email_claims = self.scratch.save(
            buyers.build_email_claims(buyer_rows, accounts)
        )
        return buyers.find_email_conflicts(email_claims, read_customers)

    def _buyer_tables(
        self, store: Store, documents: DataFrame, decisions: DataFrame, now: datetime
    ) -> TableRows:
        """Build upserts for the tables that depend on buyer identity resolution."""
        read_customers = partial(store.read, tables.CUSTOMERS)
        buyer_rows = normalize.buyer_rows(documents)
        accounts = self.scratch.save(
            buyers.resolve_buyer_accounts(buyer_rows, read_customers, self.profiles)
        )
        customer_updates = accounts.filter("describes_customer")
        conflicts = buyers.find_email_conflicts(customer_updates, read_customers)
        rejected_orders = decisions.filter(F.col("outcome") == EMAIL_CONFLICT)
        return {
            tables.CUSTOMERS: changes.build_customer_upserts(
                customer_updates, conflicts, read_customers, now
            ),
            tables.CONTESTED_EMAILS: (
                rejected_orders if self.refuse_email_conflicts else conflicts
            ),
            tables.ORDERS: changes.build_order_upserts(documents, accounts, now),
        }


def _build_dimension_tables(
    store: Store, documents: DataFrame, now: datetime
) -> TableRows:
    return {
        tables.PRODUCTS: changes.product_changes(
            documents, store.read(tables.PRODUCTS), now
        ),
        tables.SKUS: changes.sku_changes(documents, store.read(tables.SKUS), now),
        tables.ADDRESSES: changes.build_address_upserts(documents, now),
    }


def _build_child_tables(documents: DataFrame) -> TableRows:
    return {
        tables.ITEMS: normalize.item_rows(documents),
        tables.PAYMENTS: normalize.payment_rows(documents),
        tables.SHIPMENTS: normalize.shipment_rows(documents),
        tables.PROMOTIONS: normalize.promotion_rows(documents),
    }


def with_order_outcomes(orders: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add each requested order's `outcome` from `decisions`, defaulting to `MISSING_DOCUMENT`."""
    joined = orders.join(decisions.select("order_id", "outcome"), "order_id", "left")
    return joined.fillna({"outcome": MISSING_DOCUMENT})


def load_documents(
    spark: SparkSession,
    store_path: str,
    documents: DataFrame,
    profiles: DataFrame,
    now: datetime,
    *,
    refuse_email_conflicts: bool = False,
) -> JobResult:
    """Load all documents into a new or existing store and record an outcome for each.

    An invalid document's outcome is its rejection reason. A valid one is 'superseded' (the batch has a newer
    version), 'stale' (the store has a newer version), 'updated' or 'inserted'.

    By default, a buyer whose email belongs to another customer keeps their previous email and the order is loaded.
    With `refuse_email_conflicts`, the entire order is rejected with the outcome 'email_conflict'. Either way,
    the conflict is recorded in `contested_emails`. When two buyers claim the same new email, which one gets it
    can depend on how the documents are batched.
    """
    return load_into(
        Store.open(spark, store_path), documents, profiles, now, refuse_email_conflicts
    )


def load_into(
    store: Store,
    documents: DataFrame,
    profiles: DataFrame,
    now: datetime,
    refuse_email_conflicts: bool = False,
) -> JobResult:
    """Load documents into an already open store. See `load_documents`."""
    with ScratchSpace(store.spark) as scratch:
        batch = DocumentBatch.screen(
            store, documents, profiles, scratch, refuse_email_conflicts
        )
        decisions = batch.decide(store)
        rejection_reason = F.nullif("verdict", F.lit(VALID))
        load_outcomes = disable_broadcast_if_large(
            decisions.select("document_id", "outcome")
        )
        outcomes = batch.screening.verdicts.join(load_outcomes, "document_id", "left")
        outcomes = outcomes.withColumn(
            "outcome", F.coalesce(rejection_reason, "outcome", F.lit(SUPERSEDED))
        )
        store = batch.commit(
            store, decisions, now, {tables.DOCUMENT_OUTCOMES: outcomes}
        )
    return finish_job("load", store, store.read(tables.DOCUMENT_OUTCOMES))


def refresh_orders(
    spark: SparkSession,
    store_path: str,
    documents: DataFrame,
    profiles: DataFrame,
    now: datetime,
    *,
    refuse_email_conflicts: bool = False,
) -> JobResult:
    """Reload every existing order from its latest document, without inserting new orders.

    Use this to backfill columns added later, such as the coupon, on old orders. An order with no valid
    document, or one rejected for an email conflict, counts as an error and is left unchanged.
    """
    store = Store.open(spark, store_path)
    with ScratchSpace(spark) as scratch:
        batch = DocumentBatch.screen(
            store, documents, profiles, scratch, refuse_email_conflicts
        )
        decisions = batch.decide(store, refresh=True)
        outcomes = with_order_outcomes(store.read(tables.ORDERS), decisions)
        store = batch.commit(store, decisions, now, {tables.ORDER_OUTCOMES: outcomes})
    result = finish_job("refresh", store, store.read(tables.ORDER_OUTCOMES))
    log.info(
        "refresh: %d processed, %d errors, success rate %s%%",
        result.count(UPDATED, STALE),
        result.count(MISSING_DOCUMENT, EMAIL_CONFLICT),
        result.share(UPDATED, STALE),
    )
    return result
