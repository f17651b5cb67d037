"""Publish a consistent snapshot of all dashboard reports."""

from orderloom.operators.scope import Scope
from orderloom.reports.catalogue import DASHBOARD
from orderloom.reports.lifecycle import months_in_scope
from orderloom.sources.published import Publication, publish
from orderloom.sources.store import Store
from orderloom.sources.tables import ORDERS

MONTH_SPINE_REPORT = "months"


def publish_dashboard(store: Store, scope: Scope, output_path: str) -> Publication:
    """Publish all dashboard reports together with their month spine.

    All reports read the same store version, so they stay consistent during concurrent loads.
    The manifest records that version and the scope.
    """
    results = {name: report.run(store, scope) for name, report in DASHBOARD.items()}
    results[MONTH_SPINE_REPORT] = months_in_scope(store.read(ORDERS), scope)
    metadata = {
        "store_version": store.version,
        "start": scope.first_date().isoformat(),
        "end": scope.last_date().isoformat(),
        "statuses": list(scope.statuses),
        "channel": scope.channel,
        "zone": scope.zone,
    }
    return publish(store.spark, output_path, results, notes=metadata)
