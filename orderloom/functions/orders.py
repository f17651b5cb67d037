"""Constants and predicates for order statuses, sales channels and traffic sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, as_column

# Upstream order status values, in lifecycle order.
OPEN_STATUSES = (
    "payment-pending",
    "payment-approved",
    "ready-for-handling",
    "handling",
)
COMPLETED_STATUSES = ("invoiced", "delivered")
DELIVERED = "delivered"
CANCELED = "canceled"

# Labels that the shop's dashboards use for a missing campaign tag and for traffic without a source.
NO_TAG = "(none)"
DIRECT_TRAFFIC = "Direto"


def is_completed(status: ColumnOrName) -> Column:
    """Return whether the order was invoiced or delivered. Never null."""
    return F.coalesce(as_column(status).isin(*COMPLETED_STATUSES), F.lit(False))


def is_delivered(status: ColumnOrName) -> Column:
    """Return whether the order was delivered. Never null."""
    return as_column(status).eqNullSafe(DELIVERED)


def is_canceled(status: ColumnOrName) -> Column:
    """Return whether the order was canceled. Never null."""
    return as_column(status).eqNullSafe(CANCELED)


def is_off_channel(sales_channel: ColumnOrName, channel: str) -> Column:
    """Return whether the order's sales channel is null or differs from `channel`."""
    return ~as_column(sales_channel).eqNullSafe(channel)


def is_direct_traffic(utm_source: ColumnOrName) -> Column:
    """Return whether the order's traffic source is null, empty or `NO_TAG`."""
    utm_source = as_column(utm_source)
    return utm_source.isNull() | utm_source.isin("", NO_TAG)


def is_from_source(utm_source: ColumnOrName, requested_source: str) -> Column:
    """Return whether the order came from `requested_source`, which may be `DIRECT_TRAFFIC`."""
    if requested_source == DIRECT_TRAFFIC:
        return is_direct_traffic(utm_source)
    return as_column(utm_source) == requested_source
