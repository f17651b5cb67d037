"""Streaming daily revenue totals, adjusted incrementally when an order changes or is cancelled."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.defaults import MAIN_CHANNEL, SHOP_TIMEZONE
from orderloom.functions.money import widen_amount
from orderloom.functions.orders import is_canceled
from orderloom.functions.times import local_date
from orderloom.ingest.documents import (
    VERSION_COLUMNS,
    filter_newer_versions,
    parse_documents,
)
from orderloom.ingest.normalize import line_total_columns
from orderloom.reports.measures import sum_columns
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import Store
from orderloom.sources.tables import DOCUMENTS, Table
from orderloom.streaming.runner import TriggerConfig, read_landing_stream, start_stream

# An order whose revenue overflows 64 bits contributes no revenue and is counted as `overflowed`.
DAILY_REVENUE = Table(
    "daily_revenue",
    ("local_date",),
    "local_date date, orders long, units long, line_revenue decimal(38,0), overflowed long",
)

# The contribution of each order's latest version to the daily totals. The date is null for excluded orders.
CONTRIBUTIONS = Table(
    "revenue_contributions",
    ("order_id",),
    f"order_id string, last_change timestamp_ntz, document_id long, {DAILY_REVENUE.ddl}",
)

_MEASURES = ("orders", "units", "line_revenue", "overflowed")


def stream_daily_revenue(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
    channel: str = MAIN_CHANNEL,
    zone: str = SHOP_TIMEZONE,
) -> StreamingQuery:
    """Maintain `DAILY_REVENUE` as daily totals over the latest version of each non-cancelled order.

    A newer version retracts the previous version's contribution and adds its own, so each batch updates the
    totals without re-aggregating all orders.
    """
    is_included = (F.col("salesChannel") == channel) & ~is_canceled("status")
    contributions = parse_documents(
        read_landing_stream(spark, DOCUMENTS, landing_path, pace), ["items"]
    ).select(
        "verdict",
        "order_id",
        *VERSION_COLUMNS,
        F.when(is_included, local_date("creation_date", zone)).alias("local_date"),
        F.lit(1).cast("long").alias("orders"),
        *line_total_columns(),
    )
    revenue_columns = {
        "line_revenue": widen_amount("line_revenue"),
        "overflowed": F.isnull("line_revenue").cast("long"),
    }
    contributions = contributions.withColumns(revenue_columns)
    return start_stream(
        contributions,
        _update_daily_revenue,
        store_path,
        checkpoint,
        pace,
        [CONTRIBUTIONS],
    )


def _update_daily_revenue(store: Store, batch: DataFrame) -> Store:
    def build_delta(contribution: Column, sign: int) -> Column:
        amounts = ((contribution[name] * sign).alias(name) for name in _MEASURES)
        return F.struct(contribution["local_date"].alias("local_date"), *amounts)

    current = F.struct(*CONTRIBUTIONS.schema.names)
    previous = F.col("earlier")
    with ScratchSpace(store.spark) as scratch:
        updates = filter_newer_versions(
            scratch.save(batch), partial(store.read, CONTRIBUTIONS)
        )
        daily_totals = (
            updates.select(
                F.inline(F.array(build_delta(current, 1), build_delta(previous, -1)))
            )
            .unionByName(store.read(DAILY_REVENUE))
            .dropna(subset="local_date")
            .groupBy("local_date")
            .agg(*sum_columns(*_MEASURES))
            .filter(F.col("orders") > 0)
        )
        return store.commit(
            upsert={CONTRIBUTIONS: updates}, rewrite={DAILY_REVENUE: daily_totals}
        )
