"""Run a job, report, model or stream against an order store."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.audits import freshness, integrity
from orderloom.audits.documents import summarize_schema_drift, build_status_history
from orderloom.defaults import LOOKBACK_DAYS, MAIN_CHANNEL, MASK_SUFFIX, SHOP_TIMEZONE
from orderloom.functions.times import instant_literal
from orderloom.ingest.listings import (
    IngestMode,
    sort_for_refresh,
    parse_order_headers,
    select_orders,
)
from orderloom.jobs import backfill, direct, emails, load, maintenance, queued
from orderloom.models import (
    cancellation,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from orderloom.operators.ranking import ALL
from orderloom.operators.scope import Scope
from orderloom.reports.catalogue import REPORTS
from orderloom.reports.dashboard import publish_dashboard
from orderloom.reports.identity import publish_identity_clusters
from orderloom.reports.visits import visit_conversion
from orderloom.session import build_session
from orderloom.sources import landing
from orderloom.sources.published import FORMAT_OPTIONS, Publication, publish_table
from orderloom.sources.store import Store
from orderloom.sources.tables import (
    BACKLOG,
    CUSTOMERS,
    DOCUMENTS,
    EVENTS,
    ITEMS,
    LIST_PAGES,
    ORDERS,
    PAYMENTS,
    PROFILES,
    PROMOTIONS,
    SHIPMENTS,
)
from orderloom.streaming import ingest, landing_health, revenue, stalled
from orderloom.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)

MAX_PRINTED_ROWS = 10_000

OPTIONS = {
    "--store": {"required": True, "help": "the store's folder"},
    "--landing": {
        "required": True,
        "help": "the folder of landed documents, list pages and profiles",
    },
    "--landed-since": {
        "type": datetime.fromisoformat,
        "help": "ignore the documents that landed earlier",
    },
    "--profiles": {
        "help": "a snapshot of the profiles as JSON lines, to use instead of the landed ones"
    },
    "--tables": {"required": True, "help": "a folder of plain Parquet tables"},
    "--documents": {"help": "order details as JSON lines"},
    "--pages": {"help": "list pages as JSON lines"},
    "--output": {"required": True, "help": "the folder to publish to"},
    "--checkpoint": {"required": True, "help": "the stream's checkpoint folder"},
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--days": {"type": int, "default": LOOKBACK_DAYS, "help": "how far to look back"},
    "--rescan": {
        "action": "store_true",
        "help": "fill the gaps since the oldest stored order",
    },
    "--backfill": {
        "action": "store_true",
        "help": "add the days before the oldest stored order",
    },
    "--refresh": {"action": "store_true", "help": "list every stored order instead"},
    "--backlog": {
        "action": "store_true",
        "help": "list the due orders of the backlog instead",
    },
    "--from": {
        "dest": "first",
        "type": datetime.fromisoformat,
        "help": "the first day listed, in UTC",
    },
    "--to": {
        "dest": "last",
        "type": datetime.fromisoformat,
        "help": "the last day listed, in UTC",
    },
    "--no-purge": {
        "dest": "purge",
        "action": "store_false",
        "help": "keep the orders of other channels",
    },
    "--include-failed": {"action": "store_true", "help": "retry failed rows too"},
    "--refuse-email-conflicts": {
        "action": "store_true",
        "help": "leave out orders with another customer's email",
    },
    "--limit": {"type": int, "help": "take only this many"},
    "--all": {
        "dest": "limit",
        "action": "store_const",
        "const": ALL,
        "help": "lift the report's limit",
    },
    "--suffix": {"default": MASK_SUFFIX, "help": "the ending of masked emails"},
    "--channel": {"default": MAIN_CHANNEL, "help": "the sales channel"},
    "--all-channels": {
        "dest": "channel",
        "action": "store_const",
        "const": None,
        "help": "cover every channel",
    },
    "--zone": {"default": SHOP_TIMEZONE, "help": "the time zone of the dates"},
    "--start": {"help": "the first date; 30 days ago by default"},
    "--end": {"help": "the last date; today by default"},
    "--status": {"help": "comma-separated order statuses; all by default"},
    "--grain": {"help": "day, week, month or year"},
    "--utm-source": {"help": "only orders from this traffic source"},
    "--sort-by": {"help": "revenue or quantity"},
    "--publish-to": {
        "help": "publish the rows to this folder instead of printing them"
    },
    "--format": {
        "choices": list(FORMAT_OPTIONS),
        "default": "parquet",
        "help": "the format to publish in",
    },
    "--cut-off": {
        "required": True,
        "type": date.fromisoformat,
        "help": "learn from the orders before this date",
    },
    "report": {
        "choices": list(REPORTS),
        "metavar": "REPORT",
        "help": f"one of {', '.join(REPORTS)}",
    },
    "check": {
        "choices": [
            "amounts",
            "coupons",
            "backlog",
            "listings",
            "restatement",
            "fields",
            "statuses",
            "pages",
        ]
    },
    "stream": {
        "choices": [
            "orders",
            "backlog",
            "daily-revenue",
            "stalled-orders",
            "landing-quality",
            "listing-lag",
        ]
    },
    "model": {
        "choices": ["repeat-purchases", "cancellations", "suggestions", "forecast"]
    },
}

_LOAD_OPTIONS = ("--store", "--landing", "--profiles", "--refuse-email-conflicts")
_FETCH_OPTIONS = (
    "--days",
    "--rescan",
    "--backfill",
    "--refresh",
    "--backlog",
    "--include-failed",
)
_STREAMING_OPTIONS = ("--store", "--landing", "--checkpoint", "--interval")
_OUTPUT_OPTIONS = ("--publish-to", "--format")
_LISTING_OPTIONS = ("--from", "--to", "--days", "--channel")
_SCOPE_OPTIONS = (
    "--store",
    "--start",
    "--end",
    "--status",
    "--channel",
    "--all-channels",
    "--zone",
)


@dataclass(frozen=True)
class CommandContext:
    """The Spark session and parsed arguments for a CLI invocation, with helpers for input and output."""

    spark: SparkSession
    args: argparse.Namespace

    def store(self) -> Store:
        store = Store.open(self.spark, self.args.store)
        if not store.version:
            raise FileNotFoundError(f"there is no store at {self.args.store}")
        return store

    def scope(self) -> Scope:
        args = self.args
        return Scope.from_request(
            args.start, args.end, args.status, args.channel, args.zone, args.now
        )

    def documents(self, since: datetime | None = None) -> DataFrame:
        documents = DOCUMENTS.read(self.spark, self.args.landing)
        return (
            documents.filter(documents.landed_at >= instant_literal(since))
            if since
            else documents
        )

    def pages(self) -> DataFrame:
        return LIST_PAGES.read(self.spark, self.args.landing)

    def profiles(self) -> DataFrame:
        if not self.args.profiles:
            return PROFILES.read(self.spark, self.args.landing)
        profiles = landing.read_profiles(self.spark, self.args.profiles)
        if malformed_count := profiles.dropna(subset="broken_line").count():
            log.warning(
                "%d lines of %s are broken", malformed_count, self.args.profiles
            )
        return profiles

    def load_arguments(self, since: datetime | None = None) -> dict[str, object]:
        """Return the keyword arguments shared by all jobs that load documents."""
        return {
            "spark": self.spark,
            "store_path": self.args.store,
            "documents": self.documents(since),
            "profiles": self.profiles(),
            "now": self.args.now,
            "refuse_email_conflicts": self.args.refuse_email_conflicts,
        }

    def deliver(self, name: str, df: DataFrame) -> None:
        """Publish the result if `--publish-to` is set; otherwise print it if it fits within `MAX_PRINTED_ROWS`."""
        if self.args.publish_to:
            publish_table(df, self.args.publish_to, name, self.args.format)
        else:
            _print_rows(df)


Command = Callable[[CommandContext], None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given `OPTIONS` keys. Its docstring is the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command("land", "--landing", "--documents", "--pages")
def _land(call: CommandContext) -> None:
    """Append saved API responses to the landing tables, skipping those already landed."""
    if call.args.documents:
        landing.land_documents(call.spark, call.args.documents, call.args.landing)
    if call.args.pages:
        landing.land_pages(call.spark, call.args.pages, call.args.landing)


@command("adopt", "--store", "--tables")
def _import_tables(call: CommandContext) -> None:
    """Initialize a store from existing Parquet tables."""
    Store.adopt(call.spark, call.args.store, call.args.tables)


@command("load", *_LOAD_OPTIONS, "--landed-since")
def _load(call: CommandContext) -> None:
    """Load every landed document."""
    load.load_documents(**call.load_arguments(call.args.landed_since))


@command("refresh", *_LOAD_OPTIONS)
def _refresh(call: CommandContext) -> None:
    """Reload every stored order from its latest document."""
    load.refresh_orders(**call.load_arguments())


@command("ingest", *_LOAD_OPTIONS, "--days", "--rescan", "--backfill")
def _ingest(call: CommandContext) -> None:
    """Load listed orders within the lookback window, or fill gaps in the history."""
    mode = IngestMode.from_switches(call.args.rescan, call.args.backfill)
    direct.ingest_orders(
        **call.load_arguments(), pages=call.pages(), mode=mode, days=call.args.days
    )


@command("fetch-list", "--store", "--landing", "--output", "--format", *_FETCH_OPTIONS)
def _publish_fetch_list(call: CommandContext) -> None:
    """Publish the order IDs that the document fetcher must retrieve for an ingest, refresh or drain."""
    args = call.args
    if args.backlog:
        queued.publish_fetch_list(
            call.spark, args.store, args.output, args.include_failed, args.format
        )
        return
    orders = Store.open(call.spark, args.store).read(ORDERS)
    if args.refresh:
        orders_to_fetch = sort_for_refresh(orders)
    else:
        mode = IngestMode.from_switches(args.rescan, args.backfill)
        orders_to_fetch = select_orders(
            parse_order_headers(call.pages()), orders, mode, args.days, args.now
        ).listed.filter("is_wanted")
    publish_table(
        orders_to_fetch.select("order_id"), args.output, "fetch_list", args.format
    )


@command("backfill-history", *_LOAD_OPTIONS, "--days")
def _backfill_history(call: CommandContext) -> None:
    """Backfill until the listings contain no older orders."""
    backfill.backfill_history(
        **call.load_arguments(), pages=call.pages(), days=call.args.days
    )


@command("queue", "--store", "--landing", *_LISTING_OPTIONS, "--no-purge")
def _queue(call: CommandContext) -> None:
    """Purge other channels and add listed orders to the backlog."""
    args = call.args
    listing_args = (args.first, args.last, args.days, args.channel)
    queued.queue_orders(
        call.spark, args.store, call.pages(), args.now, *listing_args, purge=args.purge
    )


@command("drain", *_LOAD_OPTIONS, "--include-failed", "--limit")
def _drain(call: CommandContext) -> None:
    """Load pending orders from the backlog."""
    queued.drain_backlog(
        **call.load_arguments(),
        include_failed=call.args.include_failed,
        limit=call.args.limit,
    )


@command("explain-failures", "--store", "--landing", *_OUTPUT_OPTIONS)
def _explain_failures(call: CommandContext) -> None:
    """Report the root cause for each failed order in the backlog."""
    call.deliver(
        "failure_causes",
        queued.explain_failures(call.spark, call.store().folder.path, call.documents()),
    )


@command("resume", *_LOAD_OPTIONS)
def _resume(call: CommandContext) -> None:
    """Resume backlog rows left unfinished by a crashed worker."""
    queued.resume_backlog(**call.load_arguments())


@command("queued-ingest", *_LOAD_OPTIONS, *_LISTING_OPTIONS)
def _queued_ingest(call: CommandContext) -> None:
    """Purge other channels, queue listed orders and drain the backlog."""
    args = call.args
    listing_kwargs = {
        "start": args.first,
        "end": args.last,
        "days": args.days,
        "channel": args.channel,
    }
    queued.run_queued_ingest(
        **call.load_arguments(), pages=call.pages(), **listing_kwargs
    )


@command("purge", "--store", "--channel")
def _purge(call: CommandContext) -> None:
    """Delete orders outside the given sales channel."""
    maintenance.purge_channels(call.spark, call.args.store, call.args.channel)


@command("compact", "--store")
def _compact(call: CommandContext) -> None:
    """Compact changed monthly partitions and tables to speed up reads."""
    maintenance.compact(call.spark, call.args.store)


@command("list-obsolete", "--store")
def _list_obsolete(call: CommandContext) -> None:
    """Print the folders no longer referenced by the latest store version. Nothing is deleted."""
    for path in call.store().obsolete_folders():
        print(path)


@command("locate", "--output")
def _locate(call: CommandContext) -> None:
    """Print the path of each table in an output folder's latest publication."""
    publication = Publication.open(call.spark, call.args.output)
    for name in publication.manifest["tables"]:
        print(publication.location(name))


@command("repair-emails", "--store", "--landing", "--profiles", "--suffix", "--limit")
def _repair_emails(call: CommandContext) -> None:
    """Replace masked emails with the addresses from customer profiles."""
    args = call.args
    emails.repair_emails(
        call.spark, args.store, call.profiles(), args.now, args.suffix, args.limit
    )


@command("export-masked-emails", "--store", "--output", "--suffix")
def _export_masked_emails(call: CommandContext) -> None:
    """Publish the customers with a masked email as JSON."""
    emails.export_masked_emails(
        call.store().read(CUSTOMERS), call.args.output, call.args.now, call.args.suffix
    )


@command("link-accounts", "--store", "--output", "--suffix")
def _link_accounts(call: CommandContext) -> None:
    """Publish clusters of customer accounts that belong to the same person."""
    publish_identity_clusters(
        call.store().read(CUSTOMERS), call.args.output, call.args.suffix
    )


@command("audit", "--store", "--output")
def _audit(call: CommandContext) -> None:
    """Check the store's key uniqueness and referential integrity, and publish the affected rows."""
    _print_rows(integrity.audit_store(call.store(), call.args.output))


@command("check", "check", "--store", "--landing", "--landed-since", *_OUTPUT_OPTIONS)
def _check(call: CommandContext) -> None:
    """Run a data quality check on the store or the landed input."""
    store = call.store()
    since = call.args.landed_since
    orders = store.read(ORDERS)
    checks = {
        "amounts": lambda: integrity.find_amount_mismatches(
            orders, *map(store.read, (ITEMS, SHIPMENTS, PAYMENTS))
        ),
        "coupons": lambda: integrity.summarize_coupon_coverage(
            orders, store.read(PROMOTIONS)
        ),
        "backlog": lambda: freshness.summarize_backlog_health(
            store.read(BACKLOG), orders, call.args.now
        ),
        "listings": lambda: freshness.find_listing_mismatches(
            parse_order_headers(call.pages()), orders
        ),
        "restatement": lambda: freshness.preview_revenue_restatement(
            call.documents(since), orders, Scope()
        ),
        "fields": lambda: summarize_schema_drift(call.documents(since)),
        "statuses": lambda: build_status_history(call.documents(since)),
        "pages": lambda: landing.read_quarantined_pages(call.spark, call.args.landing),
    }
    call.deliver(call.args.check, checks[call.args.check]())


@command(
    "report",
    "report",
    *_SCOPE_OPTIONS,
    "--limit",
    "--all",
    "--grain",
    "--utm-source",
    "--sort-by",
    *_OUTPUT_OPTIONS,
)
def _report(call: CommandContext) -> None:
    """Print a report as JSON lines, or publish it."""
    report, cli_args = REPORTS[call.args.report], vars(call.args)
    options = {
        name: cli_args[name]
        for name in report.options
        if cli_args.get(name) is not None
    }
    call.deliver(call.args.report, report.run(call.store(), call.scope(), **options))


@command("conversion", "--tables", "--zone", *_OUTPUT_OPTIONS)
def _report_conversion(call: CommandContext) -> None:
    """Sessionize the event log and report the daily conversion rate."""
    call.deliver(
        "conversion",
        visit_conversion(EVENTS.read(call.spark, call.args.tables), call.args.zone),
    )


@command("dashboard", *_SCOPE_OPTIONS, "--output")
def _dashboard(call: CommandContext) -> None:
    """Publish all dashboard reports from a single snapshot of the store."""
    publish_dashboard(call.store(), call.scope(), call.args.output)


@command("segment", *_SCOPE_OPTIONS, "--output")
def _segment(call: CommandContext) -> None:
    """Train a segmentation model and publish the customer segments."""
    segments.segment_customers(
        call.store().read(ORDERS), call.scope(), call.args.output
    )


@command(
    "predict",
    "model",
    "--store",
    "--cut-off",
    "--output",
    "--channel",
    "--all-channels",
    "--zone",
)
def _predict(call: CommandContext) -> None:
    """Train a model on all history before the cutoff date and publish its predictions."""
    args, store = call.args, call.store()
    orders = store.read(ORDERS)
    model_args = (
        Scope(channel=args.channel, zone=args.zone),
        args.cut_off,
        args.output,
    )
    match args.model:
        case "repeat-purchases":
            repeat_purchase.predict_repeat_purchases(orders, *model_args)
        case "cancellations":
            cancellation.predict_cancellations(
                orders, store.read(PAYMENTS), *model_args
            )
        case "suggestions":
            recommendations.recommend_products(orders, store.read(ITEMS), *model_args)
        case "forecast":
            _print_rows(
                forecast.forecast_daily_orders(orders, *model_args).read("errors")
            )


@command(
    "stream",
    "stream",
    *_STREAMING_OPTIONS,
    "--channel",
    "--zone",
    "--refuse-email-conflicts",
)
def _stream(call: CommandContext) -> None:
    """Run a streaming query on the data landed since the last checkpoint."""
    spark, args = call.spark, call.args
    documents_path = DOCUMENTS.path(args.landing)
    pages_path = LIST_PAGES.path(args.landing)
    sink_args = (args.store, args.checkpoint, TriggerConfig(args.interval))
    conflict_kwargs = {"refuse_email_conflicts": args.refuse_email_conflicts}
    query_factories = {
        "orders": lambda: ingest.stream_orders(
            spark,
            documents_path,
            PROFILES.path(args.landing),
            *sink_args,
            **conflict_kwargs,
        ),
        "backlog": lambda: ingest.stream_backlog(
            spark, pages_path, *sink_args, channel=args.channel
        ),
        "daily-revenue": lambda: revenue.stream_daily_revenue(
            spark, documents_path, *sink_args, args.channel, args.zone
        ),
        "stalled-orders": lambda: stalled.stream_stalled_orders(
            spark, documents_path, *sink_args
        ),
        "landing-quality": lambda: landing_health.stream_landing_quality(
            spark, documents_path, *sink_args
        ),
        "listing-lag": lambda: landing_health.stream_listing_lag(
            spark, pages_path, documents_path, *sink_args
        ),
    }
    query_factories[args.stream]().awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    parser.add_argument("--master", help="Spark's master, unless spark-submit names it")
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="run as of this time",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    args.command(CommandContext(build_session(args.master), args))


def _print_rows(df: DataFrame) -> None:
    rows = df.take(MAX_PRINTED_ROWS + 1)
    if len(rows) > MAX_PRINTED_ROWS:
        raise SystemExit(
            f"the result has more than {MAX_PRINTED_ROWS} rows; name a folder with --publish-to"
        )
    for row in rows:
        print(json.dumps(row.asDict(), default=str, ensure_ascii=False))
