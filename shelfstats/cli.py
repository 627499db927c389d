"""Command-line interface with one subcommand per job. Run ``python -m shelfstats --help`` to list them."""

import argparse
import datetime
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfstats.functions.listing_text import SOLD_MODES
from shelfstats.jobs import (
    backfill,
    database,
    incremental,
    ingest,
    late_pages,
    learning,
    listings,
    log_upkeep,
    maintenance,
    repair,
    reports,
    tracking,
)
from shelfstats.operators import forecast
from shelfstats.operators.sales import (
    sum_category_sales_by_day,
    filter_category,
    filter_item,
    build_sales_facts,
)
from shelfstats.plans import catalog
from shelfstats.session import build_session
from shelfstats.sources import schemas, tables
from shelfstats.sources.database import Database
from shelfstats.sources.landing import scan_responses
from shelfstats.sources.store import MissingTableError, Store
from shelfstats.streaming import collection, items, sales

_STANDALONE_STREAMS = {
    "health": collection.start_health,
    "latest-listings": items.start_latest_listings,
}
_STREAMS_WITH_STORE = {
    "changes": items.start_changes,
    "price-alerts": lambda store, *args: items.start_price_alerts(*args, store=store),
    "daily-sales": sales.start_daily_sales,
    "best-sellers": sales.start_best_sellers,
    "forecasts": sales.start_forecasts,
}

# Tables stored with internal metadata, mapped to the reader functions that strip it.
_READERS = {
    collection.HEALTH: collection.read_health,
    incremental.PANEL: incremental.read_panel,
    incremental.WEEKLY_SALES: incremental.read_weekly_sales,
    ingest.LEDGER: ingest.read_ledger,
    items.LATEST_LISTINGS: items.read_latest_listings,
    sales.LEADERBOARD: sales.read_board,
    sales.DAILY_SALES: sales.read_daily_sales,
    sales.FORECASTS: sales.read_forecasts,
}

_OPTIONS = {
    "--store": {"required": True, "help": "folder of the store"},
    "--output": {"help": "folder of the store to publish to (default: the same store)"},
    "--adopt": {
        "help": "folder whose watchlist, product and product_changes tables to start from"
    },
    "--landing": {"required": True, "help": "folder in which deliveries land"},
    "--observations": {"required": True, "help": "Parquet path of typed observations"},
    "--raw-listings": {
        "required": True,
        "help": "Parquet path of listings as display text",
    },
    "--edits": {"required": True, "help": "Parquet path of watchlist edits"},
    "--log": {"required": True, "help": "Parquet path of a change log without seq"},
    "--changes": {"required": True, "help": "Parquet path of log rows with their seq"},
    "--from-seq": {
        "required": True,
        "type": int,
        "help": "seq of the first log row to take back",
    },
    "--from-run": {
        "type": int,
        "help": "batch_id of the oldest run to take late pages of (default: all runs)",
    },
    "--whole": {
        "action": "store_true",
        "help": "also rewrite what was reorganized before",
    },
    "--order-by": {
        "required": True,
        "nargs": "+",
        "help": "columns that put the log's rows in order",
    },
    "--url": {"required": True, "help": "JDBC URL"},
    "--properties": {
        "type": Path,
        "help": "JSON file of JDBC properties, such as user and password",
    },
    "--data": {"required": True, "help": "folder of <name>.parquet tables"},
    "--write": {
        "help": "new Parquet path for the whole result (default: print its first rows)"
    },
    "--sold-mode": {
        "choices": SOLD_MODES,
        "default": "compat",
        "help": "how to read sold counters",
    },
    "--insert-new": {
        "action": "store_true",
        "help": "start tracking items that the snapshot lacks",
    },
    "--fail-on-bad": {
        "action": "store_true",
        "help": "fail at the first unreadable value",
    },
    "--next-week": {
        "action": "store_true",
        "help": "predict the week after the log instead of its last",
    },
    "--as-of": {"help": "day to compare on, as YYYY-MM-DD (default: today)"},
    "--term": {"required": True, "help": "the one search term to report on"},
    "--category": {"required": True, "help": "only the rows of exactly this category"},
    "--item": {"type": int, "help": "only the rows of this item"},
    "--first": {
        "type": datetime.date.fromisoformat,
        "help": "first day, as YYYY-MM-DD (default: the log's first)",
    },
    "--last": {
        "type": datetime.date.fromisoformat,
        "help": "last day, as YYYY-MM-DD (default: the log's last)",
    },
    "--window": {
        "type": int,
        "default": forecast.WINDOW,
        "help": "days in the moving average",
    },
    "--horizon": {"type": int, "default": forecast.HORIZON, "help": "days to forecast"},
    "--interval": {
        "help": "keep running at this interval, like '10 minutes' (default: catch up and stop)"
    },
    "stream": {"choices": [*_STANDALONE_STREAMS, *_STREAMS_WITH_STORE]},
    "query": {
        "choices": catalog.get_queries(),
        "metavar": "query",
        "help": "a name from list-queries",
    },
    "table": {"help": "name of a stored table"},
}

_COMMANDS: list[tuple[Callable, dict[str, dict]]] = []


class _Call(argparse.Namespace):
    """Parsed CLI arguments, with helpers to access the Spark session and the configured stores."""

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    def open_store(self) -> Store:
        return Store(self.spark, self.store)

    def open_store_and_output(self) -> tuple[Store, Store]:
        store = self.open_store()
        return store, (
            store
            if self.output in (None, self.store)
            else Store(self.spark, self.output)
        )

    def open_database(self) -> Database:
        return Database(
            self.spark,
            self.url,
            json.loads(self.properties.read_text()) if self.properties else {},
        )

    def read(self, table_name: str, path: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[table_name]).parquet(path)

    def deliver(self, df: DataFrame) -> None:
        if self.write:
            df.write.parquet(self.write)
        else:
            df.show()


def _command(*options: str, optional: Sequence[str] = ()) -> Callable:
    """Register the decorated function as a subcommand with the given options."""
    option_specs = {name: _OPTIONS[name] for name in options}
    option_specs |= {name: _OPTIONS[name] | {"required": False} for name in optional}

    def register(handler: Callable[[_Call], None]) -> Callable[[_Call], None]:
        _COMMANDS.append((handler, option_specs))
        return handler

    return register


@_command("--store", "--adopt")
def _create_store(call: _Call) -> None:
    """Create a store, empty or from existing tables."""
    tables.create_store(call.spark, call.store, call.adopt)


@_command("--store", "--log", "--order-by")
def _import_log(call: _Call) -> None:
    """Import a legacy change log that has no sequence column."""
    maintenance.import_legacy_log(
        call.open_store(), call.spark.read.parquet(call.log), call.order_by
    )


@_command("--store", "--url", "--properties", "--order-by")
def _import_database(call: _Call) -> None:
    """Import the snapshot and change log from a relational database."""
    maintenance.import_database(call.open_store(), call.open_database(), call.order_by)


@_command("--store", "--edits")
def _edit_watchlist(call: _Call) -> None:
    """Apply track and untrack requests."""
    maintenance.edit_watchlist(
        call.open_store(), call.read("watchlist_edits", call.edits)
    )


@_command("--store", "--landing", "--sold-mode", "--insert-new")
def _ingest(call: _Call) -> None:
    """Ingest landed catalog pages into the change log and update the snapshot."""
    ingest.ingest_landing(
        call.open_store(), call.landing, call.sold_mode, call.insert_new
    )


@_command("--store", "--from-run", optional=["--landing"])
def _replay_late_pages(call: _Call) -> None:
    """Replay quarantined late pages into the change log, as if they had arrived with their original runs."""
    responses = scan_responses(call.spark, call.landing) if call.landing else None
    late_pages.replay_late_pages(call.open_store(), call.from_run, responses)


@_command("--store", "--landing", "--sold-mode")
def _collect(call: _Call) -> None:
    """Store the listings of landed catalog pages as typed observations."""
    ingest.collect_observations(call.open_store(), call.landing, call.sold_mode)


@_command("--store", "--observations", "--insert-new")
def _track(call: _Call) -> None:
    """Log the changes detected in typed observations and update the snapshot."""
    tracking.track_observations(
        call.open_store(), call.read("observations", call.observations), call.insert_new
    )


@_command("--url", "--properties", "--observations")
def _track_database(call: _Call) -> None:
    """Like track, but for a snapshot and change log in a relational database."""
    database.track_observations(
        call.open_database(), call.read("observations", call.observations)
    )


@_command("--store", "--raw-listings", "--sold-mode", "--insert-new")
def _merge_listings(call: _Call) -> None:
    """Like track, but for raw, unparsed listings."""
    raw_listings = call.read("raw_listings", call.raw_listings)
    tracking.merge_raw_listings(
        call.open_store(), raw_listings, call.sold_mode, call.insert_new
    )


@_command("--store", "--raw-listings", "--sold-mode", "--fail-on-bad")
def _gate_listings(call: _Call) -> None:
    """Validate raw listings and load only the deliveries with no parse errors."""
    raw_listings = call.read("raw_listings", call.raw_listings)
    listings.load_valid_deliveries(
        call.open_store(), raw_listings, call.sold_mode, call.fail_on_bad
    )


@_command("--store", optional=("--landing", "--raw-listings", "--observations"))
def _archive_listings(call: _Call) -> None:
    """Load catalog pages, raw listings or typed observations into a single listings archive."""
    listings.archive_listings(
        call.open_store(),
        scan_responses(call.spark, call.landing) if call.landing else None,
        call.read("raw_listings", call.raw_listings) if call.raw_listings else None,
        call.read("observations", call.observations) if call.observations else None,
    )


@_command("--store")
def _recover_snapshot(call: _Call) -> None:
    """Update a stale snapshot from the change log."""
    tracking.recover_snapshot(call.open_store())


@_command("--store", "--output", "--observations")
def _catch_up(call: _Call) -> None:
    """Track pending observations, then publish the category totals."""
    reports.catch_up_and_report(
        *call.open_store_and_output(), call.read("observations", call.observations)
    )


@_command("--store", "--output")
def _dashboard(call: _Call) -> None:
    """Publish sales by category and by day, daily prices and top products."""
    reports.refresh_dashboard(*call.open_store_and_output())


@_command("--store", "--output", "--as-of", optional=["--term"])
def _tracker(call: _Call) -> None:
    """Publish every tracked term's KPI cards, daily sales and ranked sales."""
    reports.refresh_category_tracker(
        *call.open_store_and_output(), call.as_of, call.term
    )


@_command("--store", "--output", "--window", "--horizon", optional=["--term"])
def _trends(call: _Call) -> None:
    """Publish every tracked term's moving averages, forecasts and top items."""
    reports.refresh_future_trends(
        *call.open_store_and_output(), call.window, call.horizon, call.term
    )


@_command("--store", "--output", "--term", "--as-of", "--window", "--horizon")
def _term_report(call: _Call) -> None:
    """Publish the tracker and trends reports for one term."""
    reports.report_on_term(
        *call.open_store_and_output(), call.term, call.as_of, call.window, call.horizon
    )


@_command("--store", "--category", "--write")
def _daily_sales(call: _Call) -> None:
    """Print or export the daily units sold for one category."""
    store = call.open_store()
    facts = build_sales_facts(tables.scan_changes(store), tables.scan_products(store))
    call.deliver(sum_category_sales_by_day(facts, call.category).orderBy("date"))


@_command("--store", "--output", "--first", "--last", "--window")
def _backfill_panel(call: _Call) -> None:
    """Build or rebuild the daily panel and the item series between two dates."""
    backfill.backfill_panel(
        *call.open_store_and_output(), call.first, call.last, call.window
    )


@_command("--store", "--output")
def _repair_log(call: _Call) -> None:
    """Publish the change log in date order with consistent previous values."""
    repair.repair_log(*call.open_store_and_output())


@_command("--store", "--output")
def _update_weekly_sales(call: _Call) -> None:
    """Merge new change log rows into the weekly sales per item."""
    store, output = call.open_store_and_output()
    incremental.update_weekly_sales(
        output, tables.scan_changes(store), log_upkeep.get_log_generation(store)
    )


@_command("--store", "--output")
def _update_panel(call: _Call) -> None:
    """Merge new change log rows into the daily panel."""
    store, output = call.open_store_and_output()
    changes = tables.scan_changes(store)
    products = tables.scan_products(store)
    incremental.update_panel(
        output, changes, products, log_upkeep.get_log_generation(store)
    )


@_command("--store", "--output", "--next-week")
def _learn_demand(call: _Call) -> None:
    """Train a weekly demand model and publish its predictions."""
    learning.train_demand_model(
        *call.open_store_and_output(), hold_out=not call.next_week
    )


@_command("--store", "--output")
def _learn_categories(call: _Call) -> None:
    """Train a category classifier on product names and publish its suggestions."""
    learning.train_category_model(*call.open_store_and_output())


@_command("--store", "--landing", "--interval", "--sold-mode", "--insert-new")
def _stream_ingest(call: _Call) -> None:
    """Like ingest, but read only the files that landed since the last run."""
    store = call.open_store()
    collection.start_ingest(
        store, call.landing, call.interval, call.sold_mode, call.insert_new
    ).awaitTermination()


@_command("--store", "--landing")
def _forward_log(call: _Call) -> None:
    """Export new and retracted change log rows to a landing folder for downstream streams."""
    tracking.forward_log(call.open_store(), call.landing)


@_command("stream", "--store", "--output", "--landing", "--interval")
def _stream(call: _Call) -> None:
    """Incrementally update a table from a landing folder of pages, observations or change log rows."""
    store, output = call.open_store_and_output()
    if call.stream in _STREAMS_WITH_STORE:
        query = _STREAMS_WITH_STORE[call.stream](
            store, output, call.landing, call.interval
        )
    else:
        query = _STANDALONE_STREAMS[call.stream](output, call.landing, call.interval)
    query.awaitTermination()


@_command("--store")
def _compact_store(call: _Call) -> None:
    """Compact small writes in the change log and the other append-only tables."""
    maintenance.compact_store(call.open_store())


@_command("--store", "--changes")
def _append_log(call: _Call) -> None:
    """Append change log rows that already have a seq, skipping any that are already stored."""
    log_upkeep.append_to_log(call.open_store(), call.read(tables.LOG, call.changes))


@_command("--store", "--whole")
def _reorganize_log(call: _Call) -> None:
    """Cluster the change log by week and item to enable data skipping on item and date filters."""
    log_upkeep.reorganize_log(call.open_store(), call.whole)


@_command("--store", "--from-seq")
def _undo(call: _Call) -> None:
    """Roll back change log rows starting at a given seq and restore the snapshot values they overwrote."""
    log_upkeep.rollback_changes(call.open_store(), call.from_seq)


@_command("--store")
def _list_unused(call: _Call) -> None:
    """List the folders that the store's latest version does not reference."""
    for folder in call.open_store().unused_folders():
        print(folder)


@_command(
    "table",
    "--store",
    "--write",
    "--item",
    "--first",
    "--last",
    optional=["--category"],
)
def _show(call: _Call) -> None:
    """Print or export a stored table."""
    store = call.open_store()
    df = (
        _READERS[call.table](store)
        if call.table in _READERS and store.has(call.table)
        else store.read(call.table)
    )
    if call.category is not None:
        df = filter_category(df, call.category)
    if call.first:
        df = df.filter(df["date"] >= call.first)
    if call.last:
        df = df.filter(df["date"] <= call.last)
    call.deliver(df if call.item is None else filter_item(df, call.item))


@_command("query", "--data", "--write")
def _query(call: _Call) -> None:
    """Run a predefined query over a folder of tables."""
    call.deliver(catalog.get_queries()[call.query](call.spark, call.data))


@_command()
def _list_queries(_: _Call) -> None:
    """List the predefined queries."""
    for name, query in catalog.get_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="shelfstats", description="Marketplace price and demand analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, option_specs in _COMMANDS:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, spec in option_specs.items():
            subparser.add_argument(option, **spec)
    call = parser.parse_args(argv, _Call())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfstats").setLevel(logging.INFO)
    try:
        call.run(call)
    except (MissingTableError, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"shelfstats: {error}\n")
