"""Command-line interface with subcommands for running jobs and queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from offermart.audits.builds import compare_builds
from offermart.audits.freshness import require_fresh
from offermart.functions.dates import utc_midnight
from offermart.jobs import (
    bids_load,
    core_mart,
    dimensions,
    listings_load,
    marts,
    nightly,
    targets,
)
from offermart.jobs.publishing import publish_targets
from offermart.params import DEFAULTS, DayRange, Params
from offermart.queries import QUERIES
from offermart.session import build_session
from offermart.sinks.compaction import TARGET_FILE_BYTES, compact
from offermart.sinks.table import StoredTable, open_table
from offermart.sinks.views import publish_view
from offermart.sources.warehouse import Warehouse
from offermart.streaming import bids, issues, optin, payments, winners
from offermart.streaming.runner import (
    StreamOptions,
    validate_stream_source,
    read_source_stream,
)

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_STREAMS = {
    spec.name: (spec, start_stream, sources)
    for spec, start_stream, *sources in [
        (bids.SITE_TOTALS, bids.start_site_totals, "bids"),
        (bids.ORDERS_DETAIL, bids.start_orders_detail, "bids"),
        (bids.DISTINCT_BIDS, bids.start_distinct_bids, "bids"),
        (
            payments.ORDER_PAYMENTS,
            payments.start_order_payments,
            "purchase_orders",
            "payments",
        ),
        (winners.WINNERS, winners.start_winner_changes, "product_status"),
        (optin.OPTIN_PROGRESS, optin.start_optin_progress, "optin_history"),
        (issues.ISSUE_WINDOWS, issues.start_forced_issue_windows, "order_issues"),
    ]
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 0 on success, or 1 on invalid input or job failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offermart").setLevel(logging.INFO)
    if arguments.command is _list_queries:
        _list_queries()
        return 0
    try:
        arguments.command(SparkSession.getActiveSession() or build_session(), arguments)
    except (
        ValueError,
        FileNotFoundError,
        FileExistsError,
        nightly.NightlyRunError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _nightly(spark: SparkSession, arguments: Arguments) -> None:
    """Build the reporting tables for a run date, or resume an interrupted nightly run."""
    jobs = [
        job for job in nightly.JOBS if not arguments.jobs or job.name in arguments.jobs
    ]
    if arguments.keep_days_once:
        refresh = marts.refresh_sellers_listings
        jobs = [
            replace(job, store=refresh) if job.name == "sellers_listings" else job
            for job in jobs
        ]
    source_tables = dict(binding.split("=", 1) for binding in arguments.source)
    for source in arguments.landed:
        source_tables[source] = publish_view(
            open_table(spark, arguments.targets, source), f"landed_{source}"
        )
    warehouse = Warehouse(spark, arguments.sources, source_tables)
    params = Params(arguments.run_date)
    if arguments.require_fresh:
        require_fresh(warehouse, params)
    nightly.run_nightly(warehouse, arguments.targets, params, jobs, redo=arguments.redo)
    nightly.control_totals(spark, arguments.targets).show(truncate=False)


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Backfill the core mart for a date range."""
    table = StoredTable(spark, arguments.targets, targets.CORE_MART)
    days = DayRange(arguments.first_day, arguments.last_day)
    core_mart.backfill_core_mart(
        Warehouse(spark, arguments.sources), table, DEFAULTS, days
    )


def _advance_counters(spark: SparkSession, arguments: Arguments) -> None:
    """Incrementally update the standalone order counters up to a run date."""
    table = StoredTable(spark, arguments.targets, targets.ORDER_COUNTERS)
    warehouse = Warehouse(spark, arguments.sources)
    core_mart.advance_order_counters(warehouse, table, Params(arguments.run_date))


def _load_bids(spark: SparkSession, arguments: Arguments) -> None:
    """Load the bids that arrived before a run date, partitioned by snapshot and sale date."""
    table = StoredTable(spark, arguments.targets, bids_load.LANDED_BIDS)
    source = Warehouse(spark, arguments.sources)["bids"]
    bids_load.load_bids(table, source, utc_midnight(arguments.run_date))


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact a stored table's small files. Replaced directories are then listed as superseded."""
    table = open_table(spark, arguments.targets, arguments.table)
    log.info("%d partitions rewritten", compact(table, arguments.file_mb << 20))


def _load_listings(spark: SparkSession, arguments: Arguments) -> None:
    """Load a text extract of the listings and quarantine malformed records."""
    records = listings_load.load_listings_extract(
        spark, arguments.extract, arguments.targets
    )
    records.groupBy("outcome").count().show()


def _merge_status(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert each product's latest source status into the current status table."""
    table = StoredTable(spark, arguments.targets, dimensions.CURRENT_STATUS)
    dimensions.merge_product_status(
        table, Warehouse(spark, arguments.sources)["product_status"]
    )


def _merge_listings(spark: SparkSession, arguments: Arguments) -> None:
    """Merge the current snapshot into the stored listings and log the changes."""
    table = StoredTable(spark, arguments.targets, dimensions.LISTING_PHOTO)
    listings = Warehouse(spark, arguments.sources)["listings"]
    changes = dimensions.merge_listing_snapshot(table, listings, DEFAULTS.photo)
    changes.groupBy("change_kind").count().show()


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Update a table by streaming the Parquet files that arrive in <landing>/<source table>."""
    spec, start_stream, sources = _STREAMS[arguments.table]
    for source in sources:
        validate_stream_source(spark, f"{arguments.landing}/{source}", source)
    streams = (
        read_source_stream(spark, f"{arguments.landing}/{source}", source)
        for source in sources
    )
    kwargs = _filter_kwargs(
        start_stream,
        warehouse=Warehouse(spark, arguments.sources),
        params=Params(arguments.run_date),
        options=StreamOptions(interval=arguments.interval),
        max_delay_days=arguments.max_delay_days,
    )
    start_stream(
        *streams, StoredTable(spark, arguments.targets, spec), **kwargs
    ).awaitTermination()


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a query by name, and show its first rows or write all of them as Parquet."""
    query = QUERIES[arguments.name]
    kwargs = _filter_kwargs(
        query, params=Params(arguments.run_date), target_dir=arguments.targets
    )
    _write_or_show(query(spark, arguments.sources, **kwargs), arguments)


def _read(spark: SparkSession, arguments: Arguments) -> None:
    """Show the first rows of a stored table, or export all of them as plain Parquet."""
    _write_or_show(
        open_table(spark, arguments.targets, arguments.table).read(), arguments
    )


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a SQL statement with the nightly target tables registered as views."""
    publish_targets(spark, arguments.targets)
    _write_or_show(spark.sql(arguments.statement), arguments)


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    """Register the nightly target tables in a database of the session catalog."""
    print("\n".join(publish_targets(spark, arguments.targets, arguments.database)))


def _compare(spark: SparkSession, arguments: Arguments) -> None:
    """Compare two builds of the reporting tables, and store their differences under --targets."""
    summary = compare_builds(spark, arguments.old, arguments.new, arguments.targets)
    summary.orderBy("target", "column_name").show(1000, truncate=False)


def _superseded(spark: SparkSession, arguments: Arguments) -> None:
    """List the data directories that a stored table no longer references, for retention cleanup."""
    for folder in open_table(spark, arguments.targets, arguments.table).superseded():
        print(folder)


def _filter_kwargs(function: Callable[..., Any], **kwargs: Any) -> dict[str, Any]:
    accepted_params = inspect.signature(function).parameters
    return {name: value for name, value in kwargs.items() if name in accepted_params}


def _write_or_show(df: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show()


def _list_queries() -> None:
    """List the queries that can be run by name."""
    for name, query in QUERIES.items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


_OPTIONS = {
    "--sources": {"help": "folder with the warehouse tables"},
    "--targets": {"help": "folder for the stored tables"},
    "--table": {"help": "name of a stored table, such as core_mart"},
    "--landing": {
        "help": "folder with one subfolder of arriving files per source table"
    },
    "--extract": {"help": "folder with the comma-separated text files"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD; covers up to the day before",
    },
    "--first-day": {"type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "--last-day": {"type": date.fromisoformat, "help": "YYYY-MM-DD, included"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offermart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[..., None], *required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required:
            subparser.add_argument(option, required=True, **_OPTIONS[option])
        return subparser

    nightly_parser = add_command("nightly", _nightly, "--targets", "--run-date")
    nightly_parser.add_argument("--sources", **_OPTIONS["--sources"])
    nightly_parser.add_argument(
        "--source",
        action="append",
        default=[],
        metavar="SOURCE=TABLE",
        help="read a source from this table or view of the session's catalog",
    )
    nightly_parser.add_argument(
        "--landed",
        nargs="+",
        default=[],
        choices=["bids", "listings"],
        help="read these sources from the tables that their loads keep under --targets",
    )
    nightly_parser.add_argument(
        "--require-fresh",
        action="store_true",
        help="stop if yesterday is missing from a source",
    )
    nightly_parser.add_argument(
        "--jobs", nargs="+", choices=[job.name for job in nightly.JOBS], metavar="JOB"
    )
    nightly_parser.add_argument(
        "--redo", action="store_true", help="also run jobs that have finished"
    )
    nightly_parser.add_argument(
        "--keep-days-once",
        action="store_true",
        help="replace the 31 days of sellers_listings instead of adding them again",
    )
    add_command(
        "backfill", _backfill, "--sources", "--targets", "--first-day", "--last-day"
    )
    add_command(
        "advance-counters", _advance_counters, "--sources", "--targets", "--run-date"
    )
    add_command("load-bids", _load_bids, "--sources", "--targets", "--run-date")
    compact_parser = add_command("compact", _compact, "--targets", "--table")
    compact_parser.add_argument(
        "--file-mb", type=int, default=TARGET_FILE_BYTES >> 20, help="size to aim for"
    )
    add_command("load-listings", _load_listings, "--extract", "--targets")
    add_command("merge-status", _merge_status, "--sources", "--targets")
    add_command("merge-listings", _merge_listings, "--sources", "--targets")
    stream_parser = add_command(
        "stream", _stream, "--landing", "--sources", "--targets", "--run-date"
    )
    stream_parser.add_argument("table", choices=_STREAMS)
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    stream_parser.add_argument(
        "--max-delay-days",
        type=int,
        help="order_payments: let go of what no row this late needs",
    )
    query_parser = add_command("query", _query, "--sources", "--run-date")
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--output", help="new folder for the result")
    query_parser.add_argument(
        "--targets", help="where to keep the tables that the query stores, if any"
    )
    read_parser = add_command("read", _read, "--targets", "--table")
    read_parser.add_argument("--output", help="new folder for the export")
    sql_parser = add_command("sql", _sql, "--targets")
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--output", help="new folder for the result")
    add_command("publish", _publish, "--targets").add_argument("database")
    compare_parser = add_command("compare", _compare, "--targets")
    compare_parser.add_argument("old", help="folder with one build")
    compare_parser.add_argument("new", help="folder with the other")
    add_command("superseded", _superseded, "--targets", "--table")
    add_command("queries", _list_queries)
    return parser
