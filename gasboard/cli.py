"""Collect, load and query gas capacity reports."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.cells import count_rows
from gasboard.operators.planning import BACKFILL_DAYS, plan_daily_runs
from gasboard.plans.backfill import backfill
from gasboard.plans.file_loads import load_csv_folder, load_workbooks
from gasboard.plans.history_feed import HISTORY, feed_history
from gasboard.plans.loading import (
    export_reports,
    load_runs,
    read_archive,
    read_stored_reports,
)
from gasboard.plans.recovery import recover_failed
from gasboard.quality.sites import catalog_check
from gasboard.session import cluster_session
from gasboard.sinks.store import Store
from gasboard.sources.catalog import Catalog, read_settings
from gasboard.sources.tables import read_table
from gasboard.sources.transports import HttpSender, LiveTransport
from gasboard.streaming.batches import read_stream
from gasboard.streaming.capacity import track_latest, watch_capacity
from gasboard.streaming.ingest import ingest_reports
from gasboard.streaming.monitors import track_hosts, track_sessions, watch_runs

Options = argparse.Namespace

FOLDER_JOBS = {"csv": load_csv_folder, "xlsx": load_workbooks}
STREAM_JOBS = ("reports", "sessions", "unanswered", "hosts", "latest", "alerts")


def _filter_catalog_sites(catalog: Catalog, options: Options) -> Catalog:
    if not options.site:
        return catalog
    sites = catalog.sites.filter(F.col("site_name").isin(options.site))
    known = {row.site_name for row in sites.select("site_name").distinct().collect()}
    if unknown := sorted(set(options.site) - known):
        raise SystemExit(f"unknown site: {', '.join(unknown)}")
    return Catalog(sites, catalog.endpoints, catalog.cycle_codes)


def _build_transport(options: Options) -> LiveTransport:
    sender = HttpSender(options.timeout, dict(options.header))
    return LiveTransport(sender, options.connections, options.pause, options.attempts)


def _build_runs(
    catalog: Catalog, end_date: date, days_back: int, cycle_no=None
) -> DataFrame:
    job_metadata = {"job_id": str(uuid.uuid4()), "started_at": datetime.now(UTC)}
    return plan_daily_runs(
        catalog.sites, end_date, days_back, cycle_no=cycle_no, **job_metadata
    )


def _show_outcomes(outcomes: DataFrame) -> None:
    outcome = F.coalesce("error_code", F.lit("ok")).alias("outcome")
    totals = [F.count("*").alias("n_reports"), F.sum("n_rows").alias("n_rows")]
    outcomes.groupBy(outcome).agg(*totals).orderBy("outcome").show(truncate=False)


def _feed_history_if_enabled(store: Store, options: Options) -> None:
    if options.table:
        export_reports(store, options.table)
    if options.feed_history:
        feed_history(store, read_settings(store.spark, options.data, "label_aliases"))


def _load_and_show(
    spark: SparkSession, options: Options, runs, catalog, source
) -> None:
    store = Store(spark, options.destination)
    is_new = F.col("load_no") > store.version
    load_runs(
        runs,
        _filter_catalog_sites(catalog, options),
        source,
        store,
        save_files=options.save_files,
    )
    _feed_history_if_enabled(store, options)
    _show_outcomes(store.read("manifest").filter(is_new))


def _load(spark: SparkSession, options: Options) -> None:
    """Load archived runs that are not yet in the destination."""
    _load_and_show(spark, options, *read_archive(spark, options.data))


def _collect(spark: SparkSession, options: Options) -> None:
    """Fetch one gas day and cycle from the sites, and load it."""
    catalog = Catalog.read(spark, options.data)
    runs = _build_runs(catalog, options.day, 0, options.cycle)
    _load_and_show(spark, options, runs, catalog, _build_transport(options))


def _retry(spark: SparkSession, options: Options) -> None:
    """Retry the failed requests of a load or backfill against the live sites."""
    store = Store(spark, options.destination)
    is_new = F.col("load_no") > store.version
    catalog = _filter_catalog_sites(Catalog.read(spark, options.data), options)
    recover_failed(
        store, catalog, _build_transport(options), save_files=options.save_files
    )
    _feed_history_if_enabled(store, options)
    _show_outcomes(store.read("manifest").filter(is_new))


def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill one report per endpoint for each day in a date range."""
    if options.live:
        catalog = Catalog.read(spark, options.data)
        source = _build_transport(options)
        runs = _build_runs(catalog, options.day, options.days_back)
    else:
        runs, catalog, source = read_archive(spark, options.data)
    catalog = _filter_catalog_sites(catalog, options)
    store = Store(spark, options.destination)
    flags = {"save_files": options.save_files, "retry_failed": options.retry_failed}
    outcomes = backfill(
        runs, catalog, source, store, options.day, options.days_back, **flags
    )
    _feed_history_if_enabled(store, options)
    _show_outcomes(outcomes)


def _check(spark: SparkSession, options: Options) -> None:
    """List a catalog's misconfigured endpoints, and fail if there are any."""
    invalid_endpoints = catalog_check(spark, options.data).filter("problem IS NOT NULL")
    if n_invalid := invalid_endpoints.count():
        invalid_endpoints.orderBy("endpoint_id").show(truncate=False)
        raise SystemExit(f"endpoints with a problem: {n_invalid}")


def _folder(spark: SparkSession, options: Options) -> None:
    """Load a folder of saved CSV files or workbooks."""
    store = Store(spark, options.destination)
    FOLDER_JOBS[options.kind](options.folder, store)
    _show_outcomes(store.read("reports").withColumn("n_rows", count_rows("data_rows")))


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job that updates tables as new input files arrive."""

    def read_table_stream(table: str) -> DataFrame:
        return read_stream(spark, f"{options.data}/{table}.parquet", table)

    sink_args = options.destination, options.interval
    match options.job:
        case "reports":
            query = ingest_reports(read_table_stream("replies"), *sink_args)
        case "sessions":
            query = track_sessions(
                read_table_stream("replies"),
                Catalog.read(spark, options.data),
                *sink_args,
            )
        case "unanswered":
            query = watch_runs(
                read_table_stream("scrape_runs"),
                read_table_stream("replies"),
                *sink_args,
            )
        case "hosts":
            endpoints = read_table(spark, options.data, "endpoints")
            query = track_hosts(read_table_stream("replies"), endpoints, *sink_args)
        case "latest":
            query = track_latest(read_table_stream("capacity_history"), *sink_args)
        case "alerts":
            query = watch_capacity(read_table_stream("capacity_history"), *sink_args)
    query.awaitTermination()


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a query on the tables in a data folder."""
    _write_or_show(options.function(spark, options.data), options)


def _analyze(spark: SparkSession, options: Options) -> None:
    """Run an analysis or data quality check on the tables in a destination."""
    store = Store(spark, options.destination)
    input_readers = {
        "history": lambda: store.read(HISTORY),
        "reports": lambda: read_stored_reports(store),
        "manifest": lambda: store.read("manifest"),
        "endpoints": lambda: read_settings(spark, options.data, "endpoints"),
        "aliases": lambda: read_settings(spark, options.data, "label_aliases"),
    }
    parameters = inspect.signature(options.function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    if missing := [name for name in required if name not in input_readers]:
        raise SystemExit(f"a destination does not offer: {', '.join(missing)}")
    _write_or_show(
        options.function(*(input_readers[name]() for name in required)), options
    )


def _resolve_query_function(name: str) -> Callable:
    module, _, function = name.rpartition(".")
    try:
        return pkgutil.resolve_name(f"gasboard.{module}:{function}")
    except (AttributeError, ImportError, ValueError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


def _build_parser() -> argparse.ArgumentParser:
    path_args = argparse.ArgumentParser(add_help=False)
    path_args.add_argument(
        "data", help="folder of the input tables, or for live jobs a catalog"
    )
    path_args.add_argument("destination", help="folder for the output tables")

    job_args = argparse.ArgumentParser(add_help=False, parents=[path_args])
    job_args.add_argument(
        "--site", action="append", help="only this site_name; may be repeated"
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--save-files", action="store_true", help="also save the reports as CSV"
    )
    output_args.add_argument(
        "--table", help="also append the report rows to this named table"
    )
    output_args.add_argument(
        "--feed-history", action="store_true", help="also add typed readings"
    )

    day_args = argparse.ArgumentParser(add_help=False)
    today = datetime.now(UTC).date()
    day_args.add_argument(
        "--day", type=date.fromisoformat, default=today, help="default: today in UTC"
    )

    http_args = argparse.ArgumentParser(add_help=False)
    http_args.add_argument(
        "--timeout", type=float, default=60.0, help="seconds to wait for a site"
    )
    http_args.add_argument(
        "--connections", type=int, default=2, help="most connections per host"
    )
    http_args.add_argument(
        "--pause", type=float, default=1.0, help="seconds between calls on each"
    )
    http_args.add_argument(
        "--attempts", type=int, default=3, help="most attempts at one call"
    )
    http_args.add_argument(
        "--header", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    parser = argparse.ArgumentParser(prog="gasboard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("load", _load, job_args, output_args)
    add_command("retry", _retry, job_args, output_args, http_args)
    collect_parser = add_command(
        "collect", _collect, job_args, output_args, day_args, http_args
    )
    collect_parser.add_argument(
        "--cycle", type=int, help="nomination cycle from 1 to 5; default: 1"
    )
    backfill_parser = add_command(
        "backfill", _backfill, job_args, output_args, day_args, http_args
    )
    backfill_parser.add_argument(
        "--days-back", type=int, default=BACKFILL_DAYS, help="days before --day"
    )
    backfill_parser.add_argument(
        "--live", action="store_true", help="ask the sites and not the archive"
    )
    backfill_parser.add_argument(
        "--retry-failed", action="store_true", help="take up the failed days again"
    )
    add_command("check", _check).add_argument(
        "data", help="a catalog, as a JSON file or a folder"
    )

    folder_parser = add_command("folder", _folder)
    folder_parser.add_argument("kind", choices=FOLDER_JOBS)
    folder_parser.add_argument(
        "folder", help="folder of the files, which are only read"
    )
    folder_parser.add_argument("destination", help="folder for the output tables")

    stream_parser = add_command("stream", _stream, path_args)
    stream_parser.add_argument("--job", choices=STREAM_JOBS, required=True)
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; default: catch up and stop"
    )

    query_args = argparse.ArgumentParser(add_help=False)
    query_args.add_argument(
        "function",
        type=_resolve_query_function,
        help="as in quality.calls.outage_spells",
    )
    query_args.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    add_command("query", _query, query_args).add_argument(
        "data", help="folder of the input tables"
    )
    add_command("analyze", _analyze, query_args, path_args)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; ``argv`` defaults to the command-line arguments."""
    options = _build_parser().parse_args(argv)
    options.run(SparkSession.getActiveSession() or cluster_session(), options)
