"""Command-line interface with one subcommand per job run by an operator or scheduler."""

from __future__ import annotations

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sortyard.functions.times import as_utc
from sortyard.jobs import landing, queueing, routing, runs, serving, splitting
from sortyard.plans import audits, lookups
from sortyard.queries import catalog
from sortyard.rules import DEFAULT_RETENTION, Retention
from sortyard.schemas import STORE_TABLES
from sortyard.session import build_session
from sortyard.sources.exports import read_route_map
from sortyard.sources.feeds import Feed, HttpFeed, TableFeed
from sortyard.sources.files import glob_paths
from sortyard.sources.saved import SavedResponseFeed
from sortyard.sources.store import Store
from sortyard.sources.tables import list_base_paths, read_table, stream_table
from sortyard.streaming.service import RoutingService

logger = logging.getLogger(__name__)

# If set, this environment variable's value is sent to HTTP feeds as the Authorization header.
AUTHORIZATION_VARIABLE = "SORTYARD_FEED_AUTHORIZATION"


def start(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create a store, publish the initial route map and ingest the last two hours."""
    route_map = read_route_map(spark, args.map)
    return runs.cold_start(
        Store(spark, args.store), _create_feed(spark, args), route_map, args.now
    )


def hourly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the previous full hour and refresh the routes."""
    return _run_ingest(spark, args, runs.ingest_previous_hour)


def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """After downtime, ingest every hour since the last queued window and refresh the routes."""
    return _run_ingest(spark, args, runs.catch_up)


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a given time range and refresh the routes."""
    return _run_ingest(spark, args, runs.ingest_range, start=args.since, end=args.until)


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill past days and refresh the routes."""
    period = {"days": args.days, "offset_days": args.offset_days}
    return _run_ingest(spark, args, runs.backfill, **period, retention=_retention(args))


def fill_gaps(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the hours that were skipped or never loaded, and refresh the routes."""
    return _run_ingest(spark, args, runs.fill_gaps)


def ingest_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run ingestion for the new api_requests in a data directory and refresh the routes."""
    requests = read_table(spark, args.data, "api_requests")
    return _run_ingest(spark, args, runs.ingest_requests, requests=requests)


def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay saved responses for jobs that have no rows and refresh the routes."""
    store = Store(spark, args.store)
    outcomes = runs.replay_files(store, args.responses, args.now)
    runs.advance(store, args.now, retention=_retention(args), scope=args.scope)
    return outcomes


def publish_map(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate and store a new route map, then use it to re-route all parcels."""
    store = Store(spark, args.store)
    job = queueing.queue_map(store, read_route_map(spark, args.map), args.now)
    runs.advance(store, args.now, retention=_retention(args), scope=args.scope)
    return store.outcomes.read().join(
        job.withColumnRenamed("id", "job_ref"), "job_ref", "semi"
    )


def lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process the new lookup_requests in a data directory and log the hits as scans."""
    store = Store(spark, args.store)
    requests = read_table(spark, args.data, "lookup_requests")
    requests_with_freshness = lookups.with_freshness(requests, store.refreshes.read())
    return serving.answer_lookups(
        store, requests_with_freshness, routing.get_served_routes(store)
    )


def status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report a store's processing progress and whether its routes can be served."""
    store = Store(spark, args.store)
    results = (log.results() for log in (store.updates, store.snapshots, store.maps))
    progress = store.refreshes.read(), landing.get_completed_jobs(store)
    return audits.store_status(store.jobs.read(), *results, *progress, args.now)


def archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the rows still needed for routing to a new store, and all other rows to an archive."""
    retained_rows = splitting.split_store(
        Store(spark, args.store), args.out, args.archive, _retention(args)
    )
    return retained_rows.groupBy("table_name").count()


def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the store directories superseded by later writes, so that they can be expired."""
    for directory in Store(spark, args.store).superseded():
        print(directory)


def export_routes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export all served routes as JSON objects, unless they are stale or empty."""
    store = Store(spark, args.store)
    routes = routing.get_served_routes(store)
    refreshes = store.refreshes.read()
    return serving.export_routes(routes, refreshes, args.now, args.out)


def export_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a stored table to JSON files and verify that the export is complete."""
    return serving.export_table(spark, args.store, args.table, args.out)


def export_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the feed_records for a time range in the feed's JSON format."""
    records = read_table(spark, args.data, "feed_records")
    bounds = (args.since.isoformat(), args.until.isoformat())
    return serving.export_feed_range(records, *bounds, args.out)


def route(spark: SparkSession, args: Namespace) -> DataFrame:
    """Route the active parcels in a data directory using only its raw log."""
    return runs.route_parcels(spark, args.data, args.out, args.as_of, _retention(args))


def serve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream incoming jobs, responses and lookups from a data directory into a store."""
    streams = (
        stream_table(spark, args.data, name, args.files_per_step)
        for name in RoutingService.INPUTS
    )
    service = RoutingService(*streams, Store(spark, args.store), _retention(args))
    service.start(args.every).awaitTermination()
    return service.result()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a data directory or a store."""
    result = catalog()[args.name](spark, args.data)
    if args.save is None:
        return result
    result.write.parquet(args.save)
    return spark.read.parquet(args.save)


def _time(text: str) -> datetime:
    return as_utc(datetime.now(UTC) if text == "now" else datetime.fromisoformat(text))


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_OPTIONS = {
    "name": {"choices": catalog(), "metavar": "NAME", "help": "one of %(choices)s"},
    "--store": {"required": True, "help": "folder of the store"},
    "--data": {"required": True, "help": "folder with tables named NAME.parquet"},
    "--feed": {
        "required": True,
        "help": "URL, or a folder with feed_records or saved responses",
    },
    "--responses": {
        "required": True,
        "help": "folder with one JSON array of changes per file",
    },
    "--archive": {
        "required": True,
        "help": "folder that gets the rows which routing can spare",
    },
    "--map": {
        "required": True,
        "help": "JSON file with an array of {numeration, port}",
    },
    "--table": {"required": True, "choices": STORE_TABLES},
    "--out": {"required": True, "help": "folder to write to"},
    "--save": {"help": "new folder that gets the whole result as Parquet"},
    "--since": {"required": True, "type": _time, "help": "ISO time, included"},
    "--until": {"required": True, "type": _time, "help": "ISO time, included"},
    "--days": {"required": True, "type": int, "help": "how many days to ingest"},
    "--offset-days": {"default": 0, "type": int, "help": "how many days ago they end"},
    "--now": {
        "default": "now",
        "type": _time,
        "help": "ISO time to use instead of the clock",
    },
    "--as-of": {
        "type": _time,
        "help": "ISO time of the snapshot (default: the last batch's)",
    },
    "--every": {
        "type": _seconds,
        "help": "seconds between steps (default: stop when done)",
    },
    "--files-per-step": {
        "type": int,
        "help": "files of each input per step (default: all)",
    },
    "--scope": {
        "default": routing.Scope.HISTORY,
        "type": routing.Scope,
        "choices": list(routing.Scope),
        "help": "serve all known parcels (default) or only the active ones",
    },
    "--scan-days": {
        "default": DEFAULT_RETENTION.scan_window,
        "type": _days,
        "help": "how long a scan hides its parcel",
    },
    "--max-age-days": {
        "default": DEFAULT_RETENTION.max_age,
        "type": _days,
        "help": "how long a parcel stays active without an update",
    },
}

_RETENTION_OPTIONS = ("--scan-days", "--max-age-days")
_REFRESH_OPTIONS = ("--store", "--now", "--scope", *_RETENTION_OPTIONS)

# Maps each command handler to its options. Command names are derived from the handler names.
_COMMANDS: dict[
    Callable[[SparkSession, Namespace], DataFrame | None], Sequence[str]
] = {
    start: ("--store", "--feed", "--map", "--now"),
    hourly: ("--feed", *_REFRESH_OPTIONS),
    catch_up: ("--feed", *_REFRESH_OPTIONS),
    ingest: ("--feed", "--since", "--until", *_REFRESH_OPTIONS),
    backfill: ("--feed", "--days", "--offset-days", *_REFRESH_OPTIONS),
    fill_gaps: ("--feed", *_REFRESH_OPTIONS),
    ingest_requests: ("--feed", "--data", *_REFRESH_OPTIONS),
    replay: ("--responses", *_REFRESH_OPTIONS),
    publish_map: ("--map", *_REFRESH_OPTIONS),
    lookup: ("--store", "--data"),
    status: ("--store", "--now"),
    archive: ("--store", "--out", "--archive", *_RETENTION_OPTIONS),
    superseded: ("--store",),
    export_routes: ("--store", "--out", "--now"),
    export_table: ("--store", "--table", "--out"),
    export_feed: ("--data", "--since", "--until", "--out"),
    route: ("--data", "--out", "--as-of", *_RETENTION_OPTIONS),
    serve: ("--store", "--data", "--every", "--files-per-step", *_RETENTION_OPTIONS),
    query: ("name", "--data", "--save"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "sortyard", description="Parcel routing on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (
        queueing.RecoveryNeeded,
        serving.ExportRefused,
        FileNotFoundError,
        ValueError,
    ) as error:
        logger.error("%s", error)
        return 1
    if result is not None:
        result.show(truncate=40)
    return 0


def _create_feed(spark: SparkSession, args: Namespace) -> Feed:
    if not args.feed.startswith(("http://", "https://")):
        if list_base_paths(spark, args.feed, "feed_records"):
            return TableFeed(read_table(spark, args.feed, "feed_records"))
        if glob_paths(spark, f"{args.feed}/*.json"):
            return SavedResponseFeed(spark, args.feed)
        raise FileNotFoundError(
            f"{args.feed} holds neither feed_records nor JSON files"
        )
    authorization = os.environ.get(AUTHORIZATION_VARIABLE)
    return HttpFeed(
        args.feed, {"Authorization": authorization} if authorization else None
    )


def _retention(args: Namespace) -> Retention:
    return Retention(scan_window=args.scan_days, max_age=args.max_age_days)


def _run_ingest(
    spark: SparkSession, args: Namespace, ingest_fn: Callable, **kwargs
) -> DataFrame:
    store = Store(spark, args.store)
    jobs = ingest_fn(store, _create_feed(spark, args), now=args.now, **kwargs)
    runs.advance(store, args.now, retention=_retention(args), scope=args.scope)
    return jobs
