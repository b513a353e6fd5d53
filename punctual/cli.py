"""Load schedules, ingest live feeds, keep live tables and run reports."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from punctual.functions.clock import DEFAULT_ZONE
from punctual.jobs.increments import KeptTable, merge_new_pings
from punctual.jobs.ingest import append_polls, ingest_polls
from punctual.jobs.load_schedule import LoadError, load_folder
from punctual.jobs.retention import RAW_RETENTION_DAYS, apply_retention, compact_store
from punctual.jobs.route_daily import RouteDaily
from punctual.plans.catalog import all_queries
from punctual.schemas import FEED_PAYLOADS, VEHICLE_POSITIONS
from punctual.session import create_session
from punctual.sources.dataset import Dataset, ParquetFolder, Warehouse
from punctual.sources.landing import read_parquet, read_payload_files
from punctual.sources.snapshot_files import read_snapshot_archive
from punctual.sources.store import Store
from punctual.sources.warehouse import history_root, history_store
from punctual.sql import run_sql
from punctual.streaming import runner
from punctual.streaming.feeds import FeedHealth, LiveLateness
from punctual.streaming.lateness import (
    DelayAlerts,
    LatenessPercentiles,
    LatenessWindows,
    RouteTotals,
)
from punctual.streaming.vehicles import VehicleSessions, VehicleState

POLL_TABLES = {"live_lateness": LiveLateness, "feed_health": FeedHealth}
PING_TABLES = {
    "route_daily": RouteDaily,
    "route_totals": RouteTotals,
    "lateness_windows": LatenessWindows,
    "lateness_percentiles": LatenessPercentiles,
    "delay_alerts": DelayAlerts,
    "vehicle_state": VehicleState,
    "vehicle_sessions": VehicleSessions,
}
INCREMENTAL_TABLES = POLL_TABLES | PING_TABLES


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or create_session(options.master)
    try:
        options.command(spark, options)
    except (LoadError, FileNotFoundError, LookupError, ValueError) as error:
        print(f"punctual: {error}", file=sys.stderr)
        return 1
    return 0


def load(spark: SparkSession, options: Namespace) -> None:
    """Validate and publish one unzipped GTFS snapshot."""
    counts = load_folder(
        spark,
        options.warehouse,
        options.snapshot_dir,
        options.snapshot_date,
        options.source_name,
        options.source_url,
        options.roll_back,
    )
    for table, rows in counts.items():
        print(f"{table}: {rows}")


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Add the polls that have landed to the ping history, once or continuously."""
    polls = _read_polls(spark, options, streaming=options.follow)
    if options.follow:
        merge = partial(append_polls, whole_polls=options.whole_polls)
        runner.start(
            polls, history_root(options.warehouse), merge, options.every
        ).awaitTermination()
    else:
        pings = ingest_polls(
            history_store(spark, options.warehouse), polls, options.whole_polls
        )
        print(f"new pings: {pings.count()}")


def retain(spark: SparkSession, options: Namespace) -> None:
    """Summarise old pings and keep only recent ones raw."""
    apply_retention(
        history_store(spark, options.warehouse), options.raw_days, options.zone
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files that a stream has left in a store's past days."""
    compact_store(Store(spark, options.store))


def show(spark: SparkSession, options: Namespace) -> None:
    """Show or export a table of a store as it is published now."""
    store = Store(spark, options.store)
    kept = INCREMENTAL_TABLES.get(options.table)
    _write_or_show(kept.read(store) if kept else store.read(options.table), options)


def unused(spark: SparkSession, options: Namespace) -> None:
    """List a store's folders that are no longer part of any table. Nothing is deleted."""
    for folder in Store(spark, options.store).unused_folders():
        print(folder)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table up to date from arriving files of polls or pings, or a warehouse's history."""
    data = _load_dataset(spark, options)
    table_for = partial(_kept_table, options)
    if options.warehouse:
        merge = runner.make_reloading_merge(
            options.warehouse, options.source_name, table_for
        )
    else:
        merge = table_for(data).merge
    if options.warehouse and options.table in PING_TABLES:
        if options.once:
            merge_new_pings(Store(spark, options.output), data, merge)
        else:
            places = options.warehouse, options.source_name, options.output
            runner.start_history_stream(
                spark, *places, merge, options.every
            ).awaitTermination()
        return
    if options.table in PING_TABLES:
        rows = data.stream(VEHICLE_POSITIONS.name)
    elif options.polls or options.payloads:
        rows = _read_polls(spark, options, streaming=True)
    else:
        rows = data.stream(FEED_PAYLOADS.name)
    every_sec = None if options.once else options.every
    runner.start(rows, options.output, merge, every_sec).awaitTermination()


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Merge the pings stored since the last refresh into a table, and show it."""
    data = _load_dataset(spark, options)
    store = Store(spark, options.output)
    table = _kept_table(options, data)
    merge_new_pings(store, data, table.merge)
    _write_or_show(table.read(store), options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL over the schedule, geometry, ping history and load log."""
    text = options.file.read_text(encoding="utf-8") if options.file else options.text
    values = dict(value.split("=", 1) for value in options.set)
    _write_or_show(
        run_sql(
            _load_dataset_for_period(spark, options), text, options.zone, values or None
        ),
        options,
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query."""
    settings = {
        name: getattr(options, name) for name in _get_query_parameters(options.query)
    }
    _write_or_show(
        options.query(spark, _load_dataset_for_period(spark, options), **settings),
        options,
    )


def _kept_table(options: Namespace, data: Dataset) -> KeptTable:
    kind = INCREMENTAL_TABLES[options.table]
    scores_pings = "schedule" in inspect.signature(kind).parameters
    return kind(data.schedule.staged(), options.zone) if scores_pings else kind()


def _read_polls(
    spark: SparkSession, options: Namespace, streaming: bool = False
) -> DataFrame:
    if options.payloads:
        return read_payload_files(spark, options.payloads, streaming)
    return read_parquet(spark, options.polls, FEED_PAYLOADS, streaming)


def _load_dataset(spark: SparkSession, options: Namespace) -> Dataset:
    given = {}
    if options.snapshots:
        given["snapshot_lines"] = read_snapshot_archive(spark, options.snapshots)
    if options.polls or options.payloads:
        given["feed_payloads"] = _read_polls(spark, options)
    if options.warehouse:
        return Warehouse(spark, options.warehouse, options.source_name, **given)
    return (
        ParquetFolder(spark, options.data, **given)
        if options.data
        else Dataset(spark, **given)
    )


def _load_dataset_for_period(spark: SparkSession, options: Namespace) -> Dataset:
    data = _load_dataset(spark, options)
    if options.since or options.until:
        return data.between(
            options.since, options.until, getattr(options, "zone", DEFAULT_ZONE)
        )
    return data


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.save:
        result.write.save(options.save, options.format, header=True)
    else:
        result.show(options.rows, truncate=False)


def _get_query_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    """A query's parameters after `spark` and `data`."""
    return dict(list(inspect.signature(function).parameters.items())[2:])


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_poll_arguments(parser: ArgumentParser, required: bool) -> None:
    where = parser.add_mutually_exclusive_group(required=required)
    where.add_argument("--polls", help="Parquet file or folder of feed_payloads rows")
    where.add_argument("--payloads", help="folder of raw responses: <source>/<name>.pb")


def _add_input_arguments(parser: ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group()
    where.add_argument("--data", help="folder with a <table>.parquet per table")
    where.add_argument("--warehouse", help="folder written by load and ingest")
    parser.add_argument(
        "--source-name", help="which source of the warehouse, if it has several"
    )
    parser.add_argument(
        "--snapshots", help="folder of snapshots: <source>/<YYYY-MM-DD>/*.txt"
    )
    _add_poll_arguments(parser, required=False)


def _add_period_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--since", type=date.fromisoformat, help="first local date of pings to use"
    )
    parser.add_argument(
        "--until", type=date.fromisoformat, help="last local date of pings to use"
    )


def _add_output_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save", help="new folder to write all rows to, instead of showing some"
    )
    parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    parser.add_argument("--rows", type=int, default=50, help="how many rows to show")


def _add_query_subparsers(parser: ArgumentParser) -> None:
    names = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in all_queries().items():
        about = inspect.getdoc(function)
        named = names.add_parser(name, help=about.splitlines()[0], description=about)
        named.set_defaults(query=function)
        _add_input_arguments(named)
        _add_period_arguments(named)
        _add_output_arguments(named)
        for setting in _get_query_parameters(function).values():
            kind, *_ = get_args(setting.annotation) or [setting.annotation]
            named.add_argument(
                f"--{setting.name.replace('_', '-')}",
                type={date: date.fromisoformat, datetime: _instant}.get(kind, kind),
                default=setting.default,
                help="default: %(default)s",
            )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="punctual", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Callable) -> ArgumentParser:
        about = command.__doc__
        added = commands.add_parser(command.__name__, help=about, description=about)
        added.set_defaults(command=command)
        return added

    loading = add(load)
    loading.add_argument("--warehouse", required=True)
    loading.add_argument("--snapshot-dir", required=True)
    loading.add_argument("--snapshot-date", required=True, type=date.fromisoformat)
    loading.add_argument("--source-name", required=True)
    loading.add_argument("--source-url", help="kept in the load log")
    loading.add_argument(
        "--roll-back", action="store_true", help="replace a newer snapshot too"
    )

    ingesting = add(ingest)
    ingesting.add_argument("--warehouse", required=True)
    _add_poll_arguments(ingesting, required=True)
    ingesting.add_argument(
        "--follow", action="store_true", help="keep running as files arrive"
    )
    ingesting.add_argument(
        "--whole-polls", action="store_true", help="reject partly faulty polls"
    )
    ingesting.add_argument(
        "--every", type=float, default=runner.POLL_SEC, metavar="SECONDS"
    )

    retaining = add(retain)
    retaining.add_argument("--warehouse", required=True)
    retaining.add_argument("--raw-days", type=int, default=RAW_RETENTION_DAYS)
    retaining.add_argument("--zone", default=DEFAULT_ZONE)

    showing = add(show)
    for on_store in (add(compact), add(unused), showing):
        on_store.add_argument(
            "store", help="such as <warehouse>/history, or a stream's output"
        )
    showing.add_argument("table")
    _add_output_arguments(showing)

    streaming, refreshing = add(stream), add(refresh)
    streaming.add_argument("table", choices=INCREMENTAL_TABLES)
    streaming.add_argument(
        "--every", type=float, default=runner.POLL_SEC, metavar="SECONDS"
    )
    streaming.add_argument("--once", action="store_true", help="stop on catching up")
    refreshing.add_argument("table", choices=PING_TABLES)
    _add_output_arguments(refreshing)
    for keeping in (streaming, refreshing):
        _add_input_arguments(keeping)
        keeping.add_argument(
            "--output", required=True, help="folder of the table and its progress"
        )
        keeping.add_argument("--zone", default=DEFAULT_ZONE)

    running_sql = add(sql)
    statement = running_sql.add_mutually_exclusive_group(required=True)
    statement.add_argument("text", nargs="?")
    statement.add_argument("--file", type=Path)
    running_sql.add_argument(
        "--zone", default=DEFAULT_ZONE, help="of located and scored pings"
    )
    running_sql.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="fills the marker :NAME",
    )
    _add_input_arguments(running_sql)
    _add_period_arguments(running_sql)
    _add_output_arguments(running_sql)

    _add_query_subparsers(add(query))
    return parser
