"""Queries on the raw lines of schedule files, across all sources and snapshots."""

from pyspark.sql import DataFrame, SparkSession

from punctual.jobs.load_schedule import load_snapshots
from punctual.jobs.stop_versions import VERSIONS_TABLE, merge_stop_versions
from punctual.operators import constraints, schedule_files
from punctual.operators.planning import exprs
from punctual.operators.snapshots import Snapshots, with_adjacent_dates
from punctual.schemas import SNAPSHOT_KEY, STOP_TIMES, STOPS, TRIPS, Table
from punctual.scratch import new_scratch_path
from punctual.sources.dataset import Data, open_dataset
from punctual.sources.store import Store
from punctual.sources.warehouse import read_published_table, schedule_store

_TRIP_DETAIL_COLUMNS = ("route_id", "service_id", "shape_id", "trip_headsign")
_CALL_DETAIL_COLUMNS = ("stop_sequence", "stop_id", "arrival_time", "departure_time")


def _lines(spark: SparkSession, data: Data) -> DataFrame:
    return open_dataset(spark, data)["snapshot_lines"]


def _read_snapshots(spark: SparkSession, data: Data) -> Snapshots:
    return Snapshots(_lines(spark, data))


def snapshot_validate(spark: SparkSession, data: Data) -> DataFrame:
    """Check that each snapshot has all eight schedule files, and list any that are missing."""
    return schedule_files.inventory(
        _lines(spark, data).select(*schedule_files.FILE_KEY).distinct()
    )


def schema_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Compare file headers with the declared schema, marking columns loaded, skipped or absent."""
    return schedule_files.classify_header_columns(
        schedule_files.extract_file_headers(_lines(spark, data))
    )


def csv_scan_stops(spark: SparkSession, data: Data) -> DataFrame:
    """Parse the stops files of all snapshots, loadable or not, into one typed table."""
    return schedule_files.cast_records(_read_snapshots(spark, data).parse(), STOPS)


def check_bad_values(spark: SparkSession, data: Data) -> DataFrame:
    """Find malformed CSV lines and values that are invalid for their column's type."""
    return constraints.find_invalid_values(_read_snapshots(spark, data).parse())


def check_not_null(spark: SparkSession, data: Data) -> DataFrame:
    """Find required columns that are empty in a record or missing from a file."""
    return constraints.find_missing_values(_read_snapshots(spark, data).parse())


def check_primary_key(spark: SparkSession, data: Data) -> DataFrame:
    """Find duplicate single-column and composite primary keys in each schedule file."""
    return constraints.find_duplicate_keys(_read_snapshots(spark, data).parse())


def check_foreign_key(spark: SparkSession, data: Data) -> DataFrame:
    """Find references to an agency, route, trip, stop or parent station not in the snapshot."""
    return constraints.find_foreign_key_violations(_read_snapshots(spark, data).parse())


def load_snapshot(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Load all snapshots into the warehouse `output`; return each one's status and row counts."""
    warehouse = output or new_scratch_path(spark, "warehouse")
    return load_snapshots(_read_snapshots(spark, data), warehouse).drop("notes")


def snapshot_replace(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Publish each source's latest loadable snapshot to `output` and return its stop times."""
    warehouse = output or new_scratch_path(spark, "warehouse")
    load_snapshots(_read_snapshots(spark, data), warehouse)
    calls = read_published_table(schedule_store(spark, warehouse), STOP_TIMES.name)
    detail_columns = (name for name in STOP_TIMES.columns if name not in STOP_TIMES.key)
    return calls.select(
        "source_name", *STOP_TIMES.key, "snapshot_date", *detail_columns
    )


def snapshot_trip_diff(spark: SparkSession, data: Data) -> DataFrame:
    """Return the trips added, removed or changed between consecutive loadable snapshots.

    Each row is weighted +1 in its own snapshot and -1 in the next, so identical rows sum to zero.
    This compares calls exactly, without collecting or hashing them per trip.
    """
    snapshots = _read_snapshots(spark, data)
    comparisons = (
        with_adjacent_dates(snapshots.loadable)
        .selectExpr(
            *SNAPSHOT_KEY,
            "stack(2, snapshot_date, previous_date, 1, next_date, snapshot_date, -1)"
            " AS (newer, older, side)",
        )
        .filter("newer IS NOT NULL AND older IS NOT NULL")
    )
    diff_key = ["source_name", "newer", "trip_id", "older"]

    def find_unmatched_rows(table: Table, detail_columns: tuple[str, ...]) -> DataFrame:
        return (
            snapshots.table(table, comparisons)
            .groupBy(*diff_key, *detail_columns)
            .agg(*exprs("sum(side) AS side"))
            .filter("side != 0")
            .selectExpr(*diff_key, "side", f"{table is TRIPS} AS is_trip")
        )

    return (
        find_unmatched_rows(TRIPS, _TRIP_DETAIL_COLUMNS)
        .union(find_unmatched_rows(STOP_TIMES, _CALL_DETAIL_COLUMNS))
        .groupBy(*diff_key)
        .agg(
            *exprs(
                "sum(if(is_trip, side, 0)) AS balance",
                "bool_or(is_trip) AS details_differ",
                "bool_or(NOT is_trip) AS calls_differ",
            )
        )
        .selectExpr(
            "source_name",
            "newer AS snapshot_date",
            "trip_id",
            "older AS previous_date",
            "CASE balance WHEN 1 THEN 'added' WHEN -1 THEN 'removed' ELSE 'changed' END AS change",
            "if(balance = 0, details_differ, NULL) AS details_changed",
            "if(balance = 0, calls_differ, NULL) AS calls_changed",
        )
    )


def stop_versions_merge(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Merge new snapshots into the stored history of stop versions, and return that history."""
    store = Store(spark, output or new_scratch_path(spark, "stop-versions"))
    merge_stop_versions(store, _read_snapshots(spark, data))
    return store.read(VERSIONS_TABLE)
