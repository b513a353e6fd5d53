"""Each query runs a streaming job over all available data and returns its output table.

Rerunning with the same `output` resumes the job and reads only new rows. Results are independent
of batch boundaries and arrival order.
"""

from pyspark.sql import DataFrame, SparkSession

from punctual.functions.clock import DEFAULT_ZONE
from punctual.jobs.increments import KeptTable, merge_new_pings
from punctual.jobs.ingest import PINGS, append_polls, open_history, resolve_warehouse
from punctual.operators.planning import run_concurrently
from punctual.scratch import new_scratch_path
from punctual.sources.dataset import Data, Dataset, Warehouse, open_dataset
from punctual.sources.store import Store
from punctual.sources.warehouse import history_root
from punctual.streaming.feeds import FeedHealth, LiveLateness
from punctual.streaming.lateness import (
    DelayAlerts,
    LatenessPercentiles,
    LatenessWindows,
    RouteTotals,
)
from punctual.streaming.runner import merge_available_data
from punctual.streaming.vehicles import VehicleSessions, VehicleState

_POLLS_TABLE = "feed_payloads"


def _run_stream_and_read(
    table: KeptTable, data: Dataset, source_table: str, output: str | None
) -> DataFrame:
    root = output or new_scratch_path(data.spark, "stream")
    if source_table == PINGS and data.path(PINGS) is None:
        merge_new_pings(store := Store(data.spark, root), data, table.merge)
        return table.read(store)
    return table.read(
        merge_available_data(data.stream(source_table), root, table.merge)
    )


def stream_ingest(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Ingest incoming polls into the ping history of the warehouse at `output`."""
    root = history_root(output or new_scratch_path(spark, "warehouse"))
    store = merge_available_data(
        open_dataset(spark, data).stream(_POLLS_TABLE), root, append_polls
    )
    return store.read(PINGS).drop("source_name", "geom")


def stream_follow_history(
    spark: SparkSession, data: Data, output: str | None = None, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Run the live pipeline end to end: append polls to the history and update route totals.

    The history is stored in the warehouse at `output`, seeded from the dataset's pings if new.
    The totals track their progress independently and catch up between ingest batches.
    """
    data = open_dataset(spark, data)
    warehouse = resolve_warehouse(data, output)
    open_history(data, warehouse)
    table = RouteTotals(data.schedule.staged(), zone)
    totals_store = Store(spark, f"{warehouse}/totals")

    def update_totals() -> None:
        merge_new_pings(totals_store, Warehouse(spark, warehouse), table.merge)

    def ingest_and_update_totals(history: Store, polls: DataFrame) -> None:
        run_concurrently(spark, lambda: append_polls(history, polls), update_totals)

    merge_available_data(
        data.stream(_POLLS_TABLE), history_root(warehouse), ingest_and_update_totals
    )
    update_totals()
    return table.read(totals_store)


def stream_lateness(
    spark: SparkSession, data: Data, output: str | None = None, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Score live vehicles against the loaded schedule as their polls arrive."""
    data = open_dataset(spark, data)
    return _run_stream_and_read(
        LiveLateness(data.schedule.staged(), zone), data, _POLLS_TABLE, output
    )


def stream_feed_health(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    window: str = FeedHealth.window,
) -> DataFrame:
    """Count failed, empty and stale polls per source and time window."""
    return _run_stream_and_read(
        FeedHealth(window), open_dataset(spark, data), _POLLS_TABLE, output
    )


def stream_lateness_windows(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    window: str = LatenessWindows.window,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Aggregate live lateness per route and time window, including the latest window."""
    data = open_dataset(spark, data)
    table = LatenessWindows(data.schedule.staged(), zone, window)
    return _run_stream_and_read(table, data, PINGS, output)


def stream_lateness_over_time(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    window: str = LatenessPercentiles.window,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Incrementally update each route's hourly lateness distribution, with exact percentiles."""
    data = open_dataset(spark, data)
    table = LatenessPercentiles(data.schedule.staged(), zone, window)
    return _run_stream_and_read(table, data, PINGS, output)


def stream_delay_alerts(
    spark: SparkSession, data: Data, output: str | None = None, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Emit one alert for each run that is more than five minutes late in three polls."""
    data = open_dataset(spark, data)
    return _run_stream_and_read(
        DelayAlerts(data.schedule.staged(), zone), data, PINGS, output
    )


def stream_vehicle_state(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Track each vehicle's latest position for a live map."""
    return _run_stream_and_read(
        VehicleState(), open_dataset(spark, data), PINGS, output
    )


def stream_vehicle_sessions(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    gap_sec: int = VehicleSessions.gap_sec,
) -> DataFrame:
    """Sessionize pings by vehicle, splitting on gaps over `gap_sec` and including open sessions."""
    return _run_stream_and_read(
        VehicleSessions(gap_sec), open_dataset(spark, data), PINGS, output
    )
