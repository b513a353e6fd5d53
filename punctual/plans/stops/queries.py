"""Stop-level reports based on arrival times interpolated between pings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from punctual.functions.clock import DEFAULT_ZONE, seconds_between
from punctual.operators.arrivals import (
    observed_arrivals,
    filter_plausible_arrivals,
    build_traversals,
)
from punctual.operators.ordering import is_skewed, with_previous_row
from punctual.operators.planning import exprs
from punctual.operators.runs import AT_STOP_M, detect_stop_visits
from punctual.operators.schedule import stop_places
from punctual.operators.scoring import EARLY_SEC, LATE_SEC, RUN_KEY
from punctual.operators.transfers import count_connections
from punctual.sources.dataset import Data, Dataset, open_dataset


def _get_observed_arrivals(data: Dataset, zone: str) -> DataFrame:
    return observed_arrivals(data.pings, data.schedule, zone)


def stop_arrivals(
    spark: SparkSession, data: Data, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each run's observed arrival time and delay at each stop, including outliers."""
    return _get_observed_arrivals(open_dataset(spark, data), zone).select(
        *RUN_KEY, "stop_sequence", "route_id", "stop_id", "observed_at", "delay_sec"
    )


def dwell_times(
    spark: SparkSession,
    data: Data,
    within_m: float = AT_STOP_M,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Aggregate observed dwell times per route and stop.

    Dwell time runs from a visit's first ping to its last, so it is 0 for a single-poll visit.
    """
    data = open_dataset(spark, data)
    dwell_sec = seconds_between("started_at", "ended_at")
    return (
        detect_stop_visits(data.pings, data.schedule, within_m, zone)
        .groupBy("route_id", "stop_id")
        .agg(
            count("*").alias("visits"),
            avg(dwell_sec).alias("mean_dwell_sec"),
            F.max(dwell_sec).alias("max_dwell_sec"),
        )
    )


def headway_regularity(
    spark: SparkSession,
    data: Data,
    max_headway_sec: int = 3600,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Compute headway statistics and expected rider wait time per route and stop.

    A headway is bunched if it is under a quarter of the scheduled headway. Irregular headways raise
    the expected wait above half the mean, since more riders arrive during long gaps.
    """
    data = open_dataset(spark, data)
    arrivals = with_previous_row(
        filter_plausible_arrivals(_get_observed_arrivals(data, zone)),
        keys=["route_id", "stop_id", "service_date"],
        order=["observed_at", "trip_id", "vehicle_id", "stop_sequence"],
        values=["observed_sec", "trip_id", "arrival_time"],
        slice_sec=3600,
        crowded=is_skewed(data.pings, "trip_id"),
    )
    return (
        arrivals.selectExpr(
            "*",
            "observed_sec - previous.observed_sec AS gap",
            "abs(bigint(arrival_time) - previous.arrival_time) AS planned_gap",
        )
        .filter(f"trip_id != previous.trip_id AND gap <= {max_headway_sec}")
        .groupBy("route_id", "stop_id")
        .agg(
            *exprs(
                "count(*) AS headways",
                "count_if(4 * gap < planned_gap) AS bunched",
                "avg(gap) AS mean_headway_sec",
                "try_divide(sum(gap * gap), 2 * sum(gap)) AS expected_wait_sec",
            )
        )
    )


def transfer_reliability(
    spark: SparkSession,
    data: Data,
    min_wait_sec: int = 120,
    max_wait_sec: int = 600,
    walk_sec: int = 60,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Compute the success rate of scheduled connections between pairs of routes.

    Two arrivals at one place form a connection if the second is scheduled `min_wait_sec` to
    `max_wait_sec` after the first. It succeeds if the second is observed at least `walk_sec` later.
    """
    data = open_dataset(spark, data)
    arrivals = filter_plausible_arrivals(_get_observed_arrivals(data, zone)).join(
        stop_places(data["stops"]), "stop_id"
    )
    counts = count_connections(arrivals, min_wait_sec, max_wait_sec, walk_sec)
    return counts.selectExpr("*", "made / connections AS made_share")
