"""Timetable queries and comparisons of scheduled and observed service."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from punctual.functions.clock import (
    DEFAULT_ZONE,
    MICROS_PER_SECOND,
    local_date,
    service_date,
)
from punctual.functions.geo import great_circle_m
from punctual.operators.ordering import with_previous_row
from punctual.operators.planning import exprs, repartition_to_all_cores
from punctual.operators.schedule import PROGRESS_COLUMNS, summarize_shapes, stop_points
from punctual.operators.scoring import interpolated_micros
from punctual.operators.service import expand_trips_by_date, service_dates
from punctual.operators.thinning import simplify_shape_vertices
from punctual.scratch import new_scratch_path
from punctual.sources.dataset import Data, open_dataset
from punctual.sources.store import Store


def stops_geom(spark: SparkSession, data: Data) -> DataFrame:
    """Return the longitude, latitude, name and parent station of stops with valid coordinates."""
    return stop_points(open_dataset(spark, data)["stops"]).select(
        "stop_id", "geom.lon", "geom.lat", "stop_name", "parent_station"
    )


def shapes_geom(spark: SparkSession, data: Data) -> DataFrame:
    """Return each shape's vertex count, endpoints, geodesic length and whether it is closed."""
    return summarize_shapes(open_dataset(spark, data)["shapes"]).selectExpr(
        "shape_id",
        "n_points",
        "start.lon AS start_lon",
        "start.lat AS start_lat",
        "end.lon AS end_lon",
        "end.lat AS end_lat",
        "length_m",
        "start_lon = end_lon AND start_lat = end_lat AS is_closed",
    )


def shape_simplify(
    spark: SparkSession, data: Data, tolerance: float = 0.0001
) -> DataFrame:
    """Simplify each shape for map display, staying within `tolerance` degrees of the original."""
    return simplify_shape_vertices(open_dataset(spark, data)["shapes"], tolerance)


def untimed_call_times(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate missing arrival times for located calls, using the same method as scoring.

    Publishers often give times only for major stops. The others are interpolated by position along
    the shape, and `estimated_sec` is null unless there is a timed call on both sides.
    """
    schedule = open_dataset(spark, data).schedule
    untimed_calls = schedule.calls.filter("arrival_time IS NULL").selectExpr(
        "trip_id", "stop_sequence", "stop_id", "fraction AS actual_fraction"
    )
    return schedule.bracket(untimed_calls, schedule.timed_calls).select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        (interpolated_micros() / MICROS_PER_SECOND).alias("estimated_sec"),
    )


def schedule_anomalies(
    spark: SparkSession, data: Data, backwards_m: float = 1, offset_m: float = 100
) -> DataFrame:
    """Find calls that distort lateness: out of order in time or position, or far from the shape."""
    data = open_dataset(spark, data)
    call_key = ["trip_id", "stop_sequence"]

    def with_previous_call(calls: DataFrame, column: str) -> DataFrame:
        return with_previous_row(calls, ["trip_id"], ["stop_sequence"], [column])

    time_anomalies = (
        with_previous_call(
            data["stop_times"].filter("arrival_time IS NOT NULL"), "arrival_time"
        )
        .withColumn("amount", expr("double(previous.arrival_time) - arrival_time"))
        .selectExpr(*call_key, "'time_backwards' AS problem", "stop_id", "amount")
        .filter("amount > 0")
    )
    deviations = {
        "position_backwards": expr("previous.distance_meters - distance_meters"),
        "far_from_shape": great_circle_m(
            "stop_lon", "stop_lat", "line_lon", "line_lat"
        ),
    }
    position_anomalies = (
        with_previous_call(data.schedule.locate_calls(), "distance_meters")
        .withColumns(deviations)
        .unpivot([*call_key, "stop_id"], list(deviations), "problem", "amount")
        .filter(f"amount > if(problem = 'far_from_shape', {offset_m}, {backwards_m})")
    )
    return time_anomalies.unionByName(position_anomalies)


def service_days(
    spark: SparkSession, data: Data, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return one row per trip and service date, based on the calendar and its exceptions."""
    data = open_dataset(spark, data)
    dates = service_dates(data["calendar"], data["calendar_dates"], first, last)
    return expand_trips_by_date(data["trips"], dates)


def scheduled_service(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize scheduled trips, span, total running time and peak vehicles per route and day.

    Trips are pre-aggregated into start and end counts per second before the join to service dates
    fans them out. The peak is the maximum running total of starts minus ends.
    """
    data = open_dataset(spark, data)
    totals = exprs("sum(starts) AS starts", "sum(ends) AS ends")
    events = (
        data["stop_times"]
        .filter("arrival_time IS NOT NULL")
        .groupBy("trip_id")
        .agg(*exprs("min(arrival_time) AS start_sec", "max(arrival_time) AS end_sec"))
        .join(data["trips"], "trip_id")
        .selectExpr(
            "*", "stack(2, start_sec, 1, 0, end_sec, 0, 1) AS (second, starts, ends)"
        )
        .groupBy("route_id", "service_id", "second")
        .agg(*totals)
    )
    route_day_key = ["route_id", "service_date"]
    active_trips = F.sum(expr("starts - ends")).over(
        Window.partitionBy(*route_day_key).orderBy("second")
    )
    return (
        repartition_to_all_cores(events, "route_id", "second")
        .join(service_dates(data["calendar"], data["calendar_dates"]), "service_id")
        .groupBy(*route_day_key, "second")
        .agg(*totals)
        .withColumn("under_way", active_trips)
        .groupBy(*route_day_key)
        .agg(
            *exprs(
                "sum(starts) AS trips",
                "min(second) AS first_sec",
                "max(second) AS last_sec",
                "sum((ends - starts) * second) AS service_sec",
                "max(under_way) AS peak_trips",
            )
        )
    )


def service_delivery(
    spark: SparkSession, data: Data, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count scheduled, delivered, missed and unscheduled trips per route and day.

    The first and last dates in the ping history are excluded because they are partial days.
    """
    data = open_dataset(spark, data)
    date_bounds = (
        local_date(agg_func("received_at"), zone) for agg_func in (F.min, F.max)
    )
    min_date, max_date = data.pings.agg(*date_bounds).first()
    if min_date is None:
        min_date = max_date = date.today()
    start_date = min_date + timedelta(days=1)
    end_date = max_date - timedelta(days=1)

    run_key = ["route_id", "service_date", "trip_id"]
    scheduled = service_days(spark, data, start_date, end_date).selectExpr(
        *run_key, "true AS is_plan"
    )
    observed = (
        data.pings.select("trip_id", service_date(zone).alias("service_date"))
        .distinct()
        .filter(col("service_date").between(start_date, end_date))
        .join(data["trips"], "trip_id")
        .selectExpr(*run_key, "false AS is_plan")
    )
    return (
        scheduled.union(observed)
        .groupBy(*run_key)
        .agg(*exprs("bool_or(is_plan) AS planned", "bool_or(NOT is_plan) AS seen"))
        .groupBy("route_id", "service_date")
        .agg(
            *exprs(
                "count_if(planned) AS scheduled",
                "count_if(planned AND seen) AS delivered",
                "count_if(NOT seen) AS missed",
                "count_if(NOT planned) AS unscheduled",
            )
        )
    )
