"""Per-ping attributes that sparse feeds omit, derived from position and schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_divide

from punctual.functions.clock import DEFAULT_ZONE, seconds_between
from punctual.functions.geo import great_circle_m, is_finite, planar_bearing
from punctual.operators.ordering import (
    is_skewed,
    group_consecutive_states,
    with_previous_row,
)
from punctual.operators.planning import exprs, union_all
from punctual.operators.proximity import find_nearest_stops
from punctual.operators.runs import (
    AT_STOP_M,
    INCOMING_M,
    with_stop_distances,
    status_by_distance,
)
from punctual.operators.schedule import valid_shape_vertices
from punctual.operators.scoring import RUN_KEY, bracket_pings, locate_pings
from punctual.sources.dataset import Data, open_dataset

# Use the vehicle's timestamp for movement when available, since polls can repeat a report.
_REPORTED_AT = "coalesce(vehicle_timestamp, received_at) AS reported_at"
_REPORT_ORDER = ("reported_at", "ping_id")


def ping_fractions(
    spark: SparkSession, data: Data, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each ping's progress along the shape and service date, for trips with a shape."""
    data = open_dataset(spark, data)
    return locate_pings(data.pings, data.trip_shapes, zone).select(
        "ping_id",
        "trip_id",
        "route_id",
        "shape_id",
        "service_date",
        "actual_fraction",
        "distance_meters",
    )


def ping_brackets(spark: SparkSession, data: Data) -> DataFrame:
    """Return each located ping with its previous and next timed calls, if any."""
    data = open_dataset(spark, data)
    field_aliases = {
        "stop_sequence": "sequence",
        "fraction": "frac",
        "arrival_time": "arrival",
    }
    return bracket_pings(
        data.pings, data.schedule, data.schedule.timed_calls
    ).selectExpr(
        "ping_id",
        "trip_id",
        "actual_fraction",
        *(
            f"{prefix}_call.{field} AS {prefix}_{alias}"
            for prefix in ("prev", "next")
            for field, alias in field_aliases.items()
        ),
    )


def current_stop(spark: SparkSession, data: Data) -> DataFrame:
    """Return the last call, timed or untimed, that each located ping has passed."""
    data = open_dataset(spark, data)
    return bracket_pings(
        data.pings, data.schedule, data.schedule.timetable("stop_id")
    ).select("ping_id", "trip_id", "prev_call.stop_id", "prev_call.stop_sequence")


def current_status(
    spark: SparkSession,
    data: Data,
    stopped_m: float = AT_STOP_M,
    incoming_m: float = INCOMING_M,
) -> DataFrame:
    """Classify located pings as at, approaching or between stops by distance along the shape."""
    data = open_dataset(spark, data)
    return with_stop_distances(data.pings, data.schedule).select(
        "ping_id",
        "from_prev_m",
        "to_next_m",
        status_by_distance(stopped_m, incoming_m).alias("derived_status"),
        col("current_status").alias("reported_status"),
    )


def derived_speed(
    spark: SparkSession, data: Data, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute speed along the shape since the run's previous report, without removing outliers."""
    data = open_dataset(spark, data)
    pings = data.pings.selectExpr("*", _REPORTED_AT)
    lag_columns = ["reported_at", "distance_meters"]
    located = locate_pings(pings, data.trip_shapes, zone).select(
        "ping_id", *RUN_KEY, *lag_columns
    )
    skewed = is_skewed(pings, "vehicle_id", "reported_at")
    distance_m = expr("distance_meters - previous.distance_meters")
    elapsed_sec = seconds_between("previous.reported_at", "reported_at")
    return with_previous_row(
        located, RUN_KEY, _REPORT_ORDER, lag_columns, crowded=skewed
    ).select(
        "ping_id",
        "vehicle_id",
        "trip_id",
        "service_date",
        distance_m.alias("moved_m"),
        elapsed_sec.alias("elapsed_sec"),
        try_divide(distance_m, elapsed_sec).alias("speed_mps"),
    )


def derived_bearing(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the bearing from each vehicle's previous report. No trip id is required."""
    position_columns = ["vehicle_lon", "vehicle_lat"]
    pings = open_dataset(spark, data).pings.selectExpr("*", _REPORTED_AT)
    reports = with_previous_row(
        pings.filter(is_finite(*position_columns)).select(
            "vehicle_id", *_REPORT_ORDER, *position_columns
        ),
        keys=["vehicle_id"],
        order=_REPORT_ORDER,
        values=["ping_id", *position_columns],
        crowded=is_skewed(pings, "vehicle_id", "reported_at"),
    )
    bearing = planar_bearing(
        "previous.vehicle_lon", "previous.vehicle_lat", *position_columns
    )
    return reports.select(
        *exprs("ping_id", "vehicle_id", "previous.ping_id AS prev_ping_id"),
        bearing.alias("bearing_deg"),
    )


def off_route_episodes(
    spark: SparkSession,
    data: Data,
    offset_m: float = 100,
    min_pings: int = 3,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Find consecutive pings far from the trip's shape, indicating a detour or a wrong trip id."""
    data = open_dataset(spark, data)
    offset = great_circle_m("vehicle_lon", "vehicle_lat", "line_lon", "line_lat")
    located = locate_pings(data.pings, data.trip_shapes, zone).withColumns(
        {"max_offset_m": offset, "is_off": offset > offset_m}
    )
    skewed = is_skewed(data.pings, "vehicle_id")
    return (
        group_consecutive_states(
            located, RUN_KEY, "is_off", ["max_offset_m"], crowded=skewed
        )
        .filter(f"is_off AND pings >= {min_pings}")
        .select(
            "first_ping_id",
            "vehicle_id",
            "trip_id",
            "service_date",
            "started_at",
            "ended_at",
            "pings",
            "max_offset_m",
        )
    )


def nearest_stop(spark: SparkSession, data: Data, radius_m: float = 100) -> DataFrame:
    """Find the nearest platform within `radius_m` of each ping. No trip id is required."""
    data = open_dataset(spark, data)
    return find_nearest_stops(
        data.pings, data["stops"].filter("nvl(location_type, 0) = 0"), radius_m
    )


def spatial_filter(
    spark: SparkSession,
    data: Data,
    west: float = -120.94,
    south: float = 36.04,
    east: float = -120.90,
    north: float = 36.08,
) -> DataFrame:
    """Return the pings, stops and shapes whose bounding box intersects the given bounds."""
    data = open_dataset(spark, data)

    def get_point_bounds(df: DataFrame, kind: str, lon: str, lat: str) -> DataFrame:
        return df.filter(is_finite(lon, lat)).selectExpr(
            f"'{kind}' AS kind",
            f"string({kind}_id) AS object_id",
            *(
                f"{lon} AS min_lon",
                f"{lat} AS min_lat",
                f"{lon} AS max_lon",
                f"{lat} AS max_lat",
            ),
        )

    bounds_exprs = (
        f"{agg_func}(shape_pt_{axis}) AS {agg_func}_{axis}"
        for agg_func in ("min", "max")
        for axis in ("lon", "lat")
    )
    shapes = (
        valid_shape_vertices(data["shapes"])
        .groupBy(*exprs("'shape' AS kind", "shape_id AS object_id"))
        .agg(*exprs(*bounds_exprs))
    )
    pings = get_point_bounds(data.pings, "ping", "vehicle_lon", "vehicle_lat")
    stops = get_point_bounds(data["stops"], "stop", "stop_lon", "stop_lat")
    return union_all([pings, stops, shapes]).filter(
        (col("max_lon") >= west)
        & (col("min_lon") <= east)
        & (col("max_lat") >= south)
        & (col("min_lat") <= north)
    )
