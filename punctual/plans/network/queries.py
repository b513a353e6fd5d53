"""Schedule graph queries. A *place* is a stop's station, or the stop itself if it has none."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc

from punctual.operators.graph import compute_min_rides, find_root_stops
from punctual.operators.proximity import cluster_stops
from punctual.operators.reach import find_earliest_arrivals
from punctual.operators.schedule import stop_places
from punctual.operators.service import expand_trips_by_date, service_dates
from punctual.scratch import stage
from punctual.sources.dataset import Data, open_dataset


def station_roots(spark: SparkSession, data: Data) -> DataFrame:
    """Resolve each stop's root station and flag broken parent chains."""
    return find_root_stops(open_dataset(spark, data)["stops"])


def stop_clusters(spark: SparkSession, data: Data, radius_m: float = 100) -> DataFrame:
    """Find interchanges: platforms, entrances and duplicate stops linked within `radius_m`."""
    return cluster_stops(open_dataset(spark, data)["stops"], radius_m)


def rides_from_main_route(
    spark: SparkSession, data: Data, route_id: str | None = None
) -> DataFrame:
    """Return the minimum ride count from a route to each served place, or null if unreachable.

    Defaults to the route with the most trips. Times and calendars are ignored.
    """
    data = open_dataset(spark, data)
    trips = data["trips"].select("trip_id", "route_id")
    if route_id is None:
        top_route = (
            trips.groupBy("route_id").count().orderBy(desc("count"), "route_id").first()
        )
        route_id = top_route and top_route.route_id

    calls = stage(
        data["stop_times"]
        .join(stop_places(data["stops"]), "stop_id")
        .join(trips, "trip_id")
        .select("route_id", "trip_id", "stop_sequence", "place_id"),
        "calls",
    )
    min_rides = compute_min_rides(
        calls.drop("route_id"), calls.filter(col("route_id") == route_id)
    )
    route_counts = calls.groupBy("place_id").agg(
        count_distinct("route_id").alias("routes")
    )
    return route_counts.join(min_rides, "place_id", "left").select(
        "place_id", "rides", "routes"
    )


def station_reach(
    spark: SparkSession,
    data: Data,
    day: date = date(2026, 11, 2),
    start_sec: int = 7 * 3600,
    end_sec: int = 9 * 3600,
) -> DataFrame:
    """Return the earliest scheduled arrival at every place reachable from each station.

    Journeys start at `start_sec` on `day` and must end by `end_sec`. Transfers take zero time.
    """
    data = open_dataset(spark, data)
    dates = service_dates(data["calendar"], data["calendar_dates"], day, day)
    calls = (
        data["stop_times"]
        .join(expand_trips_by_date(data["trips"], dates), "trip_id", "left_semi")
        .join(stop_places(data["stops"]), "stop_id")
        .select(
            "trip_id", "stop_sequence", "place_id", "arrival_time", "departure_time"
        )
    )
    stations = (
        data["stops"].filter("location_type = 1").selectExpr("stop_id AS origin_id")
    )
    return find_earliest_arrivals(calls, stations, start_sec, end_sec)
