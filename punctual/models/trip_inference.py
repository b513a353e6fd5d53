"""Infer which scheduled trip a vehicle is driving when its trip id is missing or stale.

A vehicle's unassigned pings are grouped into buckets (the `spell` column) of half an hour and a few
kilometres, which keeps groups local even if many vehicles share an id. A trip is a candidate for a
bucket if it runs that day and is scheduled at a stop in the same grid cell at about that time. Each
ping in the bucket is scored against every candidate and assigned the one that matches most of the
vehicle's pings with the most typical initial delay.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    exp,
    explode,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from punctual.functions.clock import (
    MICROS_PER_SECOND,
    local_date,
    seconds_between,
    service_date,
    to_timetable_micros,
)
from punctual.functions.geo import great_circle_m, is_valid_coordinate, map_tile_id
from punctual.operators.matching import build_monotone_timetable
from punctual.operators.ordering import time_slice
from punctual.operators.planning import exprs, join_skewed, repartition_small_input
from punctual.operators.schedule import Schedule
from punctual.operators.scoring import RUN_KEY, SCORE_COLUMNS, score_pings
from punctual.scratch import checkpoint, stage

SPELL_SEC, SPELL_DEGREES = 1800, 0.04
# A ping matches a trip within this distance of its shape and, by default, these lateness bounds.
MAX_OFFSET_M = 100
EARLIEST_SEC, LATEST_SEC = -300, 1500
# A vehicle is on a trip during a STEP_SEC window if at least MIN_PINGS pings match and advance at
# about the scheduled pace. This excludes vehicles that are stationary or going the opposite way.
STEP_SEC = 240
MIN_PINGS = 3
SLOWEST_PACE, FASTEST_PACE = 0.4, 2.0
# Parameters for weighting a candidate trip's evidence score.
USUAL_DELAY_SEC, DELAY_SPREAD_SEC = 60, 300
RESPELLED_WEIGHT = 100
OWN_TRIP_WEIGHT = 3
TAKEN_WEIGHT = 0.1

_CELL_DEGREES = 0.01
_SLOT_SEC = 600
_DECAY_SEC = 30
_DATED_TRIP_KEYS = ["trip_id", "service_date"]


def infer_trips(
    pings: DataFrame,
    schedule: Schedule,
    dates: DataFrame,
    zone: str,
    window_sec: tuple[int, int] = (EARLIEST_SEC, LATEST_SEC),
) -> DataFrame:
    """Return the most likely trip, or nulls, for each ping without a scheduled trip id.

    `dates` are the schedule's `service_dates`. A ping that reports a route is only matched to that
    route, which excludes other operators on the same street. `confidence` is the chosen trip's
    share of the evidence for all trips matching the ping. A trip matches only if the ping's
    lateness on it is within `window_sec`, so inferred lateness is always in that range.
    """
    unassigned = checkpoint(
        schedule.attach(
            pings, schedule.trips.select("trip_id"), "left_anti"
        ).selectExpr(
            "ping_id",
            "vehicle_id",
            "received_at",
            "start_date",
            "vehicle_lon",
            "vehicle_lat",
            "trip_id AS reported_trip_id",
            "nullif(route_id, '') AS reported_route_id",
        )
    )
    bucket_key = struct(
        "vehicle_id",
        "reported_route_id",
        time_slice("received_at", SPELL_SEC).alias("period"),
        map_tile_id("vehicle_lon", "vehicle_lat", SPELL_DEGREES).alias("area"),
    )
    bucketed = unassigned.filter(
        is_valid_coordinate("vehicle_lon", "vehicle_lat")
    ).withColumn("spell", bucket_key)
    # Materialise the candidates, because sharded scoring reads its input again to size the shards.
    candidates = stage(
        _candidates(bucketed, schedule, dates, zone, window_sec), "candidates"
    )
    candidate_pairs = (
        bucketed.drop("start_date", "reported_route_id")
        .join(candidates, "spell")
        .drop("spell")
    )
    offset_m = great_circle_m("vehicle_lon", "vehicle_lat", "line_lon", "line_lat")
    matches = checkpoint(
        score_pings(candidate_pairs, schedule, zone, build_monotone_timetable(schedule))
        .filter((offset_m <= MAX_OFFSET_M) & col("lateness_sec").between(*window_sec))
        .selectExpr(
            "ping_id",
            *SCORE_COLUMNS,
            "scheduled_us",
            "lateness_sec",
            "lower(trim(reported_trip_id)) = lower(trim(trip_id)) AS is_respelled",
        )
    )
    gap_sec = greatest(
        lit(0),
        seconds_between("received_at", "since"),
        seconds_between("until", "received_at"),
    )
    best_matches = (
        join_skewed(matches, _score_candidate_trips(matches, pings, zone), RUN_KEY)
        .filter(gap_sec < STEP_SEC)
        .withColumn("evidence", col("evidence") * exp(-gap_sec / _DECAY_SEC))
        .groupBy("ping_id")
        .agg(
            *exprs(
                "max(struct(evidence, trip_id, service_date, route_id, lateness_sec)) AS best",
                "max(evidence) / sum(evidence) AS confidence",
            )
        )
    )
    return unassigned.join(best_matches, "ping_id", "left").selectExpr(
        "ping_id",
        "vehicle_id",
        "received_at",
        "reported_trip_id",
        "best.trip_id AS inferred_trip_id",
        "best.route_id",
        "best.service_date",
        "best.lateness_sec",
        "confidence",
    )


def _candidates(
    pings: DataFrame,
    schedule: Schedule,
    dates: DataFrame,
    zone: str,
    window_sec: tuple[int, int],
) -> DataFrame:
    """Return each `trip_id` and `start_date` scheduled near a bucket in both space and time."""
    ping_date = local_date("received_at", zone)
    candidate_dates = when(
        col("start_date").isNull(), array(ping_date, date_sub(ping_date, 1))
    )
    visited_cells = (
        pings.withColumn(
            "service_date", explode(candidate_dates.otherwise(array("start_date")))
        )
        .select(
            *exprs("spell", "reported_route_id", "service_date"),
            *exprs(
                *(
                    f"floor(vehicle_{axis} / {_CELL_DEGREES}) {axis}"
                    for axis in ("lon", "lat")
                )
            ),
            floor(
                to_timetable_micros("received_at", "service_date", zone)
                / (_SLOT_SEC * MICROS_PER_SECOND)
            ).alias("slot"),
        )
        .distinct()
    )

    def explode_bins_sql(alias: str, low: str, high: str, width: float) -> str:
        return f"explode(sequence(floor(({low}) / {width}), floor(({high}) / {width}))) AS {alias}"

    half_cell = _CELL_DEGREES / 2
    arrival_sec = "bigint(arrival_time)"
    slots = explode_bins_sql(
        "slot", *(f"{arrival_sec} + {bound}" for bound in window_sec), _SLOT_SEC
    )
    scheduled_cells = (
        repartition_small_input(schedule.stop_times, "trip_id")
        .filter("arrival_time IS NOT NULL")
        .join(
            schedule.stops.filter(is_valid_coordinate("stop_lon", "stop_lat")),
            "stop_id",
        )
        .join(schedule.trips, "trip_id")
        .selectExpr(
            "*",
            explode_bins_sql(
                "lon",
                f"stop_lon - {half_cell}",
                f"stop_lon + {half_cell}",
                _CELL_DEGREES,
            ),
        )
        .selectExpr(
            "*",
            explode_bins_sql(
                "lat",
                f"stop_lat - {half_cell}",
                f"stop_lat + {half_cell}",
                _CELL_DEGREES,
            ),
        )
        .selectExpr("trip_id", "route_id", "service_id", "lon", "lat", slots)
    )
    return (
        visited_cells.join(scheduled_cells, ["lon", "lat", "slot"])
        .filter("nvl(reported_route_id = route_id, true)")
        .join(dates, ["service_id", "service_date"], "left_semi")
        .selectExpr("spell", "trip_id", "service_date AS start_date")
        .distinct()
    )


def _score_candidate_trips(
    matches: DataFrame, pings: DataFrame, zone: str
) -> DataFrame:
    """Return `since`, `until` and an `evidence` score per vehicle, candidate trip and date.

    A trip scores higher if the reported id matches ignoring case and padding, or if this vehicle
    reports it in other pings. It scores lower if only other vehicles report it.
    """
    reported_runs = (
        pings.withColumn("service_date", service_date(zone)).select(*RUN_KEY).distinct()
    )
    reported_trips = reported_runs.select(*_DATED_TRIP_KEYS).distinct()
    return (
        matches.groupBy(*RUN_KEY, time_slice("received_at", STEP_SEC))
        .agg(
            *exprs(
                "count(*) AS pings",
                "avg(lateness_sec) AS delay",
                "bool_or(is_respelled) AS is_respelled",
                "min(received_at) AS since",
                "max(received_at) AS until",
                "regr_slope(scheduled_us, unix_micros(received_at)) AS pace",
            )
        )
        .filter(
            f"pings >= {MIN_PINGS} AND pace BETWEEN {SLOWEST_PACE} AND {FASTEST_PACE}"
        )
        .groupBy(*RUN_KEY)
        .agg(
            *exprs(
                "sum(pings) AS pings",
                "min_by(delay, since) AS delay",
                "bool_or(is_respelled) AS is_respelled",
                "min(since) AS since",
                "max(until) AS until",
            )
        )
        .join(reported_runs.withColumn("is_own", lit(True)), list(RUN_KEY), "left")
        .join(
            reported_trips.withColumn("is_taken", lit(True)), _DATED_TRIP_KEYS, "left"
        )
        .selectExpr(
            *RUN_KEY,
            "since",
            "until",
            f"""pings * exp(-abs(delay - {USUAL_DELAY_SEC}) / {DELAY_SPREAD_SEC}) * CASE
                WHEN is_respelled THEN {RESPELLED_WEIGHT}
                WHEN is_own THEN {OWN_TRIP_WEIGHT}
                WHEN is_taken THEN {TAKEN_WEIGHT}
                ELSE 1 END AS evidence""",
        )
    )
