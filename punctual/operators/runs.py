"""Operators for runs. A run is one vehicle operating one trip on one service day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from punctual.functions.clock import DEFAULT_ZONE
from punctual.operators.ordering import is_skewed, group_consecutive_states
from punctual.operators.planning import exprs
from punctual.operators.schedule import Schedule
from punctual.operators.scoring import RUN_KEY, bracket_pings

# Distance thresholds along the shape below which a vehicle is at, or approaching, a stop.
AT_STOP_M = 30
INCOMING_M = 150


def with_stop_distances(pings: DataFrame, schedule: Schedule) -> DataFrame:
    """Locate pings and add distances to adjacent calls, timed or not: `from_prev_m`, `to_next_m`."""
    return bracket_pings(
        pings, schedule, schedule.timetable("distance_meters")
    ).selectExpr(
        "*",
        "distance_meters - prev_call.distance_meters AS from_prev_m",
        "next_call.distance_meters - distance_meters AS to_next_m",
    )


def status_by_distance(
    stopped_m: float = AT_STOP_M, incoming_m: float = INCOMING_M
) -> Column:
    """Return the stop status of a `with_stop_distances` row, or null if its trip has no calls."""
    return expr(
        f"""CASE WHEN least(from_prev_m, to_next_m) < {stopped_m} THEN 'STOPPED_AT'
                 WHEN to_next_m < {incoming_m} THEN 'INCOMING_AT'
                 WHEN coalesce(from_prev_m, to_next_m) IS NOT NULL THEN 'IN_TRANSIT_TO' END"""
    )


def summarize_runs(scored_pings: DataFrame) -> DataFrame:
    """Return each run's first and last ping time and lateness, and fraction of shape covered."""
    ping_struct = "struct(received_at, ping_id, lateness_sec)"
    return (
        scored_pings.groupBy(*RUN_KEY, "route_id")
        .agg(
            *exprs(
                "count(*) AS pings",
                f"min({ping_struct}) AS opening",
                f"max({ping_struct}) AS closing",
                "max(actual_fraction) - min(actual_fraction) AS covered",
            )
        )
        .selectExpr(
            *RUN_KEY,
            "route_id",
            "pings",
            "opening.received_at AS first_seen",
            "closing.received_at AS last_seen",
            "opening.lateness_sec AS start_lateness_sec",
            "closing.lateness_sec AS end_lateness_sec",
            "covered",
        )
    )


def detect_stop_visits(
    pings: DataFrame,
    schedule: Schedule,
    within_m: float = AT_STOP_M,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Group a run's consecutive pings at the same call into one visit row with its `stop_id`.

    Each ping is matched to the nearer adjacent call, with ties broken by lowest stop sequence.
    """
    deduplicated_calls = (
        schedule.calls.groupBy("trip_id", "distance_meters")
        .agg(expr("min(struct(stop_sequence, stop_id, fraction)) AS earliest"))
        .select("*", "earliest.*")
    )
    timetable = schedule.timetable(
        "stop_id", "distance_meters", among=deduplicated_calls
    )

    def candidate_sql(call_col: str) -> str:
        distance = f"abs({call_col}.distance_meters - distance_meters)"
        call_struct = f"struct({call_col}.stop_sequence, {call_col}.stop_id)"
        return f"if({distance} < {within_m}, struct({distance} AS gap, {call_struct} AS at_call), NULL)"

    pings_with_call = bracket_pings(pings, schedule, timetable, zone).selectExpr(
        "*",
        f"least({candidate_sql('prev_call')}, {candidate_sql('next_call')}).at_call AS at_call",
    )
    has_skew = is_skewed(pings, "vehicle_id")
    visits = group_consecutive_states(
        pings_with_call, [*RUN_KEY, "route_id"], "at_call", crowded=has_skew
    )
    return visits.filter("at_call IS NOT NULL").selectExpr(
        "* EXCEPT (at_call)", "at_call.*"
    )
