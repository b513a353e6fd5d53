"""Score pings by computing a vehicle's lateness against the timetable at its reported position.

A ping is *located* on its trip's shape, *bracketed* by the previous and next timed calls, and
*scored* against the arrival time interpolated between them. This is stateless and takes one join,
so the same code supports full batch, incremental and streaming jobs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from punctual.functions.clock import (
    DEFAULT_ZONE,
    MICROS_PER_SECOND,
    scheduled_micros,
    service_date,
)
from punctual.operators.locate import Points
from punctual.operators.planning import expand_struct_once, repartition_small_input
from punctual.operators.schedule import Schedule, TripShapes
from punctual.operators.timetable import Timetable
from punctual.scratch import checkpoint

# A vehicle half an hour or more off its timetable is nearly always reporting the wrong trip.
TRIM_SEC = 1800
# A vehicle is on time from one minute early to five minutes late, inclusive.
EARLY_SEC = -60
LATE_SEC = 300

# Identifies a run: one vehicle operating one trip on one service day.
RUN_KEY = ("trip_id", "service_date", "vehicle_id")
PING_ORDER = ("received_at", "ping_id")
# Columns that identify the vehicle, time and position of a scored ping.
SCORE_COLUMNS = (
    "vehicle_id",
    "trip_id",
    "route_id",
    "received_at",
    "service_date",
    "actual_fraction",
)
# Ping columns required for scoring. Spark cannot prune other columns from a shuffle into shards.
SCORING_INPUTS = (
    "ping_id",
    "received_at",
    "trip_id",
    "start_date",
    "vehicle_lon",
    "vehicle_lat",
)

_INITIAL_LOOKBACK_SEC = 900
_LOOKBACK_GROWTH_FACTOR = 100
_UNUSED_PING_COLUMNS = (
    "feed_timestamp",
    "route_id",
    "direction_id",
    "bearing",
    "speed",
    "current_stop_seq",
    "stop_id",
)


def locate_pings(
    pings: DataFrame,
    shapes: TripShapes,
    zone: str = DEFAULT_ZONE,
    pass_margin: float | None = None,
) -> DataFrame:
    """Add each ping's position along its trip's shape and its `service_date`.

    Pings of trips without a shape are dropped. The schedule's `route_id` replaces the reported one.
    Pings are located regardless of their distance from the shape.
    """
    return _with_service_date(
        shapes.locate(_points(pings, ["ping_id"], pass_margin)), zone
    )


def bracket_pings(
    pings: DataFrame,
    schedule: Schedule,
    timetable: Timetable,
    zone: Column | str = DEFAULT_ZONE,
    trips: DataFrame | None = None,
    ping_key: Sequence[str] = ("ping_id",),
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return all located pings with their `prev_call` and `next_call` from `timetable`."""
    points = _points(pings, ping_key, columns=columns)
    return _with_service_date(
        schedule.locate_between_calls(points, timetable, trips), zone
    )


def _points(
    pings: DataFrame,
    ping_key: Sequence[str],
    pass_margin: float | None = None,
    columns: Sequence[str] = ("*",),
) -> Points:
    rows = (
        repartition_small_input(pings, *ping_key)
        .select(*columns)
        .drop(*_UNUSED_PING_COLUMNS)
    )
    return Points(rows, "vehicle_lon", "vehicle_lat", ping_key, pass_margin)


def _with_service_date(located: DataFrame, zone: Column | str) -> DataFrame:
    renamed = located.withColumnRenamed("fraction", "actual_fraction")
    return renamed.withColumn("service_date", service_date(zone))


def interpolated_micros() -> Column:
    """Interpolate a bracketed ping's scheduled time, in microseconds since service day midnight."""
    return expr(f"""prev_call.arrival_time * {MICROS_PER_SECOND}L + bigint(rint(
            (actual_fraction - prev_call.fraction) / (next_call.fraction - prev_call.fraction)
            * ((bigint(next_call.arrival_time) - prev_call.arrival_time) * {MICROS_PER_SECOND})
        ))""")


def lateness_micros(
    day: Column | str, offset_micros: Column, zone: Column | str
) -> Column:
    """Return `received_at` minus the scheduled time on `day`, in microseconds."""
    return unix_micros("received_at") - scheduled_micros(day, offset_micros, zone)


def with_lateness(bracketed: DataFrame, zone: Column | str = DEFAULT_ZONE) -> DataFrame:
    """Add the scheduled time at each ping's position and the ping's lateness against it.

    `scheduled_us` is relative to the service day's midnight. `lateness_us` and `lateness_sec` are
    positive for a late vehicle. All are null unless the ping has a timed call on both sides.
    """
    interpolated = struct(interpolated_micros().alias("scheduled_us"))
    lateness = lateness_micros("service_date", col("scheduled_us"), zone)
    return (
        bracketed.select("*", expand_struct_once(interpolated))
        .select("*", expand_struct_once(struct(lateness.alias("lateness_us"))))
        .selectExpr("*", f"lateness_us / {MICROS_PER_SECOND} AS lateness_sec")
    )


def score_pings(
    pings: DataFrame,
    schedule: Schedule,
    zone: Column | str = DEFAULT_ZONE,
    timetable: Timetable | None = None,
    trips: DataFrame | None = None,
    ping_key: Sequence[str] = ("ping_id",),
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return the pings between two timed calls of their trip, with their untrimmed lateness.

    Only arrival times are used, so a scheduled layover appears as lateness. `timetable` and `trips`
    override the schedule's `timed_calls` and `shaped_trips`, and `zone` may be a column of `trips`.
    Only the ping columns listed in `columns` are retained.
    """
    timetable = timetable or schedule.timed_calls
    bracketed = bracket_pings(
        pings, schedule, timetable, zone, trips, ping_key, columns
    )
    return with_lateness(bracketed, zone).filter("lateness_us IS NOT NULL")


def score_latest_pings(
    pings: DataFrame, schedule: Schedule, limit: int, zone: str
) -> DataFrame:
    """Return the `limit` most recently received scored pings, newest first.

    The lookback window expands from the newest ping until it yields enough rows or covers the full
    history. Older pings cannot change the result, so usually only the newest files are read.
    """
    schedule = schedule.staged()
    time_bounds = (unix_micros(agg("received_at")) for agg in (F.min, F.max))
    min_us, max_us = pings.agg(*time_bounds).first()
    newest_first = [desc(name) for name in PING_ORDER]
    lookback_us = _INITIAL_LOOKBACK_SEC * MICROS_PER_SECOND
    while True:
        cutoff_us = max(min_us, max_us - lookback_us) if max_us is not None else None
        recent_pings = pings.filter(
            col("received_at") >= timestamp_micros(lit(cutoff_us))
        )
        scored = checkpoint(
            score_pings(recent_pings, schedule, zone).orderBy(newest_first).limit(limit)
        )
        if cutoff_us == min_us or scored.count() == limit:
            return scored.orderBy(newest_first)
        lookback_us *= _LOOKBACK_GROWTH_FACTOR


def trim_outliers(scored: DataFrame, limit_sec: float = TRIM_SEC) -> DataFrame:
    """Filter out pings whose absolute lateness is `limit_sec` or more."""
    return scored.filter(F.abs("lateness_us") < round(limit_sec * MICROS_PER_SECOND))
