"""Monotonic map matching, for shapes that pass the same place twice and for position jumps.

Nearest-point projection is wrong at the end of a loop, on the return leg along the same street,
and after a bad GPS fix. Here every nearby pass of the line is a candidate, and candidates are
chosen so that as many points as possible move forward. Those points are the sequence's *anchors*.

A vehicle is in one place at a time, so anchor selection uses only one point per second. Its input
thus scales with a run's duration, not its row count, and no run is ever split. All points are then
placed between their adjacent anchors: in the same pass, or by a join for very large runs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    desc,
    expr,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from punctual.functions.clock import DEFAULT_ZONE, service_date
from punctual.functions.geo import great_circle_m
from punctual.functions.monotone import match_sequences, with_anchors
from punctual.operators.ordering import time_slice
from punctual.operators.planning import expand_struct_once, join_skewed
from punctual.operators.schedule import Schedule
from punctual.operators.scoring import PING_ORDER, RUN_KEY, locate_pings, with_lateness
from punctual.operators.timetable import Timetable
from punctual.scratch import checkpoint, stage

# A pass within this many degrees (about 50 m) of the minimum distance is a candidate match.
PASS_MARGIN = 0.0005
# A ping further than this from its shape gives no usable position along it.
MAX_OFFSET_M = 200
# Sequences with more rows than this are not collected into a single task.
LONG_SEQUENCE_ROWS = 20_000


def build_monotone_timetable(schedule: Schedule) -> Timetable:
    """Like `Schedule.timed_calls`, but put a loop's last call at its end and drop unmatched calls."""
    # For anchor selection, untimed calls are deduplicated by stop.
    tick_sql = (
        "struct(arrival_time, if(arrival_time IS NULL, stop_id, '') AS stop_id) AS tick"
    )
    calls = schedule.locate_calls(PASS_MARGIN).selectExpr(
        *schedule.trip_key, "stop_sequence", "arrival_time", "passes", tick_sql
    )
    matched = _match_to_anchors(
        calls, schedule.trip_key, ["stop_sequence"], schedule.stop_times
    )
    timed_calls = matched.filter("fraction IS NOT NULL AND arrival_time IS NOT NULL")
    return schedule.timetable("arrival_time", among=timed_calls)


def score_in_order(
    pings: DataFrame, schedule: Schedule, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return located pings with `nearest_fraction`, monotonic `actual_fraction` and lateness.

    `is_anchor` is false where the reported position was rejected. The fraction is then
    interpolated in time between the adjacent anchors, and is null if either is missing.
    """
    offset_m = great_circle_m("vehicle_lon", "vehicle_lat", "line_lon", "line_lat")
    located = locate_pings(pings, schedule, zone, pass_margin=PASS_MARGIN).select(
        *RUN_KEY,
        "route_id",
        *PING_ORDER,
        time_slice("received_at", 1).alias("tick"),
        col("actual_fraction").alias("nearest_fraction"),
        when(offset_m <= MAX_OFFSET_M, col("passes"))
        .otherwise(array())
        .alias("passes"),
    )
    dated_pings = pings.withColumn("service_date", service_date(zone))
    prev_micros, next_micros = (
        f"unix_micros({side}.received_at)" for side in ("behind", "ahead")
    )
    weight = (
        f"(unix_micros(received_at) - {prev_micros}) / ({next_micros} - {prev_micros})"
    )
    interpolated = (
        f"behind.fraction + greatest({weight}, 0) * (ahead.fraction - behind.fraction)"
    )
    matched = _match_to_anchors(located, RUN_KEY, PING_ORDER, dated_pings).selectExpr(
        *(*RUN_KEY, "route_id", *PING_ORDER, "nearest_fraction"),
        "fraction IS NOT NULL AS is_anchor",
        f"nvl(fraction, {interpolated}) AS actual_fraction",
    )
    return with_lateness(
        schedule.bracket(matched, build_monotone_timetable(schedule), pings), zone
    )


def _match_to_anchors(
    points: DataFrame, keys: Sequence[str], order: Sequence[str], source: DataFrame
) -> DataFrame:
    """Replace `tick` with the anchors `behind` and `ahead`, and a pass between them as `fraction`.

    Sequence sizes come from the upstream `source`, to avoid locating points just to count them.
    """
    row_counts = source.groupBy(xxhash64(*keys).alias("sequence_hash")).count()
    long_sequences = stage(
        row_counts.filter(col("count") > LONG_SEQUENCE_ROWS), "long-sequences"
    )
    points = points.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, "tick"))
    )
    if long_sequences.isEmpty():
        anchored = _anchor_in_one_pass(points, keys, order)
    else:
        points, join_condition = checkpoint(points), xxhash64(*keys) == col(
            "sequence_hash"
        )
        regular, skewed = (
            points.join(long_sequences, join_condition, how)
            for how in ("left_anti", "left_semi")
        )
        anchored = _anchor_in_one_pass(regular, keys, order)
        anchored = anchored.unionByName(_anchor_by_join(skewed, keys, order))
    is_between_anchors = (
        "pass -> pass BETWEEN nvl(behind.fraction, pass) AND nvl(ahead.fraction, pass)"
    )
    return anchored.selectExpr(
        "*", f"array_min(filter(passes, {is_between_anchors})) AS fraction"
    )


def _anchor_in_one_pass(
    points: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    sorted_points = (
        points.repartition(*keys)
        .sortWithinPartitions(xxhash64(*keys), *keys, *order, "tick", "passes")
        .withColumn("tick", col("tick").cast("string"))
    )
    anchor_type = StructType([points.schema[order[0]]]).add("fraction", "double")
    schema = (
        StructType([*sorted_points.schema])
        .add("behind", anchor_type)
        .add("ahead", anchor_type)
        .toNullable()
    )
    return sorted_points.mapInArrow(partial(with_anchors, keys, order[0]), schema).drop(
        "tick"
    )


def _anchor_by_join(
    points: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    representative = F.min(
        struct(expr("size(passes) = 0 AS is_lost"), *order, "passes")
    )
    point = struct(*(f"first.{name}" for name in order), "tick", "first.passes")
    matched_fractions = arrow_udf(match_sequences, "array<double>")("points.passes")
    anchor = when(col("fraction").isNotNull(), struct(order[0], "fraction"))
    window = Window.partitionBy(*keys)
    preceding = window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    following = window.orderBy(*map(desc, order)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tick_anchors = (
        points.groupBy(*keys, "tick")
        .agg(representative.alias("first"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(point)).alias("points"))
        .select("*", expand_struct_once(struct(matched_fractions.alias("fraction"))))
        .selectExpr(*keys, "inline(arrays_zip(points, fraction))")
        .select(*keys, "points.*", "fraction")
        .select(
            *keys, "tick", F.max(anchor).over(preceding), F.min(anchor).over(following)
        )
        .toDF(*keys, "tick", "behind", "ahead")
    )
    return join_skewed(points, tick_anchors, [*keys, "tick"]).drop("tick")
