"""Reconstruct actual stop arrivals by interpolating between vehicle pings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, timestamp_seconds

from punctual.functions.clock import (
    DEFAULT_ZONE,
    MICROS_PER_SECOND,
    floor_div,
    scheduled_micros,
)
from punctual.operators.ordering import (
    is_skewed,
    with_previous_row,
    with_previous_row_within,
)
from punctual.operators.schedule import Schedule
from punctual.operators.scoring import PING_ORDER, RUN_KEY, TRIM_SEC, locate_pings

# Interpolation is unreliable between pings that are further apart than this.
MAX_STEP_SEC = 120
MAX_STEP_M = 2000

# Prevents a crossing exactly on a second boundary from rounding down to the previous second.
_ROUNDING_EPSILON_US = 1e-4
_CALLS_PER_CELL = 4


def observed_arrivals(
    pings: DataFrame, schedule: Schedule, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each run's first crossing of each call that lies between two consecutive pings.

    `observed_at` is interpolated between the two and rounded down to a second; `observed_sec` is
    the same time in epoch seconds. `delay_sec` includes outliers, and is null for an untimed call.
    """
    position_cols = ["actual_fraction", "distance_meters"]
    located = locate_pings(pings, schedule, zone).select(
        *RUN_KEY, *PING_ORDER, *position_cols
    )
    steps = with_previous_row_within(
        located,
        RUN_KEY,
        PING_ORDER,
        position_cols,
        MAX_STEP_SEC,
        is_skewed(pings, "vehicle_id"),
    ).filter(
        f"""previous.actual_fraction < actual_fraction
            AND distance_meters - previous.distance_meters <= {MAX_STEP_M}"""
    )
    crossings = _find_crossings(steps, schedule)
    start_us = "unix_micros(previous.received_at)"
    step_fraction = "(fraction - previous.actual_fraction) / (actual_fraction - previous.actual_fraction)"
    elapsed_us = f"({step_fraction}) * (unix_micros(received_at) - {start_us})"
    crossed_us = expr(f"{start_us} + floor({elapsed_us} + {_ROUNDING_EPSILON_US})")
    scheduled_us = scheduled_micros(
        "service_date", col("arrival_time").cast("bigint") * MICROS_PER_SECOND, zone
    )
    # Interpolated times are monotonic, so the minimum is the first crossing.
    return (
        crossings.groupBy(
            *RUN_KEY, "stop_sequence", "route_id", "stop_id", "arrival_time"
        )
        .agg(floor_div(F.min(crossed_us), MICROS_PER_SECOND).alias("observed_sec"))
        .withColumns(
            {
                "observed_at": timestamp_seconds("observed_sec"),
                "delay_sec": col("observed_sec")
                - (scheduled_us / MICROS_PER_SECOND).cast("bigint"),
            }
        )
    )


def _find_crossings(steps: DataFrame, schedule: Schedule) -> DataFrame:
    """Range-join each step (a pair of consecutive pings) to the calls it passes.

    A trip's shape is binned into cells of a few calls, and a step joins only to the cells it spans.
    """
    n_cells = ceil(count("*") / _CALLS_PER_CELL).alias("cells")
    cell_counts = schedule.stop_times.groupBy(*schedule.trip_key).agg(n_cells)
    calls = schedule.attach(schedule.calls, cell_counts).selectExpr(
        *(
            *schedule.trip_key,
            "route_id",
            "stop_sequence",
            "stop_id",
            "arrival_time",
            "fraction",
        ),
        "floor(fraction * cells) AS cell",
    )
    spanned_cells = "sequence(floor(previous.actual_fraction * cells), floor(actual_fraction * cells))"
    binned_steps = schedule.attach(steps, cell_counts).selectExpr(
        "*", f"explode({spanned_cells}) AS cell"
    )
    return schedule.attach(binned_steps, calls, also_on=["cell"]).filter(
        "previous.actual_fraction < fraction AND fraction <= actual_fraction"
    )


def filter_plausible_arrivals(
    arrivals: DataFrame, limit_sec: int = TRIM_SEC
) -> DataFrame:
    """Keep arrivals at timed calls whose absolute delay is less than `limit_sec`."""
    return arrivals.filter(F.abs("delay_sec") < limit_sec)


def build_traversals(
    arrivals: DataFrame, stop_times: DataFrame, limit_sec: int = TRIM_SEC
) -> DataFrame:
    """Return one row per run and pair of consecutive calls with an observed arrival at both.

    `stop_sequence`, `observed_at` and `delay_sec` come from the earlier call. `actual_sec` is the
    travel time, above 0 and below `limit_sec`; `scheduled_sec` is null unless both calls are timed.
    """
    order_cols = ["stop_sequence"]
    calls = with_previous_row(
        stop_times.select("trip_id", *order_cols), ["trip_id"], order_cols, order_cols
    )
    sequence_exprs = ["previous.stop_sequence", "stop_sequence AS next_sequence"]
    arrival_cols = [
        *order_cols,
        "stop_id",
        "arrival_time",
        "observed_sec",
        "observed_at",
        "delay_sec",
    ]
    return (
        with_previous_row(arrivals, RUN_KEY, order_cols, arrival_cols)
        .selectExpr(
            *RUN_KEY,
            "route_id",
            *sequence_exprs,
            "previous.stop_id AS from_stop_id",
            "stop_id AS to_stop_id",
            "previous.observed_at",
            "previous.delay_sec",
            "bigint(arrival_time) - previous.arrival_time AS scheduled_sec",
            "observed_sec - previous.observed_sec AS actual_sec",
        )
        .filter(f"actual_sec > 0 AND actual_sec < {limit_sec}")
        .join(
            calls.selectExpr("trip_id", *sequence_exprs),
            ["trip_id", *order_cols, "next_sequence"],
            "left_semi",
        )
        .drop("next_sequence")
    )
