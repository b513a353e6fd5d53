"""Lateness and running time forecasts, using a time-based train/test split."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, last

from punctual.functions.clock import MICROS_PER_SECOND, local_hour
from punctual.models.effects import MedianEffects
from punctual.operators.ordering import with_overlapping_slices
from punctual.operators.planning import exprs, join_skewed
from punctual.operators.scoring import RUN_KEY
from punctual.scratch import checkpoint


def with_later_ping(scored: DataFrame, horizon_sec: int, leeway_sec: int) -> DataFrame:
    """Add `later`, the run's first ping at least `horizon_sec` ahead (a forward as-of join).

    Pings with no match within `leeway_sec` of the horizon are dropped. Each ping is sorted twice:
    as a candidate at its own time, and as a lookup at the horizon, which takes the next candidate.
    """
    max_gap_sec = horizon_sec + leeway_sec
    entries = (
        with_overlapping_slices(
            scored, "received_at", look_back_sec=0, look_ahead_sec=max_gap_sec
        )
        .selectExpr(
            "*", "explode(if(borrowed, array(false), array(false, true))) AS asks"
        )
        .selectExpr(
            "*",
            f"unix_micros(received_at) + if(asks, {horizon_sec * MICROS_PER_SECOND}, 0) AS sorted_at",
            "if(asks, NULL, struct(received_at, lateness_sec)) AS answer",
        )
    )
    descending_window = (
        Window.partitionBy(*RUN_KEY, "slice")
        .orderBy(desc("sorted_at"), "asks", desc("ping_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    gap_us = "unix_micros(later.received_at) - unix_micros(received_at)"
    return (
        entries.withColumn(
            "later", last("answer", ignorenulls=True).over(descending_window)
        )
        .filter(f"asks AND {gap_us} <= {max_gap_sec * MICROS_PER_SECOND}")
        .select(*scored.columns, "later")
    )


def _with_later_ping_by_poll(
    scored: DataFrame, horizon_sec: int, leeway_sec: int
) -> DataFrame:
    """Handle skew by running `with_later_ping` on one ping per run and poll, then joining back."""
    scored = checkpoint(scored)
    poll_key = [*RUN_KEY, "received_at"]
    first_pings = scored.groupBy(*poll_key).agg(
        *exprs(
            "min(ping_id) AS ping_id", "min_by(lateness_sec, ping_id) AS lateness_sec"
        )
    )
    later_pings = with_later_ping(first_pings, horizon_sec, leeway_sec).select(
        *poll_key, "later"
    )
    return join_skewed(scored, later_pings, poll_key)


def lateness_forecasts(
    scored: DataFrame,
    cutoff: datetime,
    horizon_sec: int,
    leeway_sec: int,
    skewed: bool = False,
) -> DataFrame:
    """Forecast lateness `horizon_sec` ahead for pings at or after `cutoff` with a known outcome.

    The model learns the change in delay from each point of each shape, and how it depends on the
    current delay. It is trained only on pings whose outcome was also received before the cutoff.
    """
    features = scored.selectExpr(
        *RUN_KEY,
        "ping_id",
        "received_at",
        "lateness_sec",
        "shape_id",
        "prev_call.stop_sequence",
        "floor(lateness_sec / 120) AS delay_band",
    )
    add_later_ping = _with_later_ping_by_poll if skewed else with_later_ping
    pairs = checkpoint(add_later_ping(features, horizon_sec, leeway_sec).drop(*RUN_KEY))
    model = MedianEffects.fit(
        pairs.filter(col("later.received_at") < cutoff),
        target="later.lateness_sec - lateness_sec",
        factors=[["shape_id", "stop_sequence"], ["delay_band"]],
    )
    return model.predict(pairs.filter(col("received_at") >= cutoff)).selectExpr(
        "ping_id",
        "lateness_sec",
        "later.lateness_sec AS actual_sec",
        "lateness_sec + predicted AS predicted_sec",
    )


def forecast_running_times(
    traversals: DataFrame, cutoff: datetime, zone: str
) -> DataFrame:
    """Predict the duration of each timed traversal that starts at or after `cutoff`.

    The model corrects the scheduled duration by segment and hour of day. It is trained on
    traversals that ended before the cutoff.
    """
    timed_traversals = checkpoint(
        traversals.filter("scheduled_sec IS NOT NULL").withColumn(
            "hour", local_hour("observed_at", zone)
        )
    )
    ended_at = expr("timestamp_seconds(unix_seconds(observed_at) + actual_sec)")
    model = MedianEffects.fit(
        timed_traversals.filter(ended_at < cutoff),
        target="actual_sec - scheduled_sec",
        factors=[["from_stop_id", "to_stop_id", "scheduled_sec"], ["hour"]],
    )
    return model.predict(
        timed_traversals.filter(col("observed_at") >= cutoff)
    ).selectExpr(
        *RUN_KEY,
        "stop_sequence",
        "scheduled_sec",
        "actual_sec",
        "greatest(scheduled_sec + predicted, 0) AS predicted_sec",
    )
