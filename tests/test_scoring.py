"""Test scoring against manually calculated expected values."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from punctual.functions.clock import (
    MICROS_PER_SECOND,
    local_date,
    local_hour,
    scheduled_micros,
)
from punctual.plans.history import queries as history
from punctual.plans.lateness import queries as lateness
from punctual.plans.positions import queries as positions
from punctual.plans.schedule import queries as schedule
from tests.samples.corner_line import PINGS, SCHEDULE, A, B, calls, clock, ping
from tests.support import index_by_key, collect_rows, utc, write_tables

EXPECTED_LATENESS = {1: 30, 2: 60, 3: -30, 4: 120, 5: 90, 6: -60, 7: -86460, 9: 1800}


def test_scores_every_ping_between_two_timed_stops(spark, corner_folder):
    scored_df = lateness.ping_lateness(spark, corner_folder)
    assert index_by_key(scored_df, "ping_id", "lateness_sec") == EXPECTED_LATENESS


def test_latest_lateness_sorts_newest_first_and_keeps_outliers(spark, corner_folder):
    latest_rows = collect_rows(lateness.latest_lateness(spark, corner_folder, pings=7))
    assert [row["ping_id"] for row in latest_rows] == [7, 6, 9, 5, 4, 2, 3]
    assert latest_rows[1]["scheduled_at_actual"] == utc("2026-06-25 08:10")


def test_diagnose_lateness_counts_pings_per_precondition(spark, corner_folder):
    counts = index_by_key(
        lateness.diagnose_lateness(spark, corner_folder), "stage_no", "pings"
    )
    assert counts == {1: 12, 2: 11, 3: 10, 4: 9, 5: 1, 6: 1}


def test_nearest_service_day_corrects_lateness_after_midnight(spark, corner_folder):
    rescored_df = lateness.lateness_nearest_day(spark, corner_folder)
    assert index_by_key(rescored_df, "ping_id", "lateness_sec") == EXPECTED_LATENESS | {
        7: -60
    }


def test_eastward_timezone_shift_and_later_received_at_increase_lateness(
    spark, tmp_path
):
    delayed_pings = [
        row | {"received_at": row["received_at"] + timedelta(seconds=0.25)}
        for row in PINGS
    ]
    folder = write_tables(tmp_path, **SCHEDULE, vehicle_positions=delayed_pings)
    scored_df = lateness.ping_lateness(spark, folder, zone="America/Denver")
    expected = {
        ping_id: seconds + 3600.25 for ping_id, seconds in EXPECTED_LATENESS.items()
    }
    assert index_by_key(scored_df, "ping_id", "lateness_sec") == expected


def test_repeated_stop_uses_last_visit_as_previous_and_first_as_next(spark, tmp_path):
    times = [clock(8, minutes) for minutes in (0, 10, 15, 20)]
    pings = [ping(1, "T1", A, "2026-06-24 15:00"), ping(2, "T1", B, "2026-06-24 15:16")]
    tables = SCHEDULE | {
        "stop_times": calls("T1", "ABBC", times),
        "vehicle_positions": pings,
    }
    brackets = positions.ping_brackets(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    assert {
        row.ping_id: (row.prev_sequence, row.next_sequence) for row in brackets
    } == {
        1: (1, 2),
        2: (3, 4),
    }


@pytest.mark.parametrize(
    ("day", "hours", "expected"),
    [
        (date(2026, 11, 1), 0.5, "2026-11-01 07:30"),
        (date(2026, 11, 1), 1.5, "2026-11-01 09:30"),
        (date(2026, 10, 31), 25.5, "2026-11-01 09:30"),
        (date(2026, 3, 8), 1.5, "2026-03-08 09:30"),
        (date(2026, 3, 8), 2.5, "2026-03-08 10:30"),
        (date(2026, 3, 8), 3.5, "2026-03-08 10:30"),
    ],
)
def test_ambiguous_and_nonexistent_dst_times_use_standard_time(
    spark, day, hours, expected
):
    scheduled_col = scheduled_micros(
        lit(day), lit(int(hours * 3600 * MICROS_PER_SECOND)), "America/Los_Angeles"
    )
    assert (
        spark.range(1).select(scheduled_col).first()[0]
        == utc(expected).timestamp() * MICROS_PER_SECOND
    )


def test_local_date_and_hour_round_down_before_unix_epoch(spark):
    timestamp_col = lit(utc("1969-12-31 07:59:59"))
    local_cols = (
        extract(timestamp_col, "America/Los_Angeles")
        for extract in (local_date, local_hour)
    )
    assert tuple(spark.range(1).select(*local_cols).first()) == (date(1969, 12, 30), 23)


def test_status_thresholds_are_configurable(spark, corner_folder):
    status_df = positions.current_status(
        spark, corner_folder, stopped_m=0, incoming_m=6000
    )
    actual = index_by_key(status_df.filter("ping_id <= 2"), "ping_id", "derived_status")
    assert actual == {1: "IN_TRANSIT_TO", 2: "INCOMING_AT"}


def test_bounding_box_includes_boundary_points_and_spanning_shapes(
    spark, corner_folder
):
    filtered_df = positions.spatial_filter(
        spark, corner_folder, -122.45, 47.51, -122.4375, 47.515625
    )
    assert index_by_key(filtered_df, "object_id", "kind") == {"3": "ping", "L": "shape"}


def test_recent_pings_window_excludes_start_and_includes_end(spark, corner_folder):
    recent_df = history.recent_pings(
        spark, corner_folder, 330, as_of=utc("2026-06-24 15:06")
    )
    assert index_by_key(recent_df, "ping_id", "age_sec") == {2: 0, 3: 90}


def test_trip_history_filters_by_trip_id(spark, corner_folder):
    history_df = history.trip_history(spark, corner_folder, trip_id="T2")
    assert index_by_key(history_df, "ping_id", "ping_no") == {6: 1, 7: 2}
