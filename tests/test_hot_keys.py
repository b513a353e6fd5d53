"""Test that operators that split hot keys return the same results as the unsplit computation."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lag, row_number, spark_partition_id, struct

from punctual.operators import locate, ordering, reach, schedule
from punctual.operators.graph import connected_components
from punctual.operators.ordering import (
    group_consecutive_states,
    with_previous_row,
    with_row_number,
)
from punctual.operators.planning import BROADCAST_LIMIT_SETTING, exprs
from punctual.plans.catalog import all_queries
from punctual.plans.learning.queries import CUTOFF
from punctual.schemas import TABLES, WEEKDAYS
from punctual.sources.dataset import ParquetFolder
from tests.samples.corner_line import calls, clock, ping, shape, stop, trip
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_rows,
    collect_rows,
    run_statement,
    utc,
    write_tables,
)

QUERIES = all_queries()
ORDER = ["received_at", "ping_id"]
SLICINGS = pytest.mark.parametrize(
    "slicing", [{"slice_sec": 1}, {"slice_sec": 60}, {}, {"crowded": True}], ids=str
)


@pytest.fixture(scope="module")
def events(spark):
    """Build events with hot, sparse and single-row keys, tied times and rounding edge cases."""
    rng = random.Random(3)
    rows = [
        (
            key,
            ping_id,
            utc("1969-12-31 23:00") + timedelta(seconds=20 * rng.randrange(400)),
            rng.choice(["a"] * 6 + ["b", None]),
            rng.choice([50_000 * rng.randrange(-9, 9), rng.randrange(-(10**8), 10**9)]),
        )
        for ping_id, key in enumerate(
            ["hot"] * 900 + ["sparse"] * 10 + ["pair"] * 2 + ["lone"]
        )
    ]
    schema = "key string, ping_id long, received_at timestamp, state string, lateness_us long"
    return spark.createDataFrame(rows, schema).cache()


@pytest.fixture
def whole_key(spark):
    return Window.partitionBy("key").orderBy(*ORDER)


@SLICINGS
def test_previous_row_matches_window_lag_across_slices(events, whole_key, slicing):
    expected_df = events.withColumn(
        "previous", lag(struct("ping_id", "state")).over(whole_key)
    )
    actual_df = with_previous_row(
        events, ["key"], ORDER, ["ping_id", "state"], **slicing
    )
    assert_same_rows(actual_df, expected_df)


@SLICINGS
def test_row_number_matches_window_across_slices(events, whole_key, slicing):
    expected_df = events.withColumn("row_no", row_number().over(whole_key)).withColumn(
        "previous_time", lag("received_at").over(whole_key)
    )
    assert_same_rows(with_row_number(events, ["key"], ORDER, **slicing), expected_df)


@SLICINGS
def test_consecutive_states_are_grouped_across_slices(events, whole_key, slicing):
    state_window = Window.partitionBy("key", "state").orderBy(*ORDER)
    island = row_number().over(whole_key) - row_number().over(state_window)
    aggs = exprs(
        "min(struct(received_at, ping_id)).ping_id AS first_ping_id",
        "min(received_at) AS started_at",
        "max(received_at) AS ended_at",
        "count(*) AS pings",
        "max(lateness_us) AS lateness_us",
    )
    expected_df = (
        events.withColumn("island", island).groupBy("key", "state", "island").agg(*aggs)
    )
    actual_df = group_consecutive_states(
        events, ["key"], "state", ["lateness_us"], **slicing
    )
    assert_same_rows(actual_df, expected_df.drop("island"))


@pytest.fixture(scope="module")
def copied_ping(awkward_folder, tmp_path_factory):
    """Write the edge-case tables with one scored ping duplicated to a third of the history."""
    tables = {name: read_rows(awkward_folder, name) for name in TABLES}
    pings = tables["vehicle_positions"]
    scored_pings = [
        ping
        for ping in run_statement(awkward_folder, "kept_pings")
        if ping["received_at"] > CUTOFF
    ]
    original = min(
        scored_pings, key=lambda ping: (ping["received_at"], ping["ping_id"])
    )
    pings += [original | {"ping_id": 2 * 10**6 + n} for n in range(len(pings) // 2)]
    return write_tables(tmp_path_factory.mktemp("copies"), **tables)


@pytest.fixture
def small_slices(monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 300)
    monkeypatch.setattr(ordering, "NEVER_CROWDED_BYTES", 0)


def test_detects_skew_from_duplicate_pings(
    spark, awkward_folder, copied_ping, small_slices
):
    assert ordering.is_skewed(ParquetFolder(spark, copied_ping).pings, "vehicle_id")
    assert not ordering.is_skewed(
        ParquetFolder(spark, awkward_folder).pings, "vehicle_id"
    )


@pytest.mark.parametrize(
    "name", ["trip_history", "derived_speed", "dwell_times", "stop_arrivals"]
)
def test_splitting_duplicate_pings_preserves_results(
    spark, copied_ping, small_slices, name
):
    assert_same_rows(
        QUERIES[name](spark, copied_ping), run_statement(copied_ping, name)
    )


def test_splitting_duplicate_pings_preserves_forecast_targets(
    spark, copied_ping, request
):
    def collect_targets() -> list[dict]:
        return collect_rows(
            QUERIES["forecast_lateness"](spark, copied_ping).drop("predicted_sec")
        )

    time_sliced_targets = collect_targets()
    request.getfixturevalue("small_slices")
    assert_same_rows(collect_targets(), time_sliced_targets)


@pytest.mark.parametrize(
    "name",
    [
        "ping_lateness",
        "stop_arrivals",
        "match_pings_in_order",
        "stream_delay_alerts",
        "load_snapshot",
    ],
)
def test_sharded_and_broadcast_schedules_give_identical_results(
    spark, settings, monkeypatch, awkward_folder, name
):
    broadcast_rows = collect_rows(QUERIES[name](spark, awkward_folder))
    settings({BROADCAST_LIMIT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(locate, "TRIPS_PER_SHARD", 2)
    monkeypatch.setattr(locate, "POINTS_PER_LANE", 200)
    monkeypatch.setattr(locate, "COUNTED_BYTES", 0)
    sharded_rows = collect_rows(QUERIES[name](spark, awkward_folder))
    assert sorted(sharded_rows, key=str) == sorted(broadcast_rows, key=str)


def test_connected_components_handles_long_random_chain_and_star_graph(spark):
    nodes = random.Random(0).sample(range(1, 41), 40)
    edges = [
        *zip(nodes, nodes[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (60, 60),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    expected = dict.fromkeys(range(2, 41), 1) | dict.fromkeys(range(101, 201), 100)
    assert index_by_key(components_df, "node", "root") == expected


@pytest.fixture(scope="module")
def long_trip(tmp_path_factory):
    """Write tables where one trip has most of the calls and vertices, with out-of-order times."""
    rng = random.Random(7)
    line = [(n / 10_000, 50 + rng.random() / 10_000) for n in range(3000)]
    stops = [
        stop(f"s{n}", line[10 * n], location_type=int(n % 50 == 0)) for n in range(300)
    ]
    stop_ids = [f"s{n // 10}" for n in range(2500)]
    stop_times = calls(
        "long", stop_ids, [clock(7, 0) + rng.randrange(8000) for _ in stop_ids]
    )
    for n in range(40):
        times = sorted(clock(7, 0) + rng.randrange(7000) for _ in range(4))
        stop_times += calls(
            f"t{n}", [f"s{rng.randrange(230, 300)}" for _ in times], times
        )
    pings = [
        ping(
            n,
            "long" if n % 10 else "t1",
            line[7 * n],
            f"2026-11-02 16:{n // 60:02}:{n % 60:02}",
        )
        for n in range(400)
    ]
    period = {
        "start_date": utc("2026-01-01").date(),
        "end_date": utc("2026-12-31").date(),
    }
    return write_tables(
        tmp_path_factory.mktemp("long"),
        shapes=shape("line", line),
        stops=stops,
        trips=[
            trip("long", "line"),
            *(trip(f"t{n}", "line", f"F{n // 2}") for n in range(40)),
        ],
        stop_times=stop_times,
        calendar=[dict.fromkeys(WEEKDAYS, True) | {"service_id": "all"} | period],
        vehicle_positions=pings,
    )


def test_station_reach_distributes_origins_across_tasks(spark, long_trip):
    reach_df = QUERIES["station_reach"](spark, long_trip)
    num_partitions = reach_df.select(spark_partition_id()).distinct().count()
    assert num_partitions >= min(spark.sparkContext.defaultParallelism, 2)


def test_dense_stop_clusters_match_all_pairs_reference(spark, tmp_path):
    rng = random.Random(5)
    centres = [(rng.uniform(0, 0.015), rng.uniform(50, 50.015)) for _ in range(60)]
    points = [
        (x + rng.uniform(0, 5e-4), y + rng.uniform(0, 3e-4)) for x, y in centres * 8
    ]
    stops = [
        stop(f"s{n}", point) for n, point in enumerate(points + [(0.0, 0.0)] * 200)
    ]
    folder = write_tables(tmp_path, stops=stops)
    assert_same_rows(
        QUERIES["stop_clusters"](spark, folder), run_statement(folder, "stop_clusters")
    )


def test_transfers_with_many_vehicles_per_trip_match_all_pairs_reference(
    spark, awkward_folder, tmp_path
):
    tables = {name: read_rows(awkward_folder, name) for name in TABLES}
    tables["vehicle_positions"] = [
        ping
        | {
            "ping_id": 10 * ping["ping_id"] + n,
            "vehicle_id": f"{ping['vehicle_id']} {n}",
        }
        | {"received_at": ping["received_at"] + timedelta(seconds=delay)}
        for ping in tables["vehicle_positions"]
        for n, delay in enumerate([0, 0, 60, 150, 420])
    ]
    folder = write_tables(tmp_path, **tables)
    name = "transfer_reliability"
    assert_same_rows(QUERIES[name](spark, folder), run_statement(folder, name))
