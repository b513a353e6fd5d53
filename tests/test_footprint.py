"""Test the shuffle and memory footprint of scoring as schedules and ping histories grow."""

import importlib
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, raise_error, spark_partition_id

from punctual.functions.polyline import geodesic_lengths
from punctual.operators import locate, matching, proximity, schedule, timetable
from punctual.operators.planning import BROADCAST_LIMIT_SETTING
from punctual.plans.catalog import all_queries
from punctual.sources.dataset import ParquetFolder, open_dataset
from tests.samples.corner_line import PINGS, calls, shape, trip
from tests.support import collect_rows, write_tables

QUERIES = all_queries()


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_lines_are_replicated_only_to_shards_with_their_trips(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(locate, "TRIPS_PER_SHARD", 10)
    shapes = [
        vertex for n in range(20) for vertex in shape(f"s{n}", [(n, 50), (n, 51)])
    ]
    trips = [trip(f"t{n}", f"s{n % 20}") for n in range(200)]
    network = open_dataset(
        spark, write_tables(tmp_path, shapes=shapes, trips=trips)
    ).schedule
    lines = locate.shard_lines(
        network.lines, network.shaped_trips, ["trip_id"], ["shape_id"]
    )
    assert lines.rows.count() == 20


def test_workers_search_broadcast_lines_without_copying(spark):
    geom = "transform(sequence(0, 4999), n -> named_struct('lon', n / 5000D, 'lat', id / 10D))"
    lines_df = spark.range(100).selectExpr(
        "string(id) AS id", f"{geom} AS geom", "1D AS length_m"
    )
    lines_broadcast = locate.broadcast_lines(lines_df, ["id"])

    def profile_lookup(batches):
        importlib.import_module("pandas")
        tracemalloc.start()
        lookup = lines_broadcast.value
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        yield pa.record_batch(
            {"held": [peak_bytes], "line_lat": pa.nulls(1, pa.float64())}
        )
        positions = lookup.positions(
            lookup.find(pa.array(["7"])), pa.array([0.5]), pa.array([1.0]), None
        )
        yield pa.record_batch({"held": [0], "line_lat": positions.field("line_lat")})

    result_df = spark.range(1, numPartitions=1).mapInArrow(
        profile_lookup, "held long, line_lat double"
    )
    peak_bytes, line_lat = result_df.selectExpr("max(held)", "max(line_lat)").first()
    assert peak_bytes < 1_000_000 and line_lat == 0.7


def test_geodesic_lengths_peak_memory_is_under_twice_input_size():
    coords = np.arange(400_000) / 10_000
    vertices = pa.StructArray.from_arrays([coords, coords], ["lon", "lat"])
    lines = pa.ListArray.from_arrays(np.arange(0, 400_001, 100), vertices)
    tracemalloc.start()
    lengths = geodesic_lengths(lines)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 2 * lines.nbytes
    assert lengths[80:90] == geodesic_lengths(lines[80:90])


def test_delay_alerts_prune_unused_columns_before_sharding(
    spark, settings, awkward_folder
):
    broadcast_rows = collect_rows(QUERIES["stream_delay_alerts"](spark, awkward_folder))
    settings({BROADCAST_LIMIT_SETTING: 0})
    fail_on_read = raise_error(concat(lit("read the status of "), "vehicle_id")).cast(
        "string"
    )
    pings_df = open_dataset(spark, awkward_folder).pings.withColumn(
        "current_status", fail_on_read
    )
    dataset = ParquetFolder(spark, awkward_folder, vehicle_positions=pings_df)
    sharded_rows = collect_rows(QUERIES["stream_delay_alerts"](spark, dataset))
    assert sharded_rows and sorted(sharded_rows, key=str) == sorted(
        broadcast_rows, key=str
    )


def test_ordered_matching_shuffles_pings_by_run_once(spark, awkward_folder):
    plan = get_final_plan(QUERIES["match_pings_in_order"](spark, awkward_folder))
    assert plan.count("Exchange hashpartitioning(trip_id") == 1


def test_matching_is_consistent_across_batch_sizes_and_for_long_runs(
    spark, settings, monkeypatch, awkward_folder
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    single_pass_rows = collect_rows(
        QUERIES["match_pings_in_order"](spark, awkward_folder)
    )
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 10_000,
            BROADCAST_LIMIT_SETTING: 0,
        }
    )
    monkeypatch.setattr(matching, "LONG_SEQUENCE_ROWS", 3)
    monkeypatch.setattr(schedule, "LONG_TRIP_CALLS", 5)
    joined_rows = collect_rows(QUERIES["match_pings_in_order"](spark, awkward_folder))
    assert sorted(joined_rows, key=str) == sorted(single_pass_rows, key=str)


def test_short_trips_are_interpolated_without_global_sort(
    spark, settings, monkeypatch, awkward_folder
):
    broadcast_rows = collect_rows(QUERIES["untimed_call_times"](spark, awkward_folder))
    settings({BROADCAST_LIMIT_SETTING: 0})
    monkeypatch.setattr(
        timetable, "in_ranges", lambda *_: pytest.fail("all rows were sorted")
    )
    sharded_rows = collect_rows(QUERIES["untimed_call_times"](spark, awkward_folder))
    assert sharded_rows and sorted(sharded_rows, key=str) == sorted(
        broadcast_rows, key=str
    )


def test_nearest_stop_parallelism_scales_with_ping_count(spark, monkeypatch):
    monkeypatch.setattr(proximity, "PINGS_PER_TASK", 200, raising=False)
    pings_df = spark.range(6000, numPartitions=1).selectExpr(
        "id AS ping_id", "id / 1e6 AS vehicle_lon", "0D AS vehicle_lat"
    )
    stops_df = spark.sql("SELECT 'a' AS stop_id, 0D AS stop_lon, 0D AS stop_lat")
    nearest_df = proximity.find_nearest_stops(pings_df, stops_df, 100).withColumn(
        "task", spark_partition_id()
    )
    nearest_pdf = nearest_df.toPandas()
    assert len(nearest_pdf) == 6000 and nearest_pdf.task.value_counts().max() < 300
    assert sorted(nearest_pdf.ping_id[nearest_pdf.stop_id == "a"]) == list(range(900))


def test_trip_join_does_not_shuffle_pings_when_stop_times_is_large(
    spark, settings, tmp_path
):
    settings(
        {BROADCAST_LIMIT_SETTING: 1000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    tables = {
        "trips": [trip("T1", "line")],
        "stop_times": calls("T1", ["a"] * 100, range(100)),
    }
    dataset = open_dataset(
        spark, write_tables(tmp_path, **tables, vehicle_positions=PINGS)
    )
    assert not dataset.schedule.is_small
    plan = get_final_plan(
        dataset.schedule.attach(
            dataset.pings, dataset["trips"].select("trip_id"), "left"
        )
    )
    assert "hashpartitioning" not in plan
