"""Test query execution: scans, shuffles and what is sent to executors."""

import re
import subprocess
import sys
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from punctual.functions import monotone, polyline, simplify, sql_geometry
from punctual.operators import locate
from punctual.operators.call_lookup import CallLookup
from punctual.operators.line_lookup import LineLookup
from punctual.operators.planning import BROADCAST_LIMIT_SETTING
from punctual.plans.catalog import all_queries
from punctual.scratch import new_scratch_path, get_scratch_root
from punctual.sources.feed_message import decode_payloads
from tests.samples.corner_line import PINGS, SCHEDULE
from tests.support import append_table_file, write_tables

QUERIES = all_queries()


@pytest.fixture
def final_plan(settings):
    settings({"spark.sql.maxMetadataStringLength": 10_000})

    def get_final_plan(df: DataFrame) -> str:
        df.toArrow()
        return (
            df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        )

    return get_final_plan


def ping_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "vehicle_pos" in line
    ]


def test_scoring_with_small_schedule_does_not_shuffle_pings(
    spark, corner_folder, final_plan
):
    plan = final_plan(QUERIES["ping_lateness"](spark, corner_folder))
    assert "Exchange" not in plan[: plan.index(ping_scans(plan)[0])]


@pytest.mark.parametrize(
    "name",
    [
        "diagnose_lateness",
        "derived_speed",
        "off_route_episodes",
        "dwell_times",
        "headway_regularity",
        "delay_carryover",
    ],
)
def test_branching_plans_scan_pings_once(spark, awkward_folder, final_plan, name):
    plan = final_plan(QUERIES[name](spark, awkward_folder))
    assert len(ping_scans(plan)) == 1
    assert not re.search("CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "options", "pushed"),
    [
        ("recent_pings", {}, "GreaterThan(received_at,"),
        ("spatial_filter", {}, "LessThanOrEqual(vehicle_lat,36.08)"),
        ("trip_history", {"trip_id": "T1"}, "EqualTo(trip_id,T1)"),
    ],
)
def test_lookup_predicates_are_pushed_down(
    spark, corner_folder, final_plan, name, options, pushed
):
    scans = ping_scans(final_plan(QUERIES[name](spark, corner_folder, **options)))
    assert scans and all(pushed in scan for scan in scans)


@pytest.fixture
def hot_trip(settings, tmp_path):
    """Write 8,000 pings of one vehicle slowly approaching its next stop, and disable broadcasts."""
    settings({BROADCAST_LIMIT_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1})
    folder = write_tables(tmp_path, **SCHEDULE)
    start = PINGS[0]["received_at"]
    for first_id in range(0, 8000, 2000):
        pings = [
            PINGS[0]
            | {"ping_id": n, "vehicle_lon": -122.5 + n / 63_000}
            | {
                "vehicle_timestamp": start,
                "received_at": start + timedelta(seconds=3 * n),
            }
            for n in range(first_id, first_id + 2000)
        ]
        append_table_file(folder, "vehicle_positions", pings)
    return folder


def test_hot_trip_scoring_is_distributed_across_tasks(
    spark, settings, monkeypatch, hot_trip
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(locate, "POINTS_PER_LANE", 100)
    counts_df = (
        QUERIES["ping_lateness"](spark, hot_trip).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [count for _, count in counts_df.collect()]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2000


@pytest.mark.parametrize("name", ["stop_arrivals"])
def test_skewed_join_is_split_when_session_does_not_force_it(
    spark, settings, final_plan, hot_trip, name
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    assert "skew=true" in final_plan(QUERIES[name](spark, hot_trip))


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_code = [
        CallLookup,
        LineLookup,
        decode_payloads,
        polyline.geodesic_lengths,
        simplify.vertices_to_keep,
        monotone.match_sequences,
        sql_geometry.line_locate_point,
    ]
    script = "import pickle, sys; sys.modules['punctual'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_code),
        check=True,
    )


def test_scratch_path_uses_session_checkpoint_dir(spark, settings, tmp_path):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    assert new_scratch_path(spark, "trial").startswith(f"{tmp_path}/trial-")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
