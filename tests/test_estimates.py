"""Check approximate aggregates, models and inference against error bounds and held-out data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from punctual.functions.simplify import vertices_to_keep
from punctual.models import trip_inference
from punctual.models.profiles import cluster_rows
from punctual.operators.planning import BROADCAST_LIMIT_SETTING
from punctual.operators.thinning import simplify_shape_vertices
from punctual.plans.catalog import all_queries, load_statement
from punctual.plans.learning.queries import CUTOFF
from punctual.schemas import WEEKDAYS
from punctual.sources.dataset import ParquetFolder
from tests.samples.corner_line import calls, clock, ping, shape, stop, trip
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_rows,
    collect_rows,
    run_sql,
    run_statement,
    utc,
    write_tables,
)

QUERIES = all_queries()


@pytest.fixture(params=["sample", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def mean_error(rows: list[dict], column: str) -> float:
    return sum(abs(row[column] - row["actual_sec"]) for row in rows) / len(rows)


def without_predictions(rows: list[dict]) -> list[dict]:
    assert all(math.isfinite(row["predicted_sec"]) for row in rows)
    return [
        {name: row[name] for name in row if name != "predicted_sec"} for row in rows
    ]


def test_approx_percentiles_have_rank_error_within_half_a_percent(spark, folder):
    lateness_by_route = defaultdict(list)
    for row in run_statement(folder, "kept_pings"):
        lateness_by_route[row["route_id"]].append(row["lateness_sec"])
    for row in collect_rows(QUERIES["approx_route_percentiles"](spark, folder)):
        exact = sorted(lateness_by_route.pop(row["route_id"]))
        assert row["pings"] == len(exact)
        for percentile in (50, 95, 99):
            low = max(math.floor((percentile - 0.5) / 100 * len(exact)), 1)
            high = math.ceil((percentile + 0.5) / 100 * len(exact))
            assert (
                exact[low - 1] - 1e-3
                <= row[f"p{percentile}_sec"]
                <= exact[high - 1] + 1e-3
            )
    assert not lateness_by_route


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    pings_by_period = defaultdict(list)
    for row in run_statement(folder, "dated_pings"):
        for period in (
            f"{row['local_time']:%Y-%m-%d %H}",
            str(row["local_date"]),
            "all",
        ):
            pings_by_period[period].append(row)
    for row in collect_rows(QUERIES["approx_active_vehicles"](spark, folder)):
        pings = pings_by_period.pop(row["period"])
        assert row["pings"] == len(pings)
        for metric, column in [("vehicles", "vehicle_id"), ("trips", "trip_id")]:
            exact = len({ping[column] for ping in pings} - {None})
            assert row[metric] == pytest.approx(exact, rel=0.05)
    assert not pings_by_period


def is_near_chord(points: np.ndarray) -> bool:
    chord = points[-1] - points[0]
    offsets = points - points[0]
    fractions = np.clip((offsets / chord).real, 0, 1) if chord else 0
    return bool((np.abs(offsets - fractions * chord) <= 1e-4).all())


def min_vertex_count(points: np.ndarray) -> int:
    min_counts = [1]
    for end in range(1, len(points)):
        starts = sorted(range(end), key=min_counts.__getitem__)
        min_counts.append(
            1
            + next(min_counts[n] for n in starts if is_near_chord(points[n : end + 1]))
        )
    return min_counts[-1]


@pytest.mark.parametrize("piece_vertices", [16, 4096])
def test_simplified_shapes_are_within_tolerance_and_near_minimal(
    spark, folder, piece_vertices
):
    simplified = collect_rows(
        simplify_shape_vertices(
            ParquetFolder(spark, folder)["shapes"], 1e-4, piece_vertices
        )
    )
    kept_keys = {(row["shape_id"], row["shape_pt_sequence"]) for row in simplified}
    lines = defaultdict(list)
    for row in sorted(
        run_statement(folder, "shape_segments"), key=lambda row: row["seq"]
    ):
        point = complex(row["x0"], row["y0"])
        lines[row["shape_id"]].append(
            (point, (row["shape_id"], row["seq"]) in kept_keys)
        )
    assert len(kept_keys) == len(simplified) < 0.6 * sum(map(len, lines.values()))
    for line in lines.values():
        points, is_kept = map(np.array, zip(*line))
        assert is_kept[0] and is_kept[-1]
        assert all(
            is_near_chord(points[a : b + 1])
            for a, b in pairwise(np.flatnonzero(is_kept))
        )
        assert len(line) > 150 or is_kept.sum() <= 1.1 * min_vertex_count(points)


def test_simplification_is_optimal_on_noisy_backtracking_lines():
    rng = np.random.default_rng(0)
    steps = rng.normal(size=(300, 50, 2)) * rng.uniform(0, 2e-4, size=(300, 1, 2))
    lons, lats = (
        (steps + rng.uniform(0, 5e-5, size=(300, 1, 2))).cumsum(axis=1).T.swapaxes(1, 2)
    )
    kept_indices = vertices_to_keep(
        pa.array(lons.tolist()), pa.array(lats.tolist()), 1e-4
    ).to_pylist()
    for points, indices in zip(lons + 1j * lats, kept_indices):
        assert all(
            is_near_chord(points[a : b + 1]) for a, b in pairwise(sorted(indices))
        )
        assert len(indices) == min_vertex_count(points)


def test_long_straight_line_simplifies_to_endpoints(spark, tmp_path):
    vertices = shape("line", [(n / 10_000, 50 + n / 30_000) for n in range(20_000)])
    simplified_df = QUERIES["shape_simplify"](
        spark, write_tables(tmp_path, shapes=vertices)
    )
    assert_same_rows(simplified_df, [vertices[0], vertices[-1]])


def assert_well_clustered(points: np.ndarray, labels: np.ndarray) -> None:
    num_clusters = min(4, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == label].mean(0) for label in range(num_clusters)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(1) + 0.02).all()
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(0)) ** 2
    ).sum() / 2 + 1e-20


def test_route_delay_profiles_form_compact_clusters(spark, folder):
    profiles_df = QUERIES["route_delay_profiles"](spark, folder)
    expected_shares = [
        {"route_id": row["route_id"]}
        | {
            f"{kind}_share": row[kind] / row["pings"]
            for kind in ("early", "on_time", "late")
        }
        for row in run_statement(folder, "on_time_performance")
        if row["level"] == "route"
    ]
    assert_same_rows(profiles_df.drop("cluster"), expected_shares)
    clustered = np.array(profiles_df.drop("route_id").collect())
    assert_well_clustered(clustered[:, :3], clustered[:, 3].astype(int))


@pytest.mark.parametrize(
    "values",
    [
        [0.5] * 3,
        [0.0, 0.0, 1.0],
        [0.5] * 500 + [0.5 + 1e-9 * n for n in (1, 2, 3)] + [1.0],
    ],
    ids=["one point", "two points", "a crowd and near twins"],
)
def test_clustering_uses_as_many_clusters_as_distinct_points_allow(spark, values):
    df = spark.createDataFrame([(value, 1 - value) for value in values], ["a", "b"])
    clustered = np.array(cluster_rows(df, ["a", "b"], 4).collect())
    assert_well_clustered(clustered[:, :2], clustered[:, 2].astype(int))


def test_lateness_forecasts_cover_holdout_and_beat_persistence_baseline(
    spark, folder, sample
):
    targets_sql = f"""
        WITH kept AS ({load_statement("kept_pings")})
        SELECT a.ping_id, a.lateness_sec,
               first(b.lateness_sec ORDER BY b.received_at, b.ping_id) AS actual_sec
        FROM kept a JOIN kept b USING (trip_id, service_date, vehicle_id)
        WHERE b.received_us - a.received_us BETWEEN 600e6 AND 660e6 AND a.received_at >= '{CUTOFF}'
        GROUP BY ALL"""
    forecasts = collect_rows(QUERIES["forecast_lateness"](spark, folder))
    assert forecasts
    assert_same_rows(without_predictions(forecasts), run_sql(folder, targets_sql))
    if folder == sample:
        assert mean_error(forecasts, "predicted_sec") < 0.7 * mean_error(
            forecasts, "lateness_sec"
        )


def test_segment_time_predictions_cover_holdout_and_beat_schedule_baseline(
    spark, folder, sample
):
    targets_sql = f"""
        SELECT trip_id, service_date, vehicle_id, stop_sequence, scheduled_sec, actual_sec
        FROM ({load_statement("segment_traversals")})
        WHERE scheduled_sec IS NOT NULL AND observed_sec >= {CUTOFF.timestamp()}"""
    forecasts = collect_rows(QUERIES["predict_segment_times"](spark, folder))
    assert forecasts
    assert_same_rows(without_predictions(forecasts), run_sql(folder, targets_sql))
    if folder == sample:
        assert mean_error(forecasts, "predicted_sec") < 0.8 * mean_error(
            forecasts, "scheduled_sec"
        )


def test_forecasts_do_not_leak_future_data(spark, awkward_folder):
    def get_forecasts(dataset) -> dict:
        return index_by_key(
            QUERIES["forecast_lateness"](spark, dataset), "ping_id", "predicted_sec"
        )

    pings_df = ParquetFolder(spark, awkward_folder).pings
    earlier_df = pings_df.filter(
        col("received_at") < CUTOFF + timedelta(hours=7, minutes=15)
    )
    earlier_forecasts = get_forecasts(
        ParquetFolder(spark, awkward_folder, vehicle_positions=earlier_df)
    )
    assert (
        earlier_forecasts
        and earlier_forecasts.items() < get_forecasts(awkward_folder).items()
    )


def test_stop_status_model_beats_majority_class_baseline(spark, sample):
    predictions = collect_rows(QUERIES["learn_stop_status"](spark, sample))
    holdout = [
        row
        for row in run_statement(sample, "located_pings")
        if row["received_at"] >= CUTOFF
    ]
    assert {row["ping_id"]: row["reported_status"] for row in predictions} == {
        row["ping_id"]: row["current_status"] for row in holdout
    }
    labelled = [row for row in predictions if row["reported_status"]]
    ((_, majority_count),) = Counter(
        row["reported_status"] for row in labelled
    ).most_common(1)
    error_count = sum(
        row["predicted_status"] != row["reported_status"] for row in labelled
    )
    assert error_count < 0.4 * (len(labelled) - majority_count)


def test_stop_status_falls_back_to_distance_rule_without_training_labels(
    spark, awkward_folder
):
    predictions_df = QUERIES["learn_stop_status"](
        spark, awkward_folder, cutoff=utc("2026-01-01")
    )
    expected = {
        row["ping_id"]: row["derived_status"] or "IN_TRANSIT_TO"
        for row in run_statement(awkward_folder, "current_status")
    }
    assert index_by_key(predictions_df, "ping_id", "predicted_status") == expected


@pytest.fixture
def shuttle() -> dict[str, list[dict]]:
    """Return a schedule with round trips at 08:00 and 08:30, taking ten minutes each way."""
    endpoints = [(10.0, 50.0), (10.01, 50.0)]
    period = {
        "start_date": utc("2026-01-01").date(),
        "end_date": utc("2026-12-31").date(),
    }
    return {
        "shapes": shape("street", [*endpoints, endpoints[0]]),
        "stops": [stop("A", endpoints[0]), stop("B", endpoints[1])],
        "trips": [trip("first", "street"), trip("second", "street")],
        "stop_times": calls(
            "first", "ABA", [clock(8, minutes) for minutes in (0, 10, 20)]
        )
        + calls("second", "ABA", [clock(8, minutes) for minutes in (30, 40, 50)]),
        "calendar": [dict.fromkeys(WEEKDAYS, True) | {"service_id": "all"} | period],
    }


def shuttle_pings(
    trip_id: str | None, minutes: range, first_id: int = 0, **overrides
) -> list[dict]:
    """Build pings for a vehicle running the first shuttle trip 45 seconds late."""
    return [
        ping(
            first_id + minute,
            trip_id,
            (10.01 - abs(minute - 10) * 0.001, 50.00002),
            f"2026-06-24 15:{minute:02}:45",
            **overrides,
        )
        for minute in minutes
    ]


def test_ordered_matching_scores_return_leg_and_flags_gps_outliers(
    spark, shuttle, tmp_path
):
    pings = shuttle_pings("first", range(20))
    pings[3] |= {"vehicle_lon": 10.009}
    pings[15] |= {"vehicle_lon": 0.0, "vehicle_lat": 0.0}
    folder = write_tables(tmp_path, **shuttle, vehicle_positions=pings)
    matched = collect_rows(
        QUERIES["match_pings_in_order"](spark, folder).sort("ping_id")
    )
    assert [row["lateness_sec"] for row in matched] == pytest.approx(
        [45] * 20, abs=0.01
    )
    assert [row["ping_id"] for row in matched if not row["is_anchor"]] == [3, 15]
    assert max(row["nearest_fraction"] for row in matched) <= 0.5


def test_ordered_matching_flags_gps_outliers_in_long_run_with_duplicates(
    spark, tmp_path
):
    endpoints = [(10.0, 50.0), (10.6, 50.0)]
    start = utc("2026-06-24 15:00:45")
    outlier_ids = {999, 4095, 4999, 5000}
    pings = [
        ping(
            ping_id,
            "T",
            (10 + (5990 if n in outlier_ids else n) / 10_000, 50.0),
            "2026-06-24",
        )
        | {"received_at": start + timedelta(seconds=n)}
        for ping_id, n in enumerate([*range(6000), *[3000] * 3000])
    ]
    folder = write_tables(
        tmp_path,
        shapes=shape("street", endpoints),
        stops=[stop("A", endpoints[0]), stop("B", endpoints[1])],
        trips=[trip("T", "street")],
        stop_times=calls("T", "AB", [clock(8, 0), clock(9, 40)]),
        vehicle_positions=pings,
    )
    matched = collect_rows(QUERIES["match_pings_in_order"](spark, folder))
    assert [row["lateness_sec"] for row in matched] == pytest.approx(
        [45] * 9000, abs=0.01
    )
    assert {row["ping_id"] for row in matched if not row["is_anchor"]} == outlier_ids


def test_lateness_window_restricts_candidate_trips(spark, shuttle, tmp_path):
    folder = write_tables(
        tmp_path, **shuttle, vehicle_positions=shuttle_pings(None, range(9))
    )
    inferred_df = QUERIES["infer_missing_trips"](
        spark, folder, earliest_sec=-1800, latest_sec=0
    )
    actual = {
        (row.inferred_trip_id, round(row.lateness_sec)) for row in inferred_df.collect()
    }
    assert actual == {("second", -1755)}


def test_trip_inference_excludes_parked_and_foreign_vehicles(spark, shuttle, tmp_path):
    parked = {"vehicle_id": "parked", "vehicle_lon": 10.003}
    pings = [
        *shuttle_pings(None, range(9), 0, vehicle_id="silent"),
        *shuttle_pings("FIRST ", range(9), 100, vehicle_id="respelled"),
        *shuttle_pings("theirs", range(9), 200, vehicle_id="foreign", route_id="X"),
        *(row | parked for row in shuttle_pings(None, range(9), 300)),
    ]
    folder = write_tables(tmp_path, **shuttle, vehicle_positions=pings)
    inferred = QUERIES["infer_missing_trips"](spark, folder).collect()
    assert len(inferred) == len(pings)
    assert {(row.vehicle_id, row.inferred_trip_id) for row in inferred} == {
        ("silent", "first"),
        ("respelled", "first"),
        ("foreign", None),
        ("parked", None),
    }


def test_trip_inference_recovers_masked_ids_with_few_false_positives(
    spark, sample, tmp_path
):
    null_trip = {"trip_id": None, "route_id": None, "start_date": None}
    pings = read_rows(sample, "vehicle_positions")
    masked = [
        row | null_trip if row["vehicle_id"].endswith(("0", "5")) else row
        for row in pings
    ]
    masked = ParquetFolder(
        spark, write_tables(tmp_path, vehicle_positions=masked)
    ).pings
    dataset = ParquetFolder(spark, sample, vehicle_positions=masked)
    inferred = index_by_key(
        QUERIES["infer_missing_trips"](spark, dataset), "ping_id", "inferred_trip_id"
    )
    ground_truth = [
        row for row in run_statement(sample, "kept_pings") if row["ping_id"] in inferred
    ]
    correct_count = sum(
        inferred[row["ping_id"]] == row["trip_id"] for row in ground_truth
    )
    assert len(ground_truth) > 1000 and correct_count > 0.8 * len(ground_truth)

    fleet_ids = {row["vehicle_id"] for row in run_statement(sample, "located_pings")}
    foreign_ping_ids = [
        row["ping_id"]
        for row in pings
        if row["vehicle_id"] not in fleet_ids and row["trip_id"]
    ]
    false_positives = sum(
        inferred.get(ping_id) is not None for ping_id in foreign_ping_ids
    )
    assert len(foreign_ping_ids) > 1000 and false_positives < 0.1 * len(
        foreign_ping_ids
    )


def test_candidate_trips_are_computed_once_for_large_schedule(
    spark, settings, monkeypatch, shuttle, tmp_path
):
    folder = write_tables(
        tmp_path, **shuttle, vehicle_positions=shuttle_pings(None, range(9))
    )
    search = trip_inference._candidates
    row_count = spark.sparkContext.accumulator(0)
    candidate_dfs = []

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    def search_and_count(*args):
        candidate_dfs.append(search(*args))
        return candidate_dfs[0].mapInArrow(count_rows, candidate_dfs[0].schema)

    settings({BROADCAST_LIMIT_SETTING: 0})
    monkeypatch.setattr(trip_inference, "_candidates", search_and_count)
    inferred = QUERIES["infer_missing_trips"](spark, folder).collect()
    assert [row.inferred_trip_id for row in inferred] == ["first"] * 9
    assert row_count.value == candidate_dfs[0].count() > 0
