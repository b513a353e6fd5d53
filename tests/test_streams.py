"""Test that streaming and incremental jobs match the batch result for any split of the input."""

import random
import time

import pytest

from punctual.jobs.increments import merge_new_pings
from punctual.jobs.ingest import ingest_polls
from punctual.jobs.retention import compact_store
from punctual.plans.catalog import all_queries, load_statement
from punctual.schemas import VEHICLE_POSITIONS
from punctual.sources import store as stores
from punctual.sources.dataset import ParquetFolder
from punctual.sources.landing import read_parquet
from punctual.sources.store import Store
from punctual.sources.warehouse import history_store
from punctual.streaming import runner
from punctual.streaming.lateness import DelayAlerts, LatenessWindows
from punctual.streaming.vehicles import VehicleSessions, VehicleState
from tests.samples.corner_line import PINGS, A, ping
from tests.samples.wire import reference_decode_polls, poll_of
from tests.support import (
    arrow_table,
    assert_same_rows,
    index_by_key,
    interrupted,
    append_table_file,
    read_rows,
    collect_rows,
    run_sql,
    run_statement,
    write_tables,
)

QUERIES = all_queries()


def read_schedule_tables(folder) -> dict[str, list[dict]]:
    return {
        name: read_rows(folder, name)
        for name in ("trips", "stop_times", "stops", "shapes")
    }


def run_batches_with_crashes(
    spark, query_name: str, source_folder, table_name: str, tmp_path
):
    """Process a table in three random batches, crashing once before and once after publishing."""
    rows = read_rows(source_folder, table_name)
    random.Random(1).shuffle(rows)
    folder = write_tables(
        tmp_path / "in",
        **read_schedule_tables(source_folder),
        **{table_name: rows[0::3]},
    )

    def resume():
        return QUERIES[query_name](spark, folder, str(tmp_path / "out"))

    with interrupted():
        resume()
    append_table_file(folder, table_name, rows[1::3])
    with interrupted(after=1, once_published=True):
        resume()
    append_table_file(folder, table_name, rows[2::3])
    return resume()


def test_ingest_stores_each_ping_exactly_once(spark, sample, tmp_path):
    history_df = run_batches_with_crashes(
        spark, "stream_ingest", sample, "feed_payloads", tmp_path
    )
    _, pings, _ = reference_decode_polls(read_rows(sample, "feed_payloads"))
    assert len(index_by_key(history_df, "ping_id", "poll_id")) == len(pings)
    assert_same_rows(history_df.drop("ping_id"), pings)


def test_streaming_lateness_matches_batch_result(spark, sample, tmp_path):
    _, pings, _ = reference_decode_polls(read_rows(sample, "feed_payloads"))
    pings_with_ids = [row | {"ping_id": index} for index, row in enumerate(pings)]
    batch_folder = write_tables(
        tmp_path / "stored",
        **read_schedule_tables(sample),
        vehicle_positions=pings_with_ids,
    )
    expected = run_statement(batch_folder, "ping_lateness")
    for row in expected:
        source_ping = pings[row.pop("ping_id")]
        row |= {
            "poll_id": source_ping["poll_id"],
            "entity_index": source_ping["entity_index"],
        }
        del row["scheduled_sec"]
    assert expected
    scored_df = run_batches_with_crashes(
        spark, "stream_lateness", sample, "feed_payloads", tmp_path
    )
    assert_same_rows(scored_df, expected)


def test_feed_health_counts_each_poll_exactly_once(spark, sample, tmp_path):
    polls_by_window = {}
    for poll in reference_decode_polls(read_rows(sample, "feed_payloads"))[0]:
        received_at = poll["received_at"]
        window_start = received_at.replace(
            minute=received_at.minute // 5 * 5, second=0, microsecond=0
        )
        polls_by_window.setdefault((poll["source_name"], window_start), []).append(poll)

    def compute_lags(polls: list[dict]) -> list[float]:
        timestamped_polls = [poll for poll in polls if poll["feed_timestamp"]]
        return [
            (poll["received_at"] - poll["feed_timestamp"]).total_seconds()
            for poll in timestamped_polls
        ]

    expected = [
        {
            "source_name": source_name,
            "window_start": window_start,
            "polls": len(polls),
            "bad_polls": sum(poll["outcome"] != "ok" for poll in polls),
            "empty_polls": sum(poll["vehicle_entities"] == 0 for poll in polls),
            "vehicle_entities": sum(poll["vehicle_entities"] or 0 for poll in polls),
            "max_lag_sec": max(compute_lags(polls), default=None),
        }
        for (source_name, window_start), polls in polls_by_window.items()
    ]
    health_df = run_batches_with_crashes(
        spark, "stream_feed_health", sample, "feed_payloads", tmp_path
    )
    assert_same_rows(health_df, expected)


def test_late_arriving_ping_merges_sessions_across_midnight(spark, tmp_path):
    def run_sessionization() -> list[tuple]:
        sessions_df = QUERIES["stream_vehicle_sessions"](
            spark, tmp_path, str(tmp_path / "out")
        )
        return [(row.pings, row.trips) for row in sessions_df.collect()]

    initial_pings = [
        ping(1, "T1", A, "2026-06-24 23:55"),
        ping(2, "T1", A, "2026-06-25 00:15"),
    ]
    append_table_file(tmp_path, "vehicle_positions", initial_pings)
    assert run_sessionization() == [(1, 1), (1, 1)]
    append_table_file(
        tmp_path, "vehicle_positions", [ping(3, None, A, "2026-06-25 00:05")]
    )
    assert run_sessionization() == [(3, 1)]


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    append_table_file(tmp_path, "vehicle_positions", [])
    pings_df = read_parquet(
        spark, tmp_path / "vehicle_positions.parquet", VEHICLE_POSITIONS, True
    )
    table = VehicleState()
    output = str(tmp_path / "out")
    stream = runner.start(pings_df, output, table.merge, every_sec=0.2)
    try:
        for batch, expected in [(PINGS[:5], (5, 5)), (PINGS[5:], (7, 12))]:
            append_table_file(tmp_path, "vehicle_positions", batch)
            stream.processAllAvailable()
            (state,) = table.read(Store(spark, output)).collect()
            assert (state.ping_id, state.pings) == expected
    finally:
        stream.stop()


def test_batch_merge_is_retried_after_concurrent_maintenance(
    spark, corner_folder, tmp_path
):
    table = VehicleState()

    def merge_during_maintenance(store: Store, batch_df) -> None:
        table.merge(store, batch_df)
        if store.version == 0:
            Store(spark, tmp_path).publish_beside_appends()

    pings_df = ParquetFolder(spark, corner_folder).stream("vehicle_positions")
    store = runner.merge_available_data(
        pings_df, str(tmp_path), merge_during_maintenance
    )
    assert (store.version, table.read(store).first().pings) == (2, len(PINGS))


def test_daily_merge_resumes_and_processes_only_new_pings(
    spark, awkward_folder, tmp_path
):
    pings = sorted(
        read_rows(awkward_folder, "vehicle_positions"), key=lambda row: row["ping_id"]
    )
    folder = write_tables(
        tmp_path, **read_schedule_tables(awkward_folder), vehicle_positions=pings[:900]
    )

    def merge() -> list[dict]:
        return collect_rows(
            QUERIES["route_daily_merge"](spark, folder, tmp_path / "out", increments=2)
        )

    with interrupted(after=1):
        merge()
    append_table_file(folder, "vehicle_positions", pings[900:])
    merge()
    version = Store(spark, tmp_path / "out").version
    assert_same_rows(merge(), run_statement(awkward_folder, "route_daily_merge"))
    assert Store(spark, tmp_path / "out").version == version == 3


def pings_to_polls(spark, pings: list[dict]):
    return spark.createDataFrame(arrow_table("feed_payloads", map(poll_of, pings)))


def test_batch_compaction_preserves_table_contents(
    spark, monkeypatch, awkward_folder, tmp_path
):
    monkeypatch.setattr(stores, "FOLD_WIDTH", 2)
    dataset = ParquetFolder(spark, awkward_folder)
    for name, table in {
        "stream_lateness_windows": LatenessWindows(dataset.schedule),
        "stream_delay_alerts": DelayAlerts(dataset.schedule),
        "stream_vehicle_sessions": VehicleSessions(),
    }.items():
        merge_new_pings(
            store := Store(spark, tmp_path / name), dataset, table.merge, increments=3
        )
        assert_same_rows(table.read(store), run_statement(awkward_folder, name))


def test_ingest_limits_folder_count_across_batches(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(stores, "FOLD_WIDTH", 2)
    history = history_store(spark, tmp_path)
    pings = [ping(n, "T1", A, f"2026-06-24 15:{n:02}") for n in range(8)]
    for batch_no in range(1, 9):
        assert (
            ingest_polls(history, pings_to_polls(spark, pings[:batch_no])).count() == 1
        )
        for name in ("polls", "vehicle_positions"):
            assert history.folder_count(name, "2026-06-24") == batch_no.bit_count()


def test_late_arriving_ping_does_not_rewrite_session_files(spark, tmp_path):
    def ingest_and_list_files(*days: int) -> set[str]:
        append_table_file(
            tmp_path,
            "vehicle_positions",
            [ping(n, "T1", A, f"2026-06-{n:02}") for n in days],
        )
        QUERIES["stream_vehicle_sessions"](spark, tmp_path, str(tmp_path / "out"))
        return set(Store(spark, tmp_path / "out").read("session_trips").inputFiles())

    files_before = ingest_and_list_files(*range(1, 31))
    files_after = ingest_and_list_files(1)
    (added_file,) = files_before ^ files_after
    assert "2026-06-01" in added_file


def test_history_stream_resumes_after_interruption_and_compaction(
    spark, sample, tmp_path
):
    history = read_rows(sample, "vehicle_positions")
    polls = read_rows(sample, "feed_payloads")
    tables = read_schedule_tables(sample) | {"vehicle_positions": history}
    folder = write_tables(tmp_path / "in", **tables, feed_payloads=polls[::3])
    output = tmp_path

    def resume():
        return QUERIES["stream_follow_history"](spark, folder, str(output))

    resume()
    append_table_file(folder, "feed_payloads", polls[1::3])
    with interrupted(after=1):
        resume()
    compact_store(history_store(spark, output))
    append_table_file(folder, "feed_payloads", polls)

    new_pings = [
        row | {"ping_id": -index}
        for index, row in enumerate(reference_decode_polls(polls)[1], 1)
    ]
    final_folder = write_tables(
        tmp_path / "final", **tables | {"vehicle_positions": history + new_pings}
    )
    aggregates_sql = """route_id, count(*) AS pings, count(*) FILTER (ping_id < 0) AS new_pings,
        count(*) FILTER (lateness_sec > 300) AS late_pings, avg(lateness_sec) AS mean_lateness_sec,
        max(received_at) AS last_seen"""
    expected = run_sql(
        final_folder,
        f"SELECT {aggregates_sql} FROM ({load_statement('kept_pings')}) GROUP BY ALL",
    )
    assert any(row["new_pings"] for row in expected)
    assert_same_rows(resume(), expected)


def test_running_history_stream_processes_newly_ingested_pings(spark, tmp_path):
    table = VehicleState()
    output = str(tmp_path / "out")
    stream = runner.start_history_stream(
        spark, str(tmp_path), None, output, table.merge, every_sec=0.2
    )
    try:
        for version, (batch, expected_count) in enumerate(
            [(PINGS[:5], 5), (PINGS, 12)], start=1
        ):
            ingest_polls(history_store(spark, tmp_path), pings_to_polls(spark, batch))
            deadline = time.monotonic() + 120
            while (
                Store(spark, output).version < version and time.monotonic() < deadline
            ):
                stream.awaitTermination(0.1)
            assert table.read(Store(spark, output)).first().pings == expected_count
    finally:
        stream.stop()
