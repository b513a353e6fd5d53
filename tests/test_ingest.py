"""Test poll decoding, ingestion into the ping history, and retention."""

from datetime import date, timedelta

import pytest

from punctual.jobs.ingest import PINGS, QUARANTINE, ingest_polls
from punctual.jobs.retention import SUMMARY_TABLE, compact_store
from punctual.operators import polls as poll_operators
from punctual.plans.feeds import queries as feeds
from punctual.plans.history.queries import retention_rollup
from punctual.schemas import VEHICLE_POSITIONS
from punctual.sources.dataset import ParquetFolder, Warehouse
from punctual.sources.warehouse import history_store
from tests.samples import corner_line
from tests.samples.wire import (
    reference_decode_polls,
    feed,
    encode_message,
    make_poll,
    poll_of,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    interrupted,
    append_table_file,
    read_rows,
    collect_rows,
    run_statement,
    utc,
    write_tables,
)

NOW = utc("2026-06-26 12:00")
VEHICLE = (8, encode_message((1, "V1")))
POSITION = (2, encode_message((1, 47.3473473), (2, -122.5)))


def entity(*fields) -> bytes:
    return encode_message((1, "entity"), (4, encode_message(*fields)))


def make_trip_entity(*fields) -> bytes:
    return entity(VEHICLE, POSITION, (1, encode_message(*fields)))


# Synthetic payloads, most of them deliberately malformed.
EDGE_CASE_ENTITIES = [
    encode_message((1, "alert"), (5, b"\xff is not read")),
    entity(VEHICLE, POSITION),
    entity((8, b""), (2, b""), (1, b"")),
    entity(
        VEHICLE,
        (2, encode_message((3, 0.0), (5, 0.0))),
        (1, encode_message((6, 0))),
        (3, 0),
        (4, 0),
        (5, 0),
    ),
    entity(
        VEHICLE,
        POSITION,
        (1, encode_message((6, 2**15))),
        (3, 2**32 + 1),
        (4, 3),
        (5, 2**64 - 1),
    ),
    entity(POSITION),
    entity(VEHICLE),
    entity(),
    entity(
        VEHICLE,
        (2, encode_message((1, float("nan")), (2, float("inf")))),
        (7, b"caf\xe9"),
        (99, 1),
    ),
    entity(VEHICLE, POSITION) + encode_message((2, 1)),
    *(
        make_trip_entity((3, day))
        for day in ("20260624", "2026062", "20261345", " 2026062", "00010101")
    ),
]
EDGE_CASE_POLLS = [
    make_poll(1, NOW, feed(*EDGE_CASE_ENTITIES, timestamp=1782475190)),
    make_poll(1, NOW, feed(*EDGE_CASE_ENTITIES, timestamp=1782475190)),
    make_poll(
        -(2**63),
        NOW,
        feed(EDGE_CASE_ENTITIES[1], EDGE_CASE_ENTITIES[1], timestamp=253402300800),
    ),
    make_poll(
        2**63 - 1,
        NOW - timedelta(days=2),
        feed(EDGE_CASE_ENTITIES[1], EDGE_CASE_ENTITIES[1]),
    ),
    make_poll(2, NOW, b""),
    make_poll(3, NOW, feed(EDGE_CASE_ENTITIES[0]), http_status=399),
    make_poll(4, NOW, feed(*EDGE_CASE_ENTITIES)[:-3]),
    make_poll(5, NOW, b"<html>Bad Gateway</html>"),
    make_poll(6, NOW, feed(EDGE_CASE_ENTITIES[1], entity((2, b"\x0d\x00")))),
    make_poll(7, NOW, None),
    make_poll(8, NOW, feed(*EDGE_CASE_ENTITIES), http_status=400),
    make_poll(9, NOW, feed(*EDGE_CASE_ENTITIES), http_status=None),
]


@pytest.fixture
def odd_folder(tmp_path):
    tables = {"feed_payloads": EDGE_CASE_POLLS, "vehicle_positions": corner_line.PINGS}
    return write_tables(tmp_path / "in", **tables)


@pytest.mark.parametrize("tables", ["sample", "odd_folder"])
def test_decoded_polls_match_reference_decoder(spark, request, tables):
    folder = request.getfixturevalue(tables)
    polls, pings, rejects = reference_decode_polls(read_rows(folder, "feed_payloads"))
    assert_same_rows(feeds.feed_decode(spark, folder), polls)
    assert_same_rows(feeds.ping_append(spark, folder).drop("ping_id"), pings)
    assert_same_rows(feeds.ping_quarantine(spark, folder), rejects)


def test_large_input_shuffles_only_duplicate_payloads(spark, monkeypatch, odd_folder):
    monkeypatch.setattr(poll_operators, "SHUFFLED_BYTES", 0)
    decoded_df = feeds.feed_decode(spark, odd_folder)
    assert_same_rows(decoded_df, reference_decode_polls(EDGE_CASE_POLLS)[0])
    plan = decoded_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("FileScan")]


def test_one_invalid_entity_rejects_entire_poll(spark, tmp_path):
    overflow_entity = entity(VEHICLE, POSITION, (3, 2**31))
    edge_cases = [*EDGE_CASE_ENTITIES, overflow_entity]
    polls = [
        make_poll(100 + n, NOW, feed(EDGE_CASE_ENTITIES[1], edge_case))
        for n, edge_case in enumerate(edge_cases)
    ]
    folder = write_tables(tmp_path / "in", feed_payloads=polls + EDGE_CASE_POLLS)
    results = {
        row.poll_id: row[2:]
        for row in feeds.ingest_whole_polls(spark, folder).collect()
    }
    invalid_indices = {4, 5, 6, 7, 12, 13, 15}
    for n in range(1, len(edge_cases)):
        expected = (
            ("rejected", 1, 1, 0) if n in invalid_indices else ("stored", 0, None, 2)
        )
        assert results[100 + n] == expected
    assert (results[100], results[1]) == (("stored", 0, None, 1), ("rejected", 6, 4, 0))
    outcomes = [results[poll_id][0] for poll_id in (2, 3, 4, 7)]
    assert outcomes == ["empty", "empty", "undecodable", "fetch_failed"]


def test_unset_field_defaults_depend_on_parent_message_presence(spark, odd_folder):
    pings = collect_rows(
        feeds.ping_append(spark, odd_folder).filter("poll_id = 1").sort("entity_index")
    )
    assert list(pings[0]) == ["poll_id", "entity_index", *VEHICLE_POSITIONS.columns]
    no_trip, empty, zeros, overflow = pings[:4]
    assert (no_trip["trip_id"], no_trip["vehicle_lat"]) == (None, 47.347347259521484)
    assert [empty[name] for name in ("vehicle_id", "trip_id", "vehicle_lon")] == [
        "",
        "",
        0,
    ]
    columns = (
        "direction_id",
        "current_stop_seq",
        "current_status",
        "vehicle_timestamp",
    )
    assert [zeros[name] for name in columns] == [0, 0, "INCOMING_AT", utc("1970-01-01")]
    assert (
        [empty[name] for name in columns]
        == [overflow[name] for name in columns]
        == [None] * 4
    )
    start_dates = [ping["start_date"] for ping in pings[-5:]]
    assert start_dates == [date(2026, 6, 24), None, None, None, date(1, 1, 1)]


def test_append_preserves_existing_pings_and_deduplicates_polls(
    spark, odd_folder, tmp_path
):
    warehouse = tmp_path / "warehouse"
    initial_count = feeds.ping_append(spark, odd_folder, warehouse).count()
    append_table_file(
        odd_folder,
        "feed_payloads",
        [*EDGE_CASE_POLLS, EDGE_CASE_POLLS[3] | {"poll_id": 10}],
    )
    new_rows = feeds.ping_append(spark, odd_folder, warehouse).collect()
    assert [row.poll_id for row in new_rows] == [10, 10]

    store = history_store(spark, warehouse)
    history_df = store.read(PINGS)
    assert (
        len(index_by_key(history_df, "ping_id", "poll_id"))
        == len(corner_line.PINGS) + initial_count + 2
    )
    assert_same_rows(
        Warehouse(spark, warehouse).pings.filter("ping_id <= 12"),
        read_rows(odd_folder, PINGS),
    )
    points = index_by_key(history_df.filter("poll_id = 10"), "entity_index", "geom")
    assert points[0] == {"lon": -122.5, "lat": 47.347347259521484}
    assert_same_rows(store.read(QUARANTINE), reference_decode_polls(EDGE_CASE_POLLS)[2])


def test_retry_after_interrupted_ingest_writes_pings_exactly_once(
    spark, odd_folder, tmp_path
):
    polls_df = ParquetFolder(spark, odd_folder)["feed_payloads"]
    with interrupted():
        ingest_polls(history_store(spark, tmp_path), polls_df)
    ingest_polls(history_store(spark, tmp_path), polls_df)
    assert history_store(spark, tmp_path).read(PINGS).count() == len(
        reference_decode_polls(EDGE_CASE_POLLS)[1]
    )


def test_retention_keeps_only_recent_pings_after_interruption_and_reruns(
    spark, awkward_folder, tmp_path
):
    with interrupted(after=1):
        retention_rollup(spark, awkward_folder, tmp_path)
    retention_rollup(spark, awkward_folder, tmp_path, raw_days=4)
    for _ in range(2):
        tiers_df = retention_rollup(spark, awkward_folder, tmp_path)
        assert_same_rows(tiers_df, run_statement(awkward_folder, "retention_rollup"))

    dated_pings = run_statement(awkward_folder, "dated_pings")
    cutoff_date = max(row["local_date"] for row in dated_pings) - timedelta(days=2)
    recent_ids = {
        row["ping_id"] for row in dated_pings if row["local_date"] >= cutoff_date
    }
    expected = [
        row for row in read_rows(awkward_folder, PINGS) if row["ping_id"] in recent_ids
    ]
    assert_same_rows(Warehouse(spark, tmp_path).pings, expected)


def test_late_arriving_ping_for_expired_day_is_merged_into_summary(spark, tmp_path):
    folder = write_tables(
        tmp_path / "in",
        vehicle_positions=corner_line.PINGS,
        feed_payloads=[poll_of(corner_line.PINGS[0])],
    )
    retention_rollup(spark, folder, tmp_path, raw_days=1)
    (late_ping,) = feeds.ping_append(spark, folder, tmp_path).collect()
    tiers = retention_rollup(spark, folder, tmp_path, raw_days=1).collect()
    assert late_ping.ping_id > 12
    counts = {row.tier: (row.pings, row.trips) for row in tiers}
    assert counts == {"summary": (11, 3), "raw": (2, 1)}
    assert SUMMARY_TABLE in history_store(spark, tmp_path)


def test_compaction_merges_past_day_partitions_and_preserves_rows(spark, tmp_path):
    folder = write_tables(
        tmp_path / "in", feed_payloads=map(poll_of, corner_line.PINGS)
    )
    polls_df, store = ParquetFolder(spark, folder)["feed_payloads"], history_store(
        spark, tmp_path
    )
    for batch_filter in ("poll_id <= 6", "poll_id > 6"):
        ingest_polls(store, polls_df.filter(batch_filter))
    rows_before = collect_rows(store.read(PINGS))

    compact_store(store)
    store = history_store(spark, tmp_path)
    assert [store.folder_count(PINGS, day) for day in store.parts(PINGS)] == [1, 2]
    assert_same_rows(store.read(PINGS), rows_before)
    assert ingest_polls(store, polls_df).isEmpty()
