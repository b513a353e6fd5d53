"""Test loading snapshots into a warehouse and the reports that score against them."""

from datetime import date

import pyarrow as pa
import pytest
from punctual.jobs.load_schedule import load_folder
from punctual.plans.lateness import queries as lateness
from punctual.plans.loads.queries import (
    check_ingest_log,
    check_stored_tables,
    load_row_counts,
)
from punctual.plans.snapshots import queries as snapshots
from punctual.schemas import SCHEDULE_TABLES, SNAPSHOT_KEY
from punctual.sources.dataset import Dataset, ParquetFolder, Warehouse
from punctual.sources.snapshot_files import read_snapshot_archive
from punctual.sources.store import Store
from punctual.sources.warehouse import schedule_store
from punctual.streaming.feeds import LiveLateness
from punctual.streaming.runner import make_reloading_merge
from tests.samples import files
from tests.samples.corner_line import FILES, PINGS, SCHEDULE
from tests.samples.wire import poll_of
from tests.support import (
    arrow_table,
    assert_same_rows,
    index_by_key,
    append_table_file,
    collect_rows,
    run_statement,
    write_tables,
)


@pytest.fixture
def load(spark, tmp_path, tmp_path_factory):
    """Return a function that loads files as a June 2026 snapshot into the `tmp_path` warehouse."""

    def load_files(
        snapshot: dict, day: int, source_name: str = "corner", **options
    ) -> dict[str, int]:
        folder = files.write_folder(
            tmp_path_factory.mktemp("snapshot") / "gtfs", snapshot
        )
        return load_folder(
            spark, tmp_path, folder, date(2026, 6, day), source_name, **options
        )

    return load_files


def test_loaded_snapshot_is_logged_and_ready_for_scoring(
    spark, load, tmp_path, corner_folder
):
    counts = load(
        files.override_files(stops=files.MESSY_STOPS),
        1,
        source_url="https://transit.example",
    )
    assert list(counts.values()) == [1, 1, 4, 1, 0, 3, 3, 6, 4, 1, 6]

    pings_df = ParquetFolder(spark, corner_folder).pings
    warehouse = Warehouse(spark, tmp_path, vehicle_positions=pings_df)
    (entry,) = warehouse["ingest_log"].collect()
    assert (entry.ingest_id, entry.status) == (1, "completed")
    assert entry.source_url == "https://transit.example"
    assert entry.notes == "skipped columns: Stop_Desc in stops.txt"
    assert entry.started_at < entry.completed_at
    assert (
        index_by_key(load_row_counts(spark, warehouse), "table_name", "row_count")
        == counts
    )
    assert index_by_key(warehouse["stops"], "stop_id", "stop_code") == {
        "A": "007",
        "B": "",
        "C": "\r",
        "S": None,
    }
    assert_same_rows(
        lateness.ping_lateness(spark, warehouse),
        run_statement(corner_folder, "ping_lateness"),
    )


def test_load_reports_all_missing_files_and_logs_nothing(spark, load, tmp_path):
    with pytest.raises(FileNotFoundError, match="lacks routes.txt, shapes.txt"):
        load(files.override_files(routes=None, shapes=None), 1)
    assert schedule_store(spark, tmp_path).version == 0


def test_live_scoring_reloads_updated_schedule(spark, load, tmp_path):
    merge = make_reloading_merge(
        tmp_path, None, lambda dataset: LiveLateness(dataset.schedule.staged())
    )
    store = Store(spark, tmp_path / "live")
    for day, snapshot in enumerate([FILES, files.RETIMED_FILES], start=1):
        load(snapshot, day)
        stop_b_payloads = arrow_table("feed_payloads", [poll_of(PINGS[3], poll_id=day)])
        merge(store, spark.createDataFrame(stop_b_payloads))
    assert index_by_key(LiveLateness.read(store), "poll_id", "lateness_sec") == {
        1: 120,
        2: 0,
    }


def test_load_snapshot_is_idempotent(spark, awkward_folder, tmp_path):
    first_run = collect_rows(snapshots.load_snapshot(spark, awkward_folder, tmp_path))
    assert_same_rows(
        snapshots.load_snapshot(spark, awkward_folder, tmp_path), first_run
    )
    assert "missing files: routes.txt, shapes.txt" in {
        row["error_message"] for row in first_run
    }
    published_df = snapshots.snapshot_replace(spark, awkward_folder, tmp_path)
    assert_same_rows(published_df, run_statement(awkward_folder, "snapshot_replace"))


def test_line_numbers_are_preserved_across_input_splits(spark, settings, tmp_path):
    lines = [f"line {line_no}\r" for line_no in range(1, 3001)]
    files.write_folder(tmp_path / "a + b 100%" / "2026-06-01", {"stops.txt": lines})
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 5000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    lines_df = read_snapshot_archive(spark, tmp_path)
    assert index_by_key(lines_df, "line_no", "line_text") == dict(
        enumerate(lines, start=1)
    )
    assert tuple(lines_df.first())[:3] == ("a + b 100%", date(2026, 6, 1), "stops.txt")


def test_quoted_field_can_span_lines_and_input_splits(spark, settings, tmp_path):
    settings(
        {"spark.sql.files.maxPartitionBytes": 12, "spark.sql.files.openCostInBytes": 1}
    )
    # Synthetic data; the last record is deliberately truncated.
    stops = [
        "stop_id,stop_name",
        'A,"two\r',
        'lines"',
        '"B',
        '","x',
        "",
        '""y"""',
        "C,c",
        'D,"cut',
    ]
    files.write_folder(tmp_path / "corner" / "2026-06-01", {"stops.txt": stops})
    dataset = Dataset(spark, snapshot_lines=read_snapshot_archive(spark, tmp_path))
    parsed_rows = (
        snapshots.csv_scan_stops(spark, dataset)
        .select("line_no", "stop_id", "stop_name")
        .collect()
    )
    assert sorted(parsed_rows) == [
        (2, "A", "two\r\nlines"),
        (4, "B\n", 'x\n\n"y"'),
        (8, "C", "c"),
    ]
    assert index_by_key(
        snapshots.check_bad_values(spark, dataset), "line_no", "problem"
    ) == {9: "malformed"}


def test_quoted_field_has_no_line_limit(spark, tmp_path):
    # Synthetic data; records B and D deliberately contain unescaped quotes.
    stops = [
        "stop_id,stop_name",
        'A,"',
        *["x"] * 5000,
        '"',
        'B,5" gap',
        "C,c",
        'D,6" gap',
    ]
    files.write_folder(tmp_path / "corner" / "2026-06-01", {"stops.txt": stops})
    dataset = Dataset(spark, snapshot_lines=read_snapshot_archive(spark, tmp_path))
    names = index_by_key(
        snapshots.csv_scan_stops(spark, dataset), "stop_id", "stop_name"
    )
    assert names == {"A": "\n" + "x\n" * 5000, "C": "c"}


def test_row_counts_use_last_value_for_duplicate_json_key(spark, tmp_path):
    entry = {
        "ingest_id": 1,
        "status": "completed",
        "row_counts": '{"a":1,"b":2,"a":100}',
    }
    counts_df = load_row_counts(spark, write_tables(tmp_path, ingest_log=[entry]))
    assert index_by_key(counts_df, "table_name", "row_count") == {"a": 100, "b": 2}


def test_stop_versions_merge_is_order_independent_and_idempotent(
    spark, awkward_folder, tmp_path
):
    for step, days in enumerate([(3, 9), (1, 2, 5, 9, 11), (7, 1)]):
        lines = [
            row for row in files.SNAPSHOT_LINES if row["snapshot_date"].day in days
        ]
        append_table_file(tmp_path / f"in{step}", "snapshot_lines", lines)
        history_df = snapshots.stop_versions_merge(
            spark, tmp_path / f"in{step}", tmp_path / "out"
        )
    assert_same_rows(history_df, run_statement(awkward_folder, "stop_versions_merge"))


@pytest.fixture(scope="module", params=["sample", "made up"])
def raw_folder(request, sample, tmp_path_factory):
    if request.param == "sample":
        return sample
    invalid_timezone_agency = [
        FILES["agency.txt"][0],
        "1,Elsewhere,https://transit.example,Mars/Olympus",
    ]
    shifted_pings = [
        ping
        | {
            "ping_id": 100 * day + index,
            "received_at": ping["received_at"].replace(day=day),
        }
        for day in (2, 3, 6, 7, 12)
        for index, ping in enumerate(PINGS)
    ]
    sources = ["steady", "Steady", "broken", "mars", "unheard of"]
    return write_tables(
        tmp_path_factory.mktemp("raw"),
        snapshot_lines=files.SNAPSHOT_LINES
        + files.make_snapshot_lines(
            "mars", 3, files.override_files(agency=invalid_timezone_agency)
        ),
        vehicle_positions=shifted_pings,
        feed_payloads=[
            poll_of(ping, source_name=sources[n % 5])
            for n, ping in enumerate(shifted_pings)
        ],
    )


@pytest.fixture(scope="module")
def loadable(raw_folder) -> list[tuple[dict, dict[str, list[dict]]]]:
    """Return each loadable snapshot and its typed tables, computed without Spark."""
    records = run_statement(raw_folder, "file_records")

    def build_typed_rows(snapshot: dict, table) -> list[dict]:
        schema = arrow_table(table.name, []).schema
        rows = [
            dict(record["field"])
            for record in records
            if record["file_name"] == table.file_name
            and all(record[name] == snapshot[name] for name in SNAPSHOT_KEY)
        ]
        string_table = pa.Table.from_pylist(
            rows, pa.schema(dict.fromkeys(schema.names, pa.string()))
        )
        return string_table.cast(schema).to_pylist()

    return [
        (
            snapshot,
            {
                table.name: build_typed_rows(snapshot, table)
                for table in SCHEDULE_TABLES
            },
        )
        for snapshot in run_statement(raw_folder, "loadable_snapshots")
    ]


def get_snapshot_key(snapshot: dict) -> dict:
    return {name: snapshot[name] for name in SNAPSHOT_KEY}


def test_load_reports_status_and_row_counts_per_snapshot(spark, raw_folder, loadable):
    expected_completed = []
    for snapshot, tables in loadable:
        shape_ids = {row["shape_id"] for row in tables["shapes"]}
        trip_ids_with_shape = {
            row["trip_id"] for row in tables["trips"] if row["shape_id"] in shape_ids
        }
        progress_count = sum(
            row["trip_id"] in trip_ids_with_shape for row in tables["stop_times"]
        )
        expected_completed.append(
            get_snapshot_key(snapshot)
            | {"status": "completed", "is_current": not snapshot["next_date"]}
            | {f"n_{name}": len(rows) for name, rows in tables.items()}
            | {"n_stops_geom": len(tables["stops"]), "n_shapes_geom": len(shape_ids)}
            | {"n_trip_stop_progress": progress_count, "error_message": None}
        )
    load_results = collect_rows(snapshots.load_snapshot(spark, raw_folder))
    assert_same_rows(
        [row for row in load_results if row["status"] == "completed"],
        expected_completed,
    )
    validation_results = run_statement(raw_folder, "snapshot_validate")
    assert_same_rows(
        [
            get_snapshot_key(row) | {"whole": row["status"] != "rejected"}
            for row in load_results
        ],
        [
            get_snapshot_key(row) | {"whole": row["is_complete"]}
            for row in validation_results
        ],
    )
    for row in load_results:
        if row["status"] != "completed":
            assert (
                row["error_message"]
                and row["is_current"] is False
                and row["n_stops"] is None
            )


def test_detects_constraint_violations_in_externally_written_tables(spark, tmp_path):
    pings = [*PINGS, PINGS[0], PINGS[0] | {"vehicle_id": None}]
    folder = write_tables(tmp_path, **SCHEDULE, vehicle_positions=pings)
    violations = check_stored_tables(spark, folder).filter("violations > 0").collect()
    assert set(map(tuple, violations)) == {
        ("vehicle_positions", "primary_key", "ping_id", 2),
        ("vehicle_positions", "not_null", "vehicle_id", 1),
        ("trips", "foreign_key", "route_id", 3),
    }
