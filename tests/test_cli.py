"""End-to-end CLI tests, from raw feed files to reports."""

import csv

import pytest

from punctual.cli import main
from punctual.plans.catalog import all_queries
from punctual.sources.dataset import Warehouse
from punctual.sources.store import Store
from punctual.streaming.vehicles import VehicleSessions
from tests.samples import files
from tests.samples.corner_line import PINGS
from tests.samples.wire import poll_of
from tests.support import (
    assert_same_rows,
    append_table_file,
    collect_rows,
    run_statement,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(command: str, *extra_args: str, status: int = 0) -> str:
        assert main([*command.split(), *extra_args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


def test_stream_matches_batch_when_warehouse_is_compacted_between_runs(
    spark, run, tmp_path
):
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    polls_path = f"{tmp_path}/feed_payloads.parquet"
    for ping_batch in (PINGS[0::3], PINGS[1::3], PINGS[2::3]):
        append_table_file(tmp_path, "feed_payloads", map(poll_of, ping_batch))
        run(f"ingest {warehouse_arg} --polls {polls_path}")
        run(f"stream vehicle_sessions {warehouse_arg} --output {tmp_path}/live --once")
        run(f"compact {tmp_path}/warehouse/history")
    stored_pings = collect_rows(Warehouse(spark, f"{tmp_path}/warehouse").pings)
    batch_dir = write_tables(tmp_path / "batch", vehicle_positions=stored_pings)
    sessions_df = VehicleSessions.read(Store(spark, tmp_path / "live"))
    assert len(stored_pings) == len(PINGS)
    assert_same_rows(sessions_df, run_statement(batch_dir, "stream_vehicle_sessions"))
    assert "name an output" in run(f"query retention_rollup {warehouse_arg}", status=1)


def test_snapshot_archive_can_be_validated_before_loading(run, tmp_path):
    files.write_folder(tmp_path / "corner" / "2026-06-01", files.BAD_KEYS)
    output = run(f"query check_foreign_key --snapshots {tmp_path}")
    assert "|stop_times.txt|trip_id    |T9" in output


def test_missing_inputs_are_reported_on_stderr(run, tmp_path):
    load_args = (
        f"--warehouse {tmp_path} --snapshot-date 2026-06-01 --source-name corner"
    )
    assert "no snapshot folder" in run(
        f"load {load_args} --snapshot-dir {tmp_path}/nowhere", status=1
    )
    assert "no table vehicle_positions" in run(
        f"query poll_gaps --data {tmp_path}", status=1
    )


def test_every_query_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ for name, query in all_queries().items()
    )
