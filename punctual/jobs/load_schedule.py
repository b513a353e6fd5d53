"""Load schedule snapshots: validate, log, derive geometry and publish.

A source's eight raw tables, three derived tables and log entry are updated atomically.
"""

import json
import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from punctual.functions.csv_fields import parse_header
from punctual.jobs.geometry import write_geometry
from punctual.jobs.load_log import LoadLog
from punctual.operators.constraints import has_sound_keys
from punctual.operators.planning import run_concurrently
from punctual.operators.schedule import SCHEDULE_INPUTS, Schedule
from punctual.operators.schedule_files import classify_header_columns, parse_typed_lines
from punctual.operators.snapshots import COUNTED_TABLES, Snapshots
from punctual.schemas import SCHEDULE_TABLES, SNAPSHOT_KEY, STOP_TIMES, Table
from punctual.scratch import checkpoint
from punctual.sources.snapshot_files import read_snapshot, schedule_paths
from punctual.sources.store import Store
from punctual.sources.warehouse import (
    PUBLISHED_TABLE,
    collect_partition_names,
    schedule_store,
)

logger = logging.getLogger(__name__)


class LoadError(Exception):
    """A snapshot is incomplete or failed validation. None of its data was published."""


def load_folder(
    spark: SparkSession,
    warehouse: str,
    folder: str,
    snapshot_date: date,
    source_name: str,
    source_url: str | None = None,
    roll_back: bool = False,
) -> dict[str, int]:
    """Load one unzipped GTFS folder and return the number of rows written to each of its tables.

    Each file is cast once, directly into its unpublished table. Only if a line or key check fails
    are the lines numbered and validated, to reassemble multiline records or report the error.
    """
    paths = schedule_paths(spark, folder)
    files = {
        table: spark.read.text(path, lineSep="\n") for table, path in paths.items()
    }
    header_exprs = "value", f"{parse_header('value')} AS names"
    header_readers = (lines.selectExpr(*header_exprs).first for lines in files.values())
    headers = dict(zip(files, run_concurrently(spark, *header_readers)))
    if empty_files := [
        table.file_name for table, header in headers.items() if header is None
    ]:
        raise LoadError(
            f"{', '.join(empty_files)} in {folder} must at least have a header"
        )
    if notes := _format_skipped_columns(headers):
        logger.warning(notes)

    store = schedule_store(spark, warehouse)
    key_columns = dict(zip(SNAPSHOT_KEY, map(lit, (source_name, snapshot_date))))
    snapshot_df = spark.range(1, numPartitions=1).withColumns(key_columns).drop("id")
    log = LoadLog.start(store, snapshot_df, source_url)
    with log.recording_errors(warehouse):
        writer = _LoadWriter(store, log.part, key_columns)
        if _write_if_valid(files, headers, writer):
            counts = {name: writer.counts[name] for name in COUNTED_TABLES}
            run_concurrently(
                spark,
                lambda: _select_snapshots_to_publish(
                    snapshot_df, log, store, roll_back
                ),
                lambda: log.complete(store, json.dumps(counts), notes),
            )
            store.publish()
            is_current, error_message = log.part in store.parts(STOP_TIMES.name), None
        else:
            snapshots = Snapshots(
                read_snapshot(spark, folder, source_name, snapshot_date)
            )
            outcome = _validate_and_load(snapshots, warehouse, log, roll_back).first()
            counts = {name: outcome[f"n_{name}"] for name in COUNTED_TABLES}
            is_current, error_message = outcome.is_current, outcome.error_message
    if error_message:
        raise LoadError(error_message)
    if not is_current:
        logger.warning("a newer snapshot of %s stays published", source_name)
    return counts


def load_snapshots(
    snapshots: Snapshots,
    warehouse: str,
    source_url: str | None = None,
    roll_back: bool = False,
) -> DataFrame:
    """Load any number of snapshots and return one outcome row per snapshot.

    Each source's latest loadable snapshot is published, unless a newer one is already published
    and `roll_back` is not set. Incomplete snapshots are rejected before anything is logged, and
    errors in one snapshot never block another.
    """
    store = schedule_store(snapshots.headers.sparkSession, warehouse)
    log = LoadLog.start(store, snapshots.inventory.filter("is_complete"), source_url)
    with log.recording_errors(warehouse):
        return _validate_and_load(snapshots, warehouse, log, roll_back)


class _LoadWriter:
    """Appends to one load's partition of each table, counting the rows as they are written."""

    def __init__(
        self, store: Store, partition: str, constants: dict[str, Column] | None = None
    ):
        self._store, self._part = store, partition
        self._constants = (constants or {}) | {"load_part": lit(partition)}
        self.counts: dict[str, int] = {}

    def write(self, table_name: str, df: DataFrame) -> DataFrame:
        observation = Observation()
        df = df.withColumns(self._constants).observe(
            observation, count("*").alias("rows")
        )
        stored_df = self._store.append(table_name, df, self._part)
        self.counts[table_name] = observation.get["rows"]
        return stored_df


def _format_skipped_columns(headers: dict[Table, Row]) -> str | None:
    skipped_columns = sorted(
        f"{name} in {table.file_name}"
        for table, header in headers.items()
        for name in set(header.names).difference(table.columns)
    )
    return f"skipped columns: {', '.join(skipped_columns)}" if skipped_columns else None


def _write_if_valid(
    files: dict[Table, DataFrame], headers: dict[Table, Row], writer: _LoadWriter
) -> bool:
    """Write the raw tables and, if they pass validation, their geometry. Return True on success."""

    def write_raw_table(table: Table) -> DataFrame | None:
        observation = Observation()
        is_header = col("value") == headers[table].value
        lines = parse_typed_lines(files[table], table, headers[table].names).observe(
            observation, count_if(is_header | col("is_faulty")).alias("not_records")
        )
        stored_df = writer.write(
            table.name, lines.filter(~is_header).select(*table.columns)
        )
        return stored_df if observation.get["not_records"] == 1 else None

    spark = files[STOP_TIMES].sparkSession
    raw_tables = dict(
        zip(
            files,
            run_concurrently(
                spark, *(partial(write_raw_table, table) for table in files)
            ),
        )
    )
    if any(df is None for df in raw_tables.values()):
        return False
    tables_by_name = {table.name: df for table, df in raw_tables.items()}
    schedule = Schedule(*(tables_by_name[name] for name in SCHEDULE_INPUTS))
    return write_geometry(schedule, writer.write, partial(has_sound_keys, raw_tables))


def _validate_and_load(
    snapshots: Snapshots, warehouse: str, log: LoadLog, roll_back: bool
) -> DataFrame:
    store = schedule_store(log.entries.sparkSession, warehouse)
    selected_keys = _select_snapshots_to_publish(
        snapshots.newest, log, store, roll_back
    )
    writer = _LoadWriter(store, log.part)
    _, outcomes = run_concurrently(
        store.spark,
        lambda: _write_tables(snapshots, selected_keys, writer),
        lambda: checkpoint(_build_load_outcomes(snapshots)),
    )
    total_exprs = (f"nvl(sum(counts.{name}), 0) AS {name}" for name in COUNTED_TABLES)
    expected_counts, _ = run_concurrently(
        store.spark,
        outcomes.join(selected_keys, list(SNAPSHOT_KEY)).selectExpr(*total_exprs).first,
        lambda: log.finish(store, outcomes),
    )
    if expected_counts.asDict() != writer.counts:
        raise LoadError(
            f"{writer.counts} rows were written instead of {expected_counts.asDict()}"
        )
    store.publish()
    return outcomes.join(
        store.read(PUBLISHED_TABLE), list(SNAPSHOT_KEY), "left"
    ).selectExpr(
        *SNAPSHOT_KEY,
        "status",
        "status = 'completed' AND ingest_id IS NOT NULL AS is_current",
        *(f"counts.{name} AS n_{name}" for name in COUNTED_TABLES),
        "error_message",
        "notes",
    )


def _select_snapshots_to_publish(
    latest_snapshots: DataFrame, log: LoadLog, store: Store, roll_back: bool
) -> DataFrame:
    """Make this load current for each source that gets a new snapshot, and return those snapshots."""
    current_snapshots = latest_snapshots.join(
        log.entries, list(SNAPSHOT_KEY)
    ).selectExpr(*SNAPSHOT_KEY, "ingest_id", f"'{log.part}' AS load_part")
    if PUBLISHED_TABLE in store:
        load_struct = "struct(snapshot_date, ingest_id, load_part)"
        ordering_key = "ingest_id" if roll_back else load_struct
        current_snapshots = (
            current_snapshots.unionByName(store.read(PUBLISHED_TABLE))
            .groupBy("source_name")
            .agg(expr(f"max_by({load_struct}, {ordering_key}) AS winner"))
            .select("source_name", "winner.*")
        )
    current_snapshots = store.replace(PUBLISHED_TABLE, current_snapshots)
    if (load_partitions := set(store.parts(STOP_TIMES.name))) - {log.part}:
        stale_partitions = load_partitions.difference(
            collect_partition_names(current_snapshots, col("load_part"))
        )
        for name in COUNTED_TABLES:
            store.forget(name, stale_partitions)
    return current_snapshots.filter(col("load_part") == log.part).select(*SNAPSHOT_KEY)


def _write_tables(
    snapshots: Snapshots, selected_keys: DataFrame, writer: _LoadWriter
) -> None:
    """Write the selected snapshots' raw tables and the geometry derived from them."""
    raw_tables = {
        table.name: snapshots.table(table, selected_keys) for table in SCHEDULE_TABLES
    }
    schedule = Schedule(
        *(raw_tables[name] for name in SCHEDULE_INPUTS), scope=SNAPSHOT_KEY
    )
    run_concurrently(
        selected_keys.sparkSession,
        partial(write_geometry, schedule, writer.write),
        *(partial(writer.write, name, df) for name, df in raw_tables.items()),
    )


def _build_load_outcomes(snapshots: Snapshots) -> DataFrame:
    skipped_columns = (
        classify_header_columns(snapshots.headers)
        .filter("outcome = 'skipped'")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            expr(
                "sort_array(collect_list(column_name || ' in ' || file_name)) AS skipped"
            )
        )
    )
    return (
        snapshots.verdicts.join(snapshots.row_counts(), list(SNAPSHOT_KEY), "left")
        .join(skipped_columns, list(SNAPSHOT_KEY), "left")
        .withColumn("counts", expr("if(status = 'completed', counts, NULL)"))
        .selectExpr(
            "* EXCEPT (skipped)",
            "to_json(counts) AS row_counts",
            "'skipped columns: ' || array_join(skipped, ', ') AS notes",
        )
    )
