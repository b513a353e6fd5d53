"""Validate raw schedule snapshots and parse them into typed tables."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead

from punctual.operators import schedule_files
from punctual.operators.constraints import summarise_violations
from punctual.operators.planning import run_concurrently, union_all
from punctual.operators.schedule import Schedule
from punctual.schemas import (
    DERIVED_TABLES,
    SCHEDULE_TABLES,
    SHAPES,
    SNAPSHOT_KEY,
    STOP_TIMES,
    STOPS,
    TRIPS,
    Table,
)
from punctual.scratch import stage

COUNTED_TABLES = (*(table.name for table in SCHEDULE_TABLES), *DERIVED_TABLES)


def with_adjacent_dates(snapshots: DataFrame) -> DataFrame:
    """Add each snapshot's `previous_date` and `next_date` within its source, null at either end."""
    source_window = Window.partitionBy("source_name").orderBy("snapshot_date")
    return snapshots.withColumns(
        {
            "previous_date": lag("snapshot_date").over(source_window),
            "next_date": lead("snapshot_date").over(source_window),
        }
    )


class Snapshots:
    """Schedule snapshots read from raw file lines. Lines are parsed once, into a staging table."""

    def __init__(self, lines: DataFrame):
        self._lines = lines

    @cached_property
    def headers(self) -> DataFrame:
        """File headers, staged so the planner knows their size and avoids shuffling every line."""
        return stage(schedule_files.extract_file_headers(self._lines), "headers")

    @property
    def inventory(self) -> DataFrame:
        return schedule_files.inventory(self.headers)

    def parse(self) -> DataFrame:
        """Parse the text records without staging them, for callers that read them only once."""
        return schedule_files.parse_text_records(self._lines, self.headers)

    @cached_property
    def records(self) -> DataFrame:
        return stage(self.parse(), "records", "file_name")

    @cached_property
    def verdicts(self) -> DataFrame:
        """Each snapshot's validation `status`, with an `error_message` unless it is 'completed'.

        A snapshot is 'rejected' if a file is missing and 'failed' if it violates a constraint.
        """
        joined = self.inventory.join(
            summarise_violations(self.records), list(SNAPSHOT_KEY), "left"
        )
        statuses = joined.selectExpr(
            *SNAPSHOT_KEY,
            """CASE WHEN NOT is_complete THEN 'rejected'
                    WHEN faults IS NOT NULL THEN 'failed'
                    ELSE 'completed' END AS status""",
            "if(is_complete, faults, 'missing files: ' || replace(missing, ',', '.txt,') || '.txt')"
            " AS error_message",
        )
        return stage(statuses, "verdicts")

    @property
    def loadable(self) -> DataFrame:
        return self.verdicts.filter("status = 'completed'").select(*SNAPSHOT_KEY)

    @property
    def newest(self) -> DataFrame:
        """The latest loadable snapshot for each source."""
        latest_date = F.max("snapshot_date").alias("snapshot_date")
        return self.loadable.groupBy("source_name").agg(latest_date)

    def table(self, table: Table, snapshots: DataFrame) -> DataFrame:
        """Return the typed rows of `table` for `snapshots`, joined with any extra columns."""
        rows = schedule_files.cast_records(self.records, table).drop("line_no")
        has_extra_cols = len(snapshots.columns) > len(SNAPSHOT_KEY)
        return rows.join(
            snapshots, list(SNAPSHOT_KEY), "inner" if has_extra_cols else "left_semi"
        )

    def schedule(self, snapshots: DataFrame) -> Schedule:
        """Cast and stage the tables of `snapshots` once, as a schedule scoped by snapshot key."""
        snapshot_keys = snapshots.select(*SNAPSHOT_KEY)
        tasks = (
            partial(stage, self.table(table, snapshot_keys), table.name)
            for table in (TRIPS, STOP_TIMES, STOPS, SHAPES)
        )
        return Schedule(
            *run_concurrently(snapshots.sparkSession, *tasks), scope=SNAPSHOT_KEY
        )

    def row_counts(self) -> DataFrame:
        """Return a `counts` struct per snapshot with the row count of each of `COUNTED_TABLES`.

        No geometry is built, so counting superseded snapshots is cheap.
        """
        shapes, trips, calls = (
            schedule_files.cast_records(self.records, table)
            for table in (SHAPES, TRIPS, STOP_TIMES)
        )
        shape_ids = shapes.select(*SNAPSHOT_KEY, "shape_id").distinct()
        call_counts = (
            calls.groupBy(*SNAPSHOT_KEY, "trip_id")
            .count()
            .join(trips, [*SNAPSHOT_KEY, "trip_id"])
            .join(shape_ids, [*SNAPSHOT_KEY, "shape_id"], "left_semi")
        )
        partial_counts = union_all(
            [
                self.headers.selectExpr(
                    *SNAPSHOT_KEY, "file_name AS origin", "0L AS count"
                ),
                self.records.selectExpr(
                    *SNAPSHOT_KEY, "file_name AS origin", "1L AS count"
                ),
                shape_ids.selectExpr(
                    *SNAPSHOT_KEY, "'shapes_geom' AS origin", "1L AS count"
                ),
                call_counts.selectExpr(
                    *SNAPSHOT_KEY, "'trip_stop_progress' AS origin", "count"
                ),
            ]
        )
        # Every stop in a loadable snapshot has coordinates, so each has a row in stops_geom.
        origin_by_table = {table.name: table.file_name for table in SCHEDULE_TABLES}
        origin_by_table["stops_geom"] = STOPS.file_name
        counts_sql = ", ".join(
            f"sum(if(origin = '{origin_by_table.get(name, name)}', count, 0)) AS {name}"
            for name in COUNTED_TABLES
        )
        return partial_counts.groupBy(*SNAPSHOT_KEY).agg(
            expr(f"struct({counts_sql}) AS counts")
        )
