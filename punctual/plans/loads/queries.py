"""Load audits that show whether a change in a report was caused by its input data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, struct

from punctual.functions.clock import seconds_between
from punctual.operators.constraints import count_table_violations
from punctual.operators.ordering import is_skewed, with_previous_row
from punctual.operators.planning import expand_struct_once, exprs, join_skewed
from punctual.schemas import (
    INGEST_LOG,
    LOAD_STATUSES,
    SCHEDULE_TABLES,
    VEHICLE_POSITIONS,
)
from punctual.sources.dataset import Data, open_dataset

_JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_JSON_COUNT_ENTRY_PATTERN = rf'{_JSON_WHITESPACE_PATTERN}"(?:[^"\\]++|\\.)*+"{_JSON_WHITESPACE_PATTERN}:{_JSON_WHITESPACE_PATTERN}-?[0-9]++{_JSON_WHITESPACE_PATTERN}'
# Spark's JSON reader accepts single quotes, nulls and trailing text, all invalid in `row_counts`.
_JSON_COUNTS_OBJECT_PATTERN = rf"\A{_JSON_WHITESPACE_PATTERN}\{{(?:{_JSON_COUNT_ENTRY_PATTERN}(?:,{_JSON_COUNT_ENTRY_PATTERN})*+|{_JSON_WHITESPACE_PATTERN})\}}{_JSON_WHITESPACE_PATTERN}\z"


def _read_ingest_log(spark: SparkSession, data: Data) -> DataFrame:
    return open_dataset(spark, data)["ingest_log"]


def _parse_load_counts(log: DataFrame) -> DataFrame:
    """Return completed loads whose `row_counts` is a JSON object of integers, parsed as `counts`.

    Duplicate keys resolve to their last value.
    """
    counts = from_json("row_counts", "map<string, bigint>").alias("counts")
    reversed_entries = "reverse(map_entries(counts))"
    is_first = (
        "(entry, at) -> array_position(reverse(map_keys(counts)), entry.key) = at + 1"
    )
    return (
        log.filter(
            (col("status") == "completed")
            & col("row_counts").rlike(_JSON_COUNTS_OBJECT_PATTERN)
        )
        .select("*", expand_struct_once(struct(counts)))
        .filter("counts IS NOT NULL")
        .withColumn(
            "counts", expr(f"map_from_entries(filter({reversed_entries}, {is_first}))")
        )
    )


def ingest_log_status(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize each source's load statuses, latest attempt and last loaded snapshot."""
    completed_filter = "FILTER (WHERE status = 'completed')"
    return (
        _read_ingest_log(spark, data)
        .withColumn("load_sec", seconds_between("started_at", "completed_at"))
        .groupBy("source_name")
        .agg(
            *exprs(
                "count(*) AS attempts",
                "count_if(status = 'completed') AS completed",
                "count_if(status = 'failed') AS failed",
                "count_if(status = 'started') AS unfinished",
                "max(struct(started_at, ingest_id, status)) AS latest",
                f"max(struct(started_at, ingest_id, snapshot_date)) {completed_filter} AS live",
                f"avg(if(load_sec >= 0, load_sec, NULL)) {completed_filter} AS mean_load_sec",
            )
        )
        .selectExpr(
            "* EXCEPT (latest, live, mean_load_sec)",
            "latest.ingest_id AS last_ingest_id",
            "latest.status AS last_status",
            "live.ingest_id AS live_ingest_id",
            "live.snapshot_date AS live_snapshot_date",
            "mean_load_sec",
        )
    )


def check_ingest_log(spark: SparkSession, data: Data) -> DataFrame:
    """Find abandoned loads and log entries with missing counts or an invalid status or end time."""
    log = _read_ingest_log(spark, data)
    checks = {
        "bad_status": f"status NOT IN {LOAD_STATUSES}",
        "abandoned": "status = 'started' AND started_at < last_started_at",
        "no_counts": "status = 'completed' AND row_counts IS NULL",
        "bad_end": "status IN ('completed', 'failed') AND nvl(completed_at < started_at, true)",
    }
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    latest_starts = log.groupBy("source_name").agg(
        F.max("started_at").alias("last_started_at")
    )
    return (
        join_skewed(log, latest_starts, ["source_name"])
        .selectExpr(
            "ingest_id",
            f"explode(array({checks_sql})) AS problem",
            "source_name",
            "status",
        )
        .filter("problem IS NOT NULL")
    )


def check_stored_tables(spark: SparkSession, data: Data) -> DataFrame:
    """Count violations of each primary key, not-null and foreign key constraint on stored tables.

    Loads enforce these constraints but Parquet does not, so other writers can violate them.
    """
    data = open_dataset(spark, data)
    tables = (*SCHEDULE_TABLES, VEHICLE_POSITIONS, INGEST_LOG)
    return count_table_violations({table: data[table.name] for table in tables})


def load_row_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Return the number of rows that each completed load wrote to each table."""
    return _parse_load_counts(_read_ingest_log(spark, data)).selectExpr(
        "ingest_id",
        "source_name",
        "snapshot_date",
        "explode(counts) AS (table_name, row_count)",
    )


def load_count_drift(
    spark: SparkSession, data: Data, max_change: float = 0.25
) -> DataFrame:
    """Compare row counts with the source's previous load to detect a valid but truncated feed.

    A table is flagged if it was added or removed, or if its relative change exceeds `max_change`.
    """
    log = _read_ingest_log(spark, data)
    loads = with_previous_row(
        _parse_load_counts(log).select(
            "source_name", "started_at", "ingest_id", "counts"
        ),
        keys=["source_name"],
        order=["started_at", "ingest_id"],
        values=["ingest_id", "counts"],
        slice_sec=86400,
        crowded=is_skewed(log, "source_name", "started_at"),
    )
    return (
        loads.filter("previous IS NOT NULL")
        .selectExpr(
            "*",
            "explode(array_union(map_keys(counts), map_keys(previous.counts))) AS table_name",
        )
        .selectExpr(
            "ingest_id",
            "table_name",
            "source_name",
            "previous.ingest_id AS previous_ingest_id",
            "counts[table_name] AS row_count",
            "previous.counts[table_name] AS previous_count",
            "nvl(abs(CAST(row_count AS decimal(20)) - previous_count)"
            f" > {max_change} * previous_count, true) AS is_suspect",
        )
    )
