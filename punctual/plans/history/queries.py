"""Reports on the raw ping history. None of them needs the shapes or the timetable."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros

from punctual.functions.clock import (
    DEFAULT_ZONE,
    MICROS_PER_SECOND,
    local_date,
    local_hour,
    seconds_between,
)
from punctual.jobs.ingest import PINGS, open_history, resolve_warehouse
from punctual.jobs.retention import (
    RAW_RETENTION_DAYS,
    SUMMARY_TABLE,
    apply_retention,
    summarise_pings,
)
from punctual.operators.ordering import is_skewed, with_previous_row, with_row_number
from punctual.operators.planning import exprs
from punctual.operators.scoring import PING_ORDER
from punctual.sources.dataset import Data, open_dataset

OPTIONAL_FIELDS = (
    "feed_timestamp",
    "trip_id",
    "route_id",
    "direction_id",
    "start_date",
    "bearing",
    "speed",
    "current_status",
    "current_stop_seq",
    "stop_id",
)

# Three polling intervals: gaps or staleness beyond this cannot be explained by jitter.
SILENCE_SEC = 90

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def field_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Report each optional realtime field's fill rate per agency, to show which are reliable."""
    data = open_dataset(spark, data)
    return (
        data.pings.groupBy(col("route_id").alias("route"))
        .agg(
            *exprs(
                "count(*) AS total",
                *(f"count({name}) AS {name}" for name in OPTIONAL_FIELDS),
            )
        )
        .join(
            data["routes"].selectExpr("route_id AS route", "agency_id"), "route", "left"
        )
        .unpivot(["agency_id", "total"], OPTIONAL_FIELDS, "field_name", "populated")
        .groupBy(*exprs("nvl(agency_id, '(unknown)') AS agency_id", "field_name"))
        .agg(*exprs("sum(populated) AS populated", "sum(total) AS total"))
        .selectExpr("*", "populated / total AS share")
    )


def trip_history(
    spark: SparkSession, data: Data, trip_id: str | None = None
) -> DataFrame:
    """Number each trip's pings in time order for replay, optionally filtering to `trip_id`."""
    trip_filter = (
        col("trip_id").isNotNull() if trip_id is None else col("trip_id") == trip_id
    )
    pings = open_dataset(spark, data).pings.filter(trip_filter)
    vehicle_cols = ["vehicle_id", "vehicle_lat", "vehicle_lon"]
    numbered = with_row_number(
        pings.select("trip_id", *PING_ORDER, *vehicle_cols),
        keys=["trip_id"],
        order=PING_ORDER,
        crowded=is_skewed(pings, "trip_id"),
    )
    return numbered.select(
        *exprs("ping_id", "trip_id", "row_no AS ping_no", "received_at", *vehicle_cols),
        seconds_between("previous_time", "received_at").alias("gap_sec"),
    )


def recent_pings(
    spark: SparkSession, data: Data, seconds: float = 300, as_of: datetime | None = None
) -> DataFrame:
    """Return pings from the last `seconds` up to `as_of`, which defaults to the latest ping time.

    The bounds are pushed down to the scan as literals, so file statistics can prune older files.
    """
    pings = open_dataset(spark, data).pings
    if as_of is None:
        latest_us = pings.agg(unix_micros(F.max("received_at"))).first()[0]
        until = timestamp_micros(lit(latest_us))
    else:
        until = lit(as_of)
    since = timestamp_micros(unix_micros(until) - round(seconds * MICROS_PER_SECOND))
    return pings.filter(
        (col("received_at") > since) & (col("received_at") <= until)
    ).select(
        "ping_id",
        "received_at",
        "vehicle_id",
        "trip_id",
        "route_id",
        "vehicle_lat",
        "vehicle_lon",
        seconds_between("received_at", until).alias("age_sec"),
    )


def retention_rollup(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    raw_days: int = RAW_RETENTION_DAYS,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Roll up old pings, retain the latest `raw_days` of raw pings, and report on both tiers.

    Applies to the warehouse at `output`, which is seeded with the dataset's pings if it is new.
    """
    data = open_dataset(spark, data)
    store = open_history(data, resolve_warehouse(data, output))
    apply_retention(store, raw_days, zone)
    raw_tier = summarise_pings(store.read(PINGS), zone).selectExpr("*", "'raw' AS tier")
    return (
        raw_tier.unionByName(
            store.read(SUMMARY_TABLE).selectExpr("*", "'summary' AS tier")
        )
        .groupBy("local_date", "vehicle_id", "route_id", "tier")
        .agg(
            *exprs(
                "sum(pings) AS pings",
                "count(DISTINCT trip_id) AS trips",
                "min(first_seen) AS first_seen",
                "max(last_seen) AS last_seen",
            )
        )
    )


def service_curve(
    spark: SparkSession, data: Data, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count pings and distinct vehicles per local hour of day, with the grand total as hour -1."""
    # A rollup of empty input has no grand total row, so add a default one.
    default_total = spark.sql(
        "SELECT int(NULL) AS local_hour, 0L AS pings, 0L AS vehicles"
    )
    return (
        open_dataset(spark, data)
        .pings.groupBy(
            local_hour("received_at", zone).alias("local_hour"), "vehicle_id"
        )
        .count()
        .rollup("local_hour")
        .agg(*exprs("sum(count) AS pings", "count(DISTINCT vehicle_id) AS vehicles"))
        .unionByName(default_total)
        .groupBy(expr("nvl(local_hour, -1) AS local_hour"))
        .agg(*exprs("sum(pings) AS pings", "sum(vehicles) AS vehicles"))
    )


def approx_active_vehicles(
    spark: SparkSession, data: Data, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Estimate distinct vehicles and trips per local hour, per day and overall.

    Hourly HyperLogLog sketches are built from the pings, then merged into daily and overall totals.
    """
    id_cols = {"vehicles": "vehicle_id", "trips": "trip_id"}
    # Hash the IDs first, because the sketch ignores empty strings.
    sketches = (
        f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_SKETCH_BITS}) AS {name}"
        for name, column in id_cols.items()
    )
    day = local_date("received_at", zone)
    hour = local_hour("received_at", zone)
    periods = (
        open_dataset(spark, data)
        .pings.groupBy(day.alias("day"), hour.alias("hour"))
        .agg(*exprs("count(*) AS pings", *sketches))
        .selectExpr(
            """explode(array(format_string('%s %02d', string(day), hour), string(day), 'all'))
                AS period""",
            "pings",
            *id_cols,
        )
    )
    default_total = spark.sql("SELECT 'all' AS period, 0L AS pings")
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}" for name in id_cols
    )
    return (
        periods.unionByName(default_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(*exprs("sum(pings) AS pings", *estimates))
    )


def poll_gaps(
    spark: SparkSession, data: Data, min_gap_sec: float = SILENCE_SEC
) -> DataFrame:
    """Find collector outages: intervals longer than `min_gap_sec` with no pings.

    Hours are processed in parallel; only the first and last poll of each are sorted globally.
    """
    polls = open_dataset(spark, data).pings.groupBy("received_at").count()
    return (
        with_previous_row(
            polls, [], ["received_at"], ["received_at", "count"], slice_sec=3600
        )
        .select(
            *exprs("previous.received_at AS gap_start", "received_at AS gap_end"),
            seconds_between("previous.received_at", "received_at").alias("gap_sec"),
            *exprs("previous.count AS pings_before", "count AS pings_after"),
        )
        .filter(col("gap_sec") > min_gap_sec)
    )


def check_ping_repeats(spark: SparkSession, data: Data) -> DataFrame:
    """Find duplicate pings for the same vehicle and poll, and flag those that conflict."""
    duplicate_key = ["vehicle_id", "received_at"]
    return (
        open_dataset(spark, data)
        .pings.groupBy(*duplicate_key, "trip_id", "vehicle_lat", "vehicle_lon")
        .agg(
            *exprs(
                "count(*) AS pings", "min(ping_id) AS lowest", "max(ping_id) AS highest"
            )
        )
        .groupBy(*duplicate_key)
        .agg(
            *exprs(
                "sum(pings) AS pings",
                "min(lowest) AS first_ping_id",
                "max(highest) AS last_ping_id",
                "count(*) > 1 AS is_conflict",
            )
        )
        .filter("pings > 1")
    )


def unknown_trips(spark: SparkSession, data: Data) -> DataFrame:
    """Summarise trips that are missing from the schedule, per reported route.

    A known route indicates an outdated schedule; an unknown route indicates another operator.
    """
    data = open_dataset(spark, data)
    return (
        data.pings.filter("trip_id IS NOT NULL")
        .groupBy(*exprs("nvl(route_id, '') AS route_id", "trip_id", "vehicle_id"))
        .agg(
            *exprs(
                "count(*) AS pings",
                "min(received_at) AS since",
                "max(received_at) AS until",
            )
        )
        .join(data["trips"].select("trip_id"), "trip_id", "left_anti")
        .groupBy("route_id")
        .agg(
            *exprs(
                "sum(pings) AS pings",
                "count(DISTINCT trip_id) AS trips",
                "count(DISTINCT vehicle_id) AS vehicles",
                "min(since) AS first_seen",
                "max(until) AS last_seen",
            )
        )
        .join(
            data["routes"].selectExpr("route_id", "true AS known"), "route_id", "left"
        )
        .selectExpr(
            "route_id", "known IS NOT NULL AS route_known", "* EXCEPT (route_id, known)"
        )
    )
