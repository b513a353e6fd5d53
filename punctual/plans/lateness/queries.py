"""Lateness reports. Pings are not deduplicated, as the history retains duplicates by design."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, percentile_approx, struct

from punctual.functions.clock import (
    DEFAULT_ZONE,
    MICROS_PER_SECOND,
    local_date,
    seconds_between,
    service_date,
)
from punctual.functions.geo import is_finite, is_valid_coordinate
from punctual.jobs.increments import merge_new_pings
from punctual.jobs.route_daily import RouteDaily
from punctual.models.profiles import cluster_rows
from punctual.operators.ordering import with_previous_row
from punctual.operators.planning import (
    expand_struct_once,
    run_concurrently,
    exprs,
    repartition_small_input,
)
from punctual.operators.polls import ENTITY_KEY, extract_pings, decode_polls
from punctual.operators.runs import summarize_runs
from punctual.operators.schedule import valid_shape_vertices
from punctual.operators.scoring import (
    EARLY_SEC,
    LATE_SEC,
    RUN_KEY,
    SCORE_COLUMNS,
    SCORING_INPUTS,
    TRIM_SEC,
    bracket_pings,
    lateness_micros,
    score_latest_pings,
    score_pings,
    trim_outliers,
    with_lateness,
)
from punctual.operators.snapshots import Snapshots, with_adjacent_dates
from punctual.operators.zones import with_agency_timezone
from punctual.schemas import AGENCY, ROUTES, SNAPSHOT_KEY
from punctual.scratch import checkpoint, new_scratch_path, stage
from punctual.sources.dataset import Data, Dataset, open_dataset
from punctual.sources.store import Store

# Diagnostic stage labels, in order, mapped to the SQL predicate a ping must satisfy to be counted.
DIAGNOSTIC_STAGES = {
    "total pings": "true",
    "pings with trip_id": "trip_id IS NOT NULL",
    "pings whose trip_id exists in gtfs_static.trips": "is_known",
    "pings whose trip has rows in trip_stop_progress": "has_line AND has_calls",
    "pings with start_date populated": "has_start_date",
    "pings with trip_id AND start_date AND matching static trip": "is_known AND has_start_date",
}


def _score_and_trim_pings(
    data: Dataset, zone: str, limit_sec: float = TRIM_SEC
) -> DataFrame:
    return trim_outliers(score_pings(data.pings, data.schedule, zone), limit_sec)


def _trips_with_flags(data: Dataset) -> DataFrame:
    """Return each trip with `is_known` and `has_line` (true if its shape is valid, else null)."""
    valid_shapes = (
        valid_shape_vertices(data["shapes"])
        .selectExpr("shape_id", "true AS has_line")
        .distinct()
    )
    trips = data["trips"].join(valid_shapes, "shape_id", "left")
    return trips.selectExpr("trip_id", "true AS is_known", "has_line")


def ping_lateness(
    spark: SparkSession, data: Data, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each scored ping with its untrimmed lateness in seconds; positive means late.

    `scheduled_sec` is the scheduled time at the ping's position, from midnight of the service day.
    """
    data = open_dataset(spark, data)
    return score_pings(data.pings, data.schedule, zone).selectExpr(
        "ping_id",
        *SCORE_COLUMNS,
        f"scheduled_us / {MICROS_PER_SECOND} AS scheduled_sec",
        "lateness_sec",
    )


def latest_lateness(
    spark: SparkSession, data: Data, pings: int = 20, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the latest scored pings, untrimmed, as a sanity check on live data."""
    data = open_dataset(spark, data)
    return score_latest_pings(data.pings, data.schedule, pings, zone).selectExpr(
        "ping_id",
        "vehicle_id",
        "trip_id",
        "route_id",
        "received_at",
        "round(actual_fraction, 4) AS actual_fraction",
        "timestamp_micros(unix_micros(received_at) - lateness_us) AS scheduled_at_actual",
        "lateness_sec",
    )


def approx_route_percentiles(
    spark: SparkSession, data: Data, rank_error: float = 0.001, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Estimate each route's p50, p95 and p99 lateness using a fixed-size sketch."""
    percentiles = percentile_approx(
        "lateness_sec", [0.5, 0.95, 0.99], round(1 / rank_error)
    )
    return (
        _score_and_trim_pings(open_dataset(spark, data), zone)
        .groupBy("route_id")
        .agg(count("*").alias("pings"), percentiles.alias("at"))
        .selectExpr(
            "route_id",
            "pings",
            "at[0] AS p50_sec",
            "at[1] AS p95_sec",
            "at[2] AS p99_sec",
        )
    )


def lateness_histogram(
    spark: SparkSession, data: Data, bin_sec: int = 60, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count each route's pings per lateness bin, with their share and cumulative share."""
    bin_start = F.expr(
        f"int(floor(lateness_sec / {bin_sec}) * {bin_sec}) AS bin_start_sec"
    )
    route_window = Window.partitionBy("route_id")
    total = F.sum("pings").over(route_window)
    running_total = F.sum("pings").over(route_window.orderBy("bin_start_sec"))
    return (
        _score_and_trim_pings(open_dataset(spark, data), zone)
        .groupBy("route_id", bin_start)
        .agg(count("*").alias("pings"))
        .withColumns(
            {"share": col("pings") / total, "cumulative_share": running_total / total}
        )
    )


def on_time_performance(
    spark: SparkSession,
    data: Data,
    early_sec: float = EARLY_SEC,
    late_sec: float = LATE_SEC,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Count early, on-time and late pings per route, per agency and for the whole network."""
    data = open_dataset(spark, data)
    count_exprs = {
        "pings": "count(*)",
        "early": f"count_if(lateness_sec < {early_sec})",
        "on_time": f"count_if(lateness_sec BETWEEN {early_sec} AND {late_sec})",
        "late": f"count_if(lateness_sec > {late_sec})",
    }
    return (
        _score_and_trim_pings(data, zone)
        .groupBy("route_id")
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in count_exprs.items())))
        .join(data["routes"].select("route_id", "agency_id"), "route_id")
        .rollup("agency_id", "route_id")
        .agg(
            *exprs(
                "grouping_id() AS rolled_up",
                *(f"sum({name}) AS {name}" for name in count_exprs),
            )
        )
        .selectExpr(
            "CASE rolled_up WHEN 0 THEN 'route' WHEN 1 THEN 'agency' ELSE 'network' END AS level",
            "nvl(agency_id, '') AS agency_id",
            "nvl(route_id, '') AS route_id",
            *count_exprs,
            "on_time / pings AS on_time_share",
        )
    )


def route_delay_profiles(
    spark: SparkSession, data: Data, groups: int = 4, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Cluster routes by their shares of early, on-time and late pings, to find common causes."""
    categories = ("early", "on_time", "late")
    shares = (
        on_time_performance(spark, data, zone=zone)
        .filter("level = 'route'")
        .selectExpr(
            "route_id", *(f"{name} / pings AS {name}_share" for name in categories)
        )
    )
    return cluster_rows(
        checkpoint(shares), [f"{name}_share" for name in categories], groups
    )


def lateness_grid(
    spark: SparkSession,
    data: Data,
    cells_per_degree: int = 100,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Aggregate lateness by grid cell of the reported position, to show where vehicles run late."""
    return (
        _score_and_trim_pings(open_dataset(spark, data), zone)
        .filter(is_valid_coordinate("vehicle_lon", "vehicle_lat"))
        .groupBy(
            *exprs(
                f"int(floor(vehicle_lon * {cells_per_degree})) AS cell_x",
                f"int(floor(vehicle_lat * {cells_per_degree})) AS cell_y",
            )
        )
        .agg(
            *exprs(
                "count(*) AS pings",
                f"count_if(lateness_sec > {LATE_SEC}) AS late_pings",
                "count(DISTINCT route_id) AS routes",
                f"avg(lateness_us) / {MICROS_PER_SECOND} AS mean_lateness_sec",
            )
        )
    )


def lateness_nearest_day(
    spark: SparkSession, data: Data, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each scored ping's untrimmed lateness on its best-matching service day.

    Without a start date from the feed, a trip that runs past midnight scores about a day early.
    Such pings are also scored on the previous and next day, keeping the smallest absolute lateness.
    """
    data = open_dataset(spark, data)

    def shifted_lateness(days: int):
        shifted_date = date_add("service_date", days)
        return lateness_micros(shifted_date, col("scheduled_us"), zone)

    def candidate_sql(lateness: str, days: int) -> str:
        return f"struct(abs({lateness}) AS off_us, {days} AS day_shift, {lateness} AS lateness_us)"

    adjacent_days = struct(
        shifted_lateness(-1).alias("before_us"), shifted_lateness(1).alias("after_us")
    )
    same_day = candidate_sql("lateness_us", 0)
    best = f"least({candidate_sql('before_us', -1)}, {same_day}, {candidate_sql('after_us', 1)})"
    return (
        score_pings(data.pings, data.schedule, zone)
        .select("*", expand_struct_once(adjacent_days))
        .selectExpr("*", f"if(start_date IS NULL, {best}, {same_day}) AS best")
        .selectExpr(
            "ping_id",
            "trip_id",
            "date_add(service_date, best.day_shift) AS service_date",
            "best.day_shift",
            f"best.lateness_us / {MICROS_PER_SECOND} AS lateness_sec",
        )
    )


def diagnose_lateness(spark: SparkSession, data: Data) -> DataFrame:
    """Count the pings that meet each scoring precondition. Start here if a report is missing data.

    Pings are counted per trip in one scan, and no geometry is computed.
    """
    data = open_dataset(spark, data)
    located_stops = data["stops"].filter(is_finite("stop_lon", "stop_lat"))
    trips_with_calls = (
        data["stop_times"]
        .join(located_stops, "stop_id", "left_semi")
        .selectExpr("trip_id", "true AS has_calls")
        .distinct()
    )
    stages_sql = ", ".join(
        f"struct({stage_no} AS stage_no, '{label}' AS stage,"
        f" nvl(sum(count) FILTER (WHERE {condition}), 0) AS pings)"
        for stage_no, (label, condition) in enumerate(
            DIAGNOSTIC_STAGES.items(), start=1
        )
    )
    return (
        data.pings.groupBy(
            *exprs("trip_id", "start_date IS NOT NULL AS has_start_date")
        )
        .count()
        .join(_trips_with_flags(data), "trip_id", "left")
        .join(trips_with_calls, "trip_id", "left")
        .selectExpr(f"inline(array({stages_sql}))")
    )


def ping_drop_reasons(
    spark: SparkSession, data: Data, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count all pings by local date and the reason the route report keeps or drops them."""
    data = open_dataset(spark, data)
    not_located = (
        data.schedule.attach(data.pings, _trips_with_flags(data), "left")
        .filter(col("has_line").isNull() | ~is_finite("vehicle_lon", "vehicle_lat"))
        .selectExpr(
            "received_at",
            "vehicle_id",
            """CASE WHEN trip_id IS NULL THEN 'no_trip'
                    WHEN is_known THEN 'not_located'
                    ELSE 'unknown_trip' END AS reason""",
        )
    )
    schedule = data.schedule
    columns = (*SCORING_INPUTS, "vehicle_id")
    bracketed = bracket_pings(
        data.pings, schedule, schedule.timed_calls, zone, columns=columns
    )
    located = with_lateness(bracketed, zone).selectExpr(
        "received_at",
        "vehicle_id",
        f"""CASE WHEN prev_call IS NULL AND next_call IS NULL THEN 'no_timed_calls'
                 WHEN prev_call IS NULL THEN 'before_first_stop'
                 WHEN next_call IS NULL THEN 'past_last_stop'
                 WHEN abs(lateness_sec) >= {TRIM_SEC} THEN 'outlier'
                 ELSE 'kept' END AS reason""",
    )
    return (
        not_located.union(located)
        .groupBy(local_date("received_at", zone).alias("local_date"), "reason")
        .agg(*exprs("count(*) AS pings", "count(DISTINCT vehicle_id) AS vehicles"))
    )


def delay_carryover(
    spark: SparkSession,
    data: Data,
    max_layover_sec: float = 1800,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Measure, per route, how much of a vehicle's end-of-run delay carries over to its next run.

    A `slope` near 0 means that layovers absorb delay; near 1, that delay propagates in full.
    """
    runs = with_previous_row(
        summarize_runs(_score_and_trim_pings(open_dataset(spark, data), zone)),
        keys=["vehicle_id"],
        order=["first_seen", "trip_id", "service_date"],
        values=["trip_id", "last_seen", "end_lateness_sec"],
        slice_sec=86400,
    )
    layover_sec = seconds_between("previous.last_seen", "first_seen")
    return (
        runs.filter(
            F.expr("trip_id != previous.trip_id")
            & layover_sec.between(0, max_layover_sec)
        )
        .selectExpr(
            "route_id", "previous.end_lateness_sec AS x", "start_lateness_sec AS y"
        )
        .groupBy("route_id")
        .agg(
            *exprs(
                "count(*) AS pairs",
                "avg(x) AS mean_end_sec",
                "avg(y) AS mean_next_start_sec",
                "if(min(x) < max(x), regr_slope(y, x), NULL) AS slope",
            )
        )
    )


def route_daily_merge(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    increments: int = 3,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Incrementally update the stored daily route lateness table and return it.

    Only pings not yet merged into `output` are scored, in `increments` batches.
    """
    data = open_dataset(spark, data)
    store = Store(spark, output or new_scratch_path(spark, "route-daily"))
    table = RouteDaily(data.schedule.staged(), zone)
    merge_new_pings(store, data, table.merge, increments)
    return table.read(store)
