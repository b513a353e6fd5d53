"""Lateness tables maintained incrementally from a stream of pings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, size

from punctual.functions.clock import DEFAULT_ZONE, MICROS_PER_SECOND
from punctual.jobs.increments import AggregateTable
from punctual.operators.percentiles import (
    COMBINE_LATENESS_BINS,
    distribution_of,
    lateness_bins,
)
from punctual.operators.planning import exprs
from punctual.operators.schedule import Schedule
from punctual.operators.scoring import (
    LATE_SEC,
    RUN_KEY,
    SCORING_INPUTS,
    score_pings,
    trim_outliers,
)
from punctual.scratch import checkpoint
from punctual.sources.store import Store
from punctual.sources.warehouse import collect_partition_names, utc_day

_ROUTE_WINDOW_KEY = ("route_id", "window_start")
_ROUTE_RUN_KEY = (*RUN_KEY, "route_id")

_PING_AGGS = (
    "count(*) AS pings",
    f"count_if(lateness_sec > {LATE_SEC}) AS late_pings",
    "sum(double(lateness_us)) AS total_us",
)
_SUM_AGGS = tuple(
    f"sum({name}) AS {name}" for name in ("pings", "late_pings", "total_us")
)
_MEAN_LATENESS = f"total_us / pings / {MICROS_PER_SECOND} AS mean_lateness_sec"
_MAX_LATENESS = "max(max_lateness_sec) AS max_lateness_sec"

_ROUTE_TOTALS = AggregateTable(
    "route_totals",
    ["route_id"],
    [*_SUM_AGGS, "sum(new_pings) new_pings", "max(last_seen) last_seen"],
)
_WINDOW_TOTALS = AggregateTable(
    "lateness_windows", _ROUTE_WINDOW_KEY, [*_SUM_AGGS, _MAX_LATENESS]
)
_BIN_TOTALS = AggregateTable(
    "lateness_bins", [*_ROUTE_WINDOW_KEY, "bin"], COMBINE_LATENESS_BINS
)
# An out-of-order ping can only move an alert earlier or increase its maximum lateness.
_ALERT_TOTALS = AggregateTable(
    "delay_alerts",
    _ROUTE_RUN_KEY,
    ["min(first_late_at) first_late_at", "min(alert_at) alert_at", _MAX_LATENESS],
)


def _score_and_window_pings(
    pings: DataFrame, schedule: Schedule, zone: str, window: str
) -> DataFrame:
    scored = trim_outliers(score_pings(pings, schedule, zone))
    return scored.withColumn("window_start", F.window("received_at", window).start)


@dataclass(frozen=True)
class RouteTotals:
    """All-time lateness per route. `new_pings` counts ingested pings and excludes imported ones."""

    schedule: Schedule
    zone: str = DEFAULT_ZONE

    def merge(self, store: Store, pings: DataFrame) -> None:
        ingested_count = "count(poll_id)" if "poll_id" in pings.columns else "0L"
        aggs = exprs(
            *_PING_AGGS,
            f"{ingested_count} AS new_pings",
            "max(received_at) AS last_seen",
        )
        update = (
            trim_outliers(score_pings(pings, self.schedule, self.zone))
            .groupBy("route_id")
            .agg(*aggs)
        )
        _ROUTE_TOTALS.add(store, update, lit("routes"))

    @staticmethod
    def read(store: Store) -> DataFrame:
        count_columns = ("pings", "new_pings", "late_pings")
        return _ROUTE_TOTALS.read(store).selectExpr(
            "route_id", *count_columns, _MEAN_LATENESS, "last_seen"
        )


@dataclass(frozen=True)
class LatenessWindows:
    """Lateness per route and time window. Late-arriving pings update their original window."""

    schedule: Schedule
    zone: str = DEFAULT_ZONE
    window: str = "15 minutes"

    def merge(self, store: Store, pings: DataFrame) -> None:
        update = (
            _score_and_window_pings(pings, self.schedule, self.zone, self.window)
            .groupBy(*_ROUTE_WINDOW_KEY)
            .agg(*exprs(*_PING_AGGS, "max(lateness_sec) AS max_lateness_sec"))
        )
        _WINDOW_TOTALS.add(store, update, utc_day("window_start"))

    @staticmethod
    def read(store: Store) -> DataFrame:
        count_columns = ("pings", "late_pings")
        return _WINDOW_TOTALS.read(store).selectExpr(
            *_ROUTE_WINDOW_KEY, *count_columns, _MEAN_LATENESS, "max_lateness_sec"
        )


@dataclass(frozen=True)
class LatenessPercentiles:
    """Full lateness distribution per route and time window, with exact percentiles.

    The table stores a histogram with 0.1-second bins, so it can be updated incrementally and rolled
    up to any coarser grain, including the all-time route report, without rescoring pings.
    """

    schedule: Schedule
    zone: str = DEFAULT_ZONE
    window: str = "1 hour"

    def merge(self, store: Store, pings: DataFrame) -> None:
        scored = _score_and_window_pings(pings, self.schedule, self.zone, self.window)
        _BIN_TOTALS.add(
            store, lateness_bins(scored, _ROUTE_WINDOW_KEY), utc_day("window_start")
        )

    @staticmethod
    def read(store: Store, keys: Sequence[str] = _ROUTE_WINDOW_KEY) -> DataFrame:
        bins = (
            store.read(_BIN_TOTALS.name)
            .groupBy(*keys, "bin")
            .agg(*exprs(*_BIN_TOTALS.combine))
        )
        return distribution_of(bins, keys)


@dataclass(frozen=True)
class DelayAlerts:
    """One alert per run that is behind schedule in at least `polls` distinct polls.

    Only the earliest `polls` such timestamps are stored per run, which is enough to correct the
    alert's timestamps when a ping arrives out of order.
    """

    schedule: Schedule
    zone: str = DEFAULT_ZONE
    late_sec: float = LATE_SEC
    polls: int = 3

    def merge(self, store: Store, pings: DataFrame) -> None:
        keys = list(_ROUTE_RUN_KEY)
        columns = (*SCORING_INPUTS, "vehicle_id")
        late_polls = checkpoint(
            trim_outliers(score_pings(pings, self.schedule, self.zone, columns=columns))
            .filter(col("lateness_sec") > self.late_sec)
            .groupBy(*keys, "received_at")
            .agg(F.max("lateness_sec").alias("max_lateness_sec"))
        )
        # Spark applies the rank filter before the shuffle, so even a hot key shuffles few rows.
        rank = row_number().over(Window.partitionBy(*keys).orderBy("received_at"))
        update = (
            late_polls.withColumn("rank", rank)
            .filter(col("rank") <= self.polls)
            .groupBy(*keys)
            .agg(expr("sort_array(collect_list(received_at)) AS late_at"))
            .join(late_polls.groupBy(*keys).agg(expr(_MAX_LATENESS)), keys)
        )
        sorted_times = "sort_array(array_distinct(flatten(collect_list(late_at))))"
        late_runs = AggregateTable(
            "late_runs",
            keys,
            [f"slice({sorted_times}, 1, {self.polls}) AS late_at", _MAX_LATENESS],
        )
        service_date = col("service_date")
        changed_runs = late_runs.add(store, update, service_date)

        alerts = (
            late_runs.read(store, collect_partition_names(changed_runs, service_date))
            .join(changed_runs, keys, "left_semi")
            .filter(size("late_at") == self.polls)
            .selectExpr(
                *keys,
                "array_min(late_at) AS first_late_at",
                "array_max(late_at) AS alert_at",
                "max_lateness_sec",
            )
        )
        _ALERT_TOTALS.add(store, alerts, service_date)

    @staticmethod
    def read(store: Store) -> DataFrame:
        return _ALERT_TOTALS.read(store)
