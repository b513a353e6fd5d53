"""Fleet tables maintained incrementally from a stream of pings. No schedule is required."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, struct

from punctual.functions.clock import seconds_between
from punctual.jobs.increments import merge_aggregates
from punctual.operators.ordering import time_slice
from punctual.operators.planning import exprs
from punctual.scratch import checkpoint
from punctual.sources.store import Store
from punctual.sources.warehouse import utc_day

_POSITION_COLUMNS = ("trip_id", "route_id", "vehicle_lat", "vehicle_lon")


@dataclass(frozen=True)
class VehicleState:
    """Latest ping per vehicle, for a live map. An older ping never overwrites a newer one."""

    def merge(self, store: Store, pings: DataFrame) -> None:
        update = pings.groupBy("vehicle_id").agg(
            F.max(struct("received_at", "ping_id", *_POSITION_COLUMNS)).alias("latest"),
            count("*").alias("pings"),
        )
        merge_exprs = ["max(latest) AS latest", "sum(pings) AS pings"]
        merge_aggregates(
            store, "vehicle_state", update, ["vehicle_id"], merge_exprs, lit("fleet")
        )

    @staticmethod
    def read(store: Store) -> DataFrame:
        latest_columns = (
            f"latest.{name}" for name in ("ping_id", "received_at", *_POSITION_COLUMNS)
        )
        return store.read("vehicle_state").select(
            "vehicle_id", *latest_columns, "pings"
        )


@dataclass(frozen=True)
class VehicleSessions:
    """Service sessions per vehicle: sequences of pings with no gap longer than `gap_sec`.

    Each batch appends its own partial sessions, partitioned by end date, without updating existing
    rows. Partial sessions are merged when a day's directories are compacted, and on read. They are
    stored per trip so that distinct trips can still be counted after merging.
    """

    gap_sec: int = 600

    def merge(self, store: Store, pings: DataFrame) -> None:
        partial_sessions = checkpoint(
            pings.groupBy(
                "vehicle_id", "trip_id", time_slice("received_at", self.gap_sec)
            )
            .agg(
                *exprs(
                    "min(received_at) AS started_at",
                    "max(received_at) AS ended_at",
                    "count(*) AS pings",
                )
            )
            .select("vehicle_id", "started_at", "ended_at", "trip_id", "pings")
        )
        store.append(
            "session_trips", self._joined_up(partial_sessions), utc_day("ended_at")
        )
        store.fold("session_trips", combine=self._joined_up)
        store.progress["gap_sec"] = self.gap_sec

    @classmethod
    def read(cls, store: Store) -> DataFrame:
        sessionizer = cls(store.progress.get("gap_sec", cls.gap_sec))
        session_trips = sessionizer._joined_up(store.read("session_trips"))
        return session_trips.groupBy("vehicle_id", "started_at", "ended_at").agg(
            *exprs("sum(pings) AS pings", "count(trip_id) AS trips")
        )

    def _joined_up(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions, returning session bounds and ping counts per session and trip.

        Partial sessions that start in the same `gap_sec` time bucket always share a session, so
        the window processes one row per vehicle and bucket, regardless of ping volume.
        """
        bucketed = partial_sessions.withColumn(
            "slot", time_slice("started_at", self.gap_sec)
        )
        vehicle_window = Window.partitionBy("vehicle_id").orderBy("slot")
        previous_end = F.max("ended_at").over(
            vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_window = Window.partitionBy("vehicle_id", "session")
        session_bounds = (
            bucketed.groupBy("vehicle_id", "slot")
            .agg(*exprs("min(started_at) AS started_at", "max(ended_at) AS ended_at"))
            .withColumn(
                "follows_gap",
                seconds_between(previous_end, "started_at") > self.gap_sec,
            )
            .withColumn("session", count_if("follows_gap").over(vehicle_window))
            .select(
                "vehicle_id",
                "slot",
                F.min("started_at").over(session_window).alias("started_at"),
                F.max("ended_at").over(session_window).alias("ended_at"),
            )
        )
        return (
            bucketed.drop("started_at", "ended_at")
            .join(session_bounds, ["vehicle_id", "slot"])
            .groupBy("vehicle_id", "started_at", "ended_at", "trip_id")
            .agg(F.sum("pings").alias("pings"))
        )
