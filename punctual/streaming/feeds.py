"""Tables maintained from a stream of polls. For ping history, see `jobs.ingest.append_polls`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.clock import DEFAULT_ZONE, seconds_between
from punctual.jobs.increments import AggregateTable
from punctual.jobs.ingest import append_by_day, decode_new_polls, record_polls
from punctual.operators.planning import run_concurrently, exprs
from punctual.operators.polls import ENTITY_KEY, extract_pings
from punctual.operators.schedule import Schedule
from punctual.operators.scoring import SCORE_COLUMNS, score_pings
from punctual.sources.store import Store
from punctual.sources.warehouse import utc_day

_POLL_COUNTS = {
    "polls": "count(*)",
    "bad_polls": "count_if(outcome != 'ok')",
    "empty_polls": "count_if(vehicle_entities = 0)",
    "vehicle_entities": "nvl(sum(vehicle_entities), 0)",
}
_HEALTH_TOTALS = AggregateTable(
    "feed_health",
    ["source_name", "window_start"],
    [
        *(f"sum({name}) AS {name}" for name in _POLL_COUNTS),
        "max(max_lag_sec) AS max_lag_sec",
    ],
)


@dataclass(frozen=True)
class LiveLateness:
    """Untrimmed lateness for each active vehicle, appended as polls arrive."""

    schedule: Schedule
    zone: str = DEFAULT_ZONE

    def merge(self, store: Store, polls: DataFrame) -> None:
        decoded = decode_new_polls(store, polls)
        scored = score_pings(
            extract_pings(decoded), self.schedule, self.zone, ping_key=ENTITY_KEY
        )
        lateness = scored.select(*ENTITY_KEY, *SCORE_COLUMNS, "lateness_sec")
        run_concurrently(
            store.spark,
            lambda: append_by_day(store, "live_lateness", lateness),
            lambda: record_polls(store, decoded),
        )

    @staticmethod
    def read(store: Store) -> DataFrame:
        return store.read("live_lateness")


@dataclass(frozen=True)
class FeedHealth:
    """Failed and empty poll counts and maximum feed lag, per source and time window."""

    window: str = "5 minutes"

    def merge(self, store: Store, polls: DataFrame) -> None:
        decoded = decode_new_polls(store, polls)
        batch_metrics = (
            decoded.withColumn(
                "window_start", F.window("received_at", self.window).start
            )
            .groupBy(*_HEALTH_TOTALS.keys)
            .agg(
                *exprs(
                    *(f"{agg_sql} AS {name}" for name, agg_sql in _POLL_COUNTS.items())
                ),
                F.max(seconds_between("feed_timestamp", "received_at")).alias(
                    "max_lag_sec"
                ),
            )
        )
        run_concurrently(
            store.spark,
            lambda: _HEALTH_TOTALS.add(store, batch_metrics, utc_day("window_start")),
            lambda: record_polls(store, decoded),
        )

    @staticmethod
    def read(store: Store) -> DataFrame:
        return _HEALTH_TOTALS.read(store)
