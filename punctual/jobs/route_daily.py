"""An aggregate table of lateness per route and service day."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from punctual.functions.clock import DEFAULT_ZONE, MICROS_PER_SECOND
from punctual.jobs.increments import merge_aggregates
from punctual.operators.planning import exprs
from punctual.operators.schedule import Schedule
from punctual.operators.scoring import SCORING_INPUTS, score_pings, trim_outliers
from punctual.sources.store import Store

_TABLE = "route_daily"
_KEYS = ("service_date", "route_id")


@dataclass(frozen=True)
class RouteDaily:
    """Daily route lateness, stored as totals instead of means so incremental merges are exact."""

    schedule: Schedule
    zone: str = DEFAULT_ZONE

    def merge(self, store: Store, pings: DataFrame) -> None:
        batch_aggregates = (
            trim_outliers(
                score_pings(pings, self.schedule, self.zone, columns=SCORING_INPUTS)
            )
            .groupBy(*_KEYS)
            .agg(
                *exprs(
                    "count(*) AS pings",
                    "sum(double(lateness_us)) AS total_us",
                    "min(lateness_sec) AS min_lateness_sec",
                    "max(lateness_sec) AS max_lateness_sec",
                )
            )
        )
        merge_exprs = [
            "sum(pings) AS pings",
            "sum(total_us) AS total_us",
            "min(min_lateness_sec) AS min_lateness_sec",
            "max(max_lateness_sec) AS max_lateness_sec",
        ]
        merge_aggregates(
            store, _TABLE, batch_aggregates, _KEYS, merge_exprs, col("service_date")
        )

    @staticmethod
    def read(store: Store) -> DataFrame:
        return store.read(_TABLE).selectExpr(
            *_KEYS,
            "pings",
            f"total_us / pings / {MICROS_PER_SECOND} AS mean_lateness_sec",
            "min_lateness_sec",
            "max_lateness_sec",
        )
