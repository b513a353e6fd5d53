"""An SCD Type 2 history of each stop's name, position and parent station, with validity dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, greatest, lag, least

from punctual.operators.planning import run_concurrently, exprs
from punctual.operators.snapshots import Snapshots, with_adjacent_dates
from punctual.schemas import SNAPSHOT_KEY, STOPS
from punctual.sources.store import Store

VERSIONS_TABLE = "stop_versions"
_MERGED_SNAPSHOTS_TABLE = "merged_snapshots"
_TRACKED_COLUMNS = ("stop_name", "stop_lat", "stop_lon", "parent_station")


def merge_stop_versions(store: Store, snapshots: Snapshots) -> None:
    """Merge the loadable snapshots that are not in the stored history yet, and publish it.

    A snapshot is valid until its source's next snapshot. Its stops replace the stored versions
    within that period, so snapshots can be merged in any order.
    """
    snapshot_dates = snapshots.loadable.selectExpr("*", "true AS is_new")
    if _MERGED_SNAPSHOTS_TABLE in store:
        merged_dates = store.read(_MERGED_SNAPSHOTS_TABLE).selectExpr(
            "*", "false AS is_new"
        )
        snapshot_dates = snapshot_dates.join(
            merged_dates, list(SNAPSHOT_KEY), "left_anti"
        ).unionByName(merged_dates)
    periods = with_adjacent_dates(snapshot_dates).selectExpr(
        *SNAPSHOT_KEY, "is_new", "snapshot_date AS valid_from", "next_date AS valid_to"
    )

    columns = ["source_name", "stop_id", "valid_from", "valid_to", *_TRACKED_COLUMNS]
    versions = snapshots.table(STOPS, periods.filter("is_new")).select(*columns)
    if VERSIONS_TABLE in store:
        retained_periods = _merge_adjacent_periods(
            periods.filter("NOT is_new"), ["source_name"]
        )
        versions = versions.unionByName(
            _clip_to_periods(store.read(VERSIONS_TABLE), retained_periods).select(
                *columns
            )
        )
    history = _merge_adjacent_periods(
        versions, ["source_name", "stop_id", *_TRACKED_COLUMNS]
    ).select(*columns)

    run_concurrently(
        store.spark,
        lambda: store.replace(VERSIONS_TABLE, history),
        lambda: store.replace(
            _MERGED_SNAPSHOTS_TABLE, snapshot_dates.select(*SNAPSHOT_KEY)
        ),
    )
    store.publish()


def _merge_adjacent_periods(periods: DataFrame, group_columns: list[str]) -> DataFrame:
    """Merge contiguous periods that have the same values in `group_columns` (gaps and islands)."""
    window = Window.partitionBy(*group_columns).orderBy("valid_from")
    follows_gap = ~lag("valid_to").over(window).eqNullSafe(col("valid_from"))
    return (
        periods.withColumn("starts", follows_gap)
        .withColumn("period", count_if("starts").over(window))
        .groupBy(*group_columns, "period")
        .agg(
            *exprs(
                "min(valid_from) AS valid_from",
                "max_by(valid_to, valid_from) AS valid_to",
            )
        )
    )


def _clip_to_periods(versions: DataFrame, periods: DataFrame) -> DataFrame:
    """Intersect each version with its source's periods. A null `valid_to` is open-ended."""
    bounds = periods.selectExpr(
        "source_name", "valid_from AS since", "valid_to AS until"
    )
    return (
        versions.join(bounds, "source_name")
        .withColumn("valid_from", greatest("valid_from", "since"))
        .withColumn("valid_to", least("valid_to", "until"))
        .filter("valid_to IS NULL OR valid_from < valid_to")
    )
