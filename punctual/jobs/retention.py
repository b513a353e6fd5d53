"""Retention and compaction of stored tables. Both jobs can run alongside streaming appends."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, timestamp_micros

from punctual.functions.clock import DEFAULT_ZONE, local_date, scheduled_micros
from punctual.jobs.ingest import FILE_SORT_COLUMNS, PINGS, store_pings
from punctual.operators.planning import run_concurrently, exprs
from punctual.sources.store import UNPARTITIONED, Store

SUMMARY_TABLE = "ping_summary"
RAW_RETENTION_DAYS = 3


def summarise_pings(pings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return the ping count and time span per local date, vehicle, reported route and trip.

    Grouping by trip keeps distinct trip counts exact when pings arrive late for a date.
    """
    return pings.groupBy(
        local_date("received_at", zone).alias("local_date"),
        *exprs("vehicle_id", "nvl(route_id, '') AS route_id", "trip_id"),
    ).agg(
        *exprs(
            "count(*) AS pings",
            "min(received_at) AS first_seen",
            "max(received_at) AS last_seen",
        )
    )


def apply_retention(
    store: Store, raw_days: int = RAW_RETENTION_DAYS, zone: str = DEFAULT_ZONE
) -> None:
    """Move pings older than the latest `raw_days` local dates from the history into its summary.

    Both tables are published atomically, so every ping is always in exactly one of them.
    Day partitions entirely after the cutoff are not rewritten.
    """
    if raw_days < 1:
        raise ValueError("at least one day must stay raw")
    first_retained_day = date_sub(local_date(F.max("received_at"), zone), raw_days - 1)
    cutoff = store.read(PINGS).select(first_retained_day.alias("day"))
    cutoff = cutoff.withColumn("micros", scheduled_micros("day", lit(0), zone)).first()
    if cutoff.day is None:
        affected_partitions = []
    else:
        end_day_exclusive = (cutoff.day + timedelta(days=1)).isoformat()
        affected_partitions = [
            day
            for day in store.parts(PINGS)
            if day == UNPARTITIONED or day < end_day_exclusive
        ]

    pings = store.read(PINGS, affected_partitions)
    store.forget(PINGS, affected_partitions)
    is_expired = col("received_at") < timestamp_micros(lit(cutoff.micros))
    run_concurrently(
        store.spark,
        lambda: store.append(
            SUMMARY_TABLE, summarise_pings(pings.filter(is_expired), zone)
        ),
        lambda: store_pings(store, pings.filter(~is_expired)),
    )
    store.publish_beside_appends()


def compact_store(store: Store) -> None:
    """Compact small files left by streaming, skipping the day partition still being written."""
    for table_name in store.names:
        for day in store.parts(table_name)[:-1]:
            if day != UNPARTITIONED and store.folder_count(table_name, day) > 1:
                partition_df = store.read(table_name, [day])
                store.forget(table_name, [day])
                store.append(
                    table_name,
                    partition_df,
                    lit(day),
                    FILE_SORT_COLUMNS if table_name == PINGS else (),
                )
    store.publish_beside_appends()
