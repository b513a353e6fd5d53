"""Ingest landed polls into the ping history.

The history store also records every processed poll, so redelivered or resubmitted polls are
deduplicated and rerunning a job over the same files is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_micros

from punctual.functions.geo import make_point
from punctual.operators.planning import run_concurrently
from punctual.operators.polls import (
    decode_polls,
    extract_pings_with_ids,
    extract_quarantine_records,
    reject_invalid_polls,
)
from punctual.schemas import VEHICLE_POSITIONS
from punctual.scratch import checkpoint, new_scratch_path
from punctual.sources.dataset import Dataset, Warehouse
from punctual.sources.store import UNPARTITIONED, Store
from punctual.sources.warehouse import MAX_PING_IDS_TABLE, history_store, utc_day

PINGS = VEHICLE_POSITIONS.name
POLLS = "polls"
QUARANTINE = "quarantine"
FILE_SORT_COLUMNS = ("trip_id", "received_at")


def decode_new_polls(store: Store, polls: DataFrame) -> DataFrame:
    """Decode and checkpoint the polls that `record_polls` has not yet written to `store`.

    Duplicates share a timestamp, so only the batch's time range is scanned, even for late data.
    """
    if POLLS in store:
        micros = unix_micros("received_at")
        days = collect_set(utc_day("received_at").cast("string"))
        days, *bounds = polls.agg(days, F.min(micros), F.max(micros)).first()
        in_time_range = col("received_at").between(
            *(timestamp_micros(lit(bound)) for bound in bounds)
        )
        polls = polls.join(
            store.read(POLLS, days).filter(in_time_range), "poll_id", "left_anti"
        )
    return checkpoint(decode_polls(polls))


def append_by_day(store: Store, table_name: str, df: DataFrame) -> DataFrame:
    """Append a batch to a table partitioned by day, compacting it to limit the folder count."""
    stored_df = store.append(table_name, df, utc_day("received_at"))
    store.fold(table_name, ["received_at"])
    return stored_df


def record_polls(store: Store, decoded_polls: DataFrame) -> DataFrame:
    return append_by_day(store, POLLS, decoded_polls.drop("vehicles"))


def store_pings(store: Store, pings: DataFrame) -> DataFrame:
    """Append pings partitioned by day and sorted by trip, so time and trip filters can skip data."""
    pings_with_geom = pings.withColumn("geom", make_point("vehicle_lon", "vehicle_lat"))
    return store.append(
        PINGS, pings_with_geom, utc_day("received_at"), FILE_SORT_COLUMNS
    )


def append_polls(
    store: Store, polls: DataFrame, whole_polls: bool = False
) -> DataFrame:
    """Append new polls' pings and quarantine records without publishing, and return the pings.

    With `whole_polls`, one invalid entity excludes its entire poll from the history.
    """
    decoded_polls = decode_new_polls(store, polls)
    if whole_polls:
        decoded_polls = reject_invalid_polls(decoded_polls)

    def append_pings() -> DataFrame:
        pings = store_pings(
            store,
            extract_pings_with_ids(
                decoded_polls, store.progress.get("last_ping_id", 0)
            ),
        )
        _record_high_water_mark(store, pings, utc_day("received_at"))
        store.fold(PINGS, FILE_SORT_COLUMNS)
        return pings

    new_pings, *_ = run_concurrently(
        store.spark,
        append_pings,
        lambda: record_polls(store, decoded_polls),
        lambda: append_by_day(
            store, QUARANTINE, extract_quarantine_records(decoded_polls)
        ),
    )
    return new_pings


def ingest_polls(
    store: Store, polls: DataFrame, whole_polls: bool = False
) -> DataFrame:
    """Ingest and publish all new polls, and return their pings as stored."""
    new_pings = append_polls(store, polls, whole_polls)
    store.publish()
    return new_pings


def resolve_warehouse(dataset: Dataset, output: str | None) -> str:
    """Return the warehouse for a job that modifies the history: `output` or a new scratch path."""
    if output is None and isinstance(dataset, Warehouse):
        raise ValueError(
            "name an output, or use ingest and retain to change the warehouse itself"
        )
    return output or new_scratch_path(dataset.spark, "warehouse")


def open_history(dataset: Dataset, warehouse: str) -> Store:
    """Open the history store of `warehouse`, seeding a new one with the pings in `dataset`.

    Pings in a folder of Parquet tables are registered in place, not copied or modified.
    """
    store = history_store(dataset.spark, warehouse)
    if PINGS not in store:
        if path := dataset.path(PINGS):
            store.adopt(PINGS, path, dataset.pings.schema)
        else:
            store_pings(store, dataset.pings)
        _record_high_water_mark(
            store, dataset.pings, lit(UNPARTITIONED) if path else utc_day("received_at")
        )
        store.publish()
    return store


def _record_high_water_mark(store: Store, pings: DataFrame, partition: Column) -> None:
    """Record the maximum ping ID, so that IDs are never reused even after their pings expire.

    The maximum is also tracked per partition, so incremental readers can locate new pings.
    """
    if batch_max_ids := dict(
        pings.groupBy(partition.cast("string")).agg(F.max("ping_id")).collect()
    ):
        store.progress["last_ping_id"] = max(batch_max_ids.values())
        max_ids = store.progress.get(MAX_PING_IDS_TABLE, {}) | batch_max_ids
        store.progress[MAX_PING_IDS_TABLE] = {
            day: max_ids[day] for day in max_ids.keys() & store.parts(PINGS)
        }
