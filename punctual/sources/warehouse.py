"""Storage layout of the warehouse tables.

A warehouse is a directory with two stores, so that schedule loads never conflict with ingestion:

- `schedule`: the eight raw and three derived tables of every source, and `ingest_log`.
- `history`: `vehicle_positions`, `polls`, `quarantine` and `ping_summary`, partitioned by UTC day.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from punctual.functions.clock import local_date
from punctual.sources.store import Store

# Tracks each source's active snapshot: source_name, snapshot_date, ingest_id and load_part.
PUBLISHED_TABLE = "published"
# Key in the history store's `progress` that holds the maximum ping ID per partition.
MAX_PING_IDS_TABLE = "highest_ping_ids"


def schedule_store(spark: SparkSession, warehouse: str) -> Store:
    return Store(spark, f"{warehouse}/schedule")


def history_root(warehouse: str) -> str:
    return f"{warehouse}/history"


def history_store(spark: SparkSession, warehouse: str) -> Store:
    return Store(spark, history_root(warehouse))


def read_published_table(store: Store, name: str) -> DataFrame:
    """Read a schedule table for all active snapshots, keyed by `source_name` and `snapshot_date`."""
    published = store.read(name).join(
        store.read(PUBLISHED_TABLE), ["source_name", "load_part"], "left_semi"
    )
    return published.drop("load_part")


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, the partition key for time series tables."""
    return local_date(timestamp_col, "UTC")


def collect_partition_names(df: DataFrame, partition_col: Column) -> list[str]:
    """Collect the distinct partition names in `df`, bounded by the table's partition count."""
    return [
        partition
        for (partition,) in df.select(partition_col.cast("string")).distinct().collect()
    ]
