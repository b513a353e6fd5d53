"""Exactly-once merging of a stream into a store.

All streaming state lives in the stored tables. Spark's state store would need a watermark to stay
bounded, and would then drop polls that land a day late. Merging into only the partitions a batch
affects keeps executor memory constant and counts every row, however late it arrives.
"""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from punctual.jobs.increments import (
    KeptTable,
    MergeFunction,
    merge_new_pings,
    create_empty_tables,
)
from punctual.jobs.ingest import PINGS
from punctual.scratch import new_scratch_path
from punctual.sources.dataset import Dataset, Warehouse
from punctual.sources.store import Store
from punctual.sources.warehouse import history_store, schedule_store

POLL_SEC = 30


def start(
    stream: DataFrame,
    root: str,
    merge: MergeFunction,
    every_sec: float | None = POLL_SEC,
) -> StreamingQuery:
    """Merge new rows every `every_sec` seconds. If None, merge the available data and stop.

    Each batch ID is committed with the batch's output, so a batch replayed after a crash is
    skipped. Batch IDs are tied to the checkpoint in `<root>/_stream`, so keep it with the store.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        while (store := Store(batch.sparkSession, root)).progress.get(
            "batch_id", -1
        ) < batch_id:
            merge(store, batch)
            store.progress["batch_id"] = batch_id
            # If a maintenance job committed first, retry the merge on top of its version.
            with suppress(FileExistsError):
                store.publish()

    writer = stream.writeStream.option("checkpointLocation", f"{root}/_stream")
    if every_sec is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every_sec} seconds")
    return writer.foreachBatch(merge_batch).start()


def merge_available_data(stream: DataFrame, root: str, merge: MergeFunction) -> Store:
    """Merge all available data and return the store."""
    start(stream, root, merge, every_sec=None).awaitTermination()
    store = Store(stream.sparkSession, root)
    create_empty_tables(store, stream, merge)
    return store


def start_history_stream(
    spark: SparkSession,
    warehouse: str,
    source_name: str | None,
    root: str,
    merge: MergeFunction,
    every_sec: float = POLL_SEC,
) -> StreamingQuery:
    """Merge newly committed warehouse pings every `every_sec` seconds.

    Progress is tracked by the last merged ping ID instead of by file, so compacting the history
    does not reprocess pings. The rate stream serves only as a timer.
    """

    def merge_increment(*_) -> None:
        if PINGS in history_store(spark, warehouse):
            # If a maintenance job committed first, the next trigger retries these pings.
            with suppress(FileExistsError):
                merge_new_pings(
                    Store(spark, root), Warehouse(spark, warehouse, source_name), merge
                )

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = rate_stream.writeStream.option(
        "checkpointLocation", new_scratch_path(spark, "ticks")
    )
    return (
        writer.trigger(processingTime=f"{every_sec} seconds")
        .foreachBatch(merge_increment)
        .start()
    )


def make_reloading_merge(
    warehouse: str,
    source_name: str | None,
    table_factory: Callable[[Dataset], KeptTable],
) -> MergeFunction:
    """Return a merge function that reinitializes its table when the schedule version changes."""
    table_cache: dict[int, KeptTable] = {}

    def merge(store: Store, batch: DataFrame) -> None:
        version = schedule_store(store.spark, warehouse).version
        if version not in table_cache:
            table_cache.clear()
            table_cache[version] = table_factory(
                Warehouse(store.spark, warehouse, source_name)
            )
        table_cache[version].merge(store, batch)

    return merge
