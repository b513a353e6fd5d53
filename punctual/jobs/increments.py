"""Incrementally update aggregate tables from the ping history without a full scan."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from punctual.operators.planning import exprs
from punctual.scratch import checkpoint
from punctual.sources.dataset import Dataset
from punctual.sources.store import Store
from punctual.sources.warehouse import collect_partition_names

# Merges a batch of rows into a store's tables without publishing them.
MergeFunction = Callable[[Store, DataFrame], object]


class KeptTable(Protocol):
    """A stored table that is updated batch by batch, by a stream or by `merge_new_pings`."""

    def merge(self, store: Store, batch_df: DataFrame, /) -> None: ...

    def read(self, store: Store, /) -> DataFrame: ...


@dataclass(frozen=True)
class AggregateTable:
    """A stored table of per-key aggregates that batches append to without rewriting it.

    Each batch appends its partial aggregates. The SQL expressions in `combine` merge them by key
    permanently when folders are compacted. The few remaining partials are merged on read.
    """

    name: str
    keys: Sequence[str]
    combine: Sequence[str]

    def add(
        self, store: Store, updates_df: DataFrame, partition_col: Column
    ) -> DataFrame:
        """Append the partial aggregates in `updates_df` and return them as stored."""
        stored_df = store.append(self.name, updates_df, partition_col)
        store.fold(self.name, combine=self._combined)
        return stored_df

    def read(self, store: Store, partitions: Sequence[str] | None = None) -> DataFrame:
        return self._combined(store.read(self.name, partitions))

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*exprs(*self.combine))


def merge_aggregates(
    store: Store,
    table_name: str,
    updates_df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[str],
    partition_col: Column,
) -> None:
    """Upsert one row per key, combining new and existing rows with the SQL `agg_exprs`.

    Only the partitions affected by `updates_df` are rewritten. This suits partitions that do not
    grow with the number of batches and where each batch updates most rows anyway.
    """
    if not store.parts(table_name):
        store.replace(table_name, updates_df, partition_col)
        return
    updates_df = checkpoint(updates_df)
    affected_partitions = collect_partition_names(updates_df, partition_col)
    combined_df = updates_df.unionByName(store.read(table_name, affected_partitions))
    store.replace(
        table_name,
        combined_df.groupBy(*keys).agg(*exprs(*agg_exprs)),
        partition_col,
        affected_partitions,
    )


def create_empty_tables(
    store: Store, template_df: DataFrame, merge_fn: MergeFunction
) -> None:
    """Initialize a new store's tables by merging an empty batch, so that they can be read."""
    if not store.version:
        merge_fn(store, store.spark.createDataFrame([], template_df.schema))
        store.publish()


def merge_new_pings(
    store: Store, data: Dataset, merge_fn: MergeFunction, increments: int = 1
) -> None:
    """Merge pings stored since the last call, in up to `increments` batches of ascending IDs.

    The high-water mark uses `ping_id`, which follows ingestion order, so late-arriving pings are
    still processed. It is published with each batch, so a stopped job resumes where it left off.
    """
    pings = data.pings_after(store.progress.get("last_ping_id"))
    min_id, max_id = pings.agg(F.min("ping_id"), F.max("ping_id")).first()
    if min_id is None:
        create_empty_tables(store, pings, merge_fn)
        return
    ids_per_batch = (max_id - min_id) // increments + 1
    for start_id in range(min_id, max_id + 1, ids_per_batch):
        end_id = min(start_id + ids_per_batch - 1, max_id)
        merge_fn(store, pings.filter(col("ping_id").between(start_id, end_id)))
        store.progress["last_ping_id"] = end_id
        store.publish()
