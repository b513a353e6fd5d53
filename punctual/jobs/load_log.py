"""Audit log of schedule loads, with one row per snapshot that a load attempted."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from punctual.schemas import INGEST_LOG, SNAPSHOT_KEY
from punctual.sources.store import Store
from punctual.sources.warehouse import schedule_store

_OUTCOME_COLUMNS = ("status", "row_counts", "error_message", "notes")


@dataclass(frozen=True)
class LoadLog:
    """One load's log `entries`. Their partition, `part`, is overwritten when the load ends."""

    part: str
    entries: DataFrame

    @classmethod
    def start(
        cls, store: Store, snapshots: DataFrame, source_url: str | None
    ) -> "LoadLog":
        """Publish a 'started' entry per snapshot, so that even a crashed load is logged."""
        last_id = store.progress.get("last_ingest_id", 0)
        initial_values = {
            "ingest_id": monotonically_increasing_id() + (last_id + 1),
            "source_url": lit(source_url),
            "started_at": current_timestamp(),
            "status": lit("started"),
            **{name: col(name) for name in SNAPSHOT_KEY},
        }
        started_entries = snapshots.sortWithinPartitions(*SNAPSHOT_KEY).select(
            *(
                initial_values.get(field.name, lit(None))
                .cast(field.data_type)
                .alias(field.name)
                for field in INGEST_LOG.fields
            )
        )
        partition = f"load-{store.version + 1}"
        entries = store.append(INGEST_LOG.name, started_entries, partition)
        store.progress["last_ingest_id"] = (
            entries.agg(F.max("ingest_id")).first()[0] or last_id
        )
        store.publish()
        return cls(partition, entries)

    def finish(self, store: Store, outcomes: DataFrame) -> None:
        """Record the outcome of each snapshot, without publishing."""
        finished_entries = self.entries.drop(*_OUTCOME_COLUMNS).join(
            outcomes.select(*SNAPSHOT_KEY, *_OUTCOME_COLUMNS), list(SNAPSHOT_KEY)
        )
        self._replace(store, finished_entries)

    def complete(self, store: Store, row_counts: str, notes: str | None) -> None:
        """Mark a single-snapshot load as completed, without publishing."""
        outcome = {"status": "completed", "row_counts": row_counts, "notes": notes}
        self._replace(store, self._with(outcome))

    @contextmanager
    def recording_errors(self, warehouse: str) -> Iterator[None]:
        """On error, publish the 'failed' entries without the load's other changes, and re-raise."""
        try:
            yield
        except Exception as error:
            fresh_store = schedule_store(self.entries.sparkSession, warehouse)
            outcome = {"status": "failed", "error_message": str(error) or repr(error)}
            self._replace(fresh_store, self._with(outcome))
            fresh_store.publish()
            raise

    def _with(self, outcome: dict[str, str | None]) -> DataFrame:
        outcome_columns = {
            name: lit(value).cast("string") for name, value in outcome.items()
        }
        return self.entries.withColumns(outcome_columns)

    def _replace(self, store: Store, entries: DataFrame) -> None:
        finished_entries = entries.withColumn("completed_at", current_timestamp())
        store.replace(
            INGEST_LOG.name,
            finished_entries.select(*INGEST_LOG.columns),
            self.part,
            [self.part],
        )
