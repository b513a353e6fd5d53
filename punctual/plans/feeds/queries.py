"""Batch jobs on landed polls. Polls delivered more than once are deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from punctual.jobs.ingest import (
    PINGS,
    POLLS,
    QUARANTINE,
    ingest_polls,
    open_history,
    resolve_warehouse,
)
from punctual.operators.polls import (
    POLL_COLUMNS,
    decode_polls,
    extract_quarantine_records,
)
from punctual.scratch import new_scratch_path
from punctual.sources.dataset import Data, open_dataset
from punctual.sources.store import Store
from punctual.sources.warehouse import history_store, utc_day


def feed_decode(spark: SparkSession, data: Data) -> DataFrame:
    """Return each poll's outcome, header timestamp, entity count and vehicle entity count."""
    return decode_polls(open_dataset(spark, data)["feed_payloads"]).select(
        *POLL_COLUMNS
    )


def ping_append(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Append pings from polls not yet ingested to the history, and return the new pings.

    Writes to the warehouse at `output`, which is seeded with the dataset's pings if it is new.
    Invalid polls and entities go to its quarantine table.
    """
    data = open_dataset(spark, data)
    store = open_history(data, resolve_warehouse(data, output))
    return ingest_polls(store, data["feed_payloads"]).drop("source_name", "geom")


def ingest_whole_polls(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Ingest each poll atomically, and report the outcome of every poll in the warehouse `output`.

    A single invalid entity rejects its poll, for users who prefer a missing poll to a partial view
    of the fleet. `pings_stored` is counted from the published history.
    """
    store = history_store(spark, output or new_scratch_path(spark, "warehouse"))
    ingest_polls(store, open_dataset(spark, data)["feed_payloads"], whole_polls=True)
    ping_counts = store.read(PINGS).groupBy("poll_id").count()
    polls = store.read(POLLS).join(ping_counts, "poll_id", "left")
    return polls.selectExpr(
        "poll_id",
        "source_name",
        "if(outcome != 'ok', outcome, if(vehicle_entities = 0, 'empty', 'stored')) AS outcome",
        "nvl(faulty_entities, 0) AS faulty_entities",
        "first_faulty_index",
        "nvl(count, 0) AS pings_stored",
    )


def ping_quarantine(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Rebuild the quarantine table of invalid polls and vehicle entities, with reject reasons."""
    store = Store(spark, output or new_scratch_path(spark, "quarantine"))
    rejects = extract_quarantine_records(
        decode_polls(open_dataset(spark, data)["feed_payloads"])
    )
    store.replace(QUARANTINE, rejects, utc_day("received_at"))
    store.publish()
    return store.read(QUARANTINE)
