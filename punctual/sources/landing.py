"""Batch and streaming readers for the files that a collector writes to the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from punctual.schemas import FEED_PAYLOADS, Table
from punctual.sources.snapshot_files import path_segment

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Cap the micro-batch size so that a crash while processing a backlog does not lose all progress.
_MAX_BYTES_PER_TRIGGER = 64 * 2**30


def _create_reader(spark: SparkSession, streaming: bool):
    return (
        spark.readStream.option("maxBytesPerTrigger", _MAX_BYTES_PER_TRIGGER)
        if streaming
        else spark.read
    )


def read_parquet(
    spark: SparkSession, path: str, table: Table, streaming: bool = False
) -> DataFrame:
    """Read a Parquet file or directory using the schema of `table`."""
    path = str(path).rstrip("/")
    if streaming:
        # The streaming file source rejects a single file path but accepts a glob matching it.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return _create_reader(spark, streaming).schema(table.ddl).parquet(path)


def read_payload_files(
    spark: SparkSession, root: str, streaming: bool = False
) -> DataFrame:
    """Read polls from raw responses saved as `<root>/<source name>/<name>.pb`.

    A 13-digit name is parsed as `received_at` in epoch milliseconds, which survives file copies.
    Any other name falls back to the file's modification time.
    """
    reader = (
        _create_reader(spark, streaming)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files = reader.load(f"{root}/*/*.pb").withColumns(
        {"source_name": path_segment(-2), "name": path_segment(-1)}
    )
    epoch_millis_sql = r"try_cast(regexp_extract(name, r'^([0-9]{13})\.pb$') AS bigint)"
    return files.withColumns(
        {
            "poll_id": xxhash64("source_name", "name"),
            "received_at": expr(
                f"nvl(timestamp_millis({epoch_millis_sql}), modificationTime)"
            ),
            "http_status": lit(200),
            "payload": col("content"),
        }
    ).select(*FEED_PAYLOADS.columns)
