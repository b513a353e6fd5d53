"""SparkSession setup for the CLI. The library also works with any other session."""

import re

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lower the skew threshold as pings compress well, and split skewed partitions even if that
    # adds a shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single load or micro-batch compiles about as many classes as the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams create checkpoints in every micro-batch; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is left to `spark-submit`."""
    builder = SparkSession.builder.appName("punctual").config(
        map=SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        # Spark's defaults assume hundreds of cores and remote files that are expensive to open.
        local_defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
            "spark.sql.files.openCostInBytes": "256k",
        }
        for key, value in local_defaults.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
