"""Helpers for tuning Spark's physical plans."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, xxhash64

BROADCAST_LIMIT_SETTING = "spark.punctual.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 128 * 2**20

# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 2**20
# Minimum compressed input size that justifies a separate task.
_MIN_PARTITION_BYTES = 256 * 2**10


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods that have no `selectExpr` counterpart."""
    return [expr(expression) for expression in expressions]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def encode_composite_key(keys: Sequence[str]) -> Column:
    """Encode `keys` as one string, length-prefixing all but the last to prevent collisions."""
    *leading, last = keys
    parts = [f"octet_length(string({key})), string({key})" for key in leading]
    return expr(f"concat_ws(' ', {', '.join(parts)}, {last})") if leading else col(last)


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct expression into its fields.

    Catalyst inlines a projected expression into every filter that references it. It cannot do so
    through a generator, so the struct is evaluated exactly once per row.
    """
    return inline(array(struct))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def measure_bytes(*tables: tuple[DataFrame, Sequence[str]]) -> list[int]:
    """Measure the uncompressed size of the given flat columns of each table in a single job."""

    def compute_row_sizes(
        index: int, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        variable_width_cols = [
            name for name in columns if dict(df.dtypes)[name] in ("string", "binary")
        ]
        size_sql = " + ".join(
            [
                f"{8 * len(columns)}L",
                *(f"nvl(octet_length({name}), 0)" for name in variable_width_cols),
            ]
        )
        return df.selectExpr(f"{index} AS number", f"{size_sql} AS size")

    sizes = union_all(
        compute_row_sizes(index, *table) for index, table in enumerate(tables)
    )
    totals = (
        f"nvl(sum(size) FILTER (WHERE number = {n}), 0)" for n in range(len(tables))
    )
    return list(sizes.selectExpr(*totals).first())


def prepare_skew_join_lookup(lookup: DataFrame, *keys: str) -> DataFrame:
    """Prepare a table grouped on `keys` for a join in which one key may match a third of the rows.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a
    shuffle, which is not the case for a table that is already partitioned by the join keys.
    """
    return lookup.repartition(xxhash64(*keys))


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a table grouped on `keys`, allowing AQE to split skewed keys.

    Spark will not split them if a downstream operator could reuse the join's partitioning, so the
    join keys are emitted as new columns with no known partitioning.
    """
    joined = df.join(prepare_skew_join_lookup(lookup, *keys), list(keys), how)
    return joined.select(
        expand_struct_once(F.struct(*keys)), *joined.drop(*keys).columns
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (file size, for a table) without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_input(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition an input that has fewer splits than cores to increase parallelism.

    Use before expensive per-row work. Large and very small inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_PARTITION_BYTES)
    has_few_splits = size_bytes < num_cores * _MIN_SPLIT_BYTES
    return (
        df.repartition(num_partitions, *columns)
        if has_few_splits and num_partitions > 1
        else df
    )


def repartition_to_all_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small input across all cores before a compute-intensive step.

    AQE would otherwise coalesce the partitions based on their size before that step. Call this
    before a `groupBy` on the same `columns`: after it, Spark may remove the shuffle as redundant.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, raising only after all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
