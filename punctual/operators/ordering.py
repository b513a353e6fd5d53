"""Skew-tolerant window functions over time.

A window partitioned by vehicle or trip sorts all of that key's rows in one task, and a
placeholder id can account for a large share of the history. These operators split each key into
time slices, process them in parallel, and merge the results using at most two boundary rows each.

Time slicing cannot split many rows with the same timestamp, such as a poll that was stored
repeatedly. When `is_skewed` detects this (passed as `crowded`), slices are range partitions of the
sort order instead, which splits any distribution evenly at the cost of an extra shuffle.

In every operator, `order` starts with a timestamp column and is unique within a key. It may also be
a single integer column, such as a trip's stop sequence, which is sliced as if it were seconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
)
from pyspark.sql.types import IntegralType

from punctual.functions.clock import MICROS_PER_SECOND, floor_div, seconds_between
from punctual.operators.planning import estimate_size_bytes
from punctual.scratch import checkpoint

SLICE_SEC = 900
ROWS_PER_SLICE = 1_000_000
# Inputs up to this size have too few rows to be worth checking for skew.
NEVER_CROWDED_BYTES = 16 * 2**20

_SAMPLES_PER_FULL_SLICE = 100
_MAX_RANGES = 100_000


def time_slice(time_col: str, slice_sec: int) -> Column:
    """Return the index of the `slice_sec`-second slice that contains the timestamp."""
    return floor_div(unix_micros(time_col), slice_sec * MICROS_PER_SECOND)


def is_skewed(rows: DataFrame, key: str, time_col: str = "received_at") -> bool:
    """Return whether any key has more than about `ROWS_PER_SLICE` rows in one time slice.

    The result only affects the choice of plan, so sampling the two columns is enough.
    """
    if estimate_size_bytes(rows) <= NEVER_CROWDED_BYTES:
        return False
    sample_rate = min(_SAMPLES_PER_FULL_SLICE / ROWS_PER_SLICE, 1.0)
    sample = rows.filter(col(key).isNotNull()).sample(sample_rate, seed=0)
    row_counts = sample.groupBy(key, time_slice(time_col, SLICE_SEC)).count()
    return not row_counts.filter(col("count") > sample_rate * ROWS_PER_SLICE).isEmpty()


def _with_slice(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_sec: int,
    crowded: bool,
) -> DataFrame:
    """Add `slice`, an index that is non-decreasing over each key's ordered rows."""
    if crowded:
        return in_ranges(rows, [*keys, *order])
    if isinstance(rows.schema[order[0]].dataType, IntegralType):
        return rows.withColumn(
            "slice", floor_div(col(order[0]).cast("long"), slice_sec)
        )
    return rows.withColumn("slice", time_slice(order[0], slice_sec))


def in_ranges(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `slice`, the id of a range partition on `order` of up to about `ROWS_PER_SLICE` rows."""
    rows = checkpoint(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(rows.count() // ROWS_PER_SLICE + 1, num_cores), _MAX_RANGES
    )
    # Range bounds are sampled and nondeterministic, so checkpoint to keep them stable.
    partitioned = rows.repartitionByRange(num_partitions, *order)
    return checkpoint(partitioned.withColumn("slice", spark_partition_id()))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _is_first_row(window: WindowSpec) -> Column:
    return lag(lit(False), 1, True).over(window)


def _is_last_row(window: WindowSpec) -> Column:
    return lead(lit(False), 1, True).over(window)


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    slice_sec: int = SLICE_SEC,
    crowded: bool = False,
) -> DataFrame:
    """Add `previous`: a struct of `values` from the key's preceding row, however old, or null."""
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    previous = lag(struct(*values))
    sliced = _with_slice(rows, keys, order, slice_sec, crowded).withColumns(
        {
            "previous": previous.over(slice_window),
            "ends_slice": _is_last_row(slice_window),
        }
    )
    resolved = sliced.filter("previous IS NOT NULL").select(*rows.columns, "previous")
    slice_starts = (
        sliced.filter("previous IS NULL OR ends_slice")
        .withColumn("carried", previous.over(key_window))
        .filter("previous IS NULL")
        .selectExpr(*rows.columns, "carried AS previous")
    )
    return resolved.union(slice_starts)


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_sec: int = SLICE_SEC,
    crowded: bool = False,
) -> DataFrame:
    """Add `row_no` (1-based within each key) and `previous_time` (the preceding row's time).

    Keys must not be null. The key and time columns of `rows` are read twice.
    """
    time_col = order[0]
    sliced = _with_slice(rows, keys, order, slice_sec, crowded)
    key_window = Window.partitionBy(*keys).orderBy("slice")
    slice_offsets = (
        sliced.groupBy(*keys, "slice")
        .agg(count("*").alias("size"), F.max(time_col).alias("ends_at"))
        .select(
            *keys,
            "slice",
            (F.sum("size").over(_cumulative_window(key_window)) - col("size")).alias(
                "rows_before"
            ),
            lag("ends_at").over(key_window).alias("time_before"),
        )
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    return sliced.join(slice_offsets, [*keys, "slice"]).select(
        *rows.columns,
        (col("rows_before") + row_number().over(slice_window)).alias("row_no"),
        coalesce(lag(time_col).over(slice_window), "time_before").alias(
            "previous_time"
        ),
    )


def with_overlapping_slices(
    rows: DataFrame,
    time_col: str,
    look_back_sec: int,
    look_ahead_sec: int = 0,
    slice_sec: int = 1800,
) -> DataFrame:
    """Add `slice`, and replicate rows into the adjacent slices whose windows may include them.

    A window partitioned by key and `slice` then covers the full look-back and look-ahead, with no
    cross-slice merge. Filter out the replicas, flagged `borrowed`, afterwards.
    """
    micros = unix_micros(time_col)
    slice_micros = slice_sec * MICROS_PER_SECOND
    slices = sequence(
        floor_div(micros - look_ahead_sec * MICROS_PER_SECOND, slice_micros),
        floor_div(micros + look_back_sec * MICROS_PER_SECOND, slice_micros),
    )
    return rows.withColumn("slice", explode(slices)).withColumn(
        "borrowed", col("slice") != floor_div(micros, slice_micros)
    )


def with_previous_row_within(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    max_gap_sec: int,
    crowded: bool = False,
) -> DataFrame:
    """Return the rows of `with_previous_row` whose preceding row is at most `max_gap_sec` older.

    `previous` includes that row's time. With a bounded look-back, overlapping slices need no merge.
    """
    time_col = order[0]
    if crowded:
        lagged = with_previous_row(rows, keys, order, [time_col, *values], crowded=True)
    else:
        slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
        lagged = (
            with_overlapping_slices(rows, time_col, max_gap_sec)
            .withColumn("previous", lag(struct(time_col, *values)).over(slice_window))
            .filter("NOT borrowed")
            .drop("slice", "borrowed")
        )
    return lagged.filter(
        seconds_between(f"previous.{time_col}", time_col) <= max_gap_sec
    )


def group_consecutive_states(
    pings: DataFrame,
    keys: Sequence[str],
    state: str,
    max_cols: Sequence[str] = (),
    slice_sec: int = SLICE_SEC,
    crowded: bool = False,
) -> DataFrame:
    """Collapse each key's consecutive pings with the same `state` into one row (gaps and islands).

    Pings are ordered by `received_at` and `ping_id`, and state comparison is null-safe. Each row
    has `first_ping_id`, `started_at`, `ended_at`, `pings` and the maximum of each of `max_cols`.
    """

    def merge_segments(
        segments: DataFrame,
        group_cols: list[str],
        window: WindowSpec,
        *extra_aggs: Column,
    ):
        return (
            segments.withColumn(
                "stretch", count_if("starts").over(_cumulative_window(window))
            )
            .groupBy(*group_cols, "stretch", state)
            .agg(
                expr("max(if(starts, first_ping_id, NULL)) AS first_ping_id"),
                F.min("started_at").alias("started_at"),
                F.sum("pings").alias("pings"),
                *(F.max(name).alias(name) for name in ("ended_at", *max_cols)),
                *extra_aggs,
            )
        )

    def is_state_change(window: WindowSpec) -> Column:
        return _is_first_row(window) | ~lag(state).over(window).eqNullSafe(col(state))

    order = ["started_at", "first_ping_id"]
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    ping_segments = pings.selectExpr(
        *keys,
        state,
        *max_cols,
        "ping_id AS first_ping_id",
        "received_at AS started_at",
        "received_at AS ended_at",
        "1L AS pings",
    )
    flagged = _with_slice(ping_segments, keys, order, slice_sec, crowded).withColumns(
        {
            "starts": is_state_change(slice_window),
            "at_edge": _is_first_row(slice_window) | _is_last_row(slice_window),
        }
    )
    segments = merge_segments(
        flagged, [*keys, "slice"], slice_window, F.max("at_edge").alias("at_edge")
    )

    # Only a slice's first and last segments can merge across slices, and never with each other.
    key_window = Window.partitionBy(*keys).orderBy(*order)
    is_start = is_state_change(key_window) | (
        lag("slice").over(key_window) == col("slice")
    )
    merged = merge_segments(
        segments.filter("at_edge").withColumn("starts", is_start),
        list(keys),
        key_window,
    )
    return (
        segments.filter("NOT at_edge")
        .drop("slice", "at_edge")
        .unionByName(merged)
        .drop("stretch")
    )
