"""As-of lookup by position: find the calls immediately before and after a point on a trip.

Calls are matched by position, not stop sequence: `prev_call.fraction <= actual_fraction <
next_call.fraction`. Ties resolve to the last call for `prev_call` and the first for `next_call`.
Either is null if there is no match. Each point costs one binary search, however long its trip is.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Iterator, Tuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, struct
from pyspark.sql.types import StructField, StructType

from punctual.operators.call_lookup import (
    ADJACENT_CALL_COLUMNS,
    CallLookup,
    index_calls,
)
from punctual.operators.ordering import in_ranges
from punctual.operators.planning import (
    encode_composite_key,
    expand_struct_once,
    exprs,
    join_skewed,
)
from punctual.operators.sharing import SharedBroadcast


@dataclass(frozen=True)
class Timetable:
    """One row per call: the `trip_key` and a `call` struct (`fraction`, `stop_sequence`, etc.)."""

    calls: DataFrame
    trip_key: Sequence[str]

    @property
    def bracket_type(self) -> StructType:
        call_type = self.calls.schema["call"].dataType
        return StructType(
            [StructField(name, call_type) for name in ADJACENT_CALL_COLUMNS]
        ).toNullable()

    @cached_property
    def broadcast(self) -> SharedBroadcast:
        """The calls as a broadcast `CallLookup`. The caller must ensure that they fit in memory."""
        table = self.calls.select(
            encode_composite_key(self.trip_key).alias("trip_text"), "call"
        ).toArrow()
        return SharedBroadcast(
            self.calls.sparkSession.sparkContext, CallLookup(index_calls(table))
        )


def bracket_by_broadcast(
    rows: DataFrame, timetable: Timetable, fraction: str
) -> DataFrame:
    """Add `prev_call` and `next_call` for the position in column `fraction`, without a shuffle."""
    broadcast_lookup = timetable.broadcast

    @arrow_udf(timetable.bracket_type)
    def find_adjacent_calls(
        batches: Iterator[Tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        lookup = broadcast_lookup.value
        for trips, fractions in batches:
            yield pa.StructArray.from_arrays(
                lookup.around(trips, fractions), ADJACENT_CALL_COLUMNS
            )

    return rows.select(
        "*",
        expand_struct_once(
            find_adjacent_calls(encode_composite_key(timetable.trip_key), fraction)
        ),
    )


def bracket_by_sort_merge(
    rows: DataFrame, timetable: Timetable, fraction: str
) -> DataFrame:
    """Add `prev_call` and `next_call` using a sort-merge, which scales to trips of any length.

    Rows and calls are sorted together into balanced range partitions. Each is searched
    independently, falling back to the nearest calls in the other partitions.
    """
    trip_key = list(timetable.trip_key)
    sort_cols = ["position", "is_row", "tie"]
    points = rows.select(
        *trip_key,
        *exprs(
            f"{fraction} AS position",
            "true AS is_row",
            "monotonically_increasing_id() AS tie",
        ),
        struct("*").alias("row"),
    )
    calls = timetable.calls.selectExpr(
        *trip_key,
        "call.fraction AS position",
        "false AS is_row",
        "call.stop_sequence AS tie",
        "call",
    )
    merged = in_ranges(
        points.unionByName(calls, allowMissingColumns=True), [*trip_key, *sort_cols]
    )

    def preceding_window(partition_cols: list[str], *order_cols) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    slice_key = [*trip_key, "slice"]
    boundary_calls = merged.groupBy(*slice_key).agg(
        F.max(F.max("call")).over(preceding_window(trip_key, "slice")).alias("behind"),
        F.min(F.min("call"))
        .over(preceding_window(trip_key, desc("slice")))
        .alias("ahead"),
    )
    local_calls = {
        "prev_call": F.max("call").over(preceding_window(slice_key, *sort_cols)),
        "next_call": F.min("call").over(
            preceding_window(slice_key, *map(desc, sort_cols))
        ),
    }
    return join_skewed(
        merged.withColumns(local_calls).filter("is_row"),
        boundary_calls,
        slice_key,
        "left",
    ).selectExpr(
        "row.*",
        "nvl(prev_call, behind) AS prev_call",
        "if(position IS NULL, NULL, nvl(next_call, ahead)) AS next_call",
    )
