"""Multi-origin earliest-arrival search, one ride per round (Delling, Pajor and Werneck, 2012).

Only calls within the time window matter, so even a large schedule is usually small enough to
broadcast after filtering. The origins are then partitioned across tasks, and nothing else is
shuffled or materialized. Above the broadcast limit, each round joins the calls to the places whose
arrival time improved in the previous round.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    last,
    lead,
    sequence,
)

from punctual.operators.planning import (
    broadcast_limit,
    exprs,
    join_skewed,
    measure_bytes,
    repartition_to_all_cores,
    union_all,
)
from punctual.scratch import stage

# Maximum span of stop sequence numbers in a leg, which also caps its number of calls.
SEQUENCES_PER_STRETCH = 1024

# Sentinel greater than any scheduled time.
_UNREACHABLE_SEC = 2**31


def find_earliest_arrivals(
    calls: DataFrame, origins: DataFrame, start_sec: int, end_sec: int
) -> DataFrame:
    """Return each origin's earliest `arrival_sec` at every other `place_id` reachable by `end_sec`.

    `calls` has `trip_id`, `stop_sequence`, `place_id`, `arrival_time` and `departure_time`. A rider
    starts at `start_sec` and can alight at any later call whose arrival time is not before the
    boarding time. A null departure time prevents boarding; a null arrival time prevents alighting.
    """
    times_in_window = [
        f"if({time_col} BETWEEN {start_sec} AND {end_sec}, {time_col}, NULL) AS {time_col}"
        for time_col in ("arrival_time", "departure_time")
    ]
    usable_calls = calls.selectExpr(
        "trip_id", "stop_sequence", "place_id", *times_in_window
    )
    usable_calls = stage(
        usable_calls.where("nvl(arrival_time, departure_time) IS NOT NULL"), "calls"
    )
    (size_bytes,) = measure_bytes((usable_calls, usable_calls.columns))
    search = (
        _search_by_origin
        if size_bytes <= broadcast_limit(calls.sparkSession)
        else _search_by_joins
    )
    origins = repartition_to_all_cores(
        origins.select("origin_id"), "origin_id"
    ).distinct()
    return search(usable_calls, origins, start_sec)


def _search_by_origin(
    calls: DataFrame, origins: DataFrame, start_sec: int
) -> DataFrame:
    network = calls.sparkSession.sparkContext.broadcast(_Network(calls.toArrow()))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from network.value.arrivals(batch["origin_id"], start_sec)

    return origins.mapInArrow(
        search_partition, "origin_id string, place_id string, arrival_sec int"
    )


class _Network:
    """Calls as flat arrays sorted by trip and stop sequence, with an index of trips by place."""

    def __init__(self, calls: pa.Table):
        calls = calls.sort_by(
            [("trip_id", "ascending"), ("stop_sequence", "ascending")]
        )
        self._place_ids = calls["place_id"].unique()
        self._place = pc.index_in(calls["place_id"], self._place_ids).to_numpy()
        trip_idx = pc.index_in(calls["trip_id"], calls["trip_id"].unique())
        self._trip, self._arrival, self._departure, stop_sequence = (
            column.cast("int64").fill_null(_UNREACHABLE_SEC).to_numpy()
            for column in (
                trip_idx,
                *calls.select(["arrival_time", "departure_time", "stop_sequence"]),
            )
        )
        # Calls that share a sequence number are tied, so a rider cannot travel between them.
        sort_key = self._trip * 4 * _UNREACHABLE_SEC + stop_sequence
        self._ties_before = np.arange(len(calls)) - np.searchsorted(sort_key, sort_key)
        self._trip_bounds = np.append(0, np.cumsum(np.bincount(self._trip)))
        self._place_bounds = np.append(0, np.cumsum(np.bincount(self._place)))
        self._trips_by_place = self._trip[np.argsort(self._place)]

    def arrivals(
        self, origin_ids: pa.Array, start_sec: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield a batch of earliest arrivals at other places for each origin in the network."""
        earliest = np.full(len(self._place_ids), _UNREACHABLE_SEC)
        origins = pc.index_in(origin_ids, self._place_ids).drop_null()
        for origin in origins.to_pylist():
            earliest[origin] = start_sec
            frontiers = [np.array([origin])]
            while len(frontiers[-1]):
                frontiers.append(self._ride(frontiers[-1], earliest))
            reached = pd.unique(np.concatenate(frontiers[1:]))
            yield pa.record_batch(
                {
                    "origin_id": pa.repeat(self._place_ids[origin], len(reached)),
                    "place_id": self._place_ids.take(reached),
                    "arrival_sec": earliest[reached].astype(np.int32),
                }
            )
            earliest[reached] = earliest[origin] = _UNREACHABLE_SEC

    def _ride(self, frontier: np.ndarray, earliest: np.ndarray) -> np.ndarray:
        """Scan trips serving `frontier`, update `earliest` in place and return improved places."""
        trips = pd.unique(
            self._trips_by_place[_group_row_indices(frontier, self._place_bounds)]
        )
        call_idx = _group_row_indices(np.sort(trips), self._trip_bounds)
        place = self._place[call_idx]
        arrival = self._arrival[call_idx]
        departure = self._departure[call_idx]
        prev_best = earliest[place]
        # Offset each trip far below the previous one so the running minimum resets per trip.
        offset = self._trip[call_idx] * 4 * _UNREACHABLE_SEC
        min_departure = np.minimum.accumulate(
            np.where(departure >= prev_best, departure, _UNREACHABLE_SEC) - offset
        )
        tie_start = np.arange(len(call_idx)) - self._ties_before[call_idx]
        is_improved = (
            np.append(_UNREACHABLE_SEC, min_departure)[tie_start] + offset <= arrival
        ) & (arrival < prev_best)
        np.minimum.at(earliest, place[is_improved], arrival[is_improved])
        return pd.unique(place[is_improved])


def _group_row_indices(groups: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated row indices of `groups`, given the boundary offsets of all groups."""
    sizes = offsets[groups + 1] - offsets[groups]
    return np.repeat(offsets[groups + 1] - np.cumsum(sizes), sizes) + np.arange(
        sizes.sum()
    )


def _search_by_joins(calls: DataFrame, origins: DataFrame, start_sec: int) -> DataFrame:
    """Search from all origins with iterative joins, staging only unconverged origins each round.

    A boarding matters only if it departs before every preceding boarding on its trip, and only up
    to the next such boarding. An origin therefore joins to each call at most twice per round, no
    matter how often the trip's times decrease.
    """
    calls = stage(_with_legs(calls), "legs")
    departures = calls.where("departure_time IS NOT NULL")
    arrivals = calls.where("arrival_time IS NOT NULL")
    leg_window = Window.partitionBy("origin_id", "trip_id").orderBy("leg")
    preceding_legs = leg_window.rowsBetween(Window.unboundedPreceding, -1)

    converged = []
    reached = frontier = origins.selectExpr(
        "origin_id",
        "origin_id AS place_id",
        f"{start_sec} AS arrival_sec",
        "int(NULL) AS known",
    )
    while not frontier.isEmpty():
        candidates = (
            frontier.join(departures, "place_id")
            # Departures at or after the previous best arrival were handled in an earlier round.
            .where(
                "departure_time >= arrival_sec AND nvl(departure_time < known, true)"
            )
            .groupBy("origin_id", "trip_id", "leg", "last_leg")
            .agg(
                *exprs(
                    "min(stop_sequence) AS boarded", "min(departure_time) AS departed"
                )
            )
            .withColumn("to_beat", F.min("departed").over(preceding_legs))
            .where("to_beat IS NULL OR departed < to_beat")
            .withColumn("last_leg", coalesce(lead("leg").over(leg_window), "last_leg"))
            .withColumn("leg", explode(sequence("leg", "last_leg")))
            .join(arrivals, ["trip_id", "leg"])
            .where("boarded < stop_sequence AND departed <= arrival_time")
            .selectExpr(
                "origin_id", "place_id", "arrival_time AS arrival_sec", "NULL AS known"
            )
        )
        active_origins = frontier.select("origin_id").distinct()
        converged.append(reached.join(active_origins, "origin_id", "left_anti"))
        prev_best = reached.join(active_origins, "origin_id", "left_semi").selectExpr(
            "origin_id", "place_id", "arrival_sec", "arrival_sec AS known"
        )
        min_aggs = exprs("min(arrival_sec) AS arrival_sec", "min(known) AS known")
        reached = stage(
            candidates.union(prev_best).groupBy("origin_id", "place_id").agg(*min_aggs),
            "reached",
        )
        frontier = reached.where("NOT arrival_sec <=> known")
    return union_all([*converged, reached]).where("origin_id != place_id").drop("known")


def _with_legs(calls: DataFrame) -> DataFrame:
    """Add `leg` and `last_leg`, splitting trips into bounded legs of non-decreasing departures."""
    stretch_key = ["trip_id", "stretch"]
    stretch_window = Window.partitionBy(*stretch_key).orderBy("stop_sequence")
    prev_departure = last("departure_time", ignorenulls=True).over(
        stretch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_calls = (
        calls.withColumn("stretch", floor(col("stop_sequence") / SEQUENCES_PER_STRETCH))
        .withColumn("steps_back", col("departure_time") < prev_departure)
        .withColumn("leg", count_if("steps_back").over(stretch_window))
    )
    trip_window = Window.partitionBy("trip_id")
    leg_offsets = (
        numbered_calls.groupBy(*stretch_key)
        .agg(expr("max(leg) + 1 AS legs"))
        .withColumn(
            "legs_before",
            F.sum("legs").over(trip_window.orderBy("stretch")) - col("legs"),
        )
        .withColumn("last_leg", F.sum("legs").over(trip_window) - 1)
    )
    return join_skewed(numbered_calls, leg_offsets, stretch_key).selectExpr(
        *calls.columns, "legs_before + leg AS leg", "last_leg"
    )
