"""Schedule tables and the geometry derived from them."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import DoubleType

from punctual.functions.geo import is_finite, make_point
from punctual.functions.polyline import geodesic_lengths
from punctual.operators.locate import (
    Points,
    ShardedLines,
    find_adjacent_calls_in_shards,
    broadcast_lines,
    locate_by_broadcast,
    locate_in_shards,
    shard_lines,
)
from punctual.operators.ordering import with_previous_row
from punctual.operators.planning import (
    broadcast_limit,
    run_concurrently,
    join_skewed,
    measure_bytes,
    repartition_small_input,
)
from punctual.operators.sharing import SharedBroadcast
from punctual.operators.timetable import (
    Timetable,
    bracket_by_broadcast,
    bracket_by_sort_merge,
)
from punctual.scratch import stage

SCHEDULE_INPUTS = ("trips", "stop_times", "stops", "shapes")
PROGRESS_COLUMNS = (
    "trip_id",
    "stop_sequence",
    "stop_id",
    "fraction",
    "distance_meters",
)

# Trips with more calls than this are partitioned by position instead of sent to a single shard.
LONG_TRIP_CALLS = 10_000

_TRIP_COLUMNS = ("route_id", "shape_id")
_CALL_COLUMNS = ("stop_sequence", "stop_id", "arrival_time")


def line_length_m(line: Column | str) -> Column:
    """Return the length of a non-empty line in metres on the WGS84 ellipsoid."""
    return arrow_udf(geodesic_lengths, DoubleType())(line)


def valid_shape_vertices(shapes: DataFrame) -> DataFrame:
    """Return the shape vertices that have finite coordinates."""
    return shapes.filter(is_finite("shape_pt_lon", "shape_pt_lat"))


def shape_lines(shapes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per shape with its ordered vertices (`geom`), `n_points` and `length_m`."""
    vertex = struct(
        "shape_pt_sequence", make_point("shape_pt_lon", "shape_pt_lat").alias("at")
    )
    return (
        valid_shape_vertices(repartition_small_input(shapes, *scope, "shape_id"))
        .groupBy(*scope, "shape_id")
        .agg(sort_array(collect_list(vertex))["at"].alias("geom"))
        .withColumns({"n_points": size("geom"), "length_m": line_length_m("geom")})
    )


def summarize_shapes(shapes: DataFrame) -> DataFrame:
    """Compute `n_points`, `start`, `end` and `length_m` per shape without collecting vertices."""
    point = make_point("shape_pt_lon", "shape_pt_lat").alias("at")
    vertices = valid_shape_vertices(shapes).select(
        "shape_id", "shape_pt_sequence", point
    )
    segments = with_previous_row(vertices, ["shape_id"], ["shape_pt_sequence"], ["at"])
    return (
        segments.withColumn(
            "length_m", line_length_m(expr("array(nvl(previous.at, at), at)"))
        )
        .groupBy("shape_id")
        .agg(
            count("*").cast("int").alias("n_points"),
            min_by("at", "shape_pt_sequence").alias("start"),
            max_by("at", "shape_pt_sequence").alias("end"),
            F.sum("length_m").alias("length_m"),
        )
    )


def stop_points(stops: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the stops that have finite coordinates, with their position as `geom`."""
    point = make_point("stop_lon", "stop_lat").alias("geom")
    return stops.filter(is_finite("stop_lon", "stop_lat")).select(
        *scope, "stop_id", point, "stop_name", "parent_station"
    )


def stop_places(stops: DataFrame) -> DataFrame:
    """Map each stop to a `place_id`: its station if any, since riders transfer freely within it."""
    return stops.select(
        "stop_id", coalesce("parent_station", "stop_id").alias("place_id")
    )


class TripShapes:
    """Trips and their shapes, used to locate points along a trip.

    The tables may hold data for multiple publishers or dates. In that case, `scope` lists the
    columns that distinguish them, which become part of the join keys. `lines` is derived from
    `shapes` unless a precomputed table is provided.
    """

    def __init__(
        self,
        trips: DataFrame,
        shapes: DataFrame,
        scope: Sequence[str] = (),
        lines: DataFrame | None = None,
    ):
        self.trips = trips
        self.shapes = shapes
        self.scope = tuple(scope)
        self.trip_key = [*scope, "trip_id"]
        self._shape_key = [*scope, "shape_id"]
        self.lines = shape_lines(shapes, scope) if lines is None else lines
        self.shaped_trips = trips.filter("shape_id IS NOT NULL").select(
            *self.trip_key, *_TRIP_COLUMNS
        )

    def locate(self, points: Points) -> DataFrame:
        """Join points to `shaped_trips` and locate each one along its trip's shape.

        Trips and shapes are broadcast only if each has a measured size within the broadcast limit.
        """
        if self._fits("lines") and self._fits("trips"):
            return self._locate_by_broadcast(points, self.shaped_trips)
        return locate_in_shards(points, self.shaped_trips, self._sharded_lines)

    def _locate_by_broadcast(
        self, points: Points, trips: DataFrame, timetable: Timetable | None = None
    ) -> DataFrame:
        joined = replace(points, rows=points.rows.join(broadcast(trips), self.trip_key))
        return locate_by_broadcast(
            joined, self._broadcast_lines, self._shape_key, timetable
        )

    @cached_property
    def _broadcast_lines(self) -> SharedBroadcast:
        return broadcast_lines(self.lines, self._shape_key)

    @cached_property
    def _sharded_lines(self) -> ShardedLines:
        return shard_lines(
            self.lines, self.shaped_trips, self.trip_key, self._shape_key
        )

    def _fits(self, *names: str) -> bool:
        return sum(self._sizes[name] for name in names) <= broadcast_limit(
            self.trips.sparkSession
        )

    @cached_property
    def _sizes(self) -> dict[str, int]:
        tables = self._to_measure()
        return dict(zip(tables, measure_bytes(*tables.values())))

    def _to_measure(self) -> dict[str, tuple[DataFrame, list[str]]]:
        return {
            "lines": (self.shapes, [*self._shape_key, "shape_pt_lon", "shape_pt_lat"]),
            "trips": (self.trips, [*self.trip_key, *_TRIP_COLUMNS]),
        }


class Schedule(TripShapes):
    """Trips, shapes and calls, used to score pings. Like `lines`, `calls` can be precomputed."""

    def __init__(
        self,
        trips: DataFrame,
        stop_times: DataFrame,
        stops: DataFrame,
        shapes: DataFrame,
        scope: Sequence[str] = (),
        lines: DataFrame | None = None,
        calls: DataFrame | None = None,
    ):
        super().__init__(trips, shapes, scope, lines)
        self.stop_times = stop_times
        self.stops = stops
        self._stored_calls = calls

    @cached_property
    def calls(self) -> DataFrame:
        """All locatable calls, with `PROGRESS_COLUMNS`, arrival time, route and shape."""
        if self._stored_calls is not None:
            return self._stored_calls
        return self.locate_calls().select(
            *self.scope, *PROGRESS_COLUMNS, "arrival_time", *_TRIP_COLUMNS
        )

    @cached_property
    def timed_calls(self) -> Timetable:
        """The timetable of calls that have an arrival time, used for scoring."""
        return self.timetable(
            "arrival_time", among=self.calls.filter("arrival_time IS NOT NULL")
        )

    @property
    def is_small(self) -> bool:
        """Whether the combined measured size of trips and calls is within the broadcast limit."""
        return self._fits("trips", "calls")

    def locate_calls(self, pass_margin: float | None = None) -> DataFrame:
        """Locate each call along its trip's shape using the stop's coordinates."""
        stop_key = [*self.scope, "stop_id"]
        calls = (
            repartition_small_input(self.stop_times, *self.trip_key, "stop_sequence")
            .select(*self.trip_key, *_CALL_COLUMNS)
            .join(self.stops.select(*stop_key, "stop_lon", "stop_lat"), stop_key)
        )
        call_key = ["trip_id", "stop_sequence"]
        return self.locate(Points(calls, "stop_lon", "stop_lat", call_key, pass_margin))

    def timetable(self, *fields: str, among: DataFrame | None = None) -> Timetable:
        """Build a lookup timetable with `fields` from the calls in `among` (default: all calls)."""
        call = struct("fraction", "stop_sequence", *fields).alias("call")
        calls = self.calls if among is None else among
        return Timetable(calls.select(*self.trip_key, call), self.trip_key)

    def bracket(
        self, rows: DataFrame, timetable: Timetable, source: DataFrame | None = None
    ) -> DataFrame:
        """Add the trip's `prev_call` and `next_call` around each row's `actual_fraction`.

        If `rows` is expensive to compute, pass a cheaper `source` for counting rows per trip.
        """
        fraction_col = "actual_fraction"
        source = rows if source is None else source
        if self.is_small:
            return bracket_by_broadcast(rows, timetable, fraction_col)
        num_trips = self.trips.count()
        if self._long_trips is None:
            return find_adjacent_calls_in_shards(
                rows, timetable, fraction_col, num_trips, source
            )
        regular_inputs, long_inputs = self._split_by_length(rows, timetable)
        regular_bracketed = find_adjacent_calls_in_shards(
            *regular_inputs, fraction_col, num_trips, source
        )
        bracketed = regular_bracketed.unionByName(
            bracket_by_sort_merge(*long_inputs, fraction_col)
        )
        return bracketed.select(*rows.columns, *timetable.bracket_type.names)

    def locate_between_calls(
        self, points: Points, timetable: Timetable, trips: DataFrame | None = None
    ) -> DataFrame:
        """Combine `locate` and `bracket`. `trips` overrides `shaped_trips` to add extra columns."""
        trips = self.shaped_trips if trips is None else trips
        if self._fits("lines") and self.is_small:
            return self._locate_by_broadcast(points, trips, timetable)
        if self._long_trips is None:
            return locate_in_shards(points, trips, self._sharded_lines, timetable)
        (regular_points, regular_calls), (long_points, long_calls) = (
            self._split_by_length(points.rows, timetable)
        )
        regular_points = replace(points, rows=regular_points)
        long_points = replace(points, rows=long_points)
        long_located = locate_in_shards(long_points, trips, self._sharded_lines)
        return locate_in_shards(
            regular_points, trips, self._sharded_lines, regular_calls
        ).unionByName(bracket_by_sort_merge(long_located, long_calls, "fraction"))

    def _split_by_length(
        self, rows: DataFrame, timetable: Timetable
    ) -> Iterator[tuple[DataFrame, Timetable]]:
        """Yield the rows and timetable for regular trips, then for long trips."""
        for how in ("left_anti", "left_semi"):
            filtered_rows, filtered_calls = (
                df.join(self._long_trips, self.trip_key, how)
                for df in (rows, timetable.calls)
            )
            yield filtered_rows, replace(timetable, calls=filtered_calls)

    def attach(
        self,
        rows: DataFrame,
        trip_lookup: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join rows to a lookup table derived from the trips and their calls.

        `also_on` lists extra join keys. Without it, the lookup has one row per trip, so its size is
        independent of the number of calls. If it is too large to broadcast, a shuffle join is used
        and Spark splits the skewed trips.
        """
        join_keys = [*self.trip_key, *also_on]
        if self.is_small if also_on else self._fits("trips"):
            return rows.join(broadcast(trip_lookup), join_keys, how)
        return join_skewed(rows, trip_lookup, join_keys, how)

    def with_stored_lines(self, store: Callable[[DataFrame], DataFrame]) -> "Schedule":
        """Return a copy of this schedule that reads the lines written and returned by `store`."""
        spark = self.trips.sparkSession
        lines, sizes = run_concurrently(
            spark, lambda: store(self.lines), lambda: self._sizes
        )
        tables = self.trips, self.stop_times, self.stops, self.shapes
        schedule = Schedule(*tables, self.scope, lines, self._stored_calls)
        schedule._sizes = sizes
        return schedule

    def staged(self) -> "Schedule":
        """Return a schedule with lines and timed calls staged for reuse, unless broadcastable."""
        if self._fits("lines") and self.is_small:
            return self
        schedule = self.with_stored_lines(partial(stage, label="lines"))
        timetable = schedule.timed_calls
        schedule.timed_calls = replace(timetable, calls=stage(timetable.calls, "calls"))
        return schedule

    @cached_property
    def _long_trips(self) -> DataFrame | None:
        call_counts = self.stop_times.groupBy(*self.trip_key).count()
        long_trips = stage(
            call_counts.filter(col("count") > LONG_TRIP_CALLS), "long-trips"
        )
        return None if long_trips.isEmpty() else long_trips

    def _to_measure(self) -> dict[str, tuple[DataFrame, list[str]]]:
        return super()._to_measure() | {
            "calls": (self.stop_times, ["trip_id", *_CALL_COLUMNS])
        }
