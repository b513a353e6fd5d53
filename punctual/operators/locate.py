"""Linear referencing: compute each point's position along its line.

A located point has a `fraction` along its line, the projected point `line_lon`, `line_lat`, and
`distance_meters`. The latter is a planar fraction multiplied by a geodesic length, so it is a
measure along the line rather than a true ground distance.

Points are joined to lines either by broadcast (no shuffle) or by shard (one shuffle). Both
strategies run the same arithmetic and give bit-identical results. Points without a line are
dropped. Given a `Timetable`, both also look up each point's adjacent calls in the same step.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from punctual.functions.geo import is_finite
from punctual.operators.call_lookup import CallLookup, index_calls
from punctual.operators.line_lookup import (
    POSITION_TYPE,
    POSITION_AND_PASSES_TYPE,
    LineLookup,
)
from punctual.operators.planning import (
    encode_composite_key,
    broadcast_limit,
    expand_struct_once,
    estimate_size_bytes,
    join_skewed,
)
from punctual.operators.sharing import SharedBroadcast
from punctual.operators.timetable import Timetable
from punctual.scratch import checkpoint, stage

TRIPS_PER_SHARD = 512
MAX_SHARDS = 2**20
POINTS_PER_LANE = 100_000
# Above this input size, salt bucket counts are estimated from a sample.
COUNTED_BYTES = 256 * 2**20

_SAMPLES_PER_SALT_BUCKET = 100
_LINE_COLUMNS = ("line_key", "geom", "length_m")

# Maps an input record batch to its output columns.
_BatchTransform = Callable[[pa.RecordBatch], list[pa.Array]]


@dataclass(frozen=True)
class Points:
    """Rows to locate, with the names of their coordinate and unique key columns.

    If `pass_margin` (in degrees) is set, the output also has `passes`: the fraction of every pass
    of the line whose distance from the point is within that margin of the minimum.
    """

    rows: DataFrame
    lon: str
    lat: str
    row_key: Sequence[str]
    pass_margin: float | None = None

    @property
    def finite(self) -> DataFrame:
        return self.rows.where(is_finite(self.lon, self.lat))

    @property
    def position_type(self) -> StructType:
        return from_arrow_type(
            POSITION_TYPE if self.pass_margin is None else POSITION_AND_PASSES_TYPE
        )


@dataclass(frozen=True)
class ShardedLines:
    """Lines sharded by trip. `rows` has one copy of a line for each shard whose trips use it.

    `directory` maps the hash of each trip key to its `shard`.
    """

    rows: DataFrame
    directory: DataFrame
    trip_key: Sequence[str]
    shape_key: Sequence[str]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's `shard` and encoded trip key (`trip_text`), dropping unknown trips.

        On a hash collision, a row is also sent to a shard without its trip and is dropped there.
        """
        join_condition = xxhash64(encode_composite_key(self.trip_key)) == col(
            "trip_hash"
        )
        joined = rows.dropna(subset=list(self.trip_key)).join(
            self.directory, join_condition
        )
        return joined.drop("trip_hash").withColumn(
            "trip_text", encode_composite_key(self.trip_key)
        )


def broadcast_lines(lines: DataFrame, keys: Sequence[str]) -> SharedBroadcast:
    """Broadcast the lines as a `LineLookup`. The caller must ensure that they fit in memory."""
    table = (
        lines.withColumn("line_key", encode_composite_key(keys))
        .select(*_LINE_COLUMNS)
        .toArrow()
    )
    return SharedBroadcast(lines.sparkSession.sparkContext, LineLookup(table))


def locate_by_broadcast(
    points: Points,
    lines: SharedBroadcast,
    keys: Sequence[str],
    timetable: Timetable | None = None,
) -> DataFrame:
    """Locate each point on the line from `broadcast_lines` that matches its `keys`."""
    result_type = StructType(
        [*points.position_type, *(timetable.bracket_type if timetable else [])]
    )
    pass_margin = points.pass_margin
    field_names = result_type.names
    calls = timetable and timetable.broadcast

    @arrow_udf(result_type)
    def locate_on_line(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        line_lookup = lines.value
        call_lookup = calls and calls.value
        for line_keys, lon, lat, *trip_keys in batches:
            position = line_lookup.positions(
                line_lookup.find(line_keys), lon, lat, pass_margin
            ).flatten()
            adjacent_calls = (
                call_lookup.around(*trip_keys, position[0]) if calls else []
            )
            yield pa.StructArray.from_arrays([*position, *adjacent_calls], field_names)

    trip_key_cols = [encode_composite_key(timetable.trip_key)] if timetable else []
    position = locate_on_line(
        encode_composite_key(keys), points.lon, points.lat, *trip_key_cols
    )
    return points.finite.select("*", expand_struct_once(position)).where(
        "fraction IS NOT NULL"
    )


def shard_lines(
    lines: DataFrame,
    trips: DataFrame,
    trip_key: Sequence[str],
    shape_key: Sequence[str],
) -> ShardedLines:
    """Partition lines of any total size into shards of about `TRIPS_PER_SHARD` trips.

    Trips are co-located by shape, so a line is replicated only once per shard that they fill.
    """
    num_trips = trips.count()
    num_shards = min(num_trips // TRIPS_PER_SHARD + 1, MAX_SHARDS)
    shards_per_shape = trips.groupBy(*shape_key).agg(
        ceil(count("*") / TRIPS_PER_SHARD).alias("parts")
    )
    salt = pmod("trip_hash", "parts")
    assignments = stage(
        join_skewed(trips, shards_per_shape, shape_key)
        .withColumn("trip_hash", xxhash64(encode_composite_key(trip_key)))
        .withColumn("shard", pmod(xxhash64(*shape_key, salt), lit(num_shards)))
        .select("trip_hash", "shard", *shape_key),
        "shards",
    )
    shard_shapes = assignments.select("shard", *shape_key).distinct()
    replicated = join_skewed(shard_shapes, lines, shape_key).withColumn(
        "line_key", encode_composite_key(shape_key)
    )
    directory = stage(assignments.select("trip_hash", "shard").distinct(), "directory")
    if 16 * num_trips <= broadcast_limit(trips.sparkSession):
        directory = broadcast(directory)
    return ShardedLines(
        replicated.select("shard", *_LINE_COLUMNS), directory, trip_key, shape_key
    )


def locate_in_shards(
    points: Points,
    trips: DataFrame,
    lines: ShardedLines,
    timetable: Timetable | None = None,
) -> DataFrame:
    """Join each point to its row of `trips`, and locate it on that trip's line.

    Each shard is split into salt buckets according to its point count. A bucket has one shard's
    lookup data and at most about `POINTS_PER_LANE` points, regardless of trip skew. A worker holds
    the lookup data and one batch of points in memory at a time.
    """
    point_schema = points.rows.schema
    trip_schema = trips.drop(*lines.trip_key).schema
    trip_data, bracket_fields = (
        trips.withColumn("line_key", encode_composite_key(lines.shape_key)),
        [],
    )
    if timetable:
        trip_data = trip_data.unionByName(timetable.calls, allowMissingColumns=True)
        bracket_fields = timetable.bracket_type.fields
    lookup_data = lines.assign(trip_data).drop(*lines.trip_key)
    lookup_data = lookup_data.unionByName(lines.rows, allowMissingColumns=True)

    schema = StructType(
        [*point_schema, *trip_schema, *points.position_type, *bracket_fields]
    ).toNullable()
    lon = points.lon
    lat = points.lat
    pass_margin = points.pass_margin

    def build_transform(shard: pa.Table) -> _BatchTransform:
        trips_and_lines = shard.filter(shard["line_key"].is_valid())
        line_lookup = LineLookup(
            trips_and_lines.filter(
                pc.greater(pc.list_value_length(trips_and_lines["geom"]), 0)
            )
        )
        trip_keys, line_keys, *trip_attributes = (
            trips_and_lines[name].combine_chunks()
            for name in ("trip_text", "line_key", *trip_schema.names)
        )
        line_idx_by_trip = line_lookup.find(line_keys)
        call_lookup = bracket_fields and CallLookup(
            index_calls(shard.select(["trip_text", "call"]).drop_null())
        )

        def locate_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            trip_idx = pc.index_in(batch["trip_text"], value_set=trip_keys)
            line_idx = line_idx_by_trip.take(trip_idx)
            batch, trip_idx, line_idx = (
                rows.filter(line_idx.is_valid()) for rows in (batch, trip_idx, line_idx)
            )
            position = line_lookup.positions(
                line_idx, batch[lon], batch[lat], pass_margin
            ).flatten()
            adjacent_calls = (
                call_lookup.around(batch["trip_text"], position[0])
                if call_lookup
                else []
            )
            trip_columns = [values.take(trip_idx) for values in trip_attributes]
            return [
                *batch.select(point_schema.names).columns,
                *trip_columns,
                *position,
                *adjacent_calls,
            ]

        return locate_batch

    bucket_counts = _estimate_salt_buckets(
        points.rows, lines.assign, lines.assign(trips)
    )
    sharded_points = lines.assign(points.finite)
    return _map_salted_shards(
        sharded_points,
        points.row_key,
        lookup_data,
        bucket_counts,
        build_transform,
        schema,
    )


def find_adjacent_calls_in_shards(
    rows: DataFrame, timetable: Timetable, fraction: str, trips: int, source: DataFrame
) -> DataFrame:
    """Add the `prev_call` and `next_call` around `fraction`. `trips` is the timetable's trip count.

    Salt buckets are sized from the upstream `source`, which has at least as many rows per trip.
    """
    num_shards = min(trips // TRIPS_PER_SHARD + 1, MAX_SHARDS)
    encoded_key = encode_composite_key(timetable.trip_key)
    schema = StructType([*rows.schema, *timetable.bracket_type]).toNullable()
    input_columns = rows.columns

    def assign_shard(df: DataFrame) -> DataFrame:
        shard = pmod(xxhash64(encoded_key), lit(num_shards))
        return df.withColumns({"shard": shard, "trip_text": encoded_key})

    def build_transform(shard: pa.Table) -> _BatchTransform:
        call_lookup = CallLookup(index_calls(shard))
        return lambda batch: [
            *batch.select(input_columns).columns,
            *call_lookup.around(batch["trip_text"], batch[fraction]),
        ]

    bucket_counts = _estimate_salt_buckets(
        source, assign_shard, rows.sparkSession.range(num_shards).toDF("shard")
    )
    calls = assign_shard(timetable.calls).drop(*timetable.trip_key)
    return _map_salted_shards(
        assign_shard(rows), input_columns, calls, bucket_counts, build_transform, schema
    )


def _map_salted_shards(
    rows: DataFrame,
    row_key: Sequence[str],
    lookup_data: DataFrame,
    bucket_counts: DataFrame,
    build_transform: Callable[[pa.Table], _BatchTransform],
    schema: StructType,
) -> DataFrame:
    """Salt each shard's `rows` and apply the transform built from that shard's `lookup_data`.

    A cogroup would load each entire salt bucket into Python. Instead, the lookup data is sorted
    ahead of a bucket's rows, so they can be streamed one batch at a time. Null arrays in the lookup
    data become empty arrays.
    """
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_bucket, buffer, transform = None, [], None
        for batch in batches:
            lookup_rows = batch["shard_content"]
            keys = np.stack([batch["shard"], batch["lane"], batch["is_content"]])
            boundaries = np.flatnonzero(np.diff(keys).any(axis=0)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                *bucket, is_lookup = keys[:, start]
                if bucket != current_bucket:
                    current_bucket = bucket
                    buffer = [lookup_rows[:0]]
                    transform = None
                if is_lookup:
                    buffer.append(lookup_rows[start:end])
                    continue
                if transform is None:
                    buffer, transform = [], build_transform(
                        pa.Table.from_struct_array(pa.concat_arrays(buffer))
                    )
                result = pa.table(transform(batch[start:end]), names=arrow_schema.names)
                yield from result.cast(arrow_schema).to_batches()

    def fill_null_array(field: StructField) -> Column:
        # Spark takes quadratic time to serialize consecutive null arrays to Arrow.
        value = col("shard_content")[field.name]
        is_array = isinstance(field.dataType, ArrayType)
        return (coalesce(value, array()) if is_array else value).alias(field.name)

    fields = lookup_data.drop("shard").schema
    is_lookup = isnotnull("shard_content")
    # Safe to broadcast: at most MAX_SHARDS rows with two numeric columns.
    bucket_counts = broadcast(bucket_counts)
    salted = rows.join(bucket_counts, "shard").withColumn(
        "lane", pmod(xxhash64(*row_key), "lanes")
    )
    replicated = lookup_data.join(bucket_counts, "shard").select(
        "shard",
        expr("explode(sequence(0, lanes - 1)) AS lane"),
        struct(*fields.names).alias("shard_content"),
    )
    return (
        salted.drop("lanes")
        .unionByName(replicated, allowMissingColumns=True)
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", ~is_lookup)
        .withColumns(
            {
                "is_content": is_lookup,
                "shard_content": struct(*map(fill_null_array, fields)),
            }
        )
        .mapInArrow(map_batches, schema)
    )


def _estimate_salt_buckets(
    points: DataFrame, assign_shard: Callable[[DataFrame], DataFrame], shards: DataFrame
) -> DataFrame:
    """Estimate the number of salt buckets (`lanes`) per `shard`, reading only the trip ids.

    A small input, such as a micro-batch, is counted exactly, so unused shards are not shuffled.
    A large input is sampled, and all `shards` get at least one bucket.
    """
    weights = assign_shard(points).select("shard", lit(1.0).alias("weight"))
    if estimate_size_bytes(points) > COUNTED_BYTES:
        sample_rate = min(_SAMPLES_PER_SALT_BUCKET / POINTS_PER_LANE, 1.0)
        sample = assign_shard(points.sample(sample_rate, seed=0))
        weights = sample.select("shard", lit(1 / sample_rate).alias("weight"))
        weights = weights.union(shards.select("shard", lit(1.0)))
    bucket_counts = weights.groupBy("shard").agg(
        ceil(F.sum("weight") / POINTS_PER_LANE).alias("lanes")
    )
    return checkpoint(bucket_counts)
