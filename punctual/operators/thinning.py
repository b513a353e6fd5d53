"""Simplify route polylines for map display."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, sort_array, struct

from punctual.functions.simplify import vertices_to_keep
from punctual.operators.ordering import with_row_number
from punctual.operators.planning import (
    exprs,
    join_skewed,
    repartition_to_all_cores,
    union_all,
)
from punctual.operators.schedule import valid_shape_vertices
from punctual.scratch import stage

_VERTEX_COLUMNS = ("shape_pt_sequence", "shape_pt_lat", "shape_pt_lon")
_INITIAL_CHUNK_VERTICES = 4096
_CHUNK_GROWTH_FACTOR = 8
# Chunk boundaries may account for at most one in this many of a shape's retained vertices.
_RETAINED_VERTICES_PER_SPLIT = 20


def simplify_shape_vertices(
    shapes: DataFrame, tolerance: float, chunk_size: int = _INITIAL_CHUNK_VERTICES
) -> DataFrame:
    """Return the fewest vertices that leave all dropped ones within `tolerance` degrees of the line.

    Very long shapes are split into chunks for parallel processing, and chunk endpoints are always
    retained. If these boundaries exceed 5% of a shape's retained vertices, it is simplified again
    from the original vertices in larger chunks, until it meets that limit or fits in one chunk.
    """
    vertices = valid_shape_vertices(shapes).select("shape_id", *_VERTEX_COLUMNS)
    pending = with_row_number(vertices, ["shape_id"], ["shape_pt_sequence"])
    results = []
    while True:
        retained = stage(_simplify_chunks(pending, tolerance, chunk_size), "thinned")
        counts = retained.groupBy("shape_id").agg(
            *exprs("count(*) AS kept", "max(piece) AS cuts")
        )
        shapes_to_retry = counts.filter(f"kept < {_RETAINED_VERTICES_PER_SPLIT} * cuts")
        if shapes_to_retry.isEmpty():
            return union_all([*results, retained]).select("shape_id", *_VERTEX_COLUMNS)
        results.append(
            join_skewed(retained, shapes_to_retry, ["shape_id"], "left_anti")
        )
        pending = join_skewed(pending, shapes_to_retry, ["shape_id"], "left_semi")
        chunk_size *= _CHUNK_GROWTH_FACTOR


def _simplify_chunks(vertices: DataFrame, tolerance: float, size: int) -> DataFrame:
    @arrow_udf("array<int>")
    def find_retained_indices(lons: pa.Array, lats: pa.Array) -> pa.Array:
        return vertices_to_keep(lons, lats, tolerance)

    chunk_sql = f"explode(sequence(greatest(row_no - 2, 0) div {size}, (row_no - 1) div {size}))"
    chunks = (
        repartition_to_all_cores(
            vertices.selectExpr("*", f"{chunk_sql} AS piece"), "shape_id", "piece"
        )
        .groupBy("shape_id", "piece")
        .agg(sort_array(collect_list(struct(*_VERTEX_COLUMNS))).alias("vertices"))
        .withColumn(
            "kept",
            find_retained_indices("vertices.shape_pt_lon", "vertices.shape_pt_lat"),
        )
    )
    # Deduplicate boundary vertices: each chunk starts with the last vertex of the previous one.
    unique_indices_sql = "filter(kept, i -> i > 0 OR piece = 0)"
    return chunks.selectExpr(
        "shape_id",
        "piece",
        f"inline(transform({unique_indices_sql}, i -> vertices[i]))",
    )
