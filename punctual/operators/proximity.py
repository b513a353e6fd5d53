"""Spherical distance joins, implemented as equi-joins on a 3D grid in Earth-centred metres."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when, xxhash64

from punctual.functions.geo import cartesian_m, great_circle_m, is_valid_coordinate
from punctual.operators.graph import connected_components
from punctual.operators.planning import expand_struct_once, exprs, join_skewed
from punctual.scratch import checkpoint

PINGS_PER_TASK = 500_000

_AXES = ("x", "y", "z")
_CUBE_COLUMNS = [f"cube_{axis}" for axis in _AXES]
_MARGIN_M = 0.001
_CELL_BITS = 21


def _assign_cube(points: DataFrame, radius_m: float) -> DataFrame:
    side_m = 2 * radius_m
    return points.selectExpr(
        "*", *(f"floor({axis} / {side_m}) AS cube_{axis}" for axis in _AXES)
    )


def _explode_to_nearby_cubes(
    boxes: DataFrame, radius_m: float, low: str = "", high: str = ""
) -> DataFrame:
    """Explode each bounding box, buffered by `radius_m`, into one row per grid cube it overlaps.

    `low` and `high` are the column prefixes of the min and max corners. Omit them for points.
    """
    side_m = 2 * radius_m
    buffer_m = radius_m + _MARGIN_M
    for axis in _AXES:
        lower = f"({low}{axis} - {buffer_m}) / {side_m}"
        upper = f"({high}{axis} + {buffer_m}) / {side_m}"
        cube_indices = f"sequence(floor({lower}), floor({upper}))"
        boxes = boxes.selectExpr("*", f"explode({cube_indices}) AS cube_{axis}")
    return boxes


def find_nearest_stops(
    pings: DataFrame, stops: DataFrame, radius_m: float
) -> DataFrame:
    """Return each ping's nearest `stop_id` and `distance_m`, or nulls if none is within `radius_m`.

    Stops are first deduplicated by position, so many stops sharing a placeholder position count as
    one candidate. The smallest id is kept, and also breaks distance ties. Pings are hash-joined to
    stops by grid cube, and are sorted only within partitions of about `PINGS_PER_TASK` pings.
    """
    stop_locations = (
        stops.filter(is_valid_coordinate("stop_lon", "stop_lat"))
        .groupBy("stop_lon", "stop_lat")
        .agg(F.min("stop_id").alias("stop_id"))
        .withColumns(cartesian_m("stop_lon", "stop_lat"))
    )
    position_cols = ["vehicle_lon", "vehicle_lat"]
    points = pings.select("ping_id", *position_cols).withColumns(
        cartesian_m(*position_cols)
    )
    # Hash collisions are harmless: they only add candidates that fail the distance check.
    cube_key = xxhash64(*_CUBE_COLUMNS).alias("cube")
    stops_by_cube = _explode_to_nearby_cubes(stop_locations, radius_m).select(
        cube_key, "stop_id", "stop_lon", "stop_lat"
    )
    candidates = (
        _assign_cube(points, radius_m)
        .select(cube_key, "ping_id", *position_cols)
        .join(stops_by_cube.hint("shuffle_hash"), "cube", "left")
    )
    parallelism = pings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(pings.count() // PINGS_PER_TASK + 1, parallelism)
    distance = when(
        col("stop_id").isNotNull() & is_valid_coordinate(*position_cols),
        great_circle_m(*position_cols, "stop_lon", "stop_lat"),
    )
    return (
        candidates.select("*", expand_struct_once(struct(distance.alias("distance_m"))))
        .selectExpr(
            "ping_id",
            "stop_id",
            f"if(distance_m <= {radius_m}, distance_m, NULL) near_m",
        )
        .repartition(num_partitions, "ping_id")
        .groupBy("ping_id")
        .agg(expr("min(if(near_m IS NULL, NULL, struct(near_m, stop_id))) AS best"))
        .selectExpr("ping_id", "best.stop_id", "best.near_m AS distance_m")
    )


def cluster_stops(stops: DataFrame, radius_m: float) -> DataFrame:
    """Cluster stops by single linkage within `radius_m`, using the smallest id as `cluster_id`.

    Stops are first bucketed into grid cells small enough that all stops in a cell are linked.
    Connected components then runs on cells, so a dense cell adds one node to the graph instead of
    an edge for every pair of stops.
    """
    side_m = (radius_m - _MARGIN_M) / math.sqrt(3)
    if side_m < 7:
        raise ValueError("the radius is too small for its cells to be numbered")
    cell_id_sql = " + ".join(
        f"floor({axis} / {side_m}D) * {2 ** (_CELL_BITS * i)}L"
        for i, axis in enumerate(_AXES)
    )
    stop_cells = stops.withColumns(cartesian_m("stop_lon", "stop_lat")).withColumn(
        "node", when(is_valid_coordinate("stop_lon", "stop_lat"), expr(cell_id_sql))
    )
    points = stop_cells.filter("node IS NOT NULL").select(
        "node", "stop_lon", "stop_lat", *_AXES
    )
    roots = connected_components(
        _find_linked_cells(points.distinct(), radius_m).toDF("root", "node")
    )

    members = stop_cells.join(roots, "node", "left").selectExpr(
        "stop_id",
        "coalesce(string(root), string(node), 'stop ' || stop_id) AS component",
    )
    clusters = members.groupBy("component").agg(
        *exprs("min(stop_id) AS cluster_id", "count(*) AS cluster_size")
    )
    return join_skewed(members, clusters, ["component"]).drop("component")


def _find_linked_cells(points: DataFrame, radius_m: float) -> DataFrame:
    """Return cell pairs (`low` < `high`) that have points within `radius_m` of each other.

    Each point is compared with one sample point from every nearby cell, which resolves nearly all
    pairs. The rest fall back to a pairwise comparison of the points within `radius_m` of the other
    cell's bounding box. The result may contain duplicates.
    """
    cells = points.groupBy(col("node").alias("other")).agg(
        expr("min(struct(stop_lon, stop_lat)) AS sample"),
        *exprs(
            *(
                f"{agg}({axis}) AS {agg}_{axis}"
                for agg in ("min", "max")
                for axis in _AXES
            )
        ),
    )
    bbox_distance_sq = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in _AXES
    )
    sample_distance = great_circle_m(
        "stop_lon", "stop_lat", "sample.stop_lon", "sample.stop_lat"
    )
    candidates = checkpoint(
        _assign_cube(points, radius_m)
        .join(_explode_to_nearby_cubes(cells, radius_m, "min_", "max_"), _CUBE_COLUMNS)
        .filter(f"node != other AND sqrt({bbox_distance_sq}) <= {radius_m + _MARGIN_M}")
        .select(
            *exprs("least(node, other) AS low", "greatest(node, other) AS high"),
            *exprs("node", "stop_lon", "stop_lat"),
            (sample_distance <= radius_m).alias("is_linked"),
        )
    )
    pair_key = ["low", "high"]
    sample_links = candidates.filter("is_linked").select(*pair_key)
    high_points = candidates.filter("node = high").selectExpr(
        *pair_key, "stop_lon AS lon", "stop_lat AS lat"
    )
    pairwise_links = (
        candidates.filter("node = low")
        .join(sample_links, pair_key, "left_anti")
        .join(high_points, pair_key)
        .filter(great_circle_m("stop_lon", "stop_lat", "lon", "lat") <= radius_m)
        .select(*pair_key)
    )
    return sample_links.union(pairwise_links)
