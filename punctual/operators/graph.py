"""Iterative graph algorithms. Each iteration is staged, so executor loss recomputes at most one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from punctual.operators.planning import (
    broadcast_limit,
    join_skewed,
    measure_bytes,
    prepare_skew_join_lookup,
    union_all,
)
from punctual.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `root`) edges, label each `node` with its component's minimum as `root`.

    The minimum node itself is omitted. Star contraction (Kiveris et al., 2014) takes O(log n)
    iterations for a path of length n, and aggregates a node's neighbours only to their minimum.
    """
    edges = edges.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    while True:
        edges = stage(edges.distinct(), "links")
        endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (end, is_leaf)")
        roles = endpoints.groupBy("end").agg(
            expr("max(is_leaf) = 1 AND count(*) > 1 AS is_inner")
        )
        if not roles.filter("is_inner").count():
            return edges

        # Link each node's larger neighbours (large-star), then smaller (small-star), to the minimum.
        min_neighbours = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("least")
        )
        edges = join_skewed(edges, min_neighbours, ["root"], "left").selectExpr(
            "node", "nvl(least, root) AS root"
        )
        min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
        edges = join_skewed(edges, min_neighbours, ["node"]).selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )


def find_root_stops(stops: DataFrame) -> DataFrame:
    """Resolve `parent_station` chains to an `outcome` and, if 'ok', `root_stop_id` and `depth`.

    Uses pointer jumping, so a chain of n stops takes log(n) iterations. Once an iteration resolves
    nothing, every unresolved stop leads into a cycle.
    """
    chains = stops.selectExpr(
        "stop_id",
        "coalesce(parent_station, stop_id) AS ancestor",
        "if(parent_station IS NULL, 0L, 1L) AS steps",
        "if(parent_station IS NULL, 'ok', NULL) AS outcome",
    )
    unresolved_count = chains.filter("outcome IS NULL").count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        ancestors = chains.selectExpr(
            "stop_id AS ancestor", "struct(ancestor, steps, outcome) AS up"
        )
        updated = (
            chains.filter("outcome IS NULL")
            .join(ancestors, "ancestor", "left")
            .selectExpr(
                "stop_id",
                "up.ancestor",
                "steps + up.steps AS steps",
                "if(up IS NULL, 'orphan', up.outcome) AS outcome",
            )
        )
        chains = stage(
            chains.filter("outcome IS NOT NULL").unionByName(updated), "chains"
        )
        unresolved_count, previous_count = (
            chains.filter("outcome IS NULL").count(),
            unresolved_count,
        )
    return chains.selectExpr(
        "stop_id",
        "nvl(outcome, 'cycle') AS outcome",
        "if(outcome = 'ok', ancestor, NULL) AS root_stop_id",
        "int(if(outcome = 'ok', steps, NULL)) AS depth",
    )


def compute_min_rides(calls: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the minimum `rides` from any `place_id` in `origins` to every reachable place.

    `calls` has `trip_id`, `stop_sequence` and `place_id`. Each breadth-first search iteration
    boards every trip at its first call in the frontier, and stages only unvisited places.
    """
    calls, is_broadcast = _broadcast_if_small(calls)
    frontiers = [
        stage(origins.select("place_id", lit(0).alias("rides")).distinct(), "reached")
    ]
    while not frontiers[-1].isEmpty():
        first_call = F.min("stop_sequence").alias("boarded")
        boardings = (
            frontiers[-1].join(calls, "place_id").groupBy("trip_id").agg(first_call)
        )
        next_frontier = (
            calls.join(
                (
                    boardings
                    if is_broadcast
                    else prepare_skew_join_lookup(boardings, "trip_id")
                ),
                "trip_id",
            )
            .filter("boarded < stop_sequence")
            .select("place_id", lit(len(frontiers)).alias("rides"))
            .distinct()
            .join(union_all(frontiers), "place_id", "left_anti")
        )
        frontiers.append(stage(next_frontier, "reached"))
    return union_all(frontiers)


def _broadcast_if_small(df: DataFrame) -> tuple[DataFrame, bool]:
    (size_bytes,) = measure_bytes((df, df.columns))
    can_broadcast = size_bytes <= broadcast_limit(df.sparkSession)
    return broadcast(df) if can_broadcast else df, can_broadcast
