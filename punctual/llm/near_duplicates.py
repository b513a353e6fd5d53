"""Near-duplicate clustering with ProbMinHash, LSH banding and exact verification.

Exact duplicates are first collapsed into one node. Nodes that share a band form a candidate group,
whose members a task compares, emitting only the edges needed to connect matches. Candidate pairs
are never materialized as rows. Groups too large for one task are split into tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    when,
    xxhash64,
)

from punctual.llm.arrays import list_offsets, is_run_start, split_text_batches
from punctual.llm.frames import (
    stash_columns,
    hash_text,
    join_lookup_table,
    restore_columns,
    sanitize_text,
)
from punctual.llm.shingles import SIMILARITY_TOLERANCE, Shingles, merge_clusters
from punctual.operators.graph import connected_components
from punctual.operators.planning import exprs, join_skewed, repartition_small_input
from punctual.scratch import stage

# Fixed task cost per group member on top of its shingles, measured in shingles.
_MEMBER_OVERHEAD = 200
# Fraction of a tile used for sampled members that are replicated to every tile of the group.
_SAMPLE_FRACTION = 0.05
_SIGNATURE_BATCH_BYTES = 2**20


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 24,
    band_rows: int = 5,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Add `class_id`, the minimum `doc_id` in each row's cluster, and `class_size`, its row count.

    A cluster is a connected component of texts whose count-weighted word shingles have a
    probability Jaccard index of at least `threshold`. Every edge is verified exactly. With the
    defaults, banding misses 1 in 14,000 pairs at the threshold, and far fewer above it.
    `tile_shingles` bounds task memory and never causes a candidate pair to be skipped.

    A text shorter than one shingle matches only texts with the same words. Null text is treated as
    empty. Rows with null or duplicate ids are clustered by their text, and `class_id` is null if
    every id in the cluster is null.
    """
    clustered = _assign_clusters(
        docs, threshold, shingle_words, bands, band_rows, tile_shingles
    )
    return restore_columns(clustered, docs, "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 24,
    band_rows: int = 5,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Keep exactly one unchanged row with the minimum id per `cluster_near_duplicates` cluster."""
    clustered = _assign_clusters(
        docs, threshold, shingle_words, bands, band_rows, tile_shingles
    )
    representatives = clustered.filter(
        "class_size > 1 AND doc_id <=> class_id"
    ).dropDuplicates(["root"])
    return restore_columns(
        clustered.filter("class_size = 1").unionByName(representatives), docs
    )


def _assign_clusters(
    docs: DataFrame,
    threshold: float,
    width: int,
    bands: int,
    band_rows: int,
    tile_shingles: int,
) -> DataFrame:
    rows = stash_columns(
        docs, doc_id="doc_id", text=sanitize_text(), text_id=hash_text(sanitize_text())
    )
    texts = repartition_small_input(rows.select("doc_id", "text", "text_id"))
    nodes = _build_signature_nodes(texts, width, bands, band_rows)
    members = _with_shingles(_build_candidate_groups(nodes), nodes, texts, width)
    roots = _verify_candidates(members, threshold, tile_shingles)

    node_roots = nodes.join(roots, "node", "left").withColumn(
        "root", nvl("root", "node")
    )
    clusters = node_roots.groupBy("root").agg(
        *exprs("min(first_id) class_id", "sum(copies) class_size")
    )
    duplicates = join_skewed(node_roots, clusters.filter("class_size > 1"), ["root"])
    duplicates = stage(
        duplicates.select("text_id", "root", "class_id", "class_size"), "classes"
    )
    return join_lookup_table(
        rows.drop("text"), duplicates, "text_id", "left"
    ).withColumns(
        {"class_id": nvl("class_id", "doc_id"), "class_size": nvl("class_size", lit(1))}
    )


def _build_signature_nodes(
    texts: DataFrame, width: int, bands: int, band_rows: int
) -> DataFrame:
    """Return one row per distinct text with its `node` id, `bands`, `copies` and `first_id`."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SIGNATURE_BATCH_BYTES):
            hashes = Shingles.of(batch["text"], width).band_hashes(bands, band_rows)
            band_hashes = _to_list_array(hashes.ravel(), np.full(len(batch), bands))
            yield batch.drop_columns(["text"]).append_column("bands", band_hashes)

    schema = (
        texts.drop("text").withColumn("bands", lit(None).cast("array<long>")).schema
    )
    signatures = texts.mapInArrow(compute_signatures, schema)
    deduplicated = signatures.groupBy("text_id").agg(
        *exprs("first(bands) AS bands", "count(*) AS copies", "min(doc_id) AS first_id")
    )
    # Assign ids in text hash order so that choices between nodes do not depend on partitioning.
    nodes = deduplicated.orderBy("text_id").withColumn(
        "node", monotonically_increasing_id()
    )
    return stage(nodes, "nodes")


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return (`node`, `hub`) pairs such that any two nodes sharing a band also share a hub.

    A bucket's pivot is its minimum node. Its hub, the group key, is the minimum pivot of all
    buckets containing that pivot. This merges the many buckets of one set of near duplicates into
    a single candidate group without transitively merging chains of buckets.
    """
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    pivots = node_buckets.groupBy("bucket").agg(
        *exprs("min(node) AS pivot", "max(node) AS last")
    )
    node_pivots = join_skewed(
        node_buckets, pivots.filter("pivot < last"), ["bucket"]
    ).select("node", "pivot")
    node_pivots = stage(node_pivots.distinct(), "pivots")
    hubs = (
        node_pivots.groupBy("node")
        .agg(F.min("pivot").alias("hub"))
        .withColumnRenamed("node", "pivot")
    )
    return join_skewed(node_pivots, hubs, ["pivot"]).select("node", "hub").distinct()


def _with_shingles(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Add each member's shingle `hashes`, their `counts`, and its estimated task cost, `load`."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles = Shingles.of(batch["text"], width)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "hub": batch["hub"],
                    "load": shingles.sizes + _MEMBER_OVERHEAD,
                    "hashes": _to_list_array(
                        shingles.hashes.view(np.int64), shingles.sizes
                    ),
                    "counts": _to_list_array(
                        shingles.counts.astype(np.int32), shingles.sizes
                    ),
                }
            )

    member_lookup = stage(
        members.join(nodes.select("node", "text_id"), "node"), "members"
    )
    member_texts = join_lookup_table(texts, member_lookup, "text_id").select(
        "node", "hub", "text"
    )
    deduplicated = member_texts.dropDuplicates(["node", "hub"])
    schema = "node long, hub long, load long, hashes array<long>, counts array<int>"
    return stage(deduplicated.mapInArrow(compute_shingles, schema), "shingles")


def _verify_candidates(
    members: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Return the `root` of every node with a verified edge, except each cluster's minimum node.

    The first pass hash-partitions each group by `lane` and replicates a small sample of members to
    every partition. This fully resolves groups that fit in one partition and connects the bulk of
    the near duplicates in larger ones. A second pass checks the remaining candidates.
    """
    group_loads = members.groupBy("hub").agg(
        (F.sum("load") / tile_shingles).alias("tiles")
    )
    oversized_groups = stage(group_loads.filter("tiles > 1"), "crowds")
    is_sampled = (
        f"pmod(xxhash64(node, hub), 1000000000) / 1e9 * tiles < {_SAMPLE_FRACTION}"
    )
    partitions_expr = (
        f"CASE WHEN tiles IS NULL THEN array(0L) WHEN node = hub OR {is_sampled}"
        " THEN sequence(0L, ceil(tiles) - 1) ELSE array(pmod(xxhash64(node), ceil(tiles))) END"
    )
    tiles = join_lookup_table(members, oversized_groups, "hub", "left").selectExpr(
        "hub",
        f"explode({partitions_expr}) AS lane",
        "0L AS other_lane",
        "node AS root",
        "hashes",
        "counts",
    )
    roots = connected_components(_link(tiles, threshold))
    if oversized_groups.isEmpty():
        return roots
    oversized_members = join_lookup_table(
        join_lookup_table(members, oversized_groups, "hub"), roots, "node", "left"
    )
    candidates = _prune_candidates(
        oversized_members.withColumn("root", nvl("root", "node")), threshold
    )
    tiles = _build_unresolved_tiles(candidates, tile_shingles)
    return connected_components(roots.unionByName(_link(tiles, threshold)))


def _prune_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Keep members that could still merge clusters. Those in the same `team` need no comparison.

    If shingles that also occur in other clusters make up fractions a and b of two texts, their
    similarity is at most 1 / (1/a + 1/b - 1). One counting pass can therefore prune a large group
    whose members share only boilerplate.
    """
    occurrences = (
        members.withColumn(
            "total", expr("aggregate(counts, 0L, (sum, count) -> sum + count)")
        )
        .selectExpr(
            "hub", "node", "root", "total", "inline(arrays_zip(hashes, counts))"
        )
        .withColumn("shingle", xxhash64("hub", "hashes"))
    )
    shingle_flags = occurrences.groupBy("shingle").agg(
        expr("min(root) < max(root) AS is_common")
    )
    shared_fractions = (
        join_lookup_table(
            occurrences,
            stage(shingle_flags.filter("is_common").select("shingle"), "common"),
            "shingle",
        )
        .groupBy("hub", "node", "total")
        .agg(expr("sum(counts) / total AS share"))
        .groupBy("node")
        .agg(F.max("share").alias("share"))
    )
    min_similarity = threshold - SIMILARITY_TOLERANCE
    shared_fractions = stage(
        shared_fractions.filter(col("share") >= min_similarity), "shares"
    )
    # Two texts cannot match if both have a `share` below this bound, so they all go in team -1.
    # Node ids are never negative, so the sentinel cannot collide with a root.
    team = when(col("share") < 2 * min_similarity / (1 + min_similarity), -1).otherwise(
        col("root")
    )
    return join_lookup_table(members, shared_fractions, "node").withColumn("team", team)


def _build_unresolved_tiles(candidates: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles covering every pair in a group, except pairs within its largest `team`."""
    tiling_plans = stage(
        candidates.groupBy("hub", "team")
        .agg((F.sum("load") / tile_shingles).alias("tiles"))
        .groupBy("hub")
        .agg(
            expr("max(struct(tiles, team)).team AS core"),
            expr("ceil(sum(tiles) - max(tiles)) AS fringe_lanes"),
            expr("ceil(max(tiles)) AS core_lanes"),
        )
        .filter("fringe_lanes > 0"),
        "tiling",
    )
    partition_expr = (
        "if(team = core, fringe_lanes + pmod(xxhash64(node), core_lanes),"
        " pmod(xxhash64(node), fringe_lanes))"
    )
    other_partitions_expr = (
        "sequence(0L, fringe_lanes + if(team = core, 0, core_lanes) - 1)"
    )
    return (
        join_lookup_table(candidates, tiling_plans, "hub")
        .selectExpr(
            "*",
            f"{partition_expr} AS own",
            f"explode({other_partitions_expr}) AS other",
        )
        .selectExpr(
            "*", "least(own, other) AS lane", "greatest(own, other) AS other_lane"
        )
        .select("hub", "lane", "other_lane", "root", "hashes", "counts")
    )


def _link(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return edges between matching `root`s in each tile: n - 1 edges when n clusters merge."""
    keys = ["hub", "lane", "other_lane"]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for complete_tiles in _iter_complete_groups(batches, keys):
            nodes, roots = [], []
            for tile in complete_tiles:
                shingles = Shingles(
                    pc.list_flatten(tile["hashes"]).to_numpy(),
                    pc.list_flatten(tile["counts"]).to_numpy(),
                    pc.list_value_length(tile["hashes"]).to_numpy(),
                )
                for merged_roots in merge_clusters(
                    shingles, tile["root"].to_numpy(), threshold
                ):
                    nodes += merged_roots[1:]
                    roots += merged_roots[:1] * (len(merged_roots) - 1)
            yield pa.record_batch(
                {"node": pa.array(nodes, "int64"), "root": pa.array(roots, "int64")}
            )

    sorted_tiles = tiles.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_tiles.mapInArrow(find_edges, "node long, root long")


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[list[pa.Table]]:
    """Yield the groups completed by each sorted batch. Most are too small for a UDF call each."""
    pending_batches = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending_batches, batch])
        starts = np.flatnonzero(
            is_run_start(*(rows[key].to_numpy() for key in keys))
        ).tolist()
        yield [rows[start:end] for start, end in zip(starts, starts[1:])]
        pending_batches = rows[starts[-1] :].to_batches()
    if pending_batches:
        yield [pa.Table.from_batches(pending_batches)]


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(list_offsets(sizes).astype(np.int32), values)
