"""Exact top-k by integer inner product, with a ball tree per shard.

Query blocks search the shards in rounds, and the total number of shards searched grows eightfold
each round. Each query's kth best score so far is passed to the next round as a lower bound, so
pruning can start at the root of each tree.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from punctual.llm.ball_tree import NO_SCORE, BallNode, TreeSearch
from punctual.llm.vectors import (
    IS_FINITE,
    Search,
    select_top_k_hits,
    to_padded_matrix,
    merge_hits,
)
from punctual.scratch import stage

_HITS_SCHEMA = "probe long, ids array<long>, scores array<long>"
_ROUND_GROWTH_FACTOR = 8


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 256,
    shard_rows: int = 8192,
    block_queries: int = 4096,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. Each component x is quantized to floor(`scale` * x),
    and the score is the inner product of the quantized vectors. Ties go to the smaller id, and a
    query never matches its own id. Shards and blocks are hash-partitioned to roughly the given
    sizes, which do not affect the result.

    Rows are excluded if their id is null, or their vector is null, has a null or non-finite
    component, or has a norm so large that scores could overflow 64 bits. Duplicate ids keep only
    their greatest vector. Shorter vectors are zero-padded, and other columns are ignored.
    """
    search = Search.of(
        _quantize_vectors(vectors, scale), _quantize_vectors(queries, scale), k
    )
    n_shards = ceil(search.n_rows / shard_rows)
    n_blocks = ceil(search.n_probes / block_queries)
    n_dims = search.width

    def search_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        lower_bounds = probes["floor"].fill_null(NO_SCORE).to_numpy()
        searcher = TreeSearch(
            to_padded_matrix(probes["embedding"], n_dims, np.int64), lower_bounds, k + 1
        )
        if len(shard):
            tree = BallNode(
                to_padded_matrix(shard["embedding"], n_dims, np.int64),
                shard["vec_id"].to_numpy(),
            )
            searcher.visit(tree, np.arange(len(probes)))
        hit_idx = np.nonzero(
            (searcher.scores > NO_SCORE) & (searcher.scores >= lower_bounds[:, None])
        )
        probe_ids = probes["probe"].to_numpy()[hit_idx[0]]
        return pa.Table.from_batches(
            [
                select_top_k_hits(
                    probe_ids, searcher.ids[hit_idx], searcher.scores[hit_idx], k + 1
                )
            ]
        )

    hits = vectors.sparkSession.createDataFrame([], _HITS_SCHEMA).limit(0)
    next_shard = 0
    while n_blocks and next_shard < n_shards:
        shard_range = (
            next_shard,
            min(max(next_shard * _ROUND_GROWTH_FACTOR, 1), n_shards) - 1,
        )
        candidates = (
            search.rows.withColumn("shard", pmod(xxhash64("vec_id"), lit(n_shards)))
            .filter(col("shard").between(*shard_range))
            .selectExpr("*", f"explode(sequence(0L, {n_blocks - 1})) AS block")
        )
        probes = search.probes.join(hits, "probe", "left").selectExpr(
            "probe",
            "embedding",
            f"get(scores, {k}) AS floor",
            f"explode(sequence({shard_range[0]}L, {shard_range[1]})) AS shard",
            f"pmod(xxhash64(probe), {n_blocks}) AS block",
        )
        cogrouped = probes.groupBy("shard", "block").cogroup(
            candidates.groupBy("shard", "block")
        )
        hits = stage(
            merge_hits(
                hits.union(cogrouped.applyInArrow(search_shard, _HITS_SCHEMA)), k + 1
            ),
            "hits",
        )
        next_shard = shard_range[1] + 1
    return search.ranked(hits)


def _quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    scaled_expr = f"{float(scale)}D * double(x)"
    fits_int64 = f"aggregate(embedding, 0D, (sum, x) -> sum + pow(abs({scaled_expr}) + 1, 2)) < 9.2e18"
    return (
        vectors.select("vec_id", "embedding")
        .filter(f"{IS_FINITE} AND {fits_int64}")
        .selectExpr(
            "vec_id", f"transform(embedding, x -> floor({scaled_expr})) AS embedding"
        )
    )
