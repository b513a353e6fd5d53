"""Approximate nearest neighbours along shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Rows and queries are sorted together along several curves by range-partitioning their keys. Each
query is scored against the pages of rows within a window around it on every curve, and the hits
are merged. The window size is calibrated by measuring how far a sample of the queries must search
to find their true neighbours.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from punctual.llm.frames import with_exclusive_prefix_sum
from punctual.llm.hilbert import Curve
from punctual.llm.vectors import (
    IS_FINITE,
    Search,
    select_top_k_hits,
    to_padded_matrix,
    merge_hits,
)

_HITS_SCHEMA = "probe long, ids array<long>, scores array<double>"
_QUERY_BATCH_SIZE = 256
# Each task processes one page of rows and the queries from at most this many pages.
_PAGES_PER_BLOCK = 16


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    curves: int = 8,
    fit_rows: int = 4096,
    test_queries: int = 256,
    page_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top `k` rows by inner product for each query.

    Both inputs have `vec_id` and `embedding`. The output has `query_id`, `rank`, `vec_id` and
    `score`. Scores are exact in double precision, ties go to the smaller id, and a query never
    matches its own id. Every row is indexed, but the curves are fitted on at most `fit_rows` rows.
    Up to `test_queries` queries are answered by brute force to calibrate the window for the target
    `recall`. For unstructured vectors, that window is a fixed fraction of all rows.

    Rows are excluded if their id is null, or their vector is null, zero, or has a null or
    non-finite component. Duplicate ids are deduplicated by keeping the greatest vector. Shorter
    vectors are zero-padded, and other columns are ignored.
    """
    is_valid = f"{IS_FINITE} AND exists(embedding, x -> x != 0)"
    search = Search.of(vectors.filter(is_valid), queries.filter(is_valid), k)
    if not (search.n_rows and search.n_probes):
        return search.ranked(vectors.sparkSession.createDataFrame([], _HITS_SCHEMA))
    positions = _places(search, curves, fit_rows, seed)
    window = max(
        _measure_window(search, positions, recall, test_queries, seed), 2 * (k + 1)
    )

    def explode_window_buckets(size: int) -> str:
        first = f"greatest(place - {window}, 0)"
        last = f"(place + {window})"
        return f"explode(sequence({first} div {size}, {last} div {size}))"

    tile_keys = ["curve", "page", "block"]
    block_rows = page_rows * _PAGES_PER_BLOCK
    tiled_rows = (
        search.rows.join(positions.filter("NOT is_query"), "vec_id")
        .selectExpr(
            "curve",
            f"place div {page_rows}",
            explode_window_buckets(block_rows),
            "vec_id",
            "embedding",
        )
        .toDF(*tile_keys, "vec_id", "embedding")
    )
    tiled_probes = (
        search.probes.join(
            positions.filter("is_query").withColumnRenamed("vec_id", "probe"), "probe"
        )
        .selectExpr(
            "curve",
            explode_window_buckets(page_rows),
            f"place div {block_rows}",
            "probe",
            "embedding",
        )
        .toDF(*tile_keys, "probe", "embedding")
    )
    width = search.width

    def rerank(probes: pa.Table, page: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_find_exact_hits(probes, page, width, k + 1)])

    hits = (
        tiled_probes.groupBy(*tile_keys)
        .cogroup(tiled_rows.groupBy(*tile_keys))
        .applyInArrow(rerank, _HITS_SCHEMA)
    )
    return search.ranked(merge_hits(hits, k + 1))


def _places(search: Search, n_curves: int, fit_rows: int, seed: int) -> DataFrame:
    """Return each row's and probe's position (`place`) by `curve`, `vec_id` and `is_query`."""
    width = search.width
    squared_norm = "aggregate(embedding, 0D, (sum, x) -> sum + double(x) * x)"
    max_norm = search.rows.selectExpr(f"sqrt(max({squared_norm}))").first()[0]

    def project_to_sphere(
        embeddings: pa.Array, is_query: np.ndarray | bool
    ) -> np.ndarray:
        """Add a dimension to reduce inner product search to Euclidean (Bachrach et al., 2014)."""
        points = to_padded_matrix(embeddings, width + 1)
        points /= np.where(is_query, np.linalg.norm(points, axis=1), max_norm)[:, None]
        points[:, -1] = np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))
        return points

    sample = project_to_sphere(
        _sample_vectors(search.rows, fit_rows, seed)["embedding"], False
    )
    rng = np.random.default_rng(seed)
    curves = [Curve.fit(sample, rng) for _ in range(n_curves)]

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = project_to_sphere(
                batch["embedding"], np.asarray(batch["is_query"])
            )
            for curve_id, curve in enumerate(curves):
                yield pa.record_batch(
                    {
                        "curve": np.full(len(batch), curve_id),
                        "key": pa.array(map(bytes, curve.keys(points)), pa.binary()),
                        "vec_id": batch["vec_id"],
                        "is_query": batch["is_query"],
                    }
                )

    all_vectors = search.rows.selectExpr(
        "vec_id", "embedding", "false AS is_query"
    ).union(search.probes.selectExpr("probe", "embedding", "true"))
    curve_keys = all_vectors.mapInArrow(
        add_keys, "curve long, key binary, vec_id long, is_query boolean"
    )
    return with_exclusive_prefix_sum(curve_keys, curve_keys.columns, lit(1)).selectExpr(
        "curve",
        "vec_id",
        "is_query",
        f"total_before % {search.n_rows + search.n_probes} AS place",
    )


def _measure_window(
    search: Search, places: DataFrame, recall: float, n_tests: int, seed: int
) -> int:
    """Return the window radius at which sampled queries reach `recall` over all curves combined."""
    query_sample = _sample_vectors(search.queries, n_tests, seed)
    width = search.width
    k = search.k

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_exact_hits(query_sample, batch, width, k + 1) for batch in batches
        )

    query_ids = places.sparkSession.createDataFrame(query_sample).selectExpr(
        "vec_id AS query_id", "probe"
    )
    ground_truth = merge_hits(
        search.rows.mapInArrow(search_brute_force, _HITS_SCHEMA), k + 1
    )
    pairs = ground_truth.selectExpr("probe", "explode(ids) AS vec_id").join(
        broadcast(query_ids), "probe"
    )
    query_positions = places.filter("is_query").selectExpr(
        "vec_id AS probe", "curve", "place AS origin"
    )
    true_neighbours = query_positions.join(
        broadcast(pairs.filter("vec_id != query_id")), "probe"
    )
    distances = (
        places.filter("NOT is_query")
        .join(broadcast(true_neighbours), ["vec_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(expr("min(abs(place - origin)) AS distance"))
    )
    percentile_expr = (
        f"percentile_disc({float(recall)}D) WITHIN GROUP (ORDER BY distance)"
    )
    return int(distances.selectExpr(percentile_expr).first()[0] or 0)


def _sample_vectors(vectors: DataFrame, size: int, seed: int) -> pa.Table:
    return vectors.orderBy(xxhash64(lit(seed), "vec_id")).limit(size).toArrow()


def _find_exact_hits(
    probes: pa.Table, rows: pa.Table | pa.RecordBatch, width: int, k: int
) -> pa.RecordBatch:
    probe_matrix = to_padded_matrix(probes["embedding"], width)
    row_matrix = to_padded_matrix(rows["embedding"], width)
    candidate_pairs = [np.zeros((2, 0), np.int64)]
    for start in range(
        0, len(probe_matrix) if len(row_matrix) else 0, _QUERY_BATCH_SIZE
    ):
        probe_batch = probe_matrix[start : start + _QUERY_BATCH_SIZE]
        approx_scores = probe_batch @ row_matrix.T
        kth_score = np.partition(approx_scores, -min(k, len(row_matrix)), axis=1)[
            :, -min(k, len(row_matrix))
        ]
        tolerance = (
            4
            * width
            * np.finfo(float).eps
            * (np.abs(probe_batch) @ np.abs(row_matrix).max(axis=0))
        )
        candidate_pairs.append(
            np.add(
                np.nonzero(approx_scores >= (kth_score - tolerance)[:, None]),
                [[start], [0]],
            )
        )
    probe_idx, row_idx = np.concatenate(candidate_pairs, axis=1)
    # Matmul rounding depends on blocking, so rescore in a fixed summation order for determinism.
    scores = np.zeros(len(row_idx))
    for dim in range(width):
        scores += probe_matrix[probe_idx, dim] * row_matrix[row_idx, dim]
    return select_top_k_hits(
        probes["probe"].to_numpy()[probe_idx],
        rows["vec_id"].to_numpy()[row_idx],
        scores,
        k,
    )
