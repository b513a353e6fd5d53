from itertools import product

import numpy as np
import pytest

from punctual.llm import nearest
from punctual.llm.ball_tree import NO_SCORE, BallNode, TreeSearch
from punctual.llm.hilbert import hilbert_keys
from punctual.llm.nearest import nearest_neighbours
from punctual.llm.queries import approximate_neighbours, top_k_search
from punctual.llm.top_k import exact_top_k
from tests.llm.support import brute_force_top_k, count_tuples, vectors
from tests.support import read_rows

INVALID_VECTORS = [
    (-10, None),
    (-20, [1.0, None]),
    (-30, [np.nan, 1.0]),
    (-40, [-np.inf]),
    (None, [9.0]),
]


def to_stored_precision(points: np.ndarray) -> dict[int, np.ndarray]:
    return dict(enumerate(points.astype(np.float32).astype(float)))


def read_embeddings(folder) -> dict[int, np.ndarray]:
    return {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_rows(folder, "embeddings")
    }


def quantize_vectors(embeddings: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return {
        vec_id: np.floor(256 * vector).astype(np.int64)
        for vec_id, vector in embeddings.items()
    }


def assert_min_recall(
    result_df, embeddings: dict[int, np.ndarray], query_ids: range, k: int
) -> None:
    hits = sorted(count_tuples(result_df, "*").elements())
    expected = brute_force_top_k(embeddings, query_ids, k)
    assert [hit[:2] for hit in hits] == [hit[:2] for hit in expected]
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    assert all(
        vec_id != query_id
        and score == np.cumsum(embeddings[query_id] * embeddings[vec_id])[-1]
        for query_id, _, vec_id, score in hits
    )
    assert len(
        {hit[::2] for hit in hits} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_consecutive_hilbert_keys_map_to_adjacent_cells(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint16)
    sorted_cells = cells[np.lexsort(hilbert_keys(cells, bits).T[::-1])].astype(int)
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_use_narrow_search_window(spark, monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(100, 32))[rng.integers(100, size=6000)]
    points += rng.normal(scale=0.2, size=points.shape)
    points[::3] = points[0]
    embeddings = to_stored_precision(
        points / np.linalg.norm(points, axis=1, keepdims=True)
    )
    df = vectors(
        spark,
        [*embeddings.items(), *INVALID_VECTORS, (-50, [0.0] * 32), (1, embeddings[1])],
    )
    windows = []
    measure_window = nearest._measure_window
    monkeypatch.setattr(
        nearest,
        "_measure_window",
        lambda *args: windows.append(measure_window(*args)) or windows[0],
    )
    result_df = nearest_neighbours(df, df.filter("vec_id % 10 = 0"), 10, page_rows=64)
    assert_min_recall(result_df, embeddings, range(0, 6000, 10), 10)
    assert windows[0] < 40


def test_unnormalized_vectors_are_ranked_by_inner_product(spark):
    rng = np.random.default_rng(1)
    embeddings = to_stored_precision(
        rng.normal(size=(1500, 8)) * rng.lognormal(size=(1500, 1))
    )
    df = vectors(spark, embeddings.items())
    result_df = nearest_neighbours(df, df.filter("vec_id % 4 = 0"), 10, page_rows=64)
    assert_min_recall(result_df, embeddings, range(0, 1500, 4), 10)


def test_exact_search_matches_brute_force_across_shards_with_ties(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(-3, 4, size=(3000, 5)) / 200
    points[::3], points[10], points[20], points[31] = points[1], 0, 3e6, -3e6 + 1
    embeddings = to_stored_precision(points)
    df = vectors(
        spark,
        [*embeddings.items(), *INVALID_VECTORS, (-50, [1e30]), (1, embeddings[1])],
    )
    result_df = exact_top_k(
        df, df.filter("vec_id % 10 = 0"), 5, shard_rows=200, block_queries=100
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        quantize_vectors(embeddings), range(0, 3000, 10), 5
    )


def test_bounds_and_shared_scores_prune_most_pairs():
    points = np.random.default_rng(3).integers(-1000, 1000, size=(8000, 3))
    tree = BallNode(points, np.arange(8000))
    queries = np.arange(100)
    baseline_search = TreeSearch(points[queries], np.full(100, NO_SCORE), 5)
    baseline_search.visit(tree, queries)
    assert (
        baseline_search.scores == -np.sort(-points[queries] @ points.T)[:, :5]
    ).all()
    bounded_search = TreeSearch(
        points[queries], baseline_search.scores[:, 0] * 11 // 10, 5
    )
    bounded_search.visit(tree, queries)
    assert bounded_search.pairs_scored < baseline_search.pairs_scored < 0.2 * 100 * 8000


@pytest.mark.parametrize("search", [nearest_neighbours, exact_top_k])
def test_returns_all_candidates_when_fewer_than_k(spark, search):
    df = vectors(
        spark, [(0, [1.0, 1.0]), (1, [-1.0]), (2, [1.0, 1.0]), (3, [2.0, 0.0, 7.0])]
    )
    result_df = search(df, df.filter("vec_id = 0"), 5)
    assert sorted(count_tuples(result_df, "rank", "vec_id").elements()) == [
        (1, 2),
        (2, 3),
        (3, 1),
    ]
    empty_df = search(vectors(spark, []), vectors(spark, []), 5)
    assert (empty_df.collect(), empty_df.dtypes) == ([], result_df.dtypes)


def test_approximate_and_exact_search_queries_on_sample(spark, sample):
    embeddings = read_embeddings(sample)
    assert_min_recall(
        approximate_neighbours(spark, sample),
        embeddings,
        range(0, len(embeddings), 20),
        20,
    )
    exact_df = top_k_search(spark, sample)
    assert [dtype for _, dtype in exact_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(map(tuple, exact_df.collect())) == brute_force_top_k(
        quantize_vectors(embeddings), range(0, len(embeddings), 50), 5
    )
