import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from punctual.llm import near_duplicates as search
from punctual.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from punctual.llm.queries import near_duplicates
from punctual.llm.shingles import Shingles, probability_jaccard
from punctual.operators.planning import BROADCAST_LIMIT_SETTING
from tests.llm.support import (
    documents,
    make_documents,
    generate_text,
    count_tuples,
    with_edge_case_rows,
)
from tests.support import read_rows


def count_shingles(text: str | None, width: int = 5) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def similarity(x: Counter, y: Counter) -> float:
    """Compute the probability Jaccard index directly from its definition."""
    if x.keys().isdisjoint(y):
        return 0.0
    a, b = np.array([(x[shingle], y[shingle]) for shingle in x | y]).T
    shared_counts = Counter((x[shingle], y[shingle]) for shingle in x & y)
    return sum(
        frequency / np.maximum(a / x_count, b / y_count).sum()
        for (x_count, y_count), frequency in shared_counts.items()
    )


def brute_force_clusters(rows: list[dict]) -> Counter:
    shingles = [count_shingles(row["text"]) for row in rows]
    labels = np.arange(len(rows))
    for a, b in combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and similarity(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            labels[labels == labels[b]] = labels[a]
    assignments = Counter()
    for row, label in zip(rows, labels):
        ids = [rows[member]["doc_id"] for member in np.flatnonzero(labels == label)]
        assignments[row["doc_id"], min(set(ids) - {None}, default=None), len(ids)] += 1
    return assignments


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Build a large cluster with outliers, an edit chain, boilerplate and borderline pairs."""
    edit_chain = [generate_text(100, 1)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, step))
    random.Random(0).shuffle(edit_chain)
    large_cluster = [
        apply_random_edits(generate_text(150, 2), n % 6, 100 + n) for n in range(120)
    ]
    boilerplate = [
        f"{generate_text(60, 3)} {generate_text(3 + n, 500 + n)}" for n in range(40)
    ]
    at_threshold = [
        generate_text(104, 4),
        generate_text(84, 4),
        generate_text(104, 5),
        generate_text(83, 5),
    ]
    repetitive = [
        "spam " * 900 + generate_text(40, 6),
        "SPAM\n" * 950 + generate_text(40, 7),
    ]
    long_texts = [
        generate_text(20_000, 8),
        apply_random_edits(generate_text(20_000, 8), 100, 9),
    ]
    short_texts = ["one two", "One  two", "two one"]
    return with_edge_case_rows(
        make_documents(
            [
                *edit_chain,
                *large_cluster,
                *boilerplate,
                *at_threshold,
                *repetitive,
                *long_texts,
                *short_texts,
            ]
        )
    )


@pytest.mark.parametrize(
    ("tile_shingles", "broadcast_limit"), [(500_000, 2**27), (3000, 0)]
)
def test_clusters_match_brute_force(
    spark, settings, rows, tile_shingles, broadcast_limit
):
    settings(
        {
            BROADCAST_LIMIT_SETTING: broadcast_limit,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )
    clusters = cluster_near_duplicates(
        documents(spark, rows), tile_shingles=tile_shingles
    )
    assert count_tuples(
        clusters, "doc_id", "class_id", "class_size"
    ) == brute_force_clusters(rows)


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    original_link, tile_row_counts = search._link, []

    def count_and_link(tiles, threshold):
        tile_row_counts.append(tiles.count())
        return original_link(tiles, threshold)

    monkeypatch.setattr(search, "_link", count_and_link)
    # Two of these texts are near-duplicates if their unique suffixes total at most 49 words.
    suffix_lengths = [45] * 100 + [60] * 50 + [40, 39, 25, 24, 10]
    rows = make_documents(
        f"{generate_text(200, 0)} {generate_text(length, n + 1)}"
        for n, length in enumerate(suffix_lengths)
    )
    clusters = cluster_near_duplicates(documents(spark, rows), tile_shingles=3000)
    expected = brute_force_clusters(rows)
    assert max(size for _, _, size in expected) >= 4
    assert count_tuples(clusters, "doc_id", "class_id", "class_size") == expected
    assert len(tile_row_counts) == 2 and tile_row_counts[1] < 2 * len(rows)


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_text(100, 0)
    rows = [
        (7, text),
        (7, text),
        (7, apply_random_edits(text, 1, 0)),
        (9, text),
        (None, text),
        (None, "a"),
        (None, "a"),
        (7, "b"),
    ]
    docs = documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    deduplicated = drop_near_duplicates(docs).collect()
    assert Counter((row.doc_id, len(row.text) > 1) for row in deduplicated) == {
        (7, True): 1,
        (None, False): 1,
        (7, False): 1,
    }
    assert set(deduplicated) <= set(docs.collect())


def test_signature_collision_rate_approximates_probability_jaccard():
    texts = ["a " * 9 + "b c d d", "a b b b b c e"]
    x, y = (count_shingles(text, 1) for text in texts)
    probabilities = np.array(
        [(x[word] / x.total(), y[word] / y.total()) for word in x & y]
    ).T
    assert probability_jaccard(*probabilities) == pytest.approx(similarity(x, y))
    x_signature, y_signature = Shingles.of(pa.array(texts), 1).signatures(20_000)
    assert np.mean(x_signature == y_signature) == pytest.approx(
        similarity(x, y), abs=0.015
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample(spark, data_root):
    folder = data_root / "sf0.001"
    assert count_tuples(near_duplicates(spark, folder), "*") == brute_force_clusters(
        read_rows(folder, "documents")
    )
