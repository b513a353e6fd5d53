import re
from collections import Counter, defaultdict
from math import ceil, floor

import pytest

from punctual.llm.mixing import mix_sources, plan_mix, weights_by_name
from punctual.llm.queries import MIX_CONFIG, source_mix
from punctual.operators.planning import BROADCAST_LIMIT_SETTING
from tests.llm.support import (
    documents,
    make_documents,
    generate_text,
    count_tuples,
    with_edge_case_rows,
)
from tests.support import read_rows

SOURCES = ["hot"] * 6 + ["b", "B", "", "é", "😀", "￿", None]
ROWS = with_edge_case_rows(
    [
        *(
            {"doc_id": n, "text": generate_text(n % 40, n), "source": SOURCES[n % 13]}
            for n in range(900)
        ),
        {"doc_id": 900, "text": generate_text(3000, 0), "source": "hot"},
        {"doc_id": 901, "text": " ", "source": "wordless"},
    ]
)


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if weights[source] * words_per_weight > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(mix_plan: list, rows: list[dict]) -> None:
    sizes = Counter()
    plan_by_source = defaultdict(list)
    for row in rows:
        sizes[row.get("source")] += count_words(row["text"])
    for row in mix_plan:
        plan_by_source[row.source].append(row)
    assert Counter((row.doc_id, row.size) for row in mix_plan) == Counter(
        (row["doc_id"], count_words(row["text"])) for row in rows
    )
    for source, target in expected_targets(sizes).items():
        source_rows, rate = plan_by_source[source], target / max(sizes[source], 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {floor(rate), ceil(rate)}
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows))
            < 1.001
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_mix_meets_targets_and_is_deterministic_across_query_plans(spark, settings):
    mix_plan = plan_mix(documents(spark, ROWS), **MIX_CONFIG).collect()
    assert_meets_targets(mix_plan, ROWS)
    settings(
        {
            BROADCAST_LIMIT_SETTING: 0,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert Counter(
        plan_mix(documents(spark, ROWS[::-1]), **MIX_CONFIG).collect()
    ) == Counter(mix_plan)


def test_mix_upsamples_full_rows_and_drops_unweighted_sources(spark):
    rows = make_documents(["a b", "c d"], source="good") + make_documents(
        ["e f g h"] * 9, source="bad"
    )
    docs = documents(spark, rows)
    mixed = mix_sources(docs, weights_by_name({"good": 1}), max_epochs=3)
    assert mixed.columns == docs.columns
    assert count_tuples(mixed, "text", "size") == {
        ("a b", "mine"): 3,
        ("c d", "mine"): 3,
    }


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), **MIX_CONFIG).collect() == []


def test_query_meets_targets_on_sample(spark, sample):
    mix_plan = source_mix(spark, sample).collect()
    assert_meets_targets(mix_plan, read_rows(sample, "documents"))
    assert all(row.taken == row.copies * row.size for row in mix_plan)
