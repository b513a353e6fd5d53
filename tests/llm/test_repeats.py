import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from punctual.llm.prefix_free import Parse, find_repeated_strings
from punctual.llm.queries import repeated_passages
from punctual.llm.repeats import remove_repeats
from tests.llm.support import (
    documents,
    make_documents,
    generate_text,
    count_tuples,
    with_edge_case_rows,
)
from tests.support import read_rows


def find_repeat_starts(texts: list[bytes], length: int) -> list[list[int]]:
    def ngrams(text: bytes):
        return (text[pos : pos + length] for pos in range(len(text) - length + 1))

    counts = Counter(hash(ngram) for text in texts for ngram in ngrams(text))
    return [
        [pos for pos, s in enumerate(ngrams(text)) if counts[hash(s)] > 1]
        for text in texts
    ]


def brute_force_remove_repeats(rows: list[dict], length: int) -> list[tuple]:
    texts = [(row["text"] or "").encode() for row in rows]
    results = []
    for row, text, starts in zip(rows, texts, find_repeat_starts(texts, length)):
        repeat_mask = np.zeros(len(text), bool)
        for start in starts:
            repeat_mask[start : start + length] = True
        bounds = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        results.append(
            (
                row["doc_id"],
                len(text),
                tuple(zip(bounds[::2], bounds[1::2])),
                kept_bytes,
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[dict], length: int, **options: int
) -> None:
    actual = remove_repeats(documents(spark, rows), length, **options).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ) == Counter(brute_force_remove_repeats(rows, length))


@pytest.mark.parametrize("max_contexts", [2048, 3])
def test_removes_exactly_the_repeated_substrings(spark, max_contexts):
    boilerplate = generate_text(70, 1)
    long_text = generate_text(30_000, 2)
    below_threshold = generate_text(90, 3)[:199]
    at_threshold = generate_text(90, 4)[:200]
    split_text = generate_text(90, 5)[:300]
    texts = [
        *(
            f"{generate_text(n % 50, 100 + n)} {boilerplate} {generate_text(n % 7, 300 + n)}"
            for n in range(120)
        ),
        *(
            f"{sep}{passage}{sep}"
            for sep in "<>"
            for passage in (below_threshold, at_threshold)
        ),
        *(split_text, split_text[:150], split_text[150:]),
        *(
            "x" * 200,
            "y" * 201,
            "ab" * 5000,
            "\x00" * 230,
            "é" * 101,
            f"ä{generate_text(50, 6)}ä",
            f"ö{generate_text(50, 6)}ö",
        ),
        f"{long_text} {long_text[5000:5400]}",
        long_text[90_000:91_000].replace("ka lo", "ka la"),
    ]
    assert_matches_brute_force(
        spark,
        with_edge_case_rows(make_documents(texts)),
        200,
        max_contexts=max_contexts,
    )


def test_removes_full_text_of_rows_duplicated_across_partitions(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    footer = generate_text(70, 1)
    footer_rows = make_documents(
        f"{generate_text(40, 100 + n)} {footer} {n} {generate_text(6, 300 + n)}"
        for n in range(122)
    )
    duplicates = [
        footer_rows.pop(),
        {**footer_rows.pop(), "doc_id": None},
        {"doc_id": 200, "text": generate_text(90, 3)[:199]},
        {"doc_id": 201, "text": generate_text(90, 4)[:200]},
    ]
    rows = [*footer_rows[:60], *duplicates, *footer_rows[60:], *duplicates]
    partitioned_df = spark.sparkContext.parallelize(rows, 2).toDF(
        "doc_id long, text string"
    )
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in remove_repeats(partitioned_df).collect()
    ) == Counter(brute_force_remove_repeats(rows, 200))


def test_matches_brute_force_with_many_near_duplicate_substrings(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("a\x00", k=rng.randint(0, 300))) for _ in range(200)]
    assert_matches_brute_force(spark, make_documents(texts), 19, max_contexts=30)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab\x00", min_size=10, max_size=60), min_size=1, max_size=4),
    st.integers(10, 25),
)
def test_suffix_sorting_alone_finds_all_repeats(parts, length):
    texts = [(part + parts[0] * 2)[i:].encode() for i, part in enumerate(parts)]
    parse = Parse.of(pa.array(texts), length)
    latest = np.minimum(parse.start, parse.text_end - length)
    valid = np.flatnonzero(latest >= parse.earliest)
    start = parse.start[valid]
    contexts = parse.surroundings(valid, latest[valid], length)
    row, offset = find_repeated_strings(
        contexts, start - latest[valid], start - parse.earliest[valid], length
    )
    expected = zip(parse.text_bounds, find_repeat_starts(texts, length))
    assert sorted(start[row] - offset) == [
        text_start + pos for text_start, starts in expected for pos in starts
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force_on_sample(spark, data_root):
    folder = data_root / "sf0.001"
    expected = Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_remove_repeats(
            read_rows(folder, "documents"), 200
        )
    )
    assert count_tuples(repeated_passages(spark, folder), "*") == expected
