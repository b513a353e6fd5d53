"""Helpers for building small document and vector tables. All text is synthetic test data."""

import random
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
# Names that collide with operator output or intermediate columns, or that need quoting in SQL.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "score",
        "copies",
        "secrets",
        "class_id",
        "root",
        "node",
        "text_id",
        "blob_id",
    ),
    *(
        "lot",
        "key",
        "start",
        "amount",
        "word",
        "probe",
        "rank",
        "carried_0",
        "a.b",
        "c d",
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 345 !?",
    "\x00",
    "é",
    "😀 ∑ 中文 ǅ İ ß",
    "a b c\x0bd",
]


def generate_text(
    num_words: int, seed: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents(texts: Iterable[str | None], **columns: str) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def with_edge_case_rows(rows: list[dict]) -> list[dict]:
    """Add edge-case texts, a duplicate row, a duplicate ID and rows with null IDs."""
    edge_case_rows = [
        {"doc_id": 90_000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    null_id_rows = [
        {"doc_id": None, "text": generate_text(60, -1)},
        {"doc_id": None, "text": None},
    ]
    return [
        *rows,
        *edge_case_rows,
        rows[0],
        {**rows[1], "text": generate_text(70, 987_654)},
        *null_id_rows,
    ]


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return _with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))
    )


def vectors(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows], VECTOR_SCHEMA
    )
    return _with_conflicting_columns(spark.createDataFrame(table))


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def count_tuples(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in `columns`."""
    return Counter(map(tuple, df.select(*columns).collect()))


def brute_force_top_k(
    embeddings: dict[int, np.ndarray], query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return `(query_id, rank, vec_id, score)` for each query's top `k` by inner product."""
    ids = np.array(list(embeddings))
    matrix = np.stack(list(embeddings.values()))
    results = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * embeddings[query_id], axis=1)[:, -1]
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        results += [
            (query_id, rank, ids[i].item(), scores[i].item())
            for rank, i in enumerate(top_indices, 1)
        ]
    return results
