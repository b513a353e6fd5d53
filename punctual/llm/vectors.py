"""Shared vector search utilities: input preparation, top-k merging and final ranking.

A *hits* table has one row per `probe` (a distinct query vector), with the `ids` and `scores` of its
top candidates from a subset of the corpus, ordered by descending score and then ascending id.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from punctual.llm.arrays import list_offsets, ranges, is_run_start
from punctual.llm.frames import hash_text
from punctual.operators.planning import exprs, join_skewed
from punctual.scratch import stage

IS_FINITE = "forall(embedding, x -> abs(double(x)) < double('inf'))"


@dataclass(frozen=True)
class Search:
    """The corpus and queries of a k-nearest-neighbour search, with duplicate vectors pruned.

    Identical queries share one row in `probes`. Each probe retrieves `k + 1` hits because a query
    must exclude its own row, so `rows` needs at most `k + 1` copies of any vector.
    """

    k: int
    rows: DataFrame
    queries: DataFrame
    n_rows: int
    n_probes: int
    width: int

    @classmethod
    def of(cls, vectors: DataFrame, queries: DataFrame, k: int) -> "Search":
        duplicate_rank = row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        corpus = (
            _deduplicate_by_id(vectors)
            .withColumn("copy_no", duplicate_rank)
            .filter(f"copy_no <= {k + 1}")
        )
        corpus = stage(corpus.drop("copy_no"), "vectors")
        queries = _deduplicate_by_id(queries).withColumn(
            "vector", hash_text(col("embedding").cast("string"))
        )
        probes = queries.groupBy("vector").agg(F.min("vec_id").alias("probe"))
        queries = stage(
            join_skewed(queries, probes, ["vector"]).drop("vector"), "queries"
        )
        all_vectors = corpus.unionByName(queries, allowMissingColumns=True)
        sizes = all_vectors.agg(
            *exprs(
                "count_if(probe IS NULL)",
                "count_if(probe = vec_id)",
                "nvl(max(size(embedding)), 0)",
            )
        )
        return cls(k, corpus, queries, *sizes.first())

    @property
    def probes(self) -> DataFrame:
        return self.queries.filter("probe = vec_id").select("probe", "embedding")

    def ranked(self, hits: DataFrame) -> DataFrame:
        """Expand one row of hits per probe into `query_id`, `rank`, `vec_id` and `score` rows."""
        neighbours_sql = f"slice(filter(arrays_zip(ids, scores), hit -> hit.ids != query_id), 1, {self.k})"
        return (
            join_skewed(
                self.queries.selectExpr("probe", "vec_id AS query_id"), hits, ["probe"]
            )
            .selectExpr("query_id", f"posexplode({neighbours_sql}) AS (place, hit)")
            .selectExpr(
                "query_id",
                "place + 1 AS rank",
                "hit.ids AS vec_id",
                "hit.scores AS score",
            )
        )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    vectors_with_id = vectors.filter("vec_id IS NOT NULL")
    return vectors_with_id.groupBy(col("vec_id").cast("long")).agg(
        F.max("embedding").alias("embedding")
    )


def merge_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge hits into one top-`k` row per probe. Each task holds one batch in memory at a time."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            probes = np.repeat(
                table["probe"].to_numpy(), pc.list_value_length(table["ids"]).to_numpy()
            )
            flattened = (
                pc.list_flatten(table[name]).to_numpy() for name in ("ids", "scores")
            )
            merged = select_top_k_hits(probes, *flattened, k).cast(batch.schema)
            yield merged[:-1]
            pending = [merged[-1:]]
        yield from pending

    return (
        hits.repartition("probe")
        .sortWithinPartitions("probe")
        .mapInArrow(merge_partition, hits.schema)
    )


def select_top_k_hits(
    probes: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Deduplicate scored (probe, id) pairs and return the top `k` hits for each probe."""
    order = np.lexsort((ids, -scores, probes))
    order = order[is_run_start(probes[order], ids[order])]
    group_starts = np.flatnonzero(is_run_start(probes[order]))
    counts = np.minimum(np.diff(group_starts, append=len(order)), k)
    top_k_idx = order[ranges(group_starts, counts)]
    offsets = list_offsets(counts).astype(np.int32)
    return pa.record_batch(
        {
            "probe": probes[order[group_starts]],
            "ids": pa.ListArray.from_arrays(offsets, ids[top_k_idx]),
            "scores": pa.ListArray.from_arrays(offsets, scores[top_k_idx]),
        }
    )


def to_padded_matrix(
    embeddings: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert embeddings to a matrix with one row per vector, zero-padded to `width`."""
    matrix = np.zeros((len(embeddings), width), dtype)
    has_value = np.arange(width) < pc.list_value_length(embeddings).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(embeddings).to_numpy()
    return matrix
