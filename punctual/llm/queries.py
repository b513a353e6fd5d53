"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from punctual.llm.language_id import identify_language, train_language_model
from punctual.llm.lexicon_learning import learn_lexicon
from punctual.llm.licenses import find_licenses
from punctual.llm.mixing import plan_mix, round_robin_weights
from punctual.llm.near_duplicates import cluster_near_duplicates
from punctual.llm.nearest import nearest_neighbours
from punctual.llm.packing import pack_documents
from punctual.llm.repeats import remove_repeats
from punctual.llm.secret_rules import GENERIC_RULES
from punctual.llm.secrets import find_secrets
from punctual.llm.top_k import exact_top_k
from punctual.llm.toxicity import score_toxicity

MIX_CONFIG = {"weigh": round_robin_weights((3, 1, 2)), "volume": 1.5, "max_epochs": 2.0}
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 200-byte substrings repeated in the corpus."""
    return remove_repeats(_read_document_texts(spark, data_dir), length=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's generic secret counts by kind, their span digest, and all `spans`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every twentieth id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _fold(4) == 2
    model = train_language_model(docs.filter(~is_held_out))
    return identify_language(_read_document_texts(spark, data_dir), model).select(
        "doc_id", is_held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, **MIX_CONFIG).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions and the labels of its mentions and notices.

    `score` is the highest containment of any license name or template, or 0 if there is no label.
    """

    def format_labels(labels_expr: str) -> str:
        return f"array_join(array_sort(array_distinct({labels_expr})), ',')"

    return find_licenses(_read_document_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        f"{format_labels('mentions.label')} AS base_labels",
        f"{format_labels('mentions.label || notices.label')} AS labels",
        "if(size(mentions) > 0, 1D, nvl(array_max(notices.containment), 0D)) AS score",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4096 tokens and return each chunk's position."""
    return pack_documents(
        _read_document_texts(spark, data_dir), get_tokenizer_path(), END_OF_DOCUMENT_ID
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 quantized embeddings by inner product for every fiftieth id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5, scale=256)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with one of five folds `held_out` from lexicon training."""
    docs = _read_document_texts(spark, data_dir)
    is_held_out = _fold(5) == 0
    lexicon = learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        is_held_out.eqNullSafe(True).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its first document."""
    return cluster_near_duplicates(_read_document_texts(spark, data_dir)).select(
        "doc_id", "class_id", "class_size"
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold(n_folds: int) -> Column:
    """Hash `doc_id` to a fold. Rows with a null id are in neither the training nor holdout set."""
    return crc32(col("doc_id").cast("string")) % n_folds
