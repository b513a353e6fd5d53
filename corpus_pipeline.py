"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages but the last return rows from their input with the schema unchanged. The operators in
`punctual.llm` document how nulls, empty text and duplicate rows are handled. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from punctual.llm.language_id import filter_by_language_score, train_language_model
from punctual.llm.mixing import mix_sources
from punctual.llm.near_duplicates import drop_near_duplicates
from punctual.llm.packing import pack_documents
from punctual.llm.queries import (
    END_OF_DOCUMENT_ID,
    MIX_CONFIG,
    read_table,
    get_tokenizer_path,
)
from punctual.llm.secrets import drop_documents_with_secrets
from punctual.scratch import stage


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents and drop those clearly matching none."""
    return filter_by_language_score(docs, train_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain credentials."""
    return drop_documents_with_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match each source's target share of the word count."""
    return mix_sources(docs, **MIX_CONFIG)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document copy into training sequences, returning one row per chunk."""
    return pack_documents(docs, get_tokenizer_path(), END_OF_DOCUMENT_ID)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
