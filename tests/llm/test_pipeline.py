from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from punctual.llm.frames import with_exclusive_prefix_sum
from punctual.scratch import stage
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    count_tuples,
    with_edge_case_rows,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    syllables_by_lang = {"aa": "ka lo mi nu pe ra si to vu we", "bb": "schö tz ber ung"}
    clean_rows = [
        {
            "doc_id": n,
            "text": generate_text(90, n + 10, syllables_by_lang[lang]),
            "lang": lang,
            "source": f"s{n % 3}",
        }
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    near_duplicate = {
        **clean_rows[4],
        "doc_id": 100,
        "text": clean_rows[4]["text"] + " kalo",
    }
    # The password is a dummy test value.
    row_with_secret = {
        **clean_rows[6],
        "doc_id": 101,
        "text": f"{generate_text(90, 101)} password=made-up-1",
    }
    docs = documents(
        spark, with_edge_case_rows([*clean_rows, near_duplicate, row_with_secret])
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, str(tmp_path)), name)
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())

    assert (
        90_000 not in ids_by_stage["language_id"]
        and ids_by_stage["language_id"][0] == 2
    )
    assert ids_by_stage["language_id"] - ids_by_stage["near_dedup"] == {0: 1, 100: 1}
    assert ids_by_stage["near_dedup"] - ids_by_stage["secret_scan"] == {101: 1}
    assert set(ids_by_stage["secret_scan"]) >= set(range(60))
    assert (
        1.4
        < ids_by_stage["source_mix"].total() / ids_by_stage["secret_scan"].total()
        < 1.6
    )
    assert ids_by_stage["packing"] == ids_by_stage["source_mix"]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist([], DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_prefix_sum_splits_skewed_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    prefix_sums = with_exclusive_prefix_sum(
        spark.range(4000).selectExpr("id div 3900 AS kind"), ["kind"], lit(2)
    )
    assert count_tuples(prefix_sums, "kind", "total_before") == {
        (n // 3900, 2 * n): 1 for n in range(4000)
    }
    assert len(prefix_sums.inputFiles()) == 8
