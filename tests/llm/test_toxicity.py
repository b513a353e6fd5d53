"""The insults here are synthetic test data and are not directed at anyone."""

import zlib
from collections import Counter

import pyarrow as pa
import pytest

from punctual.llm.folding import fold_texts, build_folding_table
from punctual.llm.lexicon_learning import learn_lexicon
from punctual.llm.queries import toxicity
from punctual.llm.toxicity import Lexicon, TermMatcher, score_toxicity
from tests.llm.support import (
    documents,
    make_documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import read_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def test_folding_normalizes_obfuscated_words():
    obfuscated = [
        "IDIOT",
        "1d10t",
        "id!ot!",
        "ídіоt",
        "ｉｄｉｏｔ",
        "id​iot",
        "@idiot",
        "𝐢𝐝𝐢𝐨𝐭 455",
    ]
    assert set(
        fold_texts(pa.array([*obfuscated, "", "..."]), build_folding_table())
    ) == {" idiot ", " "}


def test_terms_match_whole_words_outside_exceptions():
    matcher = TermMatcher(["scum", "moron*", "shut up"], ["pond scum", "scum filter*"])
    cases = {
        "Scum, scum!": [0, 0],
        "scumble oxymoron shut": [],
        "up. M0RONIC": [1],
        "shut,\n  up": [2],
        "pond scum and scum filters": [],
        "pond scum scum": [0],
        "": [],
    }
    rows = matcher.match(pa.array(list(cases))).to_pylist()
    match_counts = [Counter(dict(zip(row["terms"], row["matches"]))) for row in rows]
    assert match_counts == [Counter(terms) for terms in cases.values()]
    assert [row["n_words"] for row in rows] == [2, 3, 2, 2, 5, 3, 0]


def test_scores_decrease_with_length_and_include_edge_case_rows(spark):
    short_text = "you 5tup1d person"
    long_text = f"{generate_text(50_000, 0)} stupid"
    rows = with_edge_case_rows(
        make_documents([short_text, long_text, "an idiot-proof trash can"])
    )
    scored_rows = score_toxicity(documents(spark, rows), Lexicon()).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        row["doc_id"] for row in rows
    )
    scores = {row.text: row.score for row in scored_rows}
    assert 1 > scores.pop(short_text) > 0.5 > scores.pop(long_text) > scores[None] > 0
    assert len(set(scores.values())) == 1
    assert {tuple(row.terms) for row in scored_rows} == {(), ("stupid",)}


def test_learns_stems_without_overfitting_to_near_duplicates(spark):
    rare_text = generate_text(60, 0, "zi zo zu xa xe")
    toxic = [
        f"{generate_text(30, n)} grub{generate_text(1, n)} {generate_text(9, -n)}"
        for n in range(1, 60)
    ]
    toxic += [f"{rare_text} grubby {n}" for n in range(200)]
    clean = [generate_text(40, 1000 + n) for n in range(300)]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    labels += [(0, 1), (0, 0), (None, 1), (1, None), (90_000, 0), (12_345, 1)]
    train_df = documents(spark, with_edge_case_rows(make_documents(toxic + clean)))
    lexicon = learn_lexicon(train_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    test_df = documents(
        spark, make_documents([f"{generate_text(30, 77)} gru8xyz", rare_text])
    )
    assert [
        row.score > 0.5 for row in sorted(score_toxicity(test_df, lexicon).collect())
    ] == [True, False]


def test_empty_input_returns_default_lexicon_and_no_scores(spark):
    assert (
        learn_lexicon(documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA))
        == Lexicon()
    )
    assert score_toxicity(documents(spark, []), Lexicon()).collect() == []


def test_empty_lexicon_scores_from_bias_only(spark):
    (row,) = score_toxicity(
        documents(spark, make_documents(["idiot"])), Lexicon({}, (), bias=0)
    ).collect()
    assert row.score == pytest.approx(0.5)


def test_toxicity_query_precision_and_recall_on_held_out_documents(spark, data_root):
    folder = data_root / "sf0.1"
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(folder, "labels")}
    predictions = toxicity(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
