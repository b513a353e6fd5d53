import zlib
from collections import Counter

import pytest

from punctual.llm.language_id import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from punctual.llm.queries import language_id
from tests.llm.support import (
    documents,
    make_documents,
    generate_text,
    count_tuples,
    with_edge_case_rows,
)
from tests.support import read_rows

SYLLABLES = {"aa": "ka lo mi nu pe", "bb": "schö tz ber ung ka", "cc": "ба ве ги до жу"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        {"doc_id": n, "text": f"{generate_text(80, n, syllables)} same", "lang": lang}
        for lang, syllables in SYLLABLES.items()
        for n in range(30)
    ]
    loanword_row = {"doc_id": 99, "text": "tzbertzungtz " * 40, "lang": "aa"}
    return documents(spark, with_edge_case_rows([*rows, loanword_row]))


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_prefers_known_words_and_backs_off_to_character_ngrams(spark, model):
    cases = {
        "Tzbertzungtz!": "aa",
        "tzbertzungtzber": "bb",
        "КАЖ": "cc",
        f"{generate_text(200, 0, SYLLABLES['aa'])} {generate_text(60_000, 0, SYLLABLES['bb'])}": "bb",
        "中文": "aa",
        **dict.fromkeys([None, "", " 12 !? ", "́ 😀"], "und"),
    }
    predictions = identify_language(
        documents(spark, make_documents(cases) * 2), model
    ).collect()
    assert Counter((row.text, row.lang_pred) for row in predictions) == dict.fromkeys(
        cases.items(), 2
    )
    scores = {row.text: row.score for row in predictions}
    assert (scores[None], scores["中文"]) == (0, pytest.approx(1 / 3))
    assert all(0 <= score <= 1 for score in scores.values())


def test_filter_keeps_only_high_confidence_documents(spark, model):
    unambiguous_texts = [
        generate_text(8, 1000, syllables) for syllables in SYLLABLES.values()
    ]
    docs = documents(
        spark, make_documents([*unambiguous_texts, "same", "中文", "123", None])
    )
    assert sorted(filter_by_language_score(docs, model).collect()) == docs.take(3)


def test_model_respects_max_features(spark, labelled):
    small_model = train_language_model(labelled, max_features=180)
    assert len(small_model.features) <= 180
    unseen_rows = [
        {"text": generate_text(30, 1000, syllables), "lang": lang}
        for lang, syllables in SYLLABLES.items()
    ]
    assert all(
        row.lang == row.lang_pred
        for row in identify_language(
            documents(spark, unseen_rows), small_model
        ).collect()
    )


def test_predictions_do_not_depend_on_which_features_are_broadcast(
    spark, labelled, model
):
    mixed_texts = [generate_text(3, n, " ".join(SYLLABLES.values())) for n in range(60)]
    known_texts = [generate_text(5, 0, syllables) for syllables in SYLLABLES.values()]
    texts = [
        "Tzbertzungtz!",
        "kalomi-kalomi kalomi ka",
        "same",
        "ж",
        "中文",
        *mixed_texts,
        *known_texts,
    ]
    docs = documents(spark, with_edge_case_rows(make_documents(texts)))
    small_model = train_language_model(labelled, max_features=12)
    assert 0 < len(small_model.features) <= 12
    actual, expected = (
        sorted(
            identify_language(docs, variant).collect(), key=lambda row: repr(row[:2])
        )
        for variant in (small_model, model)
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected], abs=1e-5
    )


def test_broadcasts_common_ngrams_and_joins_only_rare_features(spark, labelled, model):
    half_model = train_language_model(labelled, max_features=len(model.features) // 2)
    broadcast_features = set(half_model.features)
    joined_features = {row.feature for row in half_model.table.collect()}
    assert (
        broadcast_features | joined_features == set(model.features)
        and not broadcast_features & joined_features
    )
    assert half_model.table.filter("level = 1").isEmpty()
    mixed_texts = [
        generate_text(3, n, " ".join(SYLLABLES.values())) for n in range(200)
    ]
    docs = documents(
        spark,
        make_documents([*mixed_texts, *(f"{text} {text}" for text in mixed_texts)]),
    )
    actual, expected = (
        sorted(identify_language(docs, variant).collect())
        for variant in (half_model, model)
    )
    assert [row.lang_pred for row in actual] == [row.lang_pred for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected], abs=1e-5
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    predictions = identify_language(
        documents(spark, make_documents(["word"])), empty_model
    )
    assert count_tuples(predictions, "lang_pred", "score") == {("und", 0): 1}
    assert identify_language(documents(spark, []), empty_model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    predictions = language_id(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
