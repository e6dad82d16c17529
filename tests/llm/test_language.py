"""Tests for compression-based language identification and rejection of low-margin predictions."""

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tracetide.llm.language import LanguageIdentifier
from tracetide.llm.queries import language_predictions

TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 200, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES, "aa"] * 10)
]


@pytest.fixture(scope="module")
def model(unmerged):
    incomplete_rows = [(99, generate_text(99, 500, "bb"), None), (98, None, "aa")]
    return LanguageIdentifier.fit(
        with_conflicting_columns(documents(unmerged, TRAINING_ROWS + incomplete_rows)),
        dictionary_bytes=4_096,
    )


def predict_languages(model, spark, texts, **options):
    predictions_df = model.identify(
        documents(spark, enumerate(texts)), **options
    ).orderBy("doc_id")
    return [(row.lang_pred, row.rejected) for row in predictions_df.collect()]


def test_prediction_is_case_insensitive_and_uses_full_text(spark, model):
    texts = [
        generate_text(500, 40, "aa"),
        generate_text(501, 40, "bb").upper(),
        generate_text(502, 40, "cc").upper(),
    ]
    mixed_text = f"{generate_text(503, 1_000, 'aa')} {generate_text(504, 9_000, 'bb')}"
    assert predict_languages(model, spark, [*texts, mixed_text]) == [
        (lang, False) for lang in ("aa", "bb", "cc", "bb")
    ]
    assert list(model.dictionaries) == ["aa", "bb", "cc"]
    assert all(4_000 < len(content) <= 4_096 for content in model.dictionaries.values())


def test_identifies_short_texts(spark, model):
    predictions = predict_languages(
        model, spark, [generate_text(seed, 4, "bb") for seed in range(600, 700)]
    )
    assert predictions.count(("bb", False)) >= 98


def test_low_margin_prediction_is_rejected_but_keeps_its_label(spark, model):
    tied_model = LanguageIdentifier(
        {"aa": model.dictionaries["aa"], "ab": model.dictionaries["aa"]}
    )
    assert predict_languages(tied_model, spark, [generate_text(500, 40)]) == [
        ("aa", True)
    ]
    assert predict_languages(
        model, spark, [generate_text(500, 40)], min_margin=0.9
    ) == [("aa", True)]


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, (50, "😀 € ½")]))
    predictions = model.identify(docs).collect()
    assert sorted(row.doc_id for row in predictions if row.lang_pred == "und") == [
        0,
        1,
        2,
        5,
        50,
    ]
    assert all(
        0 <= row.score <= 1 and (row.rejected or row.lang_pred != "und")
        for row in predictions
    )
    identified_df = model.keep_identified(docs)
    assert identified_df.columns[5:] == list(CONFLICTING_COLUMNS)
    assert_rows_equal(
        identified_df.select("doc_id", "score"),
        [(row.doc_id, "mine") for row in predictions if not row.rejected],
    )


def test_single_language_and_empty_models(spark, model):
    assert predict_languages(
        LanguageIdentifier({"aa": model.dictionaries["aa"]}),
        spark,
        [generate_text(500, 40)],
    ) == [("aa", False)]
    empty_model = LanguageIdentifier.fit(documents(spark, [(1, "no language given")]))
    assert predict_languages(empty_model, spark, ["some text"]) == [("und", True)]


def test_training_sample_is_bounded_and_ignores_row_order_and_duplicates(spark):
    def fit_dictionaries(rows):
        return LanguageIdentifier.fit(
            documents(spark, rows), max_texts_per_language=2
        ).dictionaries

    dictionaries = fit_dictionaries(TRAINING_ROWS)
    assert all(len(content.split()) <= 2 * 200 for content in dictionaries.values())
    assert (
        fit_dictionaries(TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 50) == dictionaries
    )


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")
    }
    held_out = language_predictions(spark, medium_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) >= 0.98
    assert np.mean([row.rejected for row in held_out]) <= 0.02
