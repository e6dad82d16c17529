"""Tests for model persistence: a loaded model matches the fitted one, even on a corpus unsuitable for training."""

import json

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    document_row,
    documents,
    read_rows,
    write_corpus,
)
from tracetide.llm import queries
from tracetide.llm.class_lm import ClassModel
from tracetide.llm.language import LanguageIdentifier
from tracetide.llm.pivot_search import PivotIndex
from tracetide.llm.quality import QualityClassifier, with_statistics
from tracetide.llm.toxicity import Lexicon

SCORING_JOBS = [
    queries.language_model_scores,
    queries.quality_scores,
    queries.language_predictions,
    queries.toxicity_scores,
]


@pytest.mark.parametrize("job", SCORING_JOBS)
def test_saved_model_reproduces_scores_on_unlabelled_subset(
    spark, small_dir, tmp_path, job
):
    model_dir = str(tmp_path / "model")
    expected_by_id = {
        row.doc_id: tuple(row)
        for row in job(spark, small_dir, save_dir=model_dir).collect()
    }
    subset = [
        (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")[::4]
    ]
    subset_dir = write_corpus(tmp_path, documents=map(document_row, subset))
    assert_rows_equal(
        job(spark, subset_dir, model_dir=model_dir),
        [expected_by_id[doc_id] for doc_id, _ in subset],
    )


def test_saved_index_serves_queries_from_another_table(spark, small_dir, tmp_path):
    index_dir = str(tmp_path / "index")
    expected = queries.nearest_vectors(spark, small_dir, save_dir=index_dir)
    query_rows = [
        (row["vec_id"], row["embedding"])
        for row in read_rows(small_dir, "embeddings")
        if row["vec_id"] % 50 == 0
    ]
    assert_rows_equal(
        queries.nearest_vectors(
            spark, write_corpus(tmp_path, embeddings=query_rows), model_dir=index_dir
        ),
        expected,
    )


def test_models_fitted_on_empty_tables_round_trip(spark, tmp_path):
    model = ClassModel.fit(documents(spark, []))
    edge_case_df = documents(spark, EDGE_CASE_ROWS)
    model.save(spark, f"{tmp_path}/model")
    assert_rows_equal(
        ClassModel.load(spark, f"{tmp_path}/model").score(edge_case_df),
        model.score(edge_case_df),
    )
    vectors = spark.range(3).selectExpr("id AS vec_id", "array(id) AS vector")
    PivotIndex.build(vectors.limit(0)).save(spark, f"{tmp_path}/index")
    assert (
        PivotIndex.load(spark, f"{tmp_path}/index").search(vectors, 2).collect() == []
    )


def test_rejects_missing_model_overwrite_and_wrong_model_type(spark, tmp_path):
    lexicon = Lexicon({"grüm*": 1.0, "blorp": 0.25}, ("blorp pie",), -3.0, 40.0)
    model_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        Lexicon.load(spark, model_dir)
    lexicon.save(spark, model_dir)
    with pytest.raises(FileExistsError):
        Lexicon({}).save(spark, model_dir)
    with pytest.raises(ValueError, match="holds a Lexicon"):
        LanguageIdentifier.load(spark, model_dir)
    assert Lexicon.load(spark, model_dir) == lexicon


def test_saved_lexicon_can_be_edited_manually(spark, tmp_path):
    Lexicon({"blorp": 0.25}).save(spark, str(tmp_path))
    model_file = tmp_path / "model.json"
    model_file.write_text(model_file.read_text().replace("blorp", "snerk"))
    assert Lexicon.load(spark, str(tmp_path)).weights == {"snerk": 0.25}


def test_load_rejects_classifier_with_mismatched_statistics(spark, tmp_path):
    QualityClassifier.fit(with_statistics(documents(spark, [])), "n_chars").save(
        spark, str(tmp_path)
    )
    model_file = tmp_path / "model.json"
    content = json.loads(model_file.read_text())
    content["values"]["statistics"].reverse()
    model_file.write_text(json.dumps(content))
    with pytest.raises(ValueError, match="other statistics"):
        QualityClassifier.load(spark, str(tmp_path))
