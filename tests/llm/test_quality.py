"""Tests that the quality classifier matches the textbook discriminant and is accurate on held-out documents."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from tracetide.llm.quality import STATISTICS, QualityClassifier, with_statistics
from tracetide.llm.queries import quality_scores


def test_statistics_match_hand_computed_values(spark):
    features_df = with_statistics(
        documents(spark, [(1, "Go go go go\nnow, 42!"), (2, "42!"), (3, None)])
    ).orderBy("doc_id")
    first, second, empty = (row.statistics for row in features_df.collect())
    assert np.expm1(first[:2]) == pytest.approx([6, 15 / 6])
    assert np.sin(first[2:]) ** 2 == pytest.approx(
        [1 / 20, 2 / 20, 1 / 20, 1 / 20, 1 / 20, 5 / 6, 3 / 6, 3 / 6, 1 / 6]
    )
    assert (
        second[STATISTICS.index("doubled_words")]
        == second[STATISTICS.index("repeated_words")]
        == 0
    )
    assert empty == [0] * len(STATISTICS)


def test_scores_match_inverse_covariance_reference(spark):
    rng = np.random.default_rng(0)
    n_features = len(STATISTICS)
    classes = [
        rng.normal(0.3, 1.5, (40, n_features)),
        rng.normal(0, 1, (160, n_features)),
    ]
    rows = [
        (label, point.tolist())
        for label, points in enumerate(classes)
        for point in points
    ]
    train_df = spark.createDataFrame(
        [*rows, (None, [9.0] * n_features)], "good int, statistics array<double>"
    )
    model = QualityClassifier.fit(train_df, "good", pooling=0.2, shrinkage=0.1)

    points = np.vstack(classes)
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in classes) / 200
    )
    densities = []
    for samples in classes:
        class_weight = 0.8 * len(samples) / (len(samples) + n_features)
        blended_cov = (
            class_weight * np.cov(samples.T, bias=True)
            + (1 - class_weight) * pooled_cov
        )
        covariance = 0.9 * blended_cov + np.diag(0.1 * np.diag(pooled_cov) + 1e-6)
        centered = points - samples.mean(axis=0)
        exponents = (
            -np.einsum("ij,jk,ik->i", centered, np.linalg.inv(covariance), centered) / 2
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(exponents)
            / math.sqrt(np.linalg.det(covariance))
        )
    scores = [row.score for row in model.score(train_df).collect()]
    assert scores[:-1] == pytest.approx(densities[1] / sum(densities))


@pytest.mark.parametrize(
    ("label", "constant"), [("doc_id % 2", None), ("1", 14 / 15), ("null", 0.5)]
)
def test_scores_are_defined_for_edge_cases_and_missing_classes(spark, label, constant):
    features_df = with_statistics(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    ).withColumn("good", expr(label))
    scores = [
        row.score
        for row in QualityClassifier.fit(features_df, "good")
        .score(features_df)
        .collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert constant is None or scores == pytest.approx([constant] * len(scores))


def test_job_is_accurate_on_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(large_dir, "labels")}
    held_out = [
        row
        for row in quality_scores(spark, large_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label, min_recall in ((0, 0.9), (1, 0.97)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels[row.doc_id] == label
                ]
            )
            >= min_recall
        )
