"""Tests that pivot index search matches brute force and prunes candidates where the data allows."""

import math

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns
from tracetide.llm.pivot_search import VectorBlock, PivotIndex, quantize

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        del scores[query_id]
        clipped = [
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for vec_id, score in scores.items()
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(clipped)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


def clustered(n_rows):
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 100, (12, 16))
    return dict(
        enumerate(
            (centroids[np.arange(n_rows) % 12] + rng.normal(0, 3, (n_rows, 16)))
            .astype(int)
            .tolist()
        )
    )


CASES = {
    "clustered": clustered(400),
    "tied": dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (300, 3)).tolist())
    ),
    "one_third_copies": clustered(200) | dict.fromkeys(range(200, 300), [50] * 16),
    "odd": {
        0: [],
        1: [0, 0],
        2: [3],
        3: [1, 2, 3],
        4: [2**62, 1],
        10: [-(2**62), 1],
        20: [2**53 + 1],
        -10: [-1, -1],
    },
    "finer_than_a_float": {i: [10**9 * (i % 2) + i % 7, i % 5] for i in range(120)},
    "alone": {0: [1, 2]},
}


@pytest.mark.parametrize("case", CASES)
def test_search_matches_brute_force(unmerged, case):
    vectors = CASES[case]
    k = 9 if case == "odd" else 5
    vectors_df = with_conflicting_columns(
        unmerged.createDataFrame(vectors.items(), SCHEMA).coalesce(2)
    )
    actual = PivotIndex.build(vectors_df, n_pivots=6, sample_size=50).search(
        vectors_df.filter("vec_id % 10 = 0"), k, block_rows=8
    )
    assert_rows_equal(
        actual,
        brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], k
        ),
    )


def test_bounds_prune_most_candidates_on_clustered_data(spark):
    index_table = PivotIndex.build(
        spark.createDataFrame(clustered(2_400).items(), SCHEMA)
    ).table.toArrow()
    block = VectorBlock(index_table)
    for query in index_table.slice(0, 50).to_pylist():
        assert len(block.best(query | {"floor": -(2**63)}, 5)) == 5
    assert block.n_scored < 0.2 * 50 * len(index_table)


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_rows = [
        (3, None),
        (4, [None, 1.0]),
        (5, [math.nan, 1.0]),
        (6, [math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [(1, [0.5, -0.001]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), *invalid_rows]
    vectors = quantize(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    )
    assert_rows_equal(
        PivotIndex.build(vectors).search(vectors, 5),
        [(1, 1, 2, 127 * 256), (2, 1, 1, 127 * 256)],
    )
