"""Tests for source mixing, which fills each target with full epochs and then weighted sampling."""

from collections import Counter

from pyspark.sql.functions import expr

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    read_rows,
    with_conflicting_columns,
    reference_split_words,
)
from tracetide.llm.mixing import (
    DataMixture,
    assign_cyclic_weights,
    word_count_and_quality,
)
from tracetide.llm.queries import source_mix


def reference_targets(sizes, pattern=(5, 2, 1), budget=1.5, max_epochs=2):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: pattern[i % len(pattern)] for i, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        scale = (budget * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = float(max_epochs * sizes[source])
            del weights[source]


def make_weights_df(spark, **weights):
    return spark.createDataFrame(weights.items(), "source string, weight double")


def test_weights_are_assigned_in_code_point_order_with_nulls_last(unmerged):
    sources = [None, "😀", "～", "b", "B", "", "b"]
    weights_df = assign_cyclic_weights(
        documents(unmerged, [(1, "", None, source) for source in sources]), [5, 2, 1]
    )
    assert_rows_equal(
        weights_df,
        [("", 5.0), ("B", 2.0), ("b", 1.0), ("～", 5.0), ("😀", 2.0), (None, 1.0)],
    )


def test_job_meets_every_target_within_half_a_document(spark, medium_dir):
    rows = read_rows(medium_dir, "documents")
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(reference_split_words(row["text"]))
    targets = reference_targets(sizes)
    plan_rows = source_mix(spark, medium_dir).collect()
    expected = [
        (
            r["doc_id"],
            len(reference_split_words(r["text"])),
            sizes[r["source"]],
            targets[r["source"]],
        )
        for r in rows
    ]
    assert_rows_equal([row[:4] for row in plan_rows], expected)
    for source, target in targets.items():
        source_rows, n_epochs = [
            row for row in plan_rows if row.source == source
        ], target // sizes[source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            n_epochs <= row.n_copies <= min(n_epochs + 1, 2) for row in source_rows
        )


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark, unmerged):
    def sample_doc_ids(session, n_partitions, seed=0):
        docs = session.range(0, 6_000, 1, n_partitions).selectExpr(
            "id AS doc_id", "'' AS text", "'web' AS source"
        )
        measure = expr(
            "struct(1 AS size, array(1e0, 3e0, null)[doc_id % 3] AS quality)"
        )
        return {
            row.doc_id
            for row in DataMixture(make_weights_df(session, web=1.0), 0.05, seed=seed)
            .apply(docs, measure)
            .collect()
        }

    sampled_ids = sample_doc_ids(spark, 1)
    by_quality = Counter(doc_id % 3 for doc_id in sampled_ids)
    assert (
        len(sampled_ids) == 300
        and by_quality[2] == 0
        and 2.2 < by_quality[1] / by_quality[0] < 3.8
    )
    assert (
        sample_doc_ids(unmerged, 7) == sampled_ids != sample_doc_ids(spark, 1, seed=1)
    )


def test_handles_edge_case_rows_and_sources(unmerged):
    excluded_rows = [
        (20, "left out", None, "unweighted"),
        (21, None, None, "empty"),
        (22, "not wanted", None, "zero"),
    ]
    docs = with_conflicting_columns(documents(unmerged, EDGE_CASE_ROWS + excluded_rows))
    weights_df = unmerged.createDataFrame(
        [(None, 1.0), ("empty", 9.0), ("zero", 0.0)], "source string, weight double"
    )
    mixed_df = DataMixture(weights_df, budget=5, max_epochs=2).apply(docs)
    assert mixed_df.columns[5:] == list(CONFLICTING_COLUMNS)
    assert_rows_equal(
        mixed_df, with_conflicting_columns(documents(unmerged, EDGE_CASE_ROWS * 2))
    )


def test_projected_plan_matches_full_plan_without_rescanning_text(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    mixture = DataMixture(assign_cyclic_weights(docs, [1]), budget=1.5, max_epochs=2)
    projected_df = mixture.plan(docs, keep=["doc_id", "key"])
    assert projected_df.columns == [
        "doc_id",
        "key",
        "size",
        "source_size",
        "target",
        "n_copies",
    ]
    assert (
        "EvalPython" not in projected_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(projected_df, mixture.plan(docs).select(projected_df.columns))


def test_noisy_text_has_lower_quality_than_prose(spark):
    docs = documents(
        spark, enumerate(["plain words in a row", "ab## cd$$", "go go go go", None])
    )
    assert [
        tuple(row[0]) for row in docs.select(word_count_and_quality()).collect()
    ] == [(5, 1), (2, 0.5), (4, 0.5), (0, 0)]
