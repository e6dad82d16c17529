"""Tests for skewed joins: one source or duplicate group has most rows and the other side is too large to broadcast."""

import pytest
from pyspark.sql.functions import create_map, lit

from tests.comparing import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns
from tests.metering import metered
from tracetide.llm.mixing import DataMixture, assign_cyclic_weights
from tracetide.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tracetide.operators import joins
from tracetide.session import create_child_session

N_ROWS, N_HOT, N_OTHER_GROUPS = 6_000, 4_000, 200


@pytest.fixture
def crowded(spark):
    """Return skewed documents with the group name as text and source. AQE is off so Spark cannot split hot keys."""
    session = create_child_session(
        spark,
        {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": "false"},
    )
    group_expr = f"concat('group', if(id < {N_HOT}, -1, id % {N_OTHER_GROUPS}))"
    return session.range(0, N_ROWS, 1, 2).selectExpr(
        "id AS doc_id", f"{group_expr} AS text", f"{group_expr} AS source"
    )


@pytest.fixture
def spread(spark, monkeypatch, tmp_path):
    """Return a helper that builds and collects a DataFrame, asserting every task gets under half the hot key's rows."""

    def collect_and_check_skew(build_df):
        monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 100)
        monkeypatch.setattr(joins, "MAX_ROWS_PER_SALT", 100)
        with metered(spark, tmp_path) as metrics:
            rows = build_df().collect()
        assert metrics.most_in_a_task < N_HOT / 2
        return rows

    return collect_and_check_skew


def test_mixing_salts_hot_source_and_matches_broadcast_join(crowded, spread):
    docs = with_conflicting_columns(crowded).withColumns(
        {"_salt": create_map("doc_id", "text"), "_n_salts": lit(0)}
    )
    mixture = DataMixture(
        assign_cyclic_weights(docs, [100, *[0.2] * N_OTHER_GROUPS]),
        budget=1.5,
        max_epochs=2,
    )
    broadcast_result = mixture.apply(docs).collect()
    assert N_HOT < sum(row.doc_id < N_HOT for row in broadcast_result) < 2 * N_HOT
    assert sorted(spread(lambda: mixture.apply(docs))) == sorted(broadcast_result)


def test_find_near_duplicate_groups_salts_hot_group(crowded, spread):
    components = spread(
        lambda: find_near_duplicate_groups(crowded).select("doc_id", "component_id")
    )
    assert_rows_equal(
        components,
        [(n, 0 if n < N_HOT else N_HOT + n % N_OTHER_GROUPS) for n in range(N_ROWS)],
    )


def test_drop_near_duplicates_salts_hot_group(crowded, spread):
    deduplicated = spread(lambda: drop_near_duplicates(crowded))
    assert sorted(row.doc_id for row in deduplicated) == [
        0,
        *range(N_HOT, N_HOT + N_OTHER_GROUPS),
    ]
