"""Test blockwise prefix scans, interval operators and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, last, lead

from tests.comparing import assert_rows_equal
from tracetide.functions.time import floor_period_index
from tracetide.operators import intervals, scans
from tracetide.operators.components import connected_components


@pytest.fixture(scope="module")
def spans():
    rng = random.Random(1)
    starts = [(rng.choice([0, 0, 1, 2]), rng.randrange(-200, 200)) for _ in range(120)]
    rows = [
        (key, start, start + rng.choice([-1, 0, 1, 2, 3, 5, 10, 40]))
        for key, start in starts
    ]
    return rows + rows[:5] * 20


def make_intervals_df(spark, spans):
    null_bound_rows = [(0, None, 5), (1, 5, None)]
    return spark.createDataFrame(
        spans + null_bound_rows, "key int, start_time bigint, end_time bigint"
    )


@pytest.mark.parametrize("block_length", [1, 7, 10_000])
def test_prefix_scan_matches_window_functions_for_any_block_length(spark, block_length):
    rng = random.Random(block_length)
    rows = [
        (key, position, rng.randrange(-5, 9), rng.choice([None] * 6 + [position]))
        for key in range(3)
        for position in rng.sample(range(-90, 90), 1 + 30 * key)
    ]
    df = spark.createDataFrame(rows, "key int, place bigint, amount int, sparse int")
    actual_df = scans.prefix_scan(
        df,
        ["key"],
        ["place"],
        floor_period_index("place", block_length),
        so_far=scans.running_sum("amount"),
        total=scans.group_sum("amount"),
        known=scans.last_non_null("sparse"),
        before=scans.lag_value("amount"),
        after=scans.lead_value("amount"),
    )
    partition_window = Window.partitionBy("key")
    ordered_window = partition_window.orderBy("place")
    expected_df = df.select(
        "*",
        F.sum("amount").over(ordered_window),
        F.sum("amount").over(partition_window),
        last("sparse", ignorenulls=True).over(ordered_window),
        lag("amount").over(ordered_window),
        lead("amount").over(ordered_window),
    )
    assert_rows_equal(actual_df, expected_df)


def test_lower_median_is_exact_across_signs_and_magnitudes(spark):
    rng = random.Random(2)
    values = [-1e38, -3.0, -1e-30, 0.0, 1e-30, 1.0, 1.0000001, 2.0, 1e38]
    groups = {size: rng.choices(values, k=size) for size in range(1, 30)}
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key int, value double",
    )
    medians_df = scans.select_lower_median(
        df.groupBy("key", "value").count(), ["key"], "value"
    )
    assert sorted(medians_df.collect()) == [
        (key, median_low(group), key) for key, group in groups.items()
    ]


@pytest.mark.parametrize(
    ("gap", "slice_length"), [(0, 1), (0, 10), (3, 7), (3, 10_000)]
)
def test_merge_intervals_is_independent_of_slice_length(
    spark, spans, gap, slice_length
):
    expected = []
    for key, start, end in sorted(span for span in spans if span[1] < span[2]):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, merged_start, merged_end, count, max_length = expected.pop()
            expected.append(
                (
                    key,
                    merged_start,
                    max(merged_end, end),
                    count + 1,
                    max(max_length, end - start),
                )
            )
        else:
            expected.append((key, start, end, 1, end - start))
    df = make_intervals_df(spark, spans).selectExpr(
        "*", "1 AS n", "end_time - start_time AS longest"
    )
    assert_rows_equal(
        intervals.merge_intervals(df, ["key"], gap, ["n"], ["longest"], slice_length),
        expected,
    )


@pytest.mark.parametrize("slice_length", [7, 10_000])
def test_coverage_counts_active_intervals_at_every_timestamp(
    spark, spans, slice_length
):
    expected_depths = Counter(
        (key, timestamp) for key, start, end in spans for timestamp in range(start, end)
    )
    segments = intervals.compute_coverage(
        make_intervals_df(spark, spans), ["key"], slice_length
    ).collect()
    actual_depths = [
        ((key, timestamp), depth)
        for key, _, start, end, depth in segments
        for timestamp in range(start, end)
    ]
    assert sorted(actual_depths) == sorted(expected_depths.items())


@pytest.mark.parametrize("cell_length", [3, 10_000])
def test_each_colocation_is_found_exactly_once_even_in_skewed_cells(
    spark, spans, cell_length, monkeypatch
):
    monkeypatch.setattr(intervals, "_ARRIVALS_PER_LANE", 4)
    member_intervals = [
        (*span, member) for member, span in enumerate(spans) if span[1] < span[2]
    ]
    expected = [
        (a[0], a[3], b[3], max(a[1], b[1]), min(a[2], b[2]))
        for a, b in combinations(member_intervals, 2)
        if a[0] == b[0] and max(a[1], b[1]) < min(a[2], b[2])
    ]
    df = spark.createDataFrame(
        member_intervals, "place int, start_time bigint, end_time bigint, member int"
    )
    assert_rows_equal(
        intervals.find_colocation_intervals(df, "place", "member", cell_length),
        expected,
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(3).sample(range(-100, 100), 200)
    groups = [chain, list(range(1_000, 1_300)), [5_000, 5_001, 5_002]]
    edges = list(zip(chain, chain[1:])) + [(1_299, leaf) for leaf in groups[1]]
    edges += [(5_000, 5_001), (5_001, 5_002), (5_002, 5_000), (5_000, 5_002), (9, None)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert_rows_equal(
        components_df, [(node, min(group)) for group in groups for node in group]
    )
