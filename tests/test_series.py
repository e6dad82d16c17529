"""Tests for series, bounds and totals on small datasets with hand-computed expected values."""

import math

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal
from tests.made_up import HANDWRITTEN_RECORDS, record, to_spark
from tracetide.functions.records import sums
from tracetide.functions.time import SECOND
from tracetide.operators import jobs, records, series
from tracetide.operators.grid import TickGrid
from tracetide.operators.repair import fill_gaps
from tracetide.schema import SERIES_METRICS
from tracetide.sources.tables import read_usage


@pytest.fixture(scope="module")
def usage(spark):
    return to_spark(spark, HANDWRITTEN_RECORDS)


def collect_cpu_by_second(df):
    return {row.time_stamp // SECOND: row.mean_cpu_usage for row in df.collect()}


def compute_cpu_series(spark, rows, step_s=300):
    usage = to_spark(spark, rows)
    return collect_cpu_by_second(
        series.build_resource_series(usage, TickGrid.covering(usage, step_s))
    )


def test_cluster_series_samples_half_open_intervals(usage):
    result = series.build_resource_series(usage, TickGrid.covering(usage, 300))
    assert_rows_equal(
        result.selectExpr(
            "time_stamp div 1000000", "mean_cpu_usage", "mean_disk_io_time"
        ),
        [
            (600, 0.75, 0.125),
            (900, 1.0, 0.25),
            (1200, 6.0, None),
            (1500, None, None),
            (1800, 0.125, None),
        ],
    )


def test_job_series_includes_every_grid_tick(usage):
    grid = TickGrid.covering(usage, 300)
    job_cpu = collect_cpu_by_second(
        series.build_resource_series(records.filter_by_job(usage, 1), grid)
    )
    assert job_cpu == {600: 0.5, 900: 1.0, 1200: 2.0, 1500: None, 1800: None}
    assert collect_cpu_by_second(
        series.build_resource_series(records.filter_by_job(usage, 404), grid)
    ) == dict.fromkeys(job_cpu)


@pytest.mark.parametrize(
    "step_s", [0, -600, 0.5, 600.5, math.nan, math.inf, "600", None, True]
)
def test_step_must_be_a_positive_whole_number_of_seconds(usage, step_s):
    with pytest.raises(ValueError, match="positive whole number"):
        TickGrid.covering(usage, step_s)


def test_step_longer_than_trace_produces_one_tick(spark):
    assert compute_cpu_series(spark, HANDWRITTEN_RECORDS, step_s=10**9) == {600: 0.75}


def test_grid_bounds_are_truncated_toward_zero_to_whole_seconds(spark):
    assert compute_cpu_series(spark, [record(600.9, 1200.9)]) == {600: None, 900: 1.0}
    assert compute_cpu_series(spark, [record(-300.9, 1)]) == {-300: 1.0, 0: 1.0}


def test_timestamps_beyond_32_bits_compare_numerically(spark):
    assert compute_cpu_series(spark, [record(2100, 2400)]) == {2100: 1.0}


def test_invalid_intervals_set_grid_bounds_but_are_never_active(spark):
    invalid_records = [
        record(0, None),
        record(None, 900),
        record(600, 300),
        record(300, 300),
    ]
    assert compute_cpu_series(spark, invalid_records) == {0: None, 300: None, 600: None}


def test_extreme_timestamps_do_not_overflow_with_explicit_range(spark):
    always_active = record(0, 0, start_time=-(2**63), end_time=2**63 - 1)
    never_active = record(0, 0, start_time=2**63 - 1, end_time=-(2**63))
    for step_s in (100, 300):
        result = series.build_resource_series(
            to_spark(spark, [always_active, never_active]),
            TickGrid.between(-300, 300, step_s),
        )
        assert collect_cpu_by_second(result) == dict.fromkeys(
            range(-300, 300, step_s), 1.0
        )


def test_totals_count_non_null_values_including_duplicates(usage):
    totals = jobs.totals(records.filter_by_job(usage, 2), ["file_no"])
    assert_rows_equal(
        totals.select(
            "file_no",
            "n_task_index",
            "n_machine_id",
            "mean_cpu_usage",
            "mean_disk_io_time",
        ),
        [(0, 2, 1, 8.25, 0.5), (1, 2, 2, 20.0, 1.0), (2, 1, 1, 0.125, None)],
    )


def test_catalog(usage):
    assert_rows_equal(
        jobs.catalog(usage), [(1, 3, 900 / 86_400), (2, 5, 1_500 / 86_400)]
    )


def test_unknown_fill_policy_is_rejected(usage):
    with pytest.raises(ValueError, match="choose policies"):
        fill_gaps(usage, ["backward"])


def test_job_series_sum_to_cluster_series(spark, hostile_dir):
    usage = read_usage(spark, hostile_dir)
    grid = TickGrid.covering(usage, 420)
    summed = (
        series.sum_by_tick(usage, grid, ["job_id"])
        .groupBy("time_stamp")
        .agg(*sums(SERIES_METRICS))
    )
    assert_rows_equal(summed, series.sum_by_tick(usage, grid).drop("n_records"))


def test_multi_step_series_supports_non_divisible_steps(usage):
    combined = series.build_multi_step_series(usage, [70, 300, 1_100])
    for step_s in (70, 300, 1_100):
        expected = series.build_resource_series(usage, TickGrid.covering(usage, step_s))
        assert_rows_equal(
            combined.filter(col("step_s") == step_s).drop("step_s"), expected
        )


def test_step_function_retains_precision_after_large_value(spark):
    tiny, huge = 2.0**-40, 2.0**120
    rows = [
        record(0, 400, cpu=tiny),
        record(100, 200, cpu=huge),
        record(300, 500, cpu=0.0),
    ]
    rows += [record(600, 700, cpu=math.nan)]
    segments = (
        series.build_step_function(to_spark(spark, rows), ["mean_cpu_usage"])
        .orderBy("valid_from")
        .collect()
    )
    assert [segment.mean_cpu_usage for segment in segments] == [
        tiny,
        huge,
        tiny,
        tiny,
        0.0,
        None,
        None,
    ]
    assert [segment.n_records for segment in segments] == [1, 2, 1, 2, 1, 0, 1]
