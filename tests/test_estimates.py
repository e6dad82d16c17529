"""Tests comparing sketches, nearest-neighbour search and sampling with exact results."""

import math

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, run_duckdb_query
from tests.made_up import record, to_spark
from tracetide.operators import estimates, records, similarity
from tracetide.operators.correlations import pairwise_correlations
from tracetide.operators.grid import TickGrid
from tracetide.plans import estimates as jobs
from tracetide.plans.records import TASK_SIZES_SQL, sample_whole_tasks


def assert_percentile_ranks(values, n_values, estimated, percentiles, slack):
    values = np.array(values or [], dtype=float)
    assert n_values == len(values)
    if not n_values:
        assert set(estimated) == {None}
        return
    assert estimated == sorted(estimated)
    for estimate, percentile in zip(estimated, percentiles, strict=True):
        assert estimate in values
        assert (values <= estimate).mean() >= percentile / 100 - slack
        assert (values < estimate).mean() <= percentile / 100 + slack


@pytest.mark.parametrize("data", ["large_dir", "hostile_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_rows = run_duckdb_query(data_dir, jobs.EXACT_DISTINCT_COUNTS_SQL)
    approx_rows = jobs.approx_distinct_per_day(spark, data_dir).collect()
    for approx_row, exact_row in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


@pytest.mark.parametrize("data", ["large_dir", "hostile_dir", "empty_dir"])
def test_metric_quantile_rank_error_is_within_a_tenth_of_a_percent(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    values_by_metric = dict(run_duckdb_query(data_dir, jobs.FINITE_READINGS_SQL))
    for metric, n_values, *estimated in jobs.approx_metric_quantiles(
        spark, data_dir
    ).collect():
        assert_percentile_ranks(
            values_by_metric.pop(metric),
            n_values,
            estimated,
            (25, 50, 75, 90, 99),
            slack=0.001,
        )
    assert not values_by_metric


def test_metric_without_finite_values_has_null_quantiles(spark):
    quantiles_df = estimates.estimate_metric_quantiles(
        to_spark(spark, [record(0, 1, cpi=math.nan, mai=2.0)]), [50]
    )
    assert_rows_equal(
        quantiles_df.filter("metric IN ('cpi', 'mai')"),
        [("cpi", 0, None), ("mai", 1, 2.0)],
    )


@pytest.mark.parametrize("data", ["medium_dir", "hostile_dir"])
def test_percentile_band_rank_error_is_within_half_a_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    values_by_tick = dict(run_duckdb_query(data_dir, jobs.CPU_READINGS_AT_TICKS_SQL))
    for tick, n_values, *estimated in jobs.approx_series_percentile_bands(
        spark, data_dir
    ).collect():
        assert_percentile_ranks(
            values_by_tick.pop(tick), n_values, estimated, (50, 90, 99), slack=0.005
        )
    assert not values_by_tick


def test_percentile_bands_are_accurate_for_tick_with_many_records(spark):
    usage_df = spark.range(400_000).selectExpr(
        "0L AS start_time", "1L AS end_time", "float(id) AS mean_cpu_usage"
    )
    [(_, n_values, *estimated)] = estimates.estimate_cpu_percentile_bands(
        usage_df, TickGrid(0, 1, 1), (50, 90, 99)
    ).collect()
    assert_percentile_ranks(
        range(400_000), n_values, estimated, (50, 90, 99), slack=0.005
    )


def test_correlations_are_numerically_stable_with_large_offsets(spark):
    noise = np.random.default_rng(5).normal(size=(2, 30_000))
    a, b = 1e9 + noise[0], -1e9 + noise[0] + noise[1]
    rows = [*zip(a.tolist(), b.tolist()), (1e30, None), (math.inf, 1.0)]
    correlations_df = pairwise_correlations(
        spark.createDataFrame(rows, "a double, b double"), ["a", "b"]
    )
    assert_rows_equal(
        correlations_df,
        [("a", "b", 30_000, float(np.corrcoef(a, b)[0, 1]))],
        tolerance=1e-7,
    )


def compute_recall(rows, vectors, k):
    """Return recall@k, after checking each job's neighbour count and the reported cosine similarities."""
    job_ids = list(vectors)
    unit_vectors = np.array(
        [vectors[job_id] / np.linalg.norm(vectors[job_id]) for job_id in job_ids]
    )
    index_by_id = {job_id: index for index, job_id in enumerate(job_ids)}
    cosines = unit_vectors @ unit_vectors.T
    n_neighbours = min(k, len(job_ids) - 1)
    np.fill_diagonal(cosines, -2)
    kth_similarity = np.sort(cosines, axis=1)[:, -n_neighbours]
    assert sorted(row.job_id for row in rows) == sorted(job_ids * n_neighbours)
    assert len({row[:2] for row in rows}) == len(rows)
    assert [row.similarity for row in rows] == pytest.approx(
        [cosines[index_by_id[row[0]], index_by_id[row[1]]] for row in rows]
    )
    return np.mean(
        [
            row.similarity >= kth_similarity[index_by_id[row.job_id]] - 1e-6
            for row in rows
        ]
    )


def search(spark, vectors, **options):
    unit_vectors = [
        (job_id, (vector / np.linalg.norm(vector)).tolist())
        for job_id, vector in vectors.items()
    ]
    profiles_df = spark.createDataFrame(
        unit_vectors, "job_id bigint, vector array<double>"
    )
    return similarity.find_similar_jobs(profiles_df, 5, **options).collect()


@pytest.mark.parametrize("data", ["large_dir", "hostile_dir"])
def test_similar_jobs_recall_is_at_least_95_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    vectors = {}
    for job_id, hour, cpu_time in run_duckdb_query(data_dir, jobs.CPU_TIME_BY_HOUR_SQL):
        vectors.setdefault(job_id, np.zeros(24))[hour] += cpu_time
    eligible_vectors = {
        job_id: vector
        for job_id, vector in vectors.items()
        if np.count_nonzero(vector) >= 6
    }
    assert (
        compute_recall(
            jobs.approx_similar_jobs(spark, data_dir).collect(), eligible_vectors, 5
        )
        >= 0.95
    )


def test_zero_tolerance_search_has_full_recall_with_many_duplicates_and_small_tiles(
    spark,
):
    distinct_vectors = np.random.default_rng(6).random((1_000, 4))
    vectors = dict(
        enumerate(
            [
                *distinct_vectors,
                *[distinct_vectors[0] * scale for scale in range(2, 500)],
            ]
        )
    )
    assert (
        compute_recall(search(spark, vectors, tolerance=0, tile_size=32), vectors, 5)
        == 1
    )


def test_comparison_count_scales_near_linearly_for_random_profiles(spark):
    comparisons_per_job = []
    for n_jobs in (2_000, 8_000):
        vectors = dict(enumerate(np.random.default_rng(7).random((n_jobs, 24))))
        n_compared = spark.sparkContext.accumulator(0)
        assert (
            compute_recall(search(spark, vectors, n_compared=n_compared), vectors, 5)
            >= 0.95
        )
        comparisons_per_job.append(n_compared.value / n_jobs)
    assert comparisons_per_job[1] < 1.7 * comparisons_per_job[0]


def test_single_job_has_no_neighbours(spark):
    assert search(spark, {1: np.ones(24)}) == []


def test_sample_keeps_all_records_of_ten_percent_of_tasks(spark, large_dir):
    all_tasks = set(run_duckdb_query(large_dir, TASK_SIZES_SQL))
    sampled_tasks = set(sample_whole_tasks(spark, large_dir).collect())
    assert sampled_tasks <= all_tasks
    assert abs(len(sampled_tasks) - len(all_tasks) / 10) <= 3 + 1.5 * math.sqrt(
        len(all_tasks)
    )


def test_task_sampling_is_independent_of_other_records(spark):
    base_df = spark.range(10_000).selectExpr("7L AS job_id", "id AS task_index")
    superset_df = spark.range(40_000, numPartitions=3).selectExpr(
        "7L AS job_id", "nullif(id div 2, 15000) AS task_index"
    )
    sampled_tasks = set(records.sample_tasks(base_df, 0.1).collect())
    assert abs(len(sampled_tasks) - 1_000) <= 150
    assert sampled_tasks == {
        task
        for task in records.sample_tasks(superset_df, 0.1).collect()
        if task.task_index < 10_000
    }
