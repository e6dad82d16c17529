"""Tests for model accuracy on held-out data and for prediction consistency after save and load."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from tests.comparing import assert_rows_equal, run_duckdb_query
from tests.made_up import record, to_spark, write_data_folder
from tracetide.functions.time import DAY, HOUR, SECOND
from tracetide.models.anomalies import compute_deviations
from tracetide.models.base import NoHistoryWarning
from tracetide.models.disk_io import DiskIoModel
from tracetide.models.forecasts import (
    ClusterLoadForecast,
    JobLoadForecast,
    build_cluster_examples,
    build_job_examples,
)
from tracetide.models.long_jobs import LongJobClassifier, build_early_examples
from tracetide.models.memory_limits import MemoryLimits, build_daily_peak_examples
from tracetide.models.workload_types import WorkloadTypes, compute_job_footprints
from tracetide.operators.grid import TickGrid
from tracetide.operators.loads import compute_cpu_loads
from tracetide.plans import learning
from tracetide.sources.tables import read_usage

CASES = {
    learning.cluster_load_forecast: learning.CLUSTER_FORECAST_CASES_SQL,
    learning.job_load_forecast: learning.JOB_FORECAST_CASES_SQL,
    learning.learned_memory_limits: learning.MEMORY_LIMIT_CASES_SQL,
    learning.impute_disk_io: learning.DISK_IO_CASES_SQL,
    learning.predict_long_jobs: learning.LONG_JOB_CASES_SQL,
    learning.job_usage_clusters: learning.JOB_FOOTPRINTS_SQL,
}


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_predictions_are_complete_and_finite_on_dirty_data(
    spark, two_week_hostile_dir, job
):
    rows = job(spark, two_week_hostile_dir).collect()
    assert rows
    assert all(math.isfinite(row[-1]) for row in rows)
    assert_rows_equal(
        [row[:-1] for row in rows], run_duckdb_query(two_week_hostile_dir, CASES[job])
    )


def test_cluster_forecast_beats_naive_baseline(spark, large_dir, tmp_path):
    result = learning.cluster_load_forecast(spark, large_dir, results_dir=str(tmp_path))
    pdf = result.toPandas()
    assert rmse(pdf.predicted_load - pdf.actual_load) < 0.85 * rmse(
        pdf.naive_load - pdf.actual_load
    )

    usage = read_usage(spark, large_dir)
    examples = build_cluster_examples(
        compute_cpu_loads(usage, TickGrid.covering(usage, 600)), 3_600
    )
    model = ClusterLoadForecast.load(str(tmp_path / "models/cluster_load"))
    assert_rows_equal(
        model.predict(examples.where(col("time_stamp") >= 11 * DAY)), result
    )


def test_job_forecast_beats_naive_baseline(spark, medium_dir):
    loads = (
        learning.job_load_forecast(spark, medium_dir)
        .drop("job_id", "time_stamp")
        .toPandas()
    )
    log_loads = np.log(0.01 + loads)
    assert loads.predicted_load.min() >= 0
    assert rmse(log_loads.predicted_load - log_loads.actual_load) < 0.97 * rmse(
        log_loads.naive_load - log_loads.actual_load
    )


def test_forecast_features_do_not_leak_future_data(spark):
    grid = TickGrid.between(0, 2 * 86_400, 600)
    is_target = col("time_stamp") == 40 * HOUR
    loads = grid.ticks(spark).selectExpr(
        "1L AS job_id", "time_stamp", "2 + sin(time_stamp) AS cpu_load"
    )

    def perturb_after(cutoff):
        return loads.withColumn(
            "cpu_load",
            when(col("time_stamp") > cutoff, 99.0).otherwise(col("cpu_load")),
        )

    cluster_dfs = [
        build_cluster_examples(series, 3_600)
        for series in (loads, perturb_after(39 * HOUR))
    ]
    assert_rows_equal(
        *[
            df.where(is_target).select("naive_load", *ClusterLoadForecast.FEATURES)
            for df in cluster_dfs
        ]
    )
    job_dfs = [
        build_job_examples(series, grid)
        for series in (loads, perturb_after(40 * HOUR - 1))
    ]
    assert_rows_equal(
        *[
            df.where(is_target).select("naive_load", *JobLoadForecast.FEATURES)
            for df in job_dfs
        ]
    )


def test_memory_limits_cover_most_peaks_without_overprovisioning(
    spark, large_dir, tmp_path
):
    result = learning.learned_memory_limits(spark, large_dir, results_dir=str(tmp_path))
    pdf = result.toPandas()
    assert (pdf.memory_limit >= pdf.actual_peak).mean() >= 0.93
    assert pdf.memory_limit.sum() <= 1.5 * pdf.actual_peak.sum()

    model = MemoryLimits.load(str(tmp_path / "models/memory_limits"))
    assert_rows_equal(
        model.predict(
            build_daily_peak_examples(read_usage(spark, large_dir)).where("day_no >= 9")
        ),
        result,
    )


def test_disk_io_model_beats_mean_baseline_and_handles_extreme_inputs(
    spark, medium_dir, tmp_path
):
    pdf = learning.impute_disk_io(
        spark, medium_dir, results_dir=str(tmp_path)
    ).toPandas()
    [(mean,)] = run_duckdb_query(
        medium_dir,
        f"SELECT avg(mean_disk_io_time) FROM task_usage WHERE start_time < {7 * DAY}",
    )
    held_out = pdf[np.isfinite(pdf.mean_disk_io_time)]
    assert rmse(held_out.predicted_io - held_out.mean_disk_io_time) < 0.7 * rmse(
        mean - held_out.mean_disk_io_time
    )

    edge_cases = to_spark(
        spark,
        [record(0, 1, cpu=value) for value in (None, math.nan, math.inf, -3e38, 3e38)],
    )
    predictions = (
        DiskIoModel.load(str(tmp_path / "models/disk_io")).predict(edge_cases).collect()
    )
    assert all(0 <= row.predicted_io < 1 for row in predictions)


def test_long_jobs_score_higher_than_short_jobs(spark, large_dir, tmp_path):
    pdf = learning.predict_long_jobs(
        spark, large_dir, results_dir=str(tmp_path)
    ).toPandas()
    assert pdf.long_score.between(0, 1).all()
    assert (
        np.greater.outer(
            pdf.long_score[pdf.is_long].values, pdf.long_score[~pdf.is_long].values
        ).mean()
        > 0.85
    )

    same_early_usage = [
        record(0, 300, job=1),
        record(9_000, 99_000, job=2),
        record(9_300, 9_600, job=2, cpu=0.01),
    ]
    model = LongJobClassifier.load(str(tmp_path / "models/long_jobs"))
    short, long = (
        model.predict(
            build_early_examples(to_spark(spark, same_early_usage), 300, 3_600)
        )
        .orderBy("job_id")
        .collect()
    )
    assert (short.is_long, long.is_long, short.long_score) == (
        False,
        True,
        long.long_score,
    )


def test_workload_clusters_are_compact_and_match_after_reload(
    spark, medium_dir, tmp_path
):
    result = learning.job_usage_clusters(spark, medium_dir, results_dir=str(tmp_path))
    pdf = result.toPandas()
    features = np.log(pdf[["n_records", "mean_cpu", "mean_memory", "mean_disk"]].values)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[pdf.cluster_no == i].mean(axis=0) for i in range(5)])
    distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.97
    assert (
        distances[np.arange(len(pdf)), pdf.cluster_no].sum()
        <= 0.45 * np.square(features).sum()
    )

    model = WorkloadTypes.load(str(tmp_path / "models/workload_types"))
    assert_rows_equal(
        model.predict(compute_job_footprints(read_usage(spark, medium_dir))), result
    )


def test_injected_anomalies_rank_first(spark, tmp_path):
    rng, rows = random.Random(8), []
    for job in range(6):
        for tick in range(400):
            cpu, memory, disk = (
                math.exp(math.sin(tick / 9) / 2 + rng.gauss(0, 0.03)) * 10**-job
                for _ in range(3)
            )
            # Multivariate anomaly: each value is normal on its own, but memory falls while CPU rises.
            memory = (
                10 ** (-2 * job) / memory if job == 2 and 68 <= tick < 74 else memory
            )
            disk = disk * 20 if job == 4 and 200 <= tick < 203 else disk
            metrics = {
                "cpu": cpu,
                "canonical_memory_usage": memory,
                "mean_local_disk_space": disk,
            }
            rows.append(
                record(300 * tick, 300 * tick + 300, job=job, machine=job, **metrics)
            )
    rows += [
        record(0, 900, job=0, machine=None, cpu=math.nan),
        record(None, 5, job=None),
    ]
    rows += [record(0, 300, job=9, machine=9)]
    episodes = learning.learned_usage_anomalies(
        spark, write_data_folder(tmp_path, task_usage=rows)
    )
    episodes = episodes.where("episode_rank <= 2")
    injected = [(2, 68 * 300 * SECOND, 6), (4, 200 * 300 * SECOND, 3)]
    expected = [(kind, *episode) for kind in ("job", "machine") for episode in injected]
    assert_rows_equal(
        episodes.select("kind", "series_id", "first_tick", "n_ticks"), expected
    )
    assert_rows_equal(
        episodes.where("series_id = 4").select("leading_resource"), [("disk",)] * 2
    )


def test_anomaly_ranking_includes_short_jobs_and_ignores_missing_values(
    spark, tmp_path
):
    def make_job_records(job, n_ticks, outlier_tick, **overrides):
        return [
            record(
                300 * tick,
                300 * tick + 300,
                job=job,
                machine=None,
                **(overrides if tick == outlier_tick else {}),
            )
            for tick in range(n_ticks)
        ]

    rows = [
        row
        for job in range(150)
        for row in make_job_records(job, 60, job % 60, mean_cpu_usage=10.0 + job)
    ]
    rows += make_job_records(150, 5, 2, mean_cpu_usage=50.0) + make_job_records(
        151, 60, 9, mean_local_disk_space=None
    )
    episodes = learning.learned_usage_anomalies(
        spark, write_data_folder(tmp_path, task_usage=rows)
    )
    ranked = episodes.orderBy(desc("severity")).collect()
    assert [episode.episode_rank for episode in ranked] == list(range(1, 152))
    assert sorted(episode.series_id for episode in ranked) == list(range(151))


def test_missing_value_affects_only_its_own_resource(spark):
    rows = [
        record(0, 600),
        record(0, 300, task=1),
        record(300, 600, task=1, mean_local_disk_space=None),
    ]
    rows += [record(600, 900, cpu=2.0, mean_local_disk_space=math.nan)]
    actual = compute_deviations(
        to_spark(spark, rows), TickGrid.between(0, 900, 300), "job_id"
    ).select("cpu", "memory", "disk")
    assert_rows_equal(actual, [(0.0, 0.0, 0.0), (0.0, 0.0, 0.0), (0.0, 0.0, None)])


def test_models_warn_on_insufficient_training_data(spark):
    usage = to_spark(spark, [record(0, 300)])
    with pytest.warns(NoHistoryWarning):
        assert DiskIoModel.fit(usage.limit(0)).predict(usage).first().predicted_io == 0
    assert DiskIoModel.fit(usage).predict(usage).first().predicted_io == 1
    examples = build_early_examples(usage, 300, 3_600)
    with pytest.warns(NoHistoryWarning):
        assert (
            LongJobClassifier.fit(examples).predict(examples).first().long_score
            == 1 / 3
        )
