"""Approximate jobs that trade a stated error for speed. The SQL after each job gives exact data to validate it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tracetide.operators import estimates, similarity
from tracetide.operators.grid import TickGrid
from tracetide.plans import defaults, sql
from tracetide.schema import METRICS
from tracetide.sources.results import Results
from tracetide.sources.sinks import write_versioned_table
from tracetide.sources.tables import read_usage


def approx_distinct_per_day(
    spark: SparkSession,
    data_dir: str,
    *,
    spans_days: Sequence[int] = (1, 7),
    results_dir: str | None = None,
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct job, task and machine counts per rolling window."""
    path = Results.at(spark, results_dir, data_dir).table("daily_sketches")
    sketches = write_versioned_table(
        estimates.daily_sketches(read_usage(spark, data_dir)), path
    )
    return estimates.estimate_rolling_distinct_counts(sketches, spans_days)


EXACT_DISTINCT_COUNTS_SQL = f"""
WITH records AS (SELECT *, {sql.period_no("start_time", 86_400)} AS own_day FROM task_usage)
SELECT day_no, span_days, count(*) AS n_records, count(DISTINCT job_id) AS n_jobs,
    count(DISTINCT job_id || '/' || task_index) AS n_tasks, count(DISTINCT machine_id) AS n_machines
FROM (SELECT DISTINCT own_day AS day_no, unnest([1, 7]) AS span_days FROM records)
JOIN records ON own_day BETWEEN day_no - span_days + 1 AND day_no GROUP BY ALL
"""


def approx_metric_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate the quantiles of each metric over the whole trace."""
    return estimates.estimate_metric_quantiles(read_usage(spark, data_dir), percents)


FINITE_READINGS_SQL = sql.format_each(
    "SELECT '{0}' AS metric, list({0}) AS readings FROM task_usage WHERE isfinite({0})",
    METRICS,
    " UNION ALL ",
)


def approx_series_percentile_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (50, 90, 99),
    step_s: int = defaults.STEP_S,
) -> DataFrame:
    """Estimate the median and upper percentiles of CPU usage across running tasks at each tick."""
    usage = read_usage(spark, data_dir)
    return estimates.estimate_cpu_percentile_bands(
        usage, TickGrid.covering(usage, step_s), percents
    )


CPU_READINGS_AT_TICKS_SQL = f"""
SELECT time_stamp, list(mean_cpu_usage) FILTER (isfinite(mean_cpu_usage)) AS readings
FROM ({sql.grid(defaults.STEP_S)}) LEFT JOIN task_usage ON {sql.IS_ACTIVE} GROUP BY ALL
"""


def approx_similar_jobs(
    spark: SparkSession, data_dir: str, *, n_similar: int = 5, min_hours: int = 6
) -> DataFrame:
    """Find the approximate nearest neighbours of each long-running job by daily CPU profile."""
    return similarity.find_similar_jobs(
        similarity.build_daily_profiles(read_usage(spark, data_dir), min_hours),
        n_similar,
    )


CPU_TIME_BY_HOUR_SQL = f"""
SELECT job_id, ({sql.period_no("start_time", 3_600)} % 24 + 24) % 24 AS hour_of_day, sum({sql.CPU_TIME}) AS cpu_time
FROM {sql.VALID_JOB_RECORDS} WHERE isfinite(mean_cpu_usage) AND mean_cpu_usage > 0 GROUP BY ALL
"""
