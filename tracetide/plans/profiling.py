"""Jobs that profile the metrics and assess the data quality of the time series built from them."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tracetide.operators import quality
from tracetide.operators.correlations import pairwise_correlations
from tracetide.operators.grid import TickGrid
from tracetide.plans import defaults, sql
from tracetide.plans.records import DEDUP_USAGE_RECORDS_SQL
from tracetide.schema import METRICS
from tracetide.sources.tables import read_usage


def metric_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each metric by day to show when values are null, zero or out of range."""
    return quality.metric_completeness(read_usage(spark, data_dir))


METRIC_COMPLETENESS_SQL = f"""
SELECT {sql.period_no("start_time", 86_400)} AS day_no, metric, count(*) AS n_records,
    count(*) - count(reading) AS n_null, count(*) FILTER (NOT isfinite(reading)) AS n_nonfinite,
    count(*) FILTER (reading = 0) AS n_zero, min({sql.finite_or_null("reading")}) AS min_value,
    avg({sql.finite_or_null("reading")}) AS mean_value, max({sql.finite_or_null("reading")}) AS max_value
FROM task_usage UNPIVOT INCLUDE NULLS (reading FOR metric IN ({sql.format_each("{0}", METRICS)}))
GROUP BY day_no, metric
"""


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the 15 metrics over all records."""
    return pairwise_correlations(read_usage(spark, data_dir), METRICS)


METRIC_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS metric_a, '{b}' AS metric_b, count(*) AS n_records,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM task_usage WHERE isfinite({a}) AND isfinite({b})"""
    for a, b in combinations(METRICS, 2)
)


def sampling_loss_by_step(
    spark: SparkSession, data_dir: str, *, steps_s: Sequence[int] = defaults.ALL_STEPS_S
) -> DataFrame:
    """Compare candidate sampling steps by missed records, missed jobs and error in total CPU time."""
    return quality.compute_sampling_loss(read_usage(spark, data_dir), steps_s)


SAMPLING_LOSS_BY_STEP_SQL = " UNION ALL ".join(
    f"""SELECT {step_s} AS step_s, count(*) AS n_records, count(*) FILTER (hits = 0) AS n_missed_records,
        count(DISTINCT job_id) - count(DISTINCT job_id) FILTER (hits > 0) AS n_missed_jobs,
        coalesce(sum({sql.CPU_TIME}), 0) / 1e6 AS true_cpu_seconds,
        coalesce(sum({sql.finite_or_null("mean_cpu_usage")} * hits * {step_s}), 0) AS sampled_cpu_seconds
    FROM (
        SELECT *, (SELECT count(*) FROM ({sql.grid(step_s)}) WHERE {sql.IS_ACTIVE}) AS hits
        FROM task_usage WHERE start_time < end_time
    )"""
    for step_s in defaults.ALL_STEPS_S
)


def lateness_loss_by_limit(
    spark: SparkSession,
    data_dir: str,
    *,
    limits_s: Sequence[int] = (0, 300, 3_600, 21_600, 86_400),
) -> DataFrame:
    """Compare allowed lateness thresholds for streaming by the number of late records and their share of CPU time."""
    return quality.compute_lateness_loss(read_usage(spark, data_dir), limits_s)


LATENESS_LOSS_BY_LIMIT_SQL = " UNION ALL ".join(
    f"""SELECT {limit_s} AS lateness_s, count(*) AS n_records, count(*) FILTER (late) AS n_late_records,
        coalesce(sum({sql.CPU_TIME}) FILTER (late), 0) / nullif(sum({sql.CPU_TIME}), 0) AS late_cpu_share
    FROM (
        SELECT *, (SELECT max(start_time) FROM task_usage WHERE file_no < own.file_no) - start_time > {limit_s}e6
            AS late
        FROM task_usage own WHERE start_time < end_time
    )"""
    for limit_s in (0, 300, 3_600, 21_600, 86_400)
)


def repeat_inflation_series(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.STEP_S
) -> DataFrame:
    """Measure how much duplicate records inflate the cluster's CPU load at each tick."""
    usage = read_usage(spark, data_dir)
    return quality.compute_duplicate_inflation(usage, TickGrid.covering(usage, step_s))


REPEAT_INFLATION_SERIES_SQL = f"""
SELECT *, cpu_load / nullif(clean_load, 0) AS inflation
FROM ({sql.loads_query(defaults.STEP_S)}) LEFT JOIN (
    SELECT time_stamp, sum({sql.finite_or_null("mean_cpu_usage")}) AS clean_load
    FROM ({sql.grid(defaults.STEP_S)}) JOIN ({DEDUP_USAGE_RECORDS_SQL}) ON {sql.IS_ACTIVE} GROUP BY ALL
) USING (time_stamp)
"""
