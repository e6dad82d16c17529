"""Reports on cluster workload characteristics and per-job resource usage."""

from pyspark.sql import DataFrame, SparkSession

from tracetide.functions.time import SECOND
from tracetide.operators import workload
from tracetide.plans import sql
from tracetide.sources.tables import read_usage


def job_resource_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU and memory hours per job, with individual and cumulative shares of total CPU usage."""
    return workload.compute_resource_hours(read_usage(spark, data_dir))


JOB_RESOURCE_HOURS_SQL = f"""
SELECT *, cpu_hours / nullif(sum(cpu_hours) OVER (), 0) AS cpu_share,
    sum(cpu_hours) OVER (ORDER BY cpu_hours DESC) / nullif(sum(cpu_hours) OVER (), 0) AS cumulative_share
FROM (
    SELECT job_id, sum(end_time - start_time) / 3600e6 AS record_hours,
        coalesce(sum({sql.CPU_TIME}), 0) / 3600e6 AS cpu_hours,
        coalesce(sum({sql.finite_or_null("canonical_memory_usage")} * (end_time - start_time)), 0) / 3600e6 AS memory_hours
    FROM {sql.VALID_JOB_RECORDS} GROUP BY job_id
)
"""


def top_jobs_per_day(
    spark: SparkSession, data_dir: str, *, n_jobs: int = 10
) -> DataFrame:
    """Return the top ``n_jobs`` jobs of each day, ranked by CPU time."""
    return workload.top_jobs_per_day(read_usage(spark, data_dir), n_jobs)


TOP_JOBS_PER_DAY_SQL = f"""
WITH pieces AS (
    SELECT *, unnest(generate_series(
        {sql.period_no("start_time", 86_400)}, {sql.period_no("end_time - 1", 86_400)}
    )) AS day_no
    FROM {sql.VALID_JOB_RECORDS} WHERE isfinite(mean_cpu_usage)
), days AS (
    SELECT day_no, job_id, count(*) AS n_records,
        sum(mean_cpu_usage * (least(end_time, (day_no + 1) * 86400e6) - greatest(start_time, day_no * 86400e6)))
            / 1e6 AS cpu_seconds
    FROM pieces GROUP BY ALL
)
SELECT day_no, row_number() OVER (PARTITION BY day_no ORDER BY cpu_seconds DESC, job_id)::INT AS job_rank, job_id,
    cpu_seconds, n_records
FROM days QUALIFY job_rank <= 10
"""


def job_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket jobs by task count and duration, and compute the job count and CPU hours of each bucket."""
    return workload.compute_size_distribution(read_usage(spark, data_dir))


JOB_SIZE_DISTRIBUTION_SQL = f"""
SELECT pow(2, floor(log2(width)))::BIGINT AS tasks_class, pow(2, floor(log2(seconds)))::BIGINT AS seconds_class,
    count(*) AS n_jobs, sum(n_records)::BIGINT AS n_records, coalesce(sum(cpu_time), 0) / 3600e6 AS cpu_hours
FROM (
    SELECT count(DISTINCT task_index) AS width, greatest((max(end_time) - min(start_time)) / 1e6, 1) AS seconds,
        count(*) AS n_records, sum({sql.CPU_TIME}) AS cpu_time
    FROM {sql.VALID_JOB_RECORDS} WHERE task_index IS NOT NULL GROUP BY job_id
) GROUP BY ALL
"""


def job_arrivals_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, ended and active jobs per hour."""
    return workload.count_arrivals_departures(read_usage(spark, data_dir))


JOB_ARRIVALS_DEPARTURES_SQL = f"""
WITH lives AS (
    SELECT {sql.period_no("min(start_time)", 3_600)} AS first_hour,
        {sql.period_no("max(end_time) - 1", 3_600)} AS last_hour
    FROM {sql.VALID_JOB_RECORDS} GROUP BY job_id
)
SELECT hour_no, count(*) FILTER (first_hour = hour_no) AS n_started, count(*) FILTER (last_hour = hour_no) AS n_ended,
    count(first_hour) AS n_alive
FROM (SELECT unnest(generate_series(min(first_hour), max(last_hour))) AS hour_no FROM lives)
LEFT JOIN lives ON hour_no BETWEEN first_hour AND last_hour GROUP BY hour_no
"""


def job_memory_slack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare assigned and used memory per job to find overprovisioning and overruns."""
    return workload.compute_memory_slack(read_usage(spark, data_dir))


JOB_MEMORY_SLACK_SQL = f"""
SELECT job_id, sum(assigned * hours) AS assigned_hours, sum(used * hours) AS used_hours,
    sum(greatest(assigned - used, 0) * hours) AS slack_hours, used_hours / nullif(assigned_hours, 0) AS use_ratio,
    count(*) FILTER (isfinite(max_mem_usage) AND max_mem_usage > assigned) AS n_overruns
FROM (
    SELECT *, assignment_memory::DOUBLE AS assigned, canonical_memory_usage::DOUBLE AS used,
        (end_time - start_time) / 3600e6 AS hours
    FROM {sql.VALID_JOB_RECORDS}
) WHERE isfinite(assigned) AND isfinite(used) GROUP BY job_id
"""


def job_memory_trend(
    spark: SparkSession, data_dir: str, *, min_span_s: int = 21_600
) -> DataFrame:
    """Fit a linear trend to the memory usage of each long-running job to detect memory leaks."""
    return workload.fit_memory_trend(read_usage(spark, data_dir), min_span_s)


JOB_MEMORY_TREND_SQL = """
SELECT job_id, count(*) AS n_records, regr_slope(memory, days) AS slope_per_day,
    regr_intercept(memory, days) AS start_level,
    CASE WHEN count(DISTINCT memory) > 1 THEN regr_r2(memory, days) END AS r_squared
FROM (
    SELECT job_id, canonical_memory_usage::DOUBLE AS memory,
        (start_time - min(start_time) OVER (PARTITION BY job_id)) / 86400e6 AS days
    FROM task_usage WHERE job_id IS NOT NULL AND start_time IS NOT NULL AND isfinite(canonical_memory_usage)
) GROUP BY job_id HAVING max(days) >= 0.25
"""


def periodic_jobs(
    spark: SparkSession, data_dir: str, *, pause_s: int = 600, min_bursts: int = 5
) -> DataFrame:
    """Find jobs with recurring bursts of activity and flag those that recur at a fixed period."""
    return workload.periodic_jobs(read_usage(spark, data_dir), pause_s, min_bursts)


PERIODIC_JOBS_SQL = f"""
WITH bursts AS (
    SELECT job_id, min(start_time) - lag(min(start_time)) OVER (PARTITION BY job_id ORDER BY island) AS gap
    FROM ({sql.islands_query("job_id", 600 * SECOND)}) GROUP BY job_id, island
), periods AS (
    SELECT job_id, count(*) AS n_bursts, list_sort(list(gap), 'ASC', 'NULLS LAST')[count(*) // 2] AS period_us
    FROM bursts GROUP BY job_id HAVING n_bursts >= 5
)
SELECT job_id, n_bursts, period_us, count(*) FILTER (abs(gap - period_us) <= period_us / 10) AS n_regular,
    5 * n_regular >= 4 * (n_bursts - 1) AS is_periodic
FROM periods JOIN bursts USING (job_id) GROUP BY job_id, n_bursts, period_us
"""


def job_survival_curve(
    spark: SparkSession, data_dir: str, *, margin_s: int = 300
) -> DataFrame:
    """Estimate the Kaplan-Meier curve of job durations, right-censoring jobs still running at the end of the trace."""
    return workload.estimate_survival_curve(
        read_usage(spark, data_dir), margin_s * SECOND
    )


JOB_SURVIVAL_CURVE_SQL = f"""
WITH jobs AS (
    SELECT (max(end_time) - min(start_time)) // 1000000 AS duration_s,
        max(max(end_time)) OVER () - max(end_time) < 300e6 AS censored
    FROM {sql.VALID_JOB_RECORDS} GROUP BY job_id QUALIFY min(start_time) - min(min(start_time)) OVER () >= 300e6
), counts AS (
    SELECT duration_s, (sum(count(*)) OVER (ORDER BY duration_s DESC))::BIGINT AS n_at_risk,
        count(*) FILTER (NOT censored) AS n_finished, count(*) FILTER (censored) AS n_censored
    FROM jobs GROUP BY duration_s
)
SELECT *, product(1 - n_finished / n_at_risk) OVER (ORDER BY duration_s) AS survival FROM counts
"""
