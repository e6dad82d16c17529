"""Reports on cluster-wide load."""

from pyspark.sql import DataFrame, SparkSession

from tracetide.operators import cluster_load
from tracetide.operators.grid import TickGrid
from tracetide.plans import defaults, sql
from tracetide.sources.tables import read_usage

_LOADS_SQL = sql.loads_query(defaults.MEASUREMENT_STEP_S)


def series_rollup(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.MEASUREMENT_STEP_S
) -> DataFrame:
    """Aggregate the cluster's CPU load by hour, by day and overall."""
    usage = read_usage(spark, data_dir)
    return cluster_load.rollup(usage, TickGrid.covering(usage, step_s))


SERIES_ROLLUP_SQL = f"""
WITH ticks AS (FROM ({sql.grid(defaults.MEASUREMENT_STEP_S)}) LEFT JOIN ({_LOADS_SQL}) USING (time_stamp))
SELECT grain, period_start, count(*) AS n_ticks, count(cpu_load) AS n_loaded, avg(cpu_load) AS mean_load,
    min(cpu_load) AS min_load, max(cpu_load) AS max_load
FROM (
    SELECT 'hour' AS grain, {sql.period_no("time_stamp", 3_600)} * 3600000000 AS period_start, cpu_load FROM ticks
    UNION ALL SELECT 'day', {sql.period_no("time_stamp", 86_400)} * 86400000000, cpu_load FROM ticks
    UNION ALL SELECT 'all', NULL, cpu_load FROM ticks
) GROUP BY ALL
"""


def daily_cycle_profile(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.MEASUREMENT_STEP_S
) -> DataFrame:
    """Profile daily seasonality by aggregating the cluster's CPU load by hour of day."""
    usage = read_usage(spark, data_dir)
    return cluster_load.compute_daily_cycle(usage, TickGrid.covering(usage, step_s))


DAILY_CYCLE_PROFILE_SQL = f"""
WITH loads AS ({_LOADS_SQL})
SELECT (({sql.period_no("time_stamp", 3_600)} % 24 + 24) % 24)::INT AS hour_of_day, count(*) AS n_ticks,
    avg(cpu_load) AS mean_load, stddev_samp(cpu_load) AS stddev_load,
    avg(cpu_load) / nullif((SELECT avg(cpu_load) FROM loads), 0) AS relative_load
FROM loads GROUP BY hour_of_day
"""


def peak_tick_contributors(
    spark: SparkSession,
    data_dir: str,
    *,
    n_jobs: int = 5,
    step_s: int = defaults.MEASUREMENT_STEP_S,
) -> DataFrame:
    """Find each day's CPU peak and the jobs that contribute most to it."""
    usage = read_usage(spark, data_dir)
    return cluster_load.find_peak_contributors(
        usage, TickGrid.covering(usage, step_s), n_jobs
    )


PEAK_TICK_CONTRIBUTORS_SQL = f"""
WITH peaks AS (
    SELECT {sql.period_no("time_stamp", 86_400)} AS day_no, time_stamp, cpu_load AS cluster_load FROM ({_LOADS_SQL})
    QUALIFY row_number() OVER (PARTITION BY day_no ORDER BY cpu_load DESC, time_stamp) = 1
)
SELECT day_no, row_number() OVER (PARTITION BY day_no ORDER BY cpu_load DESC, job_id)::INT AS job_rank, time_stamp,
    cluster_load, job_id, cpu_load AS job_load, cpu_load / nullif(cluster_load, 0) AS load_share
FROM peaks JOIN ({sql.loads_query(defaults.MEASUREMENT_STEP_S, "job_id")}) USING (time_stamp)
QUALIFY job_rank <= 5
"""


def series_gap_report(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.STEP_S
) -> DataFrame:
    """List each metric's gaps in the cluster series, such as outages or periods after its collection stopped."""
    usage = read_usage(spark, data_dir)
    return cluster_load.find_metric_gaps(usage, TickGrid.covering(usage, step_s))


_MISSING_TICKS_TEMPLATE = "SELECT '{0}' AS metric, time_stamp FROM active GROUP BY ALL HAVING count(*) FILTER (isfinite({0})) = 0"
SERIES_GAP_REPORT_SQL = f"""
WITH active AS (FROM ({sql.grid(defaults.STEP_S)}) LEFT JOIN task_usage ON {sql.IS_ACTIVE}), missing AS (
    SELECT *, time_stamp - 600000000 * row_number() OVER (PARTITION BY metric ORDER BY time_stamp) AS run
    FROM ({sql.format_each(_MISSING_TICKS_TEMPLATE, separator=" UNION ALL ")})
)
SELECT metric, min(time_stamp) AS first_tick, max(time_stamp) AS last_tick, count(*) AS n_ticks
FROM missing GROUP BY metric, run
"""
