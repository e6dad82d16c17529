"""Time series analyses of per-job CPU load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tracetide.operators import job_load, job_phases
from tracetide.operators.grid import TickGrid
from tracetide.operators.loads import compute_cpu_loads
from tracetide.plans import defaults, sql
from tracetide.sources.tables import read_usage

_LOADS_SQL = sql.loads_query(defaults.MEASUREMENT_STEP_S, "job_id")


def job_series_interpolated(
    spark: SparkSession,
    data_dir: str,
    *,
    max_hole: int = 6,
    step_s: int = defaults.MEASUREMENT_STEP_S,
) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_hole`` ticks in each job's CPU series, leaving longer gaps null."""
    return job_load.interpolate_gaps(
        *_read_job_loads(spark, data_dir, step_s), max_hole
    )


JOB_SERIES_INTERPOLATED_SQL = f"""
WITH loads AS ({_LOADS_SQL}), ticks AS (
    SELECT job_id, unnest(generate_series(min(time_stamp), max(time_stamp), 300000000)) AS tick
    FROM loads GROUP BY job_id
)
SELECT ticks.job_id, tick AS time_stamp,
    CASE WHEN a.time_stamp = tick THEN a.cpu_load WHEN b.time_stamp - a.time_stamp <= 2100e6
        THEN a.cpu_load + (b.cpu_load - a.cpu_load) * (tick - a.time_stamp) / (b.time_stamp - a.time_stamp)
    END AS cpu_load,
    b.time_stamp - a.time_stamp BETWEEN 1 AND 2100e6 AS interpolated
FROM ticks
ASOF JOIN loads a ON ticks.job_id = a.job_id AND tick >= a.time_stamp
ASOF JOIN loads b ON ticks.job_id = b.job_id AND tick <= b.time_stamp
"""


def job_rolling_stats(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.MEASUREMENT_STEP_S
) -> DataFrame:
    """Add the previous tick's load and rolling one-hour statistics to each job's CPU series."""
    return job_load.add_rolling_stats(*_read_job_loads(spark, data_dir, step_s))


JOB_ROLLING_STATS_SQL = f"""
WITH loads AS ({_LOADS_SQL})
SELECT a.job_id, a.time_stamp, a.cpu_load,
    max(b.cpu_load) FILTER (b.time_stamp = a.time_stamp - 300000000) AS previous_load,
    count(*) AS n_hour, avg(b.cpu_load) AS mean_hour, max(b.cpu_load) AS max_hour
FROM loads a JOIN loads b
    ON a.job_id = b.job_id AND b.time_stamp > a.time_stamp - 3600000000 AND b.time_stamp <= a.time_stamp
GROUP BY a.job_id, a.time_stamp, a.cpu_load
"""


def job_autocorrelation(
    spark: SparkSession,
    data_dir: str,
    *,
    lags_s: Sequence[int] = (600, 3_600, 86_400),
    min_pairs: int = 12,
    step_s: int = defaults.STEP_S,
) -> DataFrame:
    """Compute the autocorrelation of each job's CPU load at the given lags, as a measure of predictability."""
    loads, _ = _read_job_loads(spark, data_dir, step_s)
    return job_load.autocorrelation(loads, lags_s, min_pairs)


JOB_AUTOCORRELATION_SQL = f"""
WITH loads AS ({sql.loads_query(defaults.STEP_S, "job_id")})
SELECT a.job_id, lag_s, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT a.cpu_load) > 1 AND count(DISTINCT b.cpu_load) > 1 THEN corr(a.cpu_load, b.cpu_load)
    END AS autocorrelation
FROM (SELECT *, unnest([600, 3600, 86400]) AS lag_s FROM loads) a
JOIN loads b ON a.job_id = b.job_id AND b.time_stamp = a.time_stamp + lag_s::BIGINT * 1000000
GROUP BY a.job_id, lag_s HAVING n_pairs >= 12
"""


def job_peak_percentiles(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.MEASUREMENT_STEP_S
) -> DataFrame:
    """Compute the mean, exact percentiles and peak of each job's CPU series for capacity sizing."""
    loads, _ = _read_job_loads(spark, data_dir, step_s)
    return job_load.compute_peak_percentiles(loads)


JOB_PEAK_PERCENTILES_SQL = f"""
SELECT job_id, count(*) AS n_ticks, avg(cpu_load) AS mean_load,
    list_sort(list(cpu_load))[(50 * count(*) + 99) // 100] AS p50_load,
    list_sort(list(cpu_load))[(95 * count(*) + 99) // 100] AS p95_load,
    max(cpu_load) AS peak_load, first(time_stamp ORDER BY cpu_load DESC, time_stamp) AS peak_tick,
    peak_load / nullif(mean_load, 0) AS peak_to_mean
FROM ({_LOADS_SQL}) GROUP BY job_id
"""


def job_smoothed_load(
    spark: SparkSession,
    data_dir: str,
    *,
    decay: float = 0.9,
    step_s: int = defaults.MEASUREMENT_STEP_S,
) -> DataFrame:
    """Apply exponential smoothing to each job's CPU series over its full history."""
    return job_load.add_smoothed_load(*_read_job_loads(spark, data_dir, step_s), decay)


JOB_SMOOTHED_LOAD_SQL = f"""
WITH loads AS (
    SELECT *, (time_stamp - lag(time_stamp) OVER (PARTITION BY job_id ORDER BY time_stamp)) / 300e6 AS n_steps
    FROM ({_LOADS_SQL})
)
SELECT a.job_id, a.time_stamp, a.cpu_load,
    sum(b.cpu_load * (1 - coalesce(pow(0.9, b.n_steps), 0)) * pow(0.9, (a.time_stamp - b.time_stamp) / 300e6))
        AS smoothed_load
FROM loads a JOIN loads b ON a.job_id = b.job_id AND b.time_stamp <= a.time_stamp GROUP BY ALL
"""


def job_level_shifts(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.STEP_S
) -> DataFrame:
    """Segment each job's CPU series into phases at the change points where its level shifts."""
    loads, _ = _read_job_loads(spark, data_dir, step_s)
    return job_phases.detect_level_shifts(loads)


def job_load_spikes(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.MEASUREMENT_STEP_S
) -> DataFrame:
    """Flag spikes and drops in each job's CPU series, relative to a baseline that excludes these outliers."""
    loads, _ = _read_job_loads(spark, data_dir, step_s)
    return job_phases.detect_spikes(loads)


def _read_job_loads(
    spark: SparkSession, data_dir: str, step_s: int
) -> tuple[DataFrame, TickGrid]:
    usage = read_usage(spark, data_dir)
    grid = TickGrid.covering(usage, step_s)
    return compute_cpu_loads(usage, grid, "job_id"), grid
