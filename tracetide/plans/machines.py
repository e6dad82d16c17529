"""Reports on machine usage and job colocation."""

from pyspark.sql import DataFrame, SparkSession

from tracetide.operators import colocation, machines
from tracetide.operators.grid import TickGrid
from tracetide.operators.machine_effects import estimate_machine_effects
from tracetide.plans import defaults, sql
from tracetide.sources.tables import read_usage

_LOADS_SQL = sql.loads_query(defaults.MEASUREMENT_STEP_S, "machine_id")


def machine_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's busy time and peak number of concurrent records, in continuous time."""
    return machines.compute_peak_concurrency(read_usage(spark, data_dir))


MACHINE_PEAK_CONCURRENCY_SQL = f"""
SELECT machine_id, max(depth)::BIGINT AS peak_records, first(instant ORDER BY depth DESC, instant) AS peak_at,
    sum(length) FILTER (depth > 0)::BIGINT AS busy_us,
    coalesce(max(length) FILTER (depth = 0), 0) AS longest_idle_us
FROM ({sql.segments_query("machine_id")}) GROUP BY machine_id
"""


def machine_overload_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.25,
    min_ticks: int = 3,
    step_s: int = defaults.MEASUREMENT_STEP_S,
) -> DataFrame:
    """List the episodes in which a machine's CPU load stays above a threshold."""
    usage = read_usage(spark, data_dir)
    return machines.find_overload_episodes(
        usage, TickGrid.covering(usage, step_s), threshold, min_ticks
    )


MACHINE_OVERLOAD_EPISODES_SQL = f"""
WITH overloaded AS (
    SELECT *, time_stamp - lag(time_stamp) OVER (PARTITION BY machine_id ORDER BY time_stamp) AS pause
    FROM ({_LOADS_SQL}) WHERE cpu_load > 0.25
)
SELECT machine_id, min(time_stamp) AS first_tick, max(time_stamp) AS last_tick, count(*) AS n_ticks,
    avg(cpu_load) AS mean_load, max(cpu_load) AS peak_load
FROM (
    SELECT *, count(*) FILTER (pause > 300e6) OVER (PARTITION BY machine_id ORDER BY time_stamp) AS episode
    FROM overloaded
) GROUP BY machine_id, episode HAVING n_ticks >= 3
"""


def cpi_by_machine_load(
    spark: SparkSession,
    data_dir: str,
    *,
    bands_per_unit: int = 8,
    step_s: int = defaults.MEASUREMENT_STEP_S,
) -> DataFrame:
    """Measure interference by aggregating cycles and memory accesses per instruction by machine load bucket."""
    usage = read_usage(spark, data_dir)
    return machines.aggregate_cpi_by_load(
        usage, TickGrid.covering(usage, step_s), bands_per_unit
    )


CPI_BY_MACHINE_LOAD_SQL = f"""
SELECT floor(cpu_load * 8)::BIGINT AS load_band, count(*) AS n_samples, avg(cpi) AS mean_cpi,
    list_sort(list(cpi::DOUBLE))[(count(*) + 1) // 2] AS median_cpi, avg({sql.finite_or_null("mai")}) AS mean_mai
FROM ({sql.grid(defaults.MEASUREMENT_STEP_S)}) JOIN task_usage ON {sql.IS_ACTIVE}
JOIN ({_LOADS_SQL}) USING (machine_id, time_stamp)
WHERE isfinite(cpi) GROUP BY load_band
"""


def job_colocation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each pair of jobs ran concurrently on the same machines."""
    return colocation.compute_colocation_time(read_usage(spark, data_dir))


JOB_COLOCATION_PAIRS_SQL = f"""
WITH stays AS (
    SELECT machine_id, job_id, island, min(start_time) AS arrival, max(end_time) AS departure
    FROM ({sql.islands_query("machine_id, job_id")}) GROUP BY ALL
)
SELECT a.job_id AS job_a, b.job_id AS job_b, count(DISTINCT a.machine_id) AS n_machines,
    sum(least(a.departure, b.departure) - greatest(a.arrival, b.arrival))::BIGINT AS shared_us,
    min(greatest(a.arrival, b.arrival)) AS first_shared
FROM stays a JOIN stays b
    ON a.machine_id = b.machine_id AND a.job_id < b.job_id AND a.arrival < b.departure AND b.arrival < a.departure
GROUP BY ALL
"""


def colocation_components(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ticks: int = 2,
    min_share: float = 0.25,
    step_s: int = defaults.STEP_S,
) -> DataFrame:
    """Find the connected components of the graph whose edges link frequently colocated jobs."""
    usage = read_usage(spark, data_dir)
    edges = colocation.find_colocation_edges(
        usage, TickGrid.covering(usage, step_s), min_ticks, min_share
    )
    return colocation.find_job_groups(edges)


COLOCATION_COMPONENTS_SQL = f"""
WITH RECURSIVE presence AS (
    SELECT DISTINCT job_id, machine_id, time_stamp, count(DISTINCT time_stamp) OVER (PARTITION BY job_id) AS n_ticks
    FROM ({sql.grid(defaults.STEP_S)}) JOIN task_usage ON {sql.IS_ACTIVE}
    WHERE job_id IS NOT NULL AND machine_id IS NOT NULL
), links AS (
    SELECT a.job_id, b.job_id AS other FROM presence a JOIN presence b USING (machine_id, time_stamp)
    WHERE a.job_id <> b.job_id GROUP BY ALL
    HAVING count(DISTINCT time_stamp) >= greatest(2, max(a.n_ticks) / 4, max(b.n_ticks) / 4)
), reachable AS (
    SELECT job_id, job_id AS origin FROM links GROUP BY job_id HAVING job_id < min(other)
    UNION SELECT other, origin FROM reachable JOIN links USING (job_id) WHERE origin < other
)
SELECT job_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reachable GROUP BY job_id
"""


def slow_machine_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slow machines by estimating each machine's effect on cycles per instruction, controlling for its jobs."""
    return estimate_machine_effects(read_usage(spark, data_dir))


CPI_READINGS_SQL = """
SELECT job_id, machine_id, cpi FROM task_usage
WHERE job_id IS NOT NULL AND machine_id IS NOT NULL AND isfinite(cpi) AND cpi > 0
"""


def machine_overcommit_headroom(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.MEASUREMENT_STEP_S
) -> DataFrame:
    """Compute each machine's daily overcommit headroom: the sum of per-task peaks relative to their combined peak."""
    usage = read_usage(spark, data_dir)
    return machines.compute_overcommit_headroom(usage, TickGrid.covering(usage, step_s))


MACHINE_OVERCOMMIT_HEADROOM_SQL = f"""
WITH loads AS (
    SELECT machine_id, {sql.period_no("time_stamp", 86_400)} AS day_no, resource, job_id, task_index, time_stamp,
        sum(reading) AS task_load
    FROM (
        SELECT *, unnest(['cpu', 'memory']) AS resource, unnest([mean_cpu_usage, canonical_memory_usage]) AS reading
        FROM ({sql.grid(defaults.MEASUREMENT_STEP_S)}) JOIN task_usage ON {sql.IS_ACTIVE}
    ) WHERE isfinite(reading) AND job_id IS NOT NULL AND task_index IS NOT NULL AND machine_id IS NOT NULL GROUP BY ALL
), own AS (
    SELECT machine_id, day_no, resource, count(*) AS n_tasks, sum(peak) AS sum_of_peaks
    FROM (SELECT machine_id, day_no, resource, job_id, task_index, max(task_load) AS peak FROM loads GROUP BY ALL)
    GROUP BY ALL
), joint AS (
    SELECT machine_id, day_no, resource, max(total) AS joint_peak
    FROM (SELECT machine_id, day_no, resource, time_stamp, sum(task_load) AS total FROM loads GROUP BY ALL) GROUP BY ALL
)
SELECT *, sum_of_peaks / nullif(joint_peak, 0) AS overcommit_factor
FROM own JOIN joint USING (machine_id, day_no, resource)
"""
