"""Task-level reports."""

from pyspark.sql import DataFrame, SparkSession

from tracetide.operators import tasks
from tracetide.plans import sql
from tracetide.sources.tables import read_usage


def task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each task's records into contiguous runs per machine, showing restarts and migrations."""
    return tasks.runs(read_usage(spark, data_dir))


TASK_RUNS_SQL = f"""
SELECT job_id, task_index, row_number() OVER in_order AS run_no, machine_id, run_start, run_end, n_records,
    coalesce(lag(machine_id) OVER in_order <> machine_id, false) AS moved
FROM (
    SELECT job_id, task_index, machine_id, island, min(start_time) AS run_start, max(end_time) AS run_end,
        count(*) AS n_records
    FROM ({sql.islands_query("job_id, task_index, machine_id")}) GROUP BY ALL
) WINDOW in_order AS (PARTITION BY job_id, task_index ORDER BY run_start, machine_id)
"""


def task_double_counting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks whose records overlap in time and are therefore double-counted in a series."""
    return tasks.find_overlapping_task_records(read_usage(spark, data_dir))


TASK_DOUBLE_COUNTING_SQL = f"""
SELECT job_id, task_index, recorded_us, sum(length) FILTER (depth > 0)::BIGINT AS covered_us,
    sum(length) FILTER (depth > 1)::BIGINT AS overlapped_us, max(depth)::BIGINT AS max_depth,
    min(instant) FILTER (depth > 1) AS first_overlap
FROM ({sql.segments_query("job_id, task_index")})
JOIN (
    SELECT job_id, task_index, sum(end_time - start_time)::BIGINT AS recorded_us FROM {sql.VALID_JOB_RECORDS} GROUP BY ALL
) USING (job_id, task_index)
GROUP BY job_id, task_index, recorded_us HAVING max_depth > 1
"""


def straggler_tasks(
    spark: SparkSession, data_dir: str, *, factor: float = 1.5, min_tasks: int = 5
) -> DataFrame:
    """Find tasks whose duration exceeds ``factor`` times the median task duration of their job."""
    return tasks.find_stragglers(read_usage(spark, data_dir), factor, min_tasks)


STRAGGLER_TASKS_SQL = f"""
WITH tasks AS (
    SELECT job_id, task_index, max(end_time) - min(start_time) AS duration_us
    FROM {sql.VALID_JOB_RECORDS} WHERE task_index IS NOT NULL GROUP BY ALL
), medians AS (
    SELECT job_id, list_sort(list(duration_us))[(count(*) + 1) // 2] AS median_us, count(*) AS n_tasks
    FROM tasks GROUP BY job_id
)
SELECT *, duration_us / median_us AS slowdown FROM tasks JOIN medians USING (job_id)
WHERE n_tasks >= 5 AND 2 * duration_us > 3 * median_us
"""
