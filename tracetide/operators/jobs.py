"""Job totals, profiles and the job catalog. Records with a null ``job_id`` are grouped as one separate job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, lit

from tracetide.functions.records import (
    count_records,
    duration,
    interval_bounds_aggs,
    all_not_null,
    running_days,
    sums,
)
from tracetide.operators.grid import TickGrid, explode_to_ticks
from tracetide.operators.series import reindex_to_grid
from tracetide.schema import METRICS, TIME_COLUMNS


def totals(usage: DataFrame, keys: Sequence[str] = ("job_id",)) -> DataFrame:
    """Count the non-null task indexes and machine ids and sum each of the 15 metrics, grouped by ``keys``."""
    return usage.groupBy(*keys).agg(
        count("task_index").alias("n_task_index"),
        count("machine_id").alias("n_machine_id"),
        *sums(METRICS)
    )


def profiles(usage: DataFrame, grid: TickGrid) -> DataFrame:
    """Compute each job's :func:`totals` at every tick where it is active, with ``time_stamp`` as the last column."""
    per_tick = totals(explode_to_ticks(usage, grid), ["time_stamp", "job_id"])
    return per_tick.select(*per_tick.columns[1:], "time_stamp")


def build_dense_profile(job_usage: DataFrame, grid: TickGrid, job_id: int) -> DataFrame:
    """Build a single job's profile with a row for every tick; counts are 0 where no record is active."""
    profile = profiles(job_usage, grid)
    dense_profile = reindex_to_grid(profile, grid, ["n_task_index", "n_machine_id"])
    return dense_profile.withColumn("job_id", lit(job_id).cast("long")).select(
        *profile.columns
    )


def get_distinct_job_ids(usage: DataFrame) -> DataFrame:
    """Return the distinct job ids across all files."""
    return usage.select("job_id").distinct()


def count_job_records_per_file(usage: DataFrame) -> DataFrame:
    """Count the records per file and job."""
    return usage.groupBy("file_no", "job_id").agg(count_records())


def compute_job_lifetimes(usage: DataFrame) -> DataFrame:
    """Compute each job's ``n_records``, earliest ``start_time`` and latest ``end_time``."""
    return usage.groupBy("job_id").agg(count_records(), *interval_bounds_aggs())


def catalog(usage: DataFrame) -> DataFrame:
    """Return each job's ``n_records`` and ``running_days``, from first start to last end, including idle time."""
    return compute_job_lifetimes(usage).select("job_id", "n_records", running_days())


def get_longest_running_job_ids(job_lifetimes: DataFrame, n_jobs: int) -> list[int]:
    """Return the ids of the longest-running jobs, breaking ties by higher record count, then by smaller id.

    ``job_lifetimes`` is the result of :func:`compute_job_lifetimes`.
    """
    ranked = job_lifetimes.filter(all_not_null("job_id", *TIME_COLUMNS)).orderBy(
        duration().desc(), desc("n_records"), "job_id"
    )
    return [job.job_id for job in ranked.take(n_jobs)]
