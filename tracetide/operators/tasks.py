"""Per-task history analysis. A task is identified by ``job_id`` and ``task_index``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tracetide.functions.records import (
    duration,
    interval_bounds_aggs,
    has_duration,
    all_not_null,
)
from tracetide.functions.time import HOUR, floor_period_index
from tracetide.operators.intervals import compute_coverage, merge_intervals
from tracetide.operators.joins import lookup_table
from tracetide.operators.scans import (
    select_lower_median,
    lag_value,
    running_sum,
    prefix_scan,
)
from tracetide.schema import ID_COLUMNS, TASK_KEY
from tracetide.sources.workspace import materialize


def runs(usage: DataFrame) -> DataFrame:
    """Return each task's contiguous runs on a machine, numbered in time order; ``moved`` flags a machine change."""
    valid_records = usage.filter(all_not_null(*ID_COLUMNS)).withColumn(
        "n_records", lit(1)
    )
    numbered_runs = prefix_scan(
        merge_intervals(valid_records, ID_COLUMNS, sums=["n_records"]),
        keys=TASK_KEY,
        order=["start_time", "machine_id"],
        block=floor_period_index("start_time", HOUR),
        run_no=running_sum(lit(1)),
        previous_machine=lag_value("machine_id"),
    )
    return numbered_runs.select(
        *TASK_KEY,
        "run_no",
        "machine_id",
        col("start_time").alias("run_start"),
        col("end_time").alias("run_end"),
        "n_records",
        coalesce(col("previous_machine") != col("machine_id"), lit(False)).alias(
            "moved"
        ),
    )


def find_overlapping_task_records(usage: DataFrame) -> DataFrame:
    """Find tasks whose records overlap in time, with the overlap's total duration, maximum depth and first start."""
    depth = col("depth")
    tasks = (
        compute_coverage(usage.filter(all_not_null(*TASK_KEY)), TASK_KEY)
        .groupBy(*TASK_KEY)
        .agg(
            F.sum(duration() * depth).alias("recorded_us"),
            F.sum(duration()).alias("covered_us"),
            F.sum(when(depth > 1, duration())).alias("overlapped_us"),
            F.max(depth).alias("max_depth"),
            F.min(when(depth > 1, col("start_time"))).alias("first_overlap"),
        )
    )
    return tasks.filter(col("max_depth") > 1)


def find_stragglers(usage: DataFrame, factor: float, min_tasks: int) -> DataFrame:
    """Find tasks that take over ``factor`` times their job's exact median, in jobs with at least ``min_tasks`` tasks."""
    task_bounds = (
        usage.filter(all_not_null(*TASK_KEY) & has_duration())
        .groupBy(*TASK_KEY)
        .agg(*interval_bounds_aggs())
    )
    tasks = materialize(task_bounds.select(*TASK_KEY, duration().alias("duration_us")))
    medians = select_lower_median(
        tasks.groupBy("job_id", "duration_us").count(), ["job_id"], "duration_us"
    ).select(
        "job_id",
        col("duration_us").alias("median_us"),
        col("n_values").alias("n_tasks"),
    )
    task_duration = col("duration_us")
    median_duration = col("median_us")
    return (
        tasks.join(lookup_table(medians.filter(col("n_tasks") >= min_tasks)), "job_id")
        .filter(task_duration > factor * median_duration)
        .withColumn("slowdown", task_duration / median_duration)
    )
