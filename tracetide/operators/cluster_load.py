"""Cluster-wide load reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    max_by,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tracetide.functions.numeric import finite, is_finite
from tracetide.functions.records import duration, all_not_null, sums
from tracetide.functions.time import (
    DAY,
    HOUR,
    day_no,
    hour_of_day,
    floor_period_index,
    period_start,
)
from tracetide.operators.grid import TickGrid, explode_to_ticks, sum_by_tick_range
from tracetide.operators.intervals import merge_intervals
from tracetide.operators.joins import broadcast_if_small
from tracetide.operators.loads import compute_cpu_loads
from tracetide.operators.series import reindex_to_grid
from tracetide.schema import SERIES_METRICS


def rollup(usage: DataFrame, grid: TickGrid) -> DataFrame:
    """Aggregate cluster load by hour, by day and overall, with the aggregation level in ``grain``."""
    tick_loads = reindex_to_grid(compute_cpu_loads(usage, grid), grid).withColumns(
        {
            "day": period_start("time_stamp", DAY),
            "hour": period_start("time_stamp", HOUR),
        }
    )
    period_stats = tick_loads.rollup("day", "hour").agg(
        count("*").alias("n_ticks"),
        count("cpu_load").alias("n_loaded"),
        avg("cpu_load").alias("mean_load"),
        F.min("cpu_load").alias("min_load"),
        F.max("cpu_load").alias("max_load"),
    )
    grain = (
        when(all_not_null("hour"), "hour")
        .when(all_not_null("day"), "day")
        .otherwise("all")
    )
    return period_stats.select(
        grain.alias("grain"),
        coalesce("hour", "day").alias("period_start"),
        *period_stats.columns[2:],
    )


def compute_daily_cycle(usage: DataFrame, grid: TickGrid) -> DataFrame:
    """Return cluster load statistics by ``hour_of_day``, including each hour's ratio to the mean over all ticks."""
    hourly_stats = (
        compute_cpu_loads(usage, grid)
        .groupBy(hour_of_day("time_stamp").alias("hour_of_day"))
        .agg(
            count("*").alias("n_ticks"),
            avg("cpu_load").alias("mean_load"),
            stddev_samp("cpu_load").alias("stddev_load"),
            F.sum("cpu_load").alias("total"),
        )
    )
    all_24_hours = Window.partitionBy()
    overall_mean = F.sum("total").over(all_24_hours) / F.sum("n_ticks").over(
        all_24_hours
    )
    return hourly_stats.withColumn(
        "relative_load", try_divide("mean_load", overall_mean)
    ).drop("total")


def find_peak_contributors(usage: DataFrame, grid: TickGrid, n_jobs: int) -> DataFrame:
    """Return the top ``n_jobs`` jobs by load at each day's peak tick. Tied peaks resolve to the earliest tick."""
    peak = max_by(
        struct("time_stamp", "cpu_load"), struct("cpu_load", -col("time_stamp"))
    )
    daily_peaks = (
        compute_cpu_loads(usage, grid)
        .groupBy(day_no("time_stamp").alias("day_no"))
        .agg(peak.alias("peak"))
    )
    readings = usage.withColumn("reading", finite("mean_cpu_usage")).filter(
        all_not_null("job_id", "reading")
    )
    peak_readings = explode_to_ticks(readings, grid).join(
        broadcast_if_small(daily_peaks.select("day_no", "peak.*"), grid.n_ticks),
        "time_stamp",
    )
    job_loads = peak_readings.groupBy("day_no", "time_stamp", "job_id").agg(
        F.max("cpu_load").alias("cluster_load"), F.sum("reading").alias("job_load")
    )
    # The rank filter lets Spark keep only each partition's top rows before shuffling by day.
    rank_window = Window.partitionBy("day_no").orderBy(desc("job_load"), "job_id")
    return (
        job_loads.withColumn("job_rank", row_number().over(rank_window))
        .filter(col("job_rank") <= n_jobs)
        .select(
            "day_no", "job_rank", "time_stamp", "cluster_load", "job_id", "job_load"
        )
        .withColumn("load_share", try_divide("job_load", "cluster_load"))
    )


def find_metric_gaps(usage: DataFrame, grid: TickGrid) -> DataFrame:
    """For each series ``metric``, return the maximal runs of ticks at which no active record has a finite value."""
    finite_flags = usage.withColumns(
        {name: is_finite(name).cast("int") for name in SERIES_METRICS}
    )
    range_counts = sum_by_tick_range(finite_flags, grid, SERIES_METRICS)
    tick_counts = (
        explode_to_ticks(range_counts, grid)
        .groupBy("time_stamp")
        .agg(*sums(SERIES_METRICS))
    )
    tick = col("time_stamp")
    missing_intervals = (
        reindex_to_grid(tick_counts, grid, SERIES_METRICS)
        .unpivot("time_stamp", list(SERIES_METRICS), "metric", "n_values")
        .filter(col("n_values") == 0)
        .select(
            "metric", tick.alias("start_time"), (tick + grid.step).alias("end_time")
        )
    )
    return merge_intervals(
        missing_intervals, ["metric"], slice_length=1_024 * grid.step
    ).select(
        "metric",
        col("start_time").alias("first_tick"),
        (col("end_time") - grid.step).alias("last_tick"),
        floor_period_index(duration(), grid.step).alias("n_ticks"),
    )
