"""Machine utilization and its impact on task performance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from tracetide.functions.numeric import finite
from tracetide.functions.records import duration, interval_bounds_aggs, all_not_null
from tracetide.functions.time import day_no
from tracetide.operators.grid import TickGrid, explode_to_ticks
from tracetide.operators.intervals import compute_coverage
from tracetide.operators.joins import lookup_join
from tracetide.operators.loads import compute_cpu_loads
from tracetide.operators.scans import group_sum, select_lower_median
from tracetide.schema import ID_COLUMNS, TASK_KEY
from tracetide.session import ROWS_PER_TASK, get_partitions_for_rows

_MACHINE_DAY_KEY = ("machine_id", "day_no")
_RESOURCE_COLUMNS = {"cpu": "mean_cpu_usage", "memory": "canonical_memory_usage"}


def compute_peak_concurrency(usage: DataFrame) -> DataFrame:
    """Compute each machine's peak concurrent record count, earliest peak time, busy time and longest idle gap."""
    start = col("start_time")
    period_window = Window.partitionBy("machine_id", "period").orderBy(start)
    segments = compute_coverage(
        usage.filter(all_not_null("machine_id")), ["machine_id"]
    )
    period_stats = (
        segments.withColumn("idle", start - lag("end_time").over(period_window))
        .groupBy("machine_id", "period")
        .agg(
            F.max(struct("depth", (-start).alias("earliness"))).alias("peak"),
            F.sum(duration()).alias("busy"),
            F.max("idle").alias("idle"),
            *interval_bounds_aggs(),
        )
    )
    idle_before_period = start - lag("end_time").over(
        Window.partitionBy("machine_id").orderBy("period")
    )
    return (
        period_stats.withColumn("idle", greatest("idle", idle_before_period, lit(0)))
        .groupBy("machine_id")
        .agg(
            F.max("peak")["depth"].alias("peak_records"),
            (-F.max("peak")["earliness"]).alias("peak_at"),
            F.sum("busy").alias("busy_us"),
            F.max("idle").alias("longest_idle_us"),
        )
    )


def find_overload_episodes(
    usage: DataFrame, grid: TickGrid, threshold: float, min_ticks: int
) -> DataFrame:
    """Find runs of at least ``min_ticks`` consecutive ticks where a machine's load exceeds ``threshold``."""
    overloaded = compute_cpu_loads(usage, grid, "machine_id").filter(
        col("cpu_load") > threshold
    )
    episodes = (
        overloaded.withColumn("episode", grid.streak(["machine_id"]))
        .groupBy("machine_id", "episode")
        .agg(
            F.min("time_stamp").alias("first_tick"),
            F.max("time_stamp").alias("last_tick"),
            count("*").alias("n_ticks"),
            avg("cpu_load").alias("mean_load"),
            F.max("cpu_load").alias("peak_load"),
        )
    )
    return episodes.filter(col("n_ticks") >= min_ticks).drop("episode")


def aggregate_cpi_by_load(
    usage: DataFrame, grid: TickGrid, bands_per_unit: int
) -> DataFrame:
    """Aggregate cycles and memory accesses per instruction by the machine's load band at the same tick."""
    load_band = floor(col("cpu_load") * bands_per_unit).alias("load_band")
    join_keys = ["machine_id", "time_stamp"]
    bands = compute_cpu_loads(usage, grid, "machine_id").select(*join_keys, load_band)
    readings = usage.withColumns({"cpi": finite("cpi"), "mai": finite("mai")}).filter(
        all_not_null("cpi")
    )
    histogram = (
        lookup_join(
            explode_to_ticks(readings, grid).select(
                *join_keys, *TASK_KEY, "cpi", "mai"
            ),
            bands,
            join_keys,
        )
        .groupBy("load_band", "cpi")
        .agg(
            count("*").alias("count"),
            F.sum("mai").alias("mai_sum"),
            count("mai").alias("mai_count"),
        )
    )
    medians = select_lower_median(
        histogram,
        ["load_band"],
        "cpi",
        cpi_total=group_sum(col("cpi") * col("count")),
        mai_total=group_sum("mai_sum"),
        n_mai=group_sum("mai_count"),
    )
    return medians.select(
        "load_band",
        col("n_values").alias("n_samples"),
        (col("cpi_total") / col("n_values")).alias("mean_cpi"),
        col("cpi").alias("median_cpi"),
        try_divide("mai_total", "n_mai").alias("mean_mai"),
    )


def compute_overcommit_headroom(usage: DataFrame, grid: TickGrid) -> DataFrame:
    """Compute the sum of task peaks, the peak total load and their ratio per machine, day and ``resource``.

    Row counts determine the number of partitions, and the data is shuffled once by machine and day. Skewed machines,
    with a day too large for one Spark task, are also partitioned by task key and need additional shuffles.
    """
    valid_usage = usage.filter(all_not_null(*ID_COLUMNS))
    machine_id = col("machine_id")
    counts = valid_usage.groupBy(machine_id, day_no("start_time")).agg(
        F.sum(grid.n_hits()).alias("n")
    )
    n_rows, skewed_ids = counts.agg(
        F.sum("n"), collect_set(when(col("n") > ROWS_PER_TASK, machine_id))
    ).first()
    n_partitions = get_partitions_for_rows(usage.sparkSession, n_rows or 0)
    is_skewed = machine_id.isin(skewed_ids)
    readings = explode_to_ticks(valid_usage, grid).withColumn(
        "day_no", day_no("time_stamp")
    )
    peaks = _compute_task_and_machine_peaks(
        readings.filter(~is_skewed).repartition(n_partitions, *_MACHINE_DAY_KEY)
    )
    if skewed_ids:
        skewed_readings = readings.filter(is_skewed).repartition(
            n_partitions, *_MACHINE_DAY_KEY, *TASK_KEY
        )
        peaks = peaks.unionByName(_compute_task_and_machine_peaks(skewed_readings))
    return peaks.withColumn(
        "overcommit_factor", try_divide("sum_of_peaks", "joint_peak")
    )


def _compute_task_and_machine_peaks(readings: DataFrame) -> DataFrame:
    """Compute task and machine peaks from a single aggregation that groups task loads both by task and by tick.

    Resources stay in separate columns until the final unpivot, which halves the number of rows to aggregate.
    """
    loads = readings.groupBy(*_MACHINE_DAY_KEY, *TASK_KEY, "time_stamp").agg(
        *[
            F.sum(finite(metric)).alias(name)
            for name, metric in _RESOURCE_COLUMNS.items()
        ]
    )
    # Grouping sets would give the same result, but Spark always shuffles for them.
    is_task = col("is_task")
    task_or_tick = [
        when(is_task, col("job_id")),
        when(is_task, col("task_index")).otherwise(loads.time_stamp),
    ]
    partial_aggs = (
        loads.withColumn("is_task", explode(lit([True, False])))
        .groupBy(*_MACHINE_DAY_KEY, is_task, *task_or_tick)
        .agg(
            *[
                when(is_task, F.max(name)).otherwise(F.sum(name)).alias(name)
                for name in _RESOURCE_COLUMNS
            ]
        )
    )
    resource_structs = [
        struct(
            lit(name).alias("resource"),
            count_if(is_task & all_not_null(name)).alias("n_tasks"),
            F.sum(when(is_task, col(name))).alias("sum_of_peaks"),
            F.max(when(~is_task, col(name))).alias("joint_peak"),
        )
        for name in _RESOURCE_COLUMNS
    ]
    peaks = partial_aggs.groupBy(*_MACHINE_DAY_KEY).agg(
        array(*resource_structs).alias("peaks")
    )
    return peaks.select(*_MACHINE_DAY_KEY, inline("peaks")).filter("n_tasks > 0")
