"""Data quality checks on the input, and measures of the data lost when building a series."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tracetide.functions.names import format_part_file_name
from tracetide.functions.numeric import finite, is_finite
from tracetide.functions.records import (
    count_records,
    duration,
    has_duration,
    all_not_null,
    time_weighted_sum,
)
from tracetide.functions.time import SECOND, day_no, step_micros
from tracetide.operators.grid import TickGrid
from tracetide.operators.joins import lookup_table
from tracetide.operators.loads import compute_cpu_loads
from tracetide.operators.records import deduplicate
from tracetide.schema import METRICS


def build_folder_inventory(lines: DataFrame, n_files: int) -> DataFrame:
    """List each expected or actual file as ``present``, ``missing`` or ``stray``, with its line and byte counts."""
    expected = lines.sparkSession.range(n_files, numPartitions=1).select(
        format_part_file_name("id", n_files).alias("file_name"),
        col("id").cast("int").alias("file_no"),
    )
    actual = lines.groupBy("file_name").agg(
        count("*").alias("n_lines"), F.sum(octet_length("line") + 1).alias("n_bytes")
    )
    status = (
        when(~all_not_null("file_no"), "stray")
        .when(all_not_null("n_lines"), "present")
        .otherwise("missing")
    )
    return (
        expected.join(actual, "file_name", "full")
        .select("file_name", "file_no", status.alias("status"), "n_lines", "n_bytes")
        .fillna(0, ["n_lines", "n_bytes"])
    )


def metric_completeness(usage: DataFrame) -> DataFrame:
    """Count null, non-finite and zero readings per day and ``metric``, with the min, mean and max of finite ones."""
    readings = usage.select(
        day_no("start_time").alias("day_no"), posexplode(array(*METRICS))
    )
    value = col("col")
    profile = readings.groupBy("day_no", col("pos").alias("metric")).agg(
        count_records(),
        count_if(value.isNull()).alias("n_null"),
        count_if(~is_finite(value)).alias("n_nonfinite"),
        count_if(value == 0).alias("n_zero"),
        F.min(finite(value)).alias("min_value"),
        avg(finite(value)).alias("mean_value"),
        F.max(finite(value)).alias("max_value"),
    )
    return profile.withColumn("metric", get(lit(list(METRICS)), "metric"))


def compute_sampling_loss(usage: DataFrame, steps_s: Sequence[int]) -> DataFrame:
    """Count the records and jobs missed by sampling at each ``step_s``, and compare true and sampled CPU seconds.

    Each record's tick count is computed arithmetically, so all steps share one pass and no record is exploded.
    """
    steps = {step_s: step_micros(step_s) for step_s in steps_s}
    base_grid = TickGrid.covering(usage, step_s=1)
    hit_counts = {
        f"hits_{step_s}": replace(base_grid, step=step).n_hits()
        for step_s, step in steps.items()
    }
    records = usage.filter(has_duration()).withColumns(
        hit_counts | {"cpu": finite("mean_cpu_usage")}
    )
    job_stats = records.groupBy("job_id").agg(
        count_records(),
        time_weighted_sum("cpu", SECOND).alias("cpu_seconds"),
        *[count_if(col(name) == 0).alias(f"without_{name}") for name in hit_counts],
        *[F.sum(col("cpu") * col(name)).alias(f"cpu_{name}") for name in hit_counts],
    )

    def build_loss_struct(step_s: int, hits_col: str) -> Column:
        is_missed_job = all_not_null("job_id") & (
            col(f"without_{hits_col}") == col("n_records")
        )
        return struct(
            lit(step_s).alias("step_s"),
            zeroifnull(F.sum("n_records")).alias("n_records"),
            zeroifnull(F.sum(f"without_{hits_col}")).alias("n_missed_records"),
            count_if(is_missed_job).alias("n_missed_jobs"),
            zeroifnull(F.sum("cpu_seconds")).alias("true_cpu_seconds"),
            zeroifnull(F.sum(f"cpu_{hits_col}") * step_s).alias("sampled_cpu_seconds"),
        )

    return job_stats.agg(
        array(*map(build_loss_struct, steps, hit_counts)).alias("losses")
    ).select(inline("losses"))


def compute_lateness_loss(usage: DataFrame, thresholds_s: Sequence[int]) -> DataFrame:
    """Count the records that start more than ``lateness_s`` before the watermark, for each threshold.

    The watermark is the latest start in any earlier file. It is computed with a window over one row per file,
    then joined back to the records.
    """
    earlier_files = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    max_starts = usage.groupBy("file_no").agg(F.max("start_time").alias("newest"))
    watermarks = lookup_table(
        max_starts.withColumn("newest", F.max("newest").over(earlier_files))
    )
    cpu_time = finite("mean_cpu_usage") * duration()

    def build_loss_struct(threshold_s: int) -> Column:
        is_late = col("newest") - col("start_time") > threshold_s * SECOND
        return struct(
            lit(threshold_s).alias("lateness_s"),
            count_records(),
            count_if(is_late).alias("n_late_records"),
            try_divide(
                zeroifnull(F.sum(when(is_late, cpu_time))), F.sum(cpu_time)
            ).alias("late_cpu_share"),
        )

    losses = array(*map(build_loss_struct, sorted(set(thresholds_s)))).alias("losses")
    return (
        usage.filter(has_duration())
        .join(watermarks, "file_no")
        .agg(losses)
        .select(inline("losses"))
    )


def compute_duplicate_inflation(usage: DataFrame, grid: TickGrid) -> DataFrame:
    """Compute the cluster's CPU load at each tick before and after :func:`deduplicate`, and their ratio."""
    deduplicated_loads = compute_cpu_loads(deduplicate(usage), grid).withColumnRenamed(
        "cpu_load", "clean_load"
    )
    joined = compute_cpu_loads(usage, grid).join(
        deduplicated_loads, "time_stamp", "left"
    )
    return joined.withColumn("inflation", try_divide("cpu_load", "clean_load"))
