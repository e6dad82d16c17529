"""Window calculations on each job's CPU load series.

The input is the result of :func:`tracetide.operators.loads.compute_cpu_loads` by job. It has at most one row per
job and tick, so each window partition is bounded by the grid length, regardless of the job's record count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tracetide.functions.numeric import has_multiple_values
from tracetide.functions.records import all_not_null
from tracetide.functions.time import HOUR, floor_period_index, step_micros
from tracetide.operators.grid import TickGrid

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def interpolate_gaps(loads: DataFrame, grid: TickGrid, max_gap_ticks: int) -> DataFrame:
    """Return every tick from a job's first load to its last, linearly interpolating gaps up to ``max_gap_ticks``."""
    tick = col("time_stamp")
    load = col("cpu_load")
    segments = loads.withColumns(
        {
            "n_steps": coalesce(
                floor_period_index(
                    lead(tick).over(_job_time_window()) - tick, grid.step
                ),
                lit(1),
            ),
            "next_load": lead(load).over(_job_time_window()),
        }
    )
    offset = col("offset")
    n_steps = col("n_steps")
    is_interpolated = (offset > 0) & (n_steps - 1 <= max_gap_ticks)
    interpolated_load = load + (col("next_load") - load) * offset / n_steps
    return segments.withColumn("offset", explode(sequence(lit(0), n_steps - 1))).select(
        "job_id",
        (tick + offset * grid.step).alias("time_stamp"),
        when(offset == 0, load)
        .when(is_interpolated, interpolated_load)
        .alias("cpu_load"),
        is_interpolated.alias("interpolated"),
    )


def add_rolling_stats(loads: DataFrame, grid: TickGrid) -> DataFrame:
    """Add the previous tick's load, and the count, mean and maximum of the loads in the trailing hour."""
    trailing_hour = _job_time_window().rangeBetween(1 - HOUR, 0)
    return loads.withColumns(
        {
            "previous_load": load_at_offset(-grid.step),
            "n_hour": count("*").over(trailing_hour),
            "mean_hour": avg("cpu_load").over(trailing_hour),
            "max_hour": F.max("cpu_load").over(trailing_hour),
        }
    )


def load_at_offset(offset: int) -> Column:
    """Return the job's load exactly ``offset`` microseconds from the current row, or null if there is none."""
    return F.max("cpu_load").over(_job_time_window().rangeBetween(offset, offset))


def autocorrelation(
    loads: DataFrame, lags_s: Sequence[int], min_pairs: int
) -> DataFrame:
    """Compute the Pearson correlation of a job's load with its load ``lag_s`` later; null if either is constant."""
    lag_cols = {lag_s: f"later_{lag_s}" for lag_s in lags_s}
    wide = loads.withColumns(
        {name: load_at_offset(step_micros(lag_s)) for lag_s, name in lag_cols.items()}
    )
    per_lag = [
        struct(lit(lag_s).alias("lag_s"), col(name).alias("later"))
        for lag_s, name in lag_cols.items()
    ]
    pairs = wide.select("job_id", "cpu_load", inline(array(*per_lag))).filter(
        all_not_null("later")
    )
    pearson = try_divide(
        covar_pop("cpu_load", "later"), stddev_pop("cpu_load") * stddev_pop("later")
    )
    return (
        pairs.groupBy("job_id", "lag_s")
        .agg(
            count("*").alias("n_pairs"),
            when(
                has_multiple_values("cpu_load") & has_multiple_values("later"), pearson
            ).alias("autocorrelation"),
        )
        .filter(col("n_pairs") >= min_pairs)
    )


def compute_peak_percentiles(loads: DataFrame) -> DataFrame:
    """Compute each job's mean load, exact median and 95th percentile, peak load and earliest peak tick."""
    rank_window = Window.partitionBy("job_id").orderBy("cpu_load")
    job_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = loads.withColumns(
        {"position": row_number().over(rank_window), "n": count("*").over(job_window)}
    )

    def percentile(percent: int) -> Column:
        is_at_or_above_rank = 100 * col("position").cast("long") >= percent * col("n")
        return F.min(when(is_at_or_above_rank, col("cpu_load"))).alias(
            f"p{percent}_load"
        )

    job_stats = ranked.groupBy("job_id").agg(
        count("*").alias("n_ticks"),
        avg("cpu_load").alias("mean_load"),
        percentile(50),
        percentile(95),
        F.max("cpu_load").alias("peak_load"),
        min_by("time_stamp", struct(-col("cpu_load"), "time_stamp")).alias("peak_tick"),
    )
    return job_stats.withColumn("peak_to_mean", try_divide("peak_load", "mean_load"))


def add_smoothed_load(loads: DataFrame, grid: TickGrid, decay: float) -> DataFrame:
    """Add ``smoothed_load``, an exponentially weighted moving average with a per-tick factor of ``decay``.

    The recurrence unrolls to a running sum of loads scaled by ``decay ** -tick``. That factor would overflow,
    so the sum restarts in each block of ticks and carries over the previous block's final value. A block is long
    enough for anything older to have decayed by a factor of 1e-200, far below double precision.
    """
    if not 0 < decay < 1:
        raise ValueError(f"the decay must lie between 0 and 1, not {decay!r}")
    block_size = max(1, int(-200 / math.log10(decay)))
    tick_no = col("tick_no")
    load = col("cpu_load")
    partial_sum = col("partial")
    cumulative = _job_time_window().rowsBetween(*_CUMULATIVE_FRAME)
    block_window = (
        Window.partitionBy("job_id", "stretch")
        .orderBy("time_stamp")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )

    indexed = loads.withColumn(
        "tick_no", floor_period_index(col("time_stamp") - grid.start, grid.step)
    ).withColumns(
        {
            "stretch": floor_period_index(tick_no, block_size),
            "weight": 1
            - coalesce(
                F.pow(decay, tick_no - lag(tick_no).over(_job_time_window())), lit(0.0)
            ),
        }
    )
    scale = F.pow(decay, tick_no % block_size)
    summed = indexed.withColumn(
        "partial", F.sum(col("weight") * load / scale).over(block_window) * scale
    )

    is_block_start = lag("stretch").over(_job_time_window()) != col("stretch")
    boundary_state = when(
        is_block_start, lag(struct(partial_sum, tick_no)).over(_job_time_window())
    )
    prev_block = col("earlier")
    carry = coalesce(
        prev_block["partial"] * F.pow(decay, tick_no - prev_block["tick_no"]), lit(0.0)
    )
    # Clamp to the running min and max so that rounding error cannot push the average outside the input range.
    smoothed = greatest(
        F.min(load).over(cumulative),
        least(F.max(load).over(cumulative), partial_sum + carry),
    )
    return (
        summed.withColumn("earlier", boundary_state)
        .withColumn("earlier", last(prev_block, ignorenulls=True).over(cumulative))
        .select(*loads.columns, smoothed.alias("smoothed_load"))
    )


def _job_time_window() -> WindowSpec:
    return Window.partitionBy("job_id").orderBy("time_stamp")
