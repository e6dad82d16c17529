"""Resampling of interval records into regular time series.

Series are point-sampled: each tick sums the full values of the records active at that time, so a record that
falls between two ticks is not counted. An empty sum is null, never zero, and NaN readings propagate to the sum.
Only partial sums are shuffled, never raw records.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from tracetide.functions.numeric import split_for_exact_sum, finite, is_positive
from tracetide.functions.records import (
    count_records,
    interval_bounds_aggs,
    has_duration,
    all_not_null,
    sums,
)
from tracetide.functions.time import (
    MEASUREMENT_PERIOD,
    SECOND,
    ceil_period_index,
    floor_period_index,
    step_micros,
)
from tracetide.operators.bounds import files_at_ticks
from tracetide.operators.grid import (
    TickGrid,
    explode_to_ticks,
    sum_by_tick_range,
    ceil_to_tick,
)
from tracetide.operators.intervals import explode_to_periods
from tracetide.operators.scans import lead_value, running_sum, prefix_scan
from tracetide.schema import SERIES_COLUMNS, SERIES_METRICS, TASK_KEY, TIME_COLUMNS

_MEASURES = (*SERIES_METRICS, "n_records")


def sum_by_tick(
    usage: DataFrame,
    grid: TickGrid,
    keys: Sequence[str] = (),
    frame: DataFrame | None = None,
) -> DataFrame:
    """Sum the series metrics and ``n_records`` for each combination of ``keys`` and tick with an active record.

    ``frame`` lists the keys and ticks to include even if they have no active records.
    """
    records = usage.select(
        *keys, *TIME_COLUMNS, *SERIES_METRICS, lit(1).alias("n_records")
    )
    # Pre-aggregation gains little with many keys and about one tick per record, and a stream can aggregate only once.
    if (not keys or grid.step < MEASUREMENT_PERIOD) and not usage.isStreaming:
        records = sum_by_tick_range(records, grid, _MEASURES, keys)
    return _sum_by_key_and_tick(explode_to_ticks(records, grid), keys, frame)


def build_resource_series(usage: DataFrame, grid: TickGrid) -> DataFrame:
    """Build a single series over all input records, with a row for every tick of the grid."""
    return sum_by_tick(usage, grid, frame=grid.ticks(usage.sparkSession)).select(
        *SERIES_COLUMNS
    )


def build_machine_series(usage: DataFrame, grid: TickGrid) -> DataFrame:
    """Build a series for each machine in the input, with a row for every tick."""
    machine_records = usage.filter(all_not_null("machine_id"))
    frame = grid.ticks_for_each(machine_records.select("machine_id").distinct())
    return sum_by_tick(machine_records, grid, ["machine_id"], frame).select(
        "machine_id", "n_records", *SERIES_COLUMNS
    )


def build_aligned_job_series(
    usage: DataFrame, grid: TickGrid, job_ids: Sequence[int]
) -> DataFrame:
    """Build a series with a row per tick for each of a few jobs; ``job_rank`` is the 1-based index in ``job_ids``."""
    job_id_array = lit(list(job_ids)).cast("array<bigint>")
    frame = grid.ticks(usage.sparkSession).withColumn("job_id", explode(job_id_array))
    series = sum_by_tick(
        usage.filter(col("job_id").isin(*job_ids)), grid, ["job_id"], frame
    )
    job_rank = array_position(job_id_array, col("job_id")).cast("int")
    return series.select("job_id", job_rank.alias("job_rank"), *SERIES_COLUMNS)


def build_series_by_file(
    usage: DataFrame, bounds: DataFrame, grid: TickGrid
) -> DataFrame:
    """Compute partial sums per input file at every tick within the file's bounds."""
    series = sum_by_tick(usage, grid, ["file_no"], files_at_ticks(bounds, grid))
    return series.select(*SERIES_COLUMNS, "file_no")


def build_multi_step_series(usage: DataFrame, steps_s: Sequence[int]) -> DataFrame:
    """Build the whole trace's series at several step sizes, keyed by ``step_s``, in one pass over the metrics."""
    steps = sorted({step_micros(step_s) for step_s in steps_s})
    grid = TickGrid.covering(usage, math.gcd(*steps) // SECOND)
    range_totals = sum_by_tick_range(
        usage.withColumn("n_records", lit(1)), grid, _MEASURES
    )
    step = col("step")
    exploded_steps = explode(lit(steps).cast("array<bigint>"))
    first_tick = ceil_to_tick("start_time", grid.start, step)
    active_records = (
        range_totals.withColumn("step", exploded_steps)
        .filter(first_tick < grid.tick_limit())
        .withColumn(
            "time_stamp", explode(sequence(first_tick, grid.tick_limit() - 1, step))
        )
    )
    frame = grid.ticks(usage.sparkSession).withColumn("step", exploded_steps)
    series = _sum_by_key_and_tick(
        active_records,
        ["step"],
        frame.filter((col("time_stamp") - grid.start) % step == 0),
    )
    return series.select(
        floor_period_index(step, SECOND).cast("int").alias("step_s"), *SERIES_COLUMNS
    )


def preaggregate_usage(
    usage: DataFrame, job_id: int | None = None, file_col: str = "file_no"
) -> DataFrame:
    """Pre-aggregate a trace while preserving its file bounds and its series at every step size.

    Ticks fall on whole seconds, so records from one file that start and end within the same seconds can be
    summed. This bounds the output size regardless of the number of tasks. If ``job_id`` is given, only that
    job's metrics are kept.
    """
    if job_id is not None:
        is_target_job = col("job_id") == job_id
        usage = usage.withColumns(
            {name: when(is_target_job, col(name)) for name in SERIES_METRICS}
        )
    time_buckets = [ceil_period_index(name, SECOND) for name in TIME_COLUMNS]
    aggregated = usage.groupBy(file_col, *time_buckets).agg(
        *interval_bounds_aggs(), *sums(SERIES_METRICS)
    )
    return aggregated.select(file_col, *TIME_COLUMNS, *SERIES_METRICS)


def time_weighted_series(usage: DataFrame, grid: TickGrid) -> DataFrame:
    """Compute the time-weighted mean of finite readings and the record count over the step after each tick."""
    weighted_aggs = [
        (F.sum(finite(name) * col("overlap")) / grid.step).alias(name)
        for name in SERIES_METRICS
    ]
    buckets = explode_to_periods(usage, grid.step, grid.start).withColumnRenamed(
        "period", "time_stamp"
    )
    means = buckets.groupBy("time_stamp").agg(*weighted_aggs, count_records())
    return reindex_to_grid(means, grid, ["n_records"]).select(
        *SERIES_COLUMNS, "n_records"
    )


def count_active_by_tick(usage: DataFrame, grid: TickGrid) -> DataFrame:
    """Return exact counts of the records, jobs, tasks and machines active at each tick."""
    distinct_keys = {
        "n_jobs": ["job_id"],
        "n_tasks": TASK_KEY,
        "n_machines": ["machine_id"],
    }
    counts = (
        explode_to_ticks(usage, grid)
        .groupBy("time_stamp")
        .agg(
            count_records(),
            *[count_distinct(*key).alias(name) for name, key in distinct_keys.items()],
        )
    )
    return reindex_to_grid(counts, grid, ["n_records", *distinct_keys])


def reindex_to_grid(
    series: DataFrame, grid: TickGrid, count_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per grid tick, filling missing ticks with 0 in ``count_columns`` and null elsewhere."""
    reindexed = grid.ticks(series.sparkSession).join(series, "time_stamp", "left")
    return reindexed.withColumns(
        {name: coalesce(name, lit(0)) for name in count_columns}
    )


def build_step_function(usage: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the active record count and the sums of finite readings between consecutive interval boundaries.

    This is a sweep line: each record adds its readings at its start and subtracts them at its end. The running
    totals are exact, so rounding error does not accumulate however long the trace is.
    """
    records = usage.filter(has_duration())
    measures = {"n_records": lit(1)}
    totals = []
    for name, magnitude_range in zip(metrics, _get_magnitude_ranges(records, metrics)):
        parts = split_for_exact_sum(
            coalesce(finite(name), lit(0.0)),
            magnitude_range.smallest or 1.0,
            magnitude_range.largest or 1.0,
        )
        part_names = [f"{name}_{index}" for index in range(len(parts))]
        measures |= dict(zip(part_names, parts)) | {
            f"n_{name}": finite(name).isNotNull().cast("int")
        }
        totals.append(
            when(col(f"n_{name}") > 0, reduce(add, map(col, part_names))).alias(name)
        )

    events = records.withColumns(measures).select(
        *measures, expr("stack(2, start_time, 1, end_time, -1) AS (valid_from, sign)")
    )
    deltas = events.groupBy("valid_from").agg(
        *[expr(f"sum(sign * {name}) AS {name}") for name in measures]
    )
    segments = prefix_scan(
        deltas,
        keys=[],
        order=["valid_from"],
        block=floor_period_index("valid_from", 60 * SECOND),
        valid_to=lead_value("valid_from"),
        **{name: running_sum(name) for name in measures},
    )
    return segments.filter(all_not_null("valid_to")).select(
        "valid_from", "valid_to", "n_records", *totals
    )


def _get_magnitude_ranges(records: DataFrame, metrics: Sequence[str]) -> Sequence:
    """Return the minimum and maximum absolute value of each metric's finite, non-zero readings."""
    magnitudes = [when(is_positive(F.abs(name)), F.abs(name)) for name in metrics]
    ranges = [
        struct(F.min(magnitude).alias("smallest"), F.max(magnitude).alias("largest"))
        for magnitude in magnitudes
    ]
    return records.agg(*ranges).first()


def _sum_by_key_and_tick(
    active_records: DataFrame, keys: Sequence[str], frame: DataFrame | None
) -> DataFrame:
    """Sum by key and tick. ``frame`` is unioned in as rows with null metrics, which avoids an outer join."""
    df = active_records.select(*keys, "time_stamp", *_MEASURES)
    if frame is not None:
        df = df.unionByName(
            frame.withColumn("n_records", lit(0)), allowMissingColumns=True
        )
    return df.groupBy(*keys, "time_stamp").agg(*sums(_MEASURES))
