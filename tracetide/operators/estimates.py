"""Approximate distinct counts and quantiles using sketches, which stay small regardless of input size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_float,
    kll_sketch_agg_float,
    kll_sketch_get_n_float,
    kll_sketch_get_quantile_float,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tracetide.functions.numeric import is_finite
from tracetide.functions.records import count_records, all_not_null
from tracetide.functions.time import day_no, floor_period_index
from tracetide.operators.grid import TickGrid, explode_to_ticks
from tracetide.operators.series import reindex_to_grid
from tracetide.schema import METRICS, TASK_KEY

_DISTINCT_COUNT_KEYS = {
    "jobs": ("job_id",),
    "tasks": TASK_KEY,
    "machines": ("machine_id",),
}
# HyperLogLog with 2**14 registers has a standard error of 0.8% and uses about 8 KB.
_HLL_PRECISION = 14
# KLL sketch sizes. At 99% confidence, the rank errors are within 0.02% and 0.14% respectively.
_TRACE_SKETCH_SIZE = 16_384
_TICK_SKETCH_SIZE = 2_048
_SKETCHES_PER_MERGE = 1_024


def daily_sketches(usage: DataFrame) -> DataFrame:
    """Return one row per ``day_no``, with ``n_records`` and HLL sketches of ``jobs``, ``tasks`` and ``machines``."""
    hashed_keys = {
        name: when(all_not_null(*key), xxhash64(*key))
        for name, key in _DISTINCT_COUNT_KEYS.items()
    }
    return (
        usage.filter(all_not_null("start_time"))
        .groupBy(day_no("start_time").alias("day_no"))
        .agg(
            count_records(),
            *[
                hll_sketch_agg(key, _HLL_PRECISION).alias(name)
                for name, key in hashed_keys.items()
            ],
        )
    )


def estimate_rolling_distinct_counts(
    sketches: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Estimate distinct counts over trailing windows of ``span_days``, ending on each day in :func:`daily_sketches`."""
    day = col("day_no")
    exploded_sketches = (
        sketches.withColumn("span_days", explode(lit(sorted(set(window_days)))))
        .withColumn(
            "days_later", explode(sequence(lit(0), col("span_days") - 1, lit(1)))
        )
        .withColumn("day_no", day + col("days_later"))
    )
    rolling_counts = exploded_sketches.groupBy("day_no", "span_days").agg(
        F.sum("n_records").alias("n_records"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
            for name in _DISTINCT_COUNT_KEYS
        ],
        (F.min("days_later") == 0).alias("day_occurs"),
    )
    return rolling_counts.filter("day_occurs").drop("day_occurs")


def estimate_metric_quantiles(
    usage: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact count (``n_values``) and approximate percentiles of each ``metric``'s finite values.

    Per-partition sketches are merged in two stages, so no single Spark task has to merge them all.
    """
    sketches = array(
        *[
            kll_sketch_agg_float(when(is_finite(name), col(name)), _TRACE_SKETCH_SIZE)
            for name in METRICS
        ]
    )
    merged_sketches = (
        usage.withColumn(
            "merge_group", floor_period_index(spark_partition_id(), _SKETCHES_PER_MERGE)
        )
        .groupBy("merge_group")
        .agg(sketches.alias("sketches"))
        .select(posexplode("sketches"))
        .groupBy("pos")
        .agg(kll_merge_agg_float("col", _TRACE_SKETCH_SIZE).alias("sketch"))
    )
    metric_names = usage.sparkSession.range(1).select(
        posexplode(lit(list(METRICS))).alias("pos", "metric")
    )
    estimates = metric_names.join(
        merged_sketches.select("pos", *_sketch_quantile_columns(percentiles)),
        "pos",
        "left",
    )
    return estimates.drop("pos").fillna(0, "n_values")


def estimate_cpu_percentile_bands(
    usage: DataFrame, grid: TickGrid, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact count (``n_values``) and approximate percentiles of the finite CPU values active at each tick."""
    sketches = (
        explode_to_ticks(usage.filter(is_finite("mean_cpu_usage")), grid)
        .groupBy("time_stamp")
        .agg(kll_sketch_agg_float("mean_cpu_usage", _TICK_SKETCH_SIZE).alias("sketch"))
    )
    return reindex_to_grid(
        sketches.select("time_stamp", *_sketch_quantile_columns(percentiles)),
        grid,
        ["n_values"],
    )


def _sketch_quantile_columns(percentiles: Sequence[int]) -> list[Column]:
    n_values = kll_sketch_get_n_float("sketch")
    quantiles = {
        percentile: kll_sketch_get_quantile_float("sketch", lit(percentile / 100))
        for percentile in percentiles
    }
    return [
        n_values.alias("n_values"),
        *[
            when(n_values > 0, value.cast("double")).alias(f"p{percentile}")
            for percentile, value in quantiles.items()
        ],
    ]
