"""Interval algebra on rows with a ``start_time`` and an ``end_time``.

The data can be heavily skewed towards one job, task or machine, so these operators avoid grouping by key alone.
Intervals are first split at fixed time boundaries, so each time slice of a key can be processed independently.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    session_window,
    struct,
    timestamp_micros,
    when,
)

from tracetide.functions.numeric import hash_bucket
from tracetide.functions.records import duration, has_duration
from tracetide.functions.time import HOUR, period_start
from tracetide.operators.joins import lookup_table
from tracetide.session import get_shuffle_partitions

_ARRIVALS_PER_LANE = 256


def explode_to_periods(
    intervals: DataFrame, period_length: int, origin: int = 0
) -> DataFrame:
    """Explode intervals into one row per overlapping period, adding the ``period`` start and ``overlap`` in microseconds.

    Periods are ``period_length`` long and aligned to ``origin``. Rows without a positive duration are dropped.
    """
    start = col("start_time")
    end = col("end_time")
    period = col("period")
    first_period = period_start(start - origin, period_length) + origin
    return (
        intervals.filter(has_duration())
        .withColumn(
            "period",
            explode(sequence(first_period, end - 1, lit(period_length).cast("long"))),
        )
        .withColumn(
            "overlap", least(end, period + period_length) - greatest(start, period)
        )
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: int = 0,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    slice_length: int = HOUR,
) -> DataFrame:
    """Transitively merge each key's intervals that overlap, touch or are at most ``gap`` apart.

    The result has the keys, ``start_time``, ``end_time``, and the aggregated ``sums`` and ``maxima`` columns.
    Intervals are merged within each slice first. Only the segments that touch a slice boundary, at most two
    per slice, are then merged in a single group per key.
    """
    start = col("start_time")
    end = col("end_time")
    period = col("period")
    padded = intervals.filter(has_duration()).select(
        *keys, start, (end + gap).alias("end_time"), *sums, *maxima
    )
    first_slice_values = {name: when(start >= period, col(name)) for name in sums}
    segments = explode_to_periods(padded, slice_length).withColumns(
        first_slice_values | _clip_to_period(slice_length)
    )
    aggregations = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    merged_per_slice = _merge_overlapping_intervals(
        segments, [*keys, "period"], aggregations
    )
    is_interior = (start > period) & (end < period + slice_length)
    rekeyed = merged_per_slice.withColumn("period", when(is_interior, period))
    return (
        _merge_overlapping_intervals(rekeyed, [*keys, "period"], aggregations)
        .withColumn("end_time", end - gap)
        .drop("period")
    )


def compute_coverage(
    intervals: DataFrame, keys: Sequence[str], slice_length: int = HOUR
) -> DataFrame:
    """Split each key's covered time into disjoint segments, with the number of active intervals as ``depth``.

    A segment never crosses a slice boundary; ``period`` is the start of its slice.
    """
    clipped = explode_to_periods(intervals, slice_length).withColumns(
        _clip_to_period(slice_length)
    )
    events = clipped.select(
        *keys,
        "period",
        expr("stack(2, start_time, 1, end_time, -1) AS (instant, change)"),
    )
    deltas = events.groupBy(*keys, "period", "instant").agg(
        F.sum("change").alias("change")
    )
    slice_window = Window.partitionBy(*keys, "period").orderBy("instant")
    segments = deltas.filter(col("change") != 0).select(
        *keys,
        "period",
        col("instant").alias("start_time"),
        lead("instant").over(slice_window).alias("end_time"),
        F.sum("change")
        .over(slice_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("depth"),
    )
    return segments.filter(col("depth") > 0)


def find_colocation_intervals(
    placements: DataFrame, place: str, member: str, bin_length: int
) -> DataFrame:
    """Return every interval during which two members, ``member_a < member_b``, have the same ``place``.

    A member's intervals in one place must not overlap, and ``placements`` is scanned three times. An overlap begins
    when one interval starts while another is active, so each start is compared only with the intervals in its own
    short time bin. The cost scales with the number of overlaps, not quadratically with the members per place.
    Skewed bins are split further by salting the join key with ``lane``.
    """
    bin_keys = [place, "period"]
    starts = placements.withColumn("period", period_start("start_time", bin_length))
    n_salts = ceil(count("*") / _ARRIVALS_PER_LANE).alias("n_lanes")
    salt_counts = lookup_table(starts.groupBy(*bin_keys).agg(n_salts))
    starting_df = starts.join(salt_counts, bin_keys).withColumn(
        "lane", hash_bucket("n_lanes", member) + 1
    )
    active_df = explode_to_periods(placements, bin_length).join(salt_counts, bin_keys)
    active_df = active_df.withColumn("lane", explode(sequence(lit(1), "n_lanes")))

    # The join outputs far more rows than it reads, so Spark must not coalesce its small input partitions.
    n_partitions = get_shuffle_partitions(placements.sparkSession)
    placement = struct("start_time", member, "end_time")
    active_df, starting_df = (
        df.select(*bin_keys, "lane", placement.alias(alias)).repartition(
            n_partitions, *bin_keys, "lane"
        )
        for alias, df in (("host", active_df), ("guest", starting_df))
    )
    active, starting = col("host"), col("guest")
    return (
        active_df.join(starting_df.hint("merge"), [*bin_keys, "lane"])
        .filter((active < starting) & (starting["start_time"] < active["end_time"]))
        .select(
            place,
            least(active[member], starting[member]).alias("member_a"),
            greatest(active[member], starting[member]).alias("member_b"),
            starting["start_time"].alias("start_time"),
            least(active["end_time"], starting["end_time"]).alias("end_time"),
        )
    )


def _clip_to_period(slice_length: int) -> dict[str, Column]:
    return {
        "start_time": greatest("start_time", "period"),
        "end_time": least("end_time", col("period") + slice_length),
    }


def _merge_overlapping_intervals(
    intervals: DataFrame, keys: Sequence[str], aggregations: Mapping[str, Callable]
) -> DataFrame:
    """Merge overlapping and adjacent intervals using a session window whose gap is each interval's duration."""
    gap_duration = expr("make_interval(0, 0, 0, 0, 0, 0, 0.000001)") * duration()
    merged = intervals.groupBy(
        *keys, session_window(timestamp_micros("start_time"), gap_duration)
    ).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()],
    )
    return merged.drop("session_window")
