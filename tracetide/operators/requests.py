"""Batch computation of time series requests, each with its own job, step and time range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, lit, struct, when

from tracetide.functions.records import (
    interval_bounds_aggs,
    has_duration,
    is_active_at,
    overlaps_range,
    sums,
)
from tracetide.functions.time import (
    MEASUREMENT_PERIOD,
    SECOND,
    ceil_period_index,
    period_start,
)
from tracetide.operators.grid import compute_horizon, explode_tick_ranges
from tracetide.operators.intervals import explode_to_periods
from tracetide.operators.joins import lookup_table, salted_join
from tracetide.schema import SERIES_COLUMNS, SERIES_METRICS, TIME_COLUMNS

_RANGE_COLUMNS = ("first_tick", "tick_limit")


def validate_requests(requests: DataFrame, usage: DataFrame) -> DataFrame:
    """Add each request's range (``first_tick`` to ``tick_limit``) and its rejection ``reason``, if any.

    A null range bound defaults to the corresponding bound of the trace.
    """
    t0, t1 = compute_horizon(usage, step_s=1).select("t0", "t1").first()
    first_tick = coalesce("from_time", lit(t0))
    tick_limit = coalesce("to_time", lit(t1))
    reason = (
        when(col("step_s").isNull(), "missing_step")
        .when(col("step_s") <= 0, "step_not_positive")
        .when(~coalesce(first_tick < tick_limit, lit(False)), "no_ticks")
    )
    return requests.withColumns(
        {"first_tick": first_tick, "tick_limit": tick_limit, "reason": reason}
    )


def build_requested_series(
    validated_requests: DataFrame, usage: DataFrame
) -> DataFrame:
    """Build the series for every valid request, keyed by ``request_id``. A null job selects the whole cluster.

    Each distinct (job, timestamp) pair is computed once, however many requests include it. Records are
    pre-aggregated by interval and joined only to timestamps in the same measurement period, which also spreads
    the cluster and any very large job over many tasks. The final join is salted to avoid skew when many
    requests share a timestamp.
    """
    valid_requests = validated_requests.filter(col("reason").isNull()).select(
        "request_id", "job_id", "step_s", *_RANGE_COLUMNS
    )
    step = col("step_s").cast("long") * SECOND
    request_ticks = explode_tick_ranges(
        valid_requests, *map(col, _RANGE_COLUMNS), step
    ).select("request_id", _scope_join_key(), "time_stamp")
    distinct_ticks = request_ticks.select("scope", "time_stamp").distinct()
    # Spark estimates the ticks' size from their small source table and would broadcast them without the hint.
    bucketed_ticks = distinct_ticks.withColumn(
        "period", period_start("time_stamp", MEASUREMENT_PERIOD)
    ).hint("merge")
    tick_totals = (
        explode_to_periods(
            _aggregate_requested_intervals(valid_requests, usage), MEASUREMENT_PERIOD
        )
        .join(bucketed_ticks, ["scope", "period"])
        .filter(is_active_at(col("time_stamp")))
        .groupBy("scope", "time_stamp")
        .agg(*sums(SERIES_METRICS))
    )
    request_series = salted_join(
        request_ticks, tick_totals, ["scope", "time_stamp"], "left"
    )
    return request_series.select("request_id", *SERIES_COLUMNS)


def _aggregate_requested_intervals(
    valid_requests: DataFrame, usage: DataFrame
) -> DataFrame:
    """Sum the metrics by scope and interval within the requested time range.

    If all ticks fall on whole seconds, records that start and end within the same seconds are active at the same
    ticks and are aggregated together. This bounds the number of intervals per period regardless of record count.
    """
    range_start, range_end, is_second_aligned = valid_requests.agg(
        F.min("first_tick"), F.max("tick_limit"), every(col("first_tick") % SECOND == 0)
    ).first()
    records = usage.filter(
        has_duration() & overlaps_range(range_start or 0, range_end or 0)
    )
    cluster_records = records.withColumn("job_id", lit(None).cast("long"))
    job_records = records.join(
        lookup_table(valid_requests.select("job_id").distinct()), "job_id", "semi"
    )
    time_buckets = [
        ceil_period_index(name, SECOND if is_second_aligned else 1)
        for name in TIME_COLUMNS
    ]
    intervals = (
        cluster_records.unionByName(job_records)
        .groupBy(_scope_join_key(), *time_buckets)
        .agg(*interval_bounds_aggs(), *sums(SERIES_METRICS))
    )
    return intervals.select("scope", *TIME_COLUMNS, *SERIES_METRICS)


def _scope_join_key() -> Column:
    """Return ``job_id`` as a null-safe join key. The struct lets a null job (the whole cluster) match itself."""
    return struct("job_id").alias("scope")
