"""The tick grid, and helpers that map intervals to the ticks they cover.

Spark would plan the range join ``start_time <= tick < end_time`` as a nested loop join. Because ticks are evenly
spaced, each interval's ticks can be generated directly instead, with no join and no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tracetide.functions import as_column
from tracetide.functions.records import (
    bounds_in_seconds,
    interval_bounds_aggs,
    overlaps_range,
    sums,
)
from tracetide.functions.time import (
    SECOND,
    truncate_to_second,
    floor_period_index,
    step_micros,
)
from tracetide.session import get_shuffle_partitions

# Later than any trace timestamp, but small enough to avoid 64-bit overflow in tick arithmetic.
_MAX_TIMESTAMP = 2**62
_TICKS_PER_BLOCK = 1_024


def ceil_to_tick(
    timestamp: Column | str, origin: Column | int, step: Column | int
) -> Column:
    """Round a non-null timestamp up to the nearest ``origin + k * step``, where ``k >= 0``."""
    origin = as_column(origin)
    clamped = greatest(timestamp, origin)
    return clamped + pmod(origin - clamped, as_column(step))


@dataclass(frozen=True)
class TickGrid:
    """Timestamps (ticks) spaced ``step`` apart in the half-open range ``[start, stop)``, in microseconds."""

    start: int
    stop: int
    step: int

    @classmethod
    def covering(cls, intervals: DataFrame, step_s: int) -> "TickGrid":
        """Build a grid from the earliest start to the latest end, both truncated to whole seconds.

        This runs one aggregation over the two time columns. Pass a bounds index to avoid scanning the records.
        """
        step = step_micros(step_s)
        start, stop = compute_horizon(intervals, step_s).select("t0", "t1").first()
        return (
            cls(0, 0, step) if start is None or stop is None else cls(start, stop, step)
        )

    @classmethod
    def between(cls, from_s: int, to_s: int, step_s: int) -> "TickGrid":
        """Build a grid over ``[from_s, to_s)``, given in seconds."""
        return cls(from_s * SECOND, to_s * SECOND, step_micros(step_s))

    @classmethod
    def endless(cls, from_s: int, step_s: int) -> "TickGrid":
        """Build an unbounded grid for streaming."""
        return cls(from_s * SECOND, _MAX_TIMESTAMP, step_micros(step_s))

    def within(self, from_s: int | None, to_s: int | None) -> "TickGrid":
        """Restrict this grid to ``[from_s, to_s)``, given in seconds. None leaves that bound unchanged."""
        lower_bound = self.start if from_s is None else max(self.start, from_s * SECOND)
        stop = self.stop if to_s is None else min(self.stop, to_s * SECOND)
        return TickGrid(
            lower_bound + (self.start - lower_bound) % self.step, stop, self.step
        )

    @property
    def n_ticks(self) -> int:
        """The number of ticks, which is an upper bound on the row count of any one series."""
        return len(range(self.start, self.stop, self.step))

    def ticks(self, spark: SparkSession) -> DataFrame:
        """Return one row per tick, with the tick as ``time_stamp``."""
        n_partitions = 1 + self.n_ticks // 1_000_000
        return spark.range(
            self.start, max(self.start, self.stop), self.step, n_partitions
        ).toDF("time_stamp")

    def ticks_for_each(self, keys: DataFrame) -> DataFrame:
        """Return the Cartesian product of ``keys`` and the grid's ticks."""
        return explode_tick_ranges(
            keys, lit(self.start), lit(self.stop), lit(self.step)
        )

    def first_tick(self) -> Column:
        """Return the first tick at or after a row's ``start_time``."""
        return ceil_to_tick("start_time", self.start, self.step)

    def tick_limit(self) -> Column:
        """Return the exclusive upper bound on a row's ticks."""
        return least("end_time", lit(self.stop))

    def is_hit(self) -> Column:
        """Return a predicate matching rows that are active at one or more ticks."""
        in_range = overlaps_range(self.start, self.stop)
        return in_range & (when(in_range, self.first_tick()) < self.tick_limit())

    def n_hits(self) -> Column:
        """Return the number of ticks at which a row is active."""
        n_additional_ticks = floor_period_index(
            self.tick_limit() - 1 - self.first_tick(), self.step
        )
        return when(self.is_hit(), n_additional_ticks + 1).otherwise(0)

    def whole_steps(self) -> dict[str, Column]:
        """Return grid-aligned bounds for a row matching :meth:`is_hit`: its first tick to one step after its last."""
        return {
            "start_time": self.first_tick(),
            "end_time": ceil_to_tick(self.tick_limit(), self.start, self.step),
        }

    def streak(self, keys: Sequence[str]) -> Column:
        """Return a gaps-and-islands ID for each key's runs of consecutive ticks. Requires at most one row per key and tick."""
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy("time_stamp")
        )
        return col("time_stamp") - row_number.cast("long") * self.step


def compute_time_extent(intervals: DataFrame) -> DataFrame:
    """Return one row with the earliest start ``st`` and latest end ``et`` in seconds, each null if it has no values."""
    return intervals.agg(*interval_bounds_aggs()).select(*bounds_in_seconds())


def compute_horizon(intervals: DataFrame, step_s: int) -> DataFrame:
    """Return one row with the time extent, its whole-second bounds ``t0`` and ``t1`` in microseconds, and ``n_ticks``."""
    t0 = truncate_to_second("start_time")
    t1 = truncate_to_second("end_time")
    n_ticks = when(
        t0 < t1, floor_period_index(t1 - t0 - 1, step_micros(step_s)) + 1
    ).otherwise(0)
    return intervals.agg(*interval_bounds_aggs()).select(
        *bounds_in_seconds(), t0.alias("t0"), t1.alias("t1"), n_ticks.alias("n_ticks")
    )


def explode_to_ticks(records: DataFrame, grid: TickGrid) -> DataFrame:
    """Explode each record into one row per tick at which it is active, with the tick as ``time_stamp``."""
    ticks = sequence(
        grid.first_tick(), grid.tick_limit() - 1, lit(grid.step).cast("long")
    )
    return records.filter(grid.is_hit()).withColumn("time_stamp", explode(ticks))


def sum_by_tick_range(
    records: DataFrame,
    grid: TickGrid,
    measures: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate records that cover the same ticks, so that ranges are exploded instead of individual records.

    The grid bounds the number of ranges, so the cost of long records and fine steps does not grow with the trace.
    """
    aligned_records = records.filter(grid.is_hit()).withColumns(grid.whole_steps())
    return aligned_records.groupBy(*keys, "start_time", "end_time").agg(*sums(measures))


def explode_tick_ranges(
    ranges: DataFrame, start: Column, stop: Column, step: Column
) -> DataFrame:
    """Explode each row into one row per ``time_stamp`` in ``[start, stop)``.

    Intended for few rows with many ticks each. Ranges are split into blocks and repartitioned before they are
    exploded, so neither a long range nor a small input ends up in a single task.
    """
    start = start.cast("long")
    stop = stop.cast("long")
    step = step.cast("long")
    block_start = col("_block")
    block_length = step * _TICKS_PER_BLOCK
    blocks = ranges.filter(start < stop).withColumn(
        "_block", explode(sequence(start, greatest(start, stop - 1), block_length))
    )
    ticks = sequence(
        block_start, block_start + least(block_length, stop - block_start) - 1, step
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(ranges.sparkSession), *blocks.columns
    )
    return repartitioned.withColumn("time_stamp", explode(ticks)).drop("_block")
