"""Predicates and aggregates over rows that have a ``start_time`` and an ``end_time``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tracetide.functions.numeric import finite
from tracetide.functions.time import DAY, micros_to_seconds


def has_duration() -> Column:
    """Match rows with a positive duration, excluding null bounds and empty or inverted intervals."""
    return col("start_time") < col("end_time")


def all_not_null(*column_names: str) -> Column:
    """Match rows where none of the columns is null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def is_active_at(timestamp: Column | int) -> Column:
    """Match rows whose half-open interval ``[start_time, end_time)`` contains the timestamp."""
    return (col("start_time") <= timestamp) & (col("end_time") > timestamp)


def overlaps_range(start: int, stop: int) -> Column:
    """Match rows that overlap ``[start, stop)``, in a form that supports predicate pushdown."""
    return (col("start_time") < stop) & (col("end_time") > start)


def duration() -> Column:
    """Return the interval duration in microseconds."""
    return col("end_time") - col("start_time")


def running_days() -> Column:
    """Return the interval duration in fractional days."""
    return (duration() / float(DAY)).alias("running_days")


def bounds_in_seconds() -> list[Column]:
    """Return the interval bounds in fractional seconds, as ``st`` and ``et``."""
    return [
        micros_to_seconds("start_time").alias("st"),
        micros_to_seconds("end_time").alias("et"),
    ]


def interval_bounds_aggs() -> list[Column]:
    """Aggregate the earliest start and latest end, keeping the column names so each group is also an interval."""
    return [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    ]


def count_records() -> Column:
    """Count the rows in each group as ``n_records``."""
    return count("*").alias("n_records")


def sums(column_names: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name. A sum is null if there are no values, and NaN if any value is NaN."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in column_names]


def time_weighted_sum(rate: Column | str, time_unit: int) -> Column:
    """Sum finite rates weighted by row duration in the given time unit, or return null if there are none."""
    return F.sum(finite(rate) * duration()) / float(time_unit)
