"""Time units and exact integer arithmetic on trace timestamps."""

from numbers import Real

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, rint

from tracetide.functions import as_column

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

# Duration of a typical record: the cluster samples each task every five minutes.
MEASUREMENT_PERIOD = 300 * SECOND


def step_micros(step_s: int) -> int:
    """Turn a step into microseconds, rejecting one that is not a positive whole number of seconds."""
    if (
        isinstance(step_s, bool)
        or not isinstance(step_s, Real)
        or step_s <= 0
        or step_s % 1 != 0
    ):
        raise ValueError(
            f"the step must be a positive whole number of seconds, not {step_s!r}"
        )
    return int(step_s) * SECOND


def micros_to_seconds(micros: Column | str) -> Column:
    """Convert microseconds to fractional seconds, as a double."""
    return as_column(micros) / float(SECOND)


def seconds_to_micros(seconds: Column | str) -> Column:
    """Convert seconds to microseconds, first truncating toward zero to whole seconds."""
    return as_column(seconds).cast("long") * SECOND


def seconds_to_nearest_micros(seconds: Column | str) -> Column:
    """Invert :func:`micros_to_seconds`, returning null for non-finite or out-of-range values."""
    return rint(as_column(seconds) * SECOND).try_cast("long")


def truncate_to_second(micros: Column | str) -> Column:
    """Truncate a timestamp toward zero to a whole second."""
    micros = as_column(micros)
    return micros - micros % SECOND


def floor_period_index(timestamp: Column | str, period: Column | int) -> Column:
    """Return the index of the period containing a timestamp, counted from time 0 and negative before it."""
    timestamp = as_column(timestamp)
    period = as_column(period)
    return call_function("div", timestamp, period) - (timestamp % period < 0).cast(
        "long"
    )


def ceil_period_index(timestamp: Column | str, period: int) -> Column:
    """Return the index of the first period that starts at or after a timestamp."""
    return floor_period_index(timestamp, period) + (
        as_column(timestamp) % period != 0
    ).cast("long")


def period_start(timestamp: Column | str, period: int) -> Column:
    """Return the start of the period containing a timestamp."""
    timestamp = as_column(timestamp)
    return timestamp - pmod(timestamp, lit(period))


def day_no(timestamp: Column | str) -> Column:
    """Return the number of days since time 0, rounded down."""
    return floor_period_index(timestamp, DAY)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the hour of day (0-23), treating time 0 as midnight."""
    return call_function("div", pmod(timestamp, lit(DAY)), lit(HOUR)).cast("int")
