"""Numeric expressions that are robust to dirty readings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    length,
    lit,
    log1p,
    pmod,
    signum,
    when,
    xxhash64,
)

from tracetide.functions import as_column

_FLOAT_BITS = 24


def is_finite(value: Column | str) -> Column:
    """Return false for NaN (which Spark orders above infinity) and both infinities, and null for null."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Return true for a finite value greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite(value: Column | str) -> Column:
    """Cast to double, replacing non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value).cast("double"))


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has more than one distinct value. Unlike variance, this has no rounding error."""
    return F.min(value) < F.max(value)


def hash_bucket(n_buckets: Column | str | int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed bucket in ``[0, n_buckets)``."""
    return pmod(xxhash64(*keys), as_column(n_buckets))


def power_of_two_floor(count: Column | str) -> Column:
    """Round a positive integer down to a power of two."""
    return call_function("shiftleft", lit(1).cast("long"), length(F.bin(count)) - 1)


def magnitude_bucket(value: Column | str) -> Column:
    """Map a finite value to an order-preserving, log-scale bucket with a relative width of about 1%."""
    value = as_column(value).cast("double")
    return (signum(value) * log1p(F.abs(value) * 1e12) * 100).cast("long")


def split_for_exact_sum(
    value: Column, min_magnitude: float, max_magnitude: float
) -> list[Column]:
    """Split a 32-bit float into doubles that sum to it, least significant part first.

    ``min_magnitude`` and ``max_magnitude`` bound the absolute value of non-zero readings. Each part covers a fixed
    range of 24 bits, so half a billion of them can be added and subtracted without rounding. A running total per
    part therefore has no residual error after a very large reading is subtracted again.
    """
    min_exponent = math.frexp(min_magnitude)[1] - _FLOAT_BITS
    max_exponent = math.frexp(max_magnitude)[1]
    split_exponents = range(min_exponent + _FLOAT_BITS, max_exponent, _FLOAT_BITS)
    remainders = [
        lit(0.0),
        *[value % 2.0**exponent for exponent in split_exponents],
        value,
    ]
    return [upper - lower for lower, upper in zip(remainders, remainders[1:])]
