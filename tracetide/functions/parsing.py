"""Strict parsing of numbers from text.

Spark's casts and CSV reader accept values that are invalid in a trace (``nan``, ``Inf``, ``1d``, ``0x1p3``, padded
integers), and would treat malformed fields as valid readings. These expressions detect such fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_READING_PATTERN = rf"(?:{_MANTISSA_PATTERN}(?:[eE][+-]?[0-9]++)?|NaN)"
# Up to 18 digits always fit in 64 bits.
_SHORT_INTEGER_PATTERN = r"(?:-?[0-9]{1,18}+)"
# A four-digit exponent cannot yield a 64-bit integer, and expanding it exactly is expensive.
_EXACT_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,3}})?"

_FIELD_AND_COMMA_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'


def is_blank(line: Column) -> Column:
    """Return true for an empty or whitespace-only line."""
    return ~line.rlike(r"\S")


def is_simple_csv_line(line: Column, n_integers: int, n_readings: int) -> Column:
    """Match exactly ``n_integers`` integers then ``n_readings`` readings, each empty or valid, no quotes or spaces."""
    field_patterns = [_SHORT_INTEGER_PATTERN] * n_integers + [
        _READING_PATTERN
    ] * n_readings
    return line.rlike(
        r"\A" + ",".join(f"{pattern}?+" for pattern in field_patterns) + r"\z"
    )


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip enclosing quotes. An unbalanced quote corrupts only its own field."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return transform(
        raw_fields, lambda field: regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1")
    )


def is_integer(field: Column) -> Column:
    """Return true for an optionally signed integer that fits in 64 bits and has no spaces."""
    return field.rlike(r"\A[+-]?[0-9]+\z") & field.try_cast("long").isNotNull()


def is_reading(field: Column) -> Column:
    """Return true for a number in decimal or scientific notation, or exactly ``NaN``, ignoring surrounding spaces."""
    return field.rlike(rf"\A *+{_READING_PATTERN} *\z")


def parse_exact_decimal(field: Column) -> Column:
    """Parse a number such as ``900000000.0`` or ``9.0E8`` as a decimal, preserving full 64-bit precision."""
    return when(
        field.rlike(rf"\A *+{_EXACT_NUMBER_PATTERN} *\z"),
        field.try_cast("decimal(38, 18)"),
    )


def evaluate_once(**columns: Column) -> Column:
    """Evaluate expensive columns once in a ``select``. Spark otherwise inlines them into each filter that uses them."""
    return inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )
