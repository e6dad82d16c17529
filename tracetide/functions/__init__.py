"""Column expressions. All use Spark's built-in functions and run inside the JVM."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def as_column(value: Column | str | int | float) -> Column:
    """Convert a value to a Column, treating a string as a column name and a number as a literal."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(and_, conditions)
