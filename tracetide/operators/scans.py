"""Distributed prefix scans (running aggregates) over ordered groups that may be too large for one task.

A window function shuffles a whole group to one task. :func:`prefix_scan` splits each group into blocks of
consecutive rows, applies the window within each block, and propagates one summary row per block across
block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tracetide.functions.numeric import magnitude_bucket
from tracetide.sources.workspace import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class ScanAggregate:
    """Definition of one output column of :func:`prefix_scan`.

    ``summarise`` aggregates a block, given each row's sort key. ``carry`` computes each block's carry-in value
    from a window over the block summaries. ``finish`` combines the carry-in with a window over the block's rows.
    """

    summarise: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_sum(value: Column | str) -> ScanAggregate:
    """Return the cumulative sum of a non-null value, up to and including the current row."""
    return ScanAggregate(
        lambda sort_key: F.sum(value),
        lambda block_sum, block_window: coalesce(
            F.sum(block_sum).over(block_window.rowsBetween(*_PRECEDING_FRAME)), lit(0)
        ),
        lambda carry_in, row_window: carry_in
        + F.sum(value).over(row_window.rowsBetween(*_CUMULATIVE_FRAME)),
    )


def group_sum(value: Column | str) -> ScanAggregate:
    """Return the sum of a value over the current row's entire group."""
    return ScanAggregate(
        lambda sort_key: F.sum(value),
        lambda block_sum, block_window: F.sum(block_sum).over(
            block_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        lambda carry_in, row_window: carry_in,
    )


def last_non_null(col_name: str) -> ScanAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return ScanAggregate(
        lambda sort_key: max_by(col_name, when(col(col_name).isNotNull(), sort_key)),
        lambda last_value, block_window: last(last_value, ignorenulls=True).over(
            block_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda carry_in, row_window: coalesce(
            last(col_name, ignorenulls=True).over(
                row_window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
            carry_in,
        ),
    )


def lag_value(col_name: str) -> ScanAggregate:
    """Return a non-null column's value from the previous row, or null for the first row."""
    return ScanAggregate(
        lambda sort_key: max_by(col_name, sort_key),
        lambda last_value, block_window: lag(last_value).over(block_window),
        lambda carry_in, row_window: coalesce(lag(col_name).over(row_window), carry_in),
    )


def lead_value(col_name: str) -> ScanAggregate:
    """Return a non-null column's value from the next row, or null for the last row."""
    return ScanAggregate(
        lambda sort_key: min_by(col_name, sort_key),
        lambda first_value, block_window: lead(first_value).over(block_window),
        lambda carry_in, row_window: coalesce(
            lead(col_name).over(row_window), carry_in
        ),
    )


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    **aggregates: ScanAggregate,
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed per group of ``keys`` in ascending ``order``.

    ``order`` must be unique within a group, and ``block`` must be non-decreasing in that order. Neither the keys
    nor the block may be null. The input is checkpointed because it is read twice.
    """
    blocked_df = materialize(df.withColumn("_block", block))
    block_keys = [*keys, "_block"]
    row_window = Window.partitionBy(*block_keys).orderBy(*order)
    block_window = Window.partitionBy(*keys).orderBy("_block")
    sort_key = struct(*order)
    block_summaries = blocked_df.groupBy(*block_keys).agg(
        *[
            aggregate.summarise(sort_key).alias(f"_{name}")
            for name, aggregate in aggregates.items()
        ]
    )
    carry_ins = block_summaries.withColumns(
        {
            f"_{name}": aggregate.carry(col(f"_{name}"), block_window)
            for name, aggregate in aggregates.items()
        }
    )
    return (
        blocked_df.join(carry_ins.hint("merge"), block_keys)
        .withColumns(
            {
                name: aggregate.finish(col(f"_{name}"), row_window)
                for name, aggregate in aggregates.items()
            }
        )
        .drop("_block", *[f"_{name}" for name in aggregates])
    )


def range_partitioned_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: ScanAggregate,
) -> DataFrame:
    """Run :func:`prefix_scan` with range partitions as blocks, for orderings that have no natural blocks.

    Range partitioning takes an extra pass over the input, so the input should be cheap to compute.
    """
    return prefix_scan(
        df.repartitionByRange(*keys, *order),
        keys,
        order,
        spark_partition_id(),
        **aggregates,
    )


def select_lower_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **aggregates: ScanAggregate,
) -> DataFrame:
    """Return the row containing each group's exact median, using the lower median for an even count.

    ``histogram`` has one row per group and finite value, with its ``count``. The result also includes the group's
    total count as ``n_values``, and any additional ``aggregates``.
    """
    cumulative_histogram = prefix_scan(
        histogram,
        keys,
        [value_col],
        magnitude_bucket(value_col),
        n_so_far=running_sum("count"),
        n_values=group_sum("count"),
        **aggregates,
    )
    cumulative_count = col("n_so_far")
    total_count = col("n_values")
    contains_median = (2 * cumulative_count >= total_count) & (
        2 * (cumulative_count - col("count")) < total_count
    )
    return cumulative_histogram.filter(contains_median).drop("count", "n_so_far")
