"""Pearson correlations between all pairs of columns, each computed over the rows where both are finite.

Fifteen metrics give 105 pairs. That is too many aggregate expressions for Spark's code generation, and exploding
the pairs into rows multiplies the input by 105. Instead, each partition is reduced with a few matrix products,
and Spark merges the per-partition moments.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

from tracetide.schema import columns_ddl

_PER_COLUMN_MOMENTS = ("mean", "squares", "least", "greatest")
_MOMENT_COLUMNS = (
    "products",
    *[f"{moment}_{side}" for moment in _PER_COLUMN_MOMENTS for side in "ab"],
)
_MOMENT_SCHEMA = f"pair bigint, n bigint, {columns_ddl(_MOMENT_COLUMNS, 'double')}"


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``metric_a``, ``metric_b``, ``n_records`` and ``correlation``, which is null if either column is constant."""
    pairs = list(combinations(columns, 2))
    moments = (
        df.select(*columns)
        .mapInArrow(_compute_partition_moments, _MOMENT_SCHEMA)
        .filter(col("n") > 0)
    )
    all_pairs = df.sparkSession.range(len(pairs), numPartitions=1).selectExpr(
        "id AS pair", "0L AS n"
    )

    n = col("n")
    pair_window = Window.partitionBy("pair")
    mean_offsets = {
        f"offset_{side}": mean
        - try_divide(F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window))
        for side, mean in (("a", col("mean_a")), ("b", col("mean_b")))
    }
    both_vary = expr(
        "min(least_a) < max(greatest_a) AND min(least_b) < max(greatest_b)"
    )
    pearson = try_divide(
        expr("sum(products + n * offset_a * offset_b)"),
        expr(
            "sqrt(sum(squares_a + n * offset_a * offset_a) * sum(squares_b + n * offset_b * offset_b))"
        ),
    )
    correlations = (
        moments.unionByName(all_pairs, allowMissingColumns=True)
        .withColumns(mean_offsets)
        .groupBy("pair")
        .agg(F.sum(n).alias("n_records"), when(both_vary, pearson).alias("correlation"))
    )
    labels = expr(f"array({', '.join(f'array{pair!r}' for pair in pairs)})[int(pair)]")
    return correlations.select(
        labels[0].alias("metric_a"),
        labels[1].alias("metric_b"),
        "n_records",
        "correlation",
    )


class _PairwiseMomentAccumulator:
    """Running sums for one partition. Entry ``[a, b]`` describes column a over the rows where b is also finite.

    Each column is shifted by the median of its first batch of finite values, so the sums of squares stay
    numerically stable.
    """

    def __init__(self, n_columns: int):
        self.shift = np.full(n_columns, np.nan)
        self.n, self.sums, self.squares, self.products = np.zeros(
            (4, n_columns, n_columns)
        )
        self.least, self.greatest = np.full((2, n_columns, n_columns), np.nan)

    def add(self, columns: np.ndarray) -> None:
        is_finite = np.isfinite(columns)
        for index in np.flatnonzero(np.isnan(self.shift) & is_finite.any(axis=1)):
            self.shift[index] = np.median(columns[index, is_finite[index]])
        finite_mask = is_finite.astype(np.float64)
        shifted = np.where(is_finite, columns - self.shift[:, None], 0.0)
        self.n += finite_mask @ finite_mask.T
        self.sums += shifted @ finite_mask.T
        self.squares += shifted**2 @ finite_mask.T
        self.products += shifted @ shifted.T
        nan_masks = np.where(is_finite, 0.0, np.nan).astype(columns.dtype)
        masked_values = columns + nan_masks
        for index, nan_mask in enumerate(nan_masks):
            paired_values = masked_values + nan_mask
            self.least[:, index] = np.fmin(
                self.least[:, index], np.fmin.reduce(paired_values, axis=1)
            )
            self.greatest[:, index] = np.fmax(
                self.greatest[:, index], np.fmax.reduce(paired_values, axis=1)
            )

    def moments(self) -> pa.RecordBatch:
        """Return one row per pair, with the sums of squares and products centred on that pair's means."""
        means = self.sums / np.maximum(self.n, 1)
        per_column_moments = (
            means + self.shift[:, None],
            self.squares - means * self.sums,
            self.least,
            self.greatest,
        )
        a, b = np.triu_indices(len(self.shift), k=1)
        columns = [
            np.arange(len(a)),
            self.n[a, b].astype(np.int64),
            (self.products - means * self.sums.T)[a, b],
        ]
        columns += [
            values
            for matrix in per_column_moments
            for values in (matrix[a, b], matrix[b, a])
        ]
        return pa.record_batch(columns, names=["pair", "n", *_MOMENT_COLUMNS])


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    accumulator = None
    for batch in filter(len, batches):
        accumulator = accumulator or _PairwiseMomentAccumulator(batch.num_columns)
        accumulator.add(
            np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
        )
    if accumulator:
        yield accumulator.moments()
