"""Repair of saved series with ticks that are split across lines, missing, out of order or null-valued."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    when,
)

from tracetide.functions.records import sums
from tracetide.functions.time import micros_to_seconds, floor_period_index
from tracetide.operators.grid import explode_tick_ranges
from tracetide.operators.scans import last_non_null, prefix_scan
from tracetide.schema import SERIES_COLUMNS, SERIES_METRICS
from tracetide.sources.workspace import materialize

FILL_POLICIES = ("none", "zero", "forward")
_TICKS_PER_BLOCK = 1_024


def regularize_series(series: DataFrame) -> DataFrame:
    """Return one row per ``file_path`` and tick, with ``time_s`` in seconds.

    Rows that share a tick are partial sums and are added together. Missing ticks between a file's first and
    last tick are inserted at its ``step`` with null metrics. The input is used twice, so it is checkpointed
    to avoid parsing it again.
    """
    series = materialize(series)
    bounds = series.groupBy("file_path", "step").agg(
        F.min("time_stamp").alias("first"), F.max("time_stamp").alias("last")
    )
    time_spine = explode_tick_ranges(
        bounds, col("first"), col("last"), col("step")
    ).drop("first", "last")
    return (
        series.unionByName(time_spine, allowMissingColumns=True)
        .groupBy("file_path", "step", "time_stamp")
        .agg(*sums(SERIES_METRICS))
        .select(
            "file_path",
            "step",
            *SERIES_COLUMNS,
            micros_to_seconds("time_stamp").alias("time_s"),
        )
    )


def fill_gaps(series: DataFrame, policies: Sequence[str]) -> DataFrame:
    """Fill nulls in regularized series, returning one copy per ``policy``.

    ``none`` leaves missing values null, ``zero`` replaces them with 0, and ``forward`` forward-fills them with
    the metric's last non-null value, if there is one.
    """
    if not policies or not set(policies) <= set(FILL_POLICIES):
        raise ValueError(f"choose policies from {FILL_POLICIES}, not {policies!r}")
    policy = col("policy")
    fill_exprs = dict.fromkeys(SERIES_METRICS, when(policy == "zero", 0.0))
    if "forward" in policies:
        block = floor_period_index(
            floor_period_index("time_stamp", col("step")), _TICKS_PER_BLOCK
        )
        last_values = {f"last_{name}": last_non_null(name) for name in SERIES_METRICS}
        series = prefix_scan(
            series, ["file_path"], ["time_stamp"], block, **last_values
        )
        fill_exprs = {
            name: fill_exprs[name].when(policy == "forward", col(f"last_{name}"))
            for name in fill_exprs
        }
    return (
        series.withColumn("policy", explode(lit(sorted(set(policies)))))
        .withColumns(
            {name: coalesce(name, fill_expr) for name, fill_expr in fill_exprs.items()}
        )
        .select("file_path", "policy", *SERIES_COLUMNS)
    )


def build_damage_report(lines: DataFrame, series: DataFrame) -> DataFrame:
    """Report what :func:`regularize_series` would change per ``file_path``, given the raw lines and parsed rows."""
    tick_counts = series.groupBy("file_path", "step", "time_stamp").count()
    # Ticks with the same phase (time stamp modulo step) are aligned. The first tick's phase defines the file's grid.
    phase_stats = tick_counts.groupBy(
        "file_path", "step", pmod("time_stamp", "step")
    ).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_ticks"),
        count_if(col("count") > 1).alias("n_split"),
        F.min("time_stamp").alias("first"),
        F.max("time_stamp").alias("last"),
    )
    n_on_grid = min_by("n_ticks", "first")
    file_stats = phase_stats.groupBy("file_path").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_ticks").alias("n_ticks"),
        F.sum("n_split").alias("n_split_ticks"),
        (
            floor_period_index(F.max("last") - F.min("first"), F.min("step"))
            + 1
            - n_on_grid
        ).alias("n_missing_ticks"),
        (F.sum("n_ticks") - n_on_grid).alias("n_off_grid_ticks"),
    )
    return (
        lines.groupBy("file_path")
        .count()
        .join(file_stats, "file_path", "left")
        .fillna(0)
        .selectExpr(
            "file_path",
            "count AS n_lines",
            "count - n_rows AS n_dropped_lines",
            *file_stats.columns[2:],
        )
    )
