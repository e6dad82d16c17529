"""CPU load, the single-metric time series used as input to the load reports and forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracetide.functions.numeric import is_finite
from tracetide.functions.records import all_not_null
from tracetide.operators.grid import TickGrid, explode_to_ticks, sum_by_tick_range


def compute_cpu_loads(
    usage: DataFrame, grid: TickGrid, group_col: str | None = None
) -> DataFrame:
    """Compute ``cpu_load`` at each ``time_stamp``, for the cluster or for each non-null value of ``group_col``.

    The load is the sum of the active records' finite CPU readings. Ticks with no such readings are omitted.
    Each job or machine has at most one row per tick regardless of its record count, so downstream
    steps can safely process each series in a single task.
    """
    keys = [group_col] if group_col else []
    readings = usage.filter(
        is_finite("mean_cpu_usage") & all_not_null("mean_cpu_usage", *keys)
    )
    if not keys:
        readings = sum_by_tick_range(readings, grid, ["mean_cpu_usage"])
    return (
        explode_to_ticks(readings, grid)
        .groupBy(*keys, "time_stamp")
        .agg(F.sum("mean_cpu_usage").alias("cpu_load"))
    )
