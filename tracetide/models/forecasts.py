"""Cluster-level and per-job CPU load forecasts.

Both models predict the residual of the naive forecast (the last observed load) from the differences between that
load and longer rolling averages. This lets them track level drift while reverting short spikes toward the mean.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    last,
    lit,
    ln,
    percentile,
    try_divide,
)

from tracetide.functions.records import all_not_null
from tracetide.functions.time import DAY, HOUR, SECOND
from tracetide.models.base import SavedModel, fit_ridge, time_of_day_features
from tracetide.operators.grid import TickGrid
from tracetide.operators.job_load import load_at_offset

# Job loads are modelled as ln(0.01 + load), so that errors are relative to the job's size.
_LOAD_OFFSET = 0.01


def build_cluster_examples(loads: DataFrame, horizon_s: int) -> DataFrame:
    """Return each tick's ``actual_load``, with the ``naive_load`` and features available ``horizon_s`` earlier.

    Features look back up to one day. The input is one series with one row per tick, so a single-partition window is safe.
    """
    horizon = horizon_s * SECOND
    load = col("cpu_load")
    naive_load = col("naive_load")
    time_window = Window.orderBy("time_stamp")

    def trailing_window(lookback: int) -> WindowSpec:
        return time_window.rangeBetween(-horizon - lookback, -horizon)

    rolling_features = {
        "hour_mean": avg(load).over(trailing_window(HOUR)),
        "hour_least": F.min(load).over(trailing_window(HOUR)),
        "three_hour_median": percentile(load, 0.5).over(trailing_window(3 * HOUR)),
        "day_mean": avg(load).over(trailing_window(DAY)),
    }
    last_observed = last(load).over(
        time_window.rangeBetween(Window.unboundedPreceding, -horizon)
    )
    return (
        loads.withColumns(rolling_features | {"naive_load": last_observed})
        .filter(all_not_null("naive_load"))
        .withColumns(
            {name: coalesce(name, naive_load) - naive_load for name in rolling_features}
            | time_of_day_features()
        )
        .withColumnRenamed("cpu_load", "actual_load")
    )


class ClusterLoadForecast(SavedModel):
    """Forecasts cluster load from the output of :func:`build_cluster_examples`."""

    FEATURES = (
        "hour_mean",
        "hour_least",
        "three_hour_median",
        "day_mean",
        "day_sine",
        "day_cosine",
    )

    @classmethod
    def fit(cls, examples: DataFrame) -> "ClusterLoadForecast":
        """Fit the model on the given examples."""
        return cls(
            fit_ridge(
                examples,
                cls.FEATURES,
                col("actual_load") - col("naive_load"),
                penalty=0.01,
            )
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return the actual, naive and predicted load for each example."""
        predicted = (col("naive_load") + col("prediction")).alias("predicted_load")
        return self.stages.transform(examples).select(
            "time_stamp", "actual_load", "naive_load", predicted
        )


def build_job_examples(loads: DataFrame, grid: TickGrid) -> DataFrame:
    """Return each job's ``actual_load`` and lag features wherever the previous tick provides a ``naive_load``."""
    log_load = col("level")
    prev_log_load = col("last_level")

    def trailing_window(max_lag: int, min_lag: int = 1) -> WindowSpec:
        job_window = Window.partitionBy("job_id").orderBy("time_stamp")
        return job_window.rangeBetween(-max_lag * grid.step, -min_lag * grid.step)

    rolling_features = {
        "level_before": F.max(log_load).over(trailing_window(2, 2)),
        "least_of_3": F.min(log_load).over(trailing_window(3)),
        "greatest_of_3": F.max(log_load).over(trailing_window(3)),
        "mean_of_3": avg(log_load).over(trailing_window(3)),
        "mean_of_6": avg(log_load).over(trailing_window(6)),
        "mean_of_36": avg(log_load).over(trailing_window(36)),
    }
    history_cols = {
        "naive_load": load_at_offset(-grid.step),
        "last_level": F.max(log_load).over(trailing_window(1)),
        "youth": try_divide(lit(1), count(log_load).over(trailing_window(6))),
    }
    return (
        loads.withColumn("level", ln(_LOAD_OFFSET + greatest("cpu_load", lit(0.0))))
        .withColumns(rolling_features | history_cols)
        .filter(all_not_null("naive_load"))
        .withColumns(
            {
                name: coalesce(name, prev_log_load) - prev_log_load
                for name in rolling_features
            }
            | time_of_day_features()
        )
        .withColumnRenamed("cpu_load", "actual_load")
    )


class JobLoadForecast(SavedModel):
    """A global model that forecasts each job's load one tick ahead from the output of :func:`build_job_examples`."""

    FEATURES = (
        "level_before",
        "least_of_3",
        "greatest_of_3",
        "mean_of_3",
        "mean_of_6",
        "mean_of_36",
        "youth",
        "day_sine",
        "day_cosine",
    )

    @classmethod
    def fit(cls, examples: DataFrame) -> "JobLoadForecast":
        """Fit the model on the given examples."""
        return cls(
            fit_ridge(
                examples, cls.FEATURES, col("level") - col("last_level"), penalty=0.001
            )
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return the actual, naive and predicted load for each example. Predictions are non-negative."""
        predicted = greatest(
            exp(col("last_level") + col("prediction")) - _LOAD_OFFSET, lit(0.0)
        )
        return self.stages.transform(examples).select(
            "job_id",
            "time_stamp",
            "actual_load",
            "naive_load",
            predicted.alias("predicted_load"),
        )
