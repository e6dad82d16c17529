"""Predict daily memory limits for each job's tasks, balancing underprovisioning against unused memory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, ln, percentile_approx

from tracetide.functions.numeric import is_positive
from tracetide.functions.records import count_records, all_not_null
from tracetide.functions.time import day_no
from tracetide.models.base import SavedModel, fit_ridge, build_sql_transformer


def build_daily_peak_examples(usage: DataFrame) -> DataFrame:
    """Return each job's daily ``actual_peak`` with lagged features, for days whose previous day has a peak."""
    valid_usage = usage.filter(
        all_not_null("job_id", "start_time") & is_positive("max_mem_usage")
    )
    daily_peaks = valid_usage.groupBy(
        "job_id", day_no("start_time").alias("day_no")
    ).agg(
        F.max("max_mem_usage").cast("double").alias("actual_peak"),
        avg("max_mem_usage").alias("usual_peak"),
        count_records(),
    )
    job_window = Window.partitionBy("job_id").orderBy("day_no")
    previous_day = job_window.rangeBetween(-1, -1)
    past_week = job_window.rangeBetween(-7, -1)
    previous_peak = col("previous_peak")
    features = {
        "week_high": ln(F.max("actual_peak").over(past_week) / previous_peak),
        "usual_level": ln(F.max("usual_peak").over(previous_day) / previous_peak),
        "sparseness": F.pow(F.max("n_records").over(previous_day), -0.5),
    }
    return (
        daily_peaks.withColumn("previous_peak", F.max("actual_peak").over(previous_day))
        .withColumns(features)
        .filter(all_not_null("previous_peak"))
        .drop("usual_peak", "n_records")
    )


class MemoryLimits(SavedModel):
    """Ridge regression on the log growth of a job's peak, plus headroom from a quantile of the training residuals."""

    FEATURES = ("week_high", "usual_level", "sparseness")

    @classmethod
    def fit(cls, examples: DataFrame, coverage: float = 0.96) -> "MemoryLimits":
        """Fit limits that cover the actual peak for a ``coverage`` fraction of the examples."""
        log_growth = ln(col("actual_peak") / col("previous_peak"))
        regression = fit_ridge(examples, cls.FEATURES, log_growth, penalty=0.01)
        residual_quantile = regression.transform(examples).agg(
            percentile_approx(log_growth - col("prediction"), coverage)
        )
        limit_expr = f"previous_peak * exp(prediction + {residual_quantile.first()[0] or 0.0!r}D)"
        return cls(regression, build_sql_transformer(memory_limit=limit_expr))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return each example's actual and previous peaks with its predicted ``memory_limit``."""
        predictions = self.stages.transform(examples)
        return predictions.select(
            "job_id", "day_no", "actual_peak", "previous_peak", "memory_limit"
        )
