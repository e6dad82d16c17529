"""Prediction of long-running jobs from their first minutes of usage."""

import warnings

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, explode, ln

from tracetide.functions.numeric import finite
from tracetide.functions.records import duration, has_duration, all_not_null
from tracetide.functions.time import SECOND, floor_period_index
from tracetide.models.base import (
    NoHistoryWarning,
    SavedModel,
    fit_preprocessor,
    build_sql_transformer,
)
from tracetide.operators.jobs import compute_job_lifetimes
from tracetide.operators.joins import lookup_table
from tracetide.schema import METRICS

# Exclude disk I/O, because a model that relied on it would fail for periods in which it is not recorded.
_FEATURE_METRICS = tuple(name for name in METRICS if "disk_io" not in name)
_MIN_READING = 1e-5


def select_early_records(
    usage: DataFrame, early_window_s: int, long_threshold_s: int
) -> DataFrame:
    """Return the records from each job's first ``early_window_s`` seconds, with ``first_start`` and ``is_long``.

    The window spans at most two periods of the same length. Including the period in the join key reduces skew
    by spreading a large job's records over one key per period.
    """
    records = usage.filter(all_not_null("job_id") & has_duration())
    window_length = early_window_s * SECOND
    period = floor_period_index("start_time", window_length)
    jobs = compute_job_lifetimes(records).select(
        "job_id",
        explode(array(period, period + 1)).alias("period"),
        col("start_time").alias("first_start"),
        (duration() > long_threshold_s * SECOND).alias("is_long"),
    )
    candidates = records.withColumn("period", period).join(
        lookup_table(jobs), ["job_id", "period"]
    )
    return candidates.filter(col("start_time") - col("first_start") < window_length)


def build_early_examples(
    usage: DataFrame, early_window_s: int, long_threshold_s: int
) -> DataFrame:
    """Return one row per job with ``first_start``, ``is_long`` and features from :func:`select_early_records`."""
    return (
        select_early_records(usage, early_window_s, long_threshold_s)
        .groupBy("job_id", "first_start", "is_long")
        .agg(
            ln(count("*")).alias("log_records"),
            *[
                ln(avg(finite(name)) + _MIN_READING).alias(f"log_{name}")
                for name in _FEATURE_METRICS
            ],
        )
    )


class LongJobClassifier(SavedModel):
    """A random forest trained on the output of :func:`build_early_examples`."""

    FEATURES = ("log_records", *[f"log_{name}" for name in _FEATURE_METRICS])

    @classmethod
    def fit(cls, examples: DataFrame) -> "LongJobClassifier":
        """Fit the classifier. If either class is missing, warn and predict the smoothed fraction of long jobs."""
        n_long, n_jobs = examples.agg(count_if("is_long"), count("*")).first()
        if not 0 < n_long < n_jobs:
            warnings.warn(
                "long and short jobs do not both occur; all get one score",
                NoHistoryWarning,
                stacklevel=2,
            )
            return cls(
                build_sql_transformer(long_score=f"{(n_long + 1) / (n_jobs + 2)!r}D")
            )
        preprocessor, features = fit_preprocessor(examples, cls.FEATURES)
        labelled = examples.withColumn("label", col("is_long").cast("long"))
        stages = [
            preprocessor,
            VectorAssembler(inputCols=features, outputCol="features"),
            RandomForestClassifier(
                numTrees=40,
                maxDepth=6,
                minInstancesPerNode=5,
                impurity="entropy",
                seed=0,
            ),
        ]
        return cls(*Pipeline(stages=stages).fit(labelled).stages)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return each job with ``long_score``, the estimated probability that it is long-running."""
        scored = self.stages.transform(examples)
        if "probability" in scored.columns:
            scored = scored.withColumn(
                "long_score", vector_to_array(col("probability"))[1]
            )
        return scored.select("job_id", "first_start", "is_long", "long_score")
