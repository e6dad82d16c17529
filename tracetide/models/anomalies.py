"""Multivariate anomaly detection on CPU, memory and disk usage.

Each series is first normalized by its own baseline and scale, so that large and small jobs are comparable.
The model then learns the covariance of these deviations. A tick scores high if it is an outlier in one
resource, or if it breaks the usual correlation between resources, such as memory rising while CPU falls.
"""

from itertools import combinations, product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    ln,
    median,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tracetide.functions.numeric import finite, magnitude_bucket
from tracetide.functions.records import all_not_null
from tracetide.models.base import SavedModel, build_sql_transformer
from tracetide.operators.grid import TickGrid, explode_to_ticks
from tracetide.operators.scans import running_sum, prefix_scan
from tracetide.sources.workspace import materialize

_RESOURCES = {
    "cpu": "mean_cpu_usage",
    "memory": "canonical_memory_usage",
    "disk": "mean_local_disk_space",
}
# The log offset for idle ticks, as a fraction of the series mean, and the lower bound on each series' scale.
_IDLE_SHARE = 0.1
_MIN_SPREAD = 0.05
# Weight of the pooled scale in each series' scale estimate, as a pseudo-count of ticks.
_POOLED_TICKS = 12
# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27


def compute_deviations(usage: DataFrame, grid: TickGrid, by: str) -> DataFrame:
    """Compute each resource's normalized deviation from its baseline, per job or machine (``series_id``) and tick.

    A resource with no finite reading at a tick is null there, without affecting the other resources. Each series'
    scale is shrunk toward the pooled scale, which dominates for short series. A series has at most one row per
    tick, so its statistics can be computed with window functions.
    """
    series = (
        explode_to_ticks(usage.filter(all_not_null(by)), grid)
        .groupBy(col(by).alias("series_id"), "time_stamp")
        .agg(*[_imputed_sum(metric).alias(name) for name, metric in _RESOURCES.items()])
    )
    series_window = Window.partitionBy("series_id")
    resources = {name: col(name) for name in _RESOURCES}
    ratios = {
        name: coalesce(try_divide(value, avg(value).over(series_window)), value)
        for name, value in resources.items()
    }
    residuals = materialize(
        series.withColumns(
            {name: ln(ratio + _IDLE_SHARE) for name, ratio in ratios.items()}
        )
        .withColumns(
            {
                name: log_ratio - median(log_ratio).over(series_window)
                for name, log_ratio in resources.items()
            }
        )
        .withColumns(
            {
                f"total_{name}": F.sum(F.abs(residual)).over(series_window)
                for name, residual in resources.items()
            }
        )
        .withColumns(
            {
                f"n_{name}": count(residual).over(series_window)
                for name, residual in resources.items()
            }
        )
    )
    pooled_scales = residuals.agg(
        *[zeroifnull(avg(F.abs(name))).alias(name) for name in _RESOURCES]
    ).first()

    def estimate_scale(name: str) -> Column:
        return (col(f"total_{name}") + _POOLED_TICKS * pooled_scales[name]) / (
            col(f"n_{name}") + _POOLED_TICKS
        )

    scaled = [
        (residual / (estimate_scale(name) + _MIN_SPREAD)).alias(name)
        for name, residual in resources.items()
    ]
    return residuals.select("series_id", "time_stamp", *scaled)


def _imputed_sum(metric: str) -> Column:
    """Sum a metric, imputing missing readings with the group mean so that they do not cause a false dip."""
    total = avg(finite(metric)) * count("*")
    return when(total < 0, 0.0).otherwise(total)


class UsualBehaviour(SavedModel):
    """An anomaly model based on the mean and covariance of :func:`compute_deviations` at non-anomalous ticks."""

    @classmethod
    def fit(cls, examples: DataFrame, n_refits: int = 2) -> "UsualBehaviour":
        """Fit on all examples, then refit without the outliers so that they cannot mask each other."""
        model = cls._from_moments(examples)
        for _ in range(n_refits):
            model = cls._from_moments(
                model.predict(examples).filter(col("score") <= ANOMALY_THRESHOLD)
            )
        return model

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``score``, the squared Mahalanobis distance from the fitted mean over the non-null resources."""
        return self.stages.transform(examples)

    @classmethod
    def _from_moments(cls, examples: DataFrame) -> "UsualBehaviour":
        pairs = list(product(_RESOURCES, repeat=2))
        n_resources = len(_RESOURCES)
        means, covariances = examples.agg(
            struct(*[zeroifnull(avg(name)).alias(name) for name in _RESOURCES]),
            array(*[zeroifnull(covar_pop(*pair)) for pair in pairs]),
        ).first()
        # Pairwise covariances over different ticks may not be positive semidefinite, so clip negative eigenvalues.
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.reshape(covariances, (n_resources, n_resources))
        )
        covariance = (
            eigenvectors
            * (np.maximum(eigenvalues, 0) + _MIN_SPREAD**2)
            @ eigenvectors.T
        )
        distances = []
        for indices in (
            subset
            for size in range(n_resources, 0, -1)
            for subset in combinations(range(n_resources), size)
        ):
            names = [list(_RESOURCES)[index] for index in indices]
            weights = (
                np.linalg.inv(covariance[np.ix_(indices, indices)]).ravel().tolist()
            )
            terms = (
                f"{weight!r}D * ({a} - {means[a]!r}D) * ({b} - {means[b]!r}D)"
                for (a, b), weight in zip(product(names, repeat=2), weights)
            )
            distances.append(" + ".join(terms))
        return cls(build_sql_transformer(score=f"coalesce({', '.join(distances)}, 0D)"))


def rank_anomaly_episodes(
    scored: DataFrame, grid: TickGrid, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Group consecutive ticks that score above ``threshold`` into episodes, ranked by descending severity.

    ``severity`` is the total score in excess of the threshold. Deviations are reported at ``peak_tick``, and
    ``leading_resource`` is the resource with the largest absolute deviation.
    """
    anomalies = scored.filter(col("score") > threshold).withColumn(
        "episode", grid.streak(["series_id"])
    )
    episodes = anomalies.groupBy("series_id", "episode").agg(
        F.min("time_stamp").alias("first_tick"),
        F.max("time_stamp").alias("last_tick"),
        count("*").alias("n_ticks"),
        F.sum(col("score") - threshold).alias("severity"),
        F.max(struct("score", "time_stamp", *_RESOURCES)).alias("peak"),
    )
    neg_severity = -col("severity")
    peak = col("peak")
    ranked = prefix_scan(
        episodes,
        [],
        [neg_severity, "series_id", "first_tick"],
        magnitude_bucket(neg_severity),
        place=running_sum(lit(1)),
    )
    max_deviation = greatest(
        *[struct(F.abs(peak[name]), lit(name).alias("name")) for name in _RESOURCES]
    )
    return ranked.select(
        col("place").alias("episode_rank"),
        "series_id",
        "first_tick",
        "last_tick",
        "n_ticks",
        "severity",
        peak["time_stamp"].alias("peak_tick"),
        peak["score"].alias("peak_score"),
        max_deviation["name"].alias("leading_resource"),
        *[peak[name].alias(f"{name}_deviation") for name in _RESOURCES],
    )
