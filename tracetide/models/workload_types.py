"""Cluster jobs into workload types by size and by CPU, memory and disk usage."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from tracetide.functions import all_of
from tracetide.functions.numeric import is_positive
from tracetide.functions.records import count_records, all_not_null
from tracetide.models.base import SavedModel, build_sql_transformer

_MEAN_COLUMNS = {
    "mean_cpu": "mean_cpu_usage",
    "mean_memory": "canonical_memory_usage",
    "mean_disk": "mean_local_disk_space",
}
_FEATURE_COLUMNS = ("n_records", *_MEAN_COLUMNS)


def compute_job_footprints(usage: DataFrame) -> DataFrame:
    """Return each job's record count and mean CPU, memory and disk usage, over records where all three are positive."""
    valid_usage = usage.filter(
        all_not_null("job_id") & all_of(map(is_positive, _MEAN_COLUMNS.values()))
    )
    mean_aggs = [avg(metric).alias(name) for name, metric in _MEAN_COLUMNS.items()]
    return valid_usage.groupBy("job_id").agg(count_records(), *mean_aggs)


class WorkloadTypes(SavedModel):
    """K-means model over the log-transformed, standardised output of :func:`compute_job_footprints`."""

    @classmethod
    def fit(cls, footprints: DataFrame, n_types: int) -> "WorkloadTypes":
        """Fit the scaler and the k-means model. ``footprints`` must contain at least one job."""
        log_features = {f"log_{name}": f"ln({name})" for name in _FEATURE_COLUMNS}
        stages = [
            build_sql_transformer(**log_features),
            VectorAssembler(inputCols=list(log_features), outputCol="point"),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            KMeans(k=n_types, predictionCol="cluster_no", maxIter=50, tol=0.01, seed=0),
        ]
        return cls(*Pipeline(stages=stages).fit(footprints).stages)

    def predict(self, footprints: DataFrame) -> DataFrame:
        """Add ``cluster_no``, the index of the nearest centroid."""
        return self.stages.transform(footprints).select(
            *footprints.columns, "cluster_no"
        )
