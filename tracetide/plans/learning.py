"""Jobs that fit a model, save it under ``models/`` in the results folder, and apply it.

Predictive models are trained on data before a cutoff and applied to the rest, so their results reflect
out-of-sample performance. The SQL after a job reproduces all of its output columns except the prediction.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tracetide.functions.numeric import is_finite
from tracetide.functions.time import SECOND
from tracetide.models.anomalies import (
    UsualBehaviour,
    compute_deviations,
    rank_anomaly_episodes,
)
from tracetide.models.disk_io import DiskIoModel
from tracetide.models.forecasts import (
    ClusterLoadForecast,
    JobLoadForecast,
    build_cluster_examples,
    build_job_examples,
)
from tracetide.models.long_jobs import LongJobClassifier, build_early_examples
from tracetide.models.memory_limits import MemoryLimits, build_daily_peak_examples
from tracetide.models.workload_types import WorkloadTypes, compute_job_footprints
from tracetide.operators.grid import TickGrid
from tracetide.operators.loads import compute_cpu_loads
from tracetide.operators.records import union_all
from tracetide.plans import defaults, sql
from tracetide.schema import ID_COLUMNS
from tracetide.sources.results import Results
from tracetide.sources.tables import read_usage
from tracetide.sources.workspace import materialize

_DAY_S = 86_400


def cluster_load_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    lead_s: int = 3_600,
    train_before_s: int = 11 * _DAY_S,
    step_s: int = defaults.STEP_S,
    results_dir: str | None = None,
) -> DataFrame:
    """Forecast the cluster's CPU load ``lead_s`` seconds ahead, alongside the actual load and a naive baseline."""
    usage = read_usage(spark, data_dir)
    examples = materialize(
        build_cluster_examples(
            compute_cpu_loads(usage, TickGrid.covering(usage, step_s)), lead_s
        )
    )
    is_train = col("time_stamp") < train_before_s * SECOND
    model = ClusterLoadForecast.fit(examples.filter(is_train))
    model.save(Results.at(spark, results_dir, data_dir).model("cluster_load"))
    return model.predict(examples.filter(~is_train))


CLUSTER_FORECAST_CASES_SQL = f"""
WITH loads AS ({sql.loads_query(defaults.STEP_S)})
SELECT now.time_stamp, now.cpu_load AS actual_load, earlier.cpu_load AS naive_load
FROM loads now ASOF JOIN loads earlier ON now.time_stamp - 3600000000 >= earlier.time_stamp
WHERE now.time_stamp >= 950400e6
"""


def job_load_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before_s: int = 11 * _DAY_S,
    step_s: int = defaults.STEP_S,
    results_dir: str | None = None,
) -> DataFrame:
    """Forecast each job's CPU load at the next tick, as an autoscaler would."""
    usage = read_usage(spark, data_dir)
    grid = TickGrid.covering(usage, step_s)
    examples = materialize(
        build_job_examples(compute_cpu_loads(usage, grid, "job_id"), grid)
    )
    is_train = col("time_stamp") < train_before_s * SECOND
    model = JobLoadForecast.fit(examples.filter(is_train))
    model.save(Results.at(spark, results_dir, data_dir).model("job_load"))
    return model.predict(examples.filter(~is_train))


JOB_FORECAST_CASES_SQL = f"""
WITH loads AS ({sql.loads_query(defaults.STEP_S, "job_id")})
SELECT now.job_id, now.time_stamp, now.cpu_load AS actual_load, earlier.cpu_load AS naive_load
FROM loads now JOIN loads earlier ON now.job_id = earlier.job_id AND now.time_stamp - 600000000 = earlier.time_stamp
WHERE now.time_stamp >= 950400e6
"""


def learned_memory_limits(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before_day: int = 9,
    results_dir: str | None = None,
) -> DataFrame:
    """Predict a daily memory limit for each job's tasks, alongside that day's actual peak."""
    examples = materialize(build_daily_peak_examples(read_usage(spark, data_dir)))
    is_train = col("day_no") < train_before_day
    model = MemoryLimits.fit(examples.filter(is_train))
    model.save(Results.at(spark, results_dir, data_dir).model("memory_limits"))
    return model.predict(examples.filter(~is_train))


MEMORY_LIMIT_CASES_SQL = f"""
WITH peaks AS (
    SELECT job_id, {sql.period_no("start_time", _DAY_S)} AS day_no, max(max_mem_usage)::DOUBLE AS peak
    FROM task_usage WHERE isfinite(max_mem_usage) AND max_mem_usage > 0 GROUP BY ALL
)
SELECT now.job_id, now.day_no, now.peak AS actual_peak, earlier.peak AS previous_peak
FROM peaks now JOIN peaks earlier ON now.job_id = earlier.job_id AND now.day_no - 1 = earlier.day_no
WHERE now.day_no >= 9
"""


def impute_disk_io(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before_s: int = 7 * _DAY_S,
    results_dir: str | None = None,
) -> DataFrame:
    """Predict disk I/O time for every record outside the training set, whether or not it has a measured value."""
    usage = read_usage(spark, data_dir)
    is_train = (col("start_time") < train_before_s * SECOND) & is_finite(
        "mean_disk_io_time"
    )
    model = DiskIoModel.fit(usage.filter(is_train))
    model.save(Results.at(spark, results_dir, data_dir).model("disk_io"))
    holdout = usage.filter(~is_train.eqNullSafe(True))
    return model.predict(holdout).select(
        "start_time", *ID_COLUMNS, "mean_disk_io_time", "predicted_io"
    )


DISK_IO_CASES_SQL = """
SELECT start_time, job_id, task_index, machine_id, mean_disk_io_time FROM task_usage
WHERE (start_time < 604800e6 AND isfinite(mean_disk_io_time)) IS NOT TRUE
"""


def predict_long_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    opening_s: int = 300,
    long_s: int = 3_600,
    train_before_s: int = 9 * _DAY_S,
    results_dir: str | None = None,
) -> DataFrame:
    """Score how likely each new job is to be long-running, using only its first ``opening_s`` seconds."""
    examples = materialize(
        build_early_examples(read_usage(spark, data_dir), opening_s, long_s)
    )
    is_train = col("first_start") < train_before_s * SECOND
    model = LongJobClassifier.fit(examples.filter(is_train))
    model.save(Results.at(spark, results_dir, data_dir).model("long_jobs"))
    return model.predict(examples.filter(~is_train))


LONG_JOB_CASES_SQL = f"""
SELECT job_id, min(start_time) AS first_start, max(end_time) - first_start > 3600e6 AS is_long
FROM {sql.VALID_JOB_RECORDS} GROUP BY job_id HAVING first_start >= 777600e6
"""


def job_usage_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    n_types: int = 5,
    results_dir: str | None = None,
) -> DataFrame:
    """Cluster jobs into workload types by size and by CPU, memory and disk usage."""
    footprints = materialize(compute_job_footprints(read_usage(spark, data_dir)))
    if footprints.isEmpty():
        return footprints.withColumn("cluster_no", lit(0))
    model = WorkloadTypes.fit(footprints, n_types)
    model.save(Results.at(spark, results_dir, data_dir).model("workload_types"))
    return model.predict(footprints)


JOB_FOOTPRINTS_SQL = """
SELECT job_id, count(*) AS n_records, avg(cpu) AS mean_cpu, avg(memory) AS mean_memory, avg(disk) AS mean_disk
FROM (
    SELECT job_id, mean_cpu_usage AS cpu, canonical_memory_usage AS memory, mean_local_disk_space AS disk
    FROM task_usage WHERE job_id IS NOT NULL
) WHERE isfinite(cpu::DOUBLE + memory + disk) AND least(cpu, memory, disk) > 0 GROUP BY job_id
"""


def learned_usage_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    step_s: int = defaults.MEASUREMENT_STEP_S,
    results_dir: str | None = None,
) -> DataFrame:
    """Model how CPU, memory and disk usage normally covary, and rank all anomalous episodes for jobs and machines."""
    usage = read_usage(spark, data_dir)
    results = Results.at(spark, results_dir, data_dir)
    grid = TickGrid.covering(usage, step_s)

    def detect_anomalies(entity_type: str) -> DataFrame:
        examples = materialize(compute_deviations(usage, grid, f"{entity_type}_id"))
        model = UsualBehaviour.fit(examples)
        model.save(results.model(f"usual_{entity_type}_behaviour"))
        return rank_anomaly_episodes(model.predict(examples), grid).select(
            lit(entity_type).alias("kind"), "*"
        )

    return union_all(detect_anomalies("job"), detect_anomalies("machine"))
