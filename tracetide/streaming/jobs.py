"""Incrementally maintained job-level tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, window

from tracetide.functions.numeric import finite
from tracetide.functions.records import (
    duration,
    interval_bounds_aggs,
    has_duration,
    all_not_null,
    running_days,
    sums,
)
from tracetide.functions.time import SECOND, day_no
from tracetide.operators.records import lookup_by_keys, filter_by_keys
from tracetide.schema import TASK_KEY, TIME_COLUMNS, columns_ddl
from tracetide.sources.stored_table import VersionedTable
from tracetide.sources.workspace import materialize
from tracetide.streaming.base import StreamJob, lacks_batch

_COUNT_COLUMNS = ("n_records", "n_tasks")


class JobCatalogStream(StreamJob):
    """Maintains each job's record count, exact distinct task count and running days.

    An exact distinct count requires storing every task key. Keys are stored as rows of :attr:`tasks` rather than
    as a set per job, so there is no limit on tasks per job. Each batch appends only previously unseen tasks.
    """

    input_columns = (*TASK_KEY, *TIME_COLUMNS)
    row_key = ("job_id",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            columns_ddl(("job_id", *_COUNT_COLUMNS, *TIME_COLUMNS), "bigint"),
            day_no("end_time"),
        )
        self.tasks = VersionedTable(
            spark,
            f"{path}/tasks",
            columns_ddl((*TASK_KEY, "batch_no"), "bigint"),
            order=TASK_KEY,
        )

    def update(self, batch: DataFrame, batch_no: int) -> None:
        if lacks_batch(self.tasks, batch_no):
            self.tasks.commit(
                self._new_tasks(batch).withColumn("batch_no", lit(batch_no)),
                batch_no=batch_no,
            )
        records_df = batch.select(
            "job_id", lit(1).alias("n_records"), lit(0).alias("n_tasks"), *TIME_COLUMNS
        )
        new_tasks_df = (
            self.tasks.read()
            .filter(col("batch_no") == batch_no)
            .select("job_id", lit(1).alias("n_tasks"))
        )
        increments_df = records_df.unionByName(new_tasks_df, allowMissingColumns=True)
        self.table.revise(
            increments_df, self.row_key, _aggregate_by_job, batch_no=batch_no
        )

    def read(self) -> DataFrame:
        return self.table.read().select("job_id", *_COUNT_COLUMNS, running_days())

    def _new_tasks(self, batch: DataFrame) -> DataFrame:
        task_keys_df = batch.filter(all_not_null("task_index")).select(
            *[col(name).cast("long") for name in TASK_KEY]
        )
        distinct_keys_df = materialize(task_keys_df.distinct())
        return filter_by_keys(
            distinct_keys_df,
            lookup_by_keys(self.tasks.read(), distinct_keys_df).select(*TASK_KEY),
            "anti",
        )


class SlidingUsageStream(StreamJob):
    """Maintains each job's record count, CPU seconds and peak memory in sliding windows over record start time."""

    input_columns = ("job_id", *TIME_COLUMNS, "mean_cpu_usage", "max_mem_usage")
    row_key = ("window_start", "job_id")

    def __init__(self, spark: SparkSession, path: str, window_s: int, slide_s: int):
        schema = "job_id bigint, window_start bigint, n_records bigint, cpu_seconds double, peak_memory float"
        super().__init__(
            spark,
            path,
            schema,
            day_no("window_start"),
            window_s=window_s,
            slide_s=slide_s,
        )
        self.window = window(
            timestamp_micros("start_time"), f"{window_s} seconds", f"{slide_s} seconds"
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        windowed_df = source.filter(all_not_null("job_id") & has_duration()).withColumn(
            "window", self.window
        )
        return windowed_df.select(
            "job_id",
            unix_micros("window.start").alias("window_start"),
            lit(1).alias("n_records"),
            (finite("mean_cpu_usage") * duration() / SECOND).alias("cpu_seconds"),
            finite("max_mem_usage").alias("peak_memory"),
        )

    def update(self, batch: DataFrame, batch_no: int) -> None:
        self.table.revise(
            batch,
            self.row_key,
            _aggregate_by_window,
            self.table.partitions_of(batch),
            batch_no=batch_no,
        )


def _aggregate_by_job(rows: DataFrame) -> DataFrame:
    return rows.groupBy("job_id").agg(*sums(_COUNT_COLUMNS), *interval_bounds_aggs())


def _aggregate_by_window(rows: DataFrame) -> DataFrame:
    return rows.groupBy("job_id", "window_start").agg(
        *sums(["n_records", "cpu_seconds"]), F.max("peak_memory").alias("peak_memory")
    )
