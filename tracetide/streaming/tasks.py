"""Incrementally maintained task-level tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tracetide.functions.numeric import finite
from tracetide.functions.records import has_duration, all_not_null
from tracetide.functions.time import SECOND, day_no
from tracetide.operators.intervals import merge_intervals
from tracetide.schema import TASK_KEY, TIME_COLUMNS, columns_ddl
from tracetide.streaming.base import StreamJob

_METRIC_COLUMNS = ("mean_cpu_usage", "canonical_memory_usage")


class LatestTaskStateStream(StreamJob):
    """Maintains the machine and resource usage from each task's latest record."""

    input_columns = (*TASK_KEY, *TIME_COLUMNS, "machine_id", *_METRIC_COLUMNS)
    row_key = TASK_KEY

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{columns_ddl((*TASK_KEY, *TIME_COLUMNS, 'machine_id'), 'bigint')}, {columns_ddl(_METRIC_COLUMNS, 'float')}"
        super().__init__(spark, path, schema, day_no("end_time"))

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.filter(all_not_null(*TASK_KEY) & has_duration())

    def update(self, batch: DataFrame, batch_no: int) -> None:
        self.table.revise(batch, TASK_KEY, _latest, batch_no=batch_no)


class TaskSessionsStream(StreamJob):
    """Sessionizes each task's records, merging those at most ``gap_s`` seconds apart.

    Sessions are partitioned by end day. Each batch is merged with its tasks' existing sessions in the partitions
    it can affect. Only changed sessions are written; if a late record bridges two sessions, both are replaced.
    """

    input_columns = (*TASK_KEY, *TIME_COLUMNS, "mean_cpu_usage")
    row_key = (*TASK_KEY, "start_time")

    def __init__(self, spark: SparkSession, path: str, gap_s: int):
        schema = f"{columns_ddl((*TASK_KEY, *TIME_COLUMNS, 'n_records'), 'bigint')}, peak_cpu float"
        super().__init__(spark, path, schema, day_no("end_time"), gap_s=gap_s)
        self.gap = gap_s * SECOND

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.filter(all_not_null(*TASK_KEY) & has_duration()).select(
            *TASK_KEY,
            *TIME_COLUMNS,
            lit(1).alias("n_records"),
            finite("mean_cpu_usage").alias("peak_cpu"),
        )

    def update(self, batch: DataFrame, batch_no: int) -> None:
        (first_day,) = batch.agg(day_no(F.min("start_time") - self.gap)).first()
        candidate_partitions = {
            day
            for day in self.table.partitions
            if first_day is not None and day >= first_day
        }
        merge_sessions = partial(
            merge_intervals,
            keys=TASK_KEY,
            gap=self.gap,
            sums=["n_records"],
            maxima=["peak_cpu"],
        )
        self.table.revise(
            batch, TASK_KEY, merge_sessions, candidate_partitions, batch_no=batch_no
        )

    def read(self) -> DataFrame:
        return self.table.read().withColumnsRenamed(
            {"start_time": "session_start", "end_time": "session_end"}
        )


def _latest(records: DataFrame) -> DataFrame:
    """Return each task's latest record by end time. All other fields break ties, so arrival order has no effect."""
    latest = F.max(struct("end_time", "start_time", "machine_id", *_METRIC_COLUMNS))
    return (
        records.groupBy(*TASK_KEY)
        .agg(latest.alias("latest"))
        .select(*TASK_KEY, "latest.*")
    )
