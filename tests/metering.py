"""Collect row counts and peak memory for a block of code from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    """Total input, shuffle write and output row counts, plus the maximum shuffle read row count of any task.

    ``peak_bytes`` is the highest peak execution memory of any task, used for sorts, aggregations and joins.
    """

    n_scanned: int = 0
    n_shuffled: int = 0
    n_written: int = 0
    most_in_a_task: int = 0
    peak_bytes: int = 0


@contextmanager
def metered(spark: SparkSession, scratch: Path) -> Iterator[WorkloadMetrics]:
    """Collect metrics for all tasks that finish inside the block. The yielded object is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = WorkloadMetrics()
    log_dir = scratch / "_events"
    log_dir.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "log").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            metrics.n_scanned += task_metrics["Input Metrics"]["Records Read"]
            metrics.n_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.n_written += task_metrics["Output Metrics"]["Records Written"]
            metrics.most_in_a_task = max(
                metrics.most_in_a_task,
                task_metrics["Shuffle Read Metrics"]["Total Records Read"],
            )
            metrics.peak_bytes = max(
                metrics.peak_bytes, task_metrics["Peak Execution Memory"]
            )
