"""The shared folder for intermediate data, which the cluster names in ``spark.checkpoint.dir``."""

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory. ``spark.checkpoint.dir`` is optional only in local mode."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="tracetide-")
        )
    return context.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, which is smaller on disk and supports column pruning."""
    folder = make_unique_folder_path(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def make_unique_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique folder path, for work that must not reuse an earlier run's data."""
    return f"{get_shared_folder(spark)}/work/{label}-{uuid4().hex}"


def get_default_results_folder(spark: SparkSession, source: str) -> str:
    """Return the default results folder for an input. The path is stable across reruns within a session."""
    return f"{get_shared_folder(spark)}/results/{hashlib.sha256(source.encode()).hexdigest()[:16]}"
